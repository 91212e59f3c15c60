"""lakeforge: Spark-native operators and jobs for a film data lake and its side workloads.

Raw CSV, nested JSON and text land in the lake, are cleaned into Trusted Parquet tables, modelled
into a Refined film fact with dimensions and many-to-many bridges, checked for quality and
analysed (return on investment by genre, franchise, decade and country). Smaller jobs cover daily
sales files, a shop database, an app-store catalog, workplace accidents, a birth-name registry,
box-office text files and synthetic people.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark SQL expressions,
so Catalyst prunes columns, pushes filters into scans and plans the shuffles.
"""

__all__ = ["session"]
