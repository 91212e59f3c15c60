"""Jobs composed from the operators, one module per workload.

Every public function with the signature ``(spark, root)`` reads the workload's tables below
``root`` (``{root}/{table}.parquet``) and returns its result as a lazy DataFrame.
"""
