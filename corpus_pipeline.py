"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)``, works on all documents that
the step before it kept and returns the documents it keeps; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.columns import col, table
from lakeforge.llm import language, mixing, near_duplicates, packing, personal_data
from lakeforge.session import checkpoint_root


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, brought in line with a changed text."""
    kind = dict(docs.dtypes).get("n_chars")
    return docs.select(*[F.length("text").cast(kind).alias(c) if c == "n_chars" else col(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text is in none of the labelled languages."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return _measured(personal_data.mask(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share of the words: some documents go, some appear more than once."""
    return _measured(mixing.take_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and place their pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table below ``root``, each materialised before the next."""
    checkpoint_root(spark)
    docs = table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
    return STAGES[-1][1](spark, docs, root)
