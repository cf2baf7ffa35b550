"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and all but the last return
the columns of documents: bad text goes first, since it would count in every later statistic;
shared lines go before near-duplicates are sought, so that common boilerplate makes no texts alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.line_dedup import drop_common_lines
from quarry.llm.mixing import poisson_mixture
from quarry.llm.near_duplicates import one_of_each_class
from quarry.llm.packing import pack_documents
from quarry.llm.quality import good_documents, trusted_ids
from quarry.llm.staging import documents, staged
from quarry.llm.tokens import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    return good_documents(docs, trusted_ids(spark, folder))


def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave a line that ten or more documents share in one of them only."""
    rewritten = drop_common_lines(docs, min_documents=10, keep_first=True).drop("n_lines", "n_dropped")
    return rewritten.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_class(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that small sources gain weight, in random order."""
    return poisson_mixture(docs, seed=17).drop("copy")


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all token pieces in training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality", quality), ("shared lines", shared_lines), ("near duplicates", near_duplicates), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
