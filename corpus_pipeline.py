"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the stage
before it kept; its result is written as Parquet and read again for the next.
The first stage numbers the rows, and the stages that drop or cut copies tell
them apart by that number, since a table may repeat an id or lack it. The number
stands in the column ``row_number`` and replaces one that the documents have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sourcehealth.llm import exact_dedup, packing, queries, simhash, substring_dedup, toxicity
from sourcehealth.llm.common import numbered
from sourcehealth.session import scratch_path

ROW = "row_number"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject, their rows numbered."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(numbered(docs, ROW), queries.toxicity_model(docs, labels), queries.TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_exact_duplicates(docs, id_col=ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link at two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2, id_col=ROW)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one already holds."""
    return substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(docs, id_col=ROW), id_col=ROW)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of bounded length."""
    return packing.pack_documents(docs, fill=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; what each stage keeps lies in the shared checkpoint folder."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
