"""Ready-to-run jobs over a folder of corpus tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcehealth.llm import (
    chat,
    exact_dedup,
    lexical_search,
    neighbours,
    packing,
    sharding,
    simhash,
    substring_dedup,
    tokenising,
    toxicity,
    url_filter,
    warc,
)
from sourcehealth.session import scratch_path

TOXIC_FROM = 0.7
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group whose texts are equal apart from white space."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learnt from two thirds of the labelled documents; the rest stay unseen, to measure it by."""
    return toxicity.fit_toxicity(docs, labels.where(~_held_out()))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, with its toxic passages."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(docs, _table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier document already holds in a window of 13, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents")
    cut = substring_dedup.remove_passages(docs, substring_dedup.repeated_passages(docs), "n_words", "n_removed")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences that mix sources and never hold a text or its near copy twice."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack_documents(docs, clusters=simhash.near_duplicates(docs).select("doc_id", "component_id"), fill=True)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of equal row counts, documents of like language, source and size side by side."""
    docs = _table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.withColumns({"size": sharding.stored_size(), "text_crc32": F.crc32(text)})
    return sharding.hilbert_shards(sized, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may enter the corpus, by its URL."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training sample from each speaker's view."""
    return chat.perspectives(_table(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def tokenised_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to.

    ``tokenizer_dir`` holds the rank file; without it, the environment variable ``TOKENIZER_DIR`` names the folder.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as ranks:
        vocabulary = tokenising.ByteBpe(ranks.read())
    encoded = vocabulary.encode(_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(vocabulary.decode(F.col("ids")), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best, to see what of it the corpus gives away."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), top=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its size, its digest and whether it repeats another page."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)

    def page(column: str) -> F.Column:
        return F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return warc.read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
