"""From raw documents to training tokens: five stages, each written and reread.

Toxic documents go, one document of each group of near copies stays, credentials
are covered, sources are mixed to their target weights, and the rest is encoded.
All stages but the last return the columns of the documents they get.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm import byte_bpe, credentials, jobs, mixing, simhash, toxicity
from sensorframe.llm.common import count_words, read_table, small_side
from sensorframe.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half."""
    model = jobs.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_score(docs, model, out="__score", keep=docs.columns)
    return scored.filter("__score < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that share an id or have none are told apart by a stored row number;
    one without an id stays only if its whole group has none.
    """
    folder = run_dir(spark, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    found = simhash.near_duplicates(
        numbered.select(key.alias("key"), "text"), jobs.SHINGLE_WORDS, jobs.MAX_DISTANCE, id_column="key"
    )
    copies = found.filter(F.col("key.__row") != F.col("component_id.__row")).select("key.__row")
    return numbered.join(copies, "__row", "left_anti").select(docs.columns)


def cover_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a mark in the place of each credential in their text."""
    # Places depend on the text alone, so they are found again by its digest.
    digest = F.sha2("text", 256)
    found = credentials.find_credentials(docs.select(digest.alias("digest"), "text"), "digest")
    linked = small_side(found.filter(F.size("linked") > 0).select("digest", "linked").dropDuplicates(["digest"]))
    covered = credentials.redact(F.col("text"), F.col("linked"))
    text = docs.join(linked, digest == F.col("digest"), "left")
    return text.withColumn("text", covered).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    ).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    sizes = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    mixed = mixing.with_copies(docs, mixing.plan_mix(sizes))
    return mixing.repeat_rows(mixed.select(*docs.columns, "copies"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document, four little-endian bytes each."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "lang", "text"), rank_file).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("credentials", cover_credentials),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        out = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
