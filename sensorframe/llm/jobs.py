"""Jobs over the text tables: each takes ``(spark, source_dir)`` and returns one
table of results, digests in the place of long texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm import (
    byte_bpe,
    chat_log,
    credentials,
    curves,
    line_frequency,
    line_quality,
    mixing,
    shard_packing,
    simhash,
    tag_paths,
    token_alignment,
    toxicity,
    turn_repair,
)
from sensorframe.llm.common import count_words, cut_lineage, read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 16
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
NEIGHBOURS = 20


def screen_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    documents = read_table(spark, source_dir, "documents")
    return line_frequency.screen_documents(documents)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return tag_paths.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training and read back from the result.

    turns_sha256 covers role and text of each turn, each followed by a line
    break; loss_chars and loss_sha256 cover what a model is trained on.
    """
    chats = chat_log.format_chats(chat_log.message_events(conversations))
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long"
    )

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = chat_log.read_back(row["chat"])
                loss = "".join(chat_log.unescape(row["chat"][s["start"] : s["end"]]) for s in row["trained"])
                rows.append((
                    row["conv_id"], len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                    len(loss), digest(loss), len(row["chat"]),
                ))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            names = [part.split()[0] for part in schema.split(",")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return chats.mapInArrow(run, schema)


def repair_digests(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Faults, cost and result of repairing each conversation that has turns.

    ``order`` starts with the turn number; gaps counts the numbers that no turn
    has.  Each conversation is read in order, one turn at a time.
    """
    repaired = turn_repair.repair(turns, order)
    schema = (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
        " audit string, repaired_sha256 string"
    )
    names = [part.split()[0] for part in schema.split(",")]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.string()]
    price = {"K": 0, "R": turn_repair.REROLE, "D": turn_repair.DELETE, "I": turn_repair.INSERT}

    def turns_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def summary(conv_id: int, rows: Iterator[dict]) -> tuple:
        faults, numbers, edits, digest = Counter(), [], [], hashlib.sha256()
        illegal = cost = different = 0
        initial, line = None, ""
        for row in rows:
            faults[row["fault"]] += 1
            pair, initial = (initial, row["role"][:1]), row["role"][:1]
            illegal += pair[0] is not None and "".join(pair) not in ("su", "ua", "au")
            if row["number"] is not None and row["number"] not in numbers[-1:]:
                numbers = [*numbers[:1], row["number"]]
                different += 1
            edits.append(row["edits"])
            cost += sum(map(price.get, row["edits"]))
            cost += turn_repair.TRUNCATED * (row["fault"] == "truncated" and "D" not in row["edits"])
            for turn in row["repaired"]:
                digest.update(f"{line}{turn['role']}:{turn['text']}".encode())
                line = "\n"
        gaps = numbers[-1] - numbers[0] + 1 - different if numbers else 0
        return (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                "".join(edits), digest.hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (summary(i, rows) for i, rows in groupby(turns_of(batches), itemgetter("conv_id")))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)], names=names)

    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", *order)
    return rows.select("conv_id", F.col(order[0]).alias("number"), "role", "fault", "edits", "repaired").mapInArrow(
        run, schema)


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests.

    ``tokenizer_dir`` holds the rank file; TOKENIZER_DIR names it by default.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(documents, rank_file).drop("text")
    return byte_bpe.decode(encoded, rank_file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0):
    """True for the share of the documents, a fifth by default, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model from the labelled documents that are not held out."""
    known = labels.filter(~held_out()).select("doc_id", "toxic")
    return toxicity.fit_on_sample(documents.select("doc_id", "text"), known)


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score from 0 to 1 for every document."""
    documents = read_table(spark, source_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, source_dir, "labels"))
    scored = toxicity.with_score(documents, model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of good quality of every document, and whether it reaches 0.7."""
    documents = read_table(spark, source_dir, "documents")
    unseen = held_out(parts=4, part=2)
    labels = read_table(spark, source_dir, "labels").filter(~unseen).select("doc_id", "quality")
    model = line_quality.fit_on_sample(documents.select("doc_id", "text"), labels)
    scored = line_quality.with_quality(documents, model, keep=["doc_id"])
    return scored.select(
        "doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def align_tokenizers(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document.

    ``tokenizer_dir`` holds both tokenizers; TOKENIZER_DIR names it by default.
    """
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return token_alignment.alignment_report(documents, tokenizer_dir or os.environ["TOKENIZER_DIR"])


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a mix with target weights takes of every document."""
    documents = cut_lineage(read_table(spark, source_dir, "documents").select(
        "doc_id", "source", count_words(F.col("text")).alias("size")
    ))
    mixed = mixing.with_copies(documents, mixing.plan_mix(documents))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shard and a slot for every document, shards being nearly equal in bytes."""
    placed = shard_packing.shard_documents(read_table(spark, source_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it is in."""
    found = simhash.near_duplicates(
        read_table(spark, source_dir, "documents"), SHINGLE_WORDS, MAX_DISTANCE
    )
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def credential_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credentials in every document: counts, places and a digest of the places."""
    found = credentials.find_credentials(read_table(spark, source_dir, "documents"))

    def count(kind: str):
        number = credentials.KINDS.index(kind)
        return F.size(F.filter("strong", lambda s: s["kind"] == number)).cast("long")

    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in credentials.STRONG),
        F.sha2(credentials.spans_as_text(F.col("strong")), 256).alias("base_sha256"),
        credentials.spans_as_text(F.array_sort(F.concat("strong", "linked"))).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest other vectors of every twentieth vector."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return curves.nearest(embeddings, F.col("vec_id") % 20 == 0, NEIGHBOURS)
