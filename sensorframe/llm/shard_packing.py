"""Packing documents into shards that are balanced in bytes, words and rows.

Documents with equal texts form a group that moves as one.  Every group, as a
vector of its bytes, words and rows, goes to the shard where the dot product
with the capacity that is left is highest, largest groups first.  Small groups
are bundled by hash first, so that the packing handles a bounded number of
vectors at any corpus size; a group too large for a shard is split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.common import cut_lineage

BUNDLES = 8192
# A group that takes more of a shard's bytes, words or rows than LARGE is packed
# on its own; one that takes more than a whole shard is split into parts of PART.
LARGE, PART = 1 / 64, 1 / 8
LOADS = ("bytes", "words", "rows")
ROWS_PER_SLICE = 200_000


def pack(loads: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``loads``, whose columns are the loads to balance."""
    share = loads / np.maximum(loads.sum(axis=0) / shards, 1e-9)
    left = np.ones((shards, loads.shape[1]))
    out = np.empty(len(loads), np.int64)
    for i in np.lexsort([*share.T, -share.max(axis=1)]):
        # All shards may be full in one respect; the dot product still finds
        # the one that is fullest least.
        out[i] = np.argmax(left @ share[i])
        left[out[i]] -= share[i]
    return out


def assign_shards(documents: DataFrame, shards: int, group: list[str]) -> DataFrame:
    """Add column ``shard``, from 0, to a table with columns bytes, words and rows.

    Rows that agree in the ``group`` columns stay together unless their group
    exceeds a shard.  At most BUNDLES + 3 * shards / LARGE vectors
    and the parts of split groups reach the driver, whatever the input's size.
    """
    sums = [F.sum(c).alias(c) for c in LOADS]
    groups = cut_lineage(documents.groupBy(*group).agg(*sums))
    total = groups.agg(*sums).first()
    capacity = {c: max(1, total[c] or 0) / shards for c in LOADS}
    groups = groups.select(
        *group, *LOADS, F.greatest(*(F.col(c) / capacity[c] for c in LOADS)).alias("share")
    )
    parts = F.when(F.col("share") > 1, F.ceil(F.col("share") / PART)).otherwise(1)
    large = F.broadcast(
        groups.filter(F.col("share") > LARGE).select(*group, parts.cast("int").alias("parts"))
    )
    bundle = F.pmod(F.xxhash64(*group), F.lit(BUNDLES))
    part = F.pmod(F.xxhash64(F.lit("part"), "row"), F.col("parts"))
    placed = documents.join(large, group, "left").withColumn(
        "item",
        F.when(F.col("parts").isNull(), F.struct(bundle.alias("key"), F.lit(-1).cast("long").alias("part")))
        .otherwise(F.struct(F.xxhash64(*group).alias("key"), part.cast("long").alias("part"))),
    )
    items = placed.groupBy("item").agg(*sums).orderBy("item").collect()
    found = pack(np.array([[r[c] for c in LOADS] for r in items], float).reshape(-1, 3), shards)
    spark = documents.sparkSession
    mapping = spark.createDataFrame(
        [(r["item"]["key"], r["item"]["part"], int(s)) for r, s in zip(items, found)],
        "key long, part long, shard int",
    ).select(F.struct("key", "part").alias("item"), "shard")
    return placed.join(F.broadcast(mapping), "item").drop("item", "parts")


def with_slots(rows: DataFrame, order: list[str], shard: str = "shard") -> DataFrame:
    """Add column ``slot``: each row's place in its shard, from 0 without gaps.

    Rows are numbered in slices of a shard, and slices follow one another.
    """
    slices = rows.count() // ROWS_PER_SLICE + 16
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    counts = sliced.groupBy(shard, "slice").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(shard).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy(shard, "slice").orderBy(*order)
    return (
        sliced.withColumn("slot", F.row_number().over(within) - 1)
        .join(starts, [shard, "slice"])
        .withColumn("slot", (F.col("slot") + F.col("start")).cast("long"))
        .drop("slice", "start")
    )


def shard_documents(
    documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every document.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    Repeated rows take a slot each.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = cut_lineage(documents.select(
        F.col(doc_id).alias("row"),
        (F.octet_length(body) + 1).cast("long").alias("bytes"),
        F.coalesce(F.regexp_count(body, F.lit(r"\S+")), F.lit(0)).cast("long").alias("words"),
        F.lit(1).cast("long").alias("rows"),
        F.crc32(F.encode(body, "UTF-8")).alias("crc32"),
        F.xxhash64(body).alias("hash"),
    ))
    placed = cut_lineage(assign_shards(rows, shards, ["hash", "crc32"]))
    return with_slots(placed, ["row", "hash"]).select(
        F.col("row").alias(doc_id), F.col("bytes").alias("size"), F.col("crc32").alias("text_crc32"),
        "shard", "slot",
    )
