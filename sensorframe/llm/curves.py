"""Approximate nearest neighbours over several Hilbert curves.

Vectors are projected to a few dimensions, shifted, and put in the order of a
Hilbert curve; each curve has its own projection and shift.  A curve is cut into
blocks of neighbouring keys, and a query is compared with the vectors of its own
block and those beside it.  The best of all curves merge, ranked by the exact
inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.common import cut_lineage

CURVES = 10
DIMENSIONS = 4
BITS = 15
BLOCK_ROWS = 4096
# Share of all vectors on either side of its block that a query is compared with.
# Vectors without clusters need a constant share; see the measured recall.
REACH = 0.1
QUERIES_PER_SLICE = 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of integer cells below 2**bits, one a row."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of every level, from the coarsest
        low = q - 1
        for axis in x:
            upper = (axis & q) > 0
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            if axis is not x[0]:
                axis ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def _curve_keys(vectors: np.ndarray, extra: np.ndarray, reach: float, seed: int) -> np.ndarray:
    """Each vector's key on every curve, one column a curve.

    ``extra`` is one more coordinate, which gives all vectors the length
    ``reach``: the largest inner product is then the smallest distance.
    """
    full = np.column_stack([vectors, extra]) / reach
    rng = np.random.default_rng(seed)
    keys = np.empty((len(full), CURVES), np.int64)
    # Projections of unit vectors in n dimensions spread by 1 / sqrt(n).
    width = 5 / math.sqrt(full.shape[1])
    for curve in range(CURVES):
        axes = np.linalg.qr(rng.normal(size=(full.shape[1], min(DIMENSIONS, full.shape[1]))))[0]
        place = np.clip(full @ axes, -width, width) + width + rng.random(axes.shape[1]) * 2 * width
        cells = (place / (4 * width) * ((1 << BITS) - 1)).astype(np.int64)
        keys[:, curve] = hilbert_keys(cells, BITS)
    return keys


def usable_vectors(df: DataFrame, vec_id: str, vector: str, queries: Column) -> DataFrame:
    """(id, vector, asked) of the rows that can be compared, components as doubles.

    Vectors that are null, zero, hold a null or a non-finite component, or have
    another length than most take no part.
    """
    vectors = df.select(
        F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asked")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter(finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.filter(F.size("vector") == (length["n"] if length else 0))


def _with_keys(df: DataFrame, reach: float, as_query: bool, seed: int) -> DataFrame:
    """Add column keys, the vector's place on every curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.array(batch.column("vector").to_pylist(), float).reshape(batch.num_rows, -1)
            square = (x**2).sum(axis=1)
            if as_query:  # only a query's direction matters
                x, extra = x * (reach / np.sqrt(square))[:, None], np.zeros(len(x))
            else:
                extra = np.sqrt(np.maximum(reach**2 - square, 0))
            keys = _curve_keys(x, extra, reach, seed)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                names=[*batch.schema.names, "keys"],
            )

    schema = ", ".join(f"{n} {t}" for n, t in df.dtypes)
    return df.mapInArrow(run, f"{schema}, keys array<bigint>")


def _block(keys: Column, bounds: list[list[int]]) -> Column:
    """(curve, block) on every curve; a block ends at each bound."""
    table = F.array(*(F.array(*(F.lit(b).cast("long") for b in row)) for row in bounds))
    return F.transform(keys, lambda key, curve: F.struct(
        curve.alias("curve"), F.size(F.filter(F.get(table, curve), lambda b: b < key)).alias("block")
    ))


def _best(rows: DataFrame, count: int) -> DataFrame:
    """The ``count`` highest scores of each query, ties to the smaller id."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def nearest(
    df: DataFrame, queries: Column, count: int, vec_id: str = "vec_id", vector: str = "embedding",
    seed: int = 11,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for each query.

    ``queries`` tells the rows of ``df`` that are queries; each is compared with
    other rows only.  ``score`` is the inner product in double precision, and
    ranks run from 1 by falling score, ties to the smaller id.  Equal vectors
    are searched as one and expanded at the end.
    """
    rows = cut_lineage(usable_vectors(df, vec_id, vector, queries))
    same = Window.partitionBy("vector").orderBy("id")
    # Of equal vectors, only as many as a result can hold are ever needed.
    members = cut_lineage(
        rows.drop("asked").withColumn("n", F.row_number().over(same)).filter(F.col("n") <= count + 1)
    )
    distinct = members.filter("n = 1").select("id", "vector")
    size = distinct.agg(
        F.count("*").alias("rows"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square"),
    ).first()
    reach = math.sqrt(size["square"] or 1.0)
    blocks = max(1, round(size["rows"] / BLOCK_ROWS))
    beside = max(1, round(REACH * blocks))
    asked = rows.filter("asked")
    query_vectors = asked.groupBy("vector").agg(F.min("id").alias("query"), F.count("*").alias("n"))
    query_vectors = cut_lineage(_with_keys(query_vectors.select("query", "vector"), reach, True, seed))
    placed = cut_lineage(_with_keys(distinct, reach, False, seed))
    shares = F.array(*(F.lit(i / blocks) for i in range(1, blocks))) if blocks > 1 else None
    bounds = [[]] * CURVES
    if shares is not None:
        found = placed.agg(*(
            F.percentile_approx(F.get("keys", F.lit(c)), [i / blocks for i in range(1, blocks)], 20 * blocks)
            for c in range(CURVES)
        )).first()
        bounds = [list(b) for b in found]
    slices = query_vectors.count() // QUERIES_PER_SLICE + 1
    cells = placed.select("id", "vector", F.explode(_block(F.col("keys"), bounds)).alias("at")).select(
        "id", "vector", "at.curve", "at.block", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    )
    # The window moves inward at a curve's ends and keeps its width.
    first = F.greatest(F.lit(0), F.least(F.col("at.block") - beside, F.lit(blocks - 1 - 2 * beside)))
    last = F.least(F.lit(blocks - 1), first + 2 * beside)
    visits = query_vectors.select(
        "query", "vector", F.pmod(F.xxhash64("query"), F.lit(slices)).cast("int").alias("slice"),
        F.explode(_block(F.col("keys"), bounds)).alias("at"),
    ).select("query", "vector", "slice", "at.curve", F.explode(F.sequence(first, last)).alias("block"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query": [], "id": [], "score": []})
        right = right.sort_values("id")
        rows, ids = np.stack(right["vector"].to_numpy()), right["id"].to_numpy()
        take = min(len(ids), count + 1)
        out = []
        for i in range(0, len(left), 256):
            part = left.iloc[i : i + 256]
            scores = np.stack(part["vector"].to_numpy()) @ rows.T
            # All that score as high as the last one wanted, then the smallest ids of those.
            least = np.partition(scores, len(ids) - take, axis=1)[:, len(ids) - take]
            query, row = np.nonzero(scores >= least[:, None])
            found = scores[query, row]
            order = np.lexsort([row, -found, query])
            query, row, found = query[order], row[order], found[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < take
            out.append(pd.DataFrame({
                "query": part["query"].to_numpy()[query[kept]], "id": ids[row[kept]], "score": found[kept],
            }))
        return pd.concat(out)

    keys = ["curve", "block", "slice"]
    near = visits.groupBy(*keys).cogroup(cells.groupBy(*keys)).applyInPandas(
        compare, "query long, id long, score double"
    )
    best = _best(near.groupBy("query", "id").agg(F.max("score").alias("score")), count + 1)
    # Expand equal vectors, score again in a fixed order, and leave out the query itself.
    copies = members.withColumnRenamed("id", "copy").withColumnRenamed("vector", "other")
    groups = members.filter("n = 1").select("id", F.col("vector").alias("other"))
    expanded = (
        best.select("query", "id").join(groups, "id").join(copies, "other")
        .join(query_vectors.select("query", "vector"), "query")
        .select("query", F.col("copy").alias("id"), F.aggregate(
            F.zip_with("vector", "other", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x
        ).alias("score"))
    )
    listed = _best(expanded, count + 1).drop("rank")
    each = asked.select(F.col("id").alias("query_id"), "vector").join(
        query_vectors.select("query", "vector"), "vector"
    ).select("query_id", "query")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        each.join(listed, "query").filter("id != query_id")
        .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= count)
        .select("query_id", "rank", F.col("id").alias(vec_id), "score")
    )
