"""SimHash fingerprints and the groups of texts whose fingerprints nearly agree.

Two fingerprints at distance d differ by at most d in their distance to any third.
So a table of Hamming distances to reference fingerprints decides which ones meet:
among those that agree in two of a few blocks of bits, sorted by their distance to
the first reference, each meets only those within the limit.  The other references
discard most of these pairs, and the survivors are compared bit by bit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorframe.llm.common import cut_lineage
from sensorframe.llm.components import connected_components

BITS = 64
SEED = 42
WORDS = re.compile(rb"[^\x20\x09-\x0D]+").findall
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLOCK_SHINGLES = 1 << 18

# Reference fingerprints: rows of a Hadamard matrix, which lie 32 bits apart.
REFERENCES = [
    sum(((i & j).bit_count() & 1) << j for j in range(BITS)) for i in range(1, 17)
]
# Candidates that share a block pair are compared directly up to this many;
# larger crowds are linked through the fingerprints between them.
CROWD = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority vote of the bits of all word shingles' XXH64 (seed 42).

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle; a
    text without words has fingerprint 0.
    """
    words = WORDS(text.translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1]).tolist()
    ends = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    votes, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), BLOCK_SHINGLES):
        hashes = np.array(
            [digest(joined[a:b], SEED) for a, b in zip(starts[i:], ends[i : i + BLOCK_SHINGLES])],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    majority = np.packbits(votes * 2 > len(ends), bitorder="little")
    return int(majority.view("<u8")[0])


def with_fingerprint(
    df: DataFrame, shingle_words: int, text: str = "text", out: str = "fingerprint",
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns ``keep`` (default: all) and ``out``, the fingerprint as a long.

    A null text counts as empty.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c != out]
    schema = T.StructType([*df.select(keep).schema.fields, T.StructField(out, T.LongType())])
    rows = df.select(*keep, F.encode(text, "UTF-8").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter(
                (fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(len(keep))),
                np.uint64, batch.num_rows,
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(values.view(np.int64))], names=schema.names
            )

    return rows.mapInArrow(run, schema)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _block_keys(fp: Column, max_distance: int) -> Column:
    """A key for each pair of blocks: near fingerprints agree in one at least.

    ``max_distance`` differing bits spoil at most as many of the
    ``max_distance + 2`` blocks.
    """
    edges = np.linspace(0, BITS, max_distance + 3).astype(int).tolist()
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return F.array(*(
        F.struct(F.lit(i).alias("blocks"), fp.bitwiseAND(F.lit(_signed(a | b))).alias("bits"))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ))


def _between(crowded: DataFrame, max_distance: int) -> DataFrame:
    """Links among ``crowded`` that join all pairs within the distance.

    Every fingerprint visits those around it.  Two that are near each other
    meet at one between them, and all visitors of a place link to its smallest
    close visitor, so the links grow with the rows and not with their pairs.
    """
    close, far = max_distance // 2, (max_distance + 1) // 2
    flips = [0]
    radius = {0: 0}
    for d in range(1, far + 1):
        for places in combinations(range(BITS), d):
            flips.append(_signed(sum(1 << p for p in places)))
            radius[flips[-1]] = d
    around = F.array(*(
        F.struct(F.lit(f).cast("long").alias("flip"), F.lit(radius[f] <= close).alias("close"))
        for f in flips
    ))
    visits = crowded.select("fp", F.explode(around).alias("v")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("v.flip")).alias("place"), "v.close"
    )
    hosts = (
        visits.groupBy("place")
        .agg(F.min(F.when(F.col("close"), F.col("fp"))).alias("host"), F.count("*").alias("n"))
        .filter("n > 1 and host is not null")
    )
    return visits.join(hosts, "place").filter("fp != host").select(
        F.greatest("fp", "host").alias("a"), F.least("fp", "host").alias("b")
    )


def meetings(keyed: DataFrame, max_distance: int) -> DataFrame:
    """(fp, pivots, other, other_pivots): pairs of a key as close to the first reference as near ones are.

    ``keyed`` has columns key, fp and pivots, and at most CROWD rows a key.  Pairs at
    equal distance to the reference come in both orders.
    """
    within = Window.partitionBy("key").orderBy(F.col("pivots")[0].cast("int")).rangeBetween(0, max_distance)
    others = F.collect_list(F.struct("fp", "pivots")).over(within)
    return (
        keyed.select("fp", "pivots", others.alias("others"))
        .select("fp", "pivots", F.explode("others").alias("o"))
        .select("fp", "pivots", F.col("o.fp").alias("other"), F.col("o.pivots").alias("other_pivots"))
        .filter("fp != other")
    )


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b), a > b, whose components are those of all near pairs.

    ``fingerprints`` has one row for each distinct value, in column fp.
    """
    pivots = F.array(*(_distance(F.col("fp"), F.lit(_signed(r))).cast("tinyint") for r in REFERENCES))
    keyed = (
        fingerprints.select("fp", pivots.alias("pivots"))
        .select("fp", "pivots", F.explode(_block_keys(F.col("fp"), max_distance)).alias("key"))
    )
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    met = keyed.join(shared, "key")
    apart = F.array_max(F.zip_with("pivots", "other_pivots", lambda x, y: F.abs(x - y)))
    direct = (
        meetings(met.filter(F.col("n") <= CROWD), max_distance)
        .filter(apart <= max_distance)
        .filter(_distance(F.col("fp"), F.col("other")) <= max_distance)
        .select(F.greatest("fp", "other").alias("a"), F.least("fp", "other").alias("b"))
    )
    crowded = met.filter(F.col("n") > CROWD).select("fp").distinct()
    return direct.unionByName(_between(crowded, max_distance))


def near_duplicates(
    df: DataFrame, shingle_words: int, max_distance: int, id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``df``.

    ``component_id`` is the smallest id that is reachable over links between
    fingerprints with at most ``max_distance`` (0 to 3) differing bits.  Equal
    texts, empty and null ones included, have equal fingerprints and so share a
    component; a row without an id gets its group's component and never names one.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    rows = cut_lineage(with_fingerprint(df, shingle_words, text, keep=[id_column]))
    groups = rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_column).alias("first_id"))
    found = connected_components(
        near_links(groups.select("fp"), max_distance).toDF("node", "low")
    )
    # The component's name is its smallest fingerprint; the result wants an id.
    named = groups.join(found.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(least, "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return rows.join(labels, "fingerprint").select(id_column, "fingerprint", "component_id")
