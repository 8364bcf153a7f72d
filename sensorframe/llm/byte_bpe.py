"""Byte-level BPE encoding and decoding by replaying merges over a vocabulary.

Texts are split into pieces; every task keeps the distinct pieces of its slice
of the corpus and encodes each piece once.  The merges are replayed over all
new pieces together: an index from merge rank to the positions where that merge
applies is worked off in rank order, and each merge refreshes only the pairs
beside it.  Token ids are stored as little-endian unsigned 32-bit integers, four
bytes a token.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern of the rank files, with words first: they are most frequent,
# and no other alternative can start where a word does.
SPLIT_PATTERN = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_MERGE = np.int32(2**31 - 1)
# Pieces that a task remembers before it starts its vocabulary afresh, and the
# characters of text whose pieces are held at once.
MAX_PIECES = 300_000
BLOCK_CHARS = 4_000_000
BLOCK_ROWS = 1024


class MergeTable:
    """The tokens of a rank file and the rank of every pair that merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = ranks
        size = max(ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.size = size
        pairs = {}
        # Tokens that can form a pair of lower rank than their own.
        self.out_of_order = np.zeros(size, bool)
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a * size + b] = rank
                    self.out_of_order[a] |= rank < a
                    self.out_of_order[b] |= rank < b
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        order = np.argsort(keys)
        # A sentinel at the end keeps lookups of large keys in range.
        self.pair_keys = np.append(keys[order], np.int64(2**62))
        self.pair_ranks = np.append(
            np.fromiter(pairs.values(), np.int32, len(pairs))[order], NO_MERGE
        )

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    """Tokens and ranks from the lines of a rank file (base64 token, rank)."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def _index(pending: dict, heap: list, positions: np.ndarray, ranks: np.ndarray) -> None:
    """Enter positions under the ranks of their pairs."""
    keep = ranks < NO_MERGE
    positions, ranks = positions[keep], ranks[keep]
    if not len(positions):
        return
    order = np.argsort(ranks, kind="stable")
    positions, ranks = positions[order], ranks[order]
    cuts = np.flatnonzero(np.diff(ranks)) + 1
    starts = [0, *cuts.tolist()]
    for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
        if rank in pending:
            pending[rank].append(positions[a:b])
        else:
            pending[rank] = [positions[a:b]]
            heapq.heappush(heap, rank)


def replay_merges(pieces: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """All pieces' token ids in one array, and the count of each piece.

    Every merge of the rank file is applied where it occurs, lowest rank first
    and leftmost first within a piece, until no pair is left that merges.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    symbols = table.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    n = len(symbols)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
    # Each position's neighbours; position n stands for "none".
    following = np.arange(1, n + 2, dtype=np.int32)
    following[ends[lengths > 0] - 1] = n
    before = np.arange(-1, n, dtype=np.int32)
    before[starts[lengths > 0]] = n
    following[n] = before[n] = n
    symbols = np.append(symbols, np.int32(0))
    rank_at = np.full(n + 1, NO_MERGE, np.int32)
    first = np.flatnonzero(following[:n] < n).astype(np.int32)
    rank_at[first] = table.pair_rank(symbols[first], symbols[first + 1])
    pending: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []
    _index(pending, heap, first, rank_at[first])
    alive = np.ones(n + 1, bool)
    alive[n] = False
    while heap:
        rank = heapq.heappop(heap)
        found = pending.pop(rank)
        at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        at = at[rank_at[at] == rank]
        if len(at) > 1:
            if table.out_of_order[rank]:
                # A merge may open one of lower rank, which comes before the
                # piece's next merge of this rank.
                again = np.append(False, piece[at[1:]] == piece[at[:-1]])
                if again.any():
                    pending[rank] = [at[again]]
                    heapq.heappush(heap, rank)
                    at = at[~again]
            else:
                # Of overlapping pairs, as in "aaa", every second one merges.
                overlaps = np.append(False, following[at[:-1]] == at[1:])
                if overlaps.any():
                    i = np.arange(len(at))
                    at = at[(i - np.maximum.accumulate(np.where(overlaps, 0, i))) % 2 == 0]
        if not len(at):
            continue
        right = following[at]
        after = following[right]
        symbols[at] = rank
        following[at] = after
        before[after] = at
        before[n] = n
        alive[right] = False
        rank_at[right] = NO_MERGE
        left = before[at]
        touched = np.concatenate([left[left < n], at])
        beside = following[touched]
        ranks = np.where(
            beside < n, table.pair_rank(symbols[touched], symbols[beside]), NO_MERGE
        )
        rank_at[touched] = ranks
        _index(pending, heap, touched, ranks)
    counts = np.bincount(piece[alive[:n]], minlength=len(pieces))
    return symbols[:n][alive[:n]].astype("<u4"), counts


class Encoder:
    """Encodes texts, remembering the tokens of every piece it has seen."""

    def __init__(self, table: MergeTable, pattern: str = SPLIT_PATTERN):
        self.table = table
        self.split = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.tokens = np.empty(0, "<u4")
        self.counts = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)

    def _learn(self) -> None:
        """Encode the pieces that were numbered since the last call."""
        known = len(self.counts)
        pieces = [p.encode() for p in islice(self.numbers, known, None)]
        if not pieces:
            return
        whole = np.fromiter((self.table.ids.get(p, -1) for p in pieces), np.int64, len(pieces))
        merged, counts = replay_merges(
            [p if i < 0 else b"" for p, i in zip(pieces, whole.tolist())], self.table
        )
        # A piece that is itself a token takes that token.
        single = whole >= 0
        tokens = np.insert(merged, np.cumsum(counts)[single], whole[single].astype("<u4"))
        counts[single] = 1
        self.tokens = np.concatenate([self.tokens, tokens])
        self.counts = np.concatenate([self.counts, counts])
        self.starts = np.cumsum(self.counts) - self.counts

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, four little-endian bytes a token."""
        if len(self.numbers) > MAX_PIECES:
            self._forget()
        number = self.numbers.__getitem__
        rows = [np.array(list(map(number, self.split(t))), np.int32) for t in texts]
        self._learn()
        out = []
        for row in rows:
            counts = self.counts[row]
            shift = self.starts[row] - (np.cumsum(counts) - counts)
            out.append(self.tokens[np.arange(counts.sum()) + np.repeat(shift, counts)].tobytes())
        return out


@lru_cache(maxsize=2)
def _table(path: str) -> MergeTable:
    with open(path, "rb") as lines:
        return MergeTable(read_ranks(lines))


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """Texts in runs of at most BLOCK_CHARS characters, or of one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_CHARS:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    yield texts[start:]


def _ship(df: DataFrame, rank_file: str) -> str:
    """Send the rank file to the executors; its name there."""
    df.sparkSession.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rpartition("/")[2]


def encode(
    df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add column ``ids``: the text's tokens, four little-endian bytes each.

    ``rank_file`` is a path of a file of tokens and ranks; Spark distributes it.
    A null or empty text has no tokens.  Characters that UTF-8 cannot hold do
    not occur in Spark strings.  All rows and other columns stay; a column that
    already has the name ``ids`` is replaced.
    """
    name = _ship(df, rank_file)
    df = df.drop(ids)
    schema = T.StructType([*df.schema.fields, T.StructField(ids, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_table(SparkFiles.get(name)), pattern)
        for batch in batches:
            column = batch.schema.get_field_index(text)
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(i, BLOCK_ROWS)
                texts = [t or "" for t in part.column(column).to_pylist()]
                tokens = [row for block in _blocks(texts) for row in encoder.encode(block)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(tokens, pa.binary())], names=[*part.schema.names, ids]
                )

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, rank_file: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add column ``out``: the bytes that the tokens in column ``ids`` stand for.

    Null ids give no bytes.  A column that already has the name ``out`` is
    replaced.
    """
    name = _ship(df, rank_file)
    df = df.drop(out)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _table(SparkFiles.get(name)).tokens.__getitem__
        for batch in batches:
            column = batch.schema.get_field_index(ids)
            for i in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(i, BLOCK_ROWS)
                texts = [
                    b"".join(map(token, np.frombuffer(row or b"", "<u4").tolist()))
                    for row in part.column(column).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, out]
                )

    return df.mapInArrow(run, schema)
