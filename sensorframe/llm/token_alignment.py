"""Aligning two tokenizers on the same texts, with Arrow arrays from end to end.

Both tokenizers write a text as a row of tokens, each standing for some bytes.
Where a token of one and a token of the other end at the same byte, the two are
linked, and these ends cut both rows into groups that cover the same bytes.

Token lists are flattened with the index of their text, running sums of token
lengths within each text give the ends, and a hash join on (text, end) finds the
links.  Pairs of ids are counted per batch; Spark adds the counts up and joins
them to the links again.  Neither tokenizer has tokens across a space between two
other characters, so texts are cut there, and a stretch that recurs within a task
is aligned once.

Texts that are null, empty, or that a tokenizer doesn't write back byte by byte
have no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorframe.llm.common import cut_lineage

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# No token of either kind spans a space that stands alone.
STRETCHES = re.compile(r"(?<=\S) (?=\S)").split
MAX_STRETCHES = 300_000
# The tokenizers' own results are large, so that few stretches are encoded at once.
AT_ONCE = 5_000
# Pairs of ids that are sent to every task, at 24 bytes each; more of them are joined with a shuffle.
MOST_PAIRS = 2_000_000
# Characters that are aligned at once; a longer text is aligned alone.
BATCH_CHARS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte.

    Visible Latin-1 characters stand for themselves, all others for the
    characters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level and a piece tokenizer, made from their files' contents when first used."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.contents = (byte_level, pieces)

    def __getstate__(self):
        return {"contents": self.contents}

    @cached_property
    def byte_level(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.contents[0])
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def pieces(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.contents[1])

    @cached_property
    def vocabularies(self) -> tuple[pa.Array, pa.Array]:
        """The bytes that each id of either tokenizer stands for."""
        letters = byte_letters()
        known = {i: t for t, i in self.byte_level.get_vocab(with_added_tokens=False).items()}
        first = [bytes(letters[c] for c in known.get(i, "") if c in letters) for i in range(max(known) + 1)]
        second = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            second.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode())
        return pa.array(first, pa.binary()), pa.array(second, pa.binary())

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """The ids of each text by both tokenizers, the first of which gets a space in front."""
        kind, found = pa.list_(pa.int32()), ([pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.list_(pa.int32()))])
        for start in range(0, len(texts), AT_ONCE):
            part = texts[start : start + AT_ONCE]
            encoded = self.byte_level.encode_batch_fast([f" {t}" for t in part], add_special_tokens=False)
            found[0].append(pa.array([e.ids for e in encoded], kind))
            found[1].append(pa.array(self.pieces.encode(part, num_threads=1), kind))
        return pa.concat_arrays(found[0]), pa.concat_arrays(found[1])


def rebuilt(ids: pa.ListArray, vocabulary: pa.Array, texts: list[str]) -> list[bool]:
    """Whether the tokens' bytes, put together, are a space and the text."""
    tokens = vocabulary.take(ids.flatten())
    ends = np.append(0, np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False), dtype=np.int64))
    data = pc.binary_join(grouped(tokens, np.array([len(tokens)])), b"")[0].as_py()
    borders = ends[ids.offsets.to_numpy()].tolist()
    return [data[a:b] == b" " + t.encode() for a, b, t in zip(borders, borders[1:], texts)]


def ends(ids: pa.ListArray, vocabulary: pa.Array, name: str) -> pa.Table:
    """One row per token: its text, the byte at which it ends there, its number and id."""
    text, flat = ids.value_parent_indices(), ids.flatten()
    total = np.cumsum(pc.binary_length(vocabulary.take(flat)).to_numpy(zero_copy_only=False), dtype=np.int64)
    before = np.append(0, total)[ids.offsets.to_numpy()[:-1]]
    return pa.table({"text": text, "end": total - before[text.to_numpy()],
                     f"n_{name}": np.arange(len(flat)), name: flat})


def align(ids_a: pa.ListArray, ids_b: pa.ListArray, vocabularies: tuple[pa.Array, pa.Array]) -> pa.Table:
    """One row per link in order: text, ids a and b, and the group's ids ``a1,a2|b1``."""
    a, b = ends(ids_a, vocabularies[0], "a"), ends(ids_b, vocabularies[1], "b")
    links = a.join(b, ["text", "end"], join_type="inner", use_threads=False).combine_chunks().sort_by("n_a")

    def listed(ids: pa.ListArray, last: pa.ChunkedArray) -> pa.Array:
        borders = np.append(0, last.to_numpy() + 1).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(borders), ids.flatten().cast(pa.string())), ",")

    groups = pc.binary_join_element_wise(listed(ids_a, links["n_a"]), listed(ids_b, links["n_b"]), "|")
    return pa.table({"text": links["text"], "a": links["a"], "b": links["b"], "group": groups})


ALIGNED = "n_a long, n_b long, n_groups long, pairs array<long>, groups_sha256 string"
PAIR = 1 << 32  # a pair of ids in one number: a * PAIR + b


def grouped(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Flat values put into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), values)


class Aligner:
    """Aligns texts stretch by stretch and remembers the stretches of a task."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        # Per stretch: whether both tokenizers write it back, tokens of each, links.
        self.facts = np.zeros((0, 4), np.int64)
        self.pairs = pa.array([], pa.list_(pa.int64()))
        self.groups = pa.array([], pa.string())

    def _learn(self, texts: list[str]) -> None:
        ids = self.tokenizers.encode(texts)
        good = np.logical_and(*(rebuilt(i, v, texts) for i, v in zip(ids, self.tokenizers.vocabularies)))
        # Stretches that are not written back have no tokens.
        ids = [pc.if_else(pa.array(good), i, pa.scalar([], i.type)) for i in ids]
        sizes = [pc.list_value_length(i).to_numpy() for i in ids]
        links = align(*(grouped(i.flatten(), n) for i, n in zip(ids, sizes)), self.tokenizers.vocabularies)
        counts = np.bincount(links["text"].to_numpy(), minlength=len(texts))
        pairs = links["a"].to_numpy().astype(np.int64) * PAIR + links["b"].to_numpy()
        self.facts = np.concatenate([self.facts, np.stack([good, *sizes, counts], axis=1)])
        self.pairs = pa.concat_arrays([self.pairs, grouped(pa.array(pairs), counts)])
        groups = pc.binary_join(grouped(links["group"].combine_chunks(), counts), ";")
        self.groups = pa.concat_arrays([self.groups, groups])

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ALIGNED for a batch of texts."""
        if len(self.numbers) > MAX_STRETCHES:
            self._forget()
        number = self.numbers.__getitem__
        rows = [list(map(number, STRETCHES(t))) if t else [] for t in texts]
        if new := list(islice(self.numbers, len(self.facts), None)):
            self._learn(new)
        counts = np.array(list(map(len, rows)), np.int64)
        flat, text = np.fromiter(chain.from_iterable(rows), np.int64), np.repeat(np.arange(len(texts)), counts)
        bad = np.bincount(text, self.facts[flat, 0] == 0, len(texts)) > 0
        flat, text = flat[~bad[text]], text[~bad[text]]
        counts = np.bincount(text, minlength=len(texts))
        n_a, n_b, n_links = (np.bincount(text, self.facts[flat, k], len(texts)).astype(np.int64) for k in (1, 2, 3))
        lines = pc.binary_join(grouped(self.groups.take(pa.array(flat)), counts), ";").to_pylist()
        digests = [hashlib.sha256(line.encode()).hexdigest() if n else "" for line, n in zip(lines, n_a)]
        return [pa.array(n_a), pa.array(n_b), pa.array(n_links),
                grouped(self.pairs.take(pa.array(flat)).flatten(), n_links), pa.array(digests, pa.string())]


def read_tokenizers(folder: str) -> Tokenizers:
    with open(os.path.join(folder, FILES[0]), encoding="utf-8") as a, open(os.path.join(folder, FILES[1]), "rb") as b:
        return Tokenizers(json.dumps(json.load(a)), b.read())


def link_tokens(documents: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: token counts, linked pairs of ids in order, and a digest of the groups.

    The tokenizers' files in ``folder`` are read here and sent to the tasks.
    """
    tokenizers = documents.sparkSession.sparkContext.broadcast(read_tokenizers(folder))
    schema = T.StructType([T.StructField(doc_id, documents.schema[doc_id].dataType),
                           *T._parse_datatype_string(ALIGNED).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizers.value)
        for batch in batches:
            sizes = np.cumsum(np.array(pc.binary_length(batch.column(1)).fill_null(0), np.int64)) // BATCH_CHARS
            starts = [*np.flatnonzero(np.diff(sizes, prepend=-1)), batch.num_rows] if batch.num_rows else []
            for start, end in zip(starts, starts[1:]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *aligner.align(part.column(1).to_pylist())], names=schema.names)

    return documents.select(doc_id, text).mapInArrow(run, schema)


def pair_counts(linked: DataFrame) -> DataFrame:
    """(pair, count, best): how often each pair is linked, and whether no pair of its b is more often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts of several batches are put together before they leave the task.
        held = []
        for batch in batches:
            held.append(pa.table({"pair": batch.column(0).flatten()}).group_by("pair", use_threads=False).aggregate(
                [([], "count_all")]))
            if len(held) == 64:
                held = [merged(held)]
        if held:
            yield from merged(held).select(["pair", "count_all"]).to_batches()

    def merged(parts: list[pa.Table]) -> pa.Table:
        added = pa.concat_tables(parts).group_by("pair", use_threads=False).aggregate([("count_all", "sum")])
        return added.rename_columns(["pair", "count_all"] if added.column_names[0] == "pair" else ["count_all", "pair"])

    counts = linked.select("pairs").mapInArrow(run, "pair long, count_all long").groupBy("pair").agg(
        F.sum("count_all").alias("count"))
    counts = cut_lineage(counts.withColumn("b", F.col("pair") % PAIR))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    found = cut_lineage(counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best")))
    return F.broadcast(found) if found.limit(MOST_PAIRS + 1).count() <= MOST_PAIRS else found


def alignment_report(documents: DataFrame, folder: str) -> DataFrame:
    """Per document: tokens, groups and links, and how usual its links are in all documents.

    n_best counts the links whose pair is the most common one of its b (ties
    included), count_sum adds up the counts of all links.  Every row of
    ``documents`` gives one row, repeated ids too.
    """
    linked = cut_lineage(link_tokens(documents, folder).withColumn("row", F.monotonically_increasing_id()))
    links = linked.select("row", F.explode("pairs").alias("pair"))
    usual = links.join(pair_counts(linked), "pair").groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    found = linked.drop("pairs").join(usual, "row", "left")
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
