"""Toxicity scores from compression distance to toxic and to ordinary text.

One zstandard dictionary is trained on toxic text and one on ordinary text.  A
window of a text is suspect if the toxic dictionary compresses it in clearly
fewer bytes than the ordinary one; how many fewer is calibrated on labelled
texts.  The score is the share of toxic texts among labelled ones with as many
suspect windows, each class weighing as much as it does among all labels.  A window is one word, in lower case and without punctuation,
so that every distinct window of a slice of the corpus is compressed only once.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, islice, product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Labelled texts that a model is fitted on, of each class at most.
MAX_TEXTS = 2000
DICTIONARY_BYTES = 16384
# Evidence that a word belongs to toxic text: log-likelihood ratio, and how much
# more common the word is there.
LEAST_EVIDENCE, LEAST_RATIO = 25.0, 5.0
# Marks around a word, in the dictionaries and in windows, and frames that both
# dictionaries hold: every window starts and ends alike and is long enough for
# zstandard to compress.  No text contains their bytes in this order.
BEGIN, END = "\x01", "\x02"
LEAD, TAIL = bytes(range(3, 27)), bytes(range(128, 152))
# Suspect windows of a text are counted up to here.
MOST_COUNTED = 3
MAX_WINDOWS = 500_000

WINDOWS = re.compile(r"[^\W\d_]+").findall


def windows(text: str) -> list[str]:
    return WINDOWS(text.lower())


def _parts(word: str) -> list[str]:
    """A framed word and its beginnings, which compounds and inflected forms share."""
    return [BEGIN + word + END, *(BEGIN + word[:n] for n in range(4, min(7, len(word))))]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # This strategy finds every match, and it stores the few letters that no match
    # covers as they are, so that even a short match shows in the length.
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=zstandard.STRATEGY_LAZY2,
        min_match=4, window_log=17, hash_log=16, chain_log=16, search_log=6,
        write_content_size=0, write_dict_id=0,
    )
    content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def train_dictionary(counts: Counter) -> bytes:
    """Dictionary content for text with these counts of framed words: what
    zstandard's training selects from it, then its most frequent words in full."""
    words = [w for w, n in sorted(counts.items()) for _ in range(min(n, 50))]
    random.Random(7).shuffle(words)
    samples = ["".join(words[i : i + 8]).encode() for i in range(0, len(words), 8)]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples[:25_000], k=32, d=6, level=1)
        content = trained.as_bytes()
    except zstandard.ZstdError:  # too few samples to select from
        content = b""
    common = sorted(counts, key=lambda w: (-counts[w], w))
    whole = b""
    for word in common:
        if len(whole) > DICTIONARY_BYTES:
            break
        whole = word.encode() + whole
    return content + whole + TAIL + LEAD


@dataclass
class ToxicityModel:
    """Two dictionaries, the thresholds of a suspect window, and the score for
    each number of suspect windows."""

    toxic: bytes = LEAD
    ordinary: bytes = LEAD
    least_bytes: int = 1
    least_share: float = 0.0
    scores: list[float] = field(default_factory=lambda: [0.0] * (MOST_COUNTED + 1))

    def distances(self) -> Callable[[str], tuple[int, int]]:
        """A function of a window: bytes that the toxic dictionary saves over the
        ordinary one, and bytes that the ordinary one needs."""
        toxic, ordinary = _compressor(self.toxic).compress, _compressor(self.ordinary).compress
        empty_toxic, empty_ordinary = len(toxic(LEAD + TAIL)), len(ordinary(LEAD + TAIL))

        def lengths(window: str) -> tuple[int, int]:
            data = LEAD + f"{BEGIN}{window}{END}".encode() + TAIL
            need = len(ordinary(data)) - empty_ordinary
            return need - (len(toxic(data)) - empty_toxic), need

        return lengths

    def is_suspect(self, saved: int, need: int) -> bool:
        return saved >= self.least_bytes and saved >= self.least_share * need


def _sketch(words: list[str]) -> list[tuple[int, int]]:
    """Min-hashes of the text's word triples; near copies share some."""
    joined = [" ".join(words[i : i + 3]).encode() for i in range(max(1, len(words) - 2))]
    hashes = np.fromiter(map(zlib.crc32, joined), np.uint64, len(joined))
    factors = (2654435761, 40503, 2246822519, 3266489917)
    return [(i, int((hashes * np.uint64(f) % np.uint64(4294967291)).min())) for i, f in enumerate(factors)]


def fit(texts: list[tuple[str, int]], weights: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Learn from (text, 1 if toxic else 0).

    ``weights`` says how many texts each ordinary and each toxic one stands for.
    Without texts of both classes every score is 0.  Of near copies only the
    first counts, so that a copied text does not make its own words telling.
    """
    seen, sets = set(), []
    for text, label in texts:
        words = windows(text)
        sketch = _sketch(words)
        if seen.isdisjoint(sketch):
            sets.append((set(words), label))
        seen.update(sketch)
    n = Counter(label for _, label in sets)
    if not n[0] or not n[1]:
        return ToxicityModel()
    counts = {0: Counter(), 1: Counter()}
    for words, label in sets:
        counts[label].update(set(chain.from_iterable(map(_parts, words))))
    share = n[1] / (n[0] + n[1])
    ordinary_weight, toxic_weight = weights
    true_share = n[1] * toxic_weight / (n[0] * ordinary_weight + n[1] * toxic_weight)

    def telling(word: str) -> bool:
        a, b = counts[1][word], counts[0][word]
        if a * n[0] <= LEAST_RATIO * b * n[1]:
            return False
        evidence = a * math.log(a / ((a + b) * share))
        if b:
            evidence += b * math.log(b / ((a + b) * (1 - share)))
        return 2 * evidence >= LEAST_EVIDENCE

    # Toxic texts consist mostly of ordinary words; the toxic dictionary learns
    # from what ordinary texts hardly ever say.
    toxic = Counter({w: c for w, c in counts[1].items() if telling(w)})
    if not toxic:
        return ToxicityModel(scores=[true_share if true_share < 0.5 else 0.0] * (MOST_COUNTED + 1))
    ordinary = Counter({w: c for w, c in counts[0].items() if w not in toxic})
    model = ToxicityModel(train_dictionary(toxic), train_dictionary(ordinary))
    lengths = model.distances()
    found = {w: lengths(w) for w in set().union(*(words for words, _ in sets))}
    labels = np.array([label for _, label in sets])
    weight = np.where(labels == 1, toxic_weight, ordinary_weight)
    best = -1.0
    for least_bytes, least_share in product((1, 2, 3, 4), (0.0, 0.2, 0.3, 0.4, 0.5, 0.6)):
        trial = ToxicityModel(model.toxic, model.ordinary, least_bytes, least_share)
        suspect = {w for w, d in found.items() if trial.is_suspect(*d)}
        counted = np.array([min(MOST_COUNTED, len(words & suspect)) for words, _ in sets])
        right = float(np.average((counted > 0) == labels, weights=weight))
        if right > best:
            best = right
            # One more text of the sample's mix keeps small counts from certainty.
            bins = np.arange(MOST_COUNTED + 1)[:, None] == counted
            toxic_sum = toxic_weight * (bins[:, labels == 1].sum(axis=1) + share)
            ordinary_sum = ordinary_weight * (bins[:, labels == 0].sum(axis=1) + 1 - share)
            trial.scores = np.maximum.accumulate(toxic_sum / (toxic_sum + ordinary_sum)).tolist()
            model = trial
    return model


def fit_on_sample(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
    label: str = "toxic", max_texts: int = MAX_TEXTS,
) -> ToxicityModel:
    """Fit on at most ``max_texts`` labelled texts of each class.

    The labels are sampled by a hash of the id, and only the texts of the sample
    are looked up; they are all that reaches the driver.  Both classes are counted
    over all labels, so that scores do not depend on how much was left out.
    """
    ids = labels.select(doc_id, F.col(label).cast("int").alias("label")).distinct()
    chosen = reduce(DataFrame.unionByName, (
        ids.filter(F.col("label") == k).orderBy(F.xxhash64(doc_id), doc_id).limit(max_texts) for k in (0, 1)
    ))
    counts = {r["label"]: r["count"] for r in ids.groupBy("label").count().collect()}
    weights = tuple(max(1.0, counts.get(k, 0) / max_texts) for k in (0, 1))
    # At most twice max_texts ids, so that the texts need no shuffle.
    found = documents.select(doc_id, text).join(F.broadcast(chosen), doc_id)
    rows = found.select(doc_id, F.coalesce(text, F.lit("")), "label").collect()
    return fit([(body, k) for _, body, k in sorted(rows)], weights)


class Scorer:
    """Counts suspect windows, compressing each distinct window once."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.lengths = model.distances()
        self.scores = np.array(model.scores)
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.suspect = np.empty(0, bool)

    def score(self, texts: list[str]) -> np.ndarray:
        if len(self.numbers) > MAX_WINDOWS:
            self._forget()
        number = self.numbers.__getitem__
        rows = [np.array(list(set(map(number, windows(t)))), np.int64) for t in texts]
        new = islice(self.numbers, len(self.suspect), None)
        judged = [self.model.is_suspect(*self.lengths(w)) for w in new]
        self.suspect = np.append(self.suspect, np.array(judged, bool))
        counted = [min(MOST_COUNTED, int(self.suspect[row].sum())) for row in rows]
        return self.scores[np.array(counted, np.int64)]


def with_score(
    df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score",
    keep: list[str] | None = None,
) -> DataFrame:
    """Columns ``keep`` (default: all) and ``out``, the toxicity from 0 to 1.

    Whole texts count.  A null or empty text scores as one without suspect
    windows.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c != out]
    schema = T.StructType([*df.select(keep).schema.fields, T.StructField(out, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for i in range(0, batch.num_rows, 2048):
                part = batch.slice(i, 2048)
                scores = scorer.score([t or "" for t in part.column(len(keep)).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(scores)], names=schema.names
                )

    return df.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)
