"""Text quality from a conditional random field over the lines of a document.

A linear chain labels every line good or bad.  Evidence for a line comes from its
own features and from those of the lines before and after it; a further weight
says how strongly neighbouring labels agree.  Forward-backward gives each line's
probability of being good, and their mean, weighted by line length, is turned
into the document's score by a curve fitted on labelled documents.

Features are counts and shares of characters and words, cut into bins; none
depends on a language.  Labels exist for whole documents only, so in training
every line carries its document's label.  A null text counts as an empty one,
which is a single empty line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labelled documents that a model is fitted on: of each class at most, and the
# longest in characters.
MAX_TEXTS = 3000
MAX_CHARS = 100_000
BINS = 12
ROUNDS, RATE = 150, 0.05
PENALTY, AGREEMENT_PENALTY = 1e-3, 1e-2
# Characters that are scored at once; a longer text is scored alone.
BATCH_CHARS = 2_000_000

LETTER, CAPITAL, DIGIT, SPACE, STOP, SYMBOL = range(6)
KINDS = np.full(256, SYMBOL, np.uint8)
KINDS[128:] = LETTER  # parts of letters beyond ASCII
for kind, members in {
    LETTER: b"abcdefghijklmnopqrstuvwxyz", CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", DIGIT: b"0123456789",
    SPACE: b" \t\r\n\x0b\x0c", STOP: b".,;:!?'\"()-",
}.items():
    KINDS[list(members)] = kind


@dataclass
class Lines:
    """Lines of several texts: features per line, lengths in bytes, and lines per text."""

    features: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def read_lines(texts: list[str]) -> Lines:
    """The features of every line of every text."""
    lines, counts, words = [], [], []
    for text in texts:
        own, seen = text.split("\n"), set()
        counts.append(len(own))
        for line in own:
            found = line.split()
            words.append((len(found), len(set(found)), line in seen, line[-1:] in ".!?" and line != ""))
            seen.add(line)
        lines += own
    data = np.frombuffer("\n".join([*lines, ""]).encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    sizes = ends - starts
    kinds = KINDS[data]
    kinds[ends] = len(KINDS) - 1
    per_kind = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)], axis=1)
    n_words, distinct, repeated, stopped = np.array(words, float).T
    features = np.column_stack([
        per_kind / np.maximum(sizes, 1)[:, None],
        np.log1p(sizes), np.log1p(n_words), distinct / np.maximum(n_words, 1), np.log1p(n_words - distinct),
        sizes / np.maximum(n_words, 1), repeated, stopped,
    ])
    return Lines(features, sizes, np.array(counts))


@dataclass
class QualityModel:
    """Bin borders per feature, evidence per (neighbour, feature, bin), agreement and score curve."""

    borders: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    agreement: float = 0.0
    slope: float = 0.0
    offset: float = 0.0

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, features[:, f], side="right") for f, b in enumerate(self.borders)], axis=1)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of being good per text."""
        if not self.borders:
            return np.full(len(texts), float(logistic(np.array(self.offset))))
        lines = read_lines(texts)
        near = neighbours(lines.counts)
        evidence = line_evidence(self.bins(lines.features), near, self.weights) + self.bias
        good, _ = marginals(evidence, lines.counts, self.agreement)
        return logistic(self.slope * document_logit(good, lines) + self.offset)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def neighbours(counts: np.ndarray) -> np.ndarray:
    """Per line: its own number, the one before and the one after in its text, -1 if there is none."""
    own = np.arange(counts.sum())
    ends = np.cumsum(counts)
    before, after = own - 1, own + 1
    before[ends - counts] = -1
    after[ends - 1] = -1
    return np.stack([own, before, after])


def line_evidence(bins: np.ndarray, near: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-odds of good per line from its own and its neighbours' features alone."""
    columns = np.arange(bins.shape[1])
    total = np.zeros(len(bins))
    for other, w in zip(near, weights):
        total += np.where(other >= 0, w[columns, bins].sum(axis=1)[other], 0.0)
    return total


def marginals(evidence: np.ndarray, counts: np.ndarray, agreement: float) -> tuple[np.ndarray, np.ndarray]:
    """Per line: the probability of good, and of having the label of the line before it.

    Two labels need one number per message: the log-odds.  Texts are run side by
    side, longest first, one line of each per step.
    """
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")

    def passed(x):
        return np.logaddexp(x + agreement, 0) - np.logaddexp(x, agreement)

    forward, backward = np.zeros(len(evidence)), np.zeros(len(evidence))
    for t, n in enumerate(active):
        at = starts[:n] + t
        forward[at] = evidence[at] + (passed(forward[at - 1]) if t else 0.0)
    for t, n in enumerate(active[1:], 1):
        at = starts[:n] + sizes[:n] - 1 - t
        backward[at] = passed(backward[at + 1] + evidence[at + 1])
    good = logistic(forward + backward)
    first = np.zeros(len(evidence), bool)
    first[starts] = True
    a, b = np.roll(forward, 1), evidence + backward
    same = logistic(agreement + np.logaddexp(a + b, 0) - np.logaddexp(a, b))
    return good, np.where(first, 1.0, same)


def document_logit(good: np.ndarray, lines: Lines) -> np.ndarray:
    """Log-odds of the mean line, longer lines weighing more."""
    starts = np.cumsum(lines.counts) - lines.counts
    weight = lines.sizes + 1.0
    mean = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
    return np.log(np.clip(mean, 1e-6, 1)) - np.log(np.clip(1 - mean, 1e-6, 1))


def fit(texts: list[str], labels: list[int], class_weights: tuple[float, float] = (1.0, 1.0)) -> QualityModel:
    """Fit on texts labelled 0 or 1; ``class_weights`` says how many texts each one stands for.

    The likelihood of each text counts once however many lines it has.  Without
    texts of both classes all scores are one half, or close to the class that there is.
    """
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        return QualityModel([], np.zeros((3, 0, BINS)), offset=0.0 if not labels else 4.0 if labels[0] else -4.0)
    lines = read_lines(texts)
    n_features = lines.features.shape[1]
    shares = np.arange(1, BINS) / BINS
    model = QualityModel([np.unique(np.quantile(lines.features[:, f], shares)) for f in range(n_features)],
                         np.zeros((3, n_features, BINS)))
    bins, near = model.bins(lines.features), neighbours(lines.counts)
    cells = bins + np.arange(n_features) * BINS
    # A text's weight is shared by its lines.
    weight = np.repeat(1.0 / lines.counts / len(texts), lines.counts)
    label = np.repeat(y, lines.counts)
    parameters = np.zeros(model.weights.size + 2)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    penalty = np.append(np.full(model.weights.size + 1, PENALTY), AGREEMENT_PENALTY)
    for step in range(1, ROUNDS + 1):
        weights = parameters[:-2].reshape(model.weights.shape)
        good, same = marginals(line_evidence(bins, near, weights) + parameters[-2], lines.counts, parameters[-1])
        missing = (label - good) * weight
        slopes = []
        for other in near:
            rows = np.flatnonzero(other >= 0)
            pulled = np.bincount(other[rows], missing[rows], len(bins))
            slopes.append(np.bincount(cells.ravel(), np.repeat(pulled, n_features), n_features * BINS))
        slope = np.concatenate([*slopes, [missing.sum(), ((1 - same) * weight).sum()]]) - penalty * parameters
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        parameters += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights, model.bias, model.agreement = (
        parameters[:-2].reshape(model.weights.shape), float(parameters[-2]), float(parameters[-1]))
    good, _ = marginals(line_evidence(bins, near, model.weights) + model.bias, lines.counts, model.agreement)
    model.slope, model.offset = fit_curve(document_logit(good, lines), y, np.where(y == 1, class_weights[1], class_weights[0]))
    return model


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through labelled points, by Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    weight = weight / weight.sum()
    at = np.zeros(2)
    for _ in range(50):
        p = logistic(design @ at)
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2)
        at = at + np.clip(np.linalg.solve(hessian, design.T @ (weight * (y - p)) - 1e-4 * at), -1, 1)
    return float(at[0]), float(at[1])


def fit_on_sample(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    max_texts: int = MAX_TEXTS, max_chars: int = MAX_CHARS,
) -> QualityModel:
    """Fit on at most ``max_texts`` labelled texts of each class, none longer than ``max_chars``.

    Labels are sampled by a hash of the id; both classes are counted over all
    labels, so that scores don't depend on how much was left out.
    """
    ids = labels.select(doc_id, F.col(label).cast("int").alias("label")).filter("label in (0, 1)").distinct()
    chosen = reduce(DataFrame.unionByName, (
        ids.filter(F.col("label") == k).orderBy(F.xxhash64(doc_id), doc_id).limit(max_texts) for k in (0, 1)))
    counts = {r["label"]: r["count"] for r in ids.groupBy("label").count().collect()}
    # At most twice max_texts ids, so that the texts need no shuffle.
    found = documents.select(doc_id, F.coalesce(text, F.lit("")).alias("text")).filter(
        F.length("text") <= max_chars).join(F.broadcast(chosen), doc_id)
    rows = sorted(tuple(r) for r in found.select(doc_id, "text", "label").collect())
    weights = tuple(max(1.0, counts.get(k, 0) / max_texts) for k in (0, 1))
    return fit([t for _, t, _ in rows], [k for _, _, k in rows], weights)


def with_quality(df: DataFrame, model: QualityModel, text: str = "text", out: str = "score",
                 keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` (default: all) and ``out``, the probability of good quality of the whole text."""
    keep = [c for c in (df.columns if keep is None else keep) if c != out]
    schema = T.StructType([*df.select(keep).schema.fields, T.StructField(out, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            groups = np.cumsum(np.array(pc.binary_length(texts).fill_null(0))) // BATCH_CHARS
            starts = [*np.flatnonzero(np.diff(groups, prepend=-1)), batch.num_rows] if batch.num_rows else []
            for start, end in zip(starts, starts[1:]):
                scores = model.score([t or "" for t in texts.slice(start, end - start).to_pylist()])
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores)], names=schema.names)

    return df.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)
