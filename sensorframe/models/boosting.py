"""Gradient-boosted trees for three classes, many models fitted together.

Each round grows one tree per class on the gradient of the softmax log loss.
A tree is grown level by level from histograms: features are cut into bins
once, and the sums of gradients and second derivatives per (open node, feature,
bin) hold all that the choice of a split needs.  A split's gain and a leaf's
value include an L1 and an L2 penalty on leaf values:

    value = -soft(G, l1) / (H + l2),   score = soft(G, l1) ** 2 / (H + l2),
    gain  = (score(left) + score(right) - score(parent)) / 2

Rows without a value of the split's feature follow the side that gains more.

All models of one call (classes, folds and settings) share the binned rows, of
about 60 bytes each.  A table of at most ``ROWS_PER_TASK`` rows is handed to
the tasks, and each task fits some of the models.  A larger table stays spread
over the executors, and each tree level is one aggregation that serves all
models; only chosen splits reach the driver.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_CLASSES = 3
BORDERS = 62                # bins of a feature: one for missing values and at most 63 others
ROWS_PER_TASK = 400_000     # beyond that, a job per tree level takes less time than one task
CHECKPOINT_ROUNDS = 20      # a spread fit cuts its lineage this often
BLOCK_ROWS = 20_000         # rows that are binned and added up at a time
JOINT_BINS = BORDERS + 2    # features with at most so many combinations of bins are added up together
PROB_FLOOR = 1e-15
GRAIN = 2.0 ** -26          # sums of up to 2 ** 26 rows stay exact
LEAST_GAIN = 1e-9
LEAST_WEIGHT = 1e-6         # a side below this sum of second derivatives holds no rows


class Setting(NamedTuple):
    """How one model is grown; ``held_out`` names the fold that it doesn't see."""

    depth: int = 7
    trees: int = 200
    rate: float = 0.3
    l1: float = 0.0
    l2: float = 1.0
    min_weight: float = 1.0
    held_out: int | None = None


class Block(NamedTuple):
    """Binned rows, one line of ``bins`` per feature: bin 0 is a missing value,
    bin b + 1 lies at or below border b.

    ``starts`` numbers the bins of all features in one line, ``joint`` has the
    bins again with narrow features joined (see :func:`joint_widths`).
    """

    bins: np.ndarray
    joint: np.ndarray
    starts: np.ndarray
    label: np.ndarray
    fold: np.ndarray

    def take(self, rows: np.ndarray) -> Block:
        return Block(self.bins.take(rows, axis=1), self.joint.take(rows, axis=1), self.starts, self.label[rows],
                     self.fold[rows])


@dataclass
class Tree:
    """Nodes in level order; ``open`` lists those that may still be split."""

    feature: np.ndarray = field(default_factory=lambda: np.full(1, -1, np.int32))
    border: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    missing_left: np.ndarray = field(default_factory=lambda: np.zeros(1, bool))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(1))
    open: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    levels: int = 0

    def step(self, bins: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The nodes one level below ``at``; rows in a leaf stay there."""
        leaf = self.feature < 0
        # The bins of the left side are one range, which starts at 0 if missing values go left.
        low = np.where(leaf | self.missing_left, 0, 1)
        span = np.where(leaf, 255, self.border + 1 - low).astype(np.uint8)
        left = np.where(leaf, np.arange(len(leaf)), self.left)
        cells = np.where(leaf, 0, self.feature).astype(np.int64).take(at)
        cells *= bins.shape[1]
        cells += np.arange(len(at))
        beyond = bins.ravel().take(cells) - low.astype(np.uint8).take(at) > span.take(at)
        return left.take(at) + beyond

    def place(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row has come to."""
        at = np.zeros(bins.shape[1], np.int64)
        for _ in range(self.levels):
            at = self.step(bins, at)
        return at


def soft(g: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - l1, 0.0)


def gradients(block: Block, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the log loss per class and row.

    They are multiples of ``GRAIN``, so that their sums are exact and don't
    depend on how rows are spread over tasks.
    """
    p = probabilities(margins).T
    g = p - (block.label == np.arange(N_CLASSES)[:, None])
    return np.round(g / GRAIN) * GRAIN, np.maximum(np.round(p * (1.0 - p) / GRAIN), 1.0) * GRAIN


def probabilities(margins: np.ndarray) -> np.ndarray:
    e = np.exp(margins - margins.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def histogram(block: Block, slot: np.ndarray, n_slots: int, g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Sums of ``g`` and ``h`` per slot and bin of each feature; rows of slot -1 don't count.

    Each line of joint bins takes one pass over the rows.  It has few cells, so
    that they stay in the processor's cache whatever the number of rows.
    """
    out = np.empty((2, n_slots, block.starts[-1]))
    joint = block.joint
    if slot.size and slot.min() < 0:
        rows = np.flatnonzero(slot >= 0)
        joint, slot, g, h = joint.take(rows, axis=1), slot[rows], g[rows], h[rows]
    first, cells = slot * JOINT_BINS, np.empty(len(slot), np.int64)
    at = 0
    for bins, widths in zip(joint, joint_widths(tuple(block.starts.tolist()))):
        np.add(first, bins, out=cells)
        end = at + sum(widths)
        for sums, x in zip(out, (g, h)):
            found = np.bincount(cells, x, n_slots * JOINT_BINS).reshape(n_slots, JOINT_BINS)
            sums[:, at:end] = found[:, :end - at] if len(widths) == 1 else found @ bins_within(widths)
        at = end
    return out


@lru_cache
def joint_widths(starts: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Numbers of bins of neighbouring features that have at most ``JOINT_BINS`` combinations of them."""
    joint = [()]
    for width in np.diff(starts).tolist():
        if math.prod(joint[-1]) * width > JOINT_BINS:
            joint.append(())
        joint[-1] += (width,)
    return joint


def joint_bins(bins: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One line per entry of ``joint_widths``: the number of each row's combination of bins."""
    rest = iter(bins)
    return np.stack([np.ravel_multi_index(tuple(itertools.islice(rest, len(widths))), widths).astype(np.uint8)
                     for widths in joint_widths(tuple(starts.tolist()))])


@lru_cache
def bins_within(widths: tuple[int, ...]) -> np.ndarray:
    """Per combination of bins a line with a 1 for the bin of each feature, features side by side."""
    bins = np.unravel_index(np.arange(np.prod(widths)), widths)
    ones = np.concatenate([np.eye(width)[b] for width, b in zip(widths, bins)], axis=1)
    return np.pad(ones, ((0, JOINT_BINS - len(ones)), (0, 0)))


def slots_of(tree: Tree, nodes: np.ndarray) -> np.ndarray:
    """Per node of the tree its place in ``nodes``, or -1."""
    slots = np.full(len(tree.feature), -1)
    slots[nodes] = np.arange(len(nodes))
    return slots


def open_histogram(tree: Tree, block: Block, at: np.ndarray, parents: np.ndarray, g: np.ndarray,
                   h: np.ndarray) -> np.ndarray:
    """The sums of the open nodes, from those of the nodes last split.

    Only the rows of each pair's smaller child are added up; the other child
    has the rest of its parent's sums.
    """
    first = len(tree.feature) - 2 * parents.shape[1]
    pairs = np.unique((tree.open - first) // 2)
    sizes = np.bincount(at, minlength=len(tree.feature))[first:].reshape(-1, 2)[pairs]
    smaller = sizes.argmin(axis=1)
    counted = histogram(block, slots_of(tree, first + 2 * pairs + smaller)[at], len(pairs), g, h)
    pair, side = np.searchsorted(pairs, (tree.open - first) // 2), (tree.open - first) % 2
    own = (side == smaller[pair])[:, None]
    return np.where(own, counted[:, pair], parents[:, pairs[pair]] - counted[:, pair])


class Splits(NamedTuple):
    """Per open node: its own sums and its best split, whose gain is 0 where none helps."""

    total: np.ndarray
    feature: np.ndarray
    border: np.ndarray
    missing_left: np.ndarray
    gain: np.ndarray
    left: np.ndarray


def score(sums: np.ndarray, s: Setting) -> np.ndarray:
    return np.maximum(np.abs(sums[0]) - s.l1, 0.0) ** 2 / np.maximum(sums[1] + s.l2, PROB_FLOOR)


def best_splits(hist: np.ndarray, starts: np.ndarray, s: Setting) -> Splits:
    """The split of highest gain per open node; ties go to the first feature and lowest border."""
    feature_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    missing = hist[:, :, starts[:-1]]
    total = hist[:, :, :starts[1]].sum(axis=2)
    running = np.cumsum(hist, axis=2)
    present = running - running[:, :, starts[:-1]][:, :, feature_of]
    least = max(s.min_weight, LEAST_WEIGHT)
    nodes = np.arange(hist.shape[1])

    def best(left):
        right = total[:, :, None] - left
        gain = (score(left, s) + score(right, s) - score(total, s)[:, None]) / 2
        gain = np.where((left[1] >= least) & (right[1] >= least), gain, 0.0)
        cell = gain.argmax(axis=1)
        return gain[nodes, cell], cell, left[:, nodes, cell]

    gain, cell, left = best(present)
    missing_left = np.zeros(len(nodes), bool)
    if missing[1].any():
        other_gain, other_cell, other_left = best(present + missing[:, :, feature_of])
        missing_left = other_gain > gain
        gain, cell = np.where(missing_left, other_gain, gain), np.where(missing_left, other_cell, cell)
        left = np.where(missing_left, other_left, left)
    feature = feature_of[cell]
    return Splits(total, feature, cell - starts[feature] - 1, missing_left, np.where(gain > LEAST_GAIN, gain, 0.0), left)


def grow(tree: Tree, found: Splits, s: Setting) -> None:
    """Split the open nodes that gain from it; children heavy enough to be split are open next."""
    def value(sums):
        return -s.rate * soft(sums[0], s.l1) / np.maximum(sums[1] + s.l2, PROB_FLOOR)

    if len(tree.feature) == 1:
        tree.value[0] = value(found.total)[0]
    split = np.flatnonzero(found.gain > 0)
    at, size = tree.open[split], len(tree.feature)
    tree.feature[at], tree.border[at] = found.feature[split], found.border[split]
    tree.missing_left[at], tree.gain[at] = found.missing_left[split], found.gain[split]
    tree.left[at] = size + 2 * np.arange(len(split))
    left = found.left[:, split]
    children = np.stack([left, found.total[:, split] - left], axis=2).reshape(2, -1)
    new = children.shape[1]
    tree.feature = np.append(tree.feature, np.full(new, -1, np.int32))
    tree.border = np.append(tree.border, np.zeros(new, np.int32))
    tree.missing_left = np.append(tree.missing_left, np.zeros(new, bool))
    tree.left = np.append(tree.left, np.zeros(new, np.int32))
    tree.gain = np.append(tree.gain, np.zeros(new))
    tree.value = np.append(tree.value, value(children))
    tree.open = size + np.flatnonzero(children[1] >= 2 * max(s.min_weight, LEAST_WEIGHT))
    tree.levels += len(split) > 0


def loss_sum(block: Block, margins: np.ndarray) -> np.ndarray:
    """Summed log loss and number of rows."""
    p = probabilities(margins)[np.arange(len(block.label)), block.label]
    return np.array([-np.log(np.maximum(p, PROB_FLOOR)).sum(), len(p)])


class Fitted(NamedTuple):
    """Trees per round and class, and (loss sum, rows) of the held-out fold by number of trees."""

    rounds: list
    losses: dict


def unchanged(trees: list[Tree]) -> bool:
    """Whether a round moved nothing: every later round would then be the same."""
    return all(len(t.value) == 1 and t.value[0] == 0 for t in trees)


def grow_whole(block: Block, g: np.ndarray, h: np.ndarray, s: Setting) -> tuple[Tree, np.ndarray]:
    """A tree grown on rows that one task holds, and the node of each row."""
    tree, at = Tree(), np.zeros(len(block.label), np.int64)
    sums = histogram(block, at, 1, g, h)
    for level in range(s.depth):
        found = best_splits(sums, block.starts, s)
        grow(tree, found, s)
        if not (found.gain > 0).any():
            break
        at = tree.step(block.bins, at)
        if not len(tree.open) or level + 1 == s.depth:
            break
        sums = open_histogram(tree, block, at, sums[:, found.gain > 0], g, h)
    return tree, at


def fit_whole(block: Block, s: Setting, marks: tuple[int, ...]) -> Fitted:
    """Fit one model on rows that one task holds."""
    unseen = block.fold == s.held_out if s.held_out is not None else np.zeros(len(block.fold), bool)
    held, block = block.take(np.flatnonzero(unseen)), block.take(np.flatnonzero(~unseen))
    margins, held_margins = (np.zeros((len(b.label), N_CLASSES)) for b in (block, held))
    rounds, losses, still = [], {}, False
    for r in range(s.trees):
        if not still:
            trees = []
            for c, (g, h) in enumerate(zip(*gradients(block, margins))):
                tree, at = grow_whole(block, g, h, s)
                margins[:, c] += tree.value[at]
                if marks:
                    held_margins[:, c] += tree.value[tree.place(held.bins)]
                trees.append(tree)
            still = unchanged(trees)
        if marks:
            if r + 1 in marks:
                losses[r + 1] = loss_sum(held, held_margins)
        else:
            rounds.append(trees)
    return Fitted(rounds, losses)


def fit_spread(blocks, starts: np.ndarray, settings: list[Setting], marks: tuple[int, ...]) -> list[Fitted]:
    """Fit all models on spread rows (an RDD of blocks): one aggregation per tree level.

    The class scores of the rows so far are kept beside them.  The first
    aggregation of a round moves them on by the trees of the round before, for
    all rows, and only then are the older ones given up.
    """
    out = [Fitted([], {}) for _ in settings]
    state = blocks.map(lambda b: (b, np.zeros((len(settings), len(b.label), N_CLASSES)))).persist(
        StorageLevel.MEMORY_AND_DISK)
    before = None

    def given_up(old):
        if old is not None:
            old.unpersist()

    for r in range(max(s.trees for s in settings)):
        live = [j for j, s in enumerate(settings) if r < s.trees]
        trees = {(j, c): Tree() for j in live for c in range(N_CLASSES)}
        for level in range(max(settings[j].depth for j in live)):
            growing = {k: t for k, t in trees.items() if level < settings[k[0]].depth and len(t.open)}
            if not growing:
                break

            def sums(part, growing=growing):
                found = {}
                for block, margins in part:
                    for j in sorted({j for j, _ in growing}):
                        g, h = gradients(block, margins[j])
                        for c in range(N_CLASSES):
                            if (tree := growing.get((j, c))) is None:
                                continue
                            slot = slots_of(tree, tree.open)[tree.place(block.bins)]
                            if settings[j].held_out is not None:
                                slot[block.fold == settings[j].held_out] = -1
                            own = histogram(block, slot, len(tree.open), g[c], h[c])
                            found[j, c] = found[j, c] + own if (j, c) in found else own
                return found.items()

            found = state.mapPartitions(sums).reduceByKey(np.add, min(len(growing), blocks.getNumPartitions())).map(
                lambda kv: (kv[0], best_splits(kv[1], starts, settings[kv[0][0]]))).collectAsMap()
            for key, tree in growing.items():
                grow(tree, found[key], settings[key[0]])
            given_up(before)
            before = None

        def advance(rows, trees=trees):
            block, margins = rows
            margins = margins.copy()
            for (j, c), tree in trees.items():
                margins[j, :, c] += tree.value[tree.place(block.bins)]
            return block, margins

        before, state = state, state.map(advance).persist(StorageLevel.MEMORY_AND_DISK)
        if (r + 1) % CHECKPOINT_ROUNDS == 0:
            state.checkpoint()
            state.count()
        if r + 1 in marks:
            def held_out_losses(rows):
                block, margins = rows
                unseen = [np.flatnonzero(block.fold == s.held_out) for s in settings]
                return np.stack([loss_sum(block.take(u), m[u]) for u, m in zip(unseen, margins)])

            for j, loss in enumerate(state.map(held_out_losses).reduce(np.add)):
                if r < settings[j].trees:
                    out[j].losses[r + 1] = loss
        if not marks:
            for j in live:
                out[j].rounds.append([trees[j, c] for c in range(N_CLASSES)])
    given_up(before)
    state.unpersist()
    return out


def feature_borders(rows: DataFrame, n_features: int) -> list[np.ndarray]:
    """Ascending borders between the bins of each feature, from its quantiles."""
    columns = [F.col("features")[i].alias(f"f{i}") for i in range(n_features)]
    values = rows.select(*[F.when(~F.isnan(c), c).alias(f"f{i}") for i, c in enumerate(columns)])
    shares = [(i + 1) / (BORDERS + 1) for i in range(BORDERS)]
    found = values.approxQuantile(values.columns, shares, 1 / (4 * BORDERS))
    return [np.unique(np.array(q, float)) for q in found]


def bin_starts(borders: list[np.ndarray]) -> np.ndarray:
    """Where each feature's bins start: one for missing values, one below each border, one above all."""
    return np.cumsum([0] + [len(edges) + 2 for edges in borders])


def to_block(features: np.ndarray, label, fold, borders: list[np.ndarray]) -> Block:
    bins = np.zeros(features.shape[::-1], np.uint8)
    for f, edges in enumerate(borders):
        x = features[:, f]
        bins[f] = np.where(np.isnan(x), 0, np.searchsorted(edges, x, side="left") + 1)
    starts = bin_starts(borders)
    return Block(bins, joint_bins(bins, starts), starts, np.asarray(label, np.int8), np.asarray(fold, np.int64))


def blocks_of(borders: list[np.ndarray]):
    """A partition function that turns rows into blocks of at most ``BLOCK_ROWS`` rows."""
    def convert(rows):
        while held := list(itertools.islice(rows, BLOCK_ROWS)):
            features, label, fold = zip(*held)
            yield to_block(np.array(features, float).reshape(len(held), len(borders)), label, fold, borders)

    return convert


def joined(blocks: list[Block]) -> Block:
    return Block(np.concatenate([b.bins for b in blocks], axis=1), np.concatenate([b.joint for b in blocks], axis=1),
                 blocks[0].starts, np.concatenate([b.label for b in blocks]), np.concatenate([b.fold for b in blocks]))


def fit_models(rows: DataFrame, settings: list[Setting], n_features: int, marks: tuple[int, ...] = (),
               rows_per_task: int = ROWS_PER_TASK) -> tuple[list[Fitted], list[np.ndarray]]:
    """Fit all ``settings`` on ``rows`` (features array, label 0 to 2, fold) and return them in order.

    ``marks`` are tree counts at which a model's loss on its held-out fold is
    noted, so that one fit serves several tree counts; such a search returns no
    trees.  NaN features count as missing.  Also returns the
    borders of the bins, to which the trees refer.
    """
    rows = rows.select("features", F.col("label").cast("int"), F.col("fold").cast("long")).persist()
    try:
        n_rows = rows.count()
        if not n_rows:
            return [Fitted([], {}) for _ in settings], [np.zeros(0)] * n_features
        borders = feature_borders(rows, n_features)
        sc = rows.sparkSession.sparkContext
        if n_rows > rows_per_task:
            # As many parts as tasks run at a time: each part sends its own sums.
            even = rows.repartition(sc.defaultParallelism).rdd.mapPartitions(blocks_of(borders))
            blocks = even.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                return fit_spread(blocks, bin_starts(borders), settings, marks), borders
            finally:
                blocks.unpersist()
        whole = sc.broadcast(joined(rows.rdd.mapPartitions(blocks_of(borders)).collect()))
        fitted = sc.parallelize(settings, len(settings)).map(lambda s: fit_whole(whole.value, s, marks)).collect()
        return fitted, borders
    finally:
        rows.unpersist()


NODE_SCHEMA = ("round int, cls int, node int, feature int, threshold double, missing_left boolean, "
               "left int, value double, gain double")


def node_table(fitted: Fitted, borders: list[np.ndarray]) -> pd.DataFrame:
    """One row per node of all trees; feature -1 marks a leaf, the right child follows the left one."""
    parts = []
    for r, trees in enumerate(fitted.rounds):
        for c, t in enumerate(trees):
            inner = t.feature >= 0
            # Outside the borders only missing values part from the others.
            threshold = [np.concatenate([[-np.inf], borders[f], [np.inf]])[b + 1] if f >= 0 else np.nan
                         for f, b in zip(t.feature, t.border)]
            parts.append(pd.DataFrame({
                "round": r, "cls": c, "node": np.arange(len(inner)), "feature": t.feature, "threshold": threshold,
                "missing_left": t.missing_left, "left": t.left, "value": t.value, "gain": t.gain}))
    columns = [part.split()[0] for part in NODE_SCHEMA.split(", ")]
    return pd.concat(parts, ignore_index=True)[columns] if parts else pd.DataFrame(columns=columns)


class Forest:
    """All trees of a fitted model as flat arrays, to score batches of rows."""

    BATCH = 512

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["round", "cls", "node"], ignore_index=True)
        self.roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
        sizes = np.diff(np.append(self.roots, len(nodes)))
        self.cls = nodes["cls"].to_numpy(np.int64)[self.roots]
        self.feature = nodes["feature"].to_numpy(np.int64)
        self.threshold = nodes["threshold"].to_numpy(float)
        self.missing_left = nodes["missing_left"].to_numpy(bool)
        self.left = nodes["left"].to_numpy(np.int64) + np.repeat(self.roots, sizes)
        self.value = nodes["value"].to_numpy(float)

    def _steps(self, x: np.ndarray):
        """Yield (node before, node after, split feature) of each step down, for every row and tree."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        while True:
            feature = self.feature[at]
            inner = feature >= 0
            if not inner.any():
                return
            v = x[rows, np.maximum(feature, 0)]
            left = np.where(np.isnan(v), self.missing_left[at], v <= self.threshold[at])
            after = np.where(inner, self.left[at] + ~left, at)
            yield at, after, feature
            at = after

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Class scores per row."""
        out = np.zeros((len(x), N_CLASSES))
        for start in range(0, len(x), self.BATCH):
            part = x[start:start + self.BATCH]
            at = np.broadcast_to(self.roots, (len(part), len(self.roots)))
            for _, at, _ in self._steps(part):
                pass
            values = self.value[at]
            for c in range(N_CLASSES):
                out[start:start + self.BATCH, c] = values[:, self.cls == c].sum(axis=1)
        return out

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Per row and class: what each feature adds to the class score, and the bias last.

        Each step down a tree credits the change in node value to the split's
        feature; the root values are the bias.
        """
        n_features = x.shape[1]
        out = np.zeros((len(x), N_CLASSES, n_features + 1))
        bias = np.bincount(self.cls, self.value[self.roots], N_CLASSES)
        out[:, :, -1] = bias
        for start in range(0, len(x), self.BATCH):
            part = x[start:start + self.BATCH]
            rows = np.arange(len(part))[:, None]
            for before, after, feature in self._steps(part):
                cells = (rows * N_CLASSES + self.cls) * (n_features + 1) + np.maximum(feature, 0)
                moved = self.value[after] - self.value[before]
                found = np.bincount(cells.ravel(), moved.ravel(), len(part) * N_CLASSES * (n_features + 1))
                out[start:start + self.BATCH] += found.reshape(len(part), N_CLASSES, -1)
        return out
