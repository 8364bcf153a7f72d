"""Sample and permutation entropy of short series.

Permutation entropy is built from Spark expressions: each row's window of
four consecutive values is turned into an ordinal-pattern code, and the
pattern counts are ordinary conditional counts.  Sample entropy compares all
pairs of templates in a chunk, which has no aggregate form; it runs as an
Arrow-batched pandas UDF over the chunk's value array (at most one chunk,
288 values by default, per row), vectorised with numpy.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pyspark import cloudpickle

from sensorframe import spec

# Ship this module's code to Python workers with the UDF itself, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = spec.ENTROPY_ORDER


def sample_entropy(x, m: int = ORDER, r_factor: float = 0.2, min_points: int = spec.MIN_ENTROPY_POINTS):
    """Sample entropy ``-ln(A / B)`` with tolerance ``r_factor * std(x)``.

    Over pairs i < j of the first ``N - m`` start positions, B counts pairs
    whose m-long windows differ by at most r in every position (Chebyshev
    distance) and A those whose (m + 1)-long windows do.  None when the series
    is shorter than ``min_points`` or when A or B is 0.
    """
    x = np.asarray(x, dtype=float)
    n = x.size
    if n < min_points or n <= m:
        return None
    r = r_factor * x.std()
    starts = n - m
    # Values are compared once; templates match where all their positions do, one step down the diagonal each.
    apart = x[:, None] - x[None, :]
    near = np.abs(apart, out=apart) <= r
    head = near[:starts, :starts].copy()
    for k in range(1, m):
        head &= near[k:k + starts, k:k + starts]
    full = head & near[m:, m:]
    # Matrices are symmetric with a true diagonal: pairs i < j are half the off-diagonal matches.
    b = (int(np.count_nonzero(head)) - starts) // 2
    a = (int(np.count_nonzero(full)) - starts) // 2
    if a == 0 or b == 0:
        return None
    return 0.0 if a == b else -math.log(a / b)


def permutation_entropy(x, m: int = ORDER, min_points: int = spec.MIN_ENTROPY_POINTS):
    """Base-2 entropy of ordinal patterns of order m, divided by m - 1.

    Equal values are ordered by position.  Reference implementation used by
    the tests; the pipeline computes the same value with Spark expressions.
    """
    x = np.asarray(x, dtype=float)
    if x.size < min_points:
        return None
    codes = [tuple(np.argsort(x[i:i + m], kind="stable")) for i in range(x.size - m + 1)]
    counts = np.array(list(pd.Series(codes).value_counts()), dtype=float)
    p = counts / counts.sum()
    return float(-(p * np.log2(p)).sum() / (m - 1))


@pandas_udf(T.DoubleType())
def sample_entropy_udf(values: pd.Series) -> pd.Series:
    """Sample entropy (m = 4) of each array of values in time order."""
    return pd.Series([sample_entropy(v) if v is not None else None for v in values], dtype="float64")


# Ordinal-pattern codes: position j of a window gets its rank r_j (ties by
# position) and the code is sum(r_j * 4^(m-1-j)); the 24 permutations of
# 0..3 are the codes that can occur.
PATTERN_CODES = sorted(
    sum(r * ORDER ** (ORDER - 1 - j) for j, r in enumerate(perm))
    for perm in itertools.permutations(range(ORDER))
)


def pattern_code(window: list[Column]) -> Column:
    """Ordinal-pattern code of a window of m value columns, oldest first."""
    m = len(window)
    code = F.lit(0)
    for j in range(m):
        rank_j = F.lit(0)
        for i in range(m):
            if i == j:
                continue
            smaller = window[i] < window[j] if i > j else window[i] <= window[j]
            rank_j = rank_j + smaller.cast("int")
        code = code + rank_j * F.lit(m ** (m - 1 - j))
    return code


def pattern_counts(code: Column) -> list[Column]:
    """One conditional count per possible pattern code."""
    return [F.count_if(code == F.lit(c)).alias(f"_pat_{c}") for c in PATTERN_CODES]


def permutation_entropy_from_counts(n_values: Column, m: int = ORDER,
                                    min_points: int = spec.MIN_ENTROPY_POINTS) -> Column:
    """Normalised permutation entropy from the ``_pat_<code>`` count columns."""
    total = sum((F.col(f"_pat_{c}") for c in PATTERN_CODES), F.lit(0)).cast("double")
    h = F.lit(0.0)
    for c in PATTERN_CODES:
        p = F.col(f"_pat_{c}") / total
        h = h + F.when(F.col(f"_pat_{c}") > 0, -p * F.log2(p)).otherwise(F.lit(0.0))
    return F.when(n_values >= F.lit(min_points), h / F.lit(float(m - 1)))
