"""Column names, defaults and feature lists shared by every operator.

The library works on any ``(subject, time, value)`` table.  The defaults below
name the columns of the glucose export; every operator takes the names as
parameters so that other sensor tables can reuse it.
"""

from __future__ import annotations

from dataclasses import dataclass

# Column names of the raw export and the cohort.
SUBJECT = "PatientId"
SUBJECT_ID = "NumId"
TIME = "GlucoseDisplayTime"
VALUE = "Value"
USER_ID = "UserId"
SPLIT = "split"
CHUNK = "Chunk"
FILLED = "IsFilledIn"

# Defaults of the feature pipeline.
STEP_MINUTES = 5          # grid spacing of the filled series
CHUNK_SIZE = 288          # readings per chunk: one day at 5-minute spacing
HOURLY_CHUNK = 12         # readings per chunk of the hourly time-in-range report
LOWER_LIMIT = 70.0        # fixed low glucose limit, mg/dL
UPPER_LIMIT = 180.0       # fixed high glucose limit, mg/dL
LOW_QUANTILE = 0.1
HIGH_QUANTILE = 0.9
DEAD_BAND = 9             # change in out-of-range count that counts as a trend
ENTROPY_ORDER = 4         # template length / pattern order of both entropies
MIN_ENTROPY_POINTS = 11   # entropies need more than 10 values
FOLDS = 3
SEED = 42
SPLIT_FRACTIONS = (0.6, 0.8)  # train up to 60%, val up to 80%, test after

# The 17 numeric chunk features in model-vector order.
NUMERIC_FEATURES = [
    "ShortTermVariance", "LongTermVariance", "VarianceRatio", "SampleEntropy",
    "PermutationEntropy", "Mean", "StdDev", "Median", "Min", "Max",
    "AvgFirstDiff", "AvgSecDiff", "StdFirstDiff", "StdSecDiff",
    "CountAbove", "CountBelow", "TotalOutOfRange",
]

# Cohort categories, most frequent first, as the encoder names its indicators.
SEX_LABELS = ["Female", "Male"]
TREATMENT_LABELS = ["yes-both", "yes-long-acting", "no", "yes-fast-acting"]
AGE_GROUPS = [50, 60, 70, 40, 30, 80, 90, 10]


def indicator_name(family: str, label) -> str:
    """Indicator column name: hyphens become underscores, as the models name them."""
    return f"{family}_{str(label).replace('-', '_')}"


SEX_INDICATORS = [indicator_name("Sex", s) for s in SEX_LABELS]
TREATMENT_INDICATORS = [indicator_name("Treatment", t) for t in TREATMENT_LABELS]
AGE_INDICATORS = [indicator_name("AgeGroup", a) for a in AGE_GROUPS]
INDICATORS = SEX_INDICATORS + TREATMENT_INDICATORS + AGE_INDICATORS

SCALED_FEATURES = [f"scaled_{c}" for c in NUMERIC_FEATURES]
# Names of the 31 positions of the model vector.
VECTOR_FEATURES = SCALED_FEATURES + INDICATORS


@dataclass(frozen=True)
class SeriesSpec:
    """Names the columns of a time series table: its key, time and value."""

    keys: tuple = (SUBJECT,)
    ts: str = TIME
    value: str = VALUE

    def with_keys(self, *keys: str) -> "SeriesSpec":
        return SeriesSpec(tuple(keys), self.ts, self.value)
