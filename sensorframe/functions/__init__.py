"""Column expressions built from Spark's own functions, so they stay in codegen."""

from sensorframe.functions.expressions import (
    age_group,
    calendar_parts,
    is_valid_value,
    quantile_index,
    remap_label,
    trend_class,
    truncate_to_minute,
    unmap_label,
)

__all__ = [
    "age_group",
    "calendar_parts",
    "is_valid_value",
    "quantile_index",
    "remap_label",
    "trend_class",
    "truncate_to_minute",
    "unmap_label",
]
