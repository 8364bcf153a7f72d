"""Jobs: each reads the source tables from a folder and returns one result table.

Every job takes ``(spark, source_dir)``; ``source_dir`` holds the tables as
``<name>.parquet``.  Jobs that must store tables write them under the
session's shared work folder (``spark.checkpoint.dir``).  Where a job's result
can be stated in SQL, a ``<job>.sql`` file beside this package states it over
the same tables, and the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of a job's result, from ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
