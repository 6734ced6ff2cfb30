"""Runnable jobs. Each is a function of ``(spark, tables_dir, **parameters)`` that reads
the archive tables of ``tables_dir`` and returns its result as a DataFrame.

Jobs that change a catalog write the next version to a fresh folder under the
session's shared work folder (``spark.checkpoint.dir``) and return it read back.
The clock is a parameter; ``RUN_CLOCK`` is the reproducible default used when a
job is run without one, so that two runs over the same tables agree.

Reference SQL (DuckDB dialect, tables registered as views under their names) lives
beside the jobs as ``<job>.sql`` and states what a job returns with its defaults.
"""

from __future__ import annotations

from datetime import datetime
from importlib import resources

RUN_CLOCK = datetime(2027, 1, 1, 0, 0, 0)


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
