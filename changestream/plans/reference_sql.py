"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes a job's result from the plain tables,
registered as views under their names; tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("changestream.plans").joinpath("sql", f"{job}.sql").read_text()
