"""Ready-made jobs, one per report or check, each taking ``(spark, data_dir)``.

Every job reads the input tables under ``data_dir`` with their declared
schemas and returns a DataFrame; jobs that publish a table write it first and
return it read back. Where a job's result can be stated in plain SQL, an
equivalent DuckDB query sits beside its code as ``<job>.sql`` and serves as an
independent check of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent.parent


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns."""
    matches = sorted(_PACKAGE.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL statement."""
    return sorted(p.stem for p in _PACKAGE.rglob("*.sql"))
