"""Access to the reference SQL kept beside the jobs.

Each ``sql/<job>.sql`` file states, in DuckDB's dialect over the source tables
registered as views under their own names, what the job of that name returns.
Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    return resources.files("clinrisk.plans").joinpath("sql", f"{name}.sql").read_text()


def jobs_with_sql() -> list[str]:
    folder = resources.files("clinrisk.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
