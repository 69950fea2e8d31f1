"""Reference SQL of the jobs, one ``.sql`` file per job beside this module.

Each file states in plain SQL (DuckDB dialect, tables as views under their own
names) what its job returns, so the Spark job can be checked against an
independent engine on the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str, package: str = "pulseboard.plans") -> str:
    """The reference SQL of job ``name`` from the ``sql`` folder of ``package``."""
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names(package: str = "pulseboard.plans") -> list[str]:
    """Names of all jobs of ``package`` that have reference SQL."""
    folder = resources.files(package).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
