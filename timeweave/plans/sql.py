"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<name>.sql`` file beside the job modules computes the same result as
the job of that name, over views named after the input tables.  The tests run
both and compare the rows; the SQL is an independent statement of the
semantics, not the way the jobs execute.
"""

from __future__ import annotations

from importlib import resources


PACKAGES = ("timeweave.plans", "timeweave.sources")


def _files():
    for package in PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                yield p.name[: -len(".sql")], p


def reference_sql(name: str) -> str:
    return dict(_files())[name].read_text()


def reference_sql_names() -> list[str]:
    return sorted(name for name, _ in _files())
