"""End-to-end jobs.  Each public job takes ``(spark, data_dir, **params)`` and returns a
DataFrame; the DataFrame-level functions they wrap take tables and can be reused directly.

Many jobs ship an independent SQL statement (``<job>.sql`` beside the module) stating the
same result over the raw tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str, package: str | None = None) -> str:
    """The SQL statement that states the result of job ``name`` over the raw tables, read
    from ``<name>.sql`` in ``package`` (this package by default)."""
    return resources.files(package or __package__).joinpath(f"{name}.sql").read_text()
