"""Reports: each takes input DataFrames and returns a lazy result DataFrame."""

from importlib import resources

_SQL_PACKAGES = ("contrail.plans", "contrail.streaming")


def reference_sql(name: str) -> str | None:
    """Plain SQL (DuckDB dialect) stating what the job ``name`` returns, if there is one.

    The SQL reads tables by their names (legs, passengers, ...) and serves
    as an independent statement of each report's result in the tests.
    """
    for package in _SQL_PACKAGES:
        path = resources.files(package) / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    return None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for package in _SQL_PACKAGES
        for p in resources.files(package).iterdir()
        if p.name.endswith(".sql")
    )
