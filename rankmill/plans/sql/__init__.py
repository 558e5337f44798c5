"""Reference implementations of the named queries in DuckDB SQL, over the data folder's tables.

The statements favor easily verified correctness over scalability; the tests compare the Spark queries against them.
"""

from importlib.resources import files

_SHARED_VIEWS = "shared_views"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    names = (
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(set(names) - {_SHARED_VIEWS})


def load_statement(name: str) -> str:
    """Load a query's SQL statement with the shared view definitions prepended."""
    shared_sql, query_sql = (
        files(__name__).joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in (_SHARED_VIEWS, name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
