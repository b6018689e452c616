"""DuckDB reference implementations of some corpus queries, used to cross-check them in tests."""

from importlib import resources


def statements() -> dict[str, str]:
    """Return the SQL statements keyed by query name. They assume unique, non-null ids."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
