"""Fixtures for the corpus operators."""

import duckdb
import pytest

from tallystar.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tallystar.llm.tokens.encoding import tokenizer_path
from tallystar.sources.readers import table_path


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_file(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="session")
def ask(medium_dir):
    """Run SQL in DuckDB over the sample corpus."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(medium_dir, name)}'"
        )
    return lambda statement: connection.execute(statement).fetchall()
