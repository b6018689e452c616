"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tallystar.catalog import all_queries
from tallystar.cli import main
from tallystar.sources.tables import Table
from tests.comparing import assert_matches_sql, assert_rows_equal


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in all_queries() if name not in help_text] == []


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"`{name}`" not in docs_text] == []


def test_job_writes_table_under_root(spark, odd_dir, root, capsys):
    main(["archive_invoices", odd_dir, "--root", root, "--cutoff", "2011-01-01T12:00"])
    assert "invoice_id" in capsys.readouterr().out
    assert_matches_sql(
        Table(spark, f"{root}/invoice_archive").read(), odd_dir, "archive_invoices"
    )


def test_forwards_query_options_and_writes_output(spark, odd_dir, root):
    main(["avg_sale_rollup", odd_dir, "--years", "2008", "2011", "--output", root])
    assert_rows_equal(
        spark.read.parquet(root).select("year").distinct(), [(2008,), (2011,), (None,)]
    )
