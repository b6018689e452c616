"""Small corpora for tests. All text, including any personal data, is synthetic."""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.invented import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names used internally by the operators.
CONFLICTING_COLUMNS = (
    *(
        "kept",
        "keep_id",
        "row",
        "text_key",
        "digest",
        "fingerprint",
        "n_shingles",
        "cluster",
    ),
    *(
        "score",
        "toxic",
        "lot",
        "spans",
        "words",
        "n_words",
        "failure_bits",
        "token_ids",
        "origin",
    ),
    *("length", "offset", "start", "piece", "sequence_id", "file", "n_rows", "winner"),
)


def random_text(n_words: int, seed: int) -> str:
    """Generate random words of two to eight lowercase letters, separated by spaces."""
    rng = random.Random(seed)
    words = (
        rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "one"),
    (6, "ÉTÉ  İstanbul ΣΟΦΟΣ été 𠮷野家 😀\x00 end"),
    (7, "été  İstanbul ΣΟΦΟΣ été 𠮷野家 😀\x00 END"),
    (8, "it's <|endoftext|> they'll  <|startoftext|>\n\n\nsay </w> 12,345.6 ..."),
    (9, "the same row comes three times over"),
    (9, "the same row comes three times over"),
    (9, "the same row comes three times over"),
    (10, "one id with a first text"),
    (10, "and that id with quite another"),
    (None, "a text without an id"),
    (None, "One"),
    (0, "a text without an id"),
    (-(2**63), "the lowest and the highest id"),
    (2**63 - 1, "The lowest and the highest id"),
    (11, random_text(30_000, 0)),
    (12, "z" * 20_000),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (id, text) rows, with extra columns to test for name collisions."""
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(n_partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
