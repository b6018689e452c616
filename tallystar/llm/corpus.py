"""Helpers for reading corpus tables and filtering documents by key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.sources.readers import table_path
from tallystar.sources.scratch import materialize

# A hash table with this many keys takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    """Return the document id as a long. It is nullable and not necessarily unique."""
    return F.col("doc_id").cast("long").alias("doc_id")


def is_held_out() -> Column:
    """Return whether a document is in the 20% held-out test split, or null if its id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sanitized_text(column: str = "text") -> Column:
    """Sanitize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def id_key() -> Column:
    """Return the id as a non-null join key. Null ids map to 0, sharing a key with id 0."""
    return F.coalesce(doc_id(), F.lit(0)).alias("id_key")


def text_key() -> Column:
    """Return a hash that disambiguates distinct rows with the same ``id_key``."""
    return F.xxhash64(F.isnull("doc_id"), F.col("text").cast("string")).alias(
        "text_key"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the ``sanitized_text`` to avoid conflicts with other columns."""
    return docs.select(doc_id(), sanitized_text())


def filter_by_keys(
    docs: DataFrame, keys_df: DataFrame, key_exprs: Mapping[str, Column], how: str
) -> DataFrame:
    """Semi- or anti-join documents to a materialized table of non-null keys.

    ``key_exprs`` maps columns of ``keys_df`` to expressions over ``docs``. The keys are counted and
    broadcast if few enough, to avoid shuffling the texts; otherwise the texts are shuffled once.
    """
    prefix = "_" * max(map(len, docs.columns))
    lookup = keys_df.select(*(F.col(key).alias(prefix + key) for key in key_exprs))
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        lookup = F.broadcast(lookup)
    return docs.join(
        lookup, [expr == F.col(prefix + key) for key, expr in key_exprs.items()], how
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Deduplicate documents using the ``doc_id``, ``text_key`` and ``kept`` of each decision.

    Rows without a decision are retained. Among rows with the same id and text, one is retained if
    any of them is marked ``kept``.
    """
    key_exprs = {"id_key": id_key(), "text_key": text_key()}
    decisions_by_key = decisions.groupBy(id_key(), "text_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys = materialize(
        decisions_by_key.where(~F.col("kept") | (F.col("n_rows") > 1))
    )
    unaffected_docs = filter_by_keys(docs, affected_keys, key_exprs, "left_anti")
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_docs = filter_by_keys(docs, duplicate_keys, key_exprs, "left_semi")
    return unaffected_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def bounded_sample(df: DataFrame, size: int, sample_hash: Column) -> DataFrame:
    """Sample up to ``size`` training rows, taking those with the lowest 64-bit ``sample_hash``.

    Rows are prefiltered to a small multiple of ``size``, so the sort in the final task does not
    grow with the table.
    """
    fraction = (2 * size + 100) / max(1, df.count())
    return (
        df.where(sample_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(sample_hash)
        .limit(size)
    )
