"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. All stages except the last preserve their input columns.
Each handles empty tables, nulls, duplicate rows and extra columns, as documented by its operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import toxicity
from tallystar.llm.corpus import is_held_out, read_corpus_table
from tallystar.llm.dedup import exact, jaccard
from tallystar.llm.pii import redaction
from tallystar.llm.queries import BYTE_TOKENIZER
from tallystar.llm.tokens import packing
from tallystar.llm.tokens.encoding import tokenizer_path
from tallystar.sources.scratch import materialize, replace_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``sf_dir``. Null text is treated as empty."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    model = toxicity.fit(read_corpus_table(spark, sf_dir, "documents"), train_labels)
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars`` on redacted rows. Keeps all rows."""
    return redaction.redact(docs, redaction.fit_without_annotations(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = packing.tokenize_and_split(docs, tokenizer_path(BYTE_TOKENIZER), end_id=0)
    chunks = chunks.withColumn("ids_crc32", F.crc32("token_ids"))
    packed = packing.pack_pieces(chunks, packing.estimate_lane_count(docs))
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(
        first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
