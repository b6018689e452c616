"""Queries that run each corpus operator over a full table in a data directory.

For operators that produce token ids or text, the query returns digests, which are small enough
to store and compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import quality_rules, toxicity
from tallystar.llm.corpus import doc_id, is_held_out, read_corpus_table
from tallystar.llm.dedup import exact, jaccard
from tallystar.llm.pii import redaction
from tallystar.llm.pii.patterns import PATTERN_KINDS
from tallystar.llm.tokens import packing, sequence_files, trie_bpe
from tallystar.llm.tokens.encoding import ID_TYPE, tokenizer_path
from tallystar.llm.web import main_text
from tallystar.sources.scratch import resolve_workspace
from tallystar.sources.tables import overwrite_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def jaccard_clusters(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's connected component and edge count in the shingle similarity graph."""
    components = jaccard.jaccard_components(
        _read_documents(spark, data_dir), shingle_words, threshold
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the largest id as the one to keep."""
    return exact.copy_groups(_read_documents(spark, data_dir), keep="largest").drop(
        "text_key"
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow files of token sequences, then read back one row per document."""
    output_dir = resolve_workspace(spark, root, "token_sequences")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    sequence_files.write_sequences(
        _read_documents(spark, data_dir), output_dir, tokenizer_file, end_id=2
    )
    return sequence_files.read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _format_spans(spans: Column) -> Column:
    """Comma-join spans as ``kind:start:end``, sorted by kind (pattern kinds first), then start."""

    def to_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(PATTERN_KINDS)), span["kind"])
        return F.struct(
            (rank == 0).alias("is_other"), rank.alias("place"), span.alias("span")
        )

    ordered = F.sort_array(F.transform(spans, to_sort_key))["span"]
    formatted = F.transform(
        ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the pattern matches."""
    docs = _read_documents(spark, data_dir)
    detections = redaction.find_spans(docs, redaction.fit_without_annotations(docs))
    pattern_matches = F.filter("spans", lambda span: ~span["learned"])

    def count_matches(kind: str) -> Column:
        return F.size(
            F.filter(pattern_matches, lambda span: span["kind"] == kind)
        ).cast("long")

    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    score = toxicity.toxicity_score(spark, model).alias("score")
    scored = docs.select(doc_id(), is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.REJECT_THRESHOLD).cast("int")
    )


def _build_quality_ledger(
    spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    metrics = quality_rules.compute_quality_metrics(_read_documents(spark, data_dir))
    return overwrite_table(
        quality_rules.with_failure_bits(metrics), root, "quality_ledger"
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the quality ledger and evaluate each document against the prose policy."""
    ledger = _build_quality_ledger(spark, data_dir, root)
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.accepts(ledger, quality_rules.BASE_POLICY)).alias(
            "base_failed"
        ),
        quality_rules.accepts(ledger, quality_rules.PROSE_POLICY).alias("kept"),
        "failure_bits",
    )


def quality_ablations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the extra documents and words each policy would keep without each of its rules."""
    return quality_rules.compute_ablations(_build_quality_ledger(spark, data_dir, root))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return trie_bpe.round_trip(_read_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        (F.length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a sequence and offset, with at most 2,048 tokens per sequence."""
    docs = _read_documents(spark, data_dir)
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(digests, packing.estimate_lane_count(docs))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = main_text.extract_main_text(
        pages, main_text.fit_without_annotations(pages)
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))
