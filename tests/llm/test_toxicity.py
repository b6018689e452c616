"""Test the toxicity model on held-out documents. Insults in the small corpora are synthetic."""

import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallystar.llm import queries, toxicity
from tallystar.llm.corpus import is_held_out, read_corpus_table
from tallystar.sources.readers import table_path
from tests.comparing import assert_rows_equal, physical_plan, collect_rows
from tests.invented import make_df
from tests.llm.made_up import EDGE_CASE_ROWS, documents, random_text

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def phrase_model(spark) -> toxicity.ToxicityModel:
    """Train a model on texts whose label depends only on word order in a 1-skip bigram."""
    phrases = ["turnip {} you", "you {} turnip"]
    rows = [
        (n, f"{random_text(20, n)} {phrases[n % 2].format(f'w{n}')} w{n}")
        for n in range(400)
    ]
    labels = [(n, n % 2) for n in range(400)] + [(1, 0), (2, None), (None, 1), (999, 1)]
    return toxicity.fit(documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels))


def test_held_out_documents_are_classified_accurately_without_shuffle(
    spark, medium_dir, ask
):
    scores = queries.toxicity_scores(spark, medium_dir)
    rows, labels = scores.collect(), dict(ask("SELECT doc_id, toxic FROM labels"))
    assert [(len(rows),)] == ask("SELECT count(*) FROM documents")
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    clean_scores, toxic_scores = (
        [row.score for row in eval_rows if labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert sum(pos > neg for pos in toxic_scores for neg in clean_scores) > 0.9 * len(
        toxic_scores
    ) * len(clean_scores)
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) > 0.95 * len(
        eval_rows
    )
    plan = physical_plan(scores)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_scores_ignore_held_out_labels_extra_columns_and_partitioning(
    spark, small_dir, root
):
    docs, labels = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(table_path(root, "labels"))
    docs.select("doc_id", "text").repartition(5).write.parquet(
        table_path(root, "documents")
    )
    baseline_scores = collect_rows(queries.toxicity_scores(spark, small_dir))
    assert_rows_equal(queries.toxicity_scores(spark, root), baseline_scores)


def test_skip_grams_are_learned_with_sparse_weights(phrase_model):
    texts = pa.array(["YOU great Turnip!", "A turnip for you"])
    toxic_score, clean_score = phrase_model.scores(texts).to_pylist()
    assert toxic_score > 0.9 > 0.1 > clean_score
    assert len(phrase_model.features) < 20


def test_drop_toxic_keeps_edge_case_rows_and_does_not_truncate_long_text(
    spark, phrase_model
):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (13, random_text(30_000, 1) + " you old turnip")]
    )
    filtered_df = toxicity.drop_toxic(docs, phrase_model, reject_from=0.9)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)


@pytest.mark.parametrize(("rows", "bound"), [([], 100), ([(1, "you turnip")], 5)])
def test_predicts_non_toxic_when_no_training_examples_fit_character_limit(
    spark, rows, bound
):
    labels = make_df(spark, LABELS_SCHEMA, [(1, 1)])
    model = toxicity.fit(documents(spark, rows), labels, max_characters=bound)
    assert model.scores(pa.array(["", "you turnip"])).to_pylist() == pytest.approx(
        [1 / 3] * 2
    )
