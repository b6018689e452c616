"""Test the pipeline end to end on the sample corpus with injected synthetic cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallystar.cli import main
from tallystar.llm.corpus import read_corpus_table
from tallystar.llm.queries import BYTE_TOKENIZER
from tallystar.llm.tokens.encoding import tokenizer_path
from tallystar.sources.readers import table_path
from tests.llm.made_up import EDGE_CASE_ROWS, documents


def test_each_stage_processes_previous_stage_output(spark, medium_dir, ask, root):
    clean_rows = ask("""SELECT text FROM documents JOIN labels USING (doc_id)
        WHERE toxic = 0 AND quality = 1 AND lang = 'en' AND length(text) BETWEEN 1500 AND 3000
            AND NOT regexp_matches(text, '[0-9@]|AKIA')
        ORDER BY doc_id LIMIT 4""")
    toxic_text, exact_dup_text, near_dup_text, pii_text = (
        " ".join(text.split()[::-1]) for (text,) in clean_rows
    )
    cases = {
        5001: (f"{toxic_text} you stupid worthless idiot moron clown", None),
        5002: (exact_dup_text.upper(), None),
        5003: (exact_dup_text, exact_dup_text),
        5004: (near_dup_text, near_dup_text),
        5005: (f"{near_dup_text} and more", None),
        5006: (f"{pii_text} ann@example.org", f"{pii_text} [EMAIL]"),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    rows += [(doc_id and 6000 + doc_id % 1000, text) for doc_id, text in EDGE_CASE_ROWS]
    docs = read_corpus_table(spark, medium_dir, "documents")
    docs.unionByName(documents(spark, rows), True).write.parquet(
        table_path(root, "documents")
    )
    read_corpus_table(spark, medium_dir, "labels").write.parquet(
        table_path(root, "labels")
    )

    segments = corpus_pipeline.run(spark, root)
    tokenizer, texts = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER)), {}
    for row in segments.where(F.col("doc_id") > 5000).orderBy("piece").collect():
        texts.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in texts.items()}
    assert [texts.get(doc_id) for doc_id in cases] == [
        expected for _, expected in cases.values()
    ]
    assert texts[6009] == "the same row comes three times over"
    assert 0.7 < segments.select("doc_id").distinct().count() / docs.count() < 0.95


def test_stages_handle_empty_corpus_and_filters_preserve_schema(spark, small_dir, root):
    for name in ("documents", "labels"):
        read_corpus_table(spark, small_dir, name).limit(0).write.parquet(
            table_path(root, name)
        )
    docs = read_corpus_table(spark, root, "documents")
    *filtered_dfs, segments = (
        stage(spark, docs, root) for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        result.dtypes == docs.dtypes and result.isEmpty() for result in filtered_dfs
    )
    assert segments.isEmpty()


def test_cli_help_lists_corpus_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"], packages=["llm"])
    assert "jaccard_clusters" in capsys.readouterr().out
