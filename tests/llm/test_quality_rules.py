"""Test quality metrics against plain Python, and policies and ablations against known results."""

import random
import re
from collections import Counter

import pytest

from tallystar.llm import quality_rules, queries
from tallystar.llm.quality_rules import (
    Policy,
    compute_ablations,
    accepts,
    compute_quality_metrics,
    with_failure_bits,
)
from tests.comparing import assert_rows_equal, physical_plan
from tests.invented import make_df
from tests.llm.made_up import EDGE_CASE_ROWS, documents, random_text

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_edge_case_and_repetitive_text_metrics_match_reference_without_udfs(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "A ", "#\n", "\n", " \n", "a\r\n", "𠮷 "]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(200)]
    rows += [*EDGE_CASE_ROWS, (13, "a a a"), (14, "a a a a"), (15, "la di " * 50_000)]
    metrics_df = compute_quality_metrics(documents(spark, rows)).select(*BASE_COLUMNS)
    assert_rows_equal(metrics_df, [compute_expected_metrics(*row) for row in rows])
    assert not re.search("Python|Pandas|Arrow", physical_plan(metrics_df))


def test_quality_verdicts_match_sample_corpus_labels(spark, medium_dir, ask):
    verdicts = queries.quality_verdicts(spark, medium_dir).collect()
    expected_metrics = [
        compute_expected_metrics(*row)
        for row in ask("SELECT doc_id, text FROM documents")
    ]
    expected_verdicts = [
        (*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_metrics
    ]
    assert_rows_equal([row[:7] for row in verdicts], expected_verdicts)
    assert not any(row.kept and row.base_failed for row in verdicts)
    labels = dict(ask("SELECT doc_id, quality FROM labels"))
    eval_rows = [
        row for row in verdicts if row.doc_id in labels and not row.base_failed
    ]
    assert (
        sum(row.kept != labels[row.doc_id] for row in eval_rows) <= len(eval_rows) / 100
    )


def test_each_rule_sets_its_own_bit(spark):
    valid_text = random_text(80, 1)
    lines = [random_text(12, seed) for seed in range(10)]
    failing_texts = {
        "few_words": random_text(49, 1),
        "repeated_phrases": f"{valid_text} {valid_text}",
        "many_symbols": valid_text.replace(" ", "# ", 9),
        "letterless_words": valid_text + "".join(f" {n}" for n in range(100, 121)),
        "short_words": " ".join(word[:2] for word in valid_text.split()),
        "long_words": " ".join(word * 3 for word in valid_text.split()),
        "capitals": valid_text.upper(),
        "some_repeated_lines": f"{valid_text}\nmenu\nmenu",
        "bullet_lines": "".join(f"- {line}\n" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    bits = [1 << list(quality_rules.RULES).index(rule) for rule in failing_texts]
    docs = documents(
        spark, [(0, valid_text), *zip(bits, failing_texts.values(), strict=True)]
    )
    rule_results = with_failure_bits(compute_quality_metrics(docs))
    assert_rows_equal(
        rule_results.select("doc_id", "failure_bits"),
        [(bit, bit) for bit in (0, *bits)],
    )


def test_policies_and_ablations_only_need_persisted_rule_results(spark, root):
    rules = {
        "even": "n_words % 2 = 0",
        "large": "n_words > 4",
        "triple": "n_words % 3 = 0",
    }
    metrics_df = make_df(spark, "n_words long", [(n,) for n in range(1, 10)])
    with_failure_bits(metrics_df, rules).write.parquet(root)
    rule_results = spark.read.parquet(root)
    strict = Policy(1, ("even", "large"))
    lenient = Policy(2, ("even",), ("large", "triple"), 1)
    assert_rows_equal(
        rule_results.where(accepts(rule_results, strict)).select("n_words"),
        [(1,), (3,)],
    )
    assert_rows_equal(
        rule_results.where(accepts(rule_results, lenient)).select("n_words"),
        [(1,), (3,), (5,), (7,)],
    )
    assert_rows_equal(
        compute_ablations(rule_results, [strict, lenient]),
        [
            (1, "even", 4, 2, 2, 2 + 4, 0b001),
            (1, "large", 5, 2, 3, 5 + 7 + 9, 0b010),
            (2, "even", 4, 4, 3, 2 + 4 + 8, 0b001),
            (2, "large", 5, 4, 1, 9, 0b010),
            (2, "triple", 3, 4, 1, 9, 0b100),
        ],
    )
    with pytest.raises(ValueError, match="no bits for"):
        accepts(rule_results, quality_rules.BASE_POLICY)


def test_empty_corpus_has_no_rule_results_or_ablations(spark):
    rule_results = with_failure_bits(compute_quality_metrics(documents(spark, [])))
    assert rule_results.isEmpty() and compute_ablations(rule_results).isEmpty()
