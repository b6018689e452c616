"""Test PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.llm import queries
from tallystar.llm.corpus import read_corpus_table
from tallystar.llm.pii import redaction
from tallystar.llm.pii.examples import generate_labelled_examples
from tallystar.llm.pii.patterns import find_pattern_spans
from tallystar.llm.pii.tagger import WINDOW, Tagger
from tests.comparing import assert_rows_equal, physical_plan
from tests.invented import make_df
from tests.llm.made_up import EDGE_CASE_ROWS, documents, random_text

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a@._+ -(0𠮷", "1.2", "256", "a@b.c", "4111", "1111"]


def find_expected_matches(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            luhn_digits = "".join(
                str(digit << pos % 2) for pos, digit in enumerate(digits[::-1])
            )
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    candidates = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


def assert_found_and_redacted(
    spark, tagger: Tagger, text: str, kind: str, value: str
) -> None:
    docs = documents(spark, [(1, text)])
    start = text.index(value)
    spans = redaction.find_spans(docs, tagger).first().spans
    assert spans == [(kind, start, start + len(value), True)]
    assert redaction.redact(docs, tagger).first().text == text.replace(
        value, f"[{kind.upper()}]"
    )


@pytest.fixture(scope="module")
def tagger(spark, medium_dir) -> Tagger:
    return redaction.fit_without_annotations(
        read_corpus_table(spark, medium_dir, "documents")
    )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_expected_matches(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = "a" * 500_000 + " @ " + "7" * 500_000 + " " + "0" * 9_000 + "1.2.3.4"
    assert find_pattern_spans(text) == [("ip", 1_000_004, len(text))]


def test_sample_corpus_reports_all_matches_and_no_spans_for_clean_docs(
    spark, medium_dir, ask
):
    texts = dict(ask("SELECT doc_id, text FROM documents"))
    spans_df = queries.personal_data_spans(spark, medium_dir)
    rows = spans_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        matches = find_expected_matches(texts[row.doc_id])
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert row[1:5] == tuple(
            sum(match[0] == kind for match in matches) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert re.search("[0-9@]|AKIA", texts[row.doc_id]) or not row.spans
    rows_with_secrets = [
        row for row in rows if re.search("AKIA|password=|token =", texts[row.doc_id])
    ]
    assert (
        sum("secret" in row.spans for row in rows_with_secrets)
        >= 0.9 * len(rows_with_secrets)
        > 0
    )
    plan = physical_plan(spans_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_tagger_has_high_precision_and_recall_on_unseen_examples(tagger, ask):
    passages = [
        text for (text,) in ask("SELECT text[-200:] FROM documents ORDER BY doc_id")
    ]
    texts, gold_spans = zip(
        *generate_labelled_examples(passages, 1000, seed=99), strict=True
    )
    expected = {(n, *span) for n, spans in enumerate(gold_spans) for span in spans}
    predicted = {
        (n, *span) for n, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_spans_are_detected_across_window_boundaries(tagger):
    filler = "the of and to in is was for on that " * 60
    phone = "(212) 555-0187"
    starts = range(WINDOW - 100, WINDOW + 10)
    texts = [f"{filler[: start - 1]} {phone} {filler}" for start in starts]
    assert tagger.spans(texts) == [
        [("phone", start, start + len(phone))] for start in starts
    ]


def test_new_entity_type_is_learned_from_annotated_rows(spark):
    def make_example(n: int) -> tuple:
        prefix = random_text(3 + n % 5, n)
        return f"{prefix} EMP-{n:05d} {random_text(5, -n)}", [
            ("badge", len(prefix) + 1, len(prefix) + 10)
        ]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    labelled_df = make_df(
        spark, schema, [*map(make_example, range(300)), (None, None), ("plain", [])]
    )
    text, spans = make_example(54_321)
    trained_tagger = redaction.fit(labelled_df, steps=80)
    assert trained_tagger.spans([text, ""]) == [spans, []]
    assert_found_and_redacted(spark, trained_tagger, text, "badge", "EMP-54321")


# The password, phone number and token are synthetic test values.
@pytest.mark.parametrize(
    ("form", "kind", "value"),
    [
        ("password={}", "secret", "x7Kq2mZp"),
        ("Tel. {}", "phone", "030 555018"),
        ('token = "{}"', "secret", hashlib.shake_128(b"made up").hexdigest(150)),
    ],
    ids=["8 characters", "10 characters", "300 characters"],
)
def test_short_and_long_values_are_found_and_redacted(spark, tagger, form, kind, value):
    text = f"the note on the desk says {form.format(value)} and that is all"
    assert_found_and_redacted(spark, tagger, text, kind, value)


def test_dates_amounts_and_noise_are_not_flagged_as_pii(spark, tagger):
    values = (
        "2019-03-27",
        "27/03/2019",
        "14:05:33",
        "$12,480.50",
        "1,250,000",
        "z" * 400,
    )
    docs = documents(
        spark, [(1, f"the note says {value} and that is all") for value in values]
    )
    assert [row.spans for row in redaction.find_spans(docs, tagger).collect()] == [
        []
    ] * len(values)


def test_redaction_only_changes_rows_with_pii(spark, tagger):
    redactions = {
        "😀 write to ann.lee@example.org, or not": "😀 write to [EMAIL], or not",
        "the host 192.0.2.17 is down": "the host [IP] is down",
        "call (212) 555-0187 at noon": "call [PHONE] at noon",
        "it is 4111111111111111@example.org now": "it is [EMAIL] now",
    }
    docs = documents(spark, EDGE_CASE_ROWS + [(50, text) for text in redactions])
    docs = docs.withColumn("n_chars", F.lit(-1).cast("long"))
    redacted_df = redaction.redact(docs, tagger)
    assert redacted_df.dtypes == docs.dtypes
    expected = [(*row, -1) for row in EDGE_CASE_ROWS] + [
        (50, redacted, len(redacted)) for redacted in redactions.values()
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text", "n_chars"), expected)
    assert physical_plan(redacted_df).count("ArrowEvalPython") == 1
    assert redaction.find_spans(documents(spark, []), tagger).isEmpty()
