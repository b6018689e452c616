"""Detect and redact PII in a corpus using regex patterns and a trained tagger."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.corpus import bounded_sample, doc_id, select_texts, sanitized_text
from tallystar.llm.pii.examples import generate_labelled_examples
from tallystar.llm.pii.patterns import PREFILTER_PATTERN, Span, find_pattern_spans
from tallystar.llm.pii.tagger import TRAINING_STEPS, Tagger
from tallystar.llm.workers import make_text_udf

MAX_EXAMPLES = 12_000
MAX_PASSAGES = 4_000

_PASSAGE_LENGTH = 160
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


def fit(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, steps: int = TRAINING_STEPS
) -> Tagger:
    """Train a tagger on at most ``max_examples`` annotated passages, collected to the driver.

    ``labelled`` has ``text`` and ``spans`` columns. Each span has ``kind``, ``start`` and ``end``.
    """
    passages = labelled.select(sanitized_text(), "spans")
    sample = bounded_sample(passages, max_examples, F.xxhash64("text"))
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample.collect()
    ]
    return Tagger.train(examples, steps)


def fit_without_annotations(
    docs: DataFrame, max_passages: int = MAX_PASSAGES, steps: int = TRAINING_STEPS
) -> Tagger:
    """Train a tagger on synthetic data from ``generate_labelled_examples``.

    One short passage is sampled from each of at most ``max_passages`` rows.
    """
    row_hash = F.xxhash64("doc_id", "text")
    start = (
        F.pmod(row_hash, F.greatest(F.length("text") - _PASSAGE_LENGTH // 2, F.lit(1)))
        + 1
    )
    passage = F.substr("text", start.cast("int"), F.lit(_PASSAGE_LENGTH)).alias(
        "passage"
    )
    passages = select_texts(docs).select(passage, row_hash.alias("lot"))
    sample = [
        row.passage
        for row in bounded_sample(passages, max_passages, F.col("lot")).collect()
    ]
    return Tagger.train(generate_labelled_examples(sample, MAX_EXAMPLES), steps)


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> list[tuple[str, list[Span], list[Span]]]:
    """Return each text with its regex matches and the predicted spans that do not overlap them."""
    strings = texts.to_pylist()
    prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    results = []
    for text, may_match, predicted_spans in zip(
        strings, prefilter_mask, tagger.spans(strings), strict=True
    ):
        matches = find_pattern_spans(text) if may_match else []
        match_mask = bytearray(len(text))
        for _, start, end in matches:
            match_mask[start:end] = b"\x01" * (end - start)
        model_spans = [
            span
            for span in predicted_spans
            if 1 not in match_mask[span.start : span.end]
        ]
        results.append((text, matches, model_spans))
    return results


def _detect_spans_as_arrow(texts: pa.Array, tagger: Tagger) -> pa.Array:
    spans = [
        [(*span, False) for span in matches] + [(*span, True) for span in model_spans]
        for _, matches, model_spans in _detect_spans(texts, tagger)
    ]
    return pa.array(spans, _ARROW_SPANS_TYPE)


def _redact_batch(texts: pa.Array, tagger: Tagger) -> pa.Array:
    """Return redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""
    results = []
    for text, matches, model_spans in _detect_spans(texts, tagger):
        parts, cursor = [], 0
        for kind, start, end in sorted(
            matches + model_spans, key=lambda span: (span.start, -span.end)
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        results.append("".join([*parts, text[cursor:]]) if parts else None)
    return pa.array(results, pa.string())


def _apply_tagger_udf(
    docs: DataFrame,
    tagger: Tagger,
    batch_fn: Callable[[pa.Array, Tagger], pa.Array],
    return_type: str,
) -> Column:
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    tagger_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: batch_fn(texts, broadcast_tagger.value),
        return_type,
    )
    return tagger_udf(sanitized_text())


def find_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``learned``) for every row.

    The tagger runs on the full text. All regex matches are returned, even if different kinds
    overlap; ``learned`` marks tagger predictions, which are kept only if they overlap no match.
    Null or empty texts have no spans. Null and duplicate IDs pass through; other columns are
    dropped. No shuffle is required.
    """
    return docs.select(
        doc_id(),
        _apply_tagger_udf(docs, tagger, _detect_spans_as_arrow, _SPANS_TYPE).alias(
            "spans"
        ),
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are kept. Overlapping spans are merged and take the first span's kind. If
    an ``n_chars`` column exists, it is recomputed for redacted texts. Rows without spans, including
    those with null text, are unchanged.
    """
    redacted = _apply_tagger_udf(docs, tagger, _redact_batch, "string")
    updates = {"text": redacted, "n_chars": F.length(redacted)}
    return docs.withColumns(
        {
            name: F.coalesce(value.cast(docs.schema[name].dataType), name)
            for name, value in updates.items()
            if dict(docs.dtypes).get(name) in ("string", "int", "bigint")
        }
    )
