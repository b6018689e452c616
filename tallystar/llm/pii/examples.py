"""Synthetic labelled training examples for an unannotated corpus.

Corpus passages provide realistic context and are weakly labelled by the regex patterns. Random PII
values in formats that the patterns miss are inserted between words, along with non-PII numbers,
names and noise as negative examples.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from tallystar.llm.pii.patterns import Span, find_pattern_spans
from tallystar.llm.pii.tagger import Example

# In a template, <d4> expands to four random digits and <l3-8> to three to eight lowercase letters.
# <r9> expands to one random character repeated nine times.
_PLACEHOLDER_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase + "aeiou" * 3,
    "u": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "r": string.ascii_letters + string.ascii_lowercase * 2 + "0#*-._=",
}
_PLACEHOLDER = re.compile(r"<([a-z])(\d+)(?:-(\d+))?>")
_POSSIBLE_PII = re.compile(r"(?=\S*[0-9@])\S{8,}")
# A value inserted next to one of these could merge with another value or split it from its key.
_VALUE_CHARS = re.compile(r"[0-9=:]")

# Braces delimit the labelled span. Without braces, the whole template is labelled.
_PII_TEMPLATES = {
    "email": (
        "<l3-9>@<l4-8>.<l2-3>",
        "<l3-8>.<l3-8>@<l4-8>.com",
        "<l3-8>.<d2>@<l4><d1>.<l5-8>.<l3>",
        "<l3-9> [at] <l4-8> [dot] <l2-3>",
        "<l3-8>.<l3-8>[at]<l4-8>.<l2-3>",
        "<l3-9>(at)<l4-8>(dot)<l2-3>",
    ),
    "ip": (
        "<d2-3>.<d1-3>.<d1-3>.<d1-3>",
        "<x4>:<x3-4>:<x1-4>:<x1-4>:<x4>:<x1-4>:<x4>:<x1-4>",
        "<x4>:<x3-4>::<x1-4>:<x4>",
    ),
    "card": ("<d16>", "<d4> <d4> <d4> <d4>", "<d4>-<d4>-<d4>-<d4>", "<d4> <d6> <d5>"),
    "phone": (
        "+<d1> (<d3>) <d3>-<d4>",
        "+<d2> <d2-3> <d3-4> <d4>",
        "(<d3>) <d3>-<d4>",
        "<d3>-<d3>-<d4>",
        "0<d1> <d2> <d2> <d2> <d2>",
        "Tel. {0<d2-4> <d6-7>}",
    ),
    "account": ("<d3>-<d2>-<d4>", "<u2><d20>", "<u2><d2> <d4> <d4> <d4> <d4> <d2>"),
    "secret": (
        "password={<a6-10>}",
        "password={<a8-20>}",
        "password={<x12-24>}",
        "api_key={<a20-32>}",
        'token = "{<x32-40>}"',
        'secret: "{<a16-32>}"',
        "AKIA<k16>",
    ),
}
# Hard negatives: these closely resemble PII, so the tagger needs many examples of them.
_NUMBER_TEMPLATES = (
    "<d1-4>",
    "<d5-9>",
    "<d1-4> <d1-4>",
    "(<d4>)",
    "<d4>-<d4>",
    "20<d2>-<d2>-<d2>",
    "<d2>/<d2>/<d4>",
    "<d1-2>.<d2>.<d4>",
    "<d2>:<d2>:<d2>",
    "$<d1-3>,<d3>.<d2>",
    "<d1-3>,<d3>,<d3>",
    "+<d1-2>.<d1>%",
    "version <d1>.<d1-2>",
    "v<d1>.<d1-2>.<d1-2>",
    "No. <d4-8>",
    "#<x6>",
    "<u1-3><d1-4>",
    "ISBN 978-<d1>-<d3>-<d5>-<d1>",
)
_MAX_NUMBERS = 2
_NOISE_TEMPLATES = ("<r4-40>", "<r40-300>", "<l70-300>", " ".join(["<l2-8>"] * 12))
_NON_PII_TEMPLATES = (
    *_NUMBER_TEMPLATES,
    "https://www.<l4-9>.com/<l3-8>",
    "<l3-8>.<l2-3>",
    "@<l4-9>",
    "[<l2-6>]",
    "(<l2-8>)",
    "<l3-8>=<d1-3>",
    '<l3-8> = "<l3-8>"',
    '<l3-8>: "<u1><l3-8>',
    "<l2-8>-<l2-8>'s",
    "<u1><l3-8> <u1><l3-8>",
    "<u2-12> <u2-12>",
    "<u12-24>",
    "<l12-70>",
)
_DEFAULT_PASSAGE = (
    "The office is at the end of a quiet road, and it opens just before nine. If you have any "
    "questions about your order, please keep the receipt; we will fix it quickly, free of charge."
)
_SURROUNDING_PUNCTUATION = (("", ""),) * 6 + (
    ("", "."),
    ("", ","),
    ("", ".\n"),
    ("\n", ""),
    ("(", ")"),
    ("<", ">"),
)


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        size = rng.randint(int(match[2]), int(match[3] or match[2]))
        characters = rng.choices(_PLACEHOLDER_ALPHABETS[match[1]], k=size)
        return characters[0] * size if match[1] == "r" else "".join(characters)

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _is_covered_by_patterns(passage: str) -> bool:
    pattern_spans = find_pattern_spans(passage)
    return all(
        any(
            span.start < candidate.end() and candidate.start() < span.end
            for span in pattern_spans
        )
        for candidate in _POSSIBLE_PII.finditer(passage)
    )


def _insert_value(
    example: Example, template: str, kind: str | None, rng: Random
) -> Example:
    """Return the example with a value inserted between words, labelled if ``kind`` is given."""
    passage, existing_spans = example
    gaps = [gap.start() for gap in re.finditer("^| |$", passage)]
    gaps = [
        gap for gap in gaps if not any(s.start < gap < s.end for s in existing_spans)
    ]
    safe_gaps = [
        gap
        for gap in gaps
        if not _VALUE_CHARS.search(passage, max(0, gap - 2), gap + 3)
    ]
    insert_pos = rng.choice(safe_gaps or gaps)
    opening, closing = rng.choice(_SURROUNDING_PUNCTUATION)
    head = passage[:insert_pos] + (" " if insert_pos else "") + opening
    closing += "" if insert_pos else " "
    filled = _fill_template(template, rng)
    prefix, value, suffix = (
        re.split("[{}]", filled) if "{" in filled else ("", filled, "")
    )
    spans = [Span(kind, len(head + prefix), len(head + prefix + value))] if kind else []
    text = head + prefix + value + suffix + closing + passage[insert_pos:]
    for span in existing_spans:
        shift = len(text) - len(passage) if span.start >= insert_pos else 0
        spans.append(Span(span.kind, span.start + shift, span.end + shift))
    return text, spans


def _generate_example(passage: str, rng: Random) -> Example:
    kind = None if rng.random() < 0.4 else rng.choice(list(_PII_TEMPLATES))
    template = rng.choice(_PII_TEMPLATES[kind] if kind else _NON_PII_TEMPLATES)
    example = _insert_value((passage, find_pattern_spans(passage)), template, kind, rng)
    for number_template in rng.choices(
        _NUMBER_TEMPLATES, k=rng.randint(0, _MAX_NUMBERS)
    ):
        example = _insert_value(example, number_template, None, rng)
    if rng.random() < 0.1:
        example = _insert_value(example, rng.choice(_NOISE_TEMPLATES), None, rng)
    return example


def generate_labelled_examples(
    passages: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate examples by inserting random PII and non-PII values into sampled passages.

    Passages that may contain PII missed by the patterns are excluded, since those false negatives
    would train the tagger to miss it too.
    """
    rng = Random(seed)
    base_passages = [
        *filter(_is_covered_by_patterns, passages),
        *[_DEFAULT_PASSAGE] * (1 + len(passages) // 20),
    ]
    return [
        _generate_example(rng.choice(base_passages), rng) for _ in range(n_examples)
    ]
