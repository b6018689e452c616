"""Document quality rules, with failures stored as a bitmask. Runs entirely in the JVM.

Text metrics are computed once and stored in the ledger, a table with each document's metrics and
one bit set per failed rule. Policies and ablations read only the ledger, so changing the rules
does not require another scan of the corpus.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.corpus import select_texts

# Maps each rule name to a SQL predicate on the metrics that is true when a document fails. A
# rule's position is its bit index. All rules are language-agnostic.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "letterless_words": "100 * n_letterless_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
_MAX_RULES = 63


@dataclass(frozen=True)
class Policy:
    """Rejects documents failing any ``fatal`` rule or more than ``tolerance`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0


BASE_POLICY = Policy(1, fatal=("few_words", "repeated_phrases"))
PROSE_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "letterless_words",
        "repeated_lines",
        "short_words",
        "long_words",
        "capitals",
    ),
    minor=("some_repeated_lines", "bullet_lines", "ellipsis_lines"),
    tolerance=1,
)
POLICIES = (BASE_POLICY, PROSE_POLICY)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; inside a lambda, Spark recomputes it per element."""
    return F.transform(F.array(value), func)[0]


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting the trigrams with their positions makes duplicates adjacent, so this is
    O(n log n) in the text length and needs no shuffle.
    """

    def count_covered_words(ordered: Column) -> Column:
        def get_positions(idx: Column) -> Column:
            starts = (ordered[idx]["start"], ordered[idx - 1]["start"])
            return F.array(*(start + offset for start in starts for offset in range(3)))

        indices = F.sequence(F.lit(1), F.size(ordered) - 1)
        dup_indices = F.filter(
            indices, lambda i: ordered[i]["text"] == ordered[i - 1]["text"]
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(dup_indices, get_positions)))
        )

    def count_repeats(trigrams: Column) -> Column:
        indexed = F.transform(
            trigrams, lambda t, i: F.struct(t.alias("text"), i.alias("start"))
        )
        has_repeats = F.size(F.array_distinct(trigrams)) < F.size(trigrams)
        return F.when(
            has_repeats, _evaluate_once(F.sort_array(indexed), count_covered_words)
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    trigrams = F.transform(
        starts, lambda i: F.concat_ws(" ", words[i], words[i + 1], words[i + 2])
    )
    return F.when(F.size(words) > 3, _evaluate_once(trigrams, count_repeats)).otherwise(
        0
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text metrics for each row. All metrics are 0 for null text.

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are
    ignored. Null and duplicate ids pass through; other columns are dropped.
    """
    words, lines = F.col("words"), F.col("lines")
    split_columns = {
        "words": F.regexp_extract_all("text", F.lit(r"\S+"), 0),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
    }

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": F.size(lines),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣▪]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*+$"),
    }
    columns = [value.cast("long").alias(name) for name, value in metrics.items()]
    return select_texts(docs).withColumns(split_columns).select("doc_id", *columns)


def with_failure_bits(
    metrics: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Evaluate ``rules`` on metrics or an existing ledger, adding or replacing ``failure_bits``.

    Rule names are stored in the column metadata, so a saved ledger is self-describing.
    """
    if len(rules) > _MAX_RULES:
        raise ValueError(f"a ledger holds at most {_MAX_RULES} rules")
    bits = [
        F.when(F.expr(rule), 1 << bit).otherwise(0)
        for bit, rule in enumerate(rules.values())
    ]
    failure_bits = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits, F.lit(0).cast("long")
    )
    ledger = metrics.withColumn("failure_bits", failure_bits)
    return ledger.withMetadata("failure_bits", {"rules": list(rules)})


def _rule_names(ledger: DataFrame) -> list[str]:
    return ledger.schema["failure_bits"].metadata["rules"]


def _rule_bitmask(ledger: DataFrame, rules: Iterable[str]) -> int:
    names = _rule_names(ledger)
    if unknown := set(rules).difference(names):
        raise ValueError(f"the ledger has no bits for {sorted(unknown)}")
    return sum(1 << names.index(rule) for rule in set(rules))


def accepts(ledger: DataFrame, policy: Policy, waived: Column | int = 0) -> Column:
    """Return a predicate for ledger rows that pass the policy, ignoring the ``waived`` bits."""
    bits = F.col("failure_bits").bitwiseAND(F.bitwise_not(F.lit(waived).cast("long")))
    n_minor = F.bit_count(bits.bitwiseAND(_rule_bitmask(ledger, policy.minor)))
    return (bits.bitwiseAND(_rule_bitmask(ledger, policy.fatal)) == 0) & (
        n_minor <= policy.tolerance
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact per policy in one ledger scan. An empty ledger yields no rows.

    ``n_failed`` counts documents that fail the rule, and ``n_kept`` those that pass the policy.
    ``n_regained`` and ``words_regained`` count the extra documents and words that would pass
    without the rule. ``implied_bits`` marks the rules failed by every document that fails this one.
    """
    counts_by_bitmask = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            (
                F.col("failure_bits").bitwiseAND(_rule_bitmask(ledger, [rule])) != 0
            ).alias("failed"),
            accepts(ledger, policy).alias("kept"),
            accepts(ledger, policy, waived=_rule_bitmask(ledger, [rule])).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in (*policy.fatal, *policy.minor)
    ]

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    is_regained = F.col("kept_without") & ~F.col("kept")
    return (
        counts_by_bitmask.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_docs", F.col("failed")).alias("n_failed"),
            sum_if("n_docs", F.col("kept")).alias("n_kept"),
            sum_if("n_docs", is_regained).alias("n_regained"),
            sum_if("n_words", is_regained).alias("words_regained"),
            F.bit_and(F.when(F.col("failed"), F.col("failure_bits"))).alias(
                "implied_bits"
            ),
        )
    )
