"""Heuristic quality rules, evaluated once and stored in a ledger table as failure bitmasks.

Scanning the text is the expensive step, so :func:`build_ledger` does it once and stores each document's
metrics and one bit per failed rule. A versioned :class:`Policy` defines which failures reject a
document. Applying a policy, comparing policies and running rule ablations then need only bitwise
operations on the ledger. All logic uses native Spark expressions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.arrays import drop_first, total
from fundlake.llm.columns import let, null_to_empty, expand_struct
from fundlake.storage import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A SQL failure condition on the text metrics. Never reuse a ``bit``: persisted ledgers depend on its meaning."""

    bit: int
    name: str
    fails_if: str

    def __post_init__(self):
        if not 0 <= self.bit < 63:
            raise ValueError(f"the bit of rule {self.name} must be between 0 and 62")


TOO_SHORT = Rule(0, "too_short", "n_words < 10")
REPETITIVE = Rule(1, "repetitive", "100 * n_repeat_words > 20 * n_words")
SYMBOL_HEAVY = Rule(2, "symbol_heavy", "100 * n_symbols > 30 * n_words")
REPEATED_LINES = Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
MOSTLY_UPPERCASE = Rule(4, "shouting", "100 * n_upper > 50 * word_chars")
MOSTLY_DIGITS = Rule(5, "mostly_digits", "100 * n_digits > 50 * word_chars")
SHORT_WORDS = Rule(6, "short_words", "word_chars < 3 * n_words")
LONG_WORDS = Rule(7, "long_words", "word_chars > 12 * n_words")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    SYMBOL_HEAVY,
    REPEATED_LINES,
    MOSTLY_UPPERCASE,
    MOSTLY_DIGITS,
    SHORT_WORDS,
    LONG_WORDS,
)


def build_bitmask(rules: Iterable[Rule]) -> int:
    """Return a bitmask with the bit of each given rule set."""
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class Policy:
    """A filter that keeps documents failing no ``required`` rules and at most ``tolerated`` ``advisory`` rules."""

    name: str
    version: int
    required: tuple[Rule, ...]
    advisory: tuple[Rule, ...] = ()
    tolerated: int = 0

    def __str__(self) -> str:
        return f"{self.name}/{self.version}"

    def keeps(self, failures: Column) -> Column:
        """Return whether a ledger row with the given failure bitmask passes this policy.

        Fails the job if any of the policy's rules was not evaluated for the row.
        """
        policy_mask = build_bitmask(self.required + self.advisory)
        n_warnings = F.bit_count(failures.bitwiseAND(build_bitmask(self.advisory)))
        passes = (failures.bitwiseAND(build_bitmask(self.required)) == 0) & (
            n_warnings <= self.tolerated
        )
        stale_ledger_error = F.raise_error(f"the ledger lacks rules of policy {self}")
        return F.when(
            F.col("evaluated").bitwiseAND(policy_mask) == policy_mask, passes
        ).otherwise(stale_ledger_error)


MINIMAL_POLICY = Policy("web_text", 1, required=(TOO_SHORT, REPETITIVE))
STANDARD_POLICY = Policy(
    "web_text",
    2,
    required=(*MINIMAL_POLICY.required, SYMBOL_HEAVY, MOSTLY_UPPERCASE),
    advisory=(REPEATED_LINES, MOSTLY_DIGITS, SHORT_WORDS, LONG_WORDS),
    tolerated=1,
)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _find_repeated_window_starts(ordered: Column) -> Column:
    """Return the ascending start positions of repeated n-grams, given a sorted array of n-grams."""

    def is_repeated(ngram: Column, i: Column) -> Column:
        return ngram["words"].isin(
            F.get(ordered, i - 1)["words"], F.get(ordered, i + 1)["words"]
        )

    return F.sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_words = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)),
    )
    return total(new_words, "long")


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(last_word: Column, start: Column) -> Column:
        return F.concat_ws(
            " ",
            *[F.get(words, start + offset) for offset in range(_REPEAT_WINDOW - 1)],
            last_word,
        )

    def count_words_in_repeats(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
        )
        # Most texts have no repeated n-grams, so a hash-based duplicate check lets them skip the sort.
        n_repeated = let(
            let(F.sort_array(indexed_ngrams), _find_repeated_window_starts),
            _count_covered_words,
        )
        return F.when(_count_duplicates(ngrams) > 0, n_repeated).otherwise(0)

    return let(
        F.transform(drop_first(words, _REPEAT_WINDOW - 1), build_ngram),
        count_words_in_repeats,
    )


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules. All are 0 for empty or null text.

    Words are split on ASCII whitespace and lines on line feeds. Characters are counted as code points.

    - ``n_words`` and ``word_chars``: the number of words and their total length.
    - ``n_symbols``, ``n_upper`` and ``n_digits``: symbols (any of ``#*$%&|<>``), uppercase letters and digits.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and how many of those duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 5-gram that occurs more than once in the text.
    """
    text = null_to_empty(text)

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]++", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_upper": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_lines": F.size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def build_ledger(
    docs: DataFrame,
    path: str | None = None,
    *,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Evaluate every rule on every document, write the results to a new table at ``path`` and return it.

    The ledger has one row per input row. The ``text`` column is replaced by the :func:`compute_text_metrics`
    fields and two bitmasks: ``failures`` for the failed rules and ``evaluated`` for all ``rules``. A rule
    passes if its condition is null. If ``path`` is omitted, the table is written to the shared directory.
    """
    if build_bitmask(rules).bit_count() < len(rules):
        raise ValueError("two rules share a bit")
    bits = [
        F.when(F.expr(rule.fails_if), build_bitmask([rule])).otherwise(0).cast("long")
        for rule in rules
    ]
    mask_columns = {
        "failures": reduce(
            lambda left, right: left.bitwiseOR(right), bits, F.lit(0).cast("long")
        ),
        "evaluated": F.lit(build_bitmask(rules)).cast("long"),
    }
    return materialize(
        expand_struct(docs, compute_text_metrics(text))
        .withColumns(mask_columns)
        .drop(text),
        "rule-ledger",
        path,
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag and a ``policy`` column with the policy's name and version."""
    return ledger.withColumns(
        {"kept": policy.keeps(F.col("failures")), "policy": F.lit(str(policy))}
    )


def decode_rule_names(bitmask: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return the names of the rules whose bits are set in ``bitmask``."""
    return F.array_compact(
        F.array(
            *[
                F.when(F.bit_get(bitmask, F.lit(rule.bit)) == 1, rule.name)
                for rule in rules
            ]
        )
    )


def _outcomes(ledger: DataFrame) -> DataFrame:
    """Aggregate document and word counts by ``failures`` and ``evaluated`` bitmask."""
    return ledger.groupBy("failures", "evaluated").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def compute_ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Measure the effect of removing each rule from a policy, returning one row per ``rule``.

    ``n_failed`` counts the documents that fail the rule. ``n_regained`` and ``words_regained`` count the
    additional documents and words kept without it. ``always_with`` lists the other rules failed by all
    documents that fail this rule, and ``seen_with`` lists those failed by at least one of them.
    """
    rules = policy.required + policy.advisory
    rule_structs = F.array(
        *[
            F.struct(F.lit(rule.name), F.lit(build_bitmask([rule])).cast("long"))
            for rule in rules
        ]
    )
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0
    other_failures = F.col("failures").bitwiseAND(F.bitwise_not("bit"))
    regained = policy.keeps(other_failures) & ~policy.keeps(F.col("failures"))

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    return (
        _outcomes(ledger)
        .select("*", F.inline(rule_structs).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            sum_if(failed, "n_docs").alias("n_failed"),
            sum_if(regained, "n_docs").alias("n_regained"),
            sum_if(regained, "n_words").alias("words_regained"),
            decode_rule_names(F.bit_and(F.when(failed, other_failures)), rules).alias(
                "always_with"
            ),
            decode_rule_names(F.bit_or(F.when(failed, other_failures)), rules).alias(
                "seen_with"
            ),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Sum ``n_docs`` and ``n_words`` by ``kept_before`` (old policy) and ``kept_after`` (new policy)."""
    kept_flags = old.keeps(F.col("failures")).alias("kept_before"), new.keeps(
        F.col("failures")
    ).alias("kept_after")
    return (
        _outcomes(ledger)
        .groupBy(*kept_flags)
        .agg(*[F.sum(name).alias(name) for name in ("n_docs", "n_words")])
    )
