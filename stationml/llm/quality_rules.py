"""Rule-based quality filtering: a table of thresholds, compiled into one built-in expression."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stationml.llm.tables import (
    with_pushdown_barrier,
    unused_column_name,
    text_or_empty,
)
from stationml.llm.words import WORD_PATTERN

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for with as was on be by are this from at have not or
    der die das und den von zu mit ist nicht sich des auf für im eine ein als dem auch
    de la le et les en un du une que est pour qui dans par sur au pas avec il ne
    el y los se del las por con no una su para es al lo como
    """.split())


@dataclass(frozen=True)
class Rule:
    """Bounds, both included, on one of a text's counts, or on its ratio to the count ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def fails(self, counts: Column) -> Column:
        """Whether a struct of counts breaks the rule, in exact arithmetic. 0 per 0 never does."""
        whole = counts[self.per] if self.per else lit(1)

        def excess_over(bound: float) -> Column:
            share = Fraction(bound).limit_denominator()
            return counts[self.count] * share.denominator - whole * share.numerator

        too_low = (
            lit(False) if self.at_least is None else excess_over(self.at_least) < 0
        )
        too_high = lit(False) if self.at_most is None else excess_over(self.at_most) > 0
        return too_low | too_high


# What no usable text breaks, in whatever language or style.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", at_most=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    text_col: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, the names of the ``failed_rules``, and ``kept`` if there are none.

    The counts, which rules refer to by name:

    - ``n_words``, and ``word_chars``, the code points in them
    - ``n_symbols``, the characters out of ``#*$%&|<>``, and ``n_capitals``
    - ``n_stop_words``, ignoring case and the punctuation around a word
    - ``n_repeat_words``, those in any run of three words that the text has twice or more
    - ``n_lines`` that hold a word, and of these ``n_dup_lines`` (equal to an earlier one),
      ``n_bullet_lines`` and ``n_ellipsis_lines``

    Every row is judged on its own whole text, with no shuffle and no Python, so repeated rows get
    the same verdict and ids do not matter. A null or empty text has all counts 0.
    """

    def judge(counts: Column) -> Column:
        names = array(*(when(rule.fails(counts), rule.name) for rule in rules))
        return counts.withField(
            "failed_rules", array_compact(names.cast("array<string>"))
        )

    name = unused_column_name(docs, "verdict")
    verdict = _evaluate_once(_text_counts(text_or_empty(text_col), stop_words), judge)
    judged = docs.withColumn(name, with_pushdown_barrier(verdict))
    columns = {field: col(name)[field] for field in judged.schema[name].dataType.names}
    return judged.withColumns(
        columns | {"kept": size(columns["failed_rules"]) == 0}
    ).drop(name)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``use`` mentions it, even within lambdas."""
    return transform(array(value), lambda bound: use(bound))[0]


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def is_stop_word(word: Column) -> Column:
        return lower(btrim(word, lit(".,;:!?\"'()"))).isin(sorted(stop_words))

    def count(words: Column, lines: Column) -> Column:
        def lines_like(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": matches("[#*$%&|<>]"),
            "n_capitals": matches(r"\p{Lu}"),
            "n_stop_words": size(F.filter(words, is_stop_word)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": lines_like(r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": lines_like(r"(?:\.\.\.|…)\s*+\z"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _evaluate_once(
        all_words,
        lambda words: _evaluate_once(all_lines, lambda lines: count(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the three-word windows, so that equal ones meet, and count the words that they cover."""
    count = size(words) - 2
    windows = transform(
        sequence(lit(0), count - 1),
        lambda at: struct(
            concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("words"),
            at.alias("at"),
        ),
    )

    def covered(ordered: Column) -> Column:
        ties = F.filter(
            sequence(lit(1), count - 1),
            lambda rank: ordered[rank]["words"] == ordered[rank - 1]["words"],
        )
        positions = transform(
            ties,
            lambda rank: array(
                *(
                    ordered[rank - back]["at"] + step
                    for back in (0, 1)
                    for step in range(3)
                )
            ),
        )
        return size(array_distinct(flatten(positions)))

    return _evaluate_once(sort_array(windows), covered)
