"""Rule-based quality filter: a threshold table compiled into one projection.

``text_measures`` turns each text into counts (words, symbols, repeated lines,
repeated phrases, stop words) with built-in column functions, and
``compile_rules`` turns a table of ``Rule`` rows into a single boolean column.
Nothing leaves the JVM and nothing is shuffled, so the cost is one pass over
the texts.

Defined results for odd input: a null text counts as a text without words; a
text without words fails the minimum length; repeated rows are judged one by
one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it for was that with as on at by this an be are from or have not "
    "der die das und ist von den mit zu ein eine nicht auf im sich des für als auch "
    "le la les de des et un une est que qui dans pour pas sur du au avec en "
    "el los las y que del se por con una para es lo no su al como"
).split()

WINDOW = 8
_WHITE = r"' \t\n\u000B\u000C\r'"
_POSITION_BITS = 24


@dataclass(frozen=True)
class Rule:
    """Keep a text only while ``low <= measure <= high`` (a missing bound is open)."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Texts outside the base rules are unusable whatever the other measures say.
BASE_RULES = (
    Rule("enough words", "n_words", low=20),
    Rule("few repeated phrases", "100 * n_repeat_words - 30 * n_words", high=0),
)

RULES = (
    Rule("word length", "word_chars / n_words", low=2, high=15),
    Rule("symbols per word", "n_symbols / n_words", high=0.1),
    Rule("exclamation marks per word", "n_exclamations / n_words", high=0.2),
    Rule("capital letters", "n_capitals / word_chars", high=0.4),
    Rule("stop words", "n_stop_words / n_words", low=0.03),
    Rule("repeated lines", "n_dup_lines / n_lines", high=0.3),
)


def _without(characters: str) -> str:
    return f"translate(body, {characters}, '')"


def text_measures(documents: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Counts of every whole text, one row per input row.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with
    a word that equal an earlier line; ``n_repeat_words`` counts the words
    inside any run of eight words that the text holds at least twice.
    """
    stop_words = ", ".join(f"'{w}'" for w in sorted(set(STOP_WORDS)))
    low_bits = (1 << _POSITION_BITS) - 1
    steps = [
        {"body": f"coalesce(`{text}`, '')"},
        {"trimmed": f"trim(BOTH {_WHITE} FROM body)"},
        {
            "words": r"if(trimmed = '', array(), split(trimmed, '[\\x20\\x09-\\x0D]+'))",
            "lines": f"filter(split(body, '\\n'), line -> trim(BOTH {_WHITE} FROM line) <> '')",
        },
        {
            "n_words": "cast(size(words) as bigint)",
            "word_chars": f"cast(length({_without(_WHITE)}) as bigint)",
            "n_symbols": f"cast(length(body) - length({_without(repr('#*$%&|<>'))}) as bigint)",
            "n_exclamations": f"length(body) - length({_without(repr('!'))})",
            "n_capitals": f"length(body) - length({_without(repr('ABCDEFGHIJKLMNOPQRSTUVWXYZ'))})",
            "n_lines": "size(lines)",
            "n_dup_lines": "cast(size(lines) - size(array_distinct(lines)) as bigint)",
            "n_stop_words": f"size(filter(words, w -> lower(w) in ({stop_words})))",
            "word_hashes": "transform(words, w -> xxhash64(w))",
        },
        {
            "windows": f"if(n_words < {WINDOW}, cast(array() as array<bigint>), transform("
            f"sequence(1, cast(n_words as int) - {WINDOW - 1}), i -> xxhash64(slice(word_hashes, i, {WINDOW}))))"
        },
        # Sorting hash and position as one number puts equal windows side by side.
        {"placed": f"sort_array(transform(windows, (h, i) -> (h & ~{low_bits}L) | i))"},
        {
            "repeats": "sort_array(transform(filter(placed, (x, k) -> "
            + " or ".join(
                f"coalesce(x & ~{low_bits}L = get(placed, {k}) & ~{low_bits}L and "
                f"get(windows, cast(x & {low_bits}L as int)) = get(windows, cast(get(placed, {k}) & {low_bits}L as int)), false)"
                for k in ("k - 1", "k + 1")
            )
            + f"), x -> x & {low_bits}L))"
        },
        {
            "n_repeat_words": "aggregate(transform(repeats, (p, k) -> "
            f"least({WINDOW}L, coalesce(get(repeats, k + 1) - p, {WINDOW}L))), 0L, (total, x) -> total + x)"
        },
    ]
    out = documents.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`"))
    for step in steps:
        out = out.select("*", *[F.expr(sql).alias(name) for name, sql in step.items()])
    return out.select(
        *[F.col(f"`{c}`") for c in keep],
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "n_exclamations", "n_capitals", "n_lines", "n_stop_words",
    )


def compile_rules(rules: Sequence[Rule]) -> Column:
    """One boolean column that is true when a row of measures is inside every bound."""
    passed = F.lit(True)
    for rule in rules:
        value = F.expr(rule.measure)
        if rule.low is not None:
            passed = passed & F.coalesce(value >= F.lit(rule.low), F.lit(False))
        if rule.high is not None:
            passed = passed & F.coalesce(value <= F.lit(rule.high), F.lit(False))
    return passed


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """Measures of every document with ``base_failed`` and the verdict ``kept``."""
    measured = text_measures(documents).withColumn("base_failed", ~compile_rules(base))
    return measured.withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(compile_rules(rules))
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the table by the standard rules."""
    return apply_quality_rules(load_table(spark, data_dir, "documents"))
