"""Heuristic quality rules on the words and lines of a text, in Spark built-ins only.

``with_measures`` counts words, symbols, stop words and repetition once per text; ``RULES`` is a table
of thresholds on ratios of these counts, compiled by ``verdict`` into one boolean expression. All work
is row-wise inside the scan stage, without a shuffle and without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.core import compute_once

# White space that separates words: space and U+0009 to U+000D.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das den der des die ein eine ist mit nicht sich und von zu "
    "au avec ce dans du et est il la le les ne pas pour que qui sur un une "
    "al como con de del el en es las lo los no para por se su una y"
).split()


class Rule(NamedTuple):
    """Keep a text when ``least <= top / bottom <= most``; measures name columns of ``with_measures``."""

    top: str
    bottom: str
    least: float
    most: float


RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", 0.0, 0.1),
    # Only languages in Latin letters have stop words here; texts in other scripts are not judged by them.
    Rule("n_stop_words", "n_latin_words", 0.05, 1.0),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
    Rule("n_repeat_words", "n_words", 0.0, 0.4),
)
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50


# One integer per three-word window: its hash above its position, so that sorting brings equal windows
# together. Position bits are as few as the text's length allows.
_WINDOW_KEYS = """
    sort_array(transform(
        slice(_words, 1, greatest(size(_words) - 2, 0)),
        (word, i) -> coalesce(shiftleft(xxhash64(word, _words[i + 1], _words[i + 2]), _bits) | i, 0L)
    ))
"""

# Whether the windows behind two keys are equal: hashes first, then the words themselves.
_SAME_WINDOW = """
    coalesce(
        shiftrightunsigned(key, _bits) = shiftrightunsigned(get(_keys, {other}), _bits)
        AND slice(_words, int(key & _mask) + 1, 3) = slice(_words, int(get(_keys, {other}) & _mask) + 1, 3),
        false
    )
"""
_REPEATED_WINDOWS = f"""
    transform(
        filter(_keys, (key, at) -> {_SAME_WINDOW.format(other="at - 1")} OR {_SAME_WINDOW.format(other="at + 1")}),
        key -> int(key & _mask)
    )
"""


def with_measures(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules read, all ``bigint``; a null text counts as empty.

    ``n_words`` and ``word_chars`` (code points in words); ``n_symbols``; ``n_stop_words``;
    ``n_latin_words`` (words with a letter from A to Z);
    ``n_lines`` (lines with a word) and ``n_dup_lines`` (those equal to an earlier line);
    ``n_repeat_words`` (words inside three-word windows found twice or more, the first included).
    Columns of the same names are replaced.
    """
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, "")),
        "n_stop_words": F.size(F.filter("_words", lambda word: F.lower(word).isin(STOP_WORDS))),
        "n_latin_words": F.size(F.filter("_words", lambda word: word.rlike("[A-Za-z]"))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.size(
            F.array_distinct(F.expr("concat(_starts, transform(_starts, i -> i + 1), transform(_starts, i -> i + 2))"))
        ),
    }
    # The row travels as one struct, so its column names cannot clash with those used here.
    texts = df.select(F.struct("*").alias("_row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    words = compute_once(
        texts,
        _words=F.array_remove(F.split("_text", SPACE), ""),
        _lines=F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    )
    bits = words.withColumn("_bits", F.expr("length(bin(size(_words)))"))
    keys = compute_once(bits.withColumn("_mask", F.expr("shiftleft(1L, _bits) - 1")), _keys=F.expr(_WINDOW_KEYS))
    starts = compute_once(keys, _starts=F.expr(_REPEATED_WINDOWS))
    measured = compute_once(starts, **{name: count.cast("long") for name, count in counts.items()})
    return measured.select(*(F.col("_row")[name].alias(name) for name in df.columns if name not in counts), *counts)


def base_failed() -> Column:
    """True for texts that are too short to judge or mostly repeat themselves."""
    return (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a measured text keeps to every rule and does not fail the base checks."""
    kept = ~base_failed()
    for rule in rules:
        top, bottom = F.col(rule.top), F.col(rule.bottom)
        kept = kept & (top >= rule.least * bottom) & (top <= rule.most * bottom)
    return kept
