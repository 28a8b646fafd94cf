"""Document quality rules: a table of thresholds compiled into one projection.

Every rule bounds one ratio of a document. The ratios come from counts that Spark's own
functions take from the whole text, so no row leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.columns import let, split_words, text_or_empty

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with der die und das ist von nicht ein zu den "
    "le la les et des est une que dans de el los las y en un por con no se"
).split()

#: The least words of a document, and the most percent of them in repeated windows.
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A document passes if ``least <= ratio <= most``; a bound of None is open."""

    ratio: str
    least: float | None = None
    most: float | None = None

    def passes(self, ratios: Column) -> Column:
        ratio = ratios[self.ratio]
        bounds = [ratio >= self.least] if self.least is not None else []
        bounds += [ratio <= self.most] if self.most is not None else []
        return reduce(lambda a, b: a & b, bounds, F.lit(True))


#: The ratios by the counts they are made of.
RATIOS = {
    ("word_chars", "n_words"): "mean_word_chars",
    ("n_symbols", "n_words"): "symbols_per_word",
    ("n_stop_words", "n_words"): "stop_word_share",
    ("n_dup_lines", "n_lines"): "duplicate_line_share",
    ("n_upper_words", "n_words"): "upper_case_word_share",
    ("n_exclamations", "n_words"): "exclamations_per_word",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_upper_words",
    "n_exclamations",
)
RULES = (
    Rule("mean_word_chars", 3, 12),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.5),  # one repeated line never fails a short text
    Rule("upper_case_word_share", most=0.3),
    Rule("exclamations_per_word", most=0.2),
)


def repeated_words(tokens: Column) -> Column:
    """How many words of the array lie in a window of three words that occurs at least twice.

    Windows are sorted by hash, so that equal ones lie side by side; each repeated one then
    covers its words up to the next repeated one.
    """

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at"))

    def starts(windows: Column) -> Column:
        def repeated(w: Column, k: Column) -> Column:
            return F.coalesce(w["hash"] == F.get(windows, k - 1)["hash"], F.lit(False)) | F.coalesce(
                w["hash"] == F.get(windows, k + 1)["hash"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(windows, repeated), lambda w: w["at"]))

    def covered(at: Column) -> Column:
        own = F.transform(at, lambda i, k: F.least(F.get(at, k + 1) - i, F.lit(WINDOW)))  # the last has no next
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    windows = F.transform(F.sequence(F.lit(0), F.size(tokens) - WINDOW), window)
    return F.when(F.size(tokens) > WINDOW, let(let(F.sort_array(windows), starts), covered)).otherwise(F.lit(0))


def counts(text: Column) -> Column:
    """What the rules rest on, as a struct of longs.

    A symbol is one of ``#*$%&|<>``. A duplicate line has a word and equals an earlier line.
    """

    def of(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
            "n_upper_words": F.size(F.filter(words, lambda w: w.rlike(r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$"))),
            "n_exclamations": F.regexp_count(text, F.lit("!")),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in found.items()])

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(split_words(text), lambda words: let(lines, lambda own: of(words, own)))


def ratios(found: Column) -> Column:
    def per(count: str, of: str) -> Column:
        return (found[count] / F.greatest(found[of], F.lit(1))).alias(RATIOS[count, of])

    return F.struct(*[per(*pair) for pair in RATIOS])


def judge_quality(documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``documents`` with the counts, ``base_failed`` (too short, or mostly repetition) and
    ``kept``: false if ``base_failed`` or if any rule fails.

    Columns of the same names are replaced. A null text counts as empty, gives zeros and fails.
    The verdict is one expression that names each count once, so a filter on it pushed down
    to the scan still computes each count once.
    """

    def verdict(found: Column) -> Column:
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        passed = let(ratios(found), lambda r: reduce(lambda a, b: a & b, [rule.passes(r) for rule in rules], F.lit(True)))
        return F.struct(*[found[c].alias(c) for c in COUNTS], failed.alias("base_failed"), (~failed & passed).alias("kept"))

    judged = documents.withColumn("_quality", let(let(text_or_empty(text), counts), verdict))
    return judged.withColumns({c: F.col("_quality")[c] for c in (*COUNTS, "base_failed", "kept")}).drop("_quality")
