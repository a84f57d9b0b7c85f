"""Document quality rules, as one projection of Spark expressions.

Counts come from the whole text. A table of thresholds on ratios of those
counts becomes a single boolean column; no user functions run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as on be by are was this from at an "
    "der die das und den im ist von mit sich nicht ein eine auf für zu als des "
    "le la les des et est une dans que pour pas sur de un du en avec "
    "el los las y por se del con una su para al lo no"
).split()


class Rule(NamedTuple):
    """Keep documents whose measure lies between the two bounds, both included."""

    measure: str
    low: float | None
    high: float | None


#: Ratios that prose keeps to. Measures are those of ``ratios``.
RULES = (
    Rule("word_length", 2.0, 12.0),
    Rule("symbols_per_word", None, 0.10),
    Rule("marks_per_word", None, 0.35),
    Rule("stop_word_share", 0.05, None),
    Rule("repeated_line_share", None, 0.30),
    Rule("repeated_word_share", None, 0.30),
)


def ratios() -> dict[str, Column]:
    """The measures that rules can name, from the columns of ``text_counts``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / lines,
        "repeated_word_share": F.col("n_repeat_words") / words,
    }


def passes(rules: tuple[Rule, ...]) -> Column:
    """Whether a document keeps to all rules."""
    found = ratios()
    kept = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            kept &= found[rule.measure] >= rule.low
        if rule.high is not None:
            kept &= found[rule.measure] <= rule.high
    return kept


def _once(rows: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """Compute columns in a step of their own, so that later expressions read them and don't repeat them."""
    made = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*keep, F.inline(F.array(made)))


def text_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of words, characters, symbols, lines and repetitions for each whole text.

    A word is a run of characters other than space and control characters 9 to
    13. ``n_dup_lines`` counts lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in three-word windows that occur more than once.
    Windows are compared by 64-bit hashes. A null or empty text has counts of 0.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    rows = _once(
        rows,
        ["doc_id"],
        n_symbols=F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
        n_marks=F.regexp_count("_text", F.lit(r"[!?;:=/\\{}\[\]_~^+]")).cast("long"),
        _words=F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""),
        _lines=F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    )
    words = F.col("_words")
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.struct(
                F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at")
            ),
        ),
    )
    rows = _once(
        rows,
        ["doc_id", "n_symbols", "n_marks"],
        n_words=F.size(words).cast("long"),
        word_chars=F.char_length(F.array_join(words, "")).cast("long"),
        n_stop_words=F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long"),
        n_lines=F.size("_lines").cast("long"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        _windows=F.sort_array(windows),
    )
    sorted_windows = F.col("_windows")
    repeated = F.filter(
        sorted_windows,
        lambda w, k: F.coalesce(F.get(sorted_windows, k + 1)["window"] == w["window"], F.lit(False))
        | F.coalesce(F.get(sorted_windows, k - 1)["window"] == w["window"], F.lit(False)),
    )
    covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_marks", "n_stop_words", "n_lines", "n_dup_lines",
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def judge_quality(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Counts per document with ``base_failed`` (too short, or over half repeated) and ``kept`` (it isn't, and keeps to the rules).

    Every row is judged on its own, repeated rows alike. An empty table gives no rows.
    """
    counts = _once(
        text_counts(docs, doc_id, text),
        ["*"],
        base_failed=(F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    )
    return counts.withColumn("kept", ~F.col("base_failed") & passes(rules))
