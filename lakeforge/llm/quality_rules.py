"""Heuristic quality rules over whole texts, compiled into one Spark projection.

``measured`` adds text metrics with built-in functions only. A table of
``Rule`` rows (metric, bounds) is compiled by ``verdict`` into a single
expression, so changing a threshold changes data, not code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "with", "for", "a",
              "le", "la", "les", "de", "des", "et", "un", "une", "est", "que",
              "der", "die", "das", "und", "ein", "zu", "den", "nicht", "von", "ist",
              "el", "los", "las", "en", "del", "por", "no", "y", "se", "con")


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= metric <= high``; a missing bound doesn't apply."""

    name: str
    metric: str
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_windows", "repeat_share", high=0.5),
)

RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=20),
    Rule("symbols", "symbols_per_word", high=0.25),
    Rule("stop_words", "n_stop_words", low=2),
    Rule("repeated_lines", "dup_line_share", high=0.5),
)


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the metrics of ``text`` to every row; NULL text counts as having no words.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words inside three-word windows that occur at least twice in the text,
    ``n_dup_lines`` the lines with a word that equal an earlier line.
    A ``_metrics`` struct holds all of them, so columns of the input never clash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    out = df.withColumn("_words", F.array_remove(F.split(body, SPACES), ""))
    # A window is identified by a 64-bit hash of its three words.
    out = out.withColumn("_windows", F.when(F.size("_words") >= 3, F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))))
    # Sorting brings equal windows together; only texts that have any are sorted.
    out = out.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    out = out.withColumn("_at", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, k: F.coalesce(x["h"] == F.get("_sorted", k - 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get("_sorted", k + 1)["h"], F.lit(False))),
        lambda x: x["i"])))
    covered = F.aggregate(
        "_at", F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
        lambda a: a["n"])
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = out.withColumn("_lines", lines)
    n_words, n_lines = F.size("_words").cast("long"), F.size("_lines").cast("long")
    out = out.withColumn("_counts", F.struct(
        n_words.alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        n_lines.alias("n_lines"),
        (n_lines - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.array_intersect("_words", F.array(*map(F.lit, STOP_WORDS)))).cast("long").alias("n_stop_words")))
    c = F.col("_counts")
    share = lambda part, whole: F.coalesce(c[part] / F.nullif(c[whole], F.lit(0)), F.lit(0.0))
    metrics = F.struct(
        "_counts.*", share("word_chars", "n_words").alias("mean_word_chars"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"))
    # Spark moves filters below projections and would then evaluate all of this once for every use of a
    # metric. It doesn't move them past a row number.
    return out.select(*df.columns, F.when(F.monotonically_increasing_id() >= 0, metrics).alias("_metrics"))


def fails(rule: Rule) -> Column:
    """Whether the measured row breaks ``rule``."""
    value, broken = F.col("_metrics")[rule.metric], F.lit(False)
    if rule.low is not None:
        broken = broken | (value < F.lit(rule.low))
    if rule.high is not None:
        broken = broken | (value > F.lit(rule.high))
    return broken


def verdict(rules: tuple[Rule, ...]) -> Column:
    """Names of the broken rules, in table order (empty when the text passes)."""
    return F.array_compact(F.array(*[F.when(fails(r), F.lit(r.name)) for r in rules]))


def judge(df: DataFrame, text: str = "text", base_rules: tuple[Rule, ...] = BASE_RULES,
          rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row with its ``_metrics`` and ``_broken``, the names of the rules it breaks.

    A text that breaks a base rule is rejected whatever the other rules say;
    empty and NULL texts break the length rule. Repeated rows are judged alike.
    """
    return (measured(df, text)
            .withColumn("_broken_base", verdict(base_rules))
            .withColumn("_broken", F.concat("_broken_base", verdict(rules))))
