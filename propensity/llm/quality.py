"""Quality rules over texts: a table of thresholds compiled into Spark expressions.

Everything is measured in one pass over each text without user functions. A rule
names a measure and the range in which good texts lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Doesn't count as part of a word at its ends when stop words are looked for.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‚‘’‹›¿¡…–—"

#: Frequent words of English, French, German and Spanish; a good part of running text is made of them.
STOP_WORDS = (
    "the of and to in is that it was for with as at by from "
    "le la les de et un une en que des est pas pour dans "
    "der die das und ist von zu den mit sich ein eine auf "
    "el los las y del por con para una como"
).split()

#: Measure, least and largest value of a good text; None leaves a side open.
RULES = [
    ("n_words", 10, None),
    ("repeat_share", None, 0.2),
    ("mean_word_length", 2, 15),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.04, None),
    ("capital_share", None, 0.3),
    ("repeated_line_share", None, 0.3),
]
#: The rules that every text has to pass whatever else is chosen.
BASE_RULES = ("n_words", "repeat_share")


def _without(text: str, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(documents: DataFrame, window: int = 5) -> DataFrame:
    """``documents`` with counts of words, characters, symbols, repeated lines and repeated words.

    A null text counts as empty. Columns that have the name of a measure are replaced.
    """
    rows = documents.withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("quality_words", F.regexp_extract_all("text", F.lit(f"[^{SPACE}]+"), F.lit(0)))
    rows = rows.withColumn("quality_lines", F.filter(F.split("text", "\n", -1), lambda x: x.rlike(f"[^{SPACE}]")))
    n = F.size("quality_words")
    hashed = F.transform(
        F.sequence(F.lit(0), n - window),
        lambda i: F.xxhash64(*[F.get("quality_words", i + k) for k in range(window)]),
    )
    empty = F.array().cast("array<bigint>")
    rows = rows.withColumn("quality_windows", F.when(n >= window, hashed).otherwise(empty))
    # Windows in the order of their hashes: equal ones are neighbours. Only texts that repeat something need it.
    repeats = F.size(F.array_distinct("quality_windows")) < F.size("quality_windows")
    numbered = F.transform("quality_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    rows = rows.withColumn("quality_sorted", F.when(repeats, F.sort_array(numbered)))

    def like(i: Column, x: Column) -> Column:
        return F.coalesce(F.get("quality_sorted", i)["hash"] == x["hash"], F.lit(False))

    twice = F.filter("quality_sorted", lambda x, i: like(i - 1, x) | like(i + 1, x))
    rows = rows.withColumn("quality_twice", F.sort_array(F.transform(twice, lambda x: x["at"])))
    # A window adds the words that the one before it didn't cover.
    covered = F.aggregate(
        "quality_twice",
        F.struct(F.lit(-window).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda state, at: F.struct(
            at.alias("last"), (state["n"] + F.least(F.lit(window), at - state["last"])).alias("n")
        ),
        lambda state: state["n"],
    )
    counts = {
        "n_words": n,
        "word_chars": _without("text", SPACES),
        "n_symbols": F.length("text") - _without("text", SYMBOLS),
        "n_dup_lines": F.size("quality_lines") - F.size(F.array_distinct("quality_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("quality_lines"),
        "n_stop_words": F.size(
            F.filter("quality_words", lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(STOP_WORDS))
        ),
        "n_capitals": F.length("text") - _without("text", CAPITALS),
    }
    kept = [c for c in documents.columns if c not in counts]
    return rows.select(*kept, *[c.cast("long").alias(name) for name, c in counts.items()])


def judge_quality(documents: DataFrame, rules: list[tuple] = RULES) -> DataFrame:
    """Counts, ratios and ``kept`` for every row: whether the text passes all ``rules``.

    ``base_failed`` says that it is too short or repeats itself too much. A text
    without words fails. The text itself is not returned.
    """
    ratios = {
        "repeat_share": F.col("n_repeat_words") / F.col("n_words"),
        "mean_word_length": F.col("word_chars") / F.col("n_words"),
        "symbols_per_word": F.col("n_symbols") / F.col("n_words"),
        "stop_word_share": F.col("n_stop_words") / F.col("n_words"),
        "capital_share": F.col("n_capitals") / F.col("word_chars"),
        "repeated_line_share": F.col("n_dup_lines") / F.col("n_lines"),
    }
    ratios = {name: F.when(F.col("n_words") > 0, ratio) for name, ratio in ratios.items()}
    measured = measure(documents).drop("text").withColumns(ratios)

    def passes(name: str, least: float | None, most: float | None) -> Column:
        within = F.lit(True)
        if least is not None:
            within &= F.col(name) >= least
        if most is not None:
            within &= F.col(name) <= most
        return F.coalesce(within, F.lit(False))

    failed = ~(passes("n_words", 10, None) & (100 * F.col("n_repeat_words") <= 20 * F.col("n_words")))
    every = F.lit(True)
    for rule in rules:
        every &= passes(*rule)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & every})
