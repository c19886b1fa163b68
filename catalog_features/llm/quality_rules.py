"""Quality rules that clean line by line before they judge a document.

Every line is tested for symbol noise, navigation and boilerplate.  Lines that
fail are removed; a document is rejected only when too much of its text went
with them, or when it is too short or mostly repetition.  Built from Spark
expressions only, so all of it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_features.operators.barrier import computed_once

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
#: Percent of words inside repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: Percent of word characters that must survive the line rules.
MIN_KEPT_PERCENT = 50

#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept all cookies",
    "we use cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "click here to",
    "share this article",
    "powered by wordpress",
    "lorem ipsum",
)
#: Such a phrase makes a line boilerplate if the line has at most so many words.
BOILERPLATE_WORDS = 20


def line_fails(line: Column) -> dict[str, Column]:
    """The rules a line can break; each is true, or false."""
    words = F.regexp_count(line, F.lit(WORD))
    symbols = F.regexp_count(line, F.lit(SYMBOL))
    return {
        # Punctuation: more than one symbol for every five words.
        "punctuation": 5 * symbols > F.greatest(words, F.lit(5)),
        # Navigation: a row of short entries between separators.
        "navigation": 4 * F.regexp_count(line, F.lit(r"[|»›·•]|\s[>/]\s")) > F.greatest(words, F.lit(4)),
        "boilerplate": (words <= BOILERPLATE_WORDS) & F.lower(line).rlike("|".join(BOILERPLATE)),
    }


def judge_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the cleaned text, its measures and a verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in three-word windows that occur
    twice or more), ``base_failed``, ``clean_text`` (the lines that pass; the text
    itself if all do; blank lines always stay) and ``kept``.  A null or empty text has no words and is
    rejected.  All other columns stay; columns of the new names are replaced.
    Windows are compared by 64-bit fingerprints within one document.  One pass
    over whole texts, without a shuffle; work grows as n log n of a text.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept")
    given = docs.drop(*new)
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n", -1)
    # The given columns travel as one, so none can clash with a working column.
    # Each step reads the arrays of the one before several times, so Spark
    # computes every array once per row.
    arrays = given.select(F.struct(*given.columns).alias("_row"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                          lines.alias("_all"), F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"))
    words, n = F.col("_words"), F.size("_words")

    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def with_words(lines: str) -> Column:
        return F.filter(lines, lambda line: line.rlike(WORD))

    measured = arrays.select(
        "_row", "n_symbols", n.cast("long").alias("n_words"), F.size("_all").alias("_count"), with_words("_all").alias("_lines"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        # Lines without a word break no rule, so paragraphs stay apart.
        F.filter("_all", lambda line: ~_fails(line)).alias("_passed"),
        F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), window)).alias("_windows"))
    enough = 100 * F.length(F.array_join(with_words("_passed"), "")) >= MIN_KEPT_PERCENT * F.length(F.array_join("_lines", ""))
    judged = (_with_repeated_words(measured)
              .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
              .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
              .withColumn("clean_text", F.when(F.size("_passed") == F.col("_count"), F.col("_row.text"))
                          .otherwise(F.array_join("_passed", "\n")))
              .withColumn("kept", ~F.col("base_failed") & ((F.size("_passed") == F.col("_count")) | enough))
              .select("_row.*", *new))
    return computed_once(judged)  # so a filter on the verdict repeats nothing


def _fails(line: Column) -> Column:
    rules = line_fails(line)
    return rules["punctuation"] | rules["navigation"] | rules["boilerplate"]


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """``n_repeat_words`` from ``_windows``, the fingerprints of all windows in order."""
    sorted_windows = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    rows = rows.withColumn("_sorted", sorted_windows)

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["h"] == x["h"], F.lit(False))

    rows = rows.withColumn("_repeats", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
    # A repeated window adds its three words, or fewer where the next one overlaps.
    added = F.transform("_repeats", lambda at, i: F.least(F.coalesce(F.get("_repeats", i + 1) - at, F.lit(3)), F.lit(3)))
    return rows.withColumn("n_repeat_words", F.aggregate(added, F.lit(0), lambda total, k: total + k).cast("long"))
