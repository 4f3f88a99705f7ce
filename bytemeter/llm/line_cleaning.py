"""Cleaning documents line by line, then rejecting those that lose too much.

A line is removed when it breaks one of these rules:

* punctuation: more than a tenth of its characters are mark-up symbols, or a
  fifth of its words end in ``!!``, or it has 20 words or more and no
  punctuation at all;
* navigation: three or more ``|`` or ``>`` separators between words;
* boilerplate: licence, copyright, cookie, log-in and subscription phrases.

A document that keeps less than half of its words is rejected. All of it runs
as column expressions; no row leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.common import let, read_table

SPACE = " \t\n\x0b\x0c\r"
WORDED = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
BOILERPLATE = ("licensed under", "all rights reserved", "copyright (c)", "copyright ©", "copyright 19", "copyright 20",
               "terms of use", "terms of service", "privacy policy", "accept cookies", "accept all cookies", "uses cookies",
               "sign in", "log in", "subscribe to", "enable javascript")
LEAST_KEPT = 0.5


def words_of(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice.

    Sorting the windows' whole hashes, each with its place, brings equal windows
    together however long the text is.
    """
    hashes = let(words, lambda w: F.transform(F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at"))))

    def found_again(order: Column) -> Column:
        twins = F.filter(F.transform(order, lambda x, k: F.when(x["hash"] == F.get(order, k + 1)["hash"], k)), lambda k: k.isNotNull())
        return F.flatten(F.transform(twins, lambda k: F.array(F.get(order, k)["at"], F.get(order, k + 1)["at"])))

    covered = F.flatten(F.transform(F.array_distinct(let(F.sort_array(hashes), found_again)), lambda at: F.array(at, at + 1, at + 2)))
    return F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))


def fails(line: Column) -> Column:
    """Whether a line breaks one of the rules; a line without words breaks none."""
    n = F.regexp_count(line, F.lit(WORDED + "+"))
    return ((F.regexp_count(line, F.lit(SYMBOL)) * 10 > F.length(line))
            | ((F.contains(line, F.lit(" | ")) | F.contains(line, F.lit(" > "))) & (F.regexp_count(line, F.lit(r" [|>] ")) >= 3))
            | (F.contains(line, F.lit("!!")) & (F.regexp_count(line, F.lit(r"!!(?=[\x20\x09-\x0D]|$)")) * 5 > n))
            | (~line.rlike(r"\p{P}") & (n >= 20))
            | let(F.lower(line), lambda x: reduce(Column.__or__, [F.contains(x, F.lit(phrase)) for phrase in BOILERPLATE])))


def clean_lines(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the cleaned text, counts, and the verdicts.

    ``base_failed``: fewer than 50 words, or more than half of them repeated
    (see ``repeated_words``). ``kept``: not that, and at least half of the words
    are in lines that pass. A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"),
                        F.transform(F.split(text, "\n", -1), lambda line: F.struct(line.alias("line"), fails(line).alias("fails"))).alias("lines"))
    worded = F.filter("lines.line", lambda line: line.rlike(WORDED))
    lost = F.aggregate(F.filter("lines", lambda x: x["fails"]), F.lit(0), lambda n, x: n + F.regexp_count(x["line"], F.lit(WORDED + "+")))
    return (lines.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        (F.size("words") - lost).cast("long").alias("n_words_left"),
        F.array_join(F.transform(F.filter("lines", lambda x: ~x["fails"]), lambda x: x["line"]), "\n").alias("text"))
        .withColumn("base_failed", (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words_left") >= F.col("n_words") * LEAST_KEPT)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of line cleaning for every document."""
    return clean_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_left")
