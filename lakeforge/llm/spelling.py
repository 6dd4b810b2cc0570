"""Spelling variants: words one edit apart, found by sorting rotations.

A word is closed with a terminator and written down in all its rotations. With
the edited character rotated to the end, two words that differ in it share
everything before it: ``colour`` and ``coloxr`` both start a rotation with
``r<end>colo``. A word that lacks the character is that very start. So each
rotation joins the range of the prefix that skips its last character, and, as a
whole, the range of itself. A range holds at most one word per character of the
alphabet, and one scan of the sorted ranges tells each word how many
neighbours it has there and which of them is the most frequent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.session import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
END = "\0"
# Different words that a task counts before it hands them on.
HELD_WORDS = 200_000
# Longer prefixes are compared by their digests, so that a long word doesn't fill the disk with its rotations.
WHOLE_PREFIX = 64


def word_counts(df: DataFrame, text: str = "text", letters: str = LETTERS, min_length: int = 6) -> DataFrame:
    """``word, n``: how often each run of ``letters`` with ``min_length`` or more occurs in all texts.

    Only A to Z are lower-cased. NULL and empty texts hold no words, repeated
    rows count each time, and texts of any length are read whole.
    """
    run = f"[{letters}]{{{min_length},}}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(run).findall, Counter()

        def counted() -> pa.RecordBatch:
            whole = Counter()
            for word, n in seen.items():
                whole[word.translate(LOWER)] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(whole.keys(), pa.string()), pa.array(whole.values(), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                seen.update(find(value.as_py() or ""))
                if len(seen) > HELD_WORDS:
                    yield counted()
        yield counted()

    counts = df.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, near, near_n``: each word's neighbours, those exactly one edit away.

    An edit inserts, deletes or replaces one code point. ``near`` is the most
    frequent neighbour, the smallest in code point order of several, and
    ``near_n`` its count; both are NULL without neighbours. ``words`` has one row
    per word; NULL words are left out. Time grows with the square of a word's length.
    """
    words = words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n"))
    at, word = F.col("at"), F.col("word")
    before, after = F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.char_length(word))
    places = words.withColumn("at", F.explode(F.sequence(F.lit(1), F.char_length("word") + 1)))
    edited = F.substring(word, at, F.lit(1))
    # The character at ``at`` is skipped, or the rotation that starts there is taken whole.
    skipped = places.where(at <= F.char_length(word)).select(
        "word", "n", F.concat(after, F.lit(END), before).alias("prefix"), edited.alias("edited"))
    whole = places.select("word", "n", F.concat(edited, after, F.lit(END), before).alias("prefix"), F.lit("").alias("edited"))
    # Within a run of one letter every deletion gives the same word: only the first counts.
    first = F.when(F.col("edited") != "", (F.col("edited") != F.substring("prefix", -1, 1)).cast("int")).otherwise(0)
    ranges = skipped.unionByName(whole).withColumn("first", first).withColumn(
        "prefix", F.when(F.char_length("prefix") > WHOLE_PREFIX, F.sha2("prefix", 256)).otherwise(F.col("prefix")))

    members = (Window.partitionBy("prefix").orderBy(F.desc("n"), "word")
               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    lacking = (F.col("edited") == "").cast("int")
    top = F.struct((-F.col("n")).alias("n"), "word")
    scanned = (ranges.select(
        "word", "n", "first", lacking.alias("lacking"), F.count(F.lit(1)).over(members).alias("size"),
        F.sum(lacking).over(members).alias("n_lacking"), F.sum("first").over(members).alias("n_first"),
        F.first(top).over(members).alias("best"), F.nth_value(top, 2).over(members).alias("second"))
        .where("size > 1"))
    neighbours = scanned.select(
        "word", "n",
        F.when(F.col("lacking") == 1, F.col("n_first"))
        .otherwise(F.col("size") - F.col("n_lacking") - 1 + F.col("first") * F.col("n_lacking")).alias("near"),
        F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best")).alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("long").alias("near"),
                         F.lit(None).cast("struct<n:bigint,word:string>").alias("best"))
    return (neighbours.unionByName(alone).groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n")))


def variant_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: rare words beside the common ones they are variants of.

    A word's ``form`` is its most frequent neighbour if that is at least
    ``times`` (2 or more) as frequent, else NULL. ``root`` is where the forms
    lead in the end: the word itself if it has none. Counts grow at every
    step, so chains are short and never circular.
    """
    checkpoint_root(words.sparkSession)
    form = F.when(F.col("near_n") >= times * F.col("n"), F.col("near"))
    found = near_words(words).withColumn("form", form).checkpoint()
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Every step doubles the way that a link has come.
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        links = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.when(F.col("form").isNotNull(), F.col("near_n")).alias("form_n"))
