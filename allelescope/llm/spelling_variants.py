"""Spelling variants: rare words that are one letter away from a common one.

Two words that differ by one inserted, deleted or replaced letter agree in one of two
disjoint chunks. So one word of a pair contributes its two halves, and the other its
positional grams that can equal them: an edit moves a chunk by one place at most, so only
grams at the start of a word, and at its end for lengths within one, are ever needed.

A short chunk such as a common ending would bring thousands of words together. What is
left of the word beside the chunk differs by one letter too, so the same split applies to
it, and the join key holds a chunk of both. Words meet only if they share three fourths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allelescope.llm.saved import saved

#: Runs of Latin letters, of which only A to Z are lower-cased.
WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(texts: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """`word, n` of every word of at least `least_length` letters that occurs `least_count` times."""
    runs = texts.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0))).alias("run"))
    words = runs.where(F.length("run") >= least_length).groupBy(F.translate("run", UPPER, LOWER).alias("word"))
    return words.agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def chunk_keys(word: Column, length: Column) -> Column:
    """The chunks that a word shares with a neighbour of `length` letters, if any edit
    between them lies outside: half of the word and half of the rest, in four ways."""
    half = F.floor(length / 2).cast("int")
    back = length - half
    keys = []
    for side, chunk, rest, size in (
        ("front", F.left(word, half), F.substring(word, half + 1, F.length(word)), back),
        ("back", F.right(word, back), F.left(word, F.length(word) - back), half),
    ):
        first = F.floor(size / 2).cast("int")
        keys += [
            F.concat_ws(" ", F.lit(f"{side} 1"), length, chunk, F.left(rest, first)),
            F.concat_ws(" ", F.lit(f"{side} 2"), length, chunk, F.right(rest, size - first)),
        ]
    return F.array(*keys)


def neighbours(words: DataFrame) -> DataFrame:
    """`word, near, near_n` for all words of `word, n` that differ by exactly one letter."""
    length = F.length("word")
    chunks = words.select("word", F.explode(chunk_keys(F.col("word"), length)).alias("key"))
    partners = words.select("word", "n", F.explode(F.array(length - 1, length, length + 1)).alias("length"))
    grams = partners.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(chunk_keys(F.col("word"), F.col("length"))).alias("key"))
    return chunks.join(grams, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n").distinct()


def with_roots(forms: DataFrame) -> DataFrame:
    """`word, root` of every row of `word, form`: the end of the chain of forms. Each pass
    doubles the steps taken, and counts at least double along a chain, so passes are few."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        longer = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        roots = saved(longer, "word-roots")


def spelling_variants(
    texts: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3, dominance: int = 2
) -> DataFrame:
    """Every word of the texts with its usual spelling: `word, form, root, n, n_near, form_n`.

    `form` is the most frequent word one letter away (of equals the first by code points),
    if it occurs `dominance` times as often or more; else null. `root` follows forms to the
    last one, and is the word itself if it has none. `n_near` counts the words one letter
    away. Null and empty texts have no words; repeated rows count each time; no words give
    an empty table.
    """
    words = saved(word_counts(texts, text_col, least_length, least_count), "words")
    best = neighbours(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    usual = F.col("n") * dominance <= -F.col("best.order")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    found = saved(found, "word-forms")
    roots = with_roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
