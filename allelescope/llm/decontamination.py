"""Benchmark passages in training documents, found with a positional inverted index.

The index holds a posting (term, document, position) for every word of the documents that
the benchmark uses at all. A benchmark window is looked up from its rarest term: that
term's postings, less its place in the window, are the possible starts; they are
intersected with the next rarest term's postings, and what is left with those of all other
terms. Only DataFrame operations are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allelescope.functions.bounded import broadcast_if_small
from allelescope.llm.saved import saved

WINDOW = 13
#: Share of a document's words inside benchmark windows from which on it is contaminated.
SHARE = 0.05
#: Everything in ASCII but digits and lower-case letters parts words.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased (A-Z) words of a text; none for null."""
    found = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BREAK)
    return F.coalesce(F.array_remove(found, ""), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Every run of `window` words of each item, or all words of a shorter item: item, window."""
    own = benchmark.select(F.col(item_col).alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    firsts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return own.select("item", F.explode(F.transform(firsts, lambda i: F.slice("words", i, F.lit(window)))).alias("window")).distinct()


def postings(docs: DataFrame, vocabulary: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The stored index: doc (a number of the row), id, n_words, position, term.

    `vocabulary` maps words to terms. The empty word, at position 0 of every document, is
    there so that each document has a posting."""
    own = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    own = own.select("doc", "id", F.size("words").cast("long").alias("n_words"), F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("position", "word"))
    return saved(own.join(broadcast_if_small(vocabulary), "word").drop("word"), "postings")


def _narrowed(starts: DataFrame, terms: DataFrame, index: DataFrame, slop: int) -> DataFrame:
    """`starts` (doc, window_id, start) at which each of `terms` (window_id, term, place)
    lies at its place, or up to `slop` words off. Windows without such terms stay."""
    needed = terms.groupBy("window_id").agg(F.count("*").alias("needed"))
    around = F.sequence(F.col("start") + F.col("place") - slop, F.col("start") + F.col("place") + slop)
    wanted = starts.join(broadcast_if_small(terms), "window_id").withColumn("position", F.explode(around))
    found = wanted.join(index.select("doc", "position", "term"), ["doc", "position", "term"])
    found = found.groupBy("doc", "window_id", "start").agg(F.count_distinct("place") if slop else F.count("*"))
    found = found.toDF("doc", "window_id", "start", "found").join(broadcast_if_small(needed), "window_id")
    rest = starts.join(broadcast_if_small(needed), "window_id", "left_anti")
    return found.where("found = needed").select("doc", "window_id", "start").unionByName(rest)


def matches(index: DataFrame, windows: DataFrame, terms: DataFrame, slop: int = 0) -> DataFrame:
    """Where windows occur: doc, window_id, start. With `slop` 0 these are exact phrases;
    else all words of a window must lie within `slop` words of their place, counted from
    its rarest word (proximity).

    `windows`: window_id, window (words). `terms`: word, term."""
    frequency = index.groupBy("term").agg(F.count("*").alias("n"))
    placed = windows.select("window_id", F.size("window").alias("length"), F.posexplode("window").alias("place", "word"))
    rarest = Window.partitionBy("window_id").orderBy("n", "place")
    placed = placed.join(terms, "word").join(frequency, "term").withColumn("rank", F.row_number().over(rarest))
    whole = Window.partitionBy("window_id")
    # A window with a word that no document has cannot occur.
    placed = saved(placed.withColumn("known", F.count("*").over(whole)).where("known = length").drop("word", "n"), "window-terms")
    first, second, others = (placed.where(c).select("window_id", "term", "place") for c in ("rank = 1", "rank = 2", "rank > 2"))
    starts = index.join(broadcast_if_small(first), "term").select("doc", "window_id", (F.col("position") - F.col("place")).alias("start"))
    rare = index.join(broadcast_if_small(second.select("term").distinct()), "term", "left_semi")
    starts = saved(_narrowed(starts, second, rare, slop), "window-starts")
    near = index.join(broadcast_if_small(starts.select("doc").distinct()), "doc", "left_semi")
    return _narrowed(starts, others, near, slop)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = SHARE, slop: int = 0,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """One row for each row of `docs`: its id, `n_words`, `n_hit` (words inside any
    occurrence of a benchmark window), `items` (sorted ids, as strings, of the items whose
    windows occur) and `contaminated` (`n_hit` is at least `share` of `n_words`, and not 0).

    Null and empty texts have no words and are clean; so is everything if the benchmark is
    empty. Items may repeat. Rows with equal ids are judged each on its own.
    """
    spans = saved(benchmark_windows(benchmark, window, item_col, text_col), "benchmark-windows")
    windows = saved(spans.select("window").distinct().withColumn("window_id", F.monotonically_increasing_id()), "windows")
    used = windows.select(F.explode("window").alias("word")).unionByName(docs.sparkSession.sql("select '' as word")).distinct()
    terms = saved(used.withColumn("term", F.monotonically_increasing_id()), "terms")
    index = postings(docs, terms, id_col, text_col)
    found = saved(matches(index, windows, terms, slop).join(windows, "window_id"), "matches")

    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    ends = found.select("doc", "start", (F.col("start") + F.size("window")).alias("end")).distinct()
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = ends.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("doc").agg(F.sum("fresh").alias("n_hit"))
    items = found.select("doc", "window").distinct().join(spans, "window").select("doc", F.col("item").cast("string").alias("item"))
    items = items.groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))

    every = index.where("position = 0").select("doc", F.col("id").alias(id_col), "n_words")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return every.join(hits, "doc", "left").join(items, "doc", "left").select(
        id_col, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= share * F.col("n_words"))).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without contaminated documents. Rows are told apart by id and text, so those
    without an id, or with a repeated one, are each judged on their own text."""
    keyed = docs.withColumn("__key", F.xxhash64(id_col, text_col))
    hit = benchmark_overlap(keyed, benchmark, id_col="__key", text_col=text_col).where("contaminated").select("__key")
    return keyed.join(saved(hit, "contaminated"), "__key", "left_anti").select(*docs.columns)
