"""Mix documents of several sources to target numbers of words.

Sources share a budget by weight, none above a multiple of its own size. Each source's
target is then met almost to the word: whole passes first, then a part of its documents in
proportion to their lengths, and last a subset whose lengths add up to what remains.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allelescope.functions.shipping import ship_by_value

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Words left for the exact step, in longest documents. More gives it more to choose from.
EXACT = 4
#: Parts in which the documents of one source and length are numbered.
SALTS = 64


def exact_subset(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to the greatest
    possible sum within `budget`: bounded-knapsack dynamic programming over sums.

    `source[s]` is the item that first reached sum s; the sum before it was reached by
    earlier items alone, so the way back never uses an item twice."""
    reached, item_of = np.zeros(budget + 1, dtype=bool), np.full(budget + 1, -1)
    reached[0], items = True, []
    for k in np.flatnonzero((sizes > 0) & (sizes <= budget)):
        left, times = int(min(counts[k], budget // sizes[k])), 1
        while left and not reached[budget]:
            times = min(times, left)
            weight = int(sizes[k]) * times
            new = np.flatnonzero(reached[: budget + 1 - weight]) + weight
            new = new[~reached[new]]
            reached[new], item_of[new] = True, len(items)
            items.append((k, times, weight))
            left, times = left - times, times * 2
    taken, total = np.zeros(len(sizes), dtype=np.int64), int(np.flatnonzero(reached)[-1])
    while total:
        k, times, weight = items[item_of[total]]
        taken[k] += times
        total -= weight
    return taken


def fit(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take for `budget` words, at most all of them.
    Sizes are taken in proportion to their counts but for the last words, which are fitted exactly."""
    order = np.argsort(-sizes, kind="stable")
    total, taken = int((sizes * counts).sum()), np.zeros(len(sizes), dtype=np.int64)
    if budget >= total:
        return counts.copy()
    even = max(0, budget - EXACT * int(sizes.max(initial=0)))
    seen = done = 0
    for k in order[sizes[order] > 0]:
        seen += int(sizes[k]) * int(counts[k])
        taken[k] = min(int(counts[k]), max(0, int(even * (seen / total)) - done) // int(sizes[k]))
        done += int(taken[k]) * int(sizes[k])
    return taken + exact_subset(sizes, counts - taken, budget - done)


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source. `sizes`: key, source, source_size; one row a source.

    Sources in code-point order, null last, take the weights in turn. A source whose share
    exceeds `most` times its size stops there and the others share the rest by weight: with
    sources ordered by cap over weight, the share of one unit of weight is greatest where
    the capped ones end."""
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*map(F.lit, weights))
    own = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(ordered) - 1) % len(weights)))
    own = own.withColumn("cap", most * F.col("source_size"))
    everything, by_cap = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), "key")
    before = F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    unit = (share * F.sum("source_size").over(everything) - F.coalesce(before, F.lit(0.0))) / rest
    target = F.least("cap", F.col("weight") * F.max("unit").over(everything))
    return own.withColumn("unit", unit).select("key", "source_size", target.alias("target"))


def with_mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """`docs` with `size` (words), `source_size`, `target` (words wanted of its source) and
    `copies`: how often the mix takes the document, 0 to `most`.

    Which documents of a length are taken follows from a hash of seed and id, so reruns
    agree. Null and empty texts have size 0 and are in no mix; a null source counts as one
    source. Columns named like the new ones are replaced.
    """
    ship_by_value(__name__)
    new = ("size", "source_size", "target", "copies")
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = docs.drop(*new).withColumns({
        "size": F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"),
        "_key": F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")),
        "_salt": F.pmod(order, F.lit(SALTS)),
    })
    parts = sized.groupBy("_key", "size", "_salt").agg(F.count("*").alias("n"), F.first(source_col).alias("source")).checkpoint()
    sources = parts.groupBy(F.col("_key").alias("key")).agg(F.first("source").alias("source"), F.sum(F.col("size") * F.col("n")).alias("source_size"))
    wanted = targets(sources, weights, share, float(most))
    lengths = parts.groupBy(F.col("_key").alias("key"), "size").agg(F.sum("n").alias("n")).join(wanted, "key")

    def plan(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("size")  # rows arrive in any order, and the fit depends on it
        sizes, counts, total = own["size"].to_numpy(), own["n"].to_numpy(), int(own["source_size"].iloc[0])
        budget = round(own["target"].iloc[0])
        passes = min(budget // total, most) if total else 0
        extra = fit(sizes, counts, budget - passes * total) if passes < most else np.zeros(len(own), dtype=np.int64)
        return own.assign(passes=passes, extra=extra)[["key", "size", "source_size", "target", "passes", "extra"]]

    planned = lengths.groupBy("key").applyInPandas(plan, "key string, size long, source_size long, target double, passes long, extra long")
    earlier = Window.partitionBy("_key", "size").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n", "source")
    planned = parts.join(planned.withColumnRenamed("key", "_key"), ["_key", "size"])
    nth = F.row_number().over(Window.partitionBy("_key", "size", "_salt").orderBy(order, id_col)) + F.col("_before")
    copies = F.when(F.col("size") > 0, F.col("passes") + (nth <= F.col("extra")).cast("long")).otherwise(0)
    return sized.join(planned, ["_key", "size", "_salt"]).withColumn("copies", copies).select(*docs.drop(*new).columns, *new)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix takes, with `copies` (long): how often each is taken.
    `options` are those of `with_mix`."""
    own = {name: f"__own_{name}" for name in ("size", "source_size", "target") if name in docs.columns}
    taken = with_mix(docs.withColumnsRenamed(own), **options).where(F.col("copies") > 0)
    return taken.drop("size", "source_size", "target").withColumnsRenamed({new: name for name, new in own.items()})
