"""Independent signals: the strongest variants of a study, none close to another.

Going from the strongest effect to the weakest, a variant is kept unless a kept one
lies closer than ``distance``. Whether it is kept depends only on stronger variants
nearby, so a chromosome is cut into blocks that are decided side by side. Each block
also sees the variants just outside its borders. What depends on their fate stays open
until the next pass, when more of them are decided; the strongest open variant always
is, so the passes end.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .metrics import METRIC_COLUMNS, NAN, correlation_metrics, saved

DEFAULT_DISTANCE = 1000

# Width of a block in distances. A block holds at most one variant per position.
BLOCK_DISTANCES = 200

OPEN, KEPT, DROPPED = 0, 1, 2

CANDIDATE_SCHEMA = "dataset string, chrom string, start bigint, row_id bigint, strength double, state int"


def _near(positions: list[int], start: int, distance: int) -> bool:
    """Whether one of the sorted positions lies closer to ``start`` than ``distance``."""
    i = bisect_left(positions, start)
    return (i < len(positions) and positions[i] - start < distance) or (i > 0 and start - positions[i - 1] < distance)


def decide(starts: list[int], states: list[int], inside: list[bool], distance: int) -> list[int]:
    """States of a block's variants, given strongest first. One outside the block stays
    open unless a stronger one nearby is kept."""
    kept: list[int] = []
    undecided: list[int] = []
    out = []
    for start, state, own in zip(starts, states, inside):
        if state == OPEN:
            if _near(kept, start, distance):
                state = DROPPED
            elif own and not _near(undecided, start, distance):
                state = KEPT
        if state != DROPPED:
            insort(kept if state == KEPT else undecided, start)
        out.append(state)
    return out


def independent_signals(variants: DataFrame, distance: int = DEFAULT_DISTANCE) -> DataFrame:
    """``dataset, chrom, start, row_id`` of the kept variants.

    Rows without a position or effect take no part; equal effects go by the smaller
    ``row_id``. Of the rows at one position only the strongest can be kept, so the
    others are dropped while aggregating, before any block is formed.
    """
    if distance < 1:
        raise ValueError("distance must be at least 1")
    ship_by_value(__name__)
    width = BLOCK_DISTANCES * distance
    usable = F.col("start").isNotNull() & F.col("effect_size").isNotNull() & ~F.isnan("effect_size")
    strength = F.abs("effect_size")
    rows = saved(
        variants.where(usable)
        .groupBy("dataset", "chrom", "start")
        .agg(F.max(F.struct(strength.alias("strength"), (-F.col("row_id")).alias("order"))).alias("top"))
        .select("dataset", "chrom", "start", (-F.col("top.order")).alias("row_id"), "top.strength", F.lit(OPEN).alias("state"))
    )

    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["strength", "row_id"], ascending=[False, True])
        inside = (block["start"] // width == block["block"]).tolist()
        block["state"] = decide(block["start"].tolist(), block["state"].tolist(), inside, distance)
        return block.loc[inside, ["dataset", "chrom", "start", "row_id", "strength", "state"]]

    while not rows.where(F.col("state") == OPEN).isEmpty():
        reach = F.array(*[F.floor((F.col("start") + d) / width) for d in (1 - distance, 0, distance - 1)])
        blocks = rows.withColumn("block", F.explode(F.array_distinct(reach)))
        settled = blocks.groupBy("dataset", "chrom", "block").applyInPandas(settle, CANDIDATE_SCHEMA)
        rows = saved(settled.where(F.col("state") != DROPPED))
    return rows.select("dataset", "chrom", "start", "row_id")


def signal_metrics(scores_by_pos: DataFrame, kept: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job with score rows: kept variants of its study, and the scored count and four
    correlations over them (0 and NaN when the job scored none)."""
    scores = saved(scores_by_pos.select("job_pos", "row_id", "effect_size", "logfc"))
    m = correlation_metrics(scores.join(kept.select("row_id"), "row_id", "left_semi"), ["job_pos"])
    n_kept = kept.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_independent"))
    scored = jobs.join(scores.select("job_pos").distinct(), "job_pos", "left_semi")
    return scored.join(n_kept, "dataset", "left").join(m, "job_pos", "left").select(
        "dataset", "model", "accession", "assay",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_independent", "n_variants_scored")],
        *[F.coalesce(c, F.lit(NAN)).alias(c) for c in METRIC_COLUMNS],
    )
