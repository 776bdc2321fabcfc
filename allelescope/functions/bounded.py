"""Size-checked broadcast of small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (plans, specs, conventions, catalogs, cut points) are broadcast
# only when they hold at most this many rows; larger ones take a shuffle join.
DEFAULT_BROADCAST_ROWS = 200_000

# Upper bound on the bytes one broadcast table may take: its row bound shrinks for
# wide rows (arrays of cut points or quantiles), so every executor's copy stays small.
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, row_bytes: int = 64) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows and at most
    ``MAX_BROADCAST_BYTES`` in all (``row_bytes`` estimates one row), else ``df`` itself.

    The check counts at most one row past the bound, so it stays cheap however large
    the table is; beyond the bound Spark plans an ordinary shuffle join. The check
    evaluates ``df`` once and the join again, so ``df`` should read saved rows.
    """
    limit = max(1, min(max_rows, MAX_BROADCAST_BYTES // max(1, row_bytes)))
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def collect_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a configuration table that must stay small, or fail loudly."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows")
    return rows
