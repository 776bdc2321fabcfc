"""Result files on disk: rewritten, broken and foreign ones. All contents are made up."""

from __future__ import annotations

import os
from datetime import datetime
from allelescope.session import run_folder
from allelescope.streaming.results import RECORD_SCHEMA, current_results, start_collecting


def test_small_files_are_collected_together(spark):
    root = run_folder(spark, "small_files")
    source, table, checkpoint = (os.path.join(root, name) for name in ("files", "results", "checkpoint"))
    # Made-up result files.
    records = [(i, "r", f"{i}.result.json", datetime(2026, 3, 2), '{"status": "success"}') for i in range(30)]
    spark.createDataFrame(records, RECORD_SCHEMA).repartition(6).write.parquet(source)
    stream = start_collecting(spark, source, table, checkpoint)
    stream.awaitTermination()
    assert sum(p.numInputRows > 0 for p in stream.recentProgress) == 1
    assert current_results(spark, table).count() == 30
