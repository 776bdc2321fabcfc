"""How a streamed score table is split into folders. The rows are made up for the tests."""

from __future__ import annotations

import os
import uuid

from allelescope.session import run_folder
from allelescope.streaming import scores


def test_folders_of_a_job_follow_the_variant_set_and_stay(spark, monkeypatch):
    monkeypatch.setattr(scores, "ROWS_PER_KEY_BUCKET", 10)
    root = run_folder(spark, "streamed_scores_test")
    small, large = (spark.createDataFrame([("d", i) for i in range(n)] + [("e", 0)], "dataset string, row_id long") for n in (5, 35))
    first, second, third = (os.path.join(root, uuid.uuid4().hex) for _ in range(3))
    assert scores.key_bucket_count(spark, first, small) == 1
    assert scores.key_bucket_count(spark, second, large) == 4
    assert scores.key_bucket_count(spark, third, large, wanted=7) == 7
    # A table keeps its number when the variant set grows, as keys would move otherwise.
    assert [scores.key_bucket_count(spark, table, large) for table in (first, second, third)] == [1, 4, 7]
