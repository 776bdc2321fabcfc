"""Tables written to the session's shared folder and read back from there."""

from __future__ import annotations

from pyspark.sql import DataFrame

from allelescope.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df` as Parquet in a new folder under `spark.checkpoint.dir`. Later steps read the
    files, so a lost executor costs no more than the step it was at. The folder is the
    user's to delete, as other checkpoints are."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
