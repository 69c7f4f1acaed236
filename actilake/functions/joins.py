"""Tables that several steps of a job use, such as per-session statistics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def stored(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to the shared folder and read it back.

    A lost executor re-reads the files instead of repeating what is behind them. The planner then knows the
    table's size in bytes: it broadcasts the table in a join only below Spark's own threshold
    (`spark.sql.autoBroadcastJoinThreshold`), and shuffles both sides otherwise.
    """
    from actilake.session import work_dir
    path = os.path.join(work_dir(df.sparkSession, "table"), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
