"""What jobs hold in memory or send between tasks does not grow faster than their input."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from actilake.plans.prepare import prepare
from actilake.schema import CHANNELS
from actilake.sources import store
from actilake.sources.archives import archive_rows
from tests.archives import files_frame
from tests.synth import session_rows, store_frame


@F.pandas_udf(LongType())
def batch_size(column: pd.Series) -> pd.Series:
    return pd.Series([len(column)] * len(column))


@pytest.fixture
def usual_batches(spark):
    """Spark's own batch sizes, as in a session that sets none."""
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.execution.arrow.maxBytesPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.unset(name)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_python_tasks_get_few_segments_at_a_time(spark, usual_batches):
    samples = store_frame(spark, [session_rows("long", seconds=1000.0, rate_hz=50.0)])
    windows = prepare(samples).windows.coalesce(1)
    sizes = [r[0] for r in windows.select(batch_size("time_ns")).collect()]
    assert len(sizes) > 256 >= max(sizes)


def test_python_tasks_get_few_archives_at_a_time(spark, usual_batches):
    files = files_frame(spark, [(f"raw/1/walking_{i}.zip", b"made up, no archive", "2026-02-03T00:00:00") for i in range(300)])
    assert archive_rows(files).count() == 300
    sizes = [r[0] for r in files.coalesce(1).select(batch_size("length")).collect()]
    assert len(sizes) == 300 and max(sizes) <= 256


def test_points_become_samples_without_another_shuffle(spark):
    samples = store_frame(spark, [session_rows("a", seconds=1.0), session_rows("a", seconds=1.0), session_rows("b", seconds=2.0)])
    wide = store.pivot_fields(store.unpivot_fields(samples))
    assert wide._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    columns = ["file_hash", "time_ns", *CHANNELS]
    assert sorted(wide.select(columns).collect()) == sorted(samples.select(columns).distinct().collect())
