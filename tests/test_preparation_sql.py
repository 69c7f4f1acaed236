"""Preparation jobs against DuckDB statements of what they return, on the sf0.01 tables."""

import pytest

from actilake.jobs import preparation as J
from tests.oracle_util import assert_same

CASES = [
    ("scan_measurements", J.DISTINCT_STORE_RANGE_SQL, 9),
    ("drop_incomplete_sessions", J.COMPLETE_SESSION_SAMPLES_SQL, 9),
    ("crop_sessions", J.CROPPED_SAMPLES_SQL, 9),
    ("sampling_rate_gate", J.RATE_DECISIONS_SQL, 9),
    ("resample_mean", J.BUCKET_MEANS_SQL, 9),
    ("backfill_gaps", J.COMPLETED_GRID_SQL, 9),
    ("sliding_segments", J.WINDOW_ROWS_SQL, 9),
    ("head_seconds", J.FIRST_TEN_SECONDS_SQL, 9),
    ("unpivot_fields", J.LONG_POINTS_SQL, 9),
    ("segment_summary", J.SEGMENT_BOUNDS_SQL, 9),
    ("session_quality_report", J.SESSION_QUALITY_SQL, 9),
    ("distinct_segments", J.SEGMENTS_PER_SESSION_SQL, 9),
    ("cap_session_segments", J.CAPPED_SEGMENT_IDS_SQL, 9),
    ("unit_labels", J.EARLIEST_LABELS_SQL, 9),
    ("order_samples", J.SAMPLE_ORDER_SQL, 9),
]


@pytest.mark.parametrize("name,sql,digits", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, root, con, name, sql, digits):
    df = getattr(J, name)(spark, root)
    assert_same(df, con, sql, digits)
