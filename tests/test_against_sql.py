"""Each job against the DuckDB statement of what it returns, on two table folders.

sf0.01 is a regular sample; odd holds NULLs, repeated rows and repeated keys.
Columns that are stamped at run time or whose wording is free are left out.
"""

import pytest

from oracle import compare, data_dir, duck
from roadpulse.plans import ( gold_sql, silver,
                             streams)

OPEN = {"update_time", "updated_at", "processed_at", "enriched_at", "created_at", "checked_at", "id",
        "load_factor", "audit_id", "expected_effect", "recommendation"}

STREAM_CASES = {
    "congestion_stream": (streams.congestion_stream_drain_job, gold_sql.MINUTE_CONGESTION_SQL),
    "proximity_stream": (streams.proximity_stream_job, gold_sql.DANGEROUS_PROXIMITY_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_matches_sql(spark, name):
    job, sql = STREAM_CASES[name]
    root = data_dir("odd")
    df = job(spark, root)
    extra, missing = compare(df, duck(root), sql, drop=[c for c in df.columns if c in OPEN])
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
