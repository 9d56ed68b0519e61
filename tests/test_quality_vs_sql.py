"""Upsert, latest reading and validation jobs against their reference SQL."""

from __future__ import annotations

import pytest

from pitchcraft import jobs
from pitchcraft.plans import quality_sql as S
from pitchcraft.plans import season_sql
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (jobs.pitch_upsert, S.PITCH_UPSERT_SQL),
    (jobs.spin_latest, S.SPIN_LATEST_SQL),
    (jobs.pitch_quarantine, S.PITCH_QUARANTINE_SQL),
    (jobs.season_table, season_sql.SEASON_TABLE_SQL),
    (jobs.season_completeness, season_sql.SEASON_COMPLETENESS_SQL),
    (jobs.release_height_effect, season_sql.RELEASE_HEIGHT_EFFECT_SQL),
    (jobs.spin_axis_gap, season_sql.SPIN_AXIS_GAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    expected = duck.execute(sql)
    assert df.columns == [d[0] for d in expected.description]
    assert_same_rows(spark_rows(df), expected.fetchall(), rel=1e-7)
