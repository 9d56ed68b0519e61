"""Each pitch analysis against its reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from pitchcraft import jobs
from pitchcraft.plans import reports_sql as S
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (jobs.quadrant_report, S.QUADRANT_REPORT_SQL),
    (jobs.quadrant_report_slider, S.QUADRANT_REPORT_SLIDER_SQL),
    (jobs.quadrant_report_curveball, S.QUADRANT_REPORT_CURVEBALL_SQL),
    (jobs.quadrant_report_changeup, S.QUADRANT_REPORT_CHANGEUP_SQL),
    (jobs.quadrant_report_lhp, S.QUADRANT_REPORT_LHP_SQL),
    (jobs.quadrant_report_grid, S.QUADRANT_REPORT_GRID_SQL),
    (jobs.quadrant_report_by_month, S.QUADRANT_REPORT_BY_MONTH_SQL),
    (jobs.pitcher_arsenal, S.PITCHER_ARSENAL_SQL),
    (jobs.quadrant_report_by_count, S.QUADRANT_REPORT_BY_COUNT_SQL),
    (jobs.sort_by_rate, S.SORT_BY_RATE_SQL),
    (jobs.player_report, S.PLAYER_REPORT_SQL),
    (jobs.player_report_grid, S.PLAYER_REPORT_GRID_SQL),
    (jobs.league_report, S.LEAGUE_REPORT_SQL),
    (jobs.team_report, S.TEAM_REPORT_SQL),
    (jobs.team_report_grid, S.TEAM_REPORT_GRID_SQL),
    (jobs.spin_direction_means, S.SPIN_DIRECTION_MEANS_SQL),
    (jobs.spin_distribution, S.SPIN_DISTRIBUTION_SQL),
    (jobs.distinct_outcomes, S.DISTINCT_OUTCOMES_SQL),
    (jobs.pitcher_cohort, S.PITCHER_COHORT_SQL),
    (jobs.cohort_strict_means, S.COHORT_STRICT_MEANS_SQL),
    (jobs.player_lookup, S.PLAYER_LOOKUP_SQL),
    (jobs.spin_join_coverage, S.SPIN_JOIN_COVERAGE_SQL),
    (jobs.enriched_pitches, S.ENRICHED_PITCHES_SQL),
    (jobs.model_frame, S.MODEL_FRAME_SQL),
    (jobs.joined_pitches, S.JOINED_SQL),
    (jobs.pitches_without_bunts, S.PITCHES_WITHOUT_BUNTS_SQL),
    (jobs.metric_profile, S.METRIC_PROFILE_SQL),
    (jobs.quadrant_modes, S.QUADRANT_MODES_SQL),
    (jobs.classified_pitches, S.CLASSIFIED_PITCHES_SQL),
    (jobs.estimate_spellings, S.ESTIMATE_SPELLINGS_SQL),
    (jobs.quadrant_ranges, S.QUADRANT_RANGES_SQL),
    (jobs.team_roles, S.TEAM_ROLES_SQL),
    (jobs.outcome_flags, S.OUTCOME_FLAGS_SQL),
    (jobs.pitcher_rates, S.PITCHER_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    expected = duck.execute(sql)
    names = [d[0] for d in expected.description]
    assert df.columns == names
    assert_same_rows(spark_rows(df), expected.fetchall())
