"""Physical plans of the reports: no Python in the hot path, no nested loops,
no window over raw pitch rows, filters pushed into the pitch scan."""

from __future__ import annotations

import pytest

from pitchcraft import jobs


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


REPORT_JOBS = [
    jobs.quadrant_report, jobs.quadrant_report_grid, jobs.player_report_grid,
    jobs.league_report, jobs.team_report, jobs.team_report_grid, jobs.sort_by_rate,
    jobs.pitcher_arsenal, jobs.quadrant_modes, jobs.spin_direction_means,
]


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_reports_stay_in_the_jvm(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_windows_run_over_aggregated_rows(spark, tables_dir, job):
    lines = _plan(job(spark, tables_dir)).splitlines()
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        below = []
        for later in lines[i + 1:]:
            below.append(later)
            if "Scan parquet" in later or "FileScan" in later:
                break
        assert any("HashAggregate" in b for b in below), line


def test_spin_join_is_an_equi_join(spark, tables_dir):
    plan = _plan(jobs.joined_pitches(spark, tables_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_cohort_filters_reach_the_pitch_scan(spark, tables_dir):
    df = jobs.quadrant_report(spark, tables_dir)
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scan = next(block for block in plan.split("\n\n")
                if "Scan parquet" in block and "pitches.parquet" in block)
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "EqualTo(p_throws,R)" in pushed and "EqualTo(pitch_name,4-Seam Fastball)" in pushed
    assert "release_speed" not in schema and "pitcher_name" not in schema
