"""Reports over the counted spin join equal reports over the row-per-match join.

The pitches and readings below are made up for the test: one key repeats many
times on both sides (its matches multiply), keys hold NULLs that must match
NULLs, and directions include NULL, NaN and values outside every quadrant.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pitchcraft.operators.joins import join_spin, join_spin_counts
from pitchcraft.plans import columns, exploration, reports
from pitchcraft.sources.tables import PITCH_SCHEMA, SPIN_SCHEMA
from tests.compare import assert_same_rows, spark_rows

T0 = dt.datetime(2026, 6, 1, 18, 0, 0)
OUTCOMES = ["swinging_strike", "foul", "called_strike", "ball", None, "hit_into_play",
            "swinging_strike_blocked", "foul_tip"]
NAMES = ["4-Seam Fastball", "Slider", "null", None]


def _pitch(i, game, batter, pitcher, number, inning, hand="R"):
    row = {f.name: None for f in PITCH_SCHEMA.fields}
    row.update(
        game_pk=game, game_date=dt.date(2026, 4 + i % 3, 1 + i % 27), at_bat_number=i,
        pitch_number=number, inning=inning, inning_topbot=["Top", "Bot", None][i % 3],
        batter=batter, pitcher=pitcher, pitcher_name=f"P{pitcher}", p_throws=hand,
        home_team="AAA", away_team="BBB", pitch_name=NAMES[i % 4],
        description=OUTCOMES[i % len(OUTCOMES)], des="null" if i % 5 else None,
        release_speed=None if i % 7 == 0 else 90.0 + i % 5,
        release_spin_rate=2200.0 + i, release_pos_x=float("nan") if i % 11 == 0 else -1.5,
        release_pos_z=5.9, pfx_x=0.1 * (i % 4), pfx_z=1.2,
        estimated_woba_using_speedangle=[".412", " 0.3 ", "NaN", "null", ""][i % 5],
        loaded_at=T0,
    )
    return tuple(row[f.name] for f in PITCH_SCHEMA.fields)


@pytest.fixture(scope="module")
def tables(spark):
    pitches, spin = [], []
    # A hot key: 40 pitch rows and 30 readings share it.
    for i in range(40):
        pitches.append(_pitch(i, 1, 10, 20, 1, 1))
    for i in range(30):
        d = [95.0, 200.0, 10.0, 300.0, 360.5, 450.0, -1.0, float("nan"), None][i % 9]
        spin.append((1, 10, 20, 1, 1, d, "trk-a", T0))
    # Keys with NULL pitcher or inning, matched and unmatched.
    for i in range(40, 80):
        inning = None if i % 2 else 3
        pitches.append(_pitch(i, 2, 11, 21 + i % 3, i % 6, inning, hand="L" if i % 4 else "R"))
    for i in range(60):
        d = [100.0, 185.0, 45.0, 275.0, None][i % 5]
        spin.append((2, 11, None if i % 3 == 0 else 21 + i % 3, i % 8,
                     None if i % 2 else 3, d, "trk-b", T0))
    return (spark.createDataFrame(pitches, PITCH_SCHEMA),
            spark.createDataFrame(spin, SPIN_SCHEMA))


REPORTS = [
    ("quadrant_report", lambda j: reports.quadrant_report(j, "R", "4-Seam Fastball", 0)),
    ("quadrant_report_grid", lambda j: reports.quadrant_report_grid(j, 0)),
    ("by_month", lambda j: reports.quadrant_report_by_month(j, 0)),
    ("by_count", lambda j: reports.quadrant_report_by_count(j, 0)),
    ("player_report_grid", reports.player_report_grid),
    ("league_report", lambda j: reports.league_report(j, "R", "Slider")),
    ("team_report_grid", reports.team_report_grid),
    ("metric_profile", reports.metric_profile),
    ("quadrant_modes", reports.quadrant_modes),
    ("pitcher_arsenal", reports.pitcher_arsenal),
    ("spin_direction_means", exploration.spin_direction_means),
    ("cohort_strict_means", exploration.cohort_strict_means),
    ("pitcher_rates", columns.pitcher_rates),
]


@pytest.mark.parametrize("name,report", REPORTS, ids=[r[0] for r in REPORTS])
def test_counted_join_gives_the_same_report(tables, name, report):
    pitches, spin = tables
    by_row = report(join_spin(pitches, spin))
    counted = report(join_spin_counts(pitches, spin))
    assert counted.columns == by_row.columns
    expected = spark_rows(by_row)
    assert expected
    assert_same_rows(spark_rows(counted), expected)


def test_counted_join_never_lists_matches(tables):
    pitches, spin = tables
    counted = join_spin_counts(pitches, spin)
    assert counted.count() <= 5 * pitches.count()
    total = counted.agg({"matches": "sum"}).first()[0]
    assert total == join_spin(pitches, spin).count() > 40 * 30


def test_counted_direction_distribution(tables):
    pitches, spin = tables
    by_row = exploration.spin_distribution(join_spin(pitches, spin))
    counted = exploration.spin_distribution_counted(pitches, spin)
    assert counted.columns == by_row.columns
    expected = spark_rows(by_row)
    assert expected
    assert_same_rows(spark_rows(counted), expected)
