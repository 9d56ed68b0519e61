"""Reports that set quadrants or halves of a season side by side, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchcraft.operators.joins import join_spin_counts
from pitchcraft.plans import reports
from pitchcraft.sources.tables import PITCH_SCHEMA, SPIN_SCHEMA

LOADED = dt.datetime(2026, 6, 1)
# Day of April, direction and outcome of each pitch.
THROWN = [
    (1, 100.0, "swinging_strike"), (2, 100.0, "foul"), (3, 120.0, "called_strike"), (3, 200.0, "swinging_strike"),
    (4, 100.0, "ball"), (5, 200.0, "swinging_strike"), (5, 10.0, "swinging_strike"), (5, None, "ball"),
    (None, 100.0, "ball"),
]


@pytest.fixture(scope="module")
def tables(spark):
    pitches, spin = [], []
    for i, (day, direction, outcome) in enumerate(THROWN):
        row = dict.fromkeys(PITCH_SCHEMA.fieldNames()) | {
            "game_pk": 1, "game_date": day and dt.date(2026, 4, day), "at_bat_number": i, "pitch_number": i,
            "inning": 1, "inning_topbot": "Top", "batter": 5, "pitcher": 7, "p_throws": "R", "home_team": "AAA",
            "away_team": "BBB", "pitch_name": "Slider", "description": outcome, "des": "null", "pfx_x": float(i),
            "loaded_at": LOADED}
        pitches.append(tuple(row.values()))
        spin.append((1, 5, 7, i, 1, direction, "trk", LOADED))
    return spark.createDataFrame(pitches, PITCH_SCHEMA), spark.createDataFrame(spin, SPIN_SCHEMA)


def test_quadrant_shift_between_halves(tables):
    pitches, spin = tables
    rows = {r.quadrant: r for r in reports.pitcher_quadrant_shift(join_spin_counts(pitches, spin), pitches).collect()}
    assert sorted(rows) == [1, 2, 3]
    first = rows[1]         # the middle day, 3 April, is in the first half
    assert (first.pitches_1, first.swings_1, first.whiffs_1, first.called_strikes_1) == (3, 2, 1, 1)
    assert (first.pct_1, first.share_1, first.mean_x_mov_1) == (50.0, 75.0, 1.0)
    assert (first.pitches_2, first.share_2, first.pct_2, first.pct_change) == (1, 33.3, None, None)
    assert first.share_change == pytest.approx(-41.7)
    late = rows[3]          # thrown in the second half only
    assert (late.pitches_1, late.swings_1, late.whiffs_1, late.called_strikes_1, late.share_1) == (0, 0, 0, 0, 0.0)
    assert (late.mean_sd_1, late.pct_1, late.csw_1) == (None, None, None)
    assert (rows[2].pct_1, rows[2].pct_2, rows[2].pct_change) == (100.0, 100.0, 0.0)


def test_quadrant_advice(tables):
    joined = join_spin_counts(*tables)
    row, = reports.team_quadrant_advice(joined, min_pitches=2).collect()
    assert (row.pitch_team, row.p_throws, row.pitch_name) == ("AAA", "R", "Slider")
    assert (row.usual_quadrant, row.usual_pitches, row.usual_pct) == (1, 5, 50.0)
    assert (row.best_quadrant, row.best_pitches, row.best_pct, row.best_mean_x_mov) == (2, 2, 100.0, 4.0)
    tie, = reports.team_quadrant_advice(joined, min_pitches=1).collect()
    assert tie.best_quadrant == 2
    none, = reports.team_quadrant_advice(joined).collect()
    assert (none.usual_quadrant, none.best_quadrant, none.best_pitches, none.best_pct) == (1, None, None, None)
