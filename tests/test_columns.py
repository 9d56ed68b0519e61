"""Column rules on made-up edge rows: quadrant bounds, number spellings, roles, flags."""

from __future__ import annotations

import datetime as dt
import math

from pitchcraft.plans import columns
from pitchcraft.sources.tables import PITCH_SCHEMA, SPIN_SCHEMA

T0 = dt.datetime(2026, 6, 1, 18, 0, 0)


def _pitches(spark, rows):
    out = []
    for i, fields in enumerate(rows):
        row = {f.name: None for f in PITCH_SCHEMA.fields}
        row.update(game_pk=1, at_bat_number=1, pitch_number=i, batter=2, pitcher=3,
                   home_team="HHH", away_team="AAA", loaded_at=T0)
        row.update(fields)
        out.append(tuple(row[f.name] for f in PITCH_SCHEMA.fields))
    return spark.createDataFrame(out, PITCH_SCHEMA)


def test_quadrant_bounds(spark):
    dirs = [0.0, 89.999, 90.0, 179.5, 180.0, 269.9, 270.0, 360.0, 360.99, 361.0, -0.5,
            450.0, float("nan"), None]
    spin = spark.createDataFrame([(1, 2, 3, i, 1, d, "trk-a", T0) for i, d in enumerate(dirs)],
                                 SPIN_SCHEMA)
    got = {r.quadrant: (r.readings, r.min_direction, r.max_direction)
           for r in columns.quadrant_ranges(spin).collect()}
    assert got == {
        3: (2, 0.0, 89.999), 1: (2, 90.0, 179.5), 2: (2, 180.0, 269.9),
        4: (3, 270.0, 360.99), None: (5, -0.5, 450.0),
    }


def test_estimate_spellings(spark):
    spellings = [".412", " 0.412 ", "0.412", "NaN", "NA", "", "null", "abc", "1e-1", None]
    got = {r.spelling: (r.xwoba, r.pitches) for r in columns.estimate_spellings(
        _pitches(spark, [{"estimated_woba_using_speedangle": s} for s in spellings]
                 + [{"estimated_woba_using_speedangle": ".412"}])).collect()}
    assert got[".412"] == (0.412, 2) and got[" 0.412 "] == (0.412, 1)
    assert got["1e-1"][0] == 0.1
    for text in ("NaN", "NA", "", "null", "abc", None):
        assert got[text][0] is None, text
    assert not any(v is not None and math.isnan(v) for v, _ in got.values())


def test_team_roles_and_outcome_flags(spark):
    pitches = _pitches(spark, [
        {"inning_topbot": "Top", "description": "swinging_strike"},
        {"inning_topbot": "Bot", "description": "foul_tip"},
        {"inning_topbot": "top", "description": "called_strike"},
        {"inning_topbot": None, "description": None},
        {"inning_topbot": "Top", "description": "foul_bunt"},
    ])
    roles = {r.inning_topbot: (r.pitch_team, r.bat_team, r.pitches)
             for r in columns.team_roles(pitches).collect()}
    assert roles == {"Top": ("HHH", "AAA", 2), "Bot": ("AAA", "HHH", 1),
                     "top": ("AAA", "HHH", 1), None: (None, None, 1)}
    flags = {r.description: (r.swing, r.whiff, r.called_strike)
             for r in columns.outcome_flags(pitches).collect()}
    assert flags == {"swinging_strike": (1, 1, 0), "foul_tip": (1, 0, 0),
                     "called_strike": (0, 0, 1), None: (0, 0, None), "foul_bunt": (0, 0, 0)}
