"""Reference SQL (DuckDB) for the upsert, latest-reading and validation jobs."""

from __future__ import annotations

from pitchcraft.sources.tables import PITCH_COLUMNS, SPIN_KEY

_PITCH_KEY = "game_pk, at_bat_number, pitch_number"
_OTHERS = [c for c in PITCH_COLUMNS if c not in ("game_pk", "at_bat_number", "pitch_number", "loaded_at")]

PITCH_UPSERT_SQL = f"""
SELECT {', '.join(PITCH_COLUMNS)}, versions FROM (
  SELECT *,
    row_number() OVER (PARTITION BY {_PITCH_KEY}
      ORDER BY loaded_at DESC, {', '.join(c + ' DESC NULLS LAST' for c in _OTHERS)}) AS rn,
    CAST(count(*) OVER (PARTITION BY {_PITCH_KEY}) AS BIGINT) AS versions
  FROM pitches
) WHERE rn = 1
"""

SPIN_LATEST_SQL = f"""
SELECT {', '.join(SPIN_KEY)}, release_spin_direction, sensor, loaded_at, readings FROM (
  SELECT *,
    row_number() OVER (PARTITION BY {', '.join(SPIN_KEY)}
      ORDER BY loaded_at DESC, release_spin_direction DESC NULLS LAST, sensor DESC NULLS LAST) AS rn,
    CAST(count(*) OVER (PARTITION BY {', '.join(SPIN_KEY)}) AS BIGINT) AS readings
  FROM spin_readings
) WHERE rn = 1
"""

PITCH_QUARANTINE_SQL = """
SELECT game_pk, at_bat_number, pitch_number, loaded_at, reasons FROM (
  SELECT p.game_pk, p.at_bat_number, p.pitch_number, p.loaded_at,
    list_filter([
      CASE WHEN g.game_pk IS NULL THEN 'unknown_game' END,
      CASE WHEN g.game_pk IS NOT NULL AND (p.home_team IS DISTINCT FROM g.home_team
           OR p.away_team IS DISTINCT FROM g.away_team) THEN 'team_mismatch' END,
      CASE WHEN p.home_team NOT IN (SELECT team_code FROM teams)
             OR p.away_team NOT IN (SELECT team_code FROM teams) THEN 'unknown_team' END,
      CASE WHEN p.pitcher NOT IN (SELECT player_id FROM players) THEN 'unknown_pitcher' END,
      CASE WHEN p.batter NOT IN (SELECT player_id FROM players) THEN 'unknown_batter' END,
      CASE WHEN p.inning IS NULL OR p.inning < 1 THEN 'bad_inning' END,
      CASE WHEN p.inning_topbot IS NULL OR p.inning_topbot NOT IN ('Top', 'Bot') THEN 'bad_half' END,
      CASE WHEN p.description IS NULL THEN 'no_description' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM pitches p LEFT JOIN games g ON p.game_pk = g.game_pk
) WHERE len(reasons) > 0
"""

# A whole pitch table read back from another store: the same rows.
PITCH_TABLE_SQL = "SELECT * FROM pitches"
