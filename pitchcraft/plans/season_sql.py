"""Reference SQL (DuckDB) for the season table and the reports on it."""

from __future__ import annotations

from pitchcraft.plans.quality_sql import PITCH_UPSERT_SQL, SPIN_LATEST_SQL
from pitchcraft.plans.reports_sql import ENRICHED_PITCHES_SQL

_SAME_KEY = " AND ".join(f"p.{c} IS NOT DISTINCT FROM s.{c}" for c in ("game_pk", "batter", "pitcher", "pitch_number", "inning"))
_CURRENT = ENRICHED_PITCHES_SQL.replace("FROM pitches p LEFT JOIN spin_readings s", "FROM current_pitches p LEFT JOIN latest_readings s")

SEASON_TABLE_SQL = f"""
WITH good_pitches AS (
  SELECT p.* FROM pitches p JOIN games g ON p.game_pk = g.game_pk AND p.home_team = g.home_team AND p.away_team = g.away_team
  WHERE p.home_team IN (SELECT team_code FROM teams) AND p.away_team IN (SELECT team_code FROM teams)
    AND pitcher IN (SELECT player_id FROM players) AND batter IN (SELECT player_id FROM players)
    AND inning >= 1 AND inning_topbot IN ('Top', 'Bot') AND description IS NOT NULL),
current_pitches AS ({PITCH_UPSERT_SQL.replace("FROM pitches", "FROM good_pitches")}),
latest_readings AS ({SPIN_LATEST_SQL})
SELECT * EXCLUDE (versions), versions FROM ({_CURRENT}) e
"""

SPIN_AXIS_GAP_SQL = f"""
WITH implied AS (
  SELECT *, degrees(atan2(pfx_x, -pfx_z)) AS m FROM ({SEASON_TABLE_SQL}) t
  WHERE quadrant IS NOT NULL AND isfinite(pfx_x) AND isfinite(pfx_z) AND (pfx_x <> 0 OR pfx_z <> 0)),
turned AS (
  SELECT *, release_spin_direction - m AS a, 360 - release_spin_direction - m AS b FROM implied),
gaps AS (
  SELECT *, a - 360 * ceil((a - 180) / 360) AS gap, b - 360 * ceil((b - 180) / 360) AS mirrored FROM turned)
SELECT pitcher, pitch_name, count(*) AS pitches, avg(gap) AS mean_gap, avg(abs(gap)) AS mean_abs_gap,
       avg(abs(mirrored)) AS mean_abs_gap_mirrored
FROM gaps GROUP BY pitcher, pitch_name
"""

# Deviations from each pitcher's own means, regressed through the origin.
RELEASE_HEIGHT_EFFECT_SQL = f"""
WITH season AS ({SEASON_TABLE_SQL}),
measured AS (
  SELECT p_throws, pitch_name, pitcher, release_pos_z AS z, 'release_spin_direction' AS measure, release_spin_direction AS y FROM season
  UNION ALL SELECT p_throws, pitch_name, pitcher, release_pos_z, 'pfx_x', pfx_x FROM season
  UNION ALL SELECT p_throws, pitch_name, pitcher, release_pos_z, 'pfx_z', pfx_z FROM season
  UNION ALL SELECT p_throws, pitch_name, pitcher, release_pos_z, 'xwoba', xwoba FROM season
  UNION ALL SELECT p_throws, pitch_name, pitcher, release_pos_z, 'whiff', whiff FROM season WHERE swing = 1),
apart AS (
  SELECT *, z - avg(z) OVER own AS dz, y - avg(y) OVER own AS dy, max(z) OVER own > min(z) OVER own AS varies
  FROM measured WHERE isfinite(z) AND isfinite(y) WINDOW own AS (PARTITION BY p_throws, pitch_name, pitcher, measure)),
sums AS (
  SELECT p_throws, pitch_name, measure, count(*) AS pitches, count(DISTINCT pitcher) AS pitchers, bool_or(varies) AS varies,
         sum(dz * dz) AS zz, sum(dz * dy) AS zy, sum(dy * dy) AS yy
  FROM apart GROUP BY p_throws, pitch_name, measure)
SELECT p_throws, pitch_name, measure, pitches, pitchers, CASE WHEN varies THEN zy / zz END AS slope,
       CASE WHEN varies AND pitches - pitchers > 1
            THEN sqrt(greatest(yy - zy * zy / zz, 0) / (pitches - pitchers - 1) / zz) END AS std_error
FROM sums
"""

SEASON_COMPLETENESS_SQL = f"""
WITH p AS ({PITCH_UPSERT_SQL}),
at_bats AS (
  SELECT game_pk, at_bat_number, count(*) AS own, greatest(max(pitch_number), 0) - count(*) FILTER (WHERE pitch_number >= 1) AS gaps,
         count(*) FILTER (WHERE events IS NULL AND last) AS unfinished
  FROM (SELECT *, pitch_number = max(pitch_number) OVER (PARTITION BY game_pk, at_bat_number) AS last FROM p)
  GROUP BY game_pk, at_bat_number),
thrown AS (
  SELECT game_pk, sum(own) AS pitches, greatest(max(at_bat_number), 0) - count(*) FILTER (WHERE at_bat_number >= 1) AS missing_at_bats,
         sum(gaps) AS missing_pitches, sum(unfinished) AS unfinished_at_bats
  FROM at_bats GROUP BY game_pk),
unread AS (
  SELECT game_pk, count(*) AS without_reading FROM p WHERE NOT EXISTS (
    SELECT 1 FROM spin_readings s WHERE {_SAME_KEY} AND release_spin_direction IS NOT NULL AND NOT isnan(release_spin_direction))
  GROUP BY game_pk),
stray AS (SELECT game_pk, count(*) AS stray_readings FROM spin_readings s WHERE NOT EXISTS (SELECT 1 FROM p WHERE {_SAME_KEY}) GROUP BY game_pk),
every AS (SELECT game_pk FROM games UNION SELECT game_pk FROM p UNION SELECT game_pk FROM spin_readings),
counted AS (
  SELECT e.game_pk, g.game_date, g.status, coalesce(pitches, 0) AS pitches, coalesce(missing_at_bats, 0) AS missing_at_bats,
         coalesce(missing_pitches, 0) AS missing_pitches, coalesce(unfinished_at_bats, 0) AS unfinished_at_bats,
         coalesce(without_reading, 0) AS without_reading, coalesce(stray_readings, 0) AS stray_readings
  FROM every e LEFT JOIN games g USING (game_pk) LEFT JOIN thrown USING (game_pk) LEFT JOIN unread USING (game_pk)
  LEFT JOIN stray USING (game_pk))
SELECT *, missing_at_bats + missing_pitches + unfinished_at_bats > 0
          OR pitches = 0 AND (coalesce(status = 'Final', false) OR game_pk IN (SELECT game_pk FROM spin_readings))
          OR pitches > 0 AND without_reading = pitches AS fetch_again
FROM counted
"""
