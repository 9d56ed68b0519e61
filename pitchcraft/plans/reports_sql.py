"""Reference SQL for the pitch analyses, written for DuckDB.

Each constant states, over views named after the input tables (``pitches``,
``spin_readings``, ``players``), what one named job returns.  The tests run
these in DuckDB and compare them with the Spark jobs; they are a second,
independent statement of the same rules, not the implementation.
"""

from __future__ import annotations

# Pitches left-joined to spin readings, NULL keys matching NULL keys.
JOINED_SQL = """
SELECT p.* EXCLUDE (loaded_at), p.loaded_at AS loaded_at_x,
       s.release_spin_direction, s.sensor, s.loaded_at AS loaded_at_y
FROM pitches p LEFT JOIN spin_readings s
  ON p.game_pk IS NOT DISTINCT FROM s.game_pk
 AND p.batter IS NOT DISTINCT FROM s.batter
 AND p.pitcher IS NOT DISTINCT FROM s.pitcher
 AND p.pitch_number IS NOT DISTINCT FROM s.pitch_number
 AND p.inning IS NOT DISTINCT FROM s.inning
"""

# DuckDB orders NaN above every number, so NaN is excluded before comparing.
_QUADRANT = """CASE WHEN isnan({d}) THEN NULL
     WHEN {d} >= 90 AND {d} < 180 THEN 1
     WHEN {d} >= 180 AND {d} < 270 THEN 2
     WHEN {d} >= 0 AND {d} < 90 THEN 3
     WHEN {d} >= 270 AND {d} < 361 THEN 4 END"""

_NUM = "(CASE WHEN isnan(TRY_CAST(trim({c}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim({c}) AS DOUBLE) END)"


def _nn(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


ROWS_SQL = f"""
SELECT *,
  CAST({_QUADRANT.format(d='release_spin_direction')} AS INTEGER) AS quadrant,
  CASE WHEN inning_topbot = 'Top' THEN home_team WHEN inning_topbot IS NOT NULL THEN away_team END AS pitch_team,
  CASE WHEN inning_topbot = 'Top' THEN away_team WHEN inning_topbot IS NOT NULL THEN home_team END AS bat_team,
  CASE WHEN description IN ('foul','hit_into_play','hit_into_play_score','hit_into_play_no_out',
       'foul_tip','swinging_strike','swinging_strike_blocked') THEN 1 ELSE 0 END AS swing,
  CASE WHEN description IN ('swinging_strike','swinging_strike_blocked') THEN 1 ELSE 0 END AS whiff,
  CAST(description = 'called_strike' AS INTEGER) AS called_strike,
  {_NUM.format(c='estimated_woba_using_speedangle')} AS xwoba
FROM ({JOINED_SQL}) j
"""

NO_BUNT = ("description IS NOT NULL AND description NOT IN ('missed_bunt','foul_bunt','bunt_foul_tip') "
           "AND des IS NOT NULL AND NOT contains(des, 'bunt')")


def _metrics(release_side: bool = True, called: bool = True) -> str:
    parts = [
        "CAST(count(*) AS BIGINT) AS pitches",
        f"avg({_nn('release_spin_direction')}) AS mean_sd",
        f"avg({_nn('pfx_x')}) AS mean_x_mov",
        f"avg({_nn('pfx_z')}) AS mean_z_mov",
        f"avg({_nn('release_spin_rate')}) AS mean_spin_rate",
        f"avg({_nn('release_pos_z')}) AS mean_release_point_height",
    ]
    if release_side:
        parts.append(f"avg({_nn('release_pos_x')}) AS mean_release_point_side")
    parts += ["avg(xwoba) AS xwOBAcon", "CAST(sum(swing) AS BIGINT) AS swings",
              "CAST(sum(whiff) AS BIGINT) AS whiffs"]
    if called:
        parts.append("CAST(CASE WHEN count(called_strike) = count(*) THEN sum(called_strike) END AS BIGINT)"
                     " AS called_strikes")
    return ",\n  ".join(parts)


def _rate(num: str, den: str) -> str:
    return f"round_even(1000.0 * ({num}) / nullif({den}, 0), 0) / 10"


_PCT = _rate("whiffs", "swings") + " AS pct"
_CSW = _rate("whiffs + called_strikes", "pitches") + " AS csw"
_REPORT_COLS = ("quadrant, pitches, mean_sd, mean_x_mov, mean_z_mov, mean_spin_rate, "
                "mean_release_point_height, mean_release_point_side, xwOBAcon, swings, whiffs, "
                "called_strikes")
_TEAM_COLS = ("quadrant, pitches, mean_sd, mean_x_mov, mean_z_mov, mean_spin_rate, "
              "mean_release_point_height, xwOBAcon, swings, whiffs")


def _quadrant_report(hand: str, pitch: str, minimum: int) -> str:
    return f"""
SELECT {_REPORT_COLS}, {_PCT}, {_CSW} FROM (
  SELECT quadrant, {_metrics()}
  FROM ({ROWS_SQL}) r
  WHERE p_throws = '{hand}' AND pitch_name = '{pitch}' AND {NO_BUNT}
  GROUP BY quadrant
) WHERE pitches >= {minimum} AND quadrant IS NOT NULL
"""


QUADRANT_REPORT_SQL = _quadrant_report("R", "4-Seam Fastball", 50)
QUADRANT_REPORT_SLIDER_SQL = _quadrant_report("R", "Slider", 50)
QUADRANT_REPORT_CURVEBALL_SQL = _quadrant_report("R", "Curveball", 50)
QUADRANT_REPORT_CHANGEUP_SQL = _quadrant_report("R", "Changeup", 50)
QUADRANT_REPORT_LHP_SQL = _quadrant_report("L", "Slider", 50)

SORT_BY_RATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pct DESC NULLS LAST, quadrant ASC) AS INTEGER) AS position, *
FROM ({_quadrant_report("L", "Changeup", 0)})
"""

QUADRANT_REPORT_GRID_SQL = f"""
SELECT p_throws, pitch_name, {_REPORT_COLS}, {_PCT}, {_CSW} FROM (
  SELECT p_throws, pitch_name, quadrant, {_metrics()}
  FROM ({ROWS_SQL}) r
  WHERE p_throws IS NOT NULL AND pitch_name IS NOT NULL AND {NO_BUNT}
  GROUP BY p_throws, pitch_name, quadrant
) WHERE pitches >= 50 AND quadrant IS NOT NULL
"""

QUADRANT_REPORT_BY_MONTH_SQL = f"""
SELECT month, p_throws, pitch_name, {_REPORT_COLS}, {_PCT}, {_CSW} FROM (
  SELECT CAST(date_trunc('month', game_date) AS DATE) AS month, p_throws, pitch_name, quadrant,
         {_metrics()}
  FROM ({ROWS_SQL}) r
  WHERE p_throws IS NOT NULL AND pitch_name IS NOT NULL AND {NO_BUNT}
  GROUP BY ALL
) WHERE pitches >= 50 AND quadrant IS NOT NULL
"""

QUADRANT_REPORT_BY_COUNT_SQL = f"""
SELECT balls, strikes, p_throws, pitch_name, {_REPORT_COLS}, {_PCT}, {_CSW} FROM (
  SELECT balls, strikes, p_throws, pitch_name, quadrant, {_metrics()}
  FROM ({ROWS_SQL}) r
  WHERE p_throws IS NOT NULL AND pitch_name IS NOT NULL AND {NO_BUNT}
  GROUP BY ALL
) WHERE pitches >= 50 AND quadrant IS NOT NULL
"""

PITCHER_ARSENAL_SQL = f"""
SELECT pitcher, pitch_name, pitches,
       {_rate("pitches", "sum(pitches) OVER (PARTITION BY pitcher)")} AS usage_pct,
       mean_speed, mean_spin_rate, mean_sd, swings, whiffs, {_PCT}
FROM (
  SELECT pitcher, pitch_name, CAST(count(*) AS BIGINT) AS pitches,
         avg({_nn('release_speed')}) AS mean_speed,
         avg({_nn('release_spin_rate')}) AS mean_spin_rate,
         avg({_nn('release_spin_direction')}) AS mean_sd,
         CAST(sum(swing) AS BIGINT) AS swings, CAST(sum(whiff) AS BIGINT) AS whiffs
  FROM ({ROWS_SQL}) r
  GROUP BY pitcher, pitch_name
)
"""

PLAYER_REPORT_SQL = f"""
SELECT {_REPORT_COLS}, {_PCT}, {_CSW} FROM (
  SELECT quadrant, {_metrics()}
  FROM ({ROWS_SQL}) r
  WHERE pitcher_name = 'Corvan Dunmley' AND pitch_name = 'Changeup'
  GROUP BY quadrant
)
"""

PLAYER_REPORT_GRID_SQL = f"""
SELECT pitcher, pitch_name, {_REPORT_COLS}, {_PCT}, {_CSW} FROM (
  SELECT pitcher, pitch_name, quadrant, {_metrics()}
  FROM ({ROWS_SQL}) r
  GROUP BY pitcher, pitch_name, quadrant
)
"""

LEAGUE_REPORT_SQL = f"""
SELECT * FROM (
  SELECT pitch_team, pitches, mean_sd, mean_x_mov, mean_z_mov, mean_spin_rate,
         mean_release_point_height, xwOBAcon, swings, whiffs, {_PCT},
         CAST({_QUADRANT.format(d='mean_sd')} AS INTEGER) AS quadrant
  FROM (
    SELECT pitch_team, {_metrics(release_side=False, called=False)}
    FROM ({ROWS_SQL}) r
    WHERE p_throws = 'R' AND pitch_name = '4-Seam Fastball' AND {NO_BUNT}
    GROUP BY pitch_team
  )
) WHERE quadrant IS NOT NULL
"""


TEAM_REPORT_SQL = f"""
WITH g AS (
  SELECT pitch_team, quadrant, {_metrics(release_side=False, called=False)}
  FROM ({ROWS_SQL}) r
  WHERE p_throws = 'L' AND pitch_name = '4-Seam Fastball' AND pitch_team = 'HRB' AND {NO_BUNT}
  GROUP BY pitch_team, quadrant
)
SELECT pitch_team, {_TEAM_COLS},
  (SELECT quadrant FROM g m WHERE m.quadrant IS NOT NULL
   ORDER BY m.pitches DESC, m.quadrant ASC LIMIT 1) AS most_freq_quadrant,
  {_PCT}
FROM g
"""

TEAM_REPORT_GRID_SQL = f"""
WITH g AS (
  SELECT p_throws, pitch_name, pitch_team, quadrant, {_metrics(release_side=False, called=False)}
  FROM ({ROWS_SQL}) r
  WHERE p_throws IS NOT NULL AND pitch_name IS NOT NULL AND {NO_BUNT}
  GROUP BY p_throws, pitch_name, pitch_team, quadrant
), m AS (
  SELECT p_throws, pitch_name, pitch_team, quadrant AS most_freq_quadrant FROM (
    SELECT *, row_number() OVER (PARTITION BY p_throws, pitch_name, pitch_team
                                 ORDER BY pitches DESC, quadrant ASC) AS rn
    FROM g WHERE quadrant IS NOT NULL) WHERE rn = 1
)
SELECT g.p_throws, g.pitch_name, g.pitch_team, {', '.join('g.' + c.strip() for c in _TEAM_COLS.split(','))},
       m.most_freq_quadrant, {_rate('g.whiffs', 'g.swings')} AS pct
FROM g LEFT JOIN m
  ON g.p_throws = m.p_throws AND g.pitch_name = m.pitch_name
 AND g.pitch_team IS NOT DISTINCT FROM m.pitch_team
"""

SPIN_DIRECTION_MEANS_SQL = f"""
SELECT CASE grouping(p_throws, pitch_name) WHEN 1 THEN 'hand' WHEN 2 THEN 'pitch' ELSE 'both' END AS grouping,
       p_throws, pitch_name, CAST(count(*) AS BIGINT) AS pitches,
       avg({_nn('release_spin_direction')}) AS mean_sd
FROM ({JOINED_SQL}) j
GROUP BY GROUPING SETS ((p_throws), (pitch_name), (p_throws, pitch_name))
"""

SPIN_DISTRIBUTION_SQL = f"""
SELECT p_throws, pitch_name, release_spin_direction, CAST(count(*) AS BIGINT) AS pitches
FROM ({JOINED_SQL}) j
WHERE pitch_name IS NOT NULL AND pitch_name <> 'null'
  AND release_spin_direction IS NOT NULL AND NOT isnan(release_spin_direction)
GROUP BY p_throws, pitch_name, release_spin_direction
"""

DISTINCT_OUTCOMES_SQL = "SELECT DISTINCT description FROM pitches"

PITCHER_COHORT_SQL = f"""
SELECT pitcher, pitch_name, release_speed, release_spin_rate, release_spin_direction
FROM ({JOINED_SQL}) j WHERE pitcher = 500000 AND pitch_name = 'Changeup'
"""

COHORT_STRICT_MEANS_SQL = f"""
SELECT pitcher, pitch_name, CAST(count(*) AS BIGINT) AS pitches,
  CASE WHEN count({_nn('release_spin_direction')}) = count(*) THEN avg(release_spin_direction) END AS strict_mean_sd,
  avg({_nn('release_spin_direction')}) AS mean_sd,
  CASE WHEN count({_nn('release_speed')}) = count(*) THEN avg(release_speed) END AS strict_mean_speed
FROM ({JOINED_SQL}) j GROUP BY pitcher, pitch_name
"""

PLAYER_LOOKUP_SQL = """
SELECT player_id, name_first, name_last FROM players
WHERE regexp_matches(name_last, 'Dunm') AND regexp_matches(name_first, 'Cor')
"""

SPIN_JOIN_COVERAGE_SQL = f"""
WITH j AS (
  SELECT p.game_pk, p.batter, p.pitcher, p.pitch_number, p.inning,
         s.release_spin_direction, s.game_pk IS NOT NULL AS matched
  FROM pitches p LEFT JOIN (SELECT *, true AS present FROM spin_readings) s
    ON p.game_pk IS NOT DISTINCT FROM s.game_pk AND p.batter IS NOT DISTINCT FROM s.batter
   AND p.pitcher IS NOT DISTINCT FROM s.pitcher AND p.pitch_number IS NOT DISTINCT FROM s.pitch_number
   AND p.inning IS NOT DISTINCT FROM s.inning
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM pitches) AS pitch_rows,
       CAST(count(*) AS BIGINT) AS joined_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM spin_readings) AS spin_rows,
       CAST(count({_nn('release_spin_direction')}) AS BIGINT) AS with_direction,
       CAST(count({_QUADRANT.format(d='release_spin_direction')}) AS BIGINT) AS with_quadrant,
       CAST(count(*) FILTER (WHERE NOT matched) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE matched AND (game_pk IS NULL OR batter IS NULL OR pitcher IS NULL
            OR pitch_number IS NULL OR inning IS NULL)) AS BIGINT) AS null_key_matches
FROM j
"""

ENRICHED_PITCHES_SQL = f"""
SELECT * EXCLUDE (pitch_team, bat_team, swing, whiff, called_strike, xwoba, quadrant),
       quadrant, bat_team, pitch_team, swing, whiff, called_strike, xwoba
FROM ({ROWS_SQL}) r
"""

MODEL_FRAME_SQL = f"""
SELECT release_spin_direction, pitch_name, release_speed, release_pos_x, release_pos_z,
       release_extension, pfx_x, pfx_z, xwoba AS estimated_woba_using_speedangle
FROM ({ROWS_SQL}) r
WHERE pitch_name IS NOT NULL AND xwoba IS NOT NULL
  AND release_spin_direction IS NOT NULL AND NOT isnan(release_spin_direction)
  AND release_speed IS NOT NULL AND NOT isnan(release_speed)
  AND release_pos_x IS NOT NULL AND NOT isnan(release_pos_x)
  AND release_pos_z IS NOT NULL AND NOT isnan(release_pos_z)
  AND release_extension IS NOT NULL AND NOT isnan(release_extension)
  AND pfx_x IS NOT NULL AND NOT isnan(pfx_x)
  AND pfx_z IS NOT NULL AND NOT isnan(pfx_z)
"""


PITCHES_WITHOUT_BUNTS_SQL = f"SELECT * FROM pitches WHERE {NO_BUNT}"

METRIC_PROFILE_SQL = f"""
SELECT p_throws, pitch_name, quadrant, {_metrics()}
FROM ({ROWS_SQL}) r
GROUP BY p_throws, pitch_name, quadrant
"""

QUADRANT_MODES_SQL = f"""
WITH r AS ({ROWS_SQL}),
groups AS (
  SELECT p_throws, pitch_name, pitch_team, CAST(count(*) AS BIGINT) AS pitches
  FROM r GROUP BY p_throws, pitch_name, pitch_team
),
counts AS (
  SELECT p_throws, pitch_name, pitch_team, quadrant, count(*) AS c
  FROM r WHERE quadrant IS NOT NULL GROUP BY p_throws, pitch_name, pitch_team, quadrant
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY p_throws, pitch_name, pitch_team
                               ORDER BY c DESC, quadrant ASC) AS rn
  FROM counts
)
SELECT g.p_throws, g.pitch_name, g.pitch_team, g.pitches, k.quadrant AS most_freq_quadrant
FROM groups g LEFT JOIN ranked k
  ON k.rn = 1
 AND g.p_throws IS NOT DISTINCT FROM k.p_throws
 AND g.pitch_name IS NOT DISTINCT FROM k.pitch_name
 AND g.pitch_team IS NOT DISTINCT FROM k.pitch_team
"""

CLASSIFIED_PITCHES_SQL = f"""
SELECT * FROM ({JOINED_SQL}) j WHERE p_throws = 'R' AND pitch_name <> 'null'
"""

ESTIMATE_SPELLINGS_SQL = f"""
SELECT estimated_woba_using_speedangle AS spelling,
       {_NUM.format(c='estimated_woba_using_speedangle')} AS xwoba,
       CAST(count(*) AS BIGINT) AS pitches
FROM pitches GROUP BY estimated_woba_using_speedangle
"""

QUADRANT_RANGES_SQL = f"""
SELECT CAST({_QUADRANT.format(d='release_spin_direction')} AS INTEGER) AS quadrant,
       CAST(count(*) AS BIGINT) AS readings,
       min({_nn('release_spin_direction')}) AS min_direction,
       max({_nn('release_spin_direction')}) AS max_direction
FROM spin_readings GROUP BY 1
"""

TEAM_ROLES_SQL = """
SELECT game_pk, inning_topbot,
       CASE WHEN inning_topbot = 'Top' THEN home_team WHEN inning_topbot IS NOT NULL THEN away_team END AS pitch_team,
       CASE WHEN inning_topbot = 'Top' THEN away_team WHEN inning_topbot IS NOT NULL THEN home_team END AS bat_team,
       CAST(count(*) AS BIGINT) AS pitches
FROM pitches GROUP BY ALL
"""

OUTCOME_FLAGS_SQL = """
SELECT description,
       CASE WHEN description IN ('foul','hit_into_play','hit_into_play_score','hit_into_play_no_out',
            'foul_tip','swinging_strike','swinging_strike_blocked') THEN 1 ELSE 0 END AS swing,
       CASE WHEN description IN ('swinging_strike','swinging_strike_blocked') THEN 1 ELSE 0 END AS whiff,
       CAST(description = 'called_strike' AS INTEGER) AS called_strike,
       CAST(count(*) AS BIGINT) AS pitches
FROM pitches GROUP BY description
"""

PITCHER_RATES_SQL = f"""
SELECT pitcher, pitches, swings, whiffs, called_strikes, {_PCT}, {_CSW} FROM (
  SELECT pitcher, CAST(count(*) AS BIGINT) AS pitches,
         CAST(sum(swing) AS BIGINT) AS swings, CAST(sum(whiff) AS BIGINT) AS whiffs,
         CAST(CASE WHEN count(called_strike) = count(*) THEN sum(called_strike) END AS BIGINT)
           AS called_strikes
  FROM ({ROWS_SQL}) r GROUP BY pitcher
)
"""

ENRICHED_STREAM_SQL = f"""
SELECT game_pk, at_bat_number, pitch_number, batter, pitcher, inning, loaded_at_x,
       release_spin_direction, sensor, loaded_at_y, quadrant
FROM ({ENRICHED_PITCHES_SQL}) e
"""
