"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables (``pitches.parquet``,
``spin_readings.parquet``, ``players.parquet`` and so on).  The jobs fix the
parameters of the standard analyses; the functions in :mod:`pitchcraft.plans`
take any parameters.  Jobs that produce a stored table write it below
the shared folder (:func:`pitchcraft.storage.shared_dir`) and return the table
as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcraft.operators.joins import join_spin, join_spin_counts
from pitchcraft.plans import (ballots, columns, election, enrich, exploration, pitch_names, quality, regression, reports, season,
                              season_reports)
from pitchcraft.sources import csv_lines, html_tables, tables
from pitchcraft.sources.pitch_table import PitchTable, weekly_loads
from pitchcraft.storage import content_name, exists, new_run_dir, shared_dir, write_table

# Standard parameters of the named analyses.
FEATURED_PITCHER_ID = 500000
FEATURED_PITCHER_NAME = "Corvan Dunmley"
FEATURED_TEAM = "HRB"
LOOKUP_LAST, LOOKUP_FIRST = "Dunm", "Cor"


def joined_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pitches left-joined to spin readings, one row per match."""
    return join_spin(tables.pitches(spark, tables_dir), tables.spin_readings(spark, tables_dir))


def counted_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pitches joined to spin readings with matches counted per quadrant.

    The input of the reports: it aggregates like the row-per-match join but
    never lists the matches of a repeated key one by one.
    """
    return join_spin_counts(tables.pitches(spark, tables_dir),
                            tables.spin_readings(spark, tables_dir))


# --- reports ---------------------------------------------------------------

def quadrant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right-handed four-seam fastballs by quadrant, groups of 50 or more."""
    return reports.quadrant_report(counted_pitches(spark, tables_dir), "RHP", "4-Seam Fastball")


def quadrant_report_slider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right-handed sliders by quadrant, groups of 50 or more."""
    return reports.quadrant_report(counted_pitches(spark, tables_dir), "RHP", "Slider")


def quadrant_report_curveball(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right-handed curveballs by quadrant, groups of 50 or more."""
    return reports.quadrant_report(counted_pitches(spark, tables_dir), "RHP", "Curveball")


def quadrant_report_changeup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right-handed changeups by quadrant, groups of 50 or more."""
    return reports.quadrant_report(counted_pitches(spark, tables_dir), "RHP", "Changeup")


def quadrant_report_lhp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-handed sliders by quadrant (the report's default hand)."""
    return reports.quadrant_report(counted_pitches(spark, tables_dir), pitch="Slider")


def quadrant_report_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quadrant report for every hand and pitch type."""
    return reports.quadrant_report_grid(counted_pitches(spark, tables_dir))


def quadrant_report_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quadrant report grid per calendar month."""
    return reports.quadrant_report_by_month(counted_pitches(spark, tables_dir))


def quadrant_report_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quadrant report grid per ball-strike count."""
    return reports.quadrant_report_by_count(counted_pitches(spark, tables_dir))


def pitcher_arsenal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pitcher's pitch types with usage, speed, spin and whiff rate."""
    return reports.pitcher_arsenal(counted_pitches(spark, tables_dir))


def filter_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-handed sliders by quadrant; groups under 50 pitches are dropped."""
    return reports.quadrant_report(counted_pitches(spark, tables_dir), "L", "Slider", 50)


def sort_by_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-handed changeups by quadrant, ranked by whiff rate, no minimum."""
    return reports.rate_ranking(counted_pitches(spark, tables_dir), "L", "Changeup", 0)


def player_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The featured pitcher's changeups by quadrant, bunts included."""
    return reports.player_report(counted_pitches(spark, tables_dir), FEATURED_PITCHER_NAME,
                                 "Changeup")


def player_report_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pitcher's results by pitch type and quadrant."""
    return reports.player_report_grid(counted_pitches(spark, tables_dir))


def pitcher_quadrant_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pitcher's results by quadrant in the two halves of the season."""
    return reports.pitcher_quadrant_shift(counted_pitches(spark, tables_dir),
                                          tables.pitches(spark, tables_dir))


def league_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right-handed four-seam fastballs by pitching team."""
    return reports.league_report(counted_pitches(spark, tables_dir), "R", "4-Seam Fastball")


def team_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The featured team's left-handed four-seam fastballs by quadrant."""
    return reports.team_report(counted_pitches(spark, tables_dir), FEATURED_TEAM, "L",
                               "4-Seam Fastball")


def team_report_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's results by hand, pitch type and quadrant."""
    return reports.team_report_grid(counted_pitches(spark, tables_dir))


def team_quadrant_advice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team, hand and pitch type, the usual quadrant beside the one with the most whiffs."""
    return reports.team_quadrant_advice(counted_pitches(spark, tables_dir))


def metric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, means and sums per hand, pitch type and quadrant, nothing dropped."""
    return reports.metric_profile(counted_pitches(spark, tables_dir))


def quadrant_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent quadrant per hand, pitch type and pitching team."""
    return reports.quadrant_modes(counted_pitches(spark, tables_dir))


# --- exploration -----------------------------------------------------------

def spin_direction_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean direction by hand, by pitch type and by both."""
    return exploration.spin_direction_means(counted_pitches(spark, tables_dir))


def spin_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pitch counts per hand, pitch type and exact direction."""
    return exploration.spin_distribution_counted(tables.pitches(spark, tables_dir),
                                                 tables.spin_readings(spark, tables_dir))


def pitches_without_bunts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pitch delivery that is not a bunt attempt."""
    return exploration.without_bunts(tables.pitches(spark, tables_dir))


def distinct_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct outcome code."""
    return exploration.distinct_outcomes(tables.pitches(spark, tables_dir))


def pitcher_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The featured pitcher's changeups."""
    return exploration.pitcher_cohort(joined_pitches(spark, tables_dir), FEATURED_PITCHER_ID,
                                      "Changeup")


def cohort_strict_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict and skipping means per pitcher and pitch type."""
    return exploration.cohort_strict_means(counted_pitches(spark, tables_dir))


def player_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ids of players matching the featured name fragments."""
    return exploration.player_lookup(tables.players(spark, tables_dir), LOOKUP_LAST, LOOKUP_FIRST)


def spin_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely pitches match spin readings."""
    return exploration.spin_join_coverage(tables.pitches(spark, tables_dir),
                                          tables.spin_readings(spark, tables_dir))


# --- single column rules over whole tables -----------------------------------

def classified_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right-handers' pitches with a pitch type other than the text ``null``."""
    return columns.classified_pitches(joined_pitches(spark, tables_dir), "R")


def estimate_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored spellings of the batted-ball estimate and the numbers they read as."""
    return columns.estimate_spellings(tables.pitches(spark, tables_dir))


def quadrant_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spin readings per quadrant code with the direction range in each."""
    return columns.quadrant_ranges(tables.spin_readings(spark, tables_dir))


def team_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pitching and batting team of every half-inning."""
    return columns.team_roles(tables.pitches(spark, tables_dir))


def outcome_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swing, whiff and called-strike flags of every outcome code."""
    return columns.outcome_flags(tables.pitches(spark, tables_dir))


def pitcher_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiff and called-strike-plus-whiff rates of every pitcher."""
    return columns.pitcher_rates(counted_pitches(spark, tables_dir))


# --- enrichment ------------------------------------------------------------

def enriched_pitches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the enriched pitch table and returns it as stored."""
    out = new_run_dir(spark, "enriched_pitches")
    write_table(enrich.enriched_pitches(joined_pitches(spark, tables_dir)), out)
    return spark.read.parquet(out)


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows of the spin-direction regression."""
    return enrich.model_frame(joined_pitches(spark, tables_dir))


# --- keeping tables current and valid ---------------------------------------

def pitch_upsert(spark: SparkSession, tables_dir: str, table_folder: str | None = None) -> DataFrame:
    """Merges all deliveries into a stored pitch table with one row per pitch and returns it.

    Without ``table_folder`` the table is one kept for exactly these deliveries below the
    shared folder.  Deliveries that were merged before change nothing.
    """
    deliveries = tables.pitches(spark, tables_dir)
    name = content_name(deliveries)
    table = PitchTable(spark, table_folder or f"{shared_dir(spark)}/pitchcraft/pitch_table/{name}")
    table.load(deliveries, name)
    return table.current()


def pitch_weekly_loads(spark: SparkSession, tables_dir: str, table_folder: str | None = None) -> DataFrame:
    """Merges deliveries week by week into a stored pitch table and reports what each week did.

    A week runs from Monday to Sunday in UTC.  Weeks that the table (see
    :func:`pitch_upsert`) already holds are not merged again.
    """
    deliveries = tables.pitches(spark, tables_dir)
    folder = table_folder or f"{shared_dir(spark)}/pitchcraft/pitch_table/weekly-{content_name(deliveries)}"
    return weekly_loads(PitchTable(spark, folder), deliveries)


def season_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every valid pitch once, enriched, and the quarantined rows; returns the former as stored."""
    out = new_run_dir(spark, "season_table")
    checked = season.checked_pitches(
        tables.pitches(spark, tables_dir), tables.games(spark, tables_dir), tables.players(spark, tables_dir),
        tables.teams(spark, tables_dir), f"{out}/checked")
    write_table(season.season_table(checked.filter("valid"), tables.spin_readings(spark, tables_dir)), f"{out}/season")
    return spark.read.parquet(f"{out}/season")


def spin_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest spin reading per pitch key."""
    return quality.spin_latest(tables.spin_readings(spark, tables_dir))


def pitch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates pitches; writes clean rows and quarantined rows, returns the latter.

    One pass writes every row with its reasons, partitioned by ``valid``: the
    ``valid=true`` folder is the clean pitch table, ``valid=false`` the
    quarantine.
    """
    checked = season.checked_pitches(
        tables.pitches(spark, tables_dir), tables.games(spark, tables_dir), tables.players(spark, tables_dir),
        tables.teams(spark, tables_dir), new_run_dir(spark, "pitch_quarantine"))
    bad = checked.filter(~F.col("valid"))
    return bad.select("game_pk", "at_bat_number", "pitch_number", "loaded_at", "reasons")


def season_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every game lacks; also writes the list of games to fetch again."""
    out = new_run_dir(spark, "season_completeness")
    write_table(season_reports.season_completeness(
        tables.games(spark, tables_dir), tables.pitches(spark, tables_dir), tables.spin_readings(spark, tables_dir)), f"{out}/games")
    found = spark.read.parquet(f"{out}/games")
    write_table(found.filter("fetch_again").select("game_pk"), f"{out}/fetch_again")
    return found


def release_height_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How direction, movement, contact and whiffs change with the height of release."""
    return season_reports.release_height_effect(season_table(spark, tables_dir))


def spin_axis_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each pitcher's spin directions lie from those that movement implies."""
    return season_reports.spin_axis_gap(season_table(spark, tables_dir))


def whiffs_above_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pitcher's whiffs by pitch type beside those that the flight of the pitches explains."""
    return season_reports.whiffs_above_expected(season_table(spark, tables_dir))


def pitch_type_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names every pitch that came without a name; returns the names given.

    Also writes the season table with the names filled in, and the share of names that
    come back right when some are hidden.
    """
    out = new_run_dir(spark, "pitch_type_fill")
    rows = season_table(spark, tables_dir)
    write_table(pitch_names.name_pitches(rows, rows.filter(~pitch_names.is_named())), f"{out}/given")
    given = spark.read.parquet(f"{out}/given")
    write_table(pitch_names.fill_names(rows, given), f"{out}/season")
    write_table(pitch_names.names_recovered(rows), f"{out}/recovered")
    return given


# --- CSV exports ---------------------------------------------------------------

def pitch_csv_load(spark: SparkSession, tables_dir: str) -> str:
    """Parses the stored export lines once and writes the outcome of every line.

    The table is partitioned by ``outcome``: ``ok`` holds the typed pitch rows,
    ``field_count`` and ``bad_value`` the quarantined lines as stored.  Returns
    the folder written.
    """
    out = new_run_dir(spark, "pitch_csv_ingest")
    classified = csv_lines.parse_pitch_lines(tables.pitch_csv_lines(spark, tables_dir))
    outcome = F.coalesce(F.col("reason"), F.lit("ok"))
    stored = classified.withColumn("line", F.when(outcome != "ok", F.col("line")))
    write_table(stored.withColumn("outcome", outcome), out, partition_by=["outcome"])
    return out


def pitch_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pitch rows of the good export lines, as written."""
    written = spark.read.parquet(pitch_csv_load(spark, tables_dir))
    return csv_lines.ingested_rows(written.filter(F.col("outcome") == "ok"))


def pitch_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines set aside as unreadable, with the reason, as written."""
    written = spark.read.parquet(pitch_csv_load(spark, tables_dir))
    return csv_lines.quarantined_lines(written.filter(F.col("outcome") != "ok"))


# --- award ballots -----------------------------------------------------------

BALLOT_PREFIX = "https://halls.example.org/awards/circuit00-a0/hof_"
BALLOT_FIRST_YEAR, BALLOT_LAST_YEAR = 1936, 2026


def html_first_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the first table of every stored page with a document."""
    return html_tables.html_first_table(tables.ballot_pages(spark, tables_dir)
                                        .select("page_id", "html"))


def ballot_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header cells of each page's first table with their clean names."""
    return ballots.ballot_headers(tables.ballot_pages(spark, tables_dir))


def ballot_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header layouts across stored pages."""
    return ballots.ballot_layouts(tables.ballot_pages(spark, tables_dir))


def ballot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the candidate table of all years and returns it as stored."""
    out = new_run_dir(spark, "ballot_table")
    write_table(ballots.ballot_table(tables.ballot_pages(spark, tables_dir)), out)
    return spark.read.parquet(out)


def ballot_name_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned name and vote share of every candidate row."""
    return ballots.name_cleaning(tables.ballot_pages(spark, tables_dir))


def ballot_candidate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each voting body's candidates across years: span, ballots and best share."""
    return ballots.candidate_history(tables.ballot_pages(spark, tables_dir))


def ballot_vote_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's vote share by ballot with the change from the previous one."""
    return ballots.vote_trajectory(tables.ballot_pages(spark, tables_dir))


def ballot_page_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fetch of each year's page of one voting body."""
    return ballots.ballot_page_select(spark, tables.ballot_pages(spark, tables_dir),
                                      BALLOT_PREFIX, BALLOT_FIRST_YEAR, BALLOT_LAST_YEAR)


def ballot_fetch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: usable pages, failed fetches and pages without a table."""
    return ballots.ballot_fetch_quality(tables.ballot_pages(spark, tables_dir))


def ballot_election_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated candidate row with the fitted chance of later election."""
    return election.election_odds(tables.ballot_pages(spark, tables_dir))


# --- regression --------------------------------------------------------------

def _spin_model(spark: SparkSession, tables_dir: str) -> str:
    """Fits the spin-direction model once for the same rows and returns the folder of its tables.

    ``terms`` holds a row for each term and ``summary`` the whole-model statistics.
    """
    pitches = tables.pitches(spark, tables_dir).select(*tables.SPIN_KEY, "pitch_name", *enrich.MODEL_NUMERIC)
    spin = tables.spin_readings(spark, tables_dir).select(*tables.SPIN_KEY, "release_spin_direction")
    folder = f"{shared_dir(spark)}/pitchcraft/spin_model/{content_name(pitches)}-{content_name(spin)}"
    if not exists(spark, f"{folder}/summary/_SUCCESS"):     # written last
        fit = regression.fit(enrich.counted_model_frame(pitches, spin), weight="readings", spread="direction_spread")
        fit.residual_quartiles = fit.quartiles(enrich.counted_directions(pitches, spin), weight="readings")
        write_table(fit.coefficients(spark), f"{folder}/terms")
        write_table(fit.summary(spark), f"{folder}/summary")
    return folder


def ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-term estimates of the spin-direction model."""
    return spark.read.parquet(f"{_spin_model(spark, tables_dir)}/terms")


def ols_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-model statistics of the spin-direction model."""
    return spark.read.parquet(f"{_spin_model(spark, tables_dir)}/summary")


def ols_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute t value of each term of the spin-direction model."""
    return regression.importance(ols_fit(spark, tables_dir))
