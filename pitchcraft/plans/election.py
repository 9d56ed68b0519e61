"""How likely a ballot candidate is to be elected in a later year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchcraft.functions import expressions as E
from pitchcraft.operators.logistic import fitted_probability
from pitchcraft.plans.ballots import ballot_table
from pitchcraft.storage import new_run_dir, write_table

ODDS_TERMS = ["percent_vote", "ballot_no", "hof_monitor", "hof_standard"]


def rated_candidates(ballots: DataFrame) -> DataFrame:
    """Rows of the candidate table whose vote share, ballot number and two career scores are finite numbers.

    The ballot number is what ``year_on_ballet`` starts with: ``3rd`` is 3.  Header rows
    that a page repeats have no numbers and go.
    """
    rows = ballots.select(
        "page_id", "row_idx", "name", "percent_vote",
        F.regexp_extract("year_on_ballet", "^([0-9]+)", 1).try_cast("int").alias("ballot_no"),
        E.to_number("hof_monitor").alias("hof_monitor"), E.to_number("hof_standard").alias("hof_standard"), "elected_in_future")
    for c in ODDS_TERMS:
        rows = rows.filter(F.abs(c) < float("inf"))
    return rows


def election_odds(pages: DataFrame) -> DataFrame:
    """Every rated candidate row with ``probability``, the chance of later election.

    A logistic regression of ``elected_in_future`` on the four numbers, fitted over all
    voting bodies and years.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "rated_candidates")
    write_table(rated_candidates(ballot_table(pages)), folder)
    rows = spark.read.parquet(folder)
    return rows.withColumn("probability", fitted_probability(rows, "elected_in_future", ODDS_TERMS))
