"""pitchcraft: pitch-tracking and award-ballot analytics on Apache Spark.

The package joins pitch records to spin-axis readings, reports movement,
whiff and called-strike rates by spin-direction quadrant, pitcher and team,
fits a linear model of spin direction, and turns stored award-voting web
pages into a clean candidate table.  Every job is a DataFrame plan: the
heavy work runs on Spark executors, and only small model statistics reach
the driver.

Layout:

* ``functions``  column expressions (quadrants, outcome flags, rates, text cleanup)
* ``operators``  reusable DataFrame operators (spin join, latest row per key,
                 metric aggregates, exact quantiles, dimension joins)
* ``sources``    readers for table folders, stored CSV lines, stored HTML
                 pages and single-file SQLite databases
* ``plans``      the analyses themselves (reports, exploration, regression,
                 ballots, ingest and validation)
* ``streaming``  incremental versions of the upsert, report, enrichment and
                 ballot jobs on Structured Streaming
* ``jobs``       named entry points taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
