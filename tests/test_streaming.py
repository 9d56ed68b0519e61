"""Streaming jobs equal their batch jobs after stops, restarts and replayed batches.

Each test lands small made-up files one by one (one micro-batch each), runs the
stream to the end, forces the last batch to be replayed by removing its commit
marker, lands the rest and runs again with the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pitchcraft.operators.joins import join_spin
from pitchcraft.plans.ballots import ballot_table
from pitchcraft.plans.enrich import enriched_pitches
from pitchcraft.plans.reports import quadrant_report_grid
from pitchcraft.sources.tables import (BALLOT_PAGE_SCHEMA, PITCH_COLUMNS, PITCH_SCHEMA,
                                       SPIN_SCHEMA)
from pitchcraft.streaming import ballots as sballots
from pitchcraft.streaming import feeds
from pitchcraft.streaming import report as sreport
from tests.compare import assert_same_rows, spark_rows

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)


def _pitch(game, ab, pn, *, hours=0, speed=90.0, inning=1, batter=11, pitcher=22,
           name="Slider", desc="swinging_strike", topbot="Top", des="null"):
    row = dict.fromkeys(PITCH_COLUMNS)
    row.update(game_pk=game, game_date=dt.date(2026, 4, 1), at_bat_number=ab, pitch_number=pn,
               inning=inning, inning_topbot=topbot, batter=batter, pitcher=pitcher,
               p_throws="R", home_team="AAA", away_team="BBB", pitch_name=name,
               description=desc, des=des, release_speed=speed, pfx_x=0.5, pfx_z=-0.3,
               release_spin_rate=2300.0, release_pos_z=5.8, release_pos_x=-1.2,
               estimated_woba_using_speedangle="null", loaded_at=T0 + dt.timedelta(hours=hours))
    return tuple(row[c] for c in PITCH_COLUMNS)


def _reading(game, batter, pitcher, pn, inning, direction, hours=0, sensor="trk-a"):
    return (game, batter, pitcher, pn, inning, direction, sensor,
            T0 + dt.timedelta(hours=hours))


# Made-up pitch deliveries, one list per arriving file.
PITCH_PARTS = [
    [_pitch(1, 1, 1), _pitch(1, 1, 2, desc="foul"), _pitch(1, 1, 3, inning=None)],
    [_pitch(1, 1, 1, hours=5, speed=88.0, name="Cutter"), _pitch(1, 1, 2, desc="foul"),
     _pitch(2, 4, 1, batter=12, desc="called_strike", topbot="Bot")],
    [_pitch(1, 1, 3, hours=-48, inning=None, speed=70.0),
     _pitch(2, 4, 2, batter=12, desc="missed_bunt", des="Doe bunts")],
    [_pitch(3, 1, 1, batter=13, pitcher=23, desc=None, topbot=None)],
]
# Made-up spin readings; several arrive before or long after their pitch.
SPIN_PARTS = [
    [_reading(2, 12, 22, 1, 1, 150.0), _reading(1, 11, 22, 3, None, 200.0)],
    [_reading(1, 11, 22, 1, 1, 95.0, hours=30), _reading(1, 11, 22, 1, 1, 96.0, hours=31)],
    [_reading(9, 99, 99, 1, 1, 10.0), _reading(1, 11, None, 2, 1, 300.0)],
    [_reading(3, 13, 23, 1, 1, float("nan")), _reading(2, 12, 22, 2, 1, 361.0)],
]


def _page(pid, url, year, hours, status=200, html=None):
    return (pid, url, year, T0 + dt.timedelta(hours=hours), status, html)


def _ballot_html(names):
    rows = "".join(f"<tr><td>{i}</td><td><a>{n}</a></td><td>{50 + i}.5%</td></tr>"
                   for i, n in enumerate(names, 1))
    return ("<html><body><table><tr><th colspan='2'></th><th>Voting</th></tr>"
            "<tr><th>Rk</th><th>Name</th><th>%vote</th></tr>"
            f"{rows}</table></body></html>")


# Made-up stored fetches of voting pages: re-fetches, failures, a page without a table.
PAGE_PARTS = [
    [_page(1, "u/2001", 2001, 0, html=_ballot_html(["X-Ann Example", "Bo Sample HOF"]))],
    [_page(2, "u/2002", 2002, 1, html=_ballot_html(["Cy Test"])),
     _page(3, "u/2001", 2001, 2, status=503, html=None)],
    [_page(4, "u/2001", 2001, 5, html=_ballot_html(["Ann Example", "Dee Mock"])),
     _page(5, "u/2003", 2003, 1, html=_ballot_html(["Eve Fake"]))],
    [_page(6, "u/2003", 2003, 9, html="<html><p>No election was held.</p></html>"),
     _page(7, "u/2002", 2002, 0, html=_ballot_html(["Old Row"]))],
]


class Landing:
    def __init__(self, spark, schema, parts):
        self.spark, self.schema, self.parts = spark, schema, list(parts)
        self.path = tempfile.mkdtemp(prefix="landing-")

    def land(self, count=None):
        take = self.parts[:count] if count is not None else self.parts
        for rows in take:
            df = self.spark.createDataFrame(rows, self.schema)
            df.coalesce(1).write.mode("append").parquet(self.path)
        self.parts = self.parts[len(take):]


def _replay_last_batch(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _all(spark, schema, parts):
    return spark.createDataFrame([r for p in parts for r in p], schema)


@pytest.fixture()
def dirs():
    root = tempfile.mkdtemp(prefix="stream-")
    return f"{root}/table", f"{root}/checkpoint"


def test_report_grid_stream(spark, dirs):
    target, checkpoint = dirs
    spin = _all(spark, SPIN_SCHEMA, SPIN_PARTS)
    land = Landing(spark, PITCH_SCHEMA, PITCH_PARTS)
    for step in (2, None):
        land.land(step)
        feeds.run_to_end(sreport.start_report_grid(
            feeds.pitch_feed(spark, land.path, 1), spin, target, checkpoint, min_pitches=1))
        if step:
            _replay_last_batch(checkpoint)
    got = sreport.current_report_grid(spark, target)
    want = quadrant_report_grid(join_spin(_all(spark, PITCH_SCHEMA, PITCH_PARTS), spin), 1)
    assert got.columns == want.columns
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_ballot_stream(spark, dirs):
    target, checkpoint = dirs
    land = Landing(spark, BALLOT_PAGE_SCHEMA, PAGE_PARTS)
    for step in (2, None):
        land.land(step)
        feeds.run_to_end(sballots.start_ballot_table(
            feeds.page_feed(spark, land.path, 1), target, checkpoint))
        if step:
            _replay_last_batch(checkpoint)
    got = sballots.current_ballot_table(spark, target)
    want = ballot_table(_all(spark, BALLOT_PAGE_SCHEMA, PAGE_PARTS))
    assert got.columns == want.columns
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert sorted(r.name for r in got.collect()) == ["Ann Example", "Cy Test", "Dee Mock"]
