"""The spin-direction regression against a brute-force NumPy fit."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from pitchcraft import jobs
from pitchcraft.functions.stats import f_upper_p, t_two_sided_p
from pitchcraft.operators.joins import join_spin
from pitchcraft.operators.quantiles import order_statistics, quantiles
from pitchcraft.plans import enrich, regression


def test_distribution_tails():
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5, abs=1e-12)
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.07338803477, rel=1e-8)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert f_upper_p(1.0, 2, 2) == pytest.approx(0.5, abs=1e-12)
    assert f_upper_p(4.0, 3, 20) == pytest.approx(0.022077, abs=1e-5)


@pytest.mark.parametrize("df", [1e9, 1e12, 1e14])
def test_distribution_tails_hold_for_many_rows(df):
    # With that many degrees of freedom t is normal and 16 F is chi-squared.
    assert t_two_sided_p(1.96, df) == pytest.approx(math.erfc(1.96 / math.sqrt(2)), rel=1e-7)
    for f in (0.3, 1.2):
        expected = math.exp(-8 * f) * sum((8 * f) ** i / math.factorial(i) for i in range(8))
        assert f_upper_p(f, 16, df) == pytest.approx(expected, rel=1e-7)


def _terms(fit, spark):
    return {r.term: r for r in fit.coefficients(spark).collect()}


def _numpy_fit(pdf):
    levels = sorted(pdf.pitch_name.unique(), key=lambda s: s.encode())
    cols = [np.ones(len(pdf))] + [(pdf.pitch_name == lv).astype(float).values for lv in levels[1:]]
    cols += [pdf[c].astype(float).values for c in regression.NUMERIC_TERMS]
    x = np.column_stack(cols)
    y = pdf.release_spin_direction.values
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    r = y - x @ b
    df = len(y) - x.shape[1]
    s2 = r @ r / df
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * s2)
    return b, se, r, df


def test_fit_matches_numpy(spark, tables_dir):
    frame = enrich.model_frame(jobs.joined_pitches(spark, tables_dir))
    fit = regression.fit(frame, quartiles=True)
    pdf = frame.toPandas()
    b, se, r, df = _numpy_fit(pdf)
    assert fit.df == df and fit.n == len(r)
    levels = sorted(pdf.pitch_name.unique(), key=lambda s: s.encode())[1:]
    names = [regression.INTERCEPT, *["pitch_name" + lv for lv in levels], *regression.NUMERIC_TERMS]
    terms = _terms(fit, spark)
    assert sorted(terms) == sorted(names)
    np.testing.assert_allclose([terms[t].estimate for t in names], b, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose([terms[t].std_error for t in names], se, rtol=1e-7)
    np.testing.assert_allclose([terms[t].t_value for t in names], b / se, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose([terms[t].p_value for t in names], [t_two_sided_p(t, df) for t in b / se], rtol=1e-5)
    np.testing.assert_allclose(fit.residual_quartiles, np.quantile(r, [0, .25, .5, .75, 1]),
                               rtol=1e-7, atol=1e-9)
    assert fit.residual_se == pytest.approx(math.sqrt(r @ r / df), rel=1e-9)
    y = pdf.release_spin_direction.values
    assert fit.r_squared == pytest.approx(1 - r @ r / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    summary = fit.summary(spark).first()
    assert summary.k == len(b) - 1
    imp = {row.term: row.overall for row in fit.importance(spark).collect()}
    assert regression.INTERCEPT not in imp and len(imp) == len(b) - 1


def test_a_repeated_key_adds_no_pairs(spark):
    """Made-up deliveries: one key has 300 pitches and 200 readings, which is 60,000 matches."""
    rng = np.random.default_rng(3)
    pitches = pd.DataFrame({c: rng.normal(size=500) for c in regression.NUMERIC_TERMS})
    pitches["estimated_woba_using_speedangle"] = pitches["estimated_woba_using_speedangle"].map(repr)
    pitches["pitch_name"] = np.where(rng.random(500) < 0.5, "Slider", "Cutter")
    pitches["batter"] = np.where(np.arange(500) < 300, 1, np.arange(500))
    spin = pd.DataFrame({"batter": [1] * 200 + list(range(280, 480)), "release_spin_direction": rng.integers(0, 360, 400).astype(float)})
    frames = [spark.createDataFrame(f).selectExpr("1L AS game_pk", "batter", "CAST(NULL AS BIGINT) AS pitcher", "1 AS pitch_number",
                                                  "1 AS inning", *[c for c in f.columns if c != "batter"],
                                                  *(["'s' AS sensor", "current_timestamp() AS loaded_at"] if f is spin else []))
              for f in (pitches, spin)]
    listed = enrich.model_frame(join_spin(*frames))
    counted = enrich.counted_model_frame(*frames)
    assert listed.count() > 60_000 and counted.count() <= 500
    want = regression.fit(listed, quartiles=True)
    fit = regression.fit(counted, weight="readings", spread="direction_spread")
    quartiles = fit.quartiles(enrich.counted_directions(*frames), weight="readings")
    assert (fit.n, fit.df, fit.k) == (want.n, want.df, want.k)
    np.testing.assert_allclose(quartiles, want.residual_quartiles, rtol=1e-9)
    for name in ("residual_se", "r_squared", "adj_r_squared", "f_statistic"):
        assert getattr(fit, name) == pytest.approx(getattr(want, name), rel=1e-7)
    terms, others = _terms(fit, spark), _terms(want, spark)
    for name in others:
        assert tuple(terms[name])[1:] == pytest.approx(tuple(others[name])[1:], rel=1e-7)


def test_the_three_jobs_share_one_fit(spark, tables_dir, monkeypatch):
    terms = jobs.ols_fit(spark, tables_dir).collect()
    monkeypatch.setattr(regression, "fit", None)        # from here on nothing may be fitted
    assert jobs.ols_importance(spark, tables_dir).count() == len(terms) - 1
    assert jobs.ols_summary(spark, tables_dir).first()["k"] == len([t for t in terms if t.estimate is not None]) - 1


def _made_up_frame(spark, **more):
    """Random rows ``x, z, y, g`` with further numeric columns computed from ``x`` and noise."""
    rng = np.random.default_rng(7)
    x, z, noise = rng.normal(size=(3, 200))
    y = 3 + 2 * x - z + rng.normal(scale=0.1, size=200)
    frame = pd.DataFrame({"x": x, "z": z, "y": y, "g": ["A" if i % 3 else "B" for i in range(200)]})
    return frame.assign(**{name: of(x, noise) for name, of in more.items()})


@pytest.mark.parametrize("dependent", [lambda x, e: 2 * x, lambda x, e: 0 * x + 6.1, lambda x, e: x / 3 + 1e3])
def test_dependent_term_is_left_out(spark, dependent):
    df = spark.createDataFrame(_made_up_frame(spark, x2=dependent))
    fit = regression.fit(df, response="y", factor="g", numeric=["x", "x2", "z"])
    alone = regression.fit(df, response="y", factor="g", numeric=["x", "z"])
    terms, others = _terms(fit, spark), _terms(alone, spark)
    assert set(terms) == {"(Intercept)", "gB", "x", "x2", "z"}
    assert tuple(terms.pop("x2")) == ("x2", None, None, None, None)
    for name in others:
        assert tuple(terms[name])[1:] == pytest.approx(tuple(others[name])[1:], rel=1e-9)
    assert fit.df == alone.df and fit.k == alone.k == 3


@pytest.mark.parametrize("apart", [1e-4, 1e-6])
def test_nearly_dependent_term_is_kept(spark, apart):
    pdf = _made_up_frame(spark, x2=lambda x, e: x + apart * e)
    terms = _terms(regression.fit(spark.createDataFrame(pdf), response="y", factor="g",
                                  numeric=["x", "x2", "z"]), spark)
    # The same model on the difference itself, which is well conditioned.
    design = np.column_stack([np.ones(200), pdf.g == "B", pdf.x, (pdf.x2 - pdf.x) / apart, pdf.z])
    b = np.linalg.lstsq(design, pdf.y.values, rcond=None)[0]
    assert terms["x2"].estimate == pytest.approx(b[3] / apart, rel=1e-6)
    assert terms["x"].estimate == pytest.approx(b[2] - b[3] / apart, rel=1e-6)
    assert terms["z"].estimate == pytest.approx(b[4], rel=1e-8)


def test_factor_may_have_many_levels(spark):
    rows = spark.range(4004).selectExpr("concat('L', id % 1001) AS g", "sin(id) AS x", "id % 1001 + 2 * sin(id) AS y")
    terms = _terms(regression.fit(rows, response="y", factor="g", numeric=["x"]), spark)
    assert len(terms) == 1002
    assert terms["gL1000"].estimate == pytest.approx(1000) and terms["x"].estimate == pytest.approx(2)


def test_exact_quantiles_with_ties_and_small_buckets(spark):
    vals = [5.0] * 500 + [float(i) for i in range(1000)] + [-3.0, 1e9]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    ordered = sorted(vals)
    ranks = [0, 1, 250, 700, 1001, len(vals) - 1]
    got = order_statistics(df, "v", ranks, bins=4)
    assert got == {r: ordered[r] for r in ranks}
    assert order_statistics(df, "v", ranks) == {r: ordered[r] for r in ranks}
    assert order_statistics(df, "v", ranks, bins=4, fetched=10) == got
    twice = df.groupBy("v").count()
    assert order_statistics(twice, "v", ranks, weight="count", fetched=3) == got
    assert quantiles(df, "v", [0.5, 0.25], bins=8) == pytest.approx(
        list(np.quantile(ordered, [0.5, 0.25])))
