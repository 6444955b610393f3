"""Golden results on the invented ``mini`` survey and its dirty variants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelake.operators import analytics, conform, reports, star
from tests.survey_rows import complete, mini, raw_frame, with_change


@pytest.fixture(scope="module")
def view(spark):
    return star.analysis_rows(conform.survey_conform(mini(spark)))


def test_star_counts(spark):
    built, members = star.build_star(conform.survey_conform(mini(spark)))
    report = {r.table_name: r.records for r in star.run_report_from_members(members).collect()}
    assert report == {"input": 11, "dim_region": 5, "dim_state": 6, "dim_product": 3,
                      "dim_period": 2, "fact_prices": 11, "dropped": 0}
    assert built.fact_prices.count() == 11


def test_top_states_breaks_the_tie_by_name(view):
    rows = [(r.rank, r.state, round(r.mean_price, 6)) for r in reports.top_states(view).collect()]
    assert rows == [(1, "ACRE", 5.0), (2, "RIO DE JANEIRO", 4.8), (3, "BAHIA", 4.5),
                    (4, "PARANA", 4.2), (5, "GOIAS", 4.06)]


def test_price_summary(view):
    got = {r.statistic: r for r in reports.price_summary(view).collect()}
    assert got["count"].price_avg == 7
    assert got["mean"].price_avg == pytest.approx(4.382857, abs=1e-6)
    assert got["min"].price_avg == pytest.approx(4.02)
    assert got["max"].price_avg == pytest.approx(5.00)
    assert got["mean"].price_min == pytest.approx(4.04, abs=1e-6)
    assert got["mean"].price_max == pytest.approx(4.975714, abs=1e-6)
    assert (got["min"].price_max, got["max"].price_max) == (pytest.approx(4.39), pytest.approx(5.40))


def test_product_reports(view):
    dist = [(r.product, r.records) for r in reports.product_distribution(view).collect()]
    assert dist == [("GASOLINA COMUM", 7), ("ETANOL HIDRATADO", 3), ("GNV", 1)]
    avg = [(r.product, round(r.mean_price, 6), r.records) for r in reports.product_avg_price(view).collect()]
    assert avg == [("GASOLINA COMUM", 4.382857, 7), ("ETANOL HIDRATADO", 3.196667, 3), ("GNV", 3.1, 1)]


def test_parity_threshold_is_inclusive(view):
    got = {r.state: (round(r.ratio, 6), r.competitive) for r in analytics.price_parity(view).collect()}
    assert got == {"SAO PAULO": (0.659204, True), "PARANA": (0.7, True), "ACRE": (0.8, False)}


def test_rounding_half_away_from_zero(spark):
    rows = complete(with_change(price_avg="-1.005"))
    typed = conform.survey_conform(raw_frame(spark, rows))
    values = sorted(float(r.price_avg) for r in typed.select("price_avg").collect())
    assert values[0] == -1.01 and 4.02 in values


# Dirty variants: mini plus one changed copy of row 1.
# (change, regions, states, products, periods, facts with full keys, facts with narrow keys)
VARIANTS = [
    ({}, 5, 6, 3, 2, 12, 12),
    ({"region": None}, 6, 6, 3, 2, 11, 11),
    ({"product": None}, 5, 6, 4, 2, 11, 11),
    ({"week_start": "30/12/2018"}, 5, 6, 3, 3, 11, 11),
    ({"week_end": "2019-01-04"}, 5, 6, 3, 3, 12, 23),
    ({"week_end": None}, 5, 6, 3, 3, 12, 23),
    ({"region": "SUL"}, 5, 7, 3, 2, 12, 16),
    ({"unit": "R$/m3"}, 5, 6, 4, 2, 12, 12),
    ({"price_avg": "-1.005"}, 5, 6, 3, 2, 12, 12),
    ({"price_avg": "4,015"}, 5, 6, 3, 2, 12, 12),
]


@pytest.mark.parametrize("change,regions,states,products,periods,facts,narrow", VARIANTS)
def test_dirty_variants(spark, change, regions, states, products, periods, facts, narrow):
    survey = conform.survey_conform(raw_frame(spark, complete(with_change(**change))))
    built, _ = star.build_star(survey)
    counts = (built.dim_region.count(), built.dim_state.count(), built.dim_product.count(),
              built.dim_period.count(), built.fact_prices.count())
    assert counts == (regions, states, products, periods, facts)
    assert star.fact_prices_narrow_keys(survey, built).count() == narrow
    # Joining back to the dimensions reproduces the usable rows exactly.
    assert star.price_view(built).count() == facts


def test_fact_drop_reasons_add_up(spark):
    rows = complete(with_change(region=None) + [with_change(week_start="x")[-1]])
    survey = conform.survey_conform(raw_frame(spark, rows))
    reasons = {r.reason: r.lines for r in star.fact_drop_report(survey).collect()}
    report = {r.table_name: r.records for r in star.star_run_report(survey).collect()}
    assert reasons == {"region": 1, "week_start": 1}
    assert report["input"] == report["fact_prices"] + report["dropped"] == 13


def test_quarantine_split_writes_both_tables(spark, tmp_path):
    from pricelake.plans import lake_jobs
    rows = complete(with_change(region=None) + [with_change(price_avg="-")[-1], with_change(week_start="x")[-1]])
    counts = lake_jobs.quarantine_split(raw_frame(spark, rows), str(tmp_path / "ok"), str(tmp_path / "bad"))
    assert counts == {"input": 14, "accepted": 11, "quarantined": 3}
    bad = {r.reasons for r in spark.read.parquet(str(tmp_path / "bad")).collect()}
    assert bad == {"null_region", "null_price", "bad_week_start"}
    assert spark.read.parquet(str(tmp_path / "ok")).count() == 11
