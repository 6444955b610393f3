"""Refreshing a lake in parts, stopping and resuming, and reading past prices."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelake.operators import repair
from pricelake.plans import refresh, run_log
from pricelake.sources.tables import SURVEY_COLUMNS
from tests.landing import write_file
from tests.survey_rows import MINI, complete, raw_frame

DELIVERIES = "delivery_id bigint, snapshot string, file_name string, delivered_at timestamp"
CODES = [("SAO PAULO", "SUDESTE"), ("RIO DE JANEIRO", "SUDESTE"), ("ACRE", "NORTE"), ("PARANA", "SUL"), ("BAHIA", "NORDESTE"),
         ("GOIAS", "CENTRO OESTE")]


def restated(rows, price):
    """The same made-up lines with another price."""
    return [(*r[:7], price, *r[8:]) for r in rows]


@pytest.fixture(scope="module")
def area(spark):
    """Three deliveries: lines, corrections of some, and a second file on the first date."""
    root = tempfile.mkdtemp(prefix="area-")
    parts = {1: complete(MINI[:8], 1), 2: complete(restated(MINI[:4], "6.000"), 2),
             3: complete(restated(MINI[:2], "7,5"), 3) + complete([("2019-01-06", *MINI[0][1:3], "NOWHERE", *MINI[0][4:])], 3)}
    listed = [(1, "20190201", "a.tsv"), (2, "20190301", "b.tsv"), (3, "20190201", "c.tsv"), (4, "20190401", "late.tsv")]
    for i, date, name in listed[:3]:
        write_file(f"{root}/{date}/{name}", parts[i])
    times = [dt.datetime(2019, 2, 1), dt.datetime(2019, 3, 1), dt.datetime(2019, 2, 1, 12), dt.datetime(2019, 4, 1)]
    deliveries = spark.createDataFrame([(*x, t) for x, t in zip(listed, times)], DELIVERIES)
    return root, deliveries, spark.createDataFrame(CODES, "state string, region string")


def fresh():
    return refresh.Lake(tempfile.mkdtemp(prefix="lake-"), "portal", "weekly-survey")


def contents(spark, tables):
    history = refresh.survey_history(spark, tables)
    return sorted(map(tuple, refresh.read_monthly(spark, tables).collect())), sorted(map(str, history.collect()))


def test_lake_does_not_depend_on_how_deliveries_are_split(spark, area, monkeypatch):
    root, deliveries, codes = area
    whole = fresh()
    refresh.lake_refresh(spark, whole, root, deliveries, codes)
    want = contents(spark, whole)
    assert sum(r[5] for r in want[0]) == 8

    parts = fresh()
    for some in ("delivery_id = 2", "delivery_id <> 1", "true"):
        refresh.lake_refresh(spark, parts, root, deliveries.where(some), codes)
    assert contents(spark, parts) == want

    # A refresh that stops before its last step is completed by the next one.
    stopped = fresh()
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "monthly_mart", lambda lines: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.lake_refresh(spark, stopped, root, deliveries, codes)
    refresh.lake_refresh(spark, stopped, root, deliveries, codes)
    assert contents(spark, stopped) == want

    # The corrected price was current from its delivery on.
    line = (F.col("municipality_id") == 1000) & (F.col("product") == "GASOLINA COMUM")
    versions = refresh.survey_history(spark, whole).where(line)
    known = [refresh.prices_as_of(versions, F.lit(t)).collect() for t in (
        dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1, 1), dt.datetime(2019, 2, 1, 12), dt.datetime(2020, 1, 1))]
    assert [[str(r.price_avg) for r in rows] for rows in known] == [[], ["4.02"], ["7.50"], ["6.00"]]

    # The missing file is merged once it arrives; other months' files stay.
    december = f"{whole.monthly}/month=2018-12-01"
    before = spark.read.parquet(december).inputFiles()
    write_file(f"{root}/20190401/late.tsv", complete([("2019-01-13", *MINI[0][1:])], 4))
    later = refresh.lake_refresh(spark, whole, root, deliveries, codes)
    assert later.agg(F.sum("records")).first()[0] == 9
    assert before == spark.read.parquet(december).inputFiles()
    assert [r.state for r in spark.read.parquet(whole.quarantine).collect()] == ["NOWHERE"]


def test_names_dates_and_numbers_are_repaired(spark):
    good = list(complete(MINI[:1])[0])
    column = {c: i for i, c in enumerate(SURVEY_COLUMNS)}

    def line(**changes):
        row = good.copy()
        for name, value in changes.items():
            row[column[name]] = value
        return tuple(row)

    lines = [line(), line(state=" São paulo\t", region="SUL"), line(week_start="30/12/2018 x", product="gasolina comum"),
             line(price_avg="4,015", unit="R$/L"), line(product="GNV", unit="R$/m³"), line(price_avg="0"),
             line(unit="R$/m3"), line(price_avg="-1"), line(week_start="2019-02-30"), line(state=None), line(price_avg=None)]
    codes = spark.createDataFrame(CODES, "state string, region string")
    repaired, aside = repair.survey_repair(raw_frame(spark, lines), codes)
    assert {(r.state, r.region, str(r.week_start), str(r.week_end)) for r in repaired.collect()} == {
        ("SAO PAULO", "SUDESTE", "2018-12-30", "2019-01-05")}
    assert sorted(str(r.price_avg) for r in repaired.collect()) == ["0.00"] + ["4.02"] * 5
    assert sorted(map(str, (tuple(r)[:13] for r in aside.collect()))) == sorted(str(x[:13]) for x in lines[6:])


def test_names_are_folded_once_per_line(spark):
    codes = spark.createDataFrame(CODES, "state string, region string")
    marked = repair.with_repairs(raw_frame(spark, complete(MINI)), codes)
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    # State, product and unit; the stored lookup of states comes after the lines.
    assert plan.split("InMemoryRelation")[0].count("translate(") == 3


def test_folding_keeps_plain_names_and_changes_others(spark):
    names = ["SAO PAULO", "São Paulo", " ACRE", "ACRE ", "ACRE\n", "R$/m³", "glp", "", " ", "A\tB", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select(repair.folded(F.col("name"))).collect()
    assert [r[0] for r in rows] == ["SAO PAULO", "SAO PAULO", "ACRE", "ACRE", "ACRE", "R$/M3", "GLP", "", "", "A\tB", None]


def test_failed_builds_are_logged_and_raise(spark, area):
    root, work = area[0], tempfile.mkdtemp(prefix="builds-")
    run_log.logged_star_build(spark, work, f"{work}/log", inputs=[f"{root}/20190301"])
    with pytest.raises(Exception, match="missing-folder"):
        run_log.logged_star_build(spark, work, f"{work}/log", inputs=[f"{work}/missing-folder"])
    first, second = run_log.read_log(spark, f"{work}/log").orderBy("run").collect()
    assert (first.success, first.records_processed, first.fact_records, first.files_created) == (True, 4, 4, 5)
    assert not second.success and "missing-folder" in second.error and second.output_path is None
