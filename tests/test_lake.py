"""Landing, newest-snapshot selection, star storage and gold partitions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelake.operators import conform, star
from pricelake.plans import lake_jobs
from pricelake.sources import lake, silver
from tests.landing import write_file, write_text
from tests.survey_rows import MINI, complete


def _area(root: str) -> str:
    """Delivery area: two dated folders with data, a dated folder holding only
    a README, and an undated folder with data (made up for the test)."""
    jan = complete(MINI[:4], delivery_id=1, landed=dt.datetime(2024, 1, 1))
    feb = complete(MINI[4:9], delivery_id=2, landed=dt.datetime(2024, 2, 1))
    tmp = complete(MINI[9:], delivery_id=3, landed=dt.datetime(2024, 3, 5))
    write_file(f"{root}/20240101/2004-2024.tsv", jan)
    write_file(f"{root}/20240201/part-00000-abc.csv", feb)
    write_file(f"{root}/20240201/part-00001-abc.csv", feb[:1])
    write_text(f"{root}/20240201/README.txt", "notes\n")
    write_text(f"{root}/20240301/README.txt", "notes\n")
    write_file(f"{root}/tmp/2004-2024.tsv", tmp)
    return root


@pytest.fixture()
def area():
    return _area(tempfile.mkdtemp(prefix="area-"))


def test_newest_valid_snapshot_skips_undated_and_empty_folders(spark, area):
    lines = lake.latest_snapshot_scan(spark, area)
    assert {r.snapshot for r in lines.collect()} == {"20240201"}
    assert lines.count() == 6  # both data files, the repeated line kept


def test_no_valid_snapshot_fails(spark):
    root = tempfile.mkdtemp(prefix="area-")
    write_text(f"{root}/20240101/README.txt", "notes\n")
    with pytest.raises(FileNotFoundError):
        lake.latest_snapshot(spark, root)


def test_land_skips_a_landed_date_unless_forced(spark, area):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    first = lake.land_snapshot(spark, area, lake_root, "open_portal", "weekly-fuel-survey", "20240101")
    assert first.count() == 4
    target = lake.bronze_path(lake_root, "open_portal", "weekly-fuel-survey", "20240101")
    assert target.endswith("bronze/open_portal/weekly_fuel_survey/20240101")
    # A second delivery into the same date is ignored until forced.
    write_file(f"{area}/20240101/extra.tsv", complete(MINI[4:5], delivery_id=9))
    assert lake.land_snapshot(spark, area, lake_root, "open_portal", "weekly-fuel-survey", "20240101").count() == 4
    forced = lake.land_snapshot(spark, area, lake_root, "open_portal", "weekly-fuel-survey", "20240101", force=True)
    assert forced.count() == 5


def test_land_fails_without_a_data_file(spark, area):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    with pytest.raises(FileNotFoundError):
        lake.land_snapshot(spark, area, lake_root, "open_portal", "weekly-fuel-survey", "20240301")
    assert not lake.path_exists(spark, lake.bronze_path(lake_root, "open_portal", "weekly-fuel-survey", "20240301"))


def test_landed_text_round_trips_unchanged(spark):
    root = tempfile.mkdtemp(prefix="area-")
    rows = complete([("2004-5-9", " 2004-05-15", "SUL ", " SÃO PAULO", "GNV", "R$/m³", "12.7", "4,015",
                      None, "-", "-1.005", "x", "")], delivery_id=5)
    write_file(f"{root}/20240101/a.tsv", rows)
    lake_root = tempfile.mkdtemp(prefix="lake-")
    got = lake.land_snapshot(spark, root, lake_root, "s", "d", "20240101").collect()[0]
    assert (got.week_start, got.week_end, got.region, got.state, got.unit) == (
        "2004-5-9", " 2004-05-15", "SUL ", " SÃO PAULO", "R$/m³")
    assert (got.stations, got.price_avg, got.price_stddev, got.price_min) == ("12.7", "4,015", None, "-")


def test_star_build_writes_committed_tables_and_balances(spark, area):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    files = lake.all_snapshot_files(spark, area)
    report = {r.table_name: r.records for r in
              lake_jobs.star_build(spark, lake_root, inputs=files).collect()}
    assert report["input"] == report["fact_prices"] + report["dropped"] == 10
    silver_dir = lake.silver_path(lake_root, lake_jobs.SOURCE, lake_jobs.DATASET)
    audit = {r.table_name: r for r in silver.table_audit(spark, silver_dir).collect()}
    assert all(a.passed and a.committed and a.files > 0 for a in audit.values())
    assert audit["fact_prices"].records == report["fact_prices"]
    missing = silver.table_audit(spark, silver_dir, ["dim_region", "nothing_here"]).collect()
    assert (missing[1].committed, missing[1].files, missing[1].records, missing[1].passed) == (False, 0, 0, False)


def test_star_read_registers_views(spark, area):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    lake_jobs.star_build(spark, lake_root, inputs=lake.all_snapshot_files(spark, area))
    silver_dir = lake.silver_path(lake_root, lake_jobs.SOURCE, lake_jobs.DATASET)
    report = silver.star_read(spark, silver_dir, ["fact_prices"], register=True).collect()
    assert report[0].columns.split(",")[:4] == ["fact_id", "period_id", "state_id", "product_id"]
    assert spark.sql("SELECT count(*) AS n FROM fact_prices").first().n == report[0].records
    with pytest.raises(ValueError):
        silver.star_read(spark, silver_dir, ["dim_nothing"])


def test_gold_write_replaces_only_written_years(spark):
    rows = [("A", 2018, 1), ("A", 2019, 2), ("B", 2019, 3), ("A", 2020, 4), ("C", None, 5)]
    mart = spark.createDataFrame(rows, "product string, year int, records bigint")
    path = os.path.join(tempfile.mkdtemp(prefix="gold-"), "mart")
    lake.gold_write(mart, path)
    lake.gold_write(mart.where(F.col("year") == 2019).withColumn("records", F.lit(0).cast("bigint")), path)
    got = sorted((r.product, r.year, r.records) for r in spark.read.parquet(path).collect())
    assert got == sorted([("A", 2018, 1), ("A", 2019, 0), ("B", 2019, 0), ("A", 2020, 4), ("C", None, 5)],
                         key=lambda t: (t[0], t[1] or 0))


def test_layer_snapshot_replaces_only_its_date(spark):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    a = spark.createDataFrame([(1,), (2,)], "x int")
    lake.layer_snapshot_write(a, lake_root, "silver", "survey", "20240101")
    lake.layer_snapshot_write(a.limit(1), lake_root, "silver", "survey", "20240201")
    again = lake.layer_snapshot_write(a.where("x = 2"), lake_root, "silver", "survey", "20240201")
    assert [r.x for r in again.collect()] == [2]
    assert spark.read.parquet(lake.layer_path(lake_root, "silver", "survey", "20240101")).count() == 2
    with pytest.raises(ValueError):
        lake.layer_path(lake_root, "platinum", "survey", "20240101")


def test_etl_run_stops_at_the_first_failure(spark, area):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    ok = {r.stage: (r.status, r.records) for r in lake_jobs.etl_run(spark, area, lake_root).collect()}
    assert ok["extract"] == ("ok", 6) and ok["transform"][0] == "ok" and ok["load"][0] == "ok"
    failed = lake_jobs.etl_run(spark, area, tempfile.mkdtemp(prefix="lake-"), date="20240301").collect()
    assert [(r.stage, r.status, r.records) for r in failed] == [
        ("extract", "failed", None), ("transform", "skipped", None), ("load", "skipped", None)]
    with pytest.raises(ValueError):
        lake_jobs.etl_run(spark, area, lake_root, stage="publish")


def test_conform_columns_binds_by_header(spark):
    raw = spark.createDataFrame([("x", "1")], "`PREÇO MÉDIO REVENDA` string, other string")
    with pytest.raises(ValueError):
        conform.conform_columns(raw)
    mapping = {"PREÇO MÉDIO REVENDA": "price_avg"}
    assert conform.conform_columns(raw, mapping).columns == ["price_avg"]


def test_price_view_from_stored_star_equals_direct_rows(spark, area):
    lake_root = tempfile.mkdtemp(prefix="lake-")
    files = lake.all_snapshot_files(spark, area)
    lake_jobs.star_build(spark, lake_root, inputs=files)
    stored = silver.star_load(spark, lake.silver_path(lake_root, lake_jobs.SOURCE, lake_jobs.DATASET))
    direct = star.analysis_rows(conform.survey_conform(lake.read_landed(spark, files)))
    assert sorted(map(tuple, star.price_view(stored).collect())) == sorted(map(tuple, direct.collect()))


def test_star_build_reads_files_with_raw_headers(spark):
    """A delivered file with the raw Portuguese headers and no id columns."""
    root = tempfile.mkdtemp(prefix="area-")
    from pricelake.operators.conform import RAW_HEADERS
    os.makedirs(f"{root}/20240101")
    with open(f"{root}/20240101/2004-2021.tsv", "w", encoding="utf-8") as out:
        out.write("\t".join(RAW_HEADERS) + "\tEXTRA\n")
        for r in MINI:
            out.write("\t".join(r) + "\tx\n")
    lake_root = tempfile.mkdtemp(prefix="lake-")
    report = {r.table_name: r.records for r in lake_jobs.star_build(spark, lake_root, bronze_root=root).collect()}
    assert report == {"input": 11, "dim_region": 5, "dim_state": 6, "dim_product": 3,
                      "dim_period": 2, "fact_prices": 11, "dropped": 0}


def test_star_rebuild_gives_the_same_tables(spark, area):
    files = lake.all_snapshot_files(spark, area)
    tables = []
    for _ in range(2):
        lake_root = tempfile.mkdtemp(prefix="lake-")
        lake_jobs.star_build(spark, lake_root, inputs=files)
        stored = silver.star_tables(spark, lake.silver_path(lake_root, lake_jobs.SOURCE, lake_jobs.DATASET))
        tables.append({n: sorted(map(tuple, (df.drop("fact_id") if n == "fact_prices" else df).collect()))
                       for n, df in stored.items()})
    assert tables[0] == tables[1]
