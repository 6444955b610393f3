"""Incremental merge, resumable backfill and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pricelake.operators import conform, star
from pricelake.plans import lake_jobs, merge
from pricelake.sources import lake, silver
from pricelake.sources.tables import read_deliveries, read_survey
from pricelake.streaming import survey_stream as streams
from tests.landing import write_file
from tests.survey_rows import MINI, complete, raw_frame

SCHEMA_D = "delivery_id bigint, source string, dataset string, snapshot string, file_name string, " \
           "delivered_at timestamp, size_bytes bigint"


def _rows(spark, rows):
    return {tuple(r) for r in rows.collect()}


def _files(table):
    return {os.path.join(folder, f) for folder, _, files in os.walk(table) for f in files if f.endswith(".parquet")}


def test_merged_star_reads_like_any_other_and_is_never_replaced(spark):
    # Made-up prices: delivery 2 adds a week of another month.
    first = complete(MINI[:2], delivery_id=1)
    second = complete([("2020-06-07", "2020-06-13", *MINI[0][2:])], delivery_id=2)
    times = [(i, "s", "d", f"2020070{i}", "x.tsv", dt.datetime(2020, 7, i), 1) for i in (1, 2)]
    deliveries = spark.createDataFrame(times, SCHEMA_D)
    lake_root = tempfile.mkdtemp(prefix="lake-")
    folder = lake.silver_path(lake_root, "s", "d")
    merge.incremental_star_merge(spark, raw_frame(spark, first), deliveries, folder)
    before = _files(f"{folder}/fact_prices")
    merge.incremental_star_merge(spark, raw_frame(spark, second), deliveries, folder)
    assert before < _files(f"{folder}/fact_prices")

    lines = conform.survey_conform(raw_frame(spark, first + second))
    stored = silver.star_load(spark, folder)
    assert sorted(map(str, star.price_view(stored).collect())) == sorted(map(str, star.analysis_rows(lines).collect()))
    assert all(r.passed for r in silver.table_audit(spark, folder).collect())
    with pytest.raises(ValueError, match="merges"):
        lake_jobs.star_build(spark, lake_root, "s", "d", inputs=["unread"])
    built = tempfile.mkdtemp(prefix="silver-")
    silver.star_write(star.build_star(lines)[0], built)
    with pytest.raises(ValueError, match="as a whole"):
        merge.incremental_star_merge(spark, raw_frame(spark, second), deliveries, built)


def test_rerunning_a_merged_delivery_changes_nothing(spark, tables):
    survey = read_survey(spark, tables)
    deliveries = read_deliveries(spark, tables)
    silver_dir = tempfile.mkdtemp(prefix="silver-")
    first = _rows(spark, merge.incremental_star_merge(spark, survey, deliveries, silver_dir))
    dims = {n: spark.read.parquet(f"{silver_dir}/{n}").count() for n in star.DIMENSIONS}
    again = _rows(spark, merge.incremental_star_merge(spark, survey, deliveries, silver_dir))
    assert first == again
    assert dims == {n: spark.read.parquet(f"{silver_dir}/{n}").count() for n in star.DIMENSIONS}


def test_newest_delivery_wins_whatever_the_order(spark):
    # Made-up restatement: delivery 2 (later) corrects the price of delivery 1.
    old = complete(MINI[:2], delivery_id=1)
    new = [tuple(list(r[:7]) + ["9.999"] + list(r[8:13]) + list(r[13:15]) + [2, r[16]]) for r in old[:1]]
    deliveries = spark.createDataFrame([
        (1, "s", "d", "20190201", "a.tsv", dt.datetime(2019, 2, 1), None),
        (2, "s", "d", "20190301", "a.tsv", dt.datetime(2019, 3, 1), None),
    ], SCHEMA_D)
    silver_dir = tempfile.mkdtemp(prefix="silver-")
    merge.incremental_star_merge(spark, raw_frame(spark, new), deliveries, silver_dir)
    got = merge.incremental_star_merge(spark, raw_frame(spark, old), deliveries, silver_dir)
    prices = sorted(float(r.price_avg) for r in got.collect())
    assert prices == [4.10, 10.00]


def _landing(root: str, dates: list[int]) -> None:
    """Monthly delivered files, one delivery each (made up for the test)."""
    for i in dates:
        rows = complete(MINI[i:i + 3], delivery_id=100 + i, landed=dt.datetime(2019, 1 + i, 1))
        write_file(f"{root}/2019{1 + i:02d}01/part-00000-x.csv", rows, mtime=dt.datetime(2019, 1 + i, 1))


def _deliveries(spark):
    rows = [(100 + i, "s", "weekly-fuel-survey", f"2019{1 + i:02d}01", "part-00000-x.csv",
             dt.datetime(2019, 1 + i, 1), None) for i in range(5)]
    rows.append((99, "s", "weekly-fuel-survey", "tmp", "2004-2021.tsv", dt.datetime(2019, 12, 1), None))
    return spark.createDataFrame(rows, SCHEMA_D)


def test_backfill_resumes_without_repeating_work(spark):
    deliveries = _deliveries(spark)
    whole = tempfile.mkdtemp(prefix="landing-")
    _landing(whole, range(5))
    lake_a = tempfile.mkdtemp(prefix="lake-")
    straight = merge.snapshot_backfill(spark, whole, lake_a, deliveries, "s", "weekly-fuel-survey")

    partial = tempfile.mkdtemp(prefix="landing-")
    _landing(partial, range(2))
    lake_b = tempfile.mkdtemp(prefix="lake-")
    with pytest.raises(FileNotFoundError):
        # Stops at the third delivery, whose file has not arrived yet.
        merge.snapshot_backfill(spark, partial, lake_b, deliveries, "s", "weekly-fuel-survey")
    _landing(partial, range(2, 5))
    resumed = merge.snapshot_backfill(spark, partial, lake_b, deliveries, "s", "weekly-fuel-survey")

    assert _rows(spark, straight) == _rows(spark, resumed)
    status = {r.delivery_id: (r.status, r.lines) for r in resumed.collect()}
    assert status[99] == ("ignored", 0) and status[100] == ("merged", 3)
    silver_a = f"{lake_a}/silver/s/weekly_fuel_survey"
    silver_b = f"{lake_b}/silver/s/weekly_fuel_survey"
    assert _rows(spark, merge.current_state(spark, silver_a)) == _rows(spark, merge.current_state(spark, silver_b))
    merged_log = spark.read.parquet(f"{silver_b}/{merge.MERGE_LOG}")
    assert merged_log.count() == merged_log.distinct().count() == 5


def test_stream_ingest_is_exactly_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-area-")
    work = tempfile.mkdtemp(prefix="stream-")
    _landing(root, range(2))
    first = streams.stream_survey_ingest(spark, root, f"{work}/silver", f"{work}/ck", files_per_trigger=1)
    assert first.count() == 6
    _landing(root, range(2, 5))
    again = streams.stream_survey_ingest(spark, root, f"{work}/silver", f"{work}/ck", files_per_trigger=1)
    assert again.count() == 15
    once = streams.stream_survey_ingest(spark, root, f"{work}/silver", f"{work}/ck")
    assert once.count() == 15
    assert spark.read.parquet(f"{work}/silver/quarantine").count() == 0


def test_cutoff_stream_drops_lines_arriving_after_the_cutoff(spark):
    """Invented deliveries: a January week, two March deliveries that close it,
    then a late January line, which is dropped."""
    root = tempfile.mkdtemp(prefix="stream-area-")
    work = tempfile.mkdtemp(prefix="stream-")
    jan = ("2019-01-06", "2019-01-12") + MINI[0][2:]
    mar = ("2019-03-03", "2019-03-09") + MINI[0][2:]
    write_file(f"{root}/20190201/a.tsv", complete([jan, jan], delivery_id=1), mtime=dt.datetime(2019, 2, 1))
    write_file(f"{root}/20190401/a.tsv", complete([mar], delivery_id=2), mtime=dt.datetime(2019, 4, 1))
    write_file(f"{root}/20190415/a.tsv", complete([mar], delivery_id=3), mtime=dt.datetime(2019, 4, 15))
    write_file(f"{root}/20190501/a.tsv", complete([jan], delivery_id=4), mtime=dt.datetime(2019, 5, 1))
    got = streams.stream_weekly_with_cutoff(spark, root, f"{work}/out", f"{work}/ck",
                                            cutoff_days=28, files_per_trigger=1)
    # January is written with its two timely lines; March is still open.
    assert {(r.week_start, r.records) for r in got.collect()} == {(dt.date(2019, 1, 6), 2)}


def test_streams_read_files_that_arrive_late(spark):
    """A file last changed weeks before the newest one read so far still counts."""
    root, work = tempfile.mkdtemp(prefix="stream-area-"), tempfile.mkdtemp(prefix="stream-")
    _landing(root, [3])
    streams.stream_survey_ingest(spark, root, f"{work}/silver", f"{work}/ck")
    _landing(root, [0])
    survey = streams.stream_survey_ingest(spark, root, f"{work}/silver", f"{work}/ck")
    assert {(r.delivery_id, r["count"]) for r in survey.groupBy("delivery_id").count().collect()} == {(100, 3), (103, 3)}


def test_backfill_merges_a_second_file_for_a_landed_date(spark):
    landing, lake_root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="lake-")
    _landing(landing, range(1))
    first = _deliveries(spark).where("delivery_id = 100")
    merge.snapshot_backfill(spark, landing, lake_root, first, "s", "weekly-fuel-survey")
    rows = complete(MINI[5:7], delivery_id=200, landed=dt.datetime(2019, 1, 1))
    write_file(f"{landing}/20190101/part-00001-y.csv", rows)
    second = spark.createDataFrame(
        [(200, "s", "weekly-fuel-survey", "20190101", "part-00001-y.csv", dt.datetime(2019, 1, 1, 5), None)], SCHEMA_D)
    for _ in range(2):
        done = merge.snapshot_backfill(spark, landing, lake_root, first.union(second), "s", "weekly-fuel-survey")
        assert {tuple(r) for r in done.collect()} == {(100, "20190101", "merged", 3), (200, "20190101", "merged", 2)}


def test_backfill_merges_a_file_that_arrives_after_its_date(spark):
    landing, lake_root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="lake-")
    _landing(landing, range(1))
    late = spark.createDataFrame(
        [(200, "s", "weekly-fuel-survey", "20190101", "part-00001-y.csv", dt.datetime(2019, 1, 1, 5), None)], SCHEMA_D)
    both = _deliveries(spark).where("delivery_id = 100").union(late)
    waiting = merge.snapshot_backfill(spark, landing, lake_root, both, "s", "weekly-fuel-survey")
    assert {(r.delivery_id, r.status) for r in waiting.collect()} == {(100, "merged"), (200, "ignored")}
    write_file(f"{landing}/20190101/part-00001-y.csv", complete(MINI[5:7], delivery_id=200, landed=dt.datetime(2019, 1, 1)))
    done = merge.snapshot_backfill(spark, landing, lake_root, both, "s", "weekly-fuel-survey")
    assert {(r.delivery_id, r.status, r.lines) for r in done.collect()} == {(100, "merged", 3), (200, "merged", 2)}


def test_a_swap_that_fails_halfway_is_finished_by_the_next_call(spark, monkeypatch):
    table = f"{tempfile.mkdtemp(prefix='swap-')}/t"

    def rewrite(*rows):
        merge.rewrite_partitions(table, spark.createDataFrame(rows, "k int, year int"), lambda old, new: old.union(new))

    rewrite((1, 2019), (2, 2020))
    swap = merge._swap

    def broken(spark, table, *rest):
        # Leaves the partition emptied, as a stopped overwrite can.
        spark.createDataFrame([], "k int, year int").write.mode("overwrite").partitionBy("year").parquet(table)
        raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "_swap", broken)
    with pytest.raises(RuntimeError):
        rewrite((3, 2019), (4, 2020))
    monkeypatch.setattr(merge, "_swap", swap)
    rewrite((5, 2021))
    rewrite((6, 2019))
    assert {tuple(r) for r in spark.read.parquet(table).select("k", "year").collect()} == {
        (1, 2019), (2, 2020), (3, 2019), (4, 2020), (5, 2021), (6, 2019)}


def test_new_partitions_are_combined_too(spark):
    table = f"{tempfile.mkdtemp(prefix='new-')}/t"
    for rows in ([(1, 2019), (1, 2019)], [(1, 2019), (2, 2019), (3, 2020), (3, 2020)]):
        merge.rewrite_partitions(table, spark.createDataFrame(rows, "k int, year int"), lambda old, new: old.union(new).distinct())
    assert sorted(map(tuple, spark.read.parquet(table).select("k", "year").collect())) == [(1, 2019), (2, 2019), (3, 2020)]
