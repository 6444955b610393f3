"""Reading delivered text: headers and inferred types (contents made up for the tests)."""

import pytest

from pricelake.operators import analytics
from pricelake.sources.tsv import tsv_scan
from tests.landing import write_text


def test_files_with_reordered_columns_fail_the_read(spark, tmp_path):
    write_text(str(tmp_path / "a.tsv"), "region\tstate\nSUL\tPARANA\n")
    write_text(str(tmp_path / "b.tsv"), "state\tregion\nBAHIA\tNORDESTE\n")
    assert tsv_scan(spark, str(tmp_path / "b.tsv")).first().asDict() == {"state": "BAHIA", "region": "NORDESTE"}
    with pytest.raises(Exception, match="(?i)header"):
        tsv_scan(spark, str(tmp_path / "*.tsv")).collect()


def test_inferred_types_hold_no_date(spark, tmp_path):
    write_text(str(tmp_path / "a.tsv"), "day\tn\tbig\tprice\tname\n2019-01-06\t3\t30000000000\t1.5\tx\n")
    assert [t for _, t in tsv_scan(spark, str(tmp_path / "a.tsv"), infer=True).dtypes] == [
        "timestamp", "int", "bigint", "double", "string"]


def test_spread_names_only_the_five_regions(spark):
    rows = [("G", "l", "2019-01-06", "SUL", "4.00"), ("G", "l", "2019-01-13", "NORTE", "5.00"),
            ("G", "l", "2019-01-13", "Norte ", "9.00"), ("G", "l", "2019-01-06", "SUDESTE", "4.50"),
            ("G", "l", "2019-01-06", "sul", "1.00")]
    view = spark.createDataFrame(rows, "product string, unit string, d string, region string, p string").selectExpr(
        "product", "unit", "cast(d AS date) AS week_start", "region", "cast(p AS decimal(10,2)) AS price_avg")
    found = analytics.regional_spread(view).first()
    assert (found.regions, found.dearest_region, found.cheapest_region) == (3, "NORTE", "SUL")
    assert abs(found.spread - 1.0) < 1e-9
