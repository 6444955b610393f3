"""Queries without an SQL statement, checked against plain Python."""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq

from pricelake.plans import table_jobs as jobs


def fold(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).strip().upper()


def test_name_variants_match_a_python_fold(spark, odd_tables):
    table = pq.read_table(os.path.join(odd_tables, "fuel_survey.parquet"),
                          columns=["region", "state", "product", "unit"]).to_pydict()
    spellings = defaultdict(lambda: defaultdict(int))
    for col, values in table.items():
        for v in values:
            if v is not None:
                spellings[(col, fold(v))][v] += 1
    expected = {(c, f): (len(s), sum(s.values())) for (c, f), s in spellings.items() if len(s) > 1}
    got = {(r.column_name, r.folded): (r.variants, r.lines) for r in jobs.name_variant_report(spark, odd_tables).collect()}
    assert got == expected and len(got) > 0


def test_fact_ids_are_unique_and_rows_round_trip(spark, odd_tables):
    fact = jobs.fact_prices(spark, odd_tables)
    assert fact.select("fact_id").distinct().count() == fact.count()
    view = jobs.price_view(spark, odd_tables)
    direct = jobs.analysis_view(spark, odd_tables)
    assert view.count() == fact.count() == direct.count()
    assert view.exceptAll(direct).count() == 0 and direct.exceptAll(view).count() == 0
