"""Small invented survey lines for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.tables import SURVEY_COLUMNS

RAW_SCHEMA = ", ".join(
    f"{c} {'bigint' if c in ('municipality_id', 'delivery_id') else 'timestamp' if c == 'landed_at' else 'string'}"
    for c in SURVEY_COLUMNS
)

# Invented golden rows: half-up rounding (row 1), a non-numeric margin (2),
# a week spanning two years, a tie for fifth place (GOIAS and SAO PAULO), a
# parity of exactly 0.70 (rows 5 and 9) and a second unit (11).
MINI = [
    ("2018-12-30", "2019-01-05", "SUDESTE", "SAO PAULO", "GASOLINA COMUM", "R$/l", "100", "4.015", "0.200", "3.599", "4.999", "0.050", "0.455"),
    ("2019-01-06", "2019-01-12", "SUDESTE", "SAO PAULO", "GASOLINA COMUM", "R$/l", "300", "4.104", "0.210", "3.699", "5.099", "0.051", "-"),
    ("2018-12-30", "2019-01-05", "SUDESTE", "RIO DE JANEIRO", "GASOLINA COMUM", "R$/l", "80", "4.800", "0.190", "4.399", "5.299", "0.040", "0.520"),
    ("2018-12-30", "2019-01-05", "NORTE", "ACRE", "GASOLINA COMUM", "R$/l", "20", "5.000", "0.150", "4.750", "5.400", "0.030", "0.610"),
    ("2018-12-30", "2019-01-05", "SUL", "PARANA", "GASOLINA COMUM", "R$/l", "60", "4.200", "0.170", "3.890", "4.690", "0.040", "0.400"),
    ("2018-12-30", "2019-01-05", "NORDESTE", "BAHIA", "GASOLINA COMUM", "R$/l", "70", "4.500", "0.220", "4.090", "4.950", "0.049", "0.480"),
    ("2018-12-30", "2019-01-05", "CENTRO OESTE", "GOIAS", "GASOLINA COMUM", "R$/l", "40", "4.060", "0.120", "3.850", "4.390", "0.030", "0.390"),
    ("2018-12-30", "2019-01-05", "SUDESTE", "SAO PAULO", "ETANOL HIDRATADO", "R$/l", "95", "2.650", "0.160", "2.299", "3.299", "0.060", "0.350"),
    ("2018-12-30", "2019-01-05", "SUL", "PARANA", "ETANOL HIDRATADO", "R$/l", "55", "2.940", "0.140", "2.690", "3.390", "0.048", "0.330"),
    ("2018-12-30", "2019-01-05", "NORTE", "ACRE", "ETANOL HIDRATADO", "R$/l", "10", "4.000", "0.016", "3.980", "4.030", "0.004", "0.500"),
    ("2018-12-30", "2019-01-05", "SUDESTE", "RIO DE JANEIRO", "GNV", "R$/m3", "30", "3.100", "0.110", "2.899", "3.399", "0.035", "0.800"),
]

LANDED = dt.datetime(2019, 2, 1, 3, 0, 0)


def complete(rows: list[tuple], delivery_id: int = 1, landed: dt.datetime = LANDED) -> list[tuple]:
    """Add municipality, ids and landing time to 13-column survey lines."""
    return [
        (*r, f"TOWN {i}", 1000 + i, delivery_id, landed) for i, r in enumerate(rows)
    ]


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def mini(spark: SparkSession) -> DataFrame:
    return raw_frame(spark, complete(MINI))


def with_change(**changes) -> list[tuple]:
    """MINI plus one copy of its first row with some fields changed."""
    names = SURVEY_COLUMNS[:13]
    row = list(MINI[0])
    for k, v in changes.items():
        row[names.index(k)] = v
    return MINI + [tuple(row)]
