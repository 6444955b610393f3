"""Repairing raw survey lines into canonical rows.

Names are matched whatever their case, accents, outer spaces or Unicode form;
the state decides the region and the product its unit.  A star built from
repaired rows has exactly the lookup's regions and states.  Lines whose state,
product, unit, week or price cannot be read are set aside unchanged, so that
repaired and quarantined lines together are all lines.

Everything runs in the scan's own stage: the only table joined is the small
lookup of states.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions import parse_date, parse_decimal, parse_integer_part
from pricelake.operators.conform import PRICE_MEASURES
from pricelake.sources.tables import SURVEY_COLUMNS
from pricelake.sources.workspace import new_work_dir, sized_broadcast

# Surveyed products and the unit each is sold in.
PRODUCT_UNITS = {
    "ETANOL HIDRATADO": "R$/l",
    "GASOLINA COMUM": "R$/l",
    "GLP": "R$/13Kg",
    "GNV": "R$/m3",
    "OLEO DIESEL": "R$/l",
    "OLEO DIESEL S10": "R$/l",
}

REPAIRED_COLUMNS = [
    "week_start", "week_end", "region", "state", "product", "unit", "stations", *PRICE_MEASURES,
    "municipality", "municipality_id", "delivery_id", "landed_at",
]


@cache
def _plain_letters() -> tuple[str, str]:
    """Characters that decompose to one ASCII character, and combining marks, which go."""
    plain, marks = {}, []
    for ch in map(chr, range(0x80, 0x10000)):
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if not base:
            marks.append(ch)
        elif len(base) == 1 and base.isascii():
            plain[ch] = base
    return "".join([*plain, *marks]), "".join(plain.values())


# Anything but ASCII capitals, digits, signs and inner spaces.
UNFOLDED = r"[^ -`{-~]|^ | $"


def folded(name: Column) -> Column:
    """A name in capitals without accents and outer white space.

    Ligatures, which stand for several letters, stay as they are.  Most names
    are folded already and only looked at.
    """
    plain = F.upper(F.regexp_replace(F.translate(name, *_plain_letters()), r"^\s+|\s+$", ""))
    return F.when(name.rlike(UNFOLDED), plain).otherwise(name)


def read_week(text: Column) -> Column:
    """Leading ``yyyy-M-d`` or ``d/M/yyyy`` of a text as a date; else NULL."""
    day_first = F.nullif(F.regexp_extract(text, r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", 0), F.lit(""))
    return F.coalesce(parse_date(text), F.try_to_date(day_first, "d/M/yyyy"))


def with_repairs(raw: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Every raw line as ``line`` beside its repaired columns and whether it is ``repairable``."""
    codes = state_codes.select(folded(F.col("state")).alias("name"), F.struct("state", "region").alias("place"))
    codes = codes.where("name IS NOT NULL").groupBy("name").agg(F.min("place").alias("place"))
    line = {c: F.col(f"line.{c}") for c in SURVEY_COLUMNS}
    # Used several times below, so computed once per line.
    lines = raw.select(
        F.struct(*SURVEY_COLUMNS).alias("line"), read_week(F.col("week_start")).alias("week"),
        *[folded(F.col(c)).alias(f"folded_{c}") for c in ("state", "product", "unit")],
    )
    placed = lines.join(sized_broadcast(codes), F.col("folded_state") == F.col("name"), "left")

    product, week = F.col("folded_product"), F.col("week")
    unit = F.lit(None).cast("string")
    for name, sold_in in PRODUCT_UNITS.items():
        unit = F.when((product == name) & (F.col("folded_unit") == sold_in.upper()), sold_in).otherwise(unit)
    pointed = {m: F.replace(line[m], F.lit(","), F.lit(".")) for m in ["stations", *PRICE_MEASURES]}
    repaired = placed.select(
        "line", week.alias("week_start"), F.date_add(week, 6).alias("week_end"),
        F.col("place.region").alias("region"), F.col("place.state").alias("state"),
        product.alias("product"), unit.alias("unit"), parse_integer_part(pointed["stations"]).alias("stations"),
        *[parse_decimal(pointed[m]).alias(m) for m in PRICE_MEASURES],
        line["municipality"].alias("municipality"), line["municipality_id"].cast("bigint").alias("municipality_id"),
        line["delivery_id"].cast("bigint").alias("delivery_id"), line["landed_at"].cast("timestamp").alias("landed_at"),
    )
    whole = F.col("week_start").isNotNull() & F.col("state").isNotNull() & F.col("unit").isNotNull()
    return repaired.withColumn("repairable", whole & F.coalesce(F.col("price_avg") >= 0, F.lit(False)))


def repaired_rows(raw: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Canonical rows of all repairable lines, repeats and corrections kept."""
    return with_repairs(raw, state_codes).where("repairable").select(*REPAIRED_COLUMNS)


def write_repairs(marked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store ``with_repairs`` in one pass; repaired rows and quarantined raw lines read back."""
    aside = F.when(~F.col("repairable"), F.col("line")).alias("line")
    marked.select(aside, *REPAIRED_COLUMNS, "repairable").write.partitionBy("repairable").parquet(path)
    stored = marked.sparkSession.read.schema(marked.schema).parquet(path)
    return (stored.where("repairable").select(*REPAIRED_COLUMNS),
            stored.where("NOT repairable").select("line.*"))


def survey_repair(raw: DataFrame, state_codes: DataFrame, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (repaired rows, quarantined lines), both stored below ``path``.

    By default they go to a fresh shared work folder.  Fails unless every line
    is in one of the two.
    """
    path = path or new_work_dir(raw.sparkSession, "repaired")
    repaired, quarantined = write_repairs(with_repairs(raw, state_codes), path)
    counts = repaired.count(), quarantined.count(), raw.count()
    if counts[0] + counts[1] != counts[2]:
        raise RuntimeError(f"repair lost or doubled lines: {counts}")
    return repaired, quarantined
