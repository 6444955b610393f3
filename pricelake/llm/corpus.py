"""Shared conventions for corpus tables: words, code-point order and readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.tables import read_table

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, folder, "documents")


def whole_text(text: Column) -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.regexp_count(whole_text(text), F.lit(WORD_PATTERN)).cast("long")


def unit_hash(*keys: Column) -> Column:
    """A uniform draw in (0, 1) decided by the keys alone."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
