"""Tab-separated survey text: the format of delivered and bronze files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Values travel unchanged: Spark's CSV writer would otherwise trim outer
# white space, which is part of the delivered text.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A file whose header differs from the schema fails the read: columns
    # would otherwise bind by position.
    "enforceSchema": "false",
}


def tsv_scan(spark: SparkSession, path: str | list[str], infer: bool = False) -> DataFrame:
    """Read tab-separated files with a header row.

    The files of one call share one header; a file with other columns, or
    with the same ones in another order, makes the read fail.  Without
    ``infer`` every column is text, so the schema never depends on which dirty
    values occur; with it Spark infers the narrowest of integer, long, double,
    timestamp and text that reads every value.  Empty fields are NULL.
    """
    options = {**TSV_OPTIONS, "inferSchema": str(infer).lower(), "preferDate": "false"}
    return spark.read.options(**options).csv(path)


def tsv_write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as tab-separated text with a header row (NULL as an empty field)."""
    df.write.mode(mode).options(**TSV_OPTIONS).csv(path)
