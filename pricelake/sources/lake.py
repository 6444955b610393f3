"""The bronze/silver/gold lake.

Layout below a lake root::

    bronze/<source>/<dataset>/<yyyyMMdd>/      landed survey files, TSV with header
    silver/<source>/<dataset>/<table>/         the star, Parquet, replaced per build
    gold/<source>/<dataset>/<mart>/year=<y>/   marts, Parquet, replaced per year
    <layer>/<dataset>/<yyyyMMdd>/              dated versions of any table

Dataset names are stored with hyphens replaced by underscores.  Delivered
files are recognised by name: ``*.tsv`` and Spark-style ``part-*.csv``.
Folders are listed through the Hadoop file system on the driver (metadata
only, bounded by the number of delivered files), which also sees the
committed-output markers that Spark's readers hide.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.conform import as_survey_lines
from pricelake.operators.snapshots import DATA_FILE_PATTERN, SNAPSHOT_PATTERN
from pricelake.sources.tsv import tsv_scan, tsv_write

SUCCESS_MARKER = "_SUCCESS"


def dataset_folder(dataset: str) -> str:
    return dataset.replace("-", "_")


def bronze_path(lake: str, source: str, dataset: str, date: str | None = None) -> str:
    base = f"{lake.rstrip('/')}/bronze/{source}/{dataset_folder(dataset)}"
    return base if date is None else f"{base}/{date}"


def silver_path(lake: str, source: str, dataset: str) -> str:
    return f"{lake.rstrip('/')}/silver/{source}/{dataset_folder(dataset)}"


def gold_path(lake: str, source: str, dataset: str) -> str:
    return f"{lake.rstrip('/')}/gold/{source}/{dataset_folder(dataset)}"


def layer_path(lake: str, layer: str, dataset: str, date: str) -> str:
    if layer not in ("bronze", "silver", "gold"):
        raise ValueError(f"unknown layer {layer!r}")
    return f"{lake.rstrip('/')}/{layer}/{dataset_folder(dataset)}/{date}"


# --- file system -----------------------------------------------------------------

def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed-output marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_files(spark: SparkSession, root: str, depth: int = 1) -> list[tuple[str, str, str, int]]:
    """Visible files ``depth`` levels below ``root``: (path, folder, name, length).

    Hidden files (names starting with '_' or '.') are skipped.  A missing root
    gives nothing.  Listings are file-system metadata bounded by the number
    of delivered files, read on the driver as Spark's own file index does.
    """
    fs, p = _hadoop_path(spark, f"{root.rstrip('/')}" + "/*" * depth)
    statuses = fs.globStatus(p) or []
    found = []
    for st in statuses:
        if not st.isFile():
            continue
        path = st.getPath()
        name = path.getName()
        if name.startswith(("_", ".")):
            continue
        found.append((path.toString(), path.getParent().getName(), name, int(st.getLen())))
    return found


def data_files(spark: SparkSession, root: str, depth: int = 1) -> list[tuple[str, str, str, int]]:
    """Delivered survey files (``*.tsv``, ``part-*.csv``) ``depth`` levels below ``root``."""
    pattern = re.compile(DATA_FILE_PATTERN)
    return [f for f in list_files(spark, root, depth) if pattern.search(f[2])]


# --- bronze ----------------------------------------------------------------------

def land_date(spark: SparkSession, landing: str, target: str, date: str,
              count_ids: list[int] | None = None, force: bool = False) -> dict[int, int] | None:
    """Copy the data files of ``<landing>/<date>/`` to ``target`` as TSV.

    Returns None when ``target`` is already committed and ``force`` is off
    (nothing is written).  Otherwise returns the number of lines landed for
    each delivery id in ``count_ids``, counted during the write itself by an
    observation, so no extra pass over the lines is needed.
    """
    if not force and is_committed(spark, target):
        return None
    files = [f[0] for f in data_files(spark, f"{landing.rstrip('/')}/{date}")]
    if not files:
        raise FileNotFoundError(f"no survey data file delivered for {date} under {landing}")
    ids = count_ids or []
    lines = tsv_scan(spark, files)
    observation = Observation(f"landed_{date}")
    counted = lines.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("delivery_id").cast("bigint") == F.lit(i)).alias(f"d{i}") for i in ids],
    )
    tsv_write(counted, target)
    got = observation.get
    return {i: int(got[f"d{i}"]) for i in ids}


def land_delivery(spark: SparkSession, landing: str, target: str, date: str, delivery_id: int) -> int:
    """Add one delivery's lines to a landed date, unless they are there; return their number."""
    own = F.col("delivery_id").cast("bigint") == delivery_id
    landed = tsv_scan(spark, target).where(own).count()
    if landed:
        return landed
    files = [f[0] for f in data_files(spark, f"{landing.rstrip('/')}/{date}")]
    if files:
        tsv_write(tsv_scan(spark, files).where(own), target, mode="append")
    return tsv_scan(spark, target).where(own).count()


def land_snapshot(spark: SparkSession, landing: str, lake: str, source: str, dataset: str,
                  date: str, force: bool = False) -> DataFrame:
    """Land one delivery date's survey files as an immutable bronze snapshot.

    Reads the data files of ``<landing>/<date>/`` (other files such as
    README.txt, checksums and markers are ignored) and writes their lines,
    every copy kept, as TSV with a header to
    ``bronze/<source>/<dataset>/<date>/``.  A date already landed (committed)
    is left as it is unless ``force``; then it is replaced.  Fails, landing
    nothing, when the date has no data file.  Returns the landed lines.
    """
    target = bronze_path(lake, source, dataset, date)
    land_date(spark, landing, target, date, force=force)
    return read_landed(spark, target)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (a progress marker)."""
    fs, p = _hadoop_path(spark, path)
    fs.create(p, True).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder`` (none when it is missing)."""
    fs, p = _hadoop_path(spark, f"{folder.rstrip('/')}/*")
    return [st.getPath().getName() for st in (fs.globStatus(p) or []) if st.isFile()]


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly in ``folder``, in order (none when it is missing)."""
    fs, p = _hadoop_path(spark, f"{folder.rstrip('/')}/*")
    return sorted(st.getPath().getName() for st in (fs.globStatus(p) or []) if st.isDirectory())


def read_landed(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Landed survey text with the id columns typed (text values unchanged).

    Raw Portuguese headers are renamed and absent optional columns are added
    as NULLs (``conform.as_survey_lines``).
    """
    raw = as_survey_lines(tsv_scan(spark, path))
    typed = {
        "municipality_id": "bigint",
        "delivery_id": "bigint",
        "landed_at": "timestamp",
    }
    return raw.select(*[F.col(c).cast(typed[c]).alias(c) if c in typed else F.col(c) for c in raw.columns])


def valid_snapshots(spark: SparkSession, root: str) -> list[tuple[str, list[str]]]:
    """(name, data files) of snapshot folders with eight-digit names, newest first.

    Folders named otherwise (tmp, latest, 2021-05-15) and folders holding no
    data file (only README.txt, checksums or markers) are left out.
    """
    pattern = re.compile(SNAPSHOT_PATTERN)
    folders: dict[str, list[str]] = {}
    for path, folder, _, _ in data_files(spark, root, depth=2):
        if pattern.search(folder):
            folders.setdefault(folder, []).append(path)
    return sorted(((k, sorted(v)) for k, v in folders.items()), reverse=True)


def _has_lines(spark: SparkSession, files: list[str]) -> bool:
    return len(tsv_scan(spark, files).limit(1).take(1)) > 0


def latest_snapshot(spark: SparkSession, root: str) -> tuple[str, list[str]]:
    """The newest valid snapshot folder and its data files; fails when none is valid."""
    for name, files in valid_snapshots(spark, root):
        if _has_lines(spark, files):
            return name, files
    raise FileNotFoundError(f"no valid snapshot folder under {root}")


def latest_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every survey line of the newest valid snapshot folder, with its name."""
    name, files = latest_snapshot(spark, root)
    lines = read_landed(spark, files)
    keep = [c for c in lines.columns if c != "landed_at"]
    return lines.select(F.lit(name).alias("snapshot"), *keep)


def all_snapshot_files(spark: SparkSession, root: str) -> list[str]:
    """Data files of every valid snapshot folder (empty folders add no lines)."""
    return [f for _, files in valid_snapshots(spark, root) for f in files]


# --- dated versions and gold ------------------------------------------------------

def layer_snapshot_write(df: DataFrame, lake: str, layer: str, dataset: str, date: str) -> DataFrame:
    """Keep a dated version of ``df`` at ``<layer>/<dataset>/<date>`` and read it back.

    Writing the same date again replaces only that version.
    """
    path = layer_path(lake, layer, dataset, date)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def gold_write(df: DataFrame, path: str, partition_by: str = "year") -> DataFrame:
    """Publish a mart partitioned by ``partition_by``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite); returns the
    whole mart read back, columns in ``df``'s order.

    Rows are rebalanced on the partition column first, so each partition
    gets few files; adaptive execution splits a partition holding a large
    share of the rows across several tasks.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path))
    return df.sparkSession.read.parquet(path).select(*df.columns)
