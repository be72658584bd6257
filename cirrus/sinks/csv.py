"""CSV report sinks: a labelled snapshot that replaces the last one, and per-run stamped folders.

Writes stay parallel: each task writes its own part file with its own header line, so a
report of any size is written without funnelling rows through one task.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cirrus.functions.observation import REPORT_LABELS, REPORT_SCHEMA
from cirrus.schemas import WAREHOUSE
from cirrus.session import with_setting

# Options that make Spark's CSV round-trip exactly: quotes doubled inside quoted fields,
# white space kept, nulls as empty fields, date-times without a zone or fraction.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# A field without quotes is null, a quoted empty one is empty text; the mark for null is a
# character that text does not hold. The fixed line end keeps CRLF within text as it is.
EXACT_READ = {"multiLine": "true", "nullValue": "\x01", "lineSep": "\n"}
READ_OPTIONS = {**CSV_OPTIONS, **EXACT_READ, "mode": "FAILFAST"}

# Warehouse files are headerless; instants carry their UTC offset so that reading them back
# does not depend on the session time zone.
WAREHOUSE_CSV_OPTIONS = {**CSV_OPTIONS, "header": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ssXXX"}
WAREHOUSE_READ_OPTIONS = {**WAREHOUSE_CSV_OPTIONS, **EXACT_READ}

LABELLED_SCHEMA = T.StructType(
    [T.StructField(label, REPORT_SCHEMA[name].dataType) for name, label in REPORT_LABELS]
)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    line_sep: str | None = None,
    file_prefix: str | None = None,
) -> None:
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("header", str(header).lower())
    if file_prefix is not None:
        writer = writer.option("mapreduce.output.basename", file_prefix)
    if line_sep is not None:
        writer = writer.option("lineSep", line_sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool, options: dict[str, str] | None = None) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS, **(options or {})).option("header", str(header).lower()).csv(path)


def write_report_snapshot(labelled: DataFrame, path: str, line_sep: str | None = None) -> None:
    """Replace the snapshot at `path` with the labelled report (one header line per part file).

    `line_sep` sets the line ending, for example CRLF for spreadsheet tools.
    """
    write_csv(labelled, path, header=True, mode="overwrite", line_sep=line_sep)


def read_report_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The labelled report as written, columns in header order with their display labels."""
    return read_csv(spark, path, LABELLED_SCHEMA, header=True)


RUN_FILE_PREFIX = "current_weather_data_"

# The reader makes its buffers anew for each file, by default for a million characters and 20,480
# columns. A run's report is a small file of few columns, so most of the work would go into them.
SMALL_FILES = {"inputBufferSize": str(32 * 1024), "maxColumns": str(2 * len(LABELLED_SCHEMA))}


def run_folder_name(stamp: str) -> str:
    return f"run_stamp={stamp}"


def write_run_reports(labelled_with_stamp: DataFrame, root: str) -> None:
    """Write each run's labelled report under its own run-stamp folder.

    Only the stamps present in the input are replaced; other runs' folders stay untouched.
    """
    # Each run costs a new folder and file, however few its rows, so a run's rows stay together
    # (those of a very large one are split) and tasks are not merged by the size of their rows.
    rows = labelled_with_stamp.hint("rebalance", "run_stamp")
    with with_setting(rows.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_csv(rows, root, header=True, mode="overwrite", partition_by=["run_stamp"], file_prefix=RUN_FILE_PREFIX)


def read_run_reports(spark: SparkSession, root: str) -> DataFrame:
    """All archived runs, with run_stamp taken from the folder name as text."""
    schema = T.StructType(list(LABELLED_SCHEMA.fields) + [T.StructField("run_stamp", T.StringType())])
    # By default Spark starts a task for each run's folder to list its one file.
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    with with_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks):
        return read_csv(spark, root, schema, header=True, options=SMALL_FILES)


def write_single_run(labelled: DataFrame, root: str, stamp: str) -> str:
    """Write one run's labelled report to its stamped folder, replacing only that folder."""
    path = posixpath.join(root, run_folder_name(stamp))
    write_csv(labelled, path, header=True, mode="overwrite")
    return path


def read_warehouse_csv(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse CSV folder read back with the 5-column schema."""
    return spark.read.schema(WAREHOUSE).options(**WAREHOUSE_READ_OPTIONS).csv(path)
