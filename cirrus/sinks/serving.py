"""The keyed serving table for readings: one row per (city_name, creation_time), the latest version.

Any Spark connector can be the target, named by its format and options; it gets one row per key and
must write by key itself. Without one, the table is a Parquet folder that batches are merged into.
It is cut by creation day, which is part of the key, so a merge rewrites only the days it touches.
Their new files are listed in one small file, which appears in one step: before it, readers see the
table as it was, and a merge cut short changes nothing. Every row keeps its version, so a batch
delivered again, or late, never replaces newer rows. Rows with a null key are rejected.
"""

from __future__ import annotations

import logging
import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.functions.time import utc_date
from cirrus.operators.keyed import latest_per_key
from cirrus.schemas import SERVING_COLUMNS, SERVING_KEY, SERVING_TABLE
from cirrus.session import folder_exists

log = logging.getLogger(__name__)

KEYED_FILES = "keyed-files"
"""The format name of the Parquet folder, whose `path` is its only option."""

VERSION = "_version"
# The batch number of rows from before the log.
BEFORE_ALL = -1

# Version of a row, compared field by field: an ordering supplied by the writer (for topic
# readings the broker time, partition and offset of the message; null sorts lowest), then
# the batch it was written in, so plain rows follow last-write-wins.
VERSION_TYPE = T.StructType(
    [
        T.StructField("t", T.TimestampType()),
        T.StructField("p", T.LongType()),
        T.StructField("o", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def version(batch: Column, t: Column | None = None, p: Column | None = None, o: Column | None = None) -> Column:
    def or_null(c, typ):
        return c.cast(typ) if c is not None else F.lit(None).cast(typ)

    return F.struct(
        or_null(t, "timestamp").alias("t"),
        or_null(p, "long").alias("p"),
        or_null(o, "long").alias("o"),
        batch.cast("long").alias("batch"),
    )


def split_null_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a full key, rows with a null key part)."""
    has_key = F.col("city_name").isNotNull() & F.col("creation_time").isNotNull()
    return rows.where(has_key), rows.where(~has_key)


# Column order of rows read from the table: the key first, then the values.
READING_COLUMNS = ["city_name", "creation_time", "temperature", "humidity"]


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per key, that of the greatest version."""
    values = [c for c in SERVING_COLUMNS if c not in SERVING_KEY]
    return latest_per_key(rows, SERVING_KEY, [F.col(VERSION)], [*values, VERSION])


class ServingTable:
    """A keyed serving table stored as Parquet files under `path`.

    `rows/run=<merge>/day=<day>` holds the rows of a day as a merge left them, and `current` the
    merge that counts for each day. Files of earlier merges stay until a retention job removes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.rows_path, self.current_path = (posixpath.join(path, part) for part in ("rows", "current"))

    def create(self) -> None:
        """Make an empty table unless there is one."""
        if folder_exists(self.spark, self.current_path):
            return
        empty = self.spark.createDataFrame([], ROW_SCHEMA).repartition(1)
        empty.write.mode("overwrite").parquet(posixpath.join(self.rows_path, "run=none", "day=1970-01-01"))
        self.spark.createDataFrame([], CURRENT_SCHEMA).repartition(1).write.parquet(self.current_path)

    def stored(self) -> DataFrame:
        """The rows that count, with their version and `day`."""
        rows = self.spark.read.schema(f"{ROW_SCHEMA}, run string, day date").parquet(self.rows_path)
        current = self.spark.read.schema(CURRENT_SCHEMA).parquet(self.current_path)
        # One row a day, so it is small.
        current = current.groupBy("day").agg(F.max_by("run", "number").alias("run"))
        return rows.join(F.broadcast(current), ["day", "run"]).select(*SERVING_COLUMNS, VERSION, "day")

    def merge(self, rows: DataFrame, row_version: Column) -> None:
        """Merge a batch: each key keeps the row of the greatest `row_version` (see `version`)."""
        self.create()
        keyed, _ = split_null_keys(rows)
        new = latest_rows(keyed.select(*SERVING_COLUMNS, row_version.alias(VERSION)))
        new = new.withColumn("day", utc_date(F.col("creation_time"))).select(*SERVING_COLUMNS, VERSION, "day").persist()
        try:
            days = [r.day for r in new.select("day").distinct().collect()]
            if not days:
                return
            touched = self.stored().where(F.col("day").isin(days)).union(new)
            merged = latest_rows(touched).withColumn("day", utc_date(F.col("creation_time")))
            last = self.spark.read.schema(CURRENT_SCHEMA).parquet(self.current_path).agg(F.max("number")).first()[0]
            run = f"merge-{uuid.uuid4().hex}"
            merged.select(*SERVING_COLUMNS, VERSION, "day").hint("rebalance", "day").write.partitionBy("day").parquet(
                posixpath.join(self.rows_path, f"run={run}")
            )
            listed = self.spark.createDataFrame([(day, run, (last or 0) + 1) for day in days], CURRENT_SCHEMA)
            listed.coalesce(1).write.mode("append").parquet(self.current_path)
        finally:
            new.unpersist()

    def read(self) -> DataFrame:
        """The table as it stands, one row per key."""
        return self.stored().select(*READING_COLUMNS)

    def as_sql(self) -> str:
        """A query for the table's columns that stays valid from merge to merge."""
        return (
            f"SELECT {', '.join(SERVING_COLUMNS)} FROM parquet.`{self.rows_path}` JOIN (SELECT day, max_by(run, number) AS run "
            f"FROM parquet.`{self.current_path}` WHERE number > 0 GROUP BY day) USING (day, run)"
        )


ROW_SCHEMA = ", ".join(
    [*(f"{f.name} {f.dataType.simpleString()}" for f in SERVING_TABLE.fields), f"{VERSION} {VERSION_TYPE.simpleString()}"]
)
CURRENT_SCHEMA = "day date, run string, number bigint"


def write_readings(rows: DataFrame, row_version: Column, target: str, options: dict[str, str]) -> None:
    """Write a batch to the serving store that a format name and options tell.

    KEYED_FILES is merged by version. A connector gets one row per key, appended: stores such as
    wide-column databases replace the row of a key that they hold.
    """
    if target == KEYED_FILES:
        ServingTable(rows.sparkSession, options["path"]).merge(rows, row_version)
        return
    keyed, _ = split_null_keys(rows)
    latest = latest_rows(keyed.select(*SERVING_COLUMNS, row_version.alias(VERSION)))
    latest.select(*SERVING_COLUMNS).write.format(target).options(**options).mode("append").save()


def count_rejected(rows: DataFrame, what: str) -> int:
    """Count and log rows with a null key; they are set aside, never fail the job."""
    _, rejected = split_null_keys(rows)
    n = rejected.count()
    if n:
        log.warning("%s: %d rows with a null key rejected", what, n)
    return n
