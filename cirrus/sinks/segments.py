"""Warehouse rows as headerless CSV files that a stream appends and a maintenance job merges.

Each micro-batch adds a segment, a folder of files, and then lists it with the range of batches
that it covers. Merging writes the rows of neighbouring small segments into one with few large
files and lists that. A merged segment is merged again once the newer ones have grown to its size,
so that a row is rewritten a few times only, however long the stream runs. Readers take the listed
segments that no wider one covers. A segment counts from the moment it is listed, in one step, so a
merge or a micro-batch cut short changes nothing, and a micro-batch delivered again adds no rows.
One stream feeds a folder. Covered segments stay until a retention job removes them.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.schemas import WAREHOUSE
from cirrus.session import Files, folder_exists
from cirrus.sinks.csv import WAREHOUSE_CSV_OPTIONS, WAREHOUSE_READ_OPTIONS

LISTED = "first bigint, last bigint, bytes bigint"

LARGE = 128 * 1024 * 1024
"""Bytes from which a segment is left alone."""

SMALL = 8 * 1024 * 1024
"""Bytes up to which a segment is merged with newer ones of any size."""


class CsvSegments:
    """The segments of one warehouse folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.files = spark, Files(spark, folder)
        self.segments_path, self.listed_path = (posixpath.join(folder, part) for part in ("segments", "listed"))

    def _add(self, rows: DataFrame, first: int, last: int) -> None:
        segment = f"{first}-{last}-{uuid.uuid4().hex}"
        path = posixpath.join(self.segments_path, segment)
        rows.select(*WAREHOUSE.fieldNames()).write.options(**WAREHOUSE_CSV_OPTIONS).csv(path)
        # A folder for each entry, since the stream and a merge may list segments at the same time.
        values = {"first": first, "last": last, "bytes": self.files.size(path)}
        entry = self.spark.range(0, 1, 1, 1).select(*[F.lit(v).cast("long").alias(c) for c, v in values.items()])
        entry.write.parquet(posixpath.join(self.listed_path, f"segment={segment}"))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._add(rows, batch_id, batch_id)

    def current(self) -> list[Row]:
        """The segments that no wider or equal one covers, in the order of their batches."""
        if not folder_exists(self.spark, self.listed_path):
            return []
        listed = self.spark.read.schema(f"{LISTED}, segment string").parquet(self.listed_path)
        before = Window.orderBy("first", F.col("last").desc(), "segment").rowsBetween(Window.unboundedPreceding, -1)
        covered = F.coalesce(F.max("last").over(before) >= F.col("last"), F.lit(False))
        return listed.withColumn("covered", covered).where("not covered").orderBy("first").collect()

    def _rows_of(self, segments: list[Row]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], WAREHOUSE)
        paths = [posixpath.join(self.segments_path, x.segment) for x in segments]
        return self.spark.read.schema(WAREHOUSE).options(**WAREHOUSE_READ_OPTIONS).csv(paths)

    def read(self) -> DataFrame:
        """All rows, each once."""
        return self._rows_of(self.current())

    def merge(self, large: int = LARGE, small: int = SMALL) -> int:
        """Merge neighbouring segments smaller than `large` bytes; returns how many went into others.

        One of more than `small` bytes waits until the newer ones beside it are as large together.
        """
        runs: list[list[Row]] = [[]]
        newer = 0
        for segment in reversed(self.current()):
            if segment.bytes >= large or segment.bytes > max(small, newer):
                runs.append([])
                newer = 0
            if segment.bytes < large:
                runs[-1].insert(0, segment)
                newer += segment.bytes
        merged = 0
        for run in runs:
            if len(run) > 1:
                # Spark makes as many files as the rows' size asks for.
                self._add(self._rows_of(run).hint("rebalance"), run[0].first, run[-1].last)
                merged += len(run)
        return merged
