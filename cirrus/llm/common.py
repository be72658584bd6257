"""Helpers shared by the corpus operators: landing results and adding columns batch by batch."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cirrus.session import run_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{table}.parquet"))


def landed(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared work folder and read back.

    Cuts the lineage: a lost executor costs the tasks it ran, not the stages before them.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def with_computed(
    df: DataFrame, column: str, fields: list[StructField], start: Callable[[], Callable[[pa.Array], list]]
) -> DataFrame:
    """`df` with the columns `fields`, computed from `column` in Arrow batches.

    `start` runs once in each task and returns the function that turns the column of a batch
    into one value list per field. A computed column replaces an input column of its name.
    """
    names = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in names]
    kept_at = [i for i, f in enumerate(df.schema) if f.name.lower() not in names]
    column_at = [f.name.lower() for f in df.schema].index(column.lower())
    schema = StructType([*kept, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = start()
        types = [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            values = compute(batch.column(column_at))
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in kept_at]
                + [pa.array(v, t) for v, t in zip(values, types, strict=True)],
                names=[f.name for f in schema],
            )

    return df.mapInArrow(run, schema)


def where_computed(
    docs: DataFrame, text_column: str, compute: Callable[[DataFrame, str], DataFrame], condition: str
) -> DataFrame:
    """The rows of `docs`, unchanged, whose computed columns meet `condition`.

    `compute` gets the rows under neutral column names and the name of the text column, so no
    computed column can replace one of the input.
    """
    neutral = [f"_in_{i}" for i in range(len(docs.columns))]
    text = neutral[[c.lower() for c in docs.columns].index(text_column.lower())]
    return compute(docs.toDF(*neutral), text).where(condition).select(*neutral).toDF(*docs.columns)


SHARES = 10_000


def joined_evenly(rows: DataFrame, table: DataFrame, keys: list[str], times: str, total: int) -> DataFrame:
    """`rows` joined with `table`, which has each of `keys` once and in `times` how many of the
    `total` rows hold it, at most.

    Keys with over a SHARESth of all rows would each fill a task. There are at most SHARES of
    them, so they are broadcast; the rows of the others are shuffled to them.
    """
    crowded = F.broadcast(table.where(F.col(times) > total / SHARES))
    rest = table.where(F.col(times) <= total / SHARES)
    return rows.join(crowded, keys).unionByName(rows.join(crowded.select(*keys), keys, "left_anti").join(rest, keys))
