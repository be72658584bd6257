"""A streaming source of poll numbers: 0, 1, 2 and so on, a fixed number in each micro-batch.

The number of the next poll is the stream's offset, so a restart goes on with the poll after the
last one planned, and a poll of a committed micro-batch is never made again.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


class Polls(InputPartition):
    """Every `step`th poll from `first` on, up to `end`."""

    def __init__(self, first: int, end: int, step: int):
        self.first, self.end, self.step = first, end, step


class PollReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.per_batch, self.tasks = int(options["per_batch"]), int(options["tasks"])
        self.total = int(options["total"]) if "total" in options else None
        self.next = 0

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        end = self.next + self.per_batch
        return {"next": end if self.total is None else min(end, self.total)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        # After a restart, Spark plans or commits the last known micro-batch first.
        self.next = max(self.next, end["next"])
        return [Polls(start["next"] + task, end["next"], self.tasks) for task in range(self.tasks)]

    def commit(self, end: dict) -> None:
        self.next = max(self.next, end["next"])

    def read(self, partition: Polls) -> Iterator[tuple[int]]:
        for number in range(partition.first, partition.end, partition.step):
            yield (number,)


class PollSource(DataSource):
    """Options: `per_batch` polls a micro-batch, dealt to `tasks` partitions in turn; `total` polls
    in all, without end if missing."""

    @classmethod
    def name(cls) -> str:
        return "polls"

    def schema(self) -> str:
        return "number bigint"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PollReader(self.options)


def polls(spark: SparkSession, per_batch: int, tasks: int, total: int | None = None) -> DataFrame:
    # Ship this module's code with the stream so that executors need no installed copy of it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PollSource)
    reader = spark.readStream.format("polls").option("per_batch", per_batch).option("tasks", tasks)
    return (reader if total is None else reader.option("total", total)).load()
