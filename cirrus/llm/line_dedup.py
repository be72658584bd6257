"""Lines that recur in many documents, left only in the last document that holds them.

Documents come in batches, the highest ids first, so the first batch that holds a line also
holds the document that keeps it. The line keys of each batch form a sorted run. A new batch is
anti-joined with the runs so far, which tells the lines it holds first, and then adds its own
run. Runs of one level are merged into one of the next level once there are FANOUT of them, so
that a batch meets few runs.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.common import joined_evenly, landed
from cirrus.session import run_folder

BATCHES = 4
FANOUT = 2
KEY = ["key_a", "key_b"]
"""Two hashes of a line, 96 bits together."""

WHITE = "\t\n\x0b\x0c\r "
NO_ID = -(2**63)


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)


class LineRuns:
    """Runs of line keys in levels, each with how many documents hold a key and the last of them.

    A run is stored in buckets sorted by key, so that joins on keys read it without a shuffle.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[DataFrame]] = []

    def _stored(self, run: DataFrame) -> DataFrame:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"line_run_{uuid.uuid4().hex}"
        rows = run.repartition(buckets, *KEY)
        rows.write.bucketBy(buckets, *KEY).sortBy(*KEY).option("path", run_folder(self.spark, "line-run")).saveAsTable(name)
        stored = self.spark.table(name)
        # The files stay; the catalog was needed only to tell Spark of the buckets.
        self.spark.sql(f"DROP TABLE {name}")
        return stored

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, run: DataFrame) -> DataFrame:
        """Add a run (`key_a`, `key_b`, `docs`, `last`) and merge full levels; returns it as stored."""
        stored = new = self._stored(run)
        for level in self.levels:
            level.append(new)
            if len(level) < FANOUT:
                return stored
            new = self._stored(_together(level))
            level.clear()
        self.levels.append([new])
        return stored

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of `keys` whose key is in no run."""
        for run in self.runs():
            keys = keys.join(run.select(*KEY), KEY, "left_anti")
        return keys

    def merged(self) -> DataFrame:
        return _together(self.runs())


def _together(runs: list[DataFrame]) -> DataFrame:
    """One row per key of several runs; no document is in two of them."""
    rows = runs[0]
    for run in runs[1:]:
        rows = rows.union(run)
    return rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


def _repeats(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of `lines` that a document of a greater id holds too, and the merged runs."""
    spark = lines.sparkSession
    cuts = lines.agg(F.percentile_approx("doc", [i / BATCHES for i in range(1, BATCHES)])).first()[0] or []
    batch = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>"), lambda cut: cut >= F.col("doc")))
    runs, repeats = LineRuns(spark), []
    for number in range(len(set(cuts)) + 1):
        mine = lines.where(batch == number)
        earlier = LineRuns(spark)
        earlier.levels = [list(level) for level in runs.levels]
        run = runs.add(mine.groupBy(*KEY).agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last")))
        first_held = earlier.unseen(run).select(*KEY, F.col("last").alias("doc"))
        repeats.append(mine.join(first_held, [*KEY, "doc"], "left_anti"))
    found = repeats[0]
    for more in repeats[1:]:
        found = found.union(more)
    return landed(found, "repeated-lines"), runs.merged()


def without_repeated_lines(
    docs: DataFrame, shortest: int = 40, documents: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every text without the lines that many documents share.

    Lines are what \\n separates; they are compared without white space at their ends and with
    A-Z in lower case. Lines of at least `shortest` code points then found in at least
    `documents` documents are dropped, except in the document of the greatest id that holds them.
    Returns `doc_id`, `n_lines` (before dropping), `n_dropped` and `text` (the other lines,
    joined by \\n) for each row of `docs`. A null or empty text is one empty line. Rows of one id
    count as one document, and so do rows without an id, which come before all others. Other
    columns are not read.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), text.alias("text"))
    own = {"doc": F.coalesce("doc_id", F.lit(NO_ID)), "row": F.xxhash64("text")}
    each = rows.select(own["doc"].alias("doc"), own["row"].alias("row"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    each = each.where(F.length("line") >= shortest).withColumn("line", line_key(F.col("line"))).where(F.length("line") >= shortest)
    keyed = each.select("doc", "row", "at", F.xxhash64("line").alias("key_a"), F.hash("line").alias("key_b"))
    lines = landed(keyed.distinct(), "lines")
    repeats, runs = _repeats(lines)
    shared = landed(runs.where(F.col("docs") >= documents).select(*KEY, "docs"), "shared-lines")
    dropped = joined_evenly(repeats, shared, KEY, "docs", lines.count()).groupBy("doc", "row").agg(F.collect_set("at").alias("dropped"))
    # The generator keeps the split text from being computed anew for each line.
    split = rows.withColumns(own).join(dropped, ["doc", "row"], "left").withColumn("lines", F.explode(F.array(F.split("text", "\n"))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return split.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda at: F.col("lines")[at]), "\n"))
        .alias("text"),
    )
