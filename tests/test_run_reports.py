"""The archive of run reports: one folder per run, cheap to read however many runs it holds."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cirrus.sinks.csv import LABELLED_SCHEMA, read_run_reports, write_run_reports

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_many_runs_are_listed_in_few_tasks(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="cirrus-runs-"), "reports")
    # Made-up reports for the test: 60 runs of two rows.
    values = [F.lit("7" if f.name == "City" else None).cast(f.dataType).alias(f.name) for f in LABELLED_SCHEMA]
    stamp = F.format_string("010420251200%02d", F.col("id") % 60).alias("run_stamp")
    before = spark.conf.get(LISTING)
    write_run_reports(spark.range(120).select(*values, stamp), root)
    assert len([d for d in os.listdir(root) if d.startswith("run_stamp=")]) == 60

    context = spark.sparkContext
    context.setJobGroup("listing", "lists the archive")
    archive = read_run_reports(spark, root)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism < 60
    assert spark.conf.get(LISTING) == before
    assert archive.groupBy("run_stamp").count().where("count = 2").count() == 60


def test_small_reader_buffers_keep_every_character(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="cirrus-runs-"), "reports")
    # Made-up reports for the test: odd texts of many lengths, in all several times the buffer, and one longer than it.
    odd = F.concat(F.lit('"Hué", \n""\r\n\\ '), F.repeat(F.lit('a",\n\\"'), (F.col("id") % 97).cast("int")), F.lit(' "'))
    city = F.when(F.col("id") % 11 == 0, None).when(F.col("id") % 7 == 0, "").when(F.col("id") == 1, F.repeat(odd, 9000)).otherwise(odd)
    known = {"City": city, "Description": city, "Humidity": F.col("id") % 5}
    values = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LABELLED_SCHEMA]
    rows = spark.range(3000).select(*values, F.format_string("0104202512000%d", F.col("id") % 2).alias("run_stamp"))
    write_run_reports(rows, root)
    archive = read_run_reports(spark, root)
    assert archive.count() == 3000 and archive.exceptAll(rows).isEmpty() and rows.exceptAll(archive).isEmpty()
    options = archive._jdf.queryExecution().analyzed().collectLeaves().head().relation().options()
    assert int(options.apply("inputBufferSize")) < 100_000
