"""Measurements of a city in order of time: changes, trailing extremes, the last one before an instant.

A city may hold a large share of all rows, so no window orders a whole city. Each works within
one city and day; what a day needs from earlier days comes from one summary row per city and day,
or from copies of the day before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.operators.keyed import earliest_per_key

DAY_SECONDS = 86_400


def day_of(seconds: Column) -> Column:
    return F.floor(seconds / DAY_SECONDS)


def first_received(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per measurement: of those sharing `keys`, the one received first."""
    return earliest_per_key(rows, keys, [F.col("received_at"), F.col("obs_id")], values)


def value_changes(measured: DataFrame, value: str) -> DataFrame:
    """Measurements (`id`, `dt`, `value`) whose value differs from the city's one just before.

    Returns them with `previous_dt` and `previous_<value>`. One row per `id` and `dt` is expected.
    """
    previous = ["previous_dt", f"previous_{value}"]
    days = measured.withColumn("day", day_of(F.col("dt")))
    in_day = Window.partitionBy("id", "day").orderBy("dt")
    within = days.select("id", "dt", value, F.lag("dt").over(in_day).alias(previous[0]), F.lag(value).over(in_day).alias(previous[1]))
    ends = days.groupBy("id", "day").agg(
        F.min("dt").alias("dt"), F.min_by(value, "dt").alias(value), F.max("dt").alias("last_dt"), F.max_by(value, "dt").alias("last")
    )
    by_day = Window.partitionBy("id").orderBy("day")
    between = ends.select("id", "dt", value, F.lag("last_dt").over(by_day).alias(previous[0]), F.lag("last").over(by_day).alias(previous[1]))
    return within.union(between).where(F.col(value) != F.col(previous[1]))


def trailing_extremes(measured: DataFrame, value: str) -> DataFrame:
    """Adds to each measurement (`id`, `dt`, `value`) the least and greatest value of the city's last
    24 hours, itself included, and their number: `least`, `greatest`, `measurements`."""
    own = day_of(F.col("dt"))
    # A day's measurements also count for the next day.
    copies = measured.withColumn("day", F.explode(F.array(own, own + 1)))
    last_24h = Window.partitionBy("id", "day").orderBy("dt").rangeBetween(1 - DAY_SECONDS, 0)
    found = copies.withColumns({
        "least": F.min(value).over(last_24h),
        "greatest": F.max(value).over(last_24h),
        "measurements": F.count("*").over(last_24h),
    })
    return found.where(F.col("day") == own).drop("day")


def with_last_before(rows: DataFrame, city: str, at: Column, measured: DataFrame, values: list[str]) -> DataFrame:
    """Adds to each row the city's last measurement at or before the second `at`, as struct `last`.

    `measured` has `name`, `dt` and `values`, one row per name and `dt`. Rows without an earlier
    measurement, a city or a time are kept with a null struct.
    """
    last = F.struct("dt", *values)
    columns = F.struct(*[F.col(c) for c in rows.columns])
    asked = rows.select(F.col(city).alias("name"), at.alias("at"), columns.alias("row"))
    known = measured.select("name", F.col("dt").alias("at"), last.alias("measure"))
    events = known.unionByName(asked, allowMissingColumns=True).withColumn("day", day_of(F.col("at")))
    # At the same second a measurement, whose row is null, comes first.
    so_far = Window.partitionBy("name", "day").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("today", F.last("measure", True).over(so_far)).where("row is not null")
    days = events.groupBy("name", "day").agg(F.max_by("measure", F.when(F.col("measure").isNotNull(), F.col("at"))).alias("latest"))
    earlier = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("name", "day", F.last("latest", True).over(earlier).alias("before"))
    return placed.join(before, ["name", "day"], "left").select("row.*", F.coalesce("today", "before").alias("last"))


def monthly_normals(days: DataFrame, value: str) -> DataFrame:
    """Adds to each day (`id`, `local_date`, `value`) the mean of the city's days in the same calendar
    month of earlier years, and their number: `normal` (null without such days), `normal_days`."""
    dated = days.withColumns({"year": F.year("local_date"), "month": F.month("local_date")})
    months = dated.groupBy("id", "month", "year").agg(F.sum(value).alias("total"), F.count("*").alias("days"))
    earlier = Window.partitionBy("id", "month").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    total, count = F.sum("total").over(earlier), F.coalesce(F.sum("days").over(earlier), F.lit(0))
    normals = months.select("id", "month", "year", (total / count).alias("normal"), count.alias("normal_days"))
    return dated.join(normals, ["id", "month", "year"]).drop("month", "year")


def on_full_hours(measured: DataFrame, value: str, longest_gap: int) -> DataFrame:
    """The values of each city (`id`, `dt`, `value`) on full UTC hours: `id`, `hour`, `value`, `gap_seconds`.

    An hour between two successive measurements at most `longest_gap` seconds apart, a day at most,
    gets the value on the straight line between them. An hour with a measurement keeps its value.
    """
    own = day_of(F.col("dt"))
    # The last measurements of a day also count for the next day, which may begin within a gap.
    near = F.when(day_of(F.col("dt") + longest_gap) > own, F.array(own, own + 1)).otherwise(F.array(own))
    in_day = Window.partitionBy("id", "day").orderBy("dt")
    rows = measured.withColumn("day", F.explode(near)).select(
        "id", "dt", value, "day", F.lag("dt").over(in_day).alias("from_dt"), F.lag(value).over(in_day).alias("from_value")
    )
    rows = rows.where(F.col("day") == own)
    gap = F.col("dt") - F.col("from_dt")
    hour = F.lit(3600).cast("long")
    first, last = (F.floor(F.col("from_dt") / hour) + 1) * hour, (F.ceil(F.col("dt") / hour) - 1) * hour
    between = rows.where((gap <= longest_gap) & (first <= last)).withColumn("at", F.explode(F.sequence(first, last, hour)))
    line = F.col("from_value") + (F.col(value) - F.col("from_value")) * (F.col("at") - F.col("from_dt")) / gap
    exact = measured.where(F.col("dt") % 3600 == 0)
    return exact.select("id", F.timestamp_seconds("dt").alias("hour"), value, F.lit(0).cast("long").alias("gap_seconds")).union(
        between.select("id", F.timestamp_seconds("at"), line, gap)
    )
