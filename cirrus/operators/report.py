"""The observation report: flatten observations into twelve Celsius, city-local columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrus.functions.observation import REPORT_LABELS, report_columns, top_level, under
from cirrus.operators.keyed import drop_landing_copies
from cirrus.operators.responses import PARSED, with_gate


def archive_report(archive: DataFrame, keep: tuple[str, ...] = ("obs_id",)) -> DataFrame:
    """One report row per archive row (streaming-safe); missing parts give nulls, never errors."""
    return archive.select(*keep, *report_columns(top_level))


def observation_report(archive: DataFrame) -> DataFrame:
    """One report row per distinct obs_id; rows landed twice count once."""
    return drop_landing_copies(archive_report(archive), ["obs_id"])


def usable_report(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """Report rows of usable responses (one per input row); rejected responses give no row."""
    gated = with_gate(responses)
    return gated.where(F.col("ok")).select(*keep, *report_columns(under(PARSED)))


def labelled(report: DataFrame) -> DataFrame:
    """Report columns renamed to their display labels, in display order, with no other columns."""
    return report.select(*[F.col(name).alias(label) for name, label in REPORT_LABELS])


def unlabelled(labelled_report: DataFrame) -> DataFrame:
    """Inverse of `labelled`: display labels back to column names."""
    return labelled_report.select(*[F.col(f"`{label}`").alias(name) for name, label in REPORT_LABELS])
