"""Reports built from the operators: the whole source profile and the profile history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.operators import profile


def _long_form(df: DataFrame, section: str) -> DataFrame:
    """Every column of a small profile frame as (section, row, metric, value) rows."""
    cols = df.columns
    key = cols[0] if section in ("status_distribution", "identifier_groups") else None
    metrics = [c for c in cols if c != key]
    row_label = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(
        F.lit(section).alias("section"),
        row_label.alias("row_label"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])),
    )


def _row_checks(source: DataFrame) -> DataFrame:
    """The profiles that look at each row by itself, from one scan and one aggregate."""
    sections = {"completeness": profile.completeness_counts(), "numeric_ranges": profile.numeric_ranges(),
                "lifecycle": profile.lifecycle_counts()}
    measured = {section: source.agg(*measures).columns for section, measures in sections.items()}
    row = source.agg(*[measure for measures in sections.values() for measure in measures])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(section).alias("section"), F.lit(None).cast("string").alias("row_label"), F.lit(metric).alias("metric"),
                 F.col(metric).cast("string").alias("value"))
        for section, metrics in measured.items() for metric in metrics])))


def source_profile_report(source: DataFrame) -> DataFrame:
    """The whole profiling script as one long table: volume, completeness, ranges, statuses,
    lifecycle order, identifier groups and watermark density (counts and ranges only)."""
    grouped = {
        "volume": profile.profile_volume(source),
        "status_distribution": profile.profile_status_distribution(source),
        "identifier_groups": profile.profile_identifier_groups(source),
        "watermark_density": profile.profile_watermark_density(source),
    }
    out = _row_checks(source)
    for section, frame in grouped.items():
        out = out.unionByName(_long_form(frame, section))
    return out


def append_profile_history(daily: DataFrame, history_path: str, run_id: str, profiled_at: dt.datetime) -> None:
    """Append one run's daily profile to the profile history table (partitioned by run)."""
    (
        daily.withColumn("profile_run_id", F.lit(run_id))
        .withColumn("profiled_at", F.lit(profiled_at).cast("timestamp"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("profile_run_id")
        .parquet(history_path)
    )


def print_health_report(recent: DataFrame, out=None) -> str:
    """Print a recent-health frame (one source, a few days) as tab-separated text; returns the text."""
    import sys

    from sourcehealth.operators.marts import format_health_report

    text = format_health_report(recent.collect())
    print(text, file=out or sys.stdout)
    return text
