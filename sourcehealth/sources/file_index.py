"""An index of the source's files by watermark, so that a window opens only the files that can hold its rows.

Per file, the index keeps the least and the greatest valid sync time and the
number of texts that are no datetime.  A window must take every invalid text,
so files that hold one are always read whole; from the others it reads the row
groups whose texts lie within its bounds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import is_invalid_datetime_text, micros_to_utc, utc_date_of_text, utc_timestamp_from_text

INDEX_SCHEMA = "file string, path string, least timestamp, greatest timestamp, invalid_count long, row_count long"
DAY_COLUMN = "_sync_day"


def write_by_day(source: DataFrame, path: str, watermark: str) -> None:
    """Append ``source`` in folders of one sync day, sorted by sync text; rows without a valid one share a folder of their own."""
    day, mark = utc_date_of_text(F.col(f"`{watermark}`")), F.col(f"`{watermark}`")
    # The range goes by day and text, so a busy day is spread over several tasks and files.
    source.withColumn(DAY_COLUMN, day).repartitionByRange(DAY_COLUMN, mark).sortWithinPartitions(DAY_COLUMN, mark).write.mode(
        "append").partitionBy(DAY_COLUMN).parquet(path)


def _name(path: Column) -> Column:
    """A file's name in the index: Spark writes the slashes after a scheme in two ways."""
    return F.regexp_replace(path, r"^([^:/]+):/+", "$1:/")


@dataclass(frozen=True)
class FileIndex:
    """The index of one source under ``root``. Files may be added to the source or removed, but never changed in place."""

    spark: SparkSession
    root: str
    watermark: str

    def files(self) -> DataFrame:
        """One row per indexed file, whether the source still has it or not."""
        try:
            # Two updates at once may both index a file, with the same result.
            return self.spark.read.schema(INDEX_SCHEMA).parquet(self.root).distinct()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], INDEX_SCHEMA)
            raise

    def _listed(self, source: DataFrame) -> DataFrame:
        # Spark's driver holds this list for every scan anyway.
        return self.spark.createDataFrame([(path,) for path in source.inputFiles()], "path string").select(_name(F.col("path")).alias("file"))

    def update(self, source: DataFrame) -> None:
        """Index the files that are new since the last update; only their watermark column is read."""
        indexed = self.files()
        new = self._listed(source).join(indexed, "file", "left_anti")
        path, mark = F.col("_metadata.file_path"), F.col(f"`{self.watermark}`")
        if not indexed.isEmpty():
            names = [row["file"] for row in new.toLocalIterator()]
            if not names:
                return
            source = source.where(_name(path).isin(names))
        time = utc_timestamp_from_text(mark)
        source.groupBy(path.alias("path")).agg(
            F.min(time).alias("least"), F.max(time).alias("greatest"),
            F.count_if(is_invalid_datetime_text(mark)).alias("invalid_count"), F.count(F.lit(1)).alias("row_count"),
        ).select(_name(F.col("path")).alias("file"), "path", "least", "greatest", "invalid_count", "row_count").write.mode("append").parquet(self.root)

    def current(self, source: DataFrame) -> DataFrame:
        """The indexed files that the source has now."""
        return self.files().join(self._listed(source), "file", "left_semi")

    def time_range(self, source: DataFrame) -> tuple[dt.datetime, dt.datetime]:
        """Least and greatest valid sync time of the source, from the index alone."""
        row = self.current(source).agg(F.unix_micros(F.min("least")).alias("lo"), F.unix_micros(F.max("greatest")).alias("hi")).first()
        if row["lo"] is None:
            raise ValueError("the source has no row with a valid watermark")
        return micros_to_utc(row["lo"]), micros_to_utc(row["hi"])

    def files_of_window(self, source: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
        """The files that a scan of the window has to open."""
        return self.current(source).where((F.col("invalid_count") > 0) | ((F.col("least") <= F.lit(hi)) & (F.col("greatest") >= F.lit(lo))))

    def narrow(self, source: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
        """``source`` without files and row groups that hold no row of the window; a window scan of it finds the same rows."""
        opened = self.files_of_window(source, lo, hi).select("path", "invalid_count").collect()
        path, mark = F.col("_metadata.file_path"), F.col(f"`{self.watermark}`")
        # Valid texts sort like the times they name; the seventh digit is cut from a time, so the last text counts up to 9.
        first, last = (ts.astimezone(dt.timezone.utc).isoformat(timespec="microseconds")[:26] for ts in (lo, hi))
        bounded = source.where(path.isin([r["path"] for r in opened if not r["invalid_count"]]) & mark.between(first + "0", last + "9"))
        return bounded.union(source.where(path.isin([r["path"] for r in opened if r["invalid_count"]])))
