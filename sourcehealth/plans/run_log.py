"""The event log of continuous ingests, compacted into run states, a health mart and alerts.

Layout under one root folder (on shared storage)::

    events/segment=N/   events appended after the Nth compaction
    states/VERSION/     run states, one folder per day on which runs opened
    health/VERSION/     the health mart of those days, in the same folders
    history/VERSION/    the events behind those states, in the same folders
    notices/VERSION/    alerts that the compaction raised or withdrew
    manifests/          per compaction, the version that holds each day

A compaction rewrites only the days that its new events touch, into a new
version, and writes its manifest last. Until then readers use the manifest
before it, so they are never blocked and never see half a mart, and an
interrupted compaction leaves nothing but unused files. Because the events are
kept beside the states, a late event changes its run as if it had come in time,
and an event that is appended again counts once. Like every write to a store,
appends and compactions take turns.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcehealth.functions.timetext import micros_to_utc
from sourcehealth.operators.ledger import run_states
from sourcehealth.operators.marts import stream_health
from sourcehealth.sources.tables import RUN_EVENTS_SCHEMA

#: The folder for events of batches that have no start yet.
UNSTARTED = "unstarted"
MANIFEST = "compaction int, day string, version string, latest timestamp"
ALERT = ("batch_id", "source_name", "started_at", "deadline")


def _day(period: str = "period") -> F.Column:
    return F.coalesce(F.col(period).cast("string"), F.lit(UNSTARTED))


@dataclass(frozen=True)
class RunLog:
    """``limit_minutes`` is how long a run may take before it counts as stuck."""

    spark: SparkSession
    root: str
    limit_minutes: int = 90

    # -- reading ---------------------------------------------------------------------------

    def _manifests(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifests")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST)

    def _manifest(self) -> tuple[int, dict[str, str], dt.datetime | None]:
        """How many compactions there were, the version that holds each day, and the time of the latest event in them."""
        manifests = self._manifests()
        last = manifests.agg(F.max("compaction")).first()[0] or 0
        rows = manifests.where(F.col("compaction") == last).select("day", "version", F.unix_micros("latest").alias("latest")).collect()
        return last, {row["day"]: row["version"] for row in rows}, micros_to_utc(rows[0]["latest"]) if rows else None

    def _segment(self, number: int) -> DataFrame:
        try:
            return self.spark.read.schema(RUN_EVENTS_SCHEMA).parquet(f"{self.root}/events/segment={number}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], RUN_EVENTS_SCHEMA)

    def _compacted(self, kind: str, days: dict[str, str]) -> DataFrame:
        empty = self.spark.createDataFrame([], RUN_EVENTS_SCHEMA)
        schema = {"history": lambda: empty, "states": lambda: self._judged(run_states(empty), None), "health": lambda: stream_health(run_states(empty))}[kind]().schema
        folders = [f"{self.root}/{kind}/{version}/day={day}" for day, version in days.items() if kind == "history" or day != UNSTARTED]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _known_events(self, touched: DataFrame, days: dict[str, str]) -> tuple[DataFrame, set[str]]:
        """The compacted events of the ``touched`` batches, and the days on which those runs opened: only these are read."""
        homes = self._compacted("states", days).join(touched, "batch_id", "left_semi").select(_day()).distinct().collect()
        opened = {row[0] for row in homes}
        own = {day: version for day, version in days.items() if day in opened | {UNSTARTED}}
        return self._compacted("history", own).join(touched, "batch_id", "left_semi"), opened

    def _judged(self, states: DataFrame, latest: dt.datetime | None) -> DataFrame:
        """Run states with their deadline, and whether it has passed without the run being closed by then."""
        deadline = F.col("started_at") + F.make_dt_interval(mins=F.lit(self.limit_minutes))
        judged = states.withColumn("deadline", deadline)
        late = F.coalesce(F.col("ended_at") > F.col("deadline"), F.lit(True)) & (F.lit(latest).cast("timestamp") > F.col("deadline"))
        return judged.withColumn("stuck", F.coalesce(late, F.lit(False)))

    def states(self) -> DataFrame:
        """The state of every started run: the compacted one, or one made anew where later events touch the run."""
        number, days, _ = self._manifest()
        later = self._segment(number)
        touched = later.select("batch_id").distinct()
        known, _ = self._known_events(touched, days)
        anew = run_states(known.unionByName(later).dropDuplicates(["event_id"]))
        return self._compacted("states", days).join(touched, "batch_id", "left_anti").select(*anew.columns).unionByName(anew)

    def health(self) -> DataFrame:
        """The daily health mart as of the last compaction."""
        return self._compacted("health", self._manifest()[1])

    def alerts(self) -> DataFrame:
        """The runs that were not closed within the limit, as of the last compaction."""
        return self._compacted("states", self._manifest()[1]).where("stuck").select(*ALERT)

    def notices(self) -> DataFrame:
        """Every alert that a compaction raised or withdrew (``change``), once each, with the number of the compaction."""
        made = self._manifests().groupBy("version").agg(F.min("compaction").alias("compaction"))
        schema = self.alerts().withColumn("change", F.lit("")).withColumn("version", F.lit("")).schema
        folders = [f"{self.root}/notices/{row['version']}" for row in made.select("version").collect()]
        notices = self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)
        return notices.join(made, "version").drop("version")

    # -- writing ---------------------------------------------------------------------------

    def append(self, events: DataFrame) -> None:
        """Add events to the log; they count at once."""
        events.select(*RUN_EVENTS_SCHEMA.names).write.mode("append").parquet(f"{self.root}/events/segment={self._manifest()[0]}")

    def _just_due(self, before: dt.datetime | None, latest: dt.datetime) -> set[str]:
        """The days with runs whose deadline has passed between two times."""
        limit = dt.timedelta(minutes=self.limit_minutes)
        first, last = ((moment - limit).astimezone(dt.timezone.utc).date() for moment in (before or latest, latest))
        return {str(first + dt.timedelta(days=n)) for n in range((last - first).days + 1)}

    def compact(self) -> None:
        """Fold the events since the last compaction into the tables of the days that they touch."""
        number, days, before = self._manifest()
        later = self._segment(number)
        newest = later.agg(F.unix_micros(F.max("recorded_at"))).first()[0]
        if newest is None:
            return
        latest = max(filter(None, (before, micros_to_utc(newest))))
        known, opened = self._known_events(later.select("batch_id").distinct(), days)
        # One value per day at most; batches without a start are few and always looked at again.
        after = run_states(known.unionByName(later)).select(_day()).distinct().collect()
        changed = opened | {row[0] for row in after} | {UNSTARTED} | (self._just_due(before, latest) & days.keys())
        replaced = {day: days[day] for day in changed & days.keys()}
        events = self._compacted("history", replaced).unionByName(later).dropDuplicates(["event_id"])

        version = uuid.uuid4().hex
        self._write("states", version, self._judged(run_states(events), latest).withColumn("day", _day()))
        states = self._written("states", version)
        self._write("health", version, stream_health(states).withColumn("day", _day("metric_date")))
        self._write("history", version, events.join(states.select("batch_id", _day().alias("day")), "batch_id", "left").withColumn("day", _day("day")))
        was, now = (rows.where("stuck").select(*ALERT) for rows in (self._compacted("states", replaced), states))
        was.exceptAll(now).withColumn("change", F.lit("withdrawn")).union(now.exceptAll(was).withColumn("change", F.lit("raised"))).withColumn(
            "version", F.lit(version)).coalesce(1).write.parquet(f"{self.root}/notices/{version}")
        written = self.spark.read.parquet(f"{self.root}/history/{version}").select(F.col("day").cast("string")).distinct().collect()
        kept = {day: own for day, own in days.items() if day not in changed} | {row["day"]: version for row in written}
        self.spark.createDataFrame([(number + 1, *entry, latest) for entry in kept.items()], MANIFEST).coalesce(1).write.mode("append").parquet(
            f"{self.root}/manifests")

    def _written(self, kind: str, version: str) -> DataFrame:
        """What the compaction under way has written."""
        return self.spark.read.schema(self._compacted(kind, {}).schema).parquet(f"{self.root}/{kind}/{version}")

    def _write(self, kind: str, version: str, rows: DataFrame) -> None:
        # Rebalancing gives each day few files, and splits a day that is too large for one task.
        rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{self.root}/{kind}/{version}")
