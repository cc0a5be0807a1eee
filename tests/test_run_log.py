"""The compacted event log gives the same run states however its events were appended and compacted."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sourcehealth.operators.ledger import run_states
from sourcehealth.operators.marts import stream_health
from sourcehealth.plans.run_log import RunLog
from sourcehealth.sources.tables import RUN_EVENTS_SCHEMA
from sourcehealth.streaming.run_monitor import follow_runs
from tests.conftest import rows_as_multiset


def event(number, batch, kind, hour, counts=(None,) * 4, watermark=None, error=None):
    at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    return (number, batch, "orders", kind, at, None, None, watermark and at, *counts, error)


# Made-up runs, in the order in which their events arrive.
EVENTS = [
    event(1, "plain", "started", 1),
    event(2, "plain", "succeeded", 2, (5, 4, 0, 1), True),
    event(3, "late start", "succeeded", 23, (1, 1, 0, 0), True),
    event(4, "late start", "started", 30),
    event(5, "bad counts", "started", 3),
    event(6, "bad counts", "succeeded", 4, (5, 4, 0, 0), True),
    event(7, "bad counts", "failed", 5, error=" \t"),
    event(8, "never started", "failed", 5, error="Timeout"),
    event(9, "late start", "started", 20),
    event(10, "plain", "failed", 3, error="Timeout"),
    event(11, "bad counts", "failed", 26, error="Timeout: 5 s"),
]


@pytest.mark.parametrize("cuts", [[11], [3, 8]])
def test_states_do_not_depend_on_compaction(spark, tmp_path, cuts):
    log = RunLog(spark, str(tmp_path))
    for start, stop in zip([0, *cuts], [*cuts, len(EVENTS)], strict=True):
        if start:
            log.compact()
        if start < stop:
            log.append(spark.createDataFrame(EVENTS[start:stop], RUN_EVENTS_SCHEMA))
    found = {r.batch_id: (str(r.period), r.status, r.extracted_count, r.error_summary, r.refused_event_count) for r in log.states().collect()}
    assert found == {
        "plain": ("2026-05-01", "succeeded", 5, None, 1),
        "late start": ("2026-05-01", "succeeded", 1, None, 1),
        "bad counts": ("2026-05-01", "failed", None, "Timeout: 5 s", 2),
    }


def test_an_interrupted_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    log = RunLog(spark, str(tmp_path))
    events = spark.createDataFrame(EVENTS, RUN_EVENTS_SCHEMA)
    log.append(events)
    write = RunLog._write

    def stopped(self, kind, version, rows):
        write(self, kind, version, rows)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(RunLog, "_write", stopped)
        with pytest.raises(RuntimeError):
            log.compact()
    expected = rows_as_multiset(run_states(events).collect())
    assert rows_as_multiset(log.states().collect()) == expected
    log.compact()
    assert rows_as_multiset(log.states().collect()) == expected


def made_up_events(seed):
    """Made-up runs over two days with late, missing, repeated and contradicting events."""
    rng = random.Random(seed)
    rows, number = [], 0
    for run in range(40):
        start = rng.random() * 40
        own = [("started", start, {})] * rng.choice((1, 1, 1, 2, 0))
        if rng.random() < 0.8:
            own.append(("succeeded", start + rng.choice((0.1, 1, 1.5, 2, 9)), dict(counts=(5, 3, 0, rng.choice((2, 2, 1))), watermark=True)))
        if rng.random() < 0.3:
            own.append(("failed", start + rng.random() * 4 - 1, dict(error=rng.choice(("Timeout", " ")))))
        for kind, hour, options in own:
            number += 1
            rows.append(event(number, f"run {run}", kind, hour, **options))
    rng.shuffle(rows)
    return rows


def standing(notices):
    """The alerts that stand if the notices are followed one after another; each must change something."""
    alerts = set()
    for row in sorted(notices, key=lambda r: (r.compaction, r.change == "raised")):
        alert = (row.batch_id, row.started_at)
        assert (alert in alerts) == (row.change == "withdrawn")
        alerts ^= {alert}
    return alerts


@pytest.mark.parametrize("triggers", [1, 3])
def test_mart_and_alerts_follow_the_stream(spark, tmp_path, triggers):
    rows = made_up_events(triggers)
    for n in range(triggers):
        spark.createDataFrame(rows[n::triggers], RUN_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "events"))
    log = RunLog(spark, str(tmp_path / "log"))
    follow_runs(spark, str(tmp_path / "events"), log, str(tmp_path / "checkpoint"), max_files_per_trigger=1).awaitTermination()
    states = run_states(spark.createDataFrame(rows, RUN_EVENTS_SCHEMA))
    assert rows_as_multiset(log.health().collect()) == rows_as_multiset(stream_health(states).collect())
    latest, limit = max(row[4] for row in rows), dt.timedelta(minutes=90)
    late = {(s.batch_id, s.started_at) for s in states.collect()
            if s.started_at.astimezone(dt.timezone.utc) + limit < latest and (s.ended_at is None or s.ended_at > s.started_at + limit)}
    assert {(a.batch_id, a.started_at) for a in log.alerts().collect()} == late == standing(log.notices().collect())
    assert len(late) > 5


def test_events_brought_again_count_once(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    events = spark.createDataFrame(EVENTS, RUN_EVENTS_SCHEMA)
    for _ in range(2):
        log.append(events)
        log.compact()
    assert rows_as_multiset(log.states().collect()) == rows_as_multiset(run_states(events).collect())
    assert all(notice.change == "raised" for notice in log.notices().collect())


def test_only_touched_days_are_rewritten(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.append(spark.createDataFrame([event(1, "a", "started", 1), event(2, "b", "started", 30), event(3, "c", "started", 60)], RUN_EVENTS_SCHEMA))
    log.compact()
    before = log._manifest()[1]
    log.append(spark.createDataFrame([event(4, "a", "failed", 1.5, error="Timeout")], RUN_EVENTS_SCHEMA))
    log.compact()
    after = log._manifest()[1]
    assert {day for day in after if after[day] != before.get(day)} <= {"2026-05-01", "2026-05-03"} and after["2026-05-02"] == before["2026-05-02"]
