"""Run reports over time against plain searches, on made-up runs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sourcehealth.operators._util import running
from sourcehealth.operators.timeline import concurrent_runs, schema_at_run_start
from sourcehealth.sources.tables import COLUMN_CATALOG_SCHEMA, read_contract

BASE = dt.datetime(2026, 4, 1, 20, tzinfo=dt.timezone.utc)


def minutes(count):
    return BASE + dt.timedelta(minutes=count)


def plain_overlaps(runs):
    """Every minute looked at by itself."""
    found = []
    for source in {run[0] for run in runs}:
        spans = [(a, (a + 120 if b is None else b)) for name, a, b in runs if name == source]
        stretch = None
        for minute in range(0, 3000):
            active = {i for i, (a, b) in enumerate(spans) if a <= minute < b}
            if len(active) > 1:
                stretch = stretch or [minute, set(), 0]
                stretch[1] |= active
                stretch[2] = max(stretch[2], len(active))
            elif stretch:
                found.append((source, minutes(stretch[0]), minutes(minute), len(stretch[1]), stretch[2]))
                stretch = None
    return sorted(found)


def test_overlaps_match_a_minute_by_minute_search(spark):
    rng = random.Random(11)
    runs = [("busy" if rng.random() < 0.8 else "quiet", start, rng.choice((None, start, *[start + rng.randrange(60)] * 6)))
            for start in (rng.randrange(2500) for _ in range(130))]
    rows = [(source, "running" if stop is None else "failed", minutes(start), None if stop is None else minutes(stop)) for source, start, stop in runs]
    states = spark.createDataFrame(rows, "source_name string, status string, started_at timestamp, ended_at timestamp")
    found = [(r[0], *(t.astimezone(dt.timezone.utc) for t in r[1:3]), *r[3:]) for r in concurrent_runs(states).collect()]
    assert sorted(found) == plain_overlaps(runs)
    assert concurrent_runs(states.limit(0)).collect() == []


def test_each_run_gets_the_last_capture_before_it(spark, sf_small):
    contract = read_contract(spark, sf_small)
    columns = [(c.ordinal_position, c.name, c.data_type, c.character_maximum_length, c.numeric_precision, c.numeric_scale, c.datetime_precision, c.is_nullable)
               for c in contract.columns]
    shapes = {"kept": columns, "shorter": columns[:-1], "renamed": [(*columns[0][:1], "pkid", *columns[0][2:]), *columns[1:]], "doubled": [*columns, columns[3]],
              "one twice, one missing": [*columns[:-1], columns[3]]}
    captures = [(1, 10, "a", "kept"), (2, 500, "a", "shorter"), (3, 500, "a", "kept"), (4, 2000, "a", "renamed"), (5, 4000, "a", "doubled"), (6, 0, "b", "one twice, one missing")]
    catalog = spark.createDataFrame([(number, minutes(at), source, "dbo", "orders", *column) for number, at, source, shape in captures for column in shapes[shape]],
                                    COLUMN_CATALOG_SCHEMA)
    runs = [(f"{source}{at}", source, minutes(at)) for source in ("a", "b", "c") for at in (0, 9, 10, 499, 500, 1999, 2000, 3999, 4000, 9000)]
    found = schema_at_run_start(spark.createDataFrame(runs, "batch_id string, source_name string, extraction_started_at timestamp").withColumn(
        "status", F.lit("failed")), catalog, contract)
    for row in found.collect():
        started = next(run[2] for run in runs if run[0] == row.batch_id)
        number, _, _, shape = max((c for c in captures if c[2] == row.source_name and minutes(c[1]) <= started), key=lambda c: (c[1], c[0]), default=(None,) * 4)
        assert (row.capture_id, row.schema_kept) == (number, shape and shape == "kept")
    assert found.count() == len(runs)


def test_running_sums_do_not_depend_on_the_periods(spark):
    rows = spark.range(200).select((F.col("id") % 3).alias("key"), "id", (F.col("id") * 7 % 11).alias("n"))
    totals = {}
    for row in rows.orderBy("id").collect():
        totals[row.id] = row.n + totals.get(row.id - 3, 0)
    for width in (1, 10, 1000):
        found = running(rows, "total", F.col("n"), ["key"], F.floor(F.col("id") / width), [F.col("id")])
        assert {r.id: r.total for r in found.collect()} == totals
