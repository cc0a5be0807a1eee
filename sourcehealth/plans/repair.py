"""Repair of a staging table that has fallen behind its source.

Windows that overlap recover rows that arrive a little late. Rows that arrive
weeks late, failed windows and lost writes leave gaps that no later window
reads. A repair compares all of staging with all of the source up to the time
that staging has reached, loads what is missing as one batch, and reports what
only staging holds. Nothing staged is changed or removed, and the committed
watermark stays, since the next regular batch must start where the last ended.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcehealth.contract import Contract
from sourcehealth.functions.timetext import is_invalid_datetime_text, valid_text_or_null
from sourcehealth.operators.extraction import pin
from sourcehealth.plans.store import MonitoringStore
from sourcehealth.sources.tables import STAGED_RECORD_FIELDS

RECORD = [field.name for field in STAGED_RECORD_FIELDS]
MISSING, SURPLUS = "missing", "surplus"


def current_rows(staged: DataFrame, store: MonitoringStore) -> DataFrame:
    """The staging table as it stands: what ``staged`` holds and what committed repairs have added."""
    return staged.unionByName(store.committed("repaired_orders").select(*staged.columns))


def staging_differences(source: DataFrame, staged: DataFrame, contract: Contract) -> DataFrame:
    """Every distinct record that only one side holds, with ``difference``: 'missing' from staging, or 'surplus' there.

    Of the source only rows count that staging should hold by now: no datetime
    text is malformed, and the sync time is not later than the latest valid one
    staged.  Both sides are first compared by a digest of the record, so only
    digests are shuffled; whole records are read again for the few that differ.
    """
    reached = staged.agg(F.max(valid_text_or_null(contract.watermark))).first()[0]
    times = [is_invalid_datetime_text(F.col(f"`{column.name}`")) for column in contract.of_class("datetime")]
    # Valid texts have one width, so they compare like the times they name.
    due = source.where(reduce(and_, [~invalid for invalid in times]) & (F.col(contract.watermark) <= F.lit(reached)))
    # Without null fields, a null differs from every text; all else is written as it is.
    digest = F.sha2(F.to_json(F.struct(*RECORD)), 256)
    sides = [rows.select(*RECORD, digest.alias("digest"), F.lit(name).alias("difference")) for rows, name in ((due, MISSING), (staged, SURPLUS))]
    found = sides[0].select("digest", "difference").union(sides[1].select("digest", "difference")).groupBy("digest").agg(
        F.min("difference").alias("difference"), F.max("difference").alias("other")).where("difference = other").drop("other")
    return sides[0].union(sides[1]).join(found, ["digest", "difference"], "left_semi").dropDuplicates(["digest"]).select(*RECORD, "difference")


def repair_staging(source: DataFrame, staged: DataFrame, contract: Contract, store: MonitoringStore, source_name: str,
                   batch_id: str | None = None, clock=None) -> DataFrame:
    """Load all missing records into the store as one batch of ``source_name``; return the differences as they stood before.

    The batch is recorded in the ledger: its rows count once it has succeeded, a
    run that stops halfway leaves nothing visible, and the next one finds the same
    gaps.  A second repair thus finds nothing missing.  If nothing is missing, no
    batch is written.
    """
    now = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    contract.check_dataframe(source)
    rows = current_rows(staged, store)
    differences = pin(staging_differences(source, rows, contract))
    missing = differences.where(F.col("difference") == MISSING).drop("difference")
    count, first_id = missing.count(), (rows.agg(F.max("staged_id")).first()[0] or 0) + 1
    if not count:
        return differences
    started = now()
    run = {"batch_id": batch_id or str(uuid.uuid4()), "attempt_id": uuid.uuid4().hex, "source_name": source_name,
           "hash_contract_version": contract.version, "extraction_started_at": started, "created_at": started}
    store.append_event(run | {"event": "started", "event_at": started})
    try:
        added = missing.select((F.monotonically_increasing_id() + first_id).alias("staged_id"), "*", F.lit(run["batch_id"]).alias("batch_id"))
        store.write_batch("repaired_orders", added, attempt_id=run["attempt_id"])
    except Exception as error:
        store.finish(run | {"event": "failed", "event_at": now(), "extraction_ended_at": now(), "error_summary": type(error).__name__})
        raise
    store.finish(run | {"event": "succeeded", "event_at": now(), "extraction_ended_at": now(), "extracted_count": count, "loaded_count": count,
                        "duplicate_count": 0, "rejected_count": 0})
    return differences
