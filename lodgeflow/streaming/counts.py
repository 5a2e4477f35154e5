"""Live listing counts kept by a stateful stream.

The state remembers the first arrival of every listing key. It is split by month
and by buckets of listings, so a batch reads and writes only the states of its own
lines, and each is handled as one small table. What leaves the state are changes of
counts, few enough to be added to a table of one row per area and month.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lodgeflow.functions.dates import month_start
from lodgeflow.operators.arrivals import require_keys, stage_listing_lines
from lodgeflow.operators.versions import VersionedTable
from lodgeflow.schemas import ACTIVE, LISTING_KEY
from lodgeflow.streaming.ingest import ARRIVAL_ORDER, scrape_stream

AREA = "listing_neighbourhood"
COUNTS = ["total_rows", "active_rows", "listings"]
SEEN = [*LISTING_KEY, AREA, "active", *ARRIVAL_ORDER]


def _stored(seen: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(seen, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _counts(seen: pd.DataFrame) -> pd.DataFrame:
    areas = seen.groupby(AREA)
    return pd.DataFrame({"total_rows": areas.size(), "active_rows": areas["active"].sum(), "listings": areas["listing_id"].nunique()})


def update_counts(key: tuple, lines: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new lines into the state of one month and bucket, and tell how its counts change.

    A line that arrived before the one known for its key takes its place, so the
    outcome does not depend on how lines are dealt into batches.
    """
    seen = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else pd.DataFrame(columns=SEEN)
    before = _counts(seen) if len(seen) else pd.DataFrame(columns=COUNTS)
    for more in lines:
        both = pd.concat([seen, more[SEEN]]) if len(seen) else more[SEEN]
        seen = both.sort_values(list(ARRIVAL_ORDER), kind="stable").drop_duplicates(list(LISTING_KEY))
    state.update((_stored(seen),))
    changes = _counts(seen).sub(before, fill_value=0)
    changes = changes[(changes != 0).any(axis=1)].astype("int64").rename_axis(AREA).reset_index()
    yield changes.assign(month=key[0])[[AREA, "month", *COUNTS]]


def count_changes(lines: DataFrame, buckets: int = 128) -> DataFrame:
    """How the counts of each area and month change with every micro-batch of the stream `lines`.

    `buckets` splits each month's state; with more than a few million listings a
    month, choose it so that a bucket has about ten thousand.
    """
    kept = require_keys(stage_listing_lines(lines, extra=ARRIVAL_ORDER)).select(
        month_start(F.to_date("scraped_date", "yyyy-MM-dd")).alias("month"),
        F.pmod(F.xxhash64("listing_id"), F.lit(buckets)).alias("bucket"),
        *LISTING_KEY,
        F.lower(AREA).alias(AREA),
        F.coalesce(F.col("has_availability") == ACTIVE, F.lit(False)).alias("active"),
        *ARRIVAL_ORDER,
    )
    return kept.groupBy("month", "bucket").applyInPandasWithState(
        update_counts,
        outputStructType=f"{AREA} string, month date, total_rows long, active_rows long, listings long",
        stateStructType="seen binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def counts_writer(store: VersionedTable, updates_path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function: adds a batch's changes to the counts and logs the rows that changed.

    It starts from the counts before the batch, so a batch that is replayed after a
    failure counts once.
    """

    def write(changes: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:08d}"
        changes = changes.persist()  # the state must be updated only once
        try:
            counts = store.read(before=tag)
            total = changes if counts is None else counts.unionByName(changes)
            total = total.groupBy(AREA, "month").agg(*[F.sum(c).alias(c) for c in COUNTS]).persist()
            store.write(total.where("total_rows > 0"), tag)
            marks = {"batch_id": F.lit(batch_id).cast("long"), "attempt_ns": F.lit(time.time_ns())}
            updated = total.join(changes.select(AREA, "month").distinct(), [AREA, "month"], "left_semi")
            updated.withColumns(marks).write.mode("append").parquet(updates_path)
            total.unpersist()
        finally:
            changes.unpersist()

    return write


def read_count_updates(spark: SparkSession, updates_path: str) -> DataFrame:
    """The logged updates, once per micro-batch even if a restart replayed it: its last attempt counts."""
    logged = spark.read.parquet(updates_path)
    last = logged.groupBy("batch_id").agg(F.max("attempt_ns").alias("attempt_ns"))
    return logged.join(last, ["batch_id", "attempt_ns"]).drop("attempt_ns")


def run_active_counts_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None, **settings) -> DataFrame:
    """Count everything that waits at `source`, in batches of `files_per_batch` files, and return the counts.

    State, counts and the log of updates are kept in `work_dir`; a later call goes on from there.
    """
    store = VersionedTable(spark, f"{work_dir}/active_counts")
    changes = count_changes(scrape_stream(spark, source, files_per_batch=files_per_batch), **settings)
    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(counts_writer(store, f"{work_dir}/active_count_updates"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read()
