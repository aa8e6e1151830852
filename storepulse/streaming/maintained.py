"""Tables maintained by a stream, one committed version per micro-batch.

``foreachBatch`` may run a micro-batch again after a failure.  Every table a
batch writes is published with a run id that starts with the batch (epoch)
number, and the batch's state table is committed last; a batch whose state
commit already exists is skipped on replay.  Readers always see the state of
one whole batch: no answer is lost or counted twice across restarts.

Each version is written in full.  That keeps the jobs simple and equal to
their batch counterparts; a table format with row-level MERGE would let a
batch rewrite only the keys it touches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storepulse.session import shared_dir
from storepulse.sources import store
from storepulse.sources.tables import SCHEMAS, check_schema


def stream_root(spark: SparkSession, job: str, source: str, *settings: object) -> str:
    """Checkpoint and output folder of ``job`` reading ``source`` with the
    given settings; other settings give other tables."""
    digest = hashlib.sha1("\n".join([source, *map(repr, settings)]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/streams/{job}/{digest}"


def table_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table`` from ``source_dir`` with its declared schema: every
    file ``<table>*.parquet``, and every file in folders of such a name.
    Files are taken in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_table_files(source_dir, table))


def _table_files(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}*.parquet"


def check_source(spark: SparkSession, source_dir: str, table: str) -> None:
    """Reject a source whose files disagree with the declared schema."""
    path = _table_files(source_dir, table)
    check_schema(spark.read.parquet(path).schema, SCHEMAS[table], path)


def epoch_run_id(epoch: int) -> str:
    return f"e{epoch:012d}-" + datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def last_epoch(spark: SparkSession, root: str, state_table: str) -> int:
    run = store.latest_run(spark, root, state_table)
    return int(run[1:13]) if run else -1


def read_latest(spark: SparkSession, root: str, table: str, schema: T.StructType, state_table: str | None = None) -> DataFrame:
    """The newest version of ``table``, empty before the first one.

    With ``state_table``, versions of a batch whose state was never committed
    are passed over: a batch that stopped half-way and runs again starts from
    the tables of the last whole batch."""
    before = f"e{last_epoch(spark, root, state_table) + 1:012d}" if state_table else None
    run = store.latest_run(spark, root, table, before)
    if run is None:
        return spark.createDataFrame([], schema)
    return store.read_run(spark, root, table, run)


Merge = Callable[[DataFrame, DataFrame], DataFrame]
Derive = Callable[[DataFrame, DataFrame], dict[str, DataFrame]]


def maintain(
    spark: SparkSession,
    stream: DataFrame,
    root: str,
    state_table: str,
    state_schema: T.StructType,
    merge: Merge,
    derive: Derive,
    available_now: bool = True,
):
    """Run ``stream`` and keep its state and derived tables under ``root``.

    ``merge(previous_state, batch)`` gives the new state; ``derive(state,
    batch)`` gives the tables published with it, computed from the state as
    written so each is consistent with it (the batch tells which keys moved).  ``available_now`` processes what has
    arrived and stops; otherwise the query keeps running every minute.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        if epoch <= last_epoch(spark, root, state_table):
            return
        run_id = epoch_run_id(epoch)
        previous = read_latest(spark, root, state_table, state_schema)
        store.write_uncommitted(merge(previous, batch), root, state_table, run_id)
        written = store.read_run(spark, root, state_table, run_id)
        for name, df in derive(written, batch).items():
            store.replace_table(spark, df, root, name, run_id=run_id)
        store.commit(spark, root, state_table, run_id, written.count())

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
