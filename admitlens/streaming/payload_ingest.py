"""Continuous ingestion of landed score API responses into a current score table.

Landed response files are read as a file stream.  Bodies are parsed (invalid
ones give no rows) and a streaming aggregation keeps, per trimmed record id,
the record of the latest ``fetched_at`` (ties to the greater ``fetch_id``) in
Spark's state store.  The state holds one entry per id and each micro-batch
touches only the ids it carries, so a batch costs what its rows cost, not
what the whole table costs.  Winners are kept even when their total is
invalid, so an older record arriving late can never take the place of a
newer invalid one; the clean view filters them.

In update mode every micro-batch emits the ids whose winner changed; they are
written to a change folder of that batch id (a replayed batch overwrites its
own folder).  The current table is the latest change per id, cleaned.
``compact`` folds the changes up to a batch into one snapshot, so reading the
current table costs the snapshot plus the changes after it.
Progress and state live in the stream checkpoint, so a stop and restart
neither loses nor duplicates anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitlens import schemas
from admitlens.operators import merge
from admitlens.sources import payloads
from admitlens.streaming.versioned_state import BatchVersions

# Keeps the record of every id on the executors' disks instead of in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PAYLOAD_SCHEMA = (
    "fetch_id bigint, school_id int, school_name string, request_year int, "
    "fetched_at timestamp, body string"
)
RECORD_COLUMNS = ["fetch_id", "fetched_at", *schemas.SCORE_COLUMN_NAMES]
RECORD_SCHEMA = "fetch_id bigint, fetched_at timestamp, " + ", ".join(f"{n} {t}" for n, t in schemas.SCORE_COLUMNS)


def winners(records: DataFrame) -> DataFrame:
    """Per trimmed id, the record of the latest fetch (a stateful aggregation when streaming)."""
    keyed = records.withColumn("id", F.trim("id"))
    best = F.max_by(F.struct(*RECORD_COLUMNS), F.struct("fetched_at", "fetch_id"))
    return keyed.groupBy("id").agg(best.alias("w")).select(*[F.col(f"w.{c}").alias(c) for c in RECORD_COLUMNS])


def start(spark: SparkSession, landing_dir: str, checkpoint_dir: str, changes_dir: str,
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream over ``landing_dir``; returns the running query.

    New streams keep their state in RocksDB; one started before with another
    state store goes on with that.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Redelivered copies cannot change a winner, so no separate dedup state is kept.
    records = payloads.parse_score_payloads(reader.parquet(landing_dir), dedupe=False)
    changes = BatchVersions(spark, changes_dir)
    writer = (
        winners(records).writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: changes.write(batch_id, df))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


COMPACTED = "_compacted"


def _winners(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Latest record per id over the newest compacted snapshot and the changes after it."""
    snapshots = BatchVersions(spark, f"{changes_dir.rstrip('/')}/{COMPACTED}")
    done = snapshots.committed()
    changes = BatchVersions(spark, changes_dir).read_all(RECORD_SCHEMA, after=done[-1] if done else None)
    rows = changes.drop("batch_id")
    if done:
        rows = snapshots.read(done[-1]).select(*RECORD_COLUMNS).unionByName(rows)
    return merge.latest_fetch_per_id(rows).select(*RECORD_COLUMNS)


def compact(spark: SparkSession, changes_dir: str) -> int | None:
    """Fold all committed changes into a snapshot; returns the last batch id it covers.

    Safe to run while the stream runs: it covers only committed batches, and
    readers keep using the previous snapshot until the new one is committed.
    """
    committed = BatchVersions(spark, changes_dir).committed()
    if not committed:
        return None
    upto = committed[-1]
    # Only changes up to ``upto`` may enter this snapshot.
    snapshots = BatchVersions(spark, f"{changes_dir.rstrip('/')}/{COMPACTED}")
    done = snapshots.committed()
    base = BatchVersions(spark, changes_dir).read_all(RECORD_SCHEMA, after=done[-1] if done else None)
    rows = base.where(F.col("batch_id") <= upto).drop("batch_id")
    if done:
        rows = snapshots.read(done[-1]).select(*RECORD_COLUMNS).unionByName(rows)
    snapshot = merge.latest_fetch_per_id(rows).select(*RECORD_COLUMNS)
    snapshots.write(upto, snapshot)
    return upto


def current_scores(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The current clean score records: the latest record per id, cleaned, total > 0."""
    return merge.clean_payload_records(_winners(spark, changes_dir)).select(*schemas.SCORE_COLUMN_NAMES)
