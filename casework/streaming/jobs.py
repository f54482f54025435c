"""Continuously updated KPIs, caseloads, sign-in times and contact recording.

All streams read a table folder (or one Parquet file) as a file stream and
accept rows in any order and batching.  Contacts may be back-dated by months,
so no watermark drops late rows: exact distinct counts keep one state entry per
(month, client) or (program, month, client) pair through ``dropDuplicates``,
and the measures are streaming sums.  Each micro-batch hands the complete,
small result table to ``foreachBatch``, which publishes it as a new version, so
readers always find a complete result; versions that are no longer read may be
removed at any time.  The checkpoint makes restarts
resume where they stopped without losing or double-counting rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework.functions.numbers import minutes_to_hours_2dp
from casework.operators import requests as rq
from casework.plans import ledger
from casework.sources.tables import SPECS


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream from a folder of Parquet files, or from one Parquet file."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        # A file stream reads folders or globs; this glob matches exactly the one file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _publish(table: DataFrame, target: str, batch_id: int) -> None:
    """Write ``table`` to a folder of its own, then name that folder as the newest version.

    The name is one row in one file, so it appears at once and only after the table is complete.
    """
    version = uuid.uuid4().hex
    table.write.parquet(f"{target}/versions/{version}")
    (table.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(version).alias("version"))
     .coalesce(1).write.mode("append").parquet(f"{target}/published"))


def published(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result that a stream has published at ``target``."""
    newest = spark.read.parquet(f"{target}/published").agg(F.max_by("version", "batch_id")).first()[0]
    return spark.read.parquet(f"{target}/versions/{newest}")


def _start(frame: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _distinct_and_totals(contacts: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: exact distinct clients (first sightings), contacts and minutes, as streaming sums."""
    firsts = (contacts.dropDuplicates(keys + ["client_id"])
              .select(*keys, F.lit(1).alias("_new"), F.lit(0).alias("_one"), F.lit(0).cast("int").alias("_min")))
    every = contacts.select(*keys, F.lit(0).alias("_new"), F.lit(1).alias("_one"),
                            F.col("duration_minutes").alias("_min"))
    return (firsts.unionByName(every).groupBy(*keys)
            .agg(F.sum("_new").alias("_clients"), F.sum("_one").alias("_contacts"), F.sum("_min").alias("_minutes")))


def start_org_monthly(contacts: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep organisation-wide monthly KPIs published at ``target``; back-dated contacts update their month."""
    keyed = contacts.select(F.trunc("service_date", "month").alias("month_start"), "client_id", "duration_minutes")
    agg = _distinct_and_totals(keyed, ["month_start"])

    def write(batch: DataFrame, batch_id: int) -> None:
        table = batch.select("month_start", F.col("_clients").cast("long").alias("unique_clients_served"),
                             F.col("_contacts").cast("long").alias("total_service_contacts"),
                             minutes_to_hours_2dp(F.col("_minutes")).alias("total_hours"))
        _publish(table, target, batch_id)
    return _start(agg, "complete", write, checkpoint, available_now)


def start_program_monthly(contacts: DataFrame, programs: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep per-program monthly KPIs published at ``target``; contacts of unknown programs are left out."""
    known = programs.select("program_id", "program_name")
    keyed = (contacts.join(known.select("program_id"), "program_id")
             .select("program_id", F.trunc("service_date", "month").alias("month_start"), "client_id",
                     "duration_minutes"))
    agg = _distinct_and_totals(keyed, ["program_id", "month_start"])

    def write(batch: DataFrame, batch_id: int) -> None:
        table = (batch.join(known, "program_id")
                 .select("program_id", "program_name", "month_start",
                         F.col("_clients").cast("long").alias("unique_clients_served"),
                         F.col("_contacts").cast("long").alias("total_contacts"),
                         F.col("_minutes").cast("long").alias("total_minutes")))
        _publish(table, target, batch_id)
    return _start(agg, "complete", write, checkpoint, available_now)


def start_staff_caseload(contacts: DataFrame, staff: DataFrame, clients: DataFrame, target: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each active staff member's distinct active clients published at ``target``."""
    active_clients = clients.where(F.col("is_active")).select("client_id").distinct()
    pairs = (contacts.where(F.col("staff_id").isNotNull()).select("staff_id", "client_id")
             .join(active_clients, "client_id")
             .dropDuplicates(["staff_id", "client_id"]))
    loads = pairs.groupBy("staff_id").agg(F.count(F.lit(1)).alias("_n"))
    active_staff = staff.where(F.col("is_active")).select("staff_id", "full_name")

    def write(batch: DataFrame, batch_id: int) -> None:
        table = (active_staff.join(batch, "staff_id", "left")
                 .select("staff_id", "full_name", F.coalesce("_n", F.lit(0)).cast("long").alias("active_caseload")))
        _publish(table, target, batch_id)
    return _start(loads, "complete", write, checkpoint, available_now)


def start_last_login(requests: DataFrame, users: DataFrame, target: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the user table with forward-only last sign-in times published at ``target``."""
    latest = (requests.where((F.col("method") == F.lit("POST")) & (F.col("path") == F.lit(rq.LOGIN))
                             & F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.max("received_at").alias("_latest")))

    def write(batch: DataFrame, batch_id: int) -> None:
        moved = F.when(F.col("is_active") & F.col("_latest").isNotNull(),
                       F.greatest(F.col("last_login_at"), F.col("_latest"))).otherwise(F.col("last_login_at"))
        table = (users.join(batch, "user_id", "left")
                 .select(*[moved.alias(c) if c == "last_login_at" else F.col(c) for c in users.columns]))
        _publish(table, target, batch_id)
    return _start(latest, "complete", write, checkpoint, available_now)


def start_contact_recording(requests: DataFrame, clients: DataFrame, programs: DataFrame, catalog: DataFrame,
                            staff: DataFrame, contacts: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Record contact submissions as they arrive in the ledger at ``target``.

    Each micro-batch adds the requests that the ledger does not hold yet, numbered above
    every key in use, so repeated log rows and replayed batches add nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ledger.record(target, batch, clients, programs, catalog, staff, contacts)
    return _start(requests, "append", write, checkpoint, available_now)
