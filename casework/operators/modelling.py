"""Recorded contacts as sessions and assignments of the reporting model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.text import trim_ws
from casework.operators.requests import reason_of
from casework.sources.tables import SERVICE_TYPES, SPECS


def declared_type(label: Column | str) -> Column:
    """The declared session type that a label names, whatever its case and padding; NULL if none."""
    folded = F.lower(trim_ws(label))
    return F.coalesce(*[F.when(folded == name.lower(), F.lit(name)) for name in SERVICE_TYPES])


def build_reporting_model(contacts: DataFrame, catalog: DataFrame, clients: DataFrame, staff: DataFrame) -> DataFrame:
    """Each contact as one session with one assignment, or rejected with the first rule it breaks.

    A session's key is the contact's, moved up so that all are positive.
    """
    lowest = contacts.agg(F.min("client_service_id")).first()[0] or 0
    shift = max(0, 1 - lowest)
    low, high = SPECS["services"].ranges["duration_minutes"]
    # Contacts without a staff member get different numbers below all keys, so that they do not meet in one task.
    staff_key = F.coalesce("staff_id", -1 - F.monotonically_increasing_id())
    types = catalog.select("service_id", declared_type("service_type").alias("declared"))
    checked = (contacts.withColumn("staff_key", staff_key).join(types, "service_id", "left")
               .join(clients.select("client_id", F.lit(True).alias("client_known")), "client_id", "left")
               .join(staff.select(F.col("staff_id").alias("staff_key"), F.lit(True).alias("staff_known")), "staff_key", "left"))
    reason = reason_of(
        (F.col("declared").isNull(), "the service has no declared session type"),
        (~F.col("duration_minutes").between(low, high), f"the duration is not {low} to {high} minutes"),
        (F.col("client_known").isNull(), "unknown client_id"),
        (F.col("staff_id").isNull() | F.col("staff_known").isNull(), "no known staff member"))
    loaded = {"session_id": F.col("client_service_id") + shift, "client_id": F.col("client_id"), "staff_id": F.col("staff_id"),
              "service_type": F.col("declared"), "service_date": F.col("service_date"), "duration_minutes": F.col("duration_minutes")}
    return checked.withColumn("reason", reason).select(
        "client_service_id", F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("status"), "reason",
        *[F.when(F.col("reason").isNull(), value).alias(name) for name, value in loaded.items()])


def reporting_tables(result: DataFrame) -> dict[str, DataFrame]:
    """The sessions, their assignments and the rejected contacts of a :func:`build_reporting_model` result."""
    loaded = result.where("status = 'loaded'")
    return {"services": loaded.select(F.col("session_id").alias("service_id"), "service_type", "service_date", "duration_minutes"),
            "client_services": loaded.select("client_service_id", "client_id", F.col("session_id").alias("service_id"), "staff_id"),
            "rejected": result.where("status = 'rejected'").select("client_service_id", "reason")}
