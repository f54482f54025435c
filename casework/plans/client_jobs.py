"""Runnable jobs over client records and their histories.

Like :mod:`casework.plans.jobs`, each takes a session and a folder of Parquet tables.
Tables that a job writes go to a fresh folder below the session's checkpoint directory,
or to ``target`` where a job takes one.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import duplicates, histories, modelling, privacy
from casework.session import fresh_dir, staged
from casework.sources import store
from casework.sources.tables import load, load_many

#: Day up to which waiting times and the follow-up list look.
AS_OF = dt.date(2026, 12, 31)
#: Clients without any date from this day on may be made anonymous.
CUTOFF = dt.date(2026, 1, 1)


def duplicate_client_groups(spark: SparkSession, source: str) -> DataFrame:
    return duplicates.duplicate_client_groups(load(spark, source, "client_profiles"))


def merge_duplicate_clients(spark: SparkSession, source: str) -> DataFrame:
    """Merge duplicate clients and move their rows; write the four new tables and count each client's rows."""
    tables = load_many(spark, source, ["client_profiles", "service_contacts", "outcomes", "client_services"])
    clients, moved = duplicates.merge_duplicate_clients(tables)
    out = fresh_dir(spark, "merge_duplicate_clients")
    clients = staged(clients, "merged-clients")
    for name, table in {"client_profiles": clients, **moved}.items():
        store.write_table(table, f"{out}/{name}", name)
    for name, count in (("service_contacts", "n_contacts"), ("outcomes", "n_outcomes"), ("client_services", "n_assignments")):
        rows = store.read_table(spark, f"{out}/{name}", name).groupBy("client_id").agg(F.count(F.lit(1)).alias(count))
        clients = clients.join(rows, "client_id", "left").withColumn(count, F.coalesce(count, F.lit(0)).cast("bigint"))
    return clients.select("client_id", "external_client_key", "first_name", "last_name", "dob", "gender", "housing_status", "age",
                          "enrollment_date", "is_active", "n_records", "n_contacts", "n_outcomes", "n_assignments")


def services_between_assessments(spark: SparkSession, source: str) -> DataFrame:
    return histories.services_between_assessments(
        *load_many(spark, source, ["outcomes", "client_profiles", "client_services", "services"]).values())


def service_episodes(spark: SparkSession, source: str, gap_days: int = 90) -> DataFrame:
    return histories.service_episodes(load(spark, source, "service_contacts"), gap_days)


def client_profile_history(spark: SparkSession, source: str) -> DataFrame:
    return histories.client_profile_history(*load_many(spark, source, ["client_profiles", "api_requests"]).values())


def housing_moves(spark: SparkSession, source: str) -> DataFrame:
    return histories.housing_moves(client_profile_history(spark, source))


def client_case_files(spark: SparkSession, source: str) -> DataFrame:
    """Write all case files ordered by client, so that reading one client's skips the other files and row groups."""
    tables = load_many(spark, source, ["client_profiles", "service_contacts", "service_catalog", "client_services", "services", "outcomes"])
    out = fresh_dir(spark, "client_case_files")
    (histories.client_case_files(*tables.values()).repartitionByRange("client_id", "position")
     .sortWithinPartitions("client_id", "position").write.parquet(out))
    return spark.read.parquet(out)


def waiting_times(spark: SparkSession, source: str, as_of: dt.date = AS_OF) -> DataFrame:
    return histories.waiting_times(*load_many(spark, source, ["client_profiles", "service_contacts"]).values(), as_of)


def follow_up_list(spark: SparkSession, source: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    return histories.follow_up_list(*load_many(spark, source, ["client_profiles", "service_contacts"]).values(), as_of, days)


def build_reporting_model_into(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace the sessions, assignments and rejected contacts at ``target``, all at once."""
    result = staged(modelling.build_reporting_model(
        *load_many(spark, source, ["service_contacts", "service_catalog", "client_profiles", "staff"]).values()), "sessions")
    store.publish_tables(modelling.reporting_tables(result), target)
    return result


def build_reporting_model(spark: SparkSession, source: str) -> DataFrame:
    return build_reporting_model_into(spark, source, fresh_dir(spark, "build_reporting_model"))


def anonymise_past_clients(spark: SparkSession, source: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Write the tables without past clients' details; return what was cleared for each."""
    tables = load_many(spark, source, ["client_profiles", "service_contacts", "outcomes", "client_services", "services", "api_requests"])
    report, new = privacy.anonymise_past_clients(tables, cutoff)
    out = fresh_dir(spark, "anonymise_past_clients")
    for name, table in new.items():
        store.write_table(table, f"{out}/{name}", name)
    return report


def research_release(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Write the release in an order that a secret number decides, and return it."""
    rows = privacy.research_release(*load_many(spark, source, ["client_profiles", "client_services", "outcomes"]).values(), k)
    secret = F.lit(secrets.token_hex(16))
    out = fresh_dir(spark, "research_release")
    rows.orderBy(F.sha2(F.concat_ws(":", secret, "client_id"), 256)).drop("client_id").write.parquet(out)
    return spark.read.parquet(out)
