"""Runnable jobs over a folder of Parquet tables.

Each function takes a session and a folder holding one ``<table>.parquet`` per
table, reads what it needs under the declared schemas and returns the result
DataFrame.  Jobs that also write (exports, rebuilds, ingests) put their output
in a fresh folder below the session's checkpoint directory and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from casework.operators import accounts, imports, ingest, integrity, kpis, lookups, reports, risk, stats
from casework.plans import ledger, pack
from casework.sources import csv_io, jdbc, json_lines
from casework.streaming import jobs as streams
from casework.session import table_path
from casework.session import fresh_dir
from casework.sources import store
from casework.sources.tables import REPORTING_TABLES, load, load_many


def _t(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [load(spark, source, n) for n in names]


# Reporting model -----------------------------------------------------------------------------

def service_delivery_detail(spark: SparkSession, source: str) -> DataFrame:
    cs, c, sv, st = _t(spark, source, "client_services", "client_profiles", "services", "staff")
    return reports.service_delivery_detail(cs, c, sv, st)


def services_per_client(spark: SparkSession, source: str) -> DataFrame:
    c, cs = _t(spark, source, "client_profiles", "client_services")
    return reports.services_per_client(c, cs)


def services_by_type(spark: SparkSession, source: str) -> DataFrame:
    cs, sv = _t(spark, source, "client_services", "services")
    return reports.services_by_type(cs, sv)


def services_by_staff_role(spark: SparkSession, source: str) -> DataFrame:
    cs, st = _t(spark, source, "client_services", "staff")
    return reports.services_by_staff_role(cs, st)


def monthly_utilization(spark: SparkSession, source: str) -> DataFrame:
    cs, sv = _t(spark, source, "client_services", "services")
    return reports.monthly_utilization(cs, sv)


def duration_by_service_type(spark: SparkSession, source: str) -> DataFrame:
    (sv,) = _t(spark, source, "services")
    return reports.duration_by_service_type(sv)


def outcome_by_housing_status(spark: SparkSession, source: str) -> DataFrame:
    c, o = _t(spark, source, "client_profiles", "outcomes")
    return reports.outcome_by_housing_status(c, o)


def latest_outcome(spark: SparkSession, source: str) -> DataFrame:
    c, o = _t(spark, source, "client_profiles", "outcomes")
    return reports.latest_outcome(c, o)


def declining_outcomes(spark: SparkSession, source: str) -> DataFrame:
    c, o = _t(spark, source, "client_profiles", "outcomes")
    return reports.declining_outcomes(c, o)


def client_summary(spark: SparkSession, source: str) -> DataFrame:
    c, cs, o = _t(spark, source, "client_profiles", "client_services", "outcomes")
    return reports.client_summary(c, cs, o)


# KPIs and dashboard --------------------------------------------------------------------------

def org_monthly(spark: SparkSession, source: str) -> DataFrame:
    (sc,) = _t(spark, source, "service_contacts")
    return kpis.org_monthly(sc)


def org_monthly_history(spark: SparkSession, source: str) -> DataFrame:
    (sc,) = _t(spark, source, "service_contacts")
    return kpis.org_monthly(sc, limit=None)


def program_monthly(spark: SparkSession, source: str) -> DataFrame:
    sc, p = _t(spark, source, "service_contacts", "programs")
    return kpis.program_monthly(sc, p)


def program_monthly_history(spark: SparkSession, source: str) -> DataFrame:
    sc, p = _t(spark, source, "service_contacts", "programs")
    return kpis.program_monthly(sc, p, limit=None)


def approx_program_monthly_clients(spark: SparkSession, source: str) -> DataFrame:
    sc, p = _t(spark, source, "service_contacts", "programs")
    return kpis.approx_program_monthly_clients(sc, p)


def service_mode_mix(spark: SparkSession, source: str) -> DataFrame:
    return kpis.service_mode_mix(load(spark, source, "service_contacts"))


def yearly_unduplicated_clients(spark: SparkSession, source: str) -> DataFrame:
    sc, c = _t(spark, source, "service_contacts", "client_profiles")
    return kpis.yearly_unduplicated_clients(sc, c)


def late_contact_report(spark: SparkSession, source: str) -> DataFrame:
    sc, receipts = _t(spark, source, "service_contacts", "contact_receipts")
    return kpis.late_contact_report(sc, receipts)


def staff_caseload(spark: SparkSession, source: str) -> DataFrame:
    sc, st, c = _t(spark, source, "service_contacts", "staff", "client_profiles")
    return kpis.staff_caseload(sc, st, c)


# The recent-caseload job looks back one quarter from the last day of 2026.
RECENT_AS_OF = dt.date(2026, 12, 31)
RECENT_DAYS = 90


def staff_caseload_recent(spark: SparkSession, source: str, as_of: dt.date = RECENT_AS_OF,
                          days: int = RECENT_DAYS) -> DataFrame:
    sc, st, c = _t(spark, source, "service_contacts", "staff", "client_profiles")
    return kpis.staff_caseload(sc, st, c, as_of=as_of, days=days)


def _dashboard_inputs(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    sc, p = _t(spark, source, "service_contacts", "programs")
    return kpis.org_monthly(sc), kpis.program_monthly(sc, p)


def filter_kpis(spark: SparkSession, source: str, month: dt.date | None = None,
                program: str | None = None, limit: int | None = kpis.SCREEN_ROWS) -> DataFrame:
    _, prog = _dashboard_inputs(spark, source)
    return kpis.filter_kpis(prog, month, program, limit)


def program_contact_rollup(spark: SparkSession, source: str,
                           month: dt.date | None = None) -> DataFrame:
    _, prog = _dashboard_inputs(spark, source)
    return kpis.program_contact_rollup(prog, month)


def org_trend(spark: SparkSession, source: str) -> DataFrame:
    org, _ = _dashboard_inputs(spark, source)
    return kpis.org_trend(org)


def headline_kpis(spark: SparkSession, source: str) -> DataFrame:
    org, prog = _dashboard_inputs(spark, source)
    return kpis.headline_kpis(org, prog)


def filter_options(spark: SparkSession, source: str) -> DataFrame:
    org, prog = _dashboard_inputs(spark, source)
    return kpis.filter_options(org, prog)


# Lookups and search --------------------------------------------------------------------------

def active_programs(spark: SparkSession, source: str) -> DataFrame:
    return lookups.active_programs(load(spark, source, "programs"))


def active_staff(spark: SparkSession, source: str) -> DataFrame:
    return lookups.active_staff(load(spark, source, "staff"))


def list_services(spark: SparkSession, source: str) -> DataFrame:
    return lookups.list_services(load(spark, source, "service_catalog"))


def distinct_service_types(spark: SparkSession, source: str) -> DataFrame:
    return lookups.distinct_service_types(load(spark, source, "service_catalog"))


# The default type-ahead term of the search job.
SEARCH_TERM = "ar"


def search_clients(spark: SparkSession, source: str, q: str = SEARCH_TERM) -> DataFrame:
    return lookups.search_clients(load(spark, source, "client_profiles"), q)


def search_clients_batch(spark: SparkSession, source: str) -> DataFrame:
    clients, reqs = _t(spark, source, "client_profiles", "api_requests")
    return lookups.search_clients_batch(clients, lookups.search_terms(reqs))


# Accounts ------------------------------------------------------------------------------------

def _with_roles(spark: SparkSession, source: str) -> DataFrame:
    users, links, roles = _t(spark, source, "app_users", "app_user_roles", "app_roles")
    return accounts.users_with_roles(users, links, roles)


def users_with_roles(spark: SparkSession, source: str) -> DataFrame:
    return _with_roles(spark, source)


def access_matrix(spark: SparkSession, source: str) -> DataFrame:
    return accounts.access_matrix(_with_roles(spark, source))


def request_access_audit(spark: SparkSession, source: str) -> DataFrame:
    return accounts.request_access_audit(load(spark, source, "api_requests"), _with_roles(spark, source))


def duplicate_emails(spark: SparkSession, source: str) -> DataFrame:
    return accounts.duplicate_emails(load(spark, source, "app_users"))


def apply_last_login(spark: SparkSession, source: str) -> DataFrame:
    users, reqs = _t(spark, source, "app_users", "api_requests")
    updated = accounts.apply_last_login(users, accounts.sign_ins(reqs))
    out = fresh_dir(spark, "apply_last_login")
    store.write_table(updated, f"{out}/app_users", "app_users")
    return store.read_table(spark, f"{out}/app_users", "app_users")


def provision_users(spark: SparkSession, source: str) -> DataFrame:
    users, links, roles, reqs = _t(spark, source, "app_users", "app_user_roles", "app_roles", "api_requests")
    out = fresh_dir(spark, "provision_users")
    store.write_table(accounts.provision_users(users, roles, reqs), f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    new_users, new_links = accounts.provisioned_tables(result, users, links, roles)
    store.write_table(new_users, f"{out}/app_users", "app_users")
    store.write_table(new_links, f"{out}/app_user_roles", "app_user_roles")
    store.write_table(result.where(F.col("status") == "rejected").select("request_id", "reason"),
                      f"{out}/rejected")
    return result


# Integrity -----------------------------------------------------------------------------------

def _reporting(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return load_many(spark, source, REPORTING_TABLES)


def check_columns(spark: SparkSession, source: str) -> DataFrame:
    return integrity.check_columns(_reporting(spark, source), REPORTING_TABLES)


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    return integrity.check_unique(_reporting(spark, source), REPORTING_TABLES)


def check_references(spark: SparkSession, source: str) -> DataFrame:
    return integrity.check_references(_reporting(spark, source), REPORTING_TABLES)


def check_contact_references(spark: SparkSession, source: str) -> DataFrame:
    sc, c, p, cat, st = _t(spark, source, "service_contacts", "client_profiles", "programs", "service_catalog",
                           "staff")
    return integrity.check_contact_references(sc, c, p, cat, st)


def duplicate_contact_submissions(spark: SparkSession, source: str) -> DataFrame:
    return integrity.duplicate_contact_submissions(load(spark, source, "service_contacts"))


def client_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    return integrity.client_key_conflicts(load(spark, source, "client_profiles"))


def integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    findings = integrity.integrity_audit(_reporting(spark, source), REPORTING_TABLES)
    out = fresh_dir(spark, "integrity_audit")
    store.write_table(findings, f"{out}/findings")
    return spark.read.parquet(f"{out}/findings")


def _write_tables(tables: dict[str, DataFrame], out: str) -> None:
    for name in REPORTING_TABLES:
        store.write_table(tables[name], f"{out}/{name}", name)


def delete_rows(spark: SparkSession, source: str, client_ids: DataFrame, service_ids: DataFrame) -> DataFrame:
    """Delete the given clients and sessions with referential actions; write the five new tables."""
    status, tables = integrity.delete_rows(_reporting(spark, source), client_ids, service_ids)
    out = fresh_dir(spark, "delete_rows")
    store.write_table(status, f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    _write_tables(tables, out)
    return status


def rekey_rows(spark: SparkSession, source: str, mapping: DataFrame) -> DataFrame:
    """Change client ids by ``mapping`` (old_id, new_id); write the rekeyed tables."""
    decisions, tables = integrity.rekey_rows(_reporting(spark, source), mapping)
    out = fresh_dir(spark, "rekey_rows")
    store.write_table(decisions, f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    _write_tables(tables, out)
    return decisions


# Column order of client tables returned by the client ingest jobs.
CLIENT_COLUMNS = ["client_id", "external_client_key", "first_name", "last_name", "dob", "gender",
                  "housing_status", "age", "enrollment_date", "is_active"]


# Ingest --------------------------------------------------------------------------------------

def append_contacts(spark: SparkSession, source: str) -> DataFrame:
    return ingest.append_contacts(load(spark, source, "api_requests"))


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    reqs, sc = _t(spark, source, "api_requests", "service_contacts")
    return ingest.numbered_submissions(reqs, sc)


def append_clients(spark: SparkSession, source: str) -> DataFrame:
    reqs, clients = _t(spark, source, "api_requests", "client_profiles")
    out = fresh_dir(spark, "append_clients")
    store.write_table(ingest.append_clients(reqs, clients), f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    store.write_table(ingest.appended_clients(result, clients), f"{out}/client_profiles", "client_profiles")
    store.write_table(result.where(F.col("status") == "rejected").select("request_id", "reason"),
                      f"{out}/rejected")
    return result


def update_clients(spark: SparkSession, source: str) -> DataFrame:
    reqs, clients = _t(spark, source, "api_requests", "client_profiles")
    table, rejected = ingest.update_clients(reqs, clients)
    out = fresh_dir(spark, "update_clients")
    store.write_table(table, f"{out}/client_profiles", "client_profiles")
    store.write_table(rejected, f"{out}/rejected")
    return store.read_table(spark, f"{out}/client_profiles", "client_profiles").select(*CLIENT_COLUMNS)


def client_intake(spark: SparkSession, source: str) -> DataFrame:
    reqs, clients = _t(spark, source, "api_requests", "client_profiles")
    table, rejected = ingest.client_intake(reqs, clients)
    out = fresh_dir(spark, "client_intake")
    store.write_table(table, f"{out}/client_profiles", "client_profiles")
    store.write_table(rejected, f"{out}/rejected")
    return store.read_table(spark, f"{out}/client_profiles", "client_profiles").select(*CLIENT_COLUMNS)


def record_contacts_into(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Record the log's contact submissions in the ledger at ``target``; rerunning adds nothing new.

    The full contact table is the source table plus the accepted rows.  Returns every
    recorded request.
    """
    ledger.record(target, *_t(spark, source, "api_requests", "client_profiles", "programs", "service_catalog",
                              "staff", "service_contacts"))
    return ledger.recorded(spark, target)


def record_contacts(spark: SparkSession, source: str) -> DataFrame:
    return record_contacts_into(spark, source, fresh_dir(spark, "record_contacts"))


# Sources, sinks and whole-table jobs ---------------------------------------------------------

def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """The contact table read under its declared schema."""
    return load(spark, source, "service_contacts")


def rebuild_tables(spark: SparkSession, source: str) -> DataFrame:
    return pack.rebuild_tables(spark, source, fresh_dir(spark, "rebuild_tables"))


def report_pack(spark: SparkSession, source: str) -> DataFrame:
    return pack.report_pack(spark, source, fresh_dir(spark, "report_pack"))


def dashboard_refresh(spark: SparkSession, source: str) -> DataFrame:
    return pack.dashboard_refresh(spark, source, fresh_dir(spark, "dashboard_refresh"))


def export_org_csv(spark: SparkSession, source: str) -> DataFrame:
    out = fresh_dir(spark, "export_org_csv")
    pack.export_org(kpis.org_monthly(load(spark, source, "service_contacts")), out)
    return csv_io.csv_lines(spark, out)


def export_program_csv(spark: SparkSession, source: str, month: dt.date | None = None,
                       program: str | None = None) -> DataFrame:
    out = fresh_dir(spark, "export_program_csv")
    _, prog = _dashboard_inputs(spark, source)
    pack.export_program(kpis.filter_kpis(prog, month, program, None), out)
    return csv_io.csv_lines(spark, out)


def json_records(spark: SparkSession, source: str) -> DataFrame:
    """Contact bodies as typed records, written as JSON Lines and read back under the same schema."""
    out = fresh_dir(spark, "json_records")
    json_lines.write_json(json_lines.contact_records(load(spark, source, "api_requests")), out)
    return json_lines.json_records(spark, out, json_lines.CONTACT_RECORD)


# Statistics and models -----------------------------------------------------------------------

def duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return stats.duration_quantiles(load(spark, source, "service_contacts"))


def outcome_score_quantiles(spark: SparkSession, source: str) -> DataFrame:
    o, c = _t(spark, source, "outcomes", "client_profiles")
    return stats.outcome_score_quantiles(o, c)


# Seed of the registered audit sample.
AUDIT_SEED = 20260101


def contact_audit_sample(spark: SparkSession, source: str, seed: int = AUDIT_SEED) -> DataFrame:
    return stats.contact_audit_sample(load(spark, source, "service_contacts"), seed)


def decline_risk_model(spark: SparkSession, source: str) -> DataFrame:
    o, c, cs, sv, sc = _t(spark, source, "outcomes", "client_profiles", "client_services", "services", "service_contacts")
    return risk.decline_risk(o, c, cs, sv, sc)


def refresh_program_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Store the program-month table, record the log's contacts, and upsert the months they touch."""
    sc, p = _t(spark, source, "service_contacts", "programs")
    out = fresh_dir(spark, "refresh_program_monthly")
    kpis.program_monthly(sc, p, limit=None).write.mode("overwrite").parquet(f"{out}/v0")
    recorded = record_contacts_into(spark, source, f"{out}/contacts")
    new_rows = ingest.recorded_contact_rows(recorded)
    stored = spark.read.parquet(f"{out}/v0")
    kpis.refresh_program_monthly(stored, sc, new_rows, p).write.mode("overwrite").parquet(f"{out}/v1")
    return spark.read.parquet(f"{out}/v1")


def program_client_sketches(spark: SparkSession, source: str) -> DataFrame:
    """Store client sketches per program and month, record the log's contacts, and merge in their clients."""
    sc, p = _t(spark, source, "service_contacts", "programs")
    out = fresh_dir(spark, "program_client_sketches")
    kpis.program_client_sketches(sc, p).write.parquet(f"{out}/v0")
    new_rows = ingest.recorded_contact_rows(record_contacts_into(spark, source, f"{out}/contacts"))
    merged = kpis.merged_client_sketches(spark.read.parquet(f"{out}/v0"), kpis.program_client_sketches(new_rows, p))
    merged.write.parquet(f"{out}/v1")
    return kpis.sketched_clients(spark.read.parquet(f"{out}/v1"))


# Streams -------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def stream_org_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Run the organisation KPI stream over the contact table until it is caught up."""
    target, ck = _stream_dirs(spark, "stream_org_monthly")
    contacts = streams.stream_table(spark, table_path(source, "service_contacts"), "service_contacts")
    streams.start_org_monthly(contacts, target, ck).awaitTermination()
    return streams.published(spark, target)


def stream_program_monthly(spark: SparkSession, source: str) -> DataFrame:
    target, ck = _stream_dirs(spark, "stream_program_monthly")
    contacts = streams.stream_table(spark, table_path(source, "service_contacts"), "service_contacts")
    streams.start_program_monthly(contacts, load(spark, source, "programs"), target, ck).awaitTermination()
    return streams.published(spark, target)


def stream_staff_caseload(spark: SparkSession, source: str) -> DataFrame:
    target, ck = _stream_dirs(spark, "stream_staff_caseload")
    contacts = streams.stream_table(spark, table_path(source, "service_contacts"), "service_contacts")
    st, c = _t(spark, source, "staff", "client_profiles")
    streams.start_staff_caseload(contacts, st, c, target, ck).awaitTermination()
    return streams.published(spark, target)


def stream_last_login(spark: SparkSession, source: str) -> DataFrame:
    target, ck = _stream_dirs(spark, "stream_last_login")
    reqs = streams.stream_table(spark, table_path(source, "api_requests"), "api_requests")
    streams.start_last_login(reqs, load(spark, source, "app_users"), target, ck).awaitTermination()
    return streams.published(spark, target)


def stream_contacts(spark: SparkSession, source: str) -> DataFrame:
    target, ck = _stream_dirs(spark, "stream_contacts")
    reqs = streams.stream_table(spark, table_path(source, "api_requests"), "api_requests")
    c, p, cat, st, sc = _t(spark, source, "client_profiles", "programs", "service_catalog", "staff",
                           "service_contacts")
    streams.start_contact_recording(reqs, c, p, cat, st, sc, target, ck).awaitTermination()
    return ledger.recorded(spark, target)


# File imports and relational extract -----------------------------------------------------------

def import_clients_csv(spark: SparkSession, source: str, csv_path: str) -> DataFrame:
    """Import a client CSV file; write the extended client table and the rejected lines."""
    clients = load(spark, source, "client_profiles")
    records = csv_io.read_csv_records(spark, csv_path, imports.CLIENT_LAYOUT)
    out = fresh_dir(spark, "import_clients_csv")
    store.write_table(imports.import_clients(records, clients), f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    new = (result.where(F.col("status") == "accepted")
           .select("client_id", *imports.CLIENT_LAYOUT, F.lit(None).cast("int").alias("age"),
                   F.lit(None).cast("date").alias("enrollment_date"), F.lit(True).alias("is_active")))
    store.write_table(clients.unionByName(new.select(*clients.columns)), f"{out}/client_profiles",
                      "client_profiles")
    store.write_table(result.where(F.col("status") == "rejected").select("line_no", "reason"), f"{out}/rejected")
    return result


def import_contacts_csv(spark: SparkSession, source: str, csv_path: str) -> DataFrame:
    """Import a contact CSV file; write the accepted contacts (numbered) and the rejected lines."""
    contacts = load(spark, source, "service_contacts")
    records = csv_io.read_csv_records(spark, csv_path, imports.CONTACT_LAYOUT)
    out = fresh_dir(spark, "import_contacts_csv")
    store.write_table(imports.import_contacts(records), f"{out}/result")
    result = spark.read.parquet(f"{out}/result")
    accepted = ids_for_import(result, contacts)
    store.write_table(accepted, f"{out}/appended", "service_contacts")
    store.write_table(result.where(F.col("status") == "rejected").select("line_no", "reason"), f"{out}/rejected")
    return result


def ids_for_import(result: DataFrame, contacts: DataFrame) -> DataFrame:
    """Accepted imported contacts as contact rows, numbered above the largest key in use."""
    from casework.operators import ids
    acc = result.where(F.col("status") == "accepted").withColumn("notes_ref", F.lit(None).cast("string"))
    return ids.assign_ids(acc, "line_no", "client_service_id", ids.max_key(contacts, "client_service_id"))


def read_jdbc(spark: SparkSession, url: str, table: str, partitions: int = 8) -> DataFrame:
    """Extract the client table from a relational database in parallel ranges of client_id."""
    return jdbc.read_jdbc(spark, url, table, "client_profiles", "client_id", partitions)
