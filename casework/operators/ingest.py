"""Validated ingest of clients and service contacts.

Each web-form submission of the request log becomes one row: ``accepted`` with
its typed fields, or ``rejected`` with a reason.  Validation follows the forms:
names are trimmed of Unicode white space, empty optional fields become NULL,
numbers may arrive as JSON integers or as digit strings, 0 counts as missing,
and dates must be real ``yyyy-MM-dd`` dates.  Accepted rows get consecutive keys
above the current maximum in request order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions.json_fields import (field_type, is_blank_or_null, is_object, iso_date, json_clean_string,
                                            json_integer, json_string)
from casework.operators import ids
from casework.operators import requests as rq
from casework.session import checkpointed

CLIENT_FIELDS = ["external_client_key", "first_name", "last_name", "dob", "gender", "housing_status"]
CONTACT_FIELDS = ["client_id", "program_id", "staff_id", "service_id", "service_date", "duration_minutes",
                  "notes_ref", "service_mode"]
CONTACT_TYPES = {"client_id": "long", "program_id": "long", "staff_id": "long", "service_id": "long",
                 "service_date": "date", "duration_minutes": "int", "notes_ref": "string",
                 "service_mode": "string"}
RECORDED_COLUMNS = ["request_id", "status", "reason", "client_service_id", *CONTACT_FIELDS]
#: A recorded request: its outcome and, if accepted, its contact.
RECORDED_SCHEMA = ("request_id long, status string, reason string, client_service_id long, "
                   + ", ".join(f"{name} {kind}" for name, kind in CONTACT_TYPES.items()))
CLIENT_TYPES = {"external_client_key": "string", "first_name": "string", "last_name": "string",
                "dob": "date", "gender": "string", "housing_status": "string"}


def _status_columns(reason: Column, fields: dict[str, str]) -> list[Column]:
    ok = reason.isNull()
    return ([F.when(ok, "accepted").otherwise("rejected").alias("status"), reason.alias("reason")]
            + [F.when(ok, F.col(f)).cast(t).alias(f) for f, t in fields.items()])


# Service contacts --------------------------------------------------------------------------------

def _positive(c: Column) -> Column:
    """The value unless it is 0 (a missing field on the form)."""
    return F.when(c != F.lit(0), c)


def parse_contact(v: Column) -> list[Column]:
    """Typed contact fields of a parsed body, plus ``_obj`` and ``_staff_bad`` flags."""
    staff_raw = json_integer(v, "staff_id")
    staff_blank = is_blank_or_null(v, "staff_id")
    date_text = json_string(v, "service_date")
    notes = json_string(v, "notes_ref")
    mode = json_string(v, "service_mode")
    return [
        is_object(v).alias("_obj"),
        _positive(json_integer(v, "client_id")).alias("client_id"),
        _positive(json_integer(v, "program_id")).alias("program_id"),
        _positive(json_integer(v, "service_id")).alias("service_id"),
        F.when(staff_blank, F.lit(None)).otherwise(_positive(staff_raw)).cast("long").alias("staff_id"),
        (~staff_blank & staff_raw.isNull()).alias("_staff_bad"),
        iso_date(date_text).alias("service_date"),
        _positive(json_integer(v, "duration_minutes")).try_cast("int").alias("duration_minutes"),
        F.when(notes != F.lit(""), notes).alias("notes_ref"),
        F.when(mode != F.lit(""), mode).alias("service_mode"),
    ]


def contact_reason() -> Column:
    """Why a parsed contact is rejected; NULL when it is valid."""
    return rq.reason_of(
        (~F.col("_obj"), "body is not a JSON object"),
        (F.col("client_id").isNull(), "client_id is missing or not an integer"),
        (F.col("program_id").isNull(), "program_id is missing or not an integer"),
        (F.col("service_id").isNull(), "service_id is missing or not an integer"),
        (F.col("service_date").isNull(), "service_date is missing or not a yyyy-MM-dd date"),
        (F.col("duration_minutes").isNull(), "duration_minutes is missing or not an integer"),
        (F.col("duration_minutes") < 1, "duration_minutes must be at least 1"),
        (F.col("_staff_bad"), "staff_id is not an integer"))


def append_contacts(requests: DataFrame) -> DataFrame:
    """Validate ``POST /api/data/add-service`` submissions into typed contact rows."""
    parsed = rq.route(requests, "POST", rq.ADD_SERVICE).select("request_id", *parse_contact(F.col("_v")))
    return parsed.select("request_id", *_status_columns(contact_reason(), CONTACT_TYPES))


def reference_reason(validated: DataFrame, clients: DataFrame, programs: DataFrame, catalog: DataFrame,
                     staff: DataFrame) -> DataFrame:
    """Add ``_ref_reason``: the first reference of an accepted contact that names no existing row.

    A missing reference is looked up as the request's own id, which spreads these rows over
    all tasks of the join; what that finds is not used.
    """
    def flag(df, col, parent, parent_col, name):
        keys = parent.select(F.col(parent_col).alias("_key")).distinct().withColumn(name, F.lit(True))
        return df.withColumn("_key", F.coalesce(col, "request_id")).join(keys, "_key", "left").drop("_key")
    out = flag(validated, "client_id", clients, "client_id", "_c_ok")
    out = flag(out, "program_id", programs, "program_id", "_p_ok")
    out = flag(out, "service_id", catalog, "service_id", "_s_ok")
    out = flag(out, "staff_id", staff, "staff_id", "_st_ok")
    reason = rq.reason_of(
        (F.col("_c_ok").isNull(), "unknown client_id"),
        (F.col("_p_ok").isNull(), "unknown program_id"),
        (F.col("_s_ok").isNull(), "unknown service_id"),
        (F.col("staff_id").isNotNull() & F.col("_st_ok").isNull(), "unknown staff_id"))
    return out.withColumn("_ref_reason", F.when(F.col("reason").isNull(), reason)).drop(
        "_c_ok", "_p_ok", "_s_ok", "_st_ok")


def record_contacts(requests: DataFrame, clients: DataFrame, programs: DataFrame, catalog: DataFrame,
                    staff: DataFrame, contacts: DataFrame, recorded: DataFrame | None = None) -> DataFrame:
    """Validate, check references and number contact submissions.

    ``recorded`` holds the outcome rows of earlier runs (this function's output);
    requests found there are left out, so only new outcomes are returned.  New
    accepted rows are numbered above the largest key in ``contacts`` and in ``recorded``.
    """
    validated = append_contacts(requests)
    if recorded is not None:
        validated = validated.join(recorded.select("request_id"), "request_id", "left_anti")
    checked = reference_reason(validated, clients, programs, catalog, staff)
    checked = checked.withColumn("reason", F.coalesce("reason", "_ref_reason")).drop("_ref_reason")
    # Parsed once: the accepted and the rejected rows both come from this copy.
    checked = checkpointed(checked)
    start = ids.max_key(contacts, "client_service_id")
    if recorded is not None:
        start = max(start, ids.max_key(recorded, "client_service_id"))
    accepted = ids.assign_ids(checked.where(F.col("reason").isNull()), "request_id", "client_service_id", start)
    rejected = checked.where(F.col("reason").isNotNull()).withColumn("client_service_id", F.lit(None).cast("long"))
    return accepted.unionByName(rejected).select(
        "request_id", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        "reason", "client_service_id",
        *[F.when(F.col("reason").isNull(), F.col(f)).cast(t).alias(f) for f, t in CONTACT_TYPES.items()])


def recorded_contact_rows(result: DataFrame) -> DataFrame:
    """The accepted outcome rows as rows of the contact table."""
    return (result.where(F.col("status") == "accepted")
            .select("client_service_id", "client_id", "program_id", "staff_id", "service_id", "service_date",
                    "duration_minutes", "notes_ref", "service_mode"))


def numbered_submissions(requests: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every distinct contact submission, valid or not, with a new consecutive key in request order."""
    incoming = rq.route(requests, "POST", rq.ADD_SERVICE).select("request_id")
    return ids.assign_ids(incoming, "request_id", "client_service_id",
                          ids.max_key(contacts, "client_service_id")).select("request_id", "client_service_id")


# Clients -------------------------------------------------------------------------------------------

def parse_client(v: Column) -> list[Column]:
    """Client fields of a parsed body: trimmed strings, empty as NULL, dob checked."""
    dob_text = json_clean_string(v, "dob")
    return [is_object(v).alias("_obj"),
            json_clean_string(v, "external_client_key").alias("external_client_key"),
            json_clean_string(v, "first_name").alias("first_name"),
            json_clean_string(v, "last_name").alias("last_name"),
            iso_date(dob_text).alias("dob"),
            (dob_text.isNotNull() & iso_date(dob_text).isNull()).alias("_dob_bad"),
            json_clean_string(v, "gender").alias("gender"),
            json_clean_string(v, "housing_status").alias("housing_status")]


def client_reason(require_key: bool) -> Column:
    checks = [(~F.col("_obj"), "body is not a JSON object")]
    if require_key:
        checks.append((F.col("external_client_key").isNull(), "external_client_key is required"))
    checks += [(F.col("first_name").isNull(), "first_name is required"),
               (F.col("last_name").isNull(), "last_name is required"),
               (F.col("_dob_bad"), "dob is not a yyyy-MM-dd date")]
    return rq.reason_of(*checks)


def validate_client_creates(requests: DataFrame, require_key: bool = False) -> DataFrame:
    """``POST /api/data/clients`` requests with typed fields and a reason when rejected."""
    parsed = rq.route(requests, "POST", rq.CLIENTS).select("request_id", *parse_client(F.col("_v")))
    return parsed.withColumn("reason", client_reason(require_key))


def append_clients(requests: DataFrame, clients: DataFrame, require_key: bool = False) -> DataFrame:
    """Validate client-creation requests; accepted ones become new active clients with new ids."""
    checked = checkpointed(validate_client_creates(requests, require_key))
    accepted = ids.assign_ids(checked.where(F.col("reason").isNull()), "request_id", "client_id",
                              ids.max_key(clients, "client_id"))
    rejected = checked.where(F.col("reason").isNotNull()).withColumn("client_id", F.lit(None).cast("long"))
    ok = F.col("reason").isNull()
    return (accepted.unionByName(rejected)
            .select("request_id", F.when(ok, "accepted").otherwise("rejected").alias("status"), "reason",
                    F.when(ok, F.col("client_id")).alias("client_id"),
                    *[F.when(ok, F.col(f)).cast(t).alias(f) for f, t in CLIENT_TYPES.items()],
                    F.when(ok, F.lit(True)).alias("is_active")))


def appended_clients(result: DataFrame, clients: DataFrame) -> DataFrame:
    """The client table with the accepted creations added (age and enrollment date unknown)."""
    new = (result.where(F.col("status") == "accepted")
           .select("client_id", *CLIENT_FIELDS, F.lit(None).cast("int").alias("age"),
                   F.lit(None).cast("date").alias("enrollment_date"), F.lit(True).alias("is_active")))
    return clients.unionByName(new.select(*clients.columns))


def validate_client_updates(requests: DataFrame, known_ids: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``PUT /api/data/clients/<id>`` requests with the target id and a reason when rejected.

    ``known_ids`` has ``client_id`` and, optionally, ``_since``: the request id from
    which that client exists (NULL for clients that were there before the log).
    ``keep`` names further columns of the log to carry along.
    """
    parsed = rq.client_update_route(requests).select(
        "request_id", *keep, F.col("_target").alias("client_id"), *parse_client(F.col("_v")))
    if "_since" not in known_ids.columns:
        known_ids = known_ids.withColumn("_since", F.lit(None).cast("long"))
    known = known_ids.select("client_id", "_since").withColumn("_known", F.lit(True))
    parsed = parsed.join(known, "client_id", "left")
    unknown = F.col("_known").isNull() | (F.col("_since").isNotNull() & (F.col("_since") >= F.col("request_id")))
    reason = rq.reason_of(
        (F.col("client_id").isNull(), "client id in the path is not a positive integer"),
        (unknown, "unknown client"),
        (~F.col("_obj"), "body is not a JSON object"),
        (F.col("external_client_key").isNull(), "external_client_key is required"),
        (F.col("first_name").isNull(), "first_name is required"),
        (F.col("last_name").isNull(), "last_name is required"),
        (F.col("_dob_bad"), "dob is not a yyyy-MM-dd date"))
    return parsed.withColumn("reason", reason)


def _apply_latest_updates(clients: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the six editable fields of each client by its valid update with the greatest request id."""
    latest = (updates.where(F.col("reason").isNull())
              .groupBy("client_id")
              .agg(F.max(F.struct("request_id", *CLIENT_FIELDS)).alias("_u")))
    joined = clients.join(latest, "client_id", "left")
    hit = F.col("_u").isNotNull()
    return joined.select(*[F.when(hit, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c) if c in CLIENT_FIELDS
                           else F.col(c) for c in clients.columns])


def update_clients(requests: DataFrame, clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply client edits: per client the last valid edit replaces all six editable fields.

    Returns the updated client table and the rejected requests with reasons.
    """
    updates = checkpointed(validate_client_updates(requests, clients.select("client_id")))
    rejected = updates.where(F.col("reason").isNotNull()).select("request_id", "reason")
    return _apply_latest_updates(clients, updates), rejected


def client_intake(requests: DataFrame, clients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply every client create and edit request of the log as one upsert, in arrival order.

    Creates are numbered first; an edit may name a client created by an earlier
    request.  Returns the new client table and the rejected requests with reasons.
    """
    creates = append_clients(requests, clients)
    table = appended_clients(creates, clients)
    created = creates.where(F.col("status") == "accepted").select("client_id", F.col("request_id").alias("_since"))
    known = (clients.select("client_id", F.lit(None).cast("long").alias("_since"))
             .unionByName(created))
    updates = checkpointed(validate_client_updates(requests, known))
    rejected = (creates.where(F.col("status") == "rejected").select("request_id", "reason")
                .unionByName(updates.where(F.col("reason").isNotNull()).select("request_id", "reason")))
    return _apply_latest_updates(table, updates), rejected
