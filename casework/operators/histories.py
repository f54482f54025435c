"""Dated histories of clients: assessments, sessions, contacts and profile edits.

A client may hold a large share of all contacts or sessions, so these are first reduced to
one row per client and day; a client's window is then no longer than the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.text import clean_text
from casework.functions.times import utc_date
from casework.operators.ingest import CLIENT_FIELDS, validate_client_updates
from casework.operators.sequence import neighbours, ranked_within

#: Days for which waiting times are given.
WAITING_DAYS = (7, 30, 90, 365)


def services_between_assessments(outcomes: DataFrame, clients: DataFrame, assignments: DataFrame, services: DataFrame) -> DataFrame:
    """Each assessment after a client's first, with its change in score and the sessions since the one before.

    Sessions dated after the previous assessment and up to this one count.  Their number is the
    difference of two running sums, so no session is paired with an assessment.
    """
    known = outcomes.join(clients.select("client_id"), "client_id", "left_semi")
    pairs = neighbours(known.select("outcome_id", "client_id", "assessment_date", "outcome_score"), "client_id",
                       ["assessment_date", "outcome_id"], ["assessment_date", "outcome_score"]).where("prev_assessment_date IS NOT NULL")
    sessions = (assignments.select("client_id", "service_id").join(services.select("service_id", "service_date", "duration_minutes"), "service_id")
                .select("client_id", F.col("service_date").alias("day"), F.lit(1).alias("sessions"), F.col("duration_minutes").alias("minutes")))
    assessed = known.select("client_id", F.col("assessment_date").alias("day"), F.lit(0).alias("sessions"), F.lit(0).alias("minutes"))
    days = sessions.unionByName(assessed).groupBy("client_id", "day").agg(F.sum("sessions").alias("sessions"), F.sum("minutes").alias("minutes"))
    so_far = Window.partitionBy("client_id").orderBy("day")
    sums = days.select("client_id", "day", F.sum("sessions").over(so_far).alias("sessions"), F.sum("minutes").over(so_far).alias("minutes"))
    until = sums.select("client_id", F.col("day").alias("assessment_date"), F.struct("sessions", "minutes").alias("until"))
    before = sums.select("client_id", F.col("day").alias("prev_assessment_date"), F.struct("sessions", "minutes").alias("before"))
    return (pairs.join(until, ["client_id", "assessment_date"]).join(before, ["client_id", "prev_assessment_date"])
            .select("outcome_id", "client_id", F.col("prev_assessment_date").alias("previous_date"), "assessment_date",
                    (F.col("outcome_score") - F.col("prev_outcome_score")).alias("change_score"),
                    (F.col("until.sessions") - F.col("before.sessions")).alias("n_sessions"),
                    (F.col("until.minutes") - F.col("before.minutes")).alias("total_minutes")))


def service_episodes(contacts: DataFrame, gap_days: int = 90) -> DataFrame:
    """Each client's episodes: contacts of which none is more than ``gap_days`` days after the one before."""
    if gap_days < 1:
        raise ValueError("gap_days must be positive")
    days = contacts.groupBy("client_id", "service_date").agg(
        F.count("*").alias("n"), F.collect_set("program_id").alias("programs"), F.sum("duration_minutes").alias("minutes"))
    by_date = Window.partitionBy("client_id").orderBy("service_date")
    starts = F.coalesce(F.date_diff("service_date", F.lag("service_date").over(by_date)) > gap_days, F.lit(True))
    numbered = (days.withColumn("starts", starts.cast("int"))
                .withColumn("episode", F.sum("starts").over(by_date)))
    return (numbered.groupBy("client_id", "episode")
            .agg(F.min("service_date").alias("start_date"), F.max("service_date").alias("end_date"), F.sum("n").alias("n_contacts"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("programs")))).cast("bigint").alias("n_programs"),
                 F.sum("minutes").alias("total_minutes"))
            .drop("episode"))


def client_profile_history(clients: DataFrame, requests: DataFrame) -> DataFrame:
    """Every client's dated profile versions: the stored row, then each valid edit that changes a field.

    ``valid_from`` never goes back, also when the log's times do.
    """
    edits = (validate_client_updates(requests, clients.select("client_id"), keep=("received_at", "user_id")).where("reason IS NULL")
             .select("client_id", "request_id", "received_at", "user_id", F.struct(*CLIENT_FIELDS).alias("profile")))
    stored = clients.select("client_id", F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("timestamp").alias("received_at"),
                            F.lit(None).cast("bigint").alias("user_id"), F.struct(*CLIENT_FIELDS).alias("profile"))
    in_order = Window.partitionBy("client_id").orderBy("request_id")  # the stored row has no request and comes first
    changed = F.col("request_id").isNull() | ~F.col("profile").eqNullSafe(F.col("before"))
    versions = (stored.unionByName(edits).withColumn("before", F.lag("profile").over(in_order)).where(changed)
                .withColumn("version", F.row_number().over(in_order))
                .withColumn("valid_from", F.max("received_at").over(in_order)))
    return versions.select("client_id", "version", *[F.col(f"profile.{c}").alias(c) for c in CLIENT_FIELDS], "valid_from",
                           F.lead("valid_from").over(in_order).alias("valid_to"), F.col("user_id").alias("changed_by"))


def housing_moves(history: DataFrame) -> DataFrame:
    """Moves from one housing status to another per month, from the versions of :func:`client_profile_history`."""
    status = F.lower(clean_text("housing_status"))
    by_version = Window.partitionBy("client_id").orderBy("version")
    moves = (history.select("client_id", "version", "valid_from", status.alias("to_status")).where("to_status IS NOT NULL")
             .withColumn("from_status", F.lag("to_status").over(by_version)).where("from_status <> to_status"))
    return (moves.groupBy(F.trunc(utc_date("valid_from"), "month").alias("month_start"), "from_status", "to_status")
            .agg(F.count("*").alias("n_moves"), F.count_distinct("client_id").alias("n_clients")))


def client_case_files(clients: DataFrame, contacts: DataFrame, catalog: DataFrame, assignments: DataFrame, services: DataFrame,
                      outcomes: DataFrame) -> DataFrame:
    """All contacts, sessions and assessments of known clients, numbered by date within each client."""
    def entries(rows: DataFrame, kind: str, source_id: str, date: str, label: str, staff: Column, minutes: Column, score: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(source_id).alias("source_id"), "client_id", F.col(date).alias("entry_date"),
                           F.col(label).alias("label"), staff.cast("bigint").alias("staff_id"), minutes.cast("int").alias("minutes"),
                           score.cast("int").alias("score"))

    none = F.lit(None)
    sessions = assignments.join(services, "service_id")
    both = (entries(contacts.join(catalog, "service_id", "left"), "contact", "client_service_id", "service_date", "service_type",
                    F.col("staff_id"), F.col("duration_minutes"), none)
            .unionByName(entries(sessions, "session", "client_service_id", "service_date", "service_type",
                                 F.col("staff_id"), F.col("duration_minutes"), none))
            .unionByName(entries(outcomes, "assessment", "outcome_id", "assessment_date", "notes", none, none, F.col("outcome_score")))
            .join(clients.select("client_id"), "client_id", "left_semi"))
    return ranked_within(both, "client_id", ["entry_date", "kind", "source_id"], "position").select(
        "kind", "source_id", "client_id", "position", "entry_date", "label", "staff_id", "minutes", "score")


def waiting_times(clients: DataFrame, contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """Clients per year of enrolment, those served within some days, and the Kaplan-Meier estimate of their share.

    The estimate counts clients who still wait for as long as they have waited.
    """
    enrolled = clients.where(F.col("enrollment_date") <= F.lit(as_of)).select("client_id", "enrollment_date")
    days = contacts.where(F.col("service_date") <= F.lit(as_of)).select("client_id", "service_date").distinct()
    first = (days.join(enrolled, "client_id").where("service_date >= enrollment_date")
             .groupBy("client_id").agg(F.min("service_date").alias("first_date")))
    waits = enrolled.join(first, "client_id", "left").select(
        F.year("enrollment_date").alias("enrollment_year"), F.col("first_date").isNotNull().cast("int").alias("served"),
        F.date_diff(F.coalesce("first_date", F.lit(as_of)), "enrollment_date").alias("wait"))
    per_day = waits.groupBy("enrollment_year", "wait").agg(F.count("*").alias("n"), F.sum("served").alias("served"))
    year = Window.partitionBy("enrollment_year")
    at_risk = F.sum("n").over(year.orderBy(F.desc("wait")))
    steps = (per_day.withColumn("at_risk", at_risk).groupBy("enrollment_year")
             .agg(F.sum("n").alias("n_clients"), F.collect_list(F.struct("wait", "served", "at_risk")).alias("steps")))
    within = F.filter("steps", lambda step: step["wait"] <= F.col("days"))
    unserved = F.aggregate(F.array_sort(within), F.lit(1.0), lambda left, step: left * (1 - step["served"] / step["at_risk"]))
    return (steps.select("*", F.explode(F.array(*map(F.lit, WAITING_DAYS))).alias("days"))
            .select("enrollment_year", "days", "n_clients",
                    F.aggregate(within, F.lit(0).cast("bigint"), lambda total, step: total + step["served"]).alias("n_served"),
                    (1 - unserved).alias("share_served")))


def follow_up_list(clients: DataFrame, contacts: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Active clients without a contact in the last ``days`` days, with the date and staff member of their latest."""
    if days < 1:
        raise ValueError("days must be positive")
    latest = contacts.where(F.col("service_date") <= F.lit(as_of)).groupBy("client_id").agg(
        F.max("service_date").alias("last_contact_date"),
        F.max(F.when(F.col("staff_id").isNotNull(), F.struct("service_date", "client_service_id", "staff_id"))).alias("seen"))
    since = F.date_diff(F.lit(as_of), "last_contact_date")
    return (clients.where("is_active").join(latest, "client_id", "left").where(since.isNull() | (since >= days))
            .select("client_id", "first_name", "last_name", "last_contact_date", since.alias("days_since"),
                    F.col("seen.staff_id").alias("last_staff_id")))
