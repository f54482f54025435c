"""The reporting-model reports: utilisation, outcomes and client summaries.

Every report is a DataFrame-to-DataFrame function over the five reporting
tables.  Aggregations run before joins wherever the join would otherwise fan
out, and "latest assessment per client" uses a max over a (date, id) struct, a
partial aggregate that stays cheap however many assessments one client has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.numbers import rounded_mean_1dp
from casework.functions.ordering import domain_sort_keys
from casework.sources.tables import HOUSING_STATUSES, SERVICE_TYPES, STAFF_ROLES


def service_delivery_detail(client_services: DataFrame, clients: DataFrame, services: DataFrame,
                            staff: DataFrame) -> DataFrame:
    """One row per assignment whose client, session and staff member all exist."""
    cs = client_services.select("client_service_id", "client_id", "service_id", "staff_id")
    return (cs
            .join(clients.select("client_id", "housing_status"), "client_id")
            .join(services.select("service_id", "service_type", "service_date", "duration_minutes"),
                  "service_id")
            .join(staff.select("staff_id", F.col("role").alias("staff_role")), "staff_id")
            .select("client_service_id", "client_id", "housing_status", "service_type",
                    "service_date", "duration_minutes", "staff_role")
            .orderBy("service_date", "client_service_id"))


def _assignment_counts(client_services: DataFrame) -> DataFrame:
    return client_services.groupBy("client_id").agg(F.count(F.lit(1)).alias("total_services"))


def services_per_client(clients: DataFrame, client_services: DataFrame) -> DataFrame:
    """Every client with its number of assignments, zero included."""
    counts = _assignment_counts(client_services)
    return (clients.select("client_id", "housing_status")
            .join(counts, "client_id", "left")
            .select("client_id", "housing_status",
                    F.coalesce("total_services", F.lit(0)).cast("long").alias("total_services"))
            .orderBy(F.desc("total_services"), "client_id"))


def services_by_type(client_services: DataFrame, services: DataFrame) -> DataFrame:
    """Assignments per session type, busiest first, ties in declared type order."""
    per_service = client_services.groupBy("service_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_service.join(services.select("service_id", "service_type"), "service_id")
            .groupBy("service_type").agg(F.sum("n").cast("long").alias("total_services"))
            .orderBy(F.desc("total_services"), *domain_sort_keys("service_type", SERVICE_TYPES)))


def services_by_staff_role(client_services: DataFrame, staff: DataFrame) -> DataFrame:
    """Assignments per staff role, busiest first, ties in declared role order."""
    per_staff = client_services.groupBy("staff_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_staff.join(staff.select("staff_id", "role"), "staff_id")
            .groupBy("role").agg(F.sum("n").cast("long").alias("services_delivered"))
            .orderBy(F.desc("services_delivered"), *domain_sort_keys("role", STAFF_ROLES)))


def monthly_utilization(client_services: DataFrame, services: DataFrame) -> DataFrame:
    """Assignments per calendar month (``yyyy-MM``) of the session date."""
    per_service = client_services.groupBy("service_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_service.join(services.select("service_id", "service_date"), "service_id")
            .groupBy(F.date_format("service_date", "yyyy-MM").alias("year_month"))
            .agg(F.sum("n").cast("long").alias("total_services"))
            .orderBy("year_month"))


def duration_by_service_type(services: DataFrame) -> DataFrame:
    """Mean (one decimal, half away from zero), shortest and longest session per type."""
    return (services.groupBy("service_type")
            .agg(F.sum("duration_minutes").alias("_sum"), F.count("duration_minutes").alias("_n"),
                 F.min("duration_minutes").alias("min_minutes"),
                 F.max("duration_minutes").alias("max_minutes"))
            .select("service_type", rounded_mean_1dp(F.col("_sum"), F.col("_n")).alias("avg_minutes"),
                    "min_minutes", "max_minutes")
            .orderBy(F.desc("avg_minutes"), *domain_sort_keys("service_type", SERVICE_TYPES)))


def outcome_by_housing_status(clients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mean score and number of assessments per housing status, each assessment weighted once."""
    per_client = outcomes.groupBy("client_id").agg(F.sum("outcome_score").alias("s"),
                                                   F.count("outcome_score").alias("n"))
    return (per_client.join(clients.select("client_id", "housing_status"), "client_id")
            .groupBy("housing_status").agg(F.sum("s").alias("_sum"), F.sum("n").alias("_n"))
            .select("housing_status", rounded_mean_1dp(F.col("_sum"), F.col("_n")).alias("avg_outcome_score"),
                    F.col("_n").cast("long").alias("n_assessments"))
            .orderBy(F.desc("avg_outcome_score"), *domain_sort_keys("housing_status", HOUSING_STATUSES)))


def latest_assessments(outcomes: DataFrame) -> DataFrame:
    """Per client the latest assessment: greatest date, then greatest outcome_id."""
    latest = F.max(F.struct("assessment_date", "outcome_id", "outcome_score")).alias("l")
    return (outcomes.groupBy("client_id").agg(latest)
            .select("client_id", F.col("l.assessment_date").alias("latest_assessment_date"),
                    F.col("l.outcome_score").alias("latest_outcome_score")))


def latest_outcome(clients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each assessed client's latest assessment date and score, highest score first."""
    return (latest_assessments(outcomes)
            .join(clients.select("client_id", "housing_status"), "client_id")
            .select("client_id", "housing_status", "latest_assessment_date", "latest_outcome_score")
            .orderBy(F.desc("latest_outcome_score"), "client_id"))


def declining_outcomes(clients: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Clients whose latest score is below the one before it.

    The two newest assessments per client come from a ``row_number`` filter that
    Spark turns into a group limit applied before the shuffle, so a client with a
    long history never moves more than two rows per map task.
    """
    w = Window.partitionBy("client_id").orderBy(F.desc("assessment_date"), F.desc("outcome_id"))
    top2 = (outcomes.select("client_id", "assessment_date", "outcome_id", "outcome_score")
            .withColumn("rn", F.row_number().over(w)).where("rn <= 2"))
    pairs = (top2.groupBy("client_id")
             .agg(F.max(F.when(F.col("rn") == 1, F.col("outcome_score"))).alias("latest_score"),
                  F.max(F.when(F.col("rn") == 2, F.col("outcome_score"))).alias("previous_score"),
                  F.count(F.lit(1)).alias("k"))
             .where("k = 2"))
    return (pairs.join(clients.select("client_id", "housing_status"), "client_id")
            .select("client_id", "housing_status", "previous_score", "latest_score",
                    (F.col("latest_score").cast("long") - F.col("previous_score")).alias("change_score"))
            .where("change_score < 0")
            .orderBy("change_score", "client_id"))


def client_summary(clients: DataFrame, client_services: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every client with its assignment count and latest assessment score."""
    counts = _assignment_counts(client_services)
    latest = latest_assessments(outcomes).select("client_id", "latest_outcome_score")
    return (clients.select("client_id", "housing_status")
            .join(counts, "client_id", "left")
            .join(latest, "client_id", "left")
            .select("client_id", "housing_status",
                    F.coalesce("total_services", F.lit(0)).cast("long").alias("total_services"),
                    "latest_outcome_score")
            .orderBy(F.desc("total_services"), F.desc_nulls_last("latest_outcome_score"), "client_id"))


REPORTS = ["service_delivery_detail", "services_per_client", "services_by_type",
           "services_by_staff_role", "monthly_utilization", "duration_by_service_type",
           "outcome_by_housing_status", "latest_outcome", "declining_outcomes", "client_summary"]


def run_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All ten reports over the reporting tables, keyed by report name."""
    c, st, sv = tables["client_profiles"], tables["staff"], tables["services"]
    o, cs = tables["outcomes"], tables["client_services"]
    return {
        "service_delivery_detail": service_delivery_detail(cs, c, sv, st),
        "services_per_client": services_per_client(c, cs),
        "services_by_type": services_by_type(cs, sv),
        "services_by_staff_role": services_by_staff_role(cs, st),
        "monthly_utilization": monthly_utilization(cs, sv),
        "duration_by_service_type": duration_by_service_type(sv),
        "outcome_by_housing_status": outcome_by_housing_status(c, o),
        "latest_outcome": latest_outcome(c, o),
        "declining_outcomes": declining_outcomes(c, o),
        "client_summary": client_summary(c, cs, o),
    }
