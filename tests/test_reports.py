"""Reporting-model reports: hand-worked seed answers, edge cases and reference SQL."""

import datetime as dt

import pytest

from casework.operators import reports
from casework.plans import jobs
from tests.conftest import assert_same, rows

D = dt.date


@pytest.fixture(scope="module")
def visits(spark):
    """A few invented clients, sessions and assessments, with ties and an unserved client."""
    return {
        "client_profiles": spark.createDataFrame(
            [(11, "Shelter"), (12, "Permanent"), (13, "Shelter"), (14, None)], "client_id bigint, housing_status string"),
        "staff": spark.createDataFrame([(5, "Clinician"), (6, "Supervisor"), (7, "Clinician")], "staff_id bigint, role string"),
        "services": spark.createDataFrame(
            [(21, "Referral", D(2024, 3, 5), 30), (22, "Life Skills", D(2024, 2, 28), 45), (23, "Referral", D(2024, 3, 5), 35),
             (24, "Life Skills", D(2024, 4, 1), 45)],
            "service_id bigint, service_type string, service_date date, duration_minutes int"),
        "client_services": spark.createDataFrame(
            [(101, 11, 23, 5), (102, 12, 21, 6), (103, 11, 22, 7), (104, 13, 21, 5), (105, 11, 21, 7)],
            "client_service_id bigint, client_id bigint, service_id bigint, staff_id bigint"),
        "outcomes": spark.createDataFrame(
            [(1, 11, D(2024, 1, 10), 60), (2, 11, D(2024, 5, 2), 41), (3, 12, D(2024, 5, 2), 70), (4, 13, D(2024, 1, 1), 50),
             (5, 13, D(2024, 1, 1), 49), (6, 14, D(2024, 2, 2), 70)],
            "outcome_id bigint, client_id bigint, assessment_date date, outcome_score int")}


def test_all_reports_in_order(visits):
    r = reports.run_reports(visits)
    march = D(2024, 3, 5)
    assert rows(r["service_delivery_detail"]) == [
        (103, 11, "Shelter", "Life Skills", D(2024, 2, 28), 45, "Clinician"), (101, 11, "Shelter", "Referral", march, 35, "Clinician"),
        (102, 12, "Permanent", "Referral", march, 30, "Supervisor"), (104, 13, "Shelter", "Referral", march, 30, "Clinician"),
        (105, 11, "Shelter", "Referral", march, 30, "Clinician")]
    assert rows(r["services_per_client"]) == [(11, "Shelter", 3), (12, "Permanent", 1), (13, "Shelter", 1), (14, None, 0)]
    assert rows(r["services_by_type"]) == [("Referral", 4), ("Life Skills", 1)]
    assert rows(r["services_by_staff_role"]) == [("Clinician", 4), ("Supervisor", 1)]
    assert rows(r["monthly_utilization"]) == [("2024-02", 1), ("2024-03", 4)]
    assert rows(r["duration_by_service_type"]) == [("Life Skills", 45.0, 45, 45), ("Referral", 32.5, 30, 35)]
    assert rows(r["outcome_by_housing_status"]) == [("Permanent", 70.0, 1), (None, 70.0, 1), ("Shelter", 50.0, 4)]
    assert rows(r["latest_outcome"]) == [(12, "Permanent", D(2024, 5, 2), 70), (14, None, D(2024, 2, 2), 70),
                                         (13, "Shelter", D(2024, 1, 1), 49), (11, "Shelter", D(2024, 5, 2), 41)]
    assert rows(r["declining_outcomes"]) == [(11, "Shelter", 60, 41, -19), (13, "Shelter", 50, 49, -1)]
    assert rows(r["client_summary"]) == [(11, "Shelter", 3, 41), (12, "Permanent", 1, 70), (13, "Shelter", 1, 49), (14, None, 0, 70)]


def test_histories_ties_and_unserved_clients(spark):
    clients = spark.createDataFrame([(1, "Shelter"), (2, "Other"), (3, None), (4, "Unhoused")],
                                    "client_id bigint, housing_status string")
    outcomes = spark.createDataFrame([
        (1, 1, D(2024, 1, 1), 80),
        (2, 2, D(2024, 1, 1), 50), (3, 2, D(2024, 2, 1), 50),
        (4, 3, D(2024, 1, 1), 90), (5, 3, D(2024, 2, 1), 40), (6, 3, D(2024, 3, 1), 45),
        # Two assessments of client 4 on one date: the higher id is the later one.
        (8, 4, D(2024, 5, 1), 70), (7, 4, D(2024, 5, 1), 90), (9, 4, D(2024, 4, 1), 95)],
        "outcome_id bigint, client_id bigint, assessment_date date, outcome_score int")
    none = spark.createDataFrame([], "client_service_id bigint, client_id bigint, service_id bigint, staff_id bigint")
    assert rows(reports.declining_outcomes(clients, outcomes)) == [(4, "Unhoused", 90, 70, -20)]
    assert [(x[0], x[3]) for x in rows(reports.latest_outcome(clients, outcomes))] == [(1, 80), (4, 70), (2, 50), (3, 45)]
    summary = rows(reports.client_summary(clients.union(spark.createDataFrame([(5, "Other")], clients.schema)),
                                          none, outcomes))
    assert summary[-1] == (5, "Other", 0, None)


def test_mean_rounds_half_away_from_zero_exactly(spark):
    n_ones, n = 1249, 25000
    clients = spark.createDataFrame([(1, "Shelter")], "client_id bigint, housing_status string")
    outcomes = spark.range(n).selectExpr("id AS outcome_id", "1L AS client_id", "date'2024-01-01' AS assessment_date",
                                         f"CAST(CASE WHEN id < {n_ones} THEN 1 ELSE 0 END AS INT) AS outcome_score")
    assert rows(reports.outcome_by_housing_status(clients, outcomes)) == [("Shelter", 0.0, n)]


def test_counts_add_up(spark, small):
    total = rows(jobs.services_per_client(spark, small))
    by_month = rows(jobs.monthly_utilization(spark, small))
    summary = rows(jobs.client_summary(spark, small))
    assert sum(r[2] for r in total) == sum(r[2] for r in summary)
    assert sum(r[1] for r in by_month) > 0


def test_latest_per_client_uses_a_partial_aggregate(spark, small):
    plan = jobs.declining_outcomes(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
