"""Column rules, duplicate keys, dangling references, deletes and re-keying."""

import pytest

from pyspark.sql import functions as F

from casework.operators import integrity_sql
from casework.plans import jobs
from tests.conftest import assert_same, rows

CASES = ["check_columns", "check_unique", "check_references", "check_contact_references", "integrity_audit"]


@pytest.mark.parametrize("name", CASES)
def test_checks_match_reference_sql(spark, small, odd, name):
    for folder in (small, odd):
        assert_same(getattr(jobs, name)(spark, folder), folder, getattr(integrity_sql, name.upper()), ordered=False)


def test_key_conflicts_match_reference_sql(spark, small, odd):
    for folder in (small, odd):
        assert_same(jobs.client_key_conflicts(spark, folder), folder, integrity_sql.CLIENT_KEY_CONFLICTS)


def _tables(spark):
    clients = spark.createDataFrame(
        [(1, None, "A", "B", None, 17, "Male", "Shelter", None, True), (2, None, "C", "D", None, 18, "Other", "Housed",
                                                                        None, True),
         (3, None, "E", "F", None, 90, "Female", "Other", None, True), (4, None, "G", "H", None, 91, None, None, None,
                                                                         True)],
        "client_id bigint, external_client_key string, first_name string, last_name string, dob date, age int, "
        "gender string, housing_status string, enrollment_date date, is_active boolean")
    staff = spark.createDataFrame([(1, "S", "Clinician", None, True)],
                                  "staff_id bigint, full_name string, role string, hire_date date, is_active boolean")
    services = spark.createDataFrame([(1, "Referral", None, 4), (2, "Referral", None, 5), (3, "x", None, 480),
                                      (4, "Referral", None, 481)],
                                     "service_id bigint, service_type string, service_date date, duration_minutes int")
    outcomes = spark.createDataFrame([(1, 1, None, -1, None), (2, 2, None, 0, "n" * 256), (3, 3, None, 100, None),
                                      (4, 9, None, 101, None)],
                                     "outcome_id bigint, client_id bigint, assessment_date date, outcome_score int, "
                                     "notes string")
    assignments = spark.createDataFrame([(1, 1, 1, 1), (2, 1, 1, 1), (3, 2, 7, 1)],
                                        "client_service_id bigint, client_id bigint, service_id bigint, staff_id bigint")
    return {"client_profiles": clients, "staff": staff, "services": services, "outcomes": outcomes,
            "client_services": assignments}


def test_duplicate_submissions_match_reference_sql(spark, small, odd):
    for folder in (small, odd):
        assert_same(jobs.duplicate_contact_submissions(spark, folder), folder,
                    integrity_sql.DUPLICATE_CONTACT_SUBMISSIONS, ordered=False)
