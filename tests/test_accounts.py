"""Roles, access audits, duplicate emails, sign-ins and provisioning."""

import datetime as dt

import pytest

from casework.operators import accounts, accounts_sql
from casework.plans import jobs
from tests.conftest import assert_same, rows

CASES = {"users_with_roles": False, "access_matrix": False, "request_access_audit": False,
         "duplicate_emails": True, "apply_last_login": False}


@pytest.mark.parametrize("name", sorted(CASES))
def test_accounts_match_reference_sql(spark, small, odd, name):
    for folder in (small, odd):
        assert_same(getattr(jobs, name)(spark, folder), folder, getattr(accounts_sql, name.upper()),
                    ordered=CASES[name])


def _users(spark):
    return spark.createDataFrame(
        [(1, "a@x.org", "A", True, None), (2, " A@X.org", "B", True, None), (3, "c@x.org", "C", False, None)],
        "user_id bigint, email string, full_name string, is_active boolean, last_login_at timestamp")


def _roles(spark):
    return spark.createDataFrame([(1, "Admin"), (4, "Staff")], "role_id bigint, role_name string")


def test_user_without_roles_gets_only_open_resources(spark):
    links = spark.createDataFrame([(1, 4), (1, 4), (1, 9), (3, 1)], "user_id bigint, role_id bigint")
    wr = accounts.users_with_roles(_users(spark), links, _roles(spark))
    assert {r[0]: r[5] for r in rows(wr)} == {1: ("Staff",), 2: (), 3: ("Admin",)}
    allowed = {(r[0], r[1]) for r in rows(accounts.access_matrix(wr)) if r[2]}
    assert allowed == {(1, "update_client"), (1, "add_service"), (1, "lookups"), (1, "create_client"),
                       (2, "lookups"), (2, "create_client")}


def test_duplicate_emails_fold_case_and_space(spark):
    assert rows(accounts.duplicate_emails(_users(spark))) == [("a@x.org", 2, (1, 2))]


def test_provisioning_rejects_taken_and_repeated_emails(spark):
    # Registration requests made up for the test.
    reqs = spark.createDataFrame([
        (10, "POST", "/api/auth/register", '{"email": " NEW@x.org ", "full_name": "N"}'),
        (11, "POST", "/api/auth/register", '{"email": "new@X.org", "full_name": "M"}'),
        (12, "POST", "/api/auth/register", '{"email": "A@x.org", "full_name": "Z"}'),
        (13, "POST", "/api/auth/register", '{"email": "", "full_name": "Q"}'),
        (14, "POST", "/api/auth/register", '{"email": "late@x.org", "full_name": "L"'),
        (15, "POST", "/api/auth/register", '{"email": "ok@x.org", "full_name": "\\tO "}'),
        (15, "POST", "/api/auth/register", '{"email": "ok@x.org", "full_name": "\\tO "}')],
        "request_id bigint, method string, path string, body string").selectExpr(
        "request_id", "timestamp'2026-07-01 00:00:00' AS received_at", "method", "path",
        "CAST(NULL AS BIGINT) AS user_id", "body")
    out = {r[0]: r for r in rows(accounts.provision_users(_users(spark), _roles(spark), reqs))}
    assert out[10][1:] == ("accepted", None, 4, "NEW@x.org", "N", "Staff")
    assert out[15][1:] == ("accepted", None, 5, "ok@x.org", "O", "Staff")
    assert [out[k][1] for k in (11, 12, 13, 14)] == ["rejected"] * 4
    assert all(out[k][2] for k in (11, 12, 13, 14))
    with pytest.raises(ValueError):
        accounts.provision_users(_users(spark), _roles(spark).where("role_name <> 'Staff'"), reqs)


def test_last_login_moves_forward_only(spark):
    users = spark.createDataFrame(
        [(1, "a", "A", True, dt.datetime(2026, 8, 1)), (2, "b", "B", False, None), (3, "c", "C", True, None)],
        "user_id bigint, email string, full_name string, is_active boolean, last_login_at timestamp")
    logins = spark.createDataFrame([(1, dt.datetime(2026, 7, 1)), (2, dt.datetime(2026, 9, 1)),
                                    (3, dt.datetime(2026, 9, 2)), (3, dt.datetime(2026, 9, 1))],
                                   "user_id bigint, signed_in_at timestamp")
    out = {r[0]: r[4] for r in rows(accounts.apply_last_login(users, logins))}
    assert out == {1: dt.datetime(2026, 8, 1), 2: None, 3: dt.datetime(2026, 9, 2)}
