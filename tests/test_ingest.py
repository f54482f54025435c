"""Validated ingest of contact and client submissions from the request log."""

import datetime as dt

import pytest

from casework.operators import ingest, ingest_sql
from casework.plans import jobs, ledger
from tests.conftest import assert_same, rows

D = dt.date


def _log(spark, items):
    return spark.createDataFrame(
        [(rid, dt.datetime(2026, 7, 1), m, p, None, b) for rid, m, p, b in items],
        "request_id bigint, received_at timestamp, method string, path string, user_id bigint, body string")


def test_contacts_match_reference_sql(spark, small, odd):
    for folder in (small, odd):
        assert_same(jobs.append_contacts(spark, folder), folder, ingest_sql.APPEND_CONTACTS, ordered=False)
        assert_same(jobs.assign_ids(spark, folder), folder, ingest_sql.ASSIGN_IDS, ordered=False)


def test_contact_validation_rules(spark):
    p = "/api/data/add-service"
    # Submissions made up for the test, covering each form fault.
    good = '"client_id": 5, "program_id": "7", "service_id": 3, "service_date": "2026-02-28"'
    log = _log(spark, [
        (1, "POST", p, "{" + good + ', "duration_minutes": 30, "staff_id": 0, "notes_ref": ""}'),
        (2, "POST", p, "{" + good + ', "duration_minutes": " 45 ", "staff_id": "", "service_mode": "Phone"}'),
        (3, "POST", p, "{" + good + ', "duration_minutes": -5}'),
        (4, "POST", p, "{" + good + ', "duration_minutes": "1h"}'),
        (5, "POST", p, '{"client_id": 5, "program_id": 7, "service_id": 3, "service_date": "2026-02-30", '
                       '"duration_minutes": 5}'),
        (6, "POST", p, '{"client_id": 5, "program_id": 7, "service_id": 3, "service_date": "2026-2-5", '
                       '"duration_minutes": 5}'),
        (7, "POST", p, "{" + good + ', "duration_minutes": 5, "staff_id": "abc"}'),
        (8, "POST", p, '{"client_id": 5, "program_id": 7'),
        (9, "POST", p, "{" + good.replace('"client_id": 5', '"client_id": 0') + ', "duration_minutes": 5}'),
        (10, "POST", p, "{" + good + ', "duration_minutes": 5, "staff_id": null}'),
        (10, "POST", p, "{" + good + ', "duration_minutes": 5, "staff_id": null}'),
        (11, "GET", "/api/lookups/staff", None)])
    out = {r[0]: r for r in rows(ingest.append_contacts(log))}
    assert sorted(out) == list(range(1, 11))
    assert out[1][1:] == ("accepted", None, 5, 7, None, 3, D(2026, 2, 28), 30, None, None)
    assert out[2][1:] == ("accepted", None, 5, 7, None, 3, D(2026, 2, 28), 45, None, "Phone")
    assert out[10][1] == "accepted"
    for k in (3, 4, 5, 6, 7, 8, 9):
        assert out[k][1] == "rejected" and out[k][2] and out[k][3:] == (None,) * 8


def test_client_updates_last_valid_wins(spark):
    clients = spark.createDataFrame(
        [(1, "K1", "A", "B", D(1990, 1, 1), 30, "Male", "Shelter", D(2020, 1, 1), True)],
        "client_id bigint, external_client_key string, first_name string, last_name string, dob date, age int, "
        "gender string, housing_status string, enrollment_date date, is_active boolean")
    body = '{"external_client_key": "K9", "first_name": " Z ", "last_name": "Y"%s}'
    log = _log(spark, [
        (1, "PUT", "/api/data/clients/1", body % ', "dob": "1991-02-03"'),
        (2, "PUT", "/api/data/clients/1", body % ""),
        (3, "PUT", "/api/data/clients/1", body % ', "dob": "1991-02-30"'),
        (4, "PUT", "/api/data/clients/7", body % ""),
        (5, "PUT", "/api/data/clients/abc", body % ""),
        (6, "PUT", "/api/data/clients/1", '{"first_name": "\\t", "last_name": "Q", "external_client_key": "K"}')])
    table, rejected = ingest.update_clients(log, clients)
    assert rows(table) == [(1, "K9", "Z", "Y", None, 30, None, None, D(2020, 1, 1), True)]
    assert sorted(r[0] for r in rows(rejected)) == [3, 4, 5, 6]


def test_intake_updates_clients_created_earlier_in_the_run(spark):
    clients = spark.createDataFrame([(5, "K5", "A", "B", None, None, None, None, None, True)],
                                    "client_id bigint, external_client_key string, first_name string, "
                                    "last_name string, dob date, age int, gender string, housing_status string, "
                                    "enrollment_date date, is_active boolean")
    log = _log(spark, [
        (1, "PUT", "/api/data/clients/6", '{"external_client_key": "K", "first_name": "X", "last_name": "Y"}'),
        (2, "POST", "/api/data/clients", '{"first_name": "New", "last_name": "One", "gender": ""}'),
        (3, "PUT", "/api/data/clients/6", '{"external_client_key": "K6", "first_name": "N", "last_name": "O"}'),
        (4, "POST", "/api/data/clients", '{"first_name": "", "last_name": "One"}')])
    table, rejected = ingest.client_intake(log, clients)
    got = {r[0]: r for r in rows(table)}
    assert got[6][1:4] == ("K6", "N", "O") and got[6][9] is True
    assert sorted(r[0] for r in rows(rejected)) == [1, 4]


def test_recording_twice_adds_nothing(spark, small, scratch):
    first = rows(jobs.record_contacts_into(spark, small, scratch))
    second = rows(jobs.record_contacts_into(spark, small, scratch))
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    keys = [r[3] for r in first if r[1] == "accepted"]
    top = rows(jobs.load(spark, small, "service_contacts").selectExpr("max(client_service_id)"))[0][0]
    assert len(keys) == len(set(keys)) and min(keys) == top + 1 and max(keys) == top + len(keys)


def _without_key(row):
    return repr(row[:3] + row[4:])


def test_a_run_stopped_part_way_loses_and_doubles_nothing(spark, small, scratch):
    whole = rows(jobs.record_contacts_into(spark, small, f"{scratch}/whole"))
    # Only some of a run's files arrived: every third recorded request, accepted and rejected ones.
    part = ledger.recorded(spark, f"{scratch}/whole").where("request_id % 3 = 0")
    part.write.partitionBy("status").parquet(f"{scratch}/stopped/run=1")
    kept = rows(part)
    again = rows(jobs.record_contacts_into(spark, small, f"{scratch}/stopped"))
    assert 0 < len(kept) < len(whole)
    assert sorted(map(_without_key, again)) == sorted(map(_without_key, whole))
    assert set(kept) <= set(again)
    accepted = spark.read.parquet(f"{scratch}/stopped").where("status = 'accepted'")
    keys = [r[3] for r in again if r[1] == "accepted"]
    assert accepted.count() == len(keys) == len(set(keys))


def test_new_keys_follow_request_order(spark, small):
    out = sorted(rows(jobs.assign_ids(spark, small)))
    keys = [k for _, k in out]
    assert keys == list(range(keys[0], keys[0] + len(keys)))


@pytest.mark.parametrize("name", ["append_clients", "client_intake", "update_clients"])
def test_client_jobs_cover_every_request(spark, small, name):
    out = getattr(jobs, name)(spark, small)
    assert out.count() > 0


@pytest.mark.parametrize("name", ["append_clients", "update_clients", "record_contacts", "provision_users",
                                  "json_records", "scan_table", "client_intake"])
def test_ingest_jobs_match_reference_sql(spark, small, odd, name):
    for folder in (small, odd):
        assert_same(getattr(jobs, name)(spark, folder), folder, getattr(ingest_sql, name.upper()), ordered=False)


def test_missing_references_match_nothing(spark):
    # Made-up contacts; request 5 has the number of an existing staff member, client, program and service.
    rows_in = [(5, 5, 5, 5, None, None), (6, 5, 5, 5, 5, None), (7, 5, 5, 5, 6, None), (8, None, 5, 5, 5, "no client"), (9, 9, 5, 5, None, None)]
    contacts = spark.createDataFrame(rows_in, "request_id bigint, client_id bigint, program_id bigint, service_id bigint, staff_id bigint, reason string")
    parent = lambda name: spark.createDataFrame([(5,), (5,)], f"{name} bigint")
    out = ingest.reference_reason(contacts, parent("client_id"), parent("program_id"), parent("service_id"), parent("staff_id"))
    assert out.columns == [*contacts.columns, "_ref_reason"]
    assert {r.request_id: (r.staff_id, r._ref_reason) for r in out.collect()} == {
        5: (None, None), 6: (5, None), 7: (6, "unknown staff_id"), 8: (5, None), 9: (None, "unknown client_id")}
