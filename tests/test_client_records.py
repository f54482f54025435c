"""Duplicate clients, client histories, and tables without personal details."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from casework.operators import duplicates, histories, histories_sql, modelling_sql, privacy, privacy_sql
from casework.operators.components import connected_components
from casework.plans import client_jobs
from casework.sources.tables import SPECS, load, load_many
from tests.conftest import assert_same

D = dt.date
SQL = {name.lower(): sql for module in (histories_sql, modelling_sql, privacy_sql) for name, sql in vars(module).items() if name.isupper() and hasattr(client_jobs, name.lower())}


@pytest.mark.parametrize("name", sorted(SQL))
def test_jobs_match_reference_sql(spark, small, odd, name):
    for folder in (small, odd):
        assert_same(getattr(client_jobs, name)(spark, folder), folder, SQL[name], ordered=False)


def frame(spark, name, rows):
    """Rows of table ``name`` from dicts; absent columns are NULL."""
    columns = SPECS[name].columns
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], SPECS[name].schema)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.fixture(scope="module")
def people():
    """Made-up client records: few names and birth dates, typing errors, shared and missing keys."""
    rng = random.Random(6)
    rows = []
    for client_id in rng.sample(range(1, 5000), 260):
        first, last = rng.choice(["Ana", "Zoë", "Li", "𝒜da"]), rng.choice(["Marsh", "Ostberg", "Ng", "Onyekachi", "Abara"])
        if rng.random() < 0.5:
            at = rng.randrange(len(last) + 1)
            last = last[:at] + rng.choice(["", "x", "é"]) + last[at + rng.choice([0, 1]):]
        rows.append({"client_id": client_id, "first_name": rng.choice([first, f" {first.lower()} ", "", first]), "last_name": last or None,
                     "dob": rng.choice([None, D(1900, 1, 1), *[D(1980, 1, day) for day in range(1, 9)]]), "is_active": rng.random() < 0.5,
                     "external_client_key": rng.choice([None, "", "  ", f"cr-{rng.randrange(150)}", f" CR-{rng.randrange(150)}﻿"]),
                     "gender": rng.choice([None, " ", "Female", "Other"]), "age": rng.choice([None, 30, 40])})
    return rows


def expected_groups(rows) -> dict[int, int]:
    clean = lambda text: (text or "").strip("  ﻿").upper()

    def match(a, b):
        if clean(a["external_client_key"]) and clean(a["external_client_key"]) == clean(b["external_client_key"]):
            return True
        names = [clean(r[f]) for r in (a, b) for f in ("first_name", "last_name")]
        return (a["dob"] == b["dob"] and a["dob"] not in (None, D(1900, 1, 1)) and all(names)
                and one_edit_apart(" ".join(names[:2]), " ".join(names[2:])))

    group = {r["client_id"]: r["client_id"] for r in rows}
    links = [(a["client_id"], b["client_id"]) for a, b in itertools.combinations(rows, 2) if match(a, b)]
    for _ in rows:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {c: g for c, g in group.items() if sum(x == g for x in group.values()) > 1}


def test_duplicate_groups_match_comparing_all_pairs(spark, people):
    got = duplicates.duplicate_client_groups(frame(spark, "client_profiles", people))
    expected = expected_groups(people)
    assert len(set(expected.values())) > 10
    assert {r.client_id: r.group_id for r in got.collect()} == expected and got.count() == len(expected)
    assert duplicates.duplicate_client_groups(frame(spark, "client_profiles", [])).collect() == []


def test_many_clients_with_one_birth_date(spark):
    rows = spark.range(1, 20001).select(F.col("id").alias("client_id"), F.lit(D(1990, 5, 5)).alias("dob"), F.lit("Ada").alias("first_name"),
                                        F.concat(F.lit("k"), F.md5(F.col("id").cast("string"))).alias("last_name"), F.lit(None).cast("string").alias("external_client_key"))
    twin = rows.where("client_id = 77").withColumn("client_id", F.lit(30000).cast("bigint")).withColumn("last_name", F.concat("last_name", F.lit("e")))
    assert [tuple(r) for r in duplicates.duplicate_client_groups(rows.union(twin)).orderBy("client_id").collect()] == [(77, 77), (30000, 77)]


def test_components_of_a_long_path_and_a_cycle(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 103), (103, 101), (101, 100), (7, 7), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 103: 100}


def test_merging_duplicates(spark):
    key = {"external_client_key": "CR-1", "is_active": False}
    tables = {
        "client_profiles": frame(spark, "client_profiles", [
            {"client_id": 5, "first_name": "\t", "last_name": "Old", "age": None, **key}, {"client_id": 9, "first_name": "Bo", "last_name": "New", "age": 44, **key},
            {"client_id": 12, "first_name": "Cy", "last_name": "", "age": 45, **key, "is_active": True}, {"client_id": 20, "first_name": "Di", "last_name": "Own", "is_active": True}]),
        "service_contacts": frame(spark, "service_contacts", [{"client_service_id": n, "client_id": c} for n, c in enumerate([5, 9, 9, 20, 777])]),
        "outcomes": frame(spark, "outcomes", [{"outcome_id": 1, "client_id": 12}]),
        "client_services": frame(spark, "client_services", [
            {"client_service_id": n, "client_id": c, "service_id": s, "staff_id": 1} for n, c, s in [(4, 9, 1), (2, 12, 1), (3, 5, 2), (6, 20, 1), (7, 20, 1)]])}
    clients, new = duplicates.merge_duplicate_clients(tables)
    assert {(r.client_id, r.first_name, r.last_name, r.age, r.is_active, r.n_records) for r in clients.collect()} == {
        (5, "Bo", "Old", 44, True, 3), (20, "Di", "Own", None, True, 1)}
    assert sorted(r.client_id for r in new["service_contacts"].collect()) == [5, 5, 5, 20, 777]
    assert [r.client_id for r in new["outcomes"].collect()] == [5]
    assert sorted((r.client_service_id, r.client_id) for r in new["client_services"].collect()) == [(2, 5), (3, 5), (6, 20), (7, 20)]


def test_no_contact_is_lost_in_a_merge(spark, small):
    merged = client_jobs.merge_duplicate_clients(spark, small).agg(F.sum("n_records"), F.sum("n_contacts"), F.sum("n_outcomes")).first()
    clients = load(spark, small, "client_profiles")
    known = lambda name: load(spark, small, name).join(clients, "client_id", "left_semi").count()
    assert tuple(merged) == (clients.count(), known("service_contacts"), known("outcomes"))


def test_sessions_on_the_bounds_of_an_interval(spark):
    days = [D(2024, 1, 1), D(2024, 2, 1), D(2024, 2, 1), D(2024, 3, 1)]
    outcomes = frame(spark, "outcomes", [{"outcome_id": n, "client_id": 1, "assessment_date": day, "outcome_score": n * n} for n, day in enumerate(days)])
    dates = [D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 2), D(2024, 2, 1), D(2024, 2, 2), D(2024, 3, 1), D(2024, 3, 2)]
    services = frame(spark, "services", [{"service_id": n, "service_date": day, "duration_minutes": 10} for n, day in enumerate(dates)])
    assigned = frame(spark, "client_services", [{"client_service_id": n, "client_id": 1, "service_id": n} for n in range(8)])
    got = histories.services_between_assessments(outcomes, frame(spark, "client_profiles", [{"client_id": 1}]), assigned, services)
    assert sorted((r.outcome_id, r.change_score, r.n_sessions, r.total_minutes) for r in got.collect()) == [(1, 1, 2, 20), (2, 3, 0, 0), (3, 5, 2, 20)]


def test_episodes_by_gap(spark, small):
    contacts, counts = load(spark, small, "service_contacts"), []
    for gap in (1, 30, 90, 400):
        episodes = histories.service_episodes(contacts, gap)
        counts.append(episodes.count())
        assert episodes.agg(F.sum("n_contacts")).first()[0] == contacts.count()
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1]
    with pytest.raises(ValueError):
        histories.service_episodes(contacts, 0)


def test_last_version_is_the_updated_client(spark, odd):
    from casework.operators.ingest import CLIENT_FIELDS, update_clients
    clients, requests = load_many(spark, odd, ["client_profiles", "api_requests"]).values()
    history = histories.client_profile_history(clients, requests)
    last = history.where("valid_to IS NULL").select("client_id", *CLIENT_FIELDS)
    updated = update_clients(requests, clients)[0].select("client_id", *CLIENT_FIELDS)
    assert last.exceptAll(updated).count() == updated.exceptAll(last).count() == 0
    gaps = history.groupBy("client_id").agg(F.max("version").alias("n"), F.count("*").alias("rows")).where("n <> rows")
    assert gaps.count() == 0


def test_past_clients_stay_anonymous(spark, odd):
    tables = load_many(spark, odd, ["client_profiles", "service_contacts", "outcomes", "client_services", "services", "api_requests"])
    report, new = privacy.anonymise_past_clients(tables, D(2026, 1, 1))
    assert report.agg(F.sum("cleared_notes") + F.sum("cleared_requests")).first()[0] > 0
    assert all(new[name].count() == tables[name].count() for name in new)
    again, _ = privacy.anonymise_past_clients(tables | new, D(2026, 1, 1))
    assert sorted(r.client_id for r in again.collect()) == sorted(r.client_id for r in report.collect())
    assert again.where("cleared_notes + cleared_requests > 0").count() == 0
    assert new["client_profiles"].join(report, "client_id").where("first_name || last_name <> '' OR dob IS NOT NULL").count() == 0


@pytest.mark.parametrize("k", [1, 2, 40, 100000])
def test_released_groups_are_large_enough(spark, small, k):
    released = client_jobs.research_release(spark, small, k)
    assert "client_id" not in released.columns
    assert released.groupBy(*privacy.TRAITS).count().where(F.col("count") < k).count() == 0
    assert load(spark, small, "client_profiles").count() - released.count() < k


def test_contacts_after_the_day_looked_at(spark):
    clients = frame(spark, "client_profiles", [{"client_id": n, "is_active": True, "enrollment_date": D(2025, 1, 1)} for n in (1, 2, 3)])
    contacts = frame(spark, "service_contacts", [
        {"client_service_id": n, "client_id": c, "service_date": day, "staff_id": staff} for n, (c, day, staff) in
        enumerate([(1, D(2025, 3, 1), 8), (1, D(2025, 3, 2), None), (1, D(2071, 1, 1), 9), (2, D(2025, 10, 3), 7), (3, D(2025, 10, 2), 7)])])
    listed = histories.follow_up_list(clients, contacts, D(2025, 12, 31), 90)
    assert sorted((r.client_id, r.days_since, r.last_staff_id) for r in listed.collect()) == [(1, 304, 8), (3, 90, 7)]
    waits = {r.days: (r.n_clients, r.n_served, round(r.share_served, 6)) for r in histories.waiting_times(clients, contacts, D(2025, 6, 1)).collect()}
    assert waits == {7: (3, 0, 0.0), 30: (3, 0, 0.0), 90: (3, 1, 0.333333), 365: (3, 1, 0.333333)}
