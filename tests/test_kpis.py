"""Monthly KPIs and dashboard tables: reference SQL, limits and edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casework.operators import kpis, kpis_sql
from casework.plans import jobs
from casework.sources.tables import load
from tests.conftest import assert_same, rows

D = dt.date
CONTACT = ("client_service_id bigint, client_id bigint, program_id bigint, staff_id bigint, service_id bigint, "
           "service_date date, duration_minutes int, notes_ref string, service_mode string")

CASES = {
    "org_monthly": kpis_sql.ORG_MONTHLY, "org_monthly_history": kpis_sql.ORG_MONTHLY_HISTORY,
    "program_monthly": kpis_sql.PROGRAM_MONTHLY, "program_monthly_history": kpis_sql.PROGRAM_MONTHLY_HISTORY,
    "staff_caseload": kpis_sql.STAFF_CASELOAD, "staff_caseload_recent": kpis_sql.STAFF_CASELOAD_RECENT,
    "filter_kpis": kpis_sql.FILTER_KPIS_SCREEN, "program_contact_rollup": kpis_sql.PROGRAM_CONTACT_ROLLUP,
    "org_trend": kpis_sql.ORG_TREND, "headline_kpis": kpis_sql.HEADLINE_KPIS,
    "service_mode_mix": kpis_sql.SERVICE_MODE_MIX, "late_contact_report": kpis_sql.LATE_CONTACT_REPORT,
    "yearly_unduplicated_clients": kpis_sql.YEARLY_UNDUPLICATED_CLIENTS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_kpis_match_reference_sql(spark, small, odd, name):
    for folder in (small, odd):
        assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])


def test_filter_options_match_reference_sql(spark, small):
    assert_same(jobs.filter_options(spark, small), small, kpis_sql.FILTER_OPTIONS, ordered=False)


def _contacts(spark, data):
    return spark.createDataFrame([(i + 1, c, p, s, 1, d, m, None, None) for i, (c, p, s, d, m) in enumerate(data)],
                                 CONTACT)


def test_org_months_capped_newest_first_without_filling_gaps(spark):
    data = []
    for k in range(26):
        if k == 10:
            continue  # a month without contacts
        y, m = divmod(k, 12)
        data.append((1 + k % 3, 1, 1, D(2024 + y, m + 1, 5), 61))
    data.append((1, 2, 1, D(2024, 1, 20), 60))  # one client in two programs in one month
    org = rows(kpis.org_monthly(_contacts(spark, data)))
    assert len(org) == 24 and org[0][0] == D(2026, 2, 1) and D(2024, 11, 1) not in [r[0] for r in org]
    hist = rows(kpis.org_monthly(_contacts(spark, data), limit=None))
    assert hist[-1] == (D(2024, 1, 1), 1, 2, 2.02)


def test_headline_with_no_contacts_is_one_row(spark):
    empty = spark.createDataFrame([], CONTACT)
    programs = spark.createDataFrame([(1, "A", True)], "program_id bigint, program_name string, is_active boolean")
    out = rows(kpis.headline_kpis(kpis.org_monthly(empty), kpis.program_monthly(empty, programs)))
    assert out == [(None, None, None, None, 0)]


def test_rollup_and_options_treat_missing_names(spark):
    programs = spark.createDataFrame([(1, None, True), (2, "", True), (3, "B", False), (4, " B", True)],
                                     "program_id bigint, program_name string, is_active boolean")
    data = [(1, 1, 1, D(2025, 1, 2), 10), (2, 2, 1, D(2025, 1, 3), 10), (3, 3, 1, D(2025, 2, 3), 10),
            (4, 4, None, D(2025, 2, 4), 10), (5, 99, 1, D(2025, 2, 4), 10)]
    prog = kpis.program_monthly(_contacts(spark, data), programs)
    assert rows(kpis.program_contact_rollup(prog)) == [(" B", 1), ("B", 1), ("Unknown", 2)]
    assert rows(kpis.program_contact_rollup(prog, D(2025, 1, 1))) == [("Unknown", 2)]
    head = rows(kpis.headline_kpis(kpis.org_monthly(_contacts(spark, data)), prog))
    assert head[0][0] == D(2025, 2, 1) and head[0][4] == 2
    opts = rows(kpis.filter_options(kpis.org_monthly(_contacts(spark, data)), prog))
    assert sorted(opts) == sorted([("month", "2025-02-01", 1), ("month", "2025-01-01", 2),
                                   ("program", " B", 1), ("program", "B", 2)])


def test_caseload_counts_active_clients_only(spark):
    staff = spark.createDataFrame([(1, "Ann", True), (2, "Bob", True), (3, "Cy", False)],
                                  "staff_id bigint, full_name string, is_active boolean")
    clients = spark.createDataFrame([(10, True), (11, False)], "client_id bigint, is_active boolean")
    data = [(10, 1, 1, D(2025, 1, 1), 5), (10, 1, 1, D(2025, 1, 2), 5), (11, 1, 1, D(2025, 1, 1), 5),
            (12, 1, 1, D(2025, 1, 1), 5), (10, 1, None, D(2025, 1, 1), 5), (10, 1, 3, D(2025, 1, 1), 5)]
    assert rows(kpis.staff_caseload(_contacts(spark, data), staff, clients)) == [(1, "Ann", 1), (2, "Bob", 0)]
    recent = kpis.staff_caseload(_contacts(spark, data), staff, clients, as_of=D(2025, 1, 1), days=1)
    assert rows(recent) == [(1, "Ann", 1), (2, "Bob", 0)]


def test_approximate_clients_stay_within_bounds(spark, small):
    approx = {(r[0], r[2]): r for r in rows(jobs.approx_program_monthly_clients(spark, small))}
    exact = {(r[0], r[2]): r for r in rows(jobs.program_monthly_history(spark, small))}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a[4:] == e[4:] and 1 <= a[3] <= a[4]
        assert abs(a[3] - e[3]) <= max(2, 0.05 * e[3])


def test_approximate_clients_hold_for_large_groups(spark):
    # 120,000 contacts of 60,000 clients in one program-month, far past the sketch's exact list form,
    # plus a month where every contact is by one client.
    big = spark.range(120_000).select(
        F.col("id").alias("client_service_id"), (F.col("id") % 60_000).alias("client_id"),
        F.lit(1).cast("long").alias("program_id"), F.lit(None).cast("long").alias("staff_id"),
        F.lit(1).cast("long").alias("service_id"), F.lit(D(2025, 3, 9)).alias("service_date"),
        F.lit(5).alias("duration_minutes"), F.lit(None).cast("string").alias("notes_ref"),
        F.lit(None).cast("string").alias("service_mode"))
    one = _contacts(spark, [(7, 1, None, D(2025, 4, 1), 5), (7, 1, None, D(2025, 4, 2), 5)])
    programs = spark.createDataFrame([(1, "Housing")], "program_id bigint, program_name string")
    got = {r[2]: r for r in rows(kpis.approx_program_monthly_clients(big.unionByName(one), programs))}
    assert got[D(2025, 3, 1)][4:] == (120_000, 600_000)
    assert abs(got[D(2025, 3, 1)][3] - 60_000) <= 0.05 * 60_000
    assert got[D(2025, 4, 1)][3] == 1


def test_refresh_matches_reference_sql(spark, small, odd):
    for folder in (small, odd):
        assert_same(jobs.refresh_program_monthly(spark, folder), folder, kpis_sql.REFRESH_PROGRAM_MONTHLY)


def test_refresh_recomputes_touched_months_and_keeps_the_rest(spark):
    programs = spark.createDataFrame([(1, "Housing"), (2, "Food")], "program_id bigint, program_name string")
    old = _contacts(spark, [(10, 1, None, D(2025, 1, 5), 30), (11, 1, None, D(2025, 2, 5), 20),
                            (12, 2, None, D(2025, 1, 9), 10)])
    stored = kpis.program_monthly(old, programs, limit=None)
    # An untouched stored row keeps its value even when it no longer matches the contacts.
    stored = stored.withColumn("total_minutes", F.when(F.col("month_start") == F.lit(D(2025, 2, 1)), F.lit(999))
                               .otherwise(F.col("total_minutes")).cast("long"))
    new = _contacts(spark, [(10, 1, None, D(2025, 1, 20), 15), (13, 1, None, D(2025, 1, 21), 5)])
    got = rows(kpis.refresh_program_monthly(stored, old, new, programs))
    assert got == [(1, "Housing", D(2025, 2, 1), 1, 1, 999), (2, "Food", D(2025, 1, 1), 1, 1, 10),
                   (1, "Housing", D(2025, 1, 1), 2, 3, 50)]
    nothing = new.where(F.lit(False))
    assert rows(kpis.refresh_program_monthly(stored, old, nothing, programs)) == rows(stored.orderBy(
        F.desc("month_start"), "program_name", "program_id"))


def test_refreshed_sketches_match_all_contacts(spark, small):
    from casework.operators.ingest import recorded_contact_rows
    got = jobs.program_client_sketches(spark, small)
    contacts, programs = load(spark, small, "service_contacts"), load(spark, small, "programs")
    added = recorded_contact_rows(jobs.record_contacts(spark, small)).select(*contacts.columns)
    exact = kpis.program_monthly(contacts.unionByName(added), programs, limit=None)
    both = got.join(exact, ["program_id", "month_start"], "full")
    off = F.abs(F.col("approx_clients_served") - F.col("unique_clients_served"))
    assert both.where(F.coalesce(off > F.greatest(F.lit(2), 0.05 * F.col("unique_clients_served")), F.lit(True))).count() == 0
    served = contacts.unionByName(added).join(programs, "program_id", "left_semi").select("client_id").distinct().count()
    merged = got.agg(F.hll_sketch_estimate(F.hll_union_agg("client_sketch"))).first()[0]
    assert abs(merged - served) <= max(2, 0.05 * served)


def test_sketches_of_new_months_and_known_clients(spark):
    programs = spark.createDataFrame([(1, "A", True)], "program_id bigint, program_name string, is_active boolean")
    old = kpis.program_client_sketches(_contacts(spark, [(c, 1, 1, D(2024, 1, 5), 10) for c in range(50)]), programs)
    new = kpis.program_client_sketches(_contacts(spark, [(c, 1, 1, D(2024, m, 9), 10) for c in range(40, 60) for m in (1, 2)] + [(5, 99, 1, D(2024, 1, 1), 10)]), programs)
    got = kpis.sketched_clients(kpis.merged_client_sketches(old, new))
    assert {(r.month_start, r.approx_clients_served) for r in got.collect()} == {(D(2024, 1, 1), 60), (D(2024, 2, 1), 20)}
