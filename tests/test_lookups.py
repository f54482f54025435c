"""Pickers and client search."""

import pytest

from casework.functions import text
from casework.operators import lookups, lookups_sql
from casework.plans import jobs
from tests.conftest import assert_same, rows

CLIENT = ("client_id bigint, external_client_key string, first_name string, last_name string, dob date, age int, "
          "gender string, housing_status string, enrollment_date date, is_active boolean")


def _clients(spark, data):
    return spark.createDataFrame([(i, k, f, l, None, None, None, None, None, a) for i, k, f, l, a in data], CLIENT)


@pytest.mark.parametrize("name", ["active_programs", "active_staff", "list_services", "distinct_service_types",
                                  "search_clients"])
def test_lookups_match_reference_sql(spark, small, odd, name):
    for folder in (small, odd):
        assert_same(getattr(jobs, name)(spark, folder), folder, getattr(lookups_sql, name.upper()))


def test_batch_search_matches_reference_sql(spark, small):
    assert_same(jobs.search_clients_batch(spark, small), small, lookups_sql.SEARCH_CLIENTS_BATCH, ordered=False)


def test_search_ignores_case_and_accents_and_keeps_wildcards(spark):
    c = _clients(spark, [(1, "CR-1", "José", "Núñez", True), (2, None, "jose", "Smith", True),
                         (3, "CR-3", "Joe", "Doe", False), (4, "", "Ann", "50% Lee", True)])
    assert [r[0] for r in rows(lookups.search_clients(c, "  JOSE "))] == [1, 2]
    assert rows(lookups.search_clients(c, "   ")) == []
    assert [r[0] for r in rows(lookups.search_clients(c, "%"))] == [4, 1, 2]
    assert [r[0] for r in rows(lookups.search_clients(c, "j_se"))] == [1, 2]
    assert [r[0] for r in rows(lookups.search_clients(c, "50\\%"))] == [4]
    labels = [r[4] for r in rows(lookups.search_clients(c, "o"))]
    assert labels == ["Núñez, José (CR-1)", "Smith, jose"]


def test_search_ignores_accents_in_every_script(spark):
    # Made-up clients with Greek, Cyrillic and Thai names.
    c = _clients(spark, [(1, None, "Άννα", "Ελύτη", True), (2, None, "Ольга", "Ёлкина", True),
                         (3, None, "Андрей", "Попов", True), (4, None, "กี", "ก", True)])
    terms = {"αννα": [1], "ΕΛΥΤΗ": [1], "елкина": [2], "андреи": [], "กา": []}
    for term, found in terms.items():
        assert [r[0] for r in rows(lookups.search_clients(c, term))] == found, term
    batch = rows(lookups.search_clients_batch(c, spark.createDataFrame([(t,) for t in terms], "term string")))
    assert sorted((r[0], r[2]) for r in batch) == sorted((t, i) for t, found in terms.items() for i in found)


def test_folded_letters_are_equal_under_the_sorting_collation(spark):
    pairs = spark.createDataFrame(list(zip(text._FOLD_SRC, text._FOLD_DST)), "letter string, base string")
    assert rows(pairs.where(text.ci_ai("letter") != text.ci_ai("base"))) == []


def test_search_returns_at_most_twenty(spark):
    c = _clients(spark, [(i, f"K{i}", "Sam", f"Lee{i:02d}", True) for i in range(1, 22)])
    out = rows(lookups.search_clients(c, "sam"))
    assert [r[0] for r in out] == list(range(1, 21))


def test_batch_search_equals_single_searches(spark, small):
    clients = jobs.load(spark, small, "client_profiles")
    terms = spark.createDataFrame([("ar",), ("%",), ("e_a",), ("zz",), ("Jos",), ("cr-1",)], "term string")
    batch = rows(lookups.search_clients_batch(clients, terms))
    for (term,) in terms.collect():
        single = rows(lookups.search_clients(clients, term))
        got = sorted([r[1:] for r in batch if r[0] == term])
        assert got == [(i + 1,) + r for i, r in enumerate(single)]


def test_distinct_service_types_keeps_lowest_id(spark):
    cat = spark.createDataFrame([(3, "Referral"), (1, " referral "), (2, "   "), (4, "Intake")],
                                "service_id bigint, service_type string")
    assert rows(lookups.distinct_service_types(cat)) == [(4, "Intake"), (1, "referral")]


def test_batch_search_literal_and_wildcard_terms_equal_single_searches(spark):
    # Made-up clients: accents, a literal percent sign, an underscore and a line break in names.
    c = _clients(spark, [(1, "CR-1", "José", "Núñez", True), (2, None, "jose", "Smith", True),
                         (3, "CR-3", "Joe", "Doe", False), (4, "", "Ann", "50% Lee", True),
                         (5, "A_B", "Li\nna", "O'Brien", True), (6, "K6", None, None, True)])
    terms = spark.createDataFrame([("JOSE",), ("j_se",), ("50\\%",), ("%",), ("a\\_b",), ("i\nn",),
                                   ("o'b",), ("n%z",), ("q",)], "term string")
    batch = rows(lookups.search_clients_batch(c, terms))
    for (term,) in terms.collect():
        single = rows(lookups.search_clients(c, term))
        got = sorted([r[1:] for r in batch if r[0] == term])
        assert got == [(i + 1,) + r for i, r in enumerate(single)], term


def test_batch_search_limits_each_term_before_its_shuffle(spark, small):
    # Without broadcasts, as on large tables, each task keeps at most 20 matches per term before the
    # rows move to the term's partition, so a term that matches every client ships little.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        plan = jobs.search_clients_batch(spark, small)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "row_number(), 20, Partial" in plan and "row_number(), 20, Final" in plan


def test_batch_search_drops_index_rows_no_term_needs(spark):
    grams = spark.createDataFrame([(n, f"g{n}") for n in range(500)], "client_id bigint, _gram string")
    terms = spark.createDataFrame([("g7",), ("g7",), ("g99",), ("none",)], "_anchor string")
    left = {r.client_id for r in lookups._anchored(grams, terms).collect()}
    assert {7, 99} <= left and len(left) < 10
