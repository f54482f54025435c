"""Exact and near duplicates against plain comparisons of small tables."""

import random

import pytest

from casework.operators.components import connected_components
from casework.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from casework.llm.near_dedup import PARITY, Shingler, near_duplicates, parity, without_near_duplicates

SHAPE = "doc_id bigint, text string, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, short, empty and NULL ones, and a repeated row."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows, number = [], 0
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 60, 120]))]
        for edits in (0, 0, 1, 2, 4, 8):
            text = list(base)
            for _ in range(min(edits, len(text) // 4)):
                text[rng.randrange(len(text))] = word()
            rows.append((number, " ".join(text), "x"))
            number += 1
    rows += [(900, None, None), (901, "", None), (902, " \n", None), (903, "One TWO\tthree four", None), (904, "one two three  four", None),
             (905, "same", None), (905, "same", None), (None, "same", None)]
    return spark.createDataFrame(rows, SHAPE)


def test_exact_copies_keep_the_largest_id(docs):
    rows, texts = exact_duplicates(docs).collect(), {}
    for row in docs.collect():
        texts.setdefault(row.text or "", []).append(row.doc_id)
    expected = {id: (max((x for x in ids if x is not None)), len(ids)) for ids in texts.values() for id in ids if id is not None}
    assert len(rows) == docs.count()
    assert all(expected[r.doc_id] == (r.keep_id, r.group_size) for r in rows if r.doc_id is not None)
    assert sum(r.kept for r in rows) == len(texts)
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns and sorted((r.text or "") for r in left.collect()) == sorted(texts)


def shingles(text, width):
    words = (text or "").lower().encode().split()
    return {tuple(words[at:at + width]) for at in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [4, 5])
def test_near_copies_match_comparing_all_pairs(docs, width):
    named = [(r.doc_id, shingles(r.text, width)) for r in docs.filter("doc_id is not null").collect()]
    group = {id: id for id, _ in named}
    for _ in named:
        for a, x in named:
            for b, y in named:
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = near_duplicates(docs, words=width).filter("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found} == {id: len(x) for id, x in named}
    kept = without_near_duplicates(docs, words=width).filter("doc_id is not null")
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_parity_sketches_never_differ_more_than_the_sets():
    rng, shingler = random.Random(1), Shingler()
    for size in (5, 300, 3000):
        words = [str(rng.random()) for _ in range(size)]
        other = [w if rng.random() > 0.05 else "x" + w for w in words]
        a, b = (shingler.hashes(" ".join(x)) for x in (words, other))
        bits = sum(int(x ^ y).bit_count() if x ^ y >= 0 else (int(x ^ y) + (1 << 64)).bit_count() for x, y in zip(parity(a).tolist(), parity(b).tolist()))
        assert bits <= min(PARITY, len(set(a.tolist()) ^ set(b.tolist())))


def test_components_of_a_path_and_a_pair(spark):
    edges = spark.range(40).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 100L, 90L"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(n, 0) for n in range(41)} | {(90, 90), (100, 90)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SHAPE)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == without_exact_duplicates(none).count() == 0


def test_near_copies_without_an_id_are_linked(spark):
    words = [f"w{n}" for n in range(200)]
    rows = [(None, " ".join(words)), (5, " ".join([*words[:-1], "other"]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r.component_id for r in found] == [5, 5]


def test_texts_around_one_passage_are_linked_by_their_own_words(spark):
    """Made-up texts that all hold one passage; every tenth has a near copy."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    passage, rows = [word() for _ in range(150)], []
    for number in range(300):
        own = [word() for _ in range(90)]
        rows.append((number, " ".join(passage + own), "x"))
        if number % 10 == 0:
            rows.append((1000 + number, " ".join(passage + own[:-2]), "x"))
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, SHAPE)).collect()}
    assert got == {number: number % 1000 for number, *_ in rows}
