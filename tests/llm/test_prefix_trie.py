"""The conversation trie against one built in memory."""

import hashlib
import random

import pytest

from casework.llm import prefix_trie as trie

SHAPE = "conv_id bigint, turn bigint, role string, text string, node string"


def expected_nodes(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node by brute force, from each conversation's (role, text) turns."""
    members: dict[tuple, list[int]] = {}
    for name, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(name)
    found = []
    for path, names in members.items():
        below = [other for other in members if other[:len(path)] == path]
        ends = sorted(name for name in names if len(talks[name]) == len(path))
        found.append((min(names), len(path), min(members[path[:-1]]) if path else None, len(names),
                      sum(len(other) == len(path) + 1 for other in below),
                      sum(not any(len(o) > len(leaf) and o[:len(leaf)] == leaf for o in below) for leaf in below),
                      sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def talks():
    """Made-up chats: many share their first turns, one is long, many are the same."""
    rng = random.Random(8)
    made = {name: [(rng.choice(["user", "system"]), rng.choice(["hé", "yes", ""])) for _ in range(rng.randrange(1, 6))] for name in range(150)}
    made |= {name: [("user", "hi"), ("bot", "hello")] for name in range(200, 260)}
    made[300] = [("user", str(turn % 3)) for turn in range(120)]
    made[301] = made[300][:70] + [("bot", "stop")]
    return made


@pytest.mark.parametrize("small", [4096, 2])
def test_trie_matches_one_built_in_memory(spark, talks, monkeypatch, small):
    monkeypatch.setattr(trie, "SMALL", small)
    if small == 2:  # every split is a job of its own
        talks = {name: turns[:12] for name, turns in talks.items() if name > 120}
    rows = [(name, None if at == 0 else at, role or None, text or None, "x") for name, turns in talks.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x"))
    talks = talks | {999: []}
    more = spark.createDataFrame([(999,), (300,), (None,)], "conv_id bigint")
    turns = spark.createDataFrame(rows, SHAPE)
    got = trie.prefix_trie(turns, turns.select("conv_id").union(more)).collect()
    assert sorted(map(tuple, got), key=str) == expected_nodes(talks)


def test_subtree_sums():
    rng = random.Random(2)
    above = [-1 if rng.random() < 0.05 else rng.randrange(node) if node else -1 for node in range(400)]
    above += [node - 1 for node in range(400, 900)]  # one long chain
    values = [(rng.randrange(9), 1) for _ in above]
    expected = [list(value) for value in values]
    for node in reversed(range(len(above))):
        if above[node] >= 0:
            expected[above[node]] = [a + b for a, b in zip(expected[above[node]], expected[node])]
    assert trie.subtree_sums(above, values) == expected


def test_repeated_turns_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 5, "user", "a", ""), (1, 5, "user", "a", ""), (2, 1, "user", "a", "")], SHAPE)
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in trie.prefix_trie(turns).collect()}
    assert got == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (1, 0)}
    assert trie.prefix_trie(turns.limit(0)).collect() == []
