"""The prefix trie against one built turn by turn. The turns are made up for the test."""

import hashlib
import random

import pytest

from slowlink.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def brute_force(conversations):
    """Rows of the trie, from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def built(spark, conversations):
    turns = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    df = spark.createDataFrame(turns, TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.build_trie(df, ids).collect()), key=str)


@pytest.mark.parametrize("per_range", [7, 60, 50_000])
def test_equals_trie_built_by_turns(spark, monkeypatch, per_range):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", per_range)
    chance = random.Random(per_range)
    conversations = {c: [(chance.choice(["user", "user", "bot"]), "a" * chance.choice([1, 1, 1, 4]))
                         for _ in range(chance.randint(0, 6))] for c in range(90)}
    conversations |= {c: [("user", "long")] * 30 + [("bot", str(c % 3))] for c in range(100, 130)}
    assert built(spark, conversations) == brute_force(conversations)


def test_missing_values_and_repeated_turns(spark):
    df = spark.createDataFrame([(1, None, "user", "a"), (1, 0, None, None), (2, 5, "user", "a"),
                                (None, 0, "user", "a"), (2, 6, "", ""), (2, 6, "", "")], TURNS)
    got = sorted(map(tuple, prefix_trie.build_trie(df).collect()), key=str)
    assert got == brute_force({1: [("user", "a"), ("", "")],
                               2: [("user", "a"), ("", ""), ("", "")]})


def test_no_and_only_turnless_conversations(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS)).collect() == []
    assert built(spark, {3: [], 12: []}) == brute_force({3: [], 12: []})
