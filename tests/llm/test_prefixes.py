"""The prefix tree against trees built from whole rebuilt conversations."""

from __future__ import annotations

import hashlib
import random

from churnlens.llm import prefixes
from churnlens.llm.prefixes import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
SCHEMA = "conv_id long, turn int, role string, text string, place string"


def brute_force(conversations: dict[int, list], forks: dict[int, tuple[int, int]]) -> list[tuple]:
    rebuilt = {}
    for c, own in conversations.items():
        head, taken = forks.get(c, (None, 0))
        rebuilt[c] = conversations.get(head, [])[:taken] + own[taken:]
    members: dict[tuple, list[int]] = {}
    for c in sorted(rebuilt):
        for depth in range(len(rebuilt[c]) + 1):
            members.setdefault(tuple(rebuilt[c][:depth]), []).append(c)
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += children[node] == 0
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(rebuilt[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        rows.append((own[0], len(node), parent, len(own), children[node], leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


def invented() -> dict[int, list]:
    """Made-up chats over few texts, so that many begin alike; one is long, many are equal."""
    rng = random.Random(5)
    chats = {c: [(rng.choice(["user", ""]), rng.choice(["é", "b", ""])) for _ in range(rng.randint(1, 7))] for c in range(-3, 120)}
    chats[200] = [("user", str(i % 3)) for i in range(700)]
    # Each hangs on the one before it, one turn further out.
    chats |= {300 + i: [("user", "chain")] * (i + 1) + [("user", str(i))] for i in range(9)}
    return chats | {c: [("user", "same"), ("bot", "same")] for c in range(5000, 8000)}


def turns(spark, chats: dict[int, list]):
    rows = [(c, i or None, role or None, text or None, "old") for c, own in chats.items() for i, (role, text) in enumerate(own)]
    random.Random(6).shuffle(rows)
    return spark.createDataFrame([*rows, (None, 1, "user", "no id", "old")], SCHEMA).repartition(3)


def test_tree_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "_BLOCK_BITS", 6)
    chats = invented()
    assert sorted(map(tuple, prefix_tree(turns(spark, chats)).select(COLUMNS).collect()), key=repr) == brute_force(chats, {})
    # Heads that are shorter than asked for, absent, the conversation itself; tails that are used up.
    forks = {c: (c - c % 7, c % 5) for c in chats} | {5: (200, 650), 6: (999, 2), 7: (999, 50), 200: (300, 3), 301: (301, 1)}
    table = spark.createDataFrame([(c, *fork) for c, fork in forks.items()], "conv_id long, head_id long, head_turns int")
    found = prefix_tree(turns(spark, chats), table)
    assert sorted(map(tuple, found.select(COLUMNS).collect()), key=repr) == brute_force(chats, forks)
    for row in found.where("depth = 2").collect():
        assert row["turn_place"] <= len(chats[row["turn_conv_id"]])


def test_beginnings_that_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    # With such small primes different beginnings meet; other bases are tried until none does.
    tries, original = [], prefixes._beginnings
    monkeypatch.setattr(prefixes, "PRIMES", (100003, 3, 5))
    monkeypatch.setattr(prefixes, "_beginnings", lambda placed, bases: tries.append(bases) or original(placed, bases))
    chats = {c: [("user", str(c)), ("bot", str(c))] for c in range(1500)}
    assert sorted(map(tuple, prefix_tree(turns(spark, chats)).select(COLUMNS).collect()), key=repr) == brute_force(chats, {})
    assert len(tries) > 1


def test_no_turns_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
