"""The prefix trie against one built from whole conversations; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from coursepulse.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, part int"


def _expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(members[node]) - 1) * words
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), children.get(node, 0), leaves[node], saved[node],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def _found(spark, conversations, most_nodes):
    rows = [(c, i, role, text, "clash", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, most_nodes)
    return sorted((tuple(r) for r in trie.collect()), key=repr)


def _branching(rng, count, most):
    said = [("user", "one two"), ("user", "three"), ("assistant", " four  five six\t"), ("", "")]
    return {i * 3 - 20: [rng.choice(said) for _ in range(rng.randint(0, most))] for i in range(count)}


@pytest.mark.parametrize("most_nodes", [10_000, 7])
def test_matches_a_trie_of_whole_conversations(spark, most_nodes):
    conversations = _branching(random.Random(2), 60, 5)
    conversations |= {1000 + i: [("user", "the same"), ("assistant", "answer")] for i in range(80)}
    assert _found(spark, conversations, most_nodes) == _expected(conversations)


def test_a_long_conversation_is_cut_in_halves(spark):
    long = [("user", f"turn {i % 3}") for i in range(150)]
    conversations = {1: long, 2: long[:90] + [("user", "else")] * 40, 3: long[:20], 4: []}
    assert _found(spark, conversations, 20) == _expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "a", "", 0), (1, 5, "user", None, "", 0), (2, 1, "", "a", "", 0), (2, 2, "user", "", "", 0),
            (None, 1, "user", "a", "", 0), (3, 1, "", "a", "", 0), (3, 1, "", "a", "", 0), (4, 1, "", "a " * 400_000, "", 0),
            (5, 1, "us", "er", "", 0), (6, 1, "u", "ser", "", 0)]
    said = {1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")], 3: [("", "a"), ("", "a")],
            4: [("", "a " * 400_000)], 5: [("us", "er")], 6: [("u", "ser")]}
    trie = prefix_trie(spark.createDataFrame(rows, TURNS))
    assert sorted((tuple(r) for r in trie.collect()), key=repr) == _expected(said)


def test_without_conversations_there_are_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
