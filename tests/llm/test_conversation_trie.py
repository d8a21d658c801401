"""The prefix trie against a trie built in memory, on small conversations made up for the test."""

import hashlib
import random

import pytest

from tidewater.llm import conversation_trie as trie_module
from tidewater.llm.conversation_trie import NODE, conversation_trie, end_digests


def direct(conversations):
    members = {}
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node)))).encode()
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends).hexdigest() if ends else None))
    return sorted(out, key=repr)


def found(turns, ids=None):
    trie = conversation_trie(turns, ids)
    rows = trie.nodes.join(end_digests(trie.ends), NODE, "left")
    rows = rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "sha256").collect()
    return sorted(map(tuple, rows), key=repr)


def made_up(seed, n):
    rng = random.Random(seed)
    words = ["hello", "Grüße", "", "what is the tide?", "high"]
    conversations = {i * 3 - 20: [(rng.choice(["user", "assistant"]), rng.choice(words)) for _ in range(rng.randint(0, 5))] for i in range(n)}
    conversations[5000] = conversations[-2] = conversations[-20]
    conversations[6000] = [("user", "again")] * 300
    return conversations


def frame(spark, conversations):
    rows = [(c, t * 10, role or None, text or None, "clash") for c, said in conversations.items() for t, (role, text) in enumerate(said)]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(4)


@pytest.mark.parametrize("largest", [1, 1_000])
def test_trie_matches_direct_construction(spark, monkeypatch, largest):
    monkeypatch.setattr(trie_module, "LARGEST", largest)
    conversations = made_up(1, 60)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(frame(spark, conversations), ids) == direct(conversations)


def test_null_turns_come_first_and_copies_count(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b"), (2, 0, "user", "a"), (2, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert found(turns) == direct({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a"), ("user", "b")]})


def test_turnless_and_missing_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert found(none) == []
    assert found(none, spark.createDataFrame([(7,), (3,)], "conv_id long")) == direct({7: [], 3: []})
