from collections import defaultdict
from hashlib import sha256

import pytest

from chirpflow.llm import prefix_trie

SCHEMA = ("conv_id long, turns array<struct<turn: int, role: string, text: string>>, "
          "depth string, size int")


def expected(conversations):
    """The trie by listing every prefix of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        rows.append((ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(ids),
                     sum(len(p) == len(prefix) + 1 for p in below),
                     sum(not any(q[:-1] == p for q in members if q) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     sha256(",".join(map(str, ends[prefix])).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("turns_a_range", [1, 7, 1000])
def test_equals_all_prefixes(spark, monkeypatch, turns_a_range):
    monkeypatch.setattr(prefix_trie, "TURNS_A_RANGE", turns_a_range)
    monkeypatch.setattr(prefix_trie, "IDS_A_ROW", 20)
    # Made up for the test: shared openings, copies, one long conversation and no turns at all.
    a, b, c = ("user", "hello"), ("assistant", "wörld"), ("user", "")
    texts = [(), (a,), (a, b), (a, b), (a, b, c), (a, c), (b,), (b, a, a), (c,) * 40, (c, c), ("user:", "x"),
             ("user", ":x")]
    texts[-2:] = [(t,) for t in texts[-2:]]
    conversations = [(i * 7 % 90, texts[i % len(texts)]) for i in range(60)]
    rows = [(i, [(1, *t) for t in turns], "x", 0) for i, turns in conversations]
    got = prefix_trie.build_prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(conversations)


def test_nulls_and_empty_tables(spark):
    # Made up for the test: a null role and text equal empty ones; a null id is left out.
    rows = [(5, [(1, None, "x"), (2, "user", None)], None, None), (6, [(3, "", "x")], None, None),
            (7, None, None, None), (None, [(1, "user", "y")], None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {(r.conv_id, r.depth): r for r in prefix_trie.build_prefix_trie(table).collect()}
    assert set(got) == {(5, 0), (5, 1), (5, 2)}
    assert got[5, 0].n_convs == 3 and got[5, 1].n_convs == 2 and got[5, 0].saved_bytes == 1
    assert got[5, 0].ends_sha256 == sha256(b"7").hexdigest()
    assert prefix_trie.build_prefix_trie(table.where("false")).collect() == []


def test_tree_is_balanced():
    tree = prefix_trie.TernaryTree()
    for i in prefix_trie.medians_first(1023):
        tree.insert([i], [1])

    def height(node):
        return 0 if node < 0 else 1 + max(height(tree.lower[node]), height(tree.higher[node]))

    assert height(tree.child[0]) == 10
