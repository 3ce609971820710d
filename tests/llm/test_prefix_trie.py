"""The prefix trie against a plain one, with ranges so short that most nodes lie in several. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from adtide.llm import prefix_trie


def plain(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        childless = [m for m in below if not any(len(x) == len(m) + 1 and x[:len(m)] == m for x in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(m) == len(node) + 1 for m in below),
                    len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("range_turns", [1, 5, 40, 200_000])
def test_nodes_equal_those_of_a_plain_trie(spark, range_turns, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(prefix_trie, "IDS", 3)
    rng = random.Random(range_turns)
    told = [("user", "hi"), ("user", "é"), ("bot", "hi"), ("", ""), ("user", "")]
    conversations = {c: rng.choices(told, weights=[9, 3, 1, 1, 1], k=rng.choice([0, 1, 2, 2, 5, 6])) for c in range(60)}
    conversations |= {c: conversations[5] for c in range(100, 120)} | {-7: [told[0]] * 30}
    rows = [(c, t if t else None, role or None, text or None, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_nodes(turns, ids).collect()]
    assert sorted(got, key=str) == sorted(plain(conversations), key=str)


def test_double_array_leads_to_every_path():
    rng = random.Random(8)
    paths = sorted({b"".join(rng.choice([b"a", b"b", b"c"]) * prefix_trie.TURN for _ in range(rng.randint(0, 7))) for _ in range(300)})
    trie = prefix_trie.DoubleArray(paths)
    assert len({p[:d] for p in paths for d in range(0, len(p) + 1, prefix_trie.TURN)}) == len(trie.order)
    for slot in trie.order[1:]:
        parent = trie.check[slot]
        assert trie.child(parent, slot - trie.base[parent]) == slot
        assert trie.spans[parent][0] <= trie.spans[slot][0] < trie.spans[slot][1] <= trie.spans[parent][1]


def test_no_conversations(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
