"""Near duplicates by bottom-k sketches against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from adtide.llm import bottom_k


def shingles(text: str | None, words: int) -> frozenset:
    found = bytes(text or "", "utf-8").lower().split()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def brute_force(rows: list[tuple], words: int) -> dict[int, int]:
    """Each row's smallest reachable id, by comparing all pairs."""
    sets = [shingles(t, words) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    return {k: min(d for (d, _), g in zip(rows, group) if g == group[k]) for k in range(len(rows))}


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(f"x{rng.random()}" if rng.random() < share else w for w in text.split())


@pytest.mark.parametrize("words,list_size", [(2, 64), (5, 8)])
def test_groups_equal_those_of_all_pairs(spark, words, list_size, monkeypatch):
    monkeypatch.setattr(bottom_k, "LIST", list_size)
    monkeypatch.setattr(bottom_k, "TILE", 20)
    rng = random.Random(words)
    word = lambda: "".join(rng.choices("abcdef", k=2))
    texts = [" ".join(word() for _ in range(rng.randint(1, 300))) for _ in range(60)]
    # Chains of copies with ever more changes, a passage that many texts share, and a large group of copies of one text.
    for _ in range(150):
        texts.append(edited(rng, rng.choice(texts), rng.choice([0, 0.01, 0.03, 0.06])))
    passage = " ".join(word() for _ in range(60))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randint(5, 60)))}" for _ in range(40)]
    texts += [edited(rng, passage + " " + texts[0], rng.choice([0.02, 0.08])) for _ in range(80)]
    texts += ["", None, " \t", "One", "one", "one two", "ONE two", "É", "é", "a b a b a b", "a b a"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in bottom_k.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=words).collect()}
    want = brute_force(rows, words)
    assert len(got) == len(rows)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(got[i].n_shingles == len(shingles(t, words)) for i, t in rows)


def test_rows_without_or_with_shared_ids_and_clashing_columns(spark):
    rows = [(None, "a b c d e f", 1), (None, "a b c d e f", 2), (4, "g h i j k l", 3), (4, "other words in this one here", 4), (5, "g h i j k l", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node long")
    got = sorted(bottom_k.near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([(None, None), (None, None), (4, 4), (4, 4), (5, 4)], key=str)
    assert bottom_k.near_duplicates(docs.limit(0)).count() == 0
