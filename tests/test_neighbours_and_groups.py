"""Nearest business areas and split identities against brute force. Cells and IDs are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from adtide.operators import identity
from adtide.schema import ID_COLUMNS
from adtide.sources.tables import read_ad_log
from tests.conftest import data_root
from tests.test_golden import make_log


def quality(lists: list[tuple[list[str], int]], group: dict[str, str]) -> float:
    """The share of link weight inside groups, less what chance would put there."""
    inside, ends, total = 0, Counter(), 0
    for ids, n in lists:
        for a, b in combinations(sorted(set(ids)), 2):
            total += n
            inside += n * (group[a] == group[b])
            ends[group[a]] += n
            ends[group[b]] += n
    return inside / total - sum((e / 2 / total) ** 2 for e in ends.values())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_split_identities_are_about_as_good_as_those_without_placeholders(spark, tables):
    log = read_ad_log(spark, os.path.join(data_root(), tables))
    lists = [(r.ids, r["count"]) for r in log.groupBy(identity.id_list().alias("ids")).count().collect()]
    got = {r.id: r.person_id for r in identity.split_merged_identities(log).collect()}
    merged = {r.id: r.unified_id for r in identity.identity_components(log).collect()}
    apart = {r.id: r.unified_id for r in identity.identity_components_without_placeholders(log).collect()}
    assert got.keys() == merged.keys() and all(merged[i] == merged[p] for i, p in got.items())
    members = defaultdict(list)
    for i, p in got.items():
        members[p].append(i)
    assert all(min(ids) == p for p, ids in members.items())
    assert quality(lists, got) >= quality(lists, {i: apart.get(i, i) for i in merged}) - 0.02


def test_sets_joined_by_one_row_come_apart(spark):
    names = [c for c, _ in ID_COLUMNS]
    first, second = dict(zip(names[:4], "abcd")), dict(zip(names[4:8], "efgh"))
    others = [{names[0]: f"x{i}", names[1]: f"y{i}"} for i in range(300) for _ in range(30)]
    rows = [first] * 10 + [second] * 10 + [{names[3]: "d", names[4]: "e"}] + others
    got = {r.id: r.person_id for r in identity.split_merged_identities(make_log(spark, rows)).collect()}
    sets = [{got[p + row[c]] for c, p in ID_COLUMNS if c in row} for row in (first, second, others[0])]
    assert [len(s) for s in sets] == [1, 1, 1] and len(set.union(*sets)) == 3


def test_rounds_pass_on_numbers_instead_of_ids(spark, monkeypatch):
    kept, write = defaultdict(set), identity.materialize
    monkeypatch.setattr(identity, "materialize", lambda rows, name: kept[name].update(t for _, t in rows.dtypes) or write(rows, name))
    names = [c for c, _ in ID_COLUMNS]
    rows = identity.split_merged_identities(make_log(spark, [dict(zip(names[:3], "abc"))] * 3 + [{names[5]: "alone"}])).collect()
    assert len(rows) == 4 and len({r.person_id for r in rows}) == 2
    assert kept["votes"] == kept["labels"] == {"bigint"}
