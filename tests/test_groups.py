"""Company groups against a plain union-find, nearest companies against all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from regfin.operators.groups import corporate_groups, nearest_by_value


def dotted(n: int) -> str:
    text = f"{n:010d}"
    return f"{text[:4]}.{text[4:7]}.{text[7:]}"


def plain_groups(pairs: set) -> dict:
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
        parent[max(find(a), find(b))] = min(find(a), find(b))
    members = defaultdict(list)
    for x in near:
        members[find(x)].append(x)
    return {x: (min(m), len(m), len(near[x])) for m in members.values() for x in m}


def test_groups_equal_union_find(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(100, 160)]  # a chain
    pairs += [(200 + i, 200 + (i + 1) % 12) for i in range(12)]  # a ring
    pairs += [(300, 300 + i) for i in range(1, 40)]  # a star
    pairs += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    rows = [(f"{a:010d}", dotted(b), kind) for a, b in pairs for kind in ("owner", "branch")]
    rows += [(f"{b:010d}", f" {a:010d} ", "back") for a, b in pairs[::3]]
    rows += [(f"{7:010d}", "Some Holding NV", "x"), (f"{7:010d}", "", "x"), (f"{7:010d}", dotted(7), "x")]
    rng.shuffle(rows)
    links = spark.createDataFrame(rows, "enterprise_number string, linked_entity string, link_type string")
    got = {int(r["enterprise_number"]): (int(r["group_id"]), r["group_size"], r["direct_links"]) for r in corporate_groups(links).collect()}
    assert got == plain_groups({(a, b) for a, b in pairs if a != b})
    assert corporate_groups(links.limit(0)).collect() == []


def all_pairs(rows: list[tuple], k: int) -> dict:
    groups, value = defaultdict(set), {}
    for grp, i, v in rows:
        if v is not None and grp is not None:
            groups[i].add(grp)
            value[i] = v
    found = {i: sorted((abs(value[i] - value[j]), j) for j in value if j != i and groups[i] & groups[j])[:k] for i in value}
    return {(i, rank + 1): j for i, near in found.items() for rank, (_, j) in enumerate(near)}


@pytest.mark.parametrize("block", [7, 4096])
def test_nearest_equal_all_pairs(spark, block):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        value = rng.choice([None, 0.0, 5.0, float(rng.randrange(60)), round(rng.uniform(-1e6, 1e6), 2)])
        rows += [(grp, f"c{i:03d}", value) for grp in rng.sample(["a", "b", "c", None], rng.randint(1, 3))]
    rows += [("alone", "x", 1.0), ("pair", "y", 1.0), ("pair", "z", 9.0)] + rows[:20]
    df = spark.createDataFrame(rows, "grp string, id string, value double").repartition(5)
    got = nearest_by_value(df, 5, block)
    assert {(r["id"], r["rank"]): r["peer"] for r in got.collect()} == all_pairs(rows, 5)
    assert nearest_by_value(df.limit(0), 5).collect() == []


def test_no_plan_compares_all_members_of_a_group(spark):
    """A group of equal and of rising values costs rows in proportion to its size."""
    seen = {}
    for n in (500, 1000):
        df = spark.range(n).selectExpr("'g' as grp", "id", "if(id % 3 = 0, 0, id) as value")
        plan = nearest_by_value(df, 5)._jdf.queryExecution().optimizedPlan().toString()
        assert "Join Cross" not in plan
        seen[n] = nearest_by_value(df, 5).count()
    assert seen == {500: 2500, 1000: 5000}
