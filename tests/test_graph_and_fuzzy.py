import random

from souk.operators.fuzzy import nearest_by_edit_distance
from souk.operators.graph import connected_components


def union_find(ids, groups):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for members in groups.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    return {i: min(members) for members in comps.values() for i in members}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    ids = [f"id{i:03d}" for i in range(120)]
    memberships = [(rnd.choice(ids), f"k{rnd.randrange(90)}") for _ in range(140)]
    groups = {}
    for i, k in memberships:
        groups.setdefault(k, set()).add(i)
    expected = union_find(ids, groups)
    got = connected_components(spark.createDataFrame([(i,) for i in ids], "id string"),
                               spark.createDataFrame(memberships, "id string, key string"))
    assert {r.id: r.component for r in got.collect()} == expected


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_nearest_matches_brute_force(spark):
    refs = ["Casablanca", "Rabat", "Salé", "Fès", "Tanger", "Tan-Tan", "Oujda"]
    values = ["Casablnca", "rabt", "Sale", "Fes", "Tangr", "TanTan", "Agadir", "Ojda", "X", "Sále"]
    out = {r.v: (r.suggestion, r.distance) for r in nearest_by_edit_distance(
        spark.createDataFrame([(v,) for v in values], "v string"), "v",
        spark.createDataFrame([(x,) for x in refs], "n string"), "n", 2).collect()}
    for v in values:
        best = min((levenshtein(v.lower(), r.lower()), r) for r in refs)
        assert out[v] == ((best[1], best[0]) if best[0] <= 2 else (None, None)), v


def test_long_chain_of_links_resolves(spark):
    ids = [f"id{i:04d}" for i in range(400)]
    memberships = [(ids[i + d], f"k{i}") for i in range(399) for d in (0, 1)]
    got = connected_components(spark.createDataFrame([(i,) for i in ids], "id string"),
                               spark.createDataFrame(memberships, "id string, key string")).collect()
    assert len(got) == 400 and {r.component for r in got} == {"id0000"}
