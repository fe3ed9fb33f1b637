"""Graph reports against plain-Python union-find and power iteration."""

from collections import defaultdict

import numpy as np

from marquee.operators.graph import connected_components, pagerank_by_membership
from marquee.plans.people import credit_groups, genre_pair_cooccurrence
from marquee.schemas import FILM_SCHEMA
from marquee.sources.raw import RawTables


def film_credit_lists(film):
    out = []
    for r in film.select("Director", "Writer", "Actors").collect():
        names = []
        for v in r:
            if v is not None:
                names += [x.strip() for x in v.split(",")]
        if names:
            out.append(sorted(set(names)))
    return out


def test_components_match_union_find(spark, sf001):
    film = RawTables(spark, sf001).film
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in film_credit_lists(film):
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
        find(names[0])
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(credit_groups(film)).collect()}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    names = [f"p{i * 389 % 1000:03d}" for i in range(1000)]
    rows = [(i, name) for i in range(999) for name in names[i:i + 2]] + [(2000, "zz"), (2001, None)]
    found = connected_components(spark.createDataFrame(rows, "group int, node string")).collect()
    assert {r["node"]: (r["component"], r["size"]) for r in found} == {**{n: ("p000", 1000) for n in names}, "zz": ("zz", 1)}


def test_pagerank_matches_power_iteration(spark):
    # A small made-up credit graph: three film rows, one of them twice, and a loner.
    groups = [["a", "b", "c"], ["a", "b", "c"], ["c", "d"], ["e"]]
    nodes = sorted({n for g in groups for n in g})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for g in groups:
        for x in g:
            for y in g:
                if x != y:
                    w[idx[x], idx[y]] += 1
    out = w.sum(axis=1)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        dangling = r[out == 0].sum()
        flow = np.array([sum(r[q] * w[q, p] / out[q] for q in range(len(nodes)) if out[q] > 0) for p in range(len(nodes))])
        r = 0.15 / len(nodes) + 0.85 * (flow + dangling / len(nodes))
    rows = []
    for gi, g in enumerate(groups[:1] + groups[2:]):
        weight = 2 if gi == 0 else 1
        rows += [(f"g{gi}", n, weight) for n in g]
    members = spark.createDataFrame(rows, "group string, node string, weight bigint")
    got = {row["node"]: row["rank"] for row in pagerank_by_membership(members).collect()}
    for n in nodes:
        assert abs(got[n] - r[idx[n]] / r.sum()) < 1e-8


def test_genre_pairs_lift(spark):
    rows = [dict(Genre="Drama, Crime"), dict(Genre="Drama"), dict(Genre="Crime, Drama, Drama"), dict(Genre=None)]
    film = spark.createDataFrame([tuple(r.get(c) for c in FILM_SCHEMA.fieldNames()) for r in rows], FILM_SCHEMA)
    got = [tuple(r) for r in genre_pair_cooccurrence(film).collect()]
    assert got == [("Crime", "Drama", 2, 2 * 3 / (2 * 3))]


def test_pagerank_on_film_credits_matches_numpy(spark, sf001):
    from marquee.plans.people import person_influence_rank

    film = RawTables(spark, sf001).film
    rows = []
    for r in film.select("Director", "Writer", "Actors").collect():
        names = set()
        for v in r:
            if v is not None:
                names |= {x.strip() for x in v.split(",")}
        if names:
            rows.append(names)
    nodes = sorted(set().union(*rows))
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for names in rows:
        ids = [idx[n] for n in names]
        for a in ids:
            for b in ids:
                if a != b:
                    w[a, b] += 1
    out = w.sum(axis=1)
    trans = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * (trans.T @ r + r[out == 0].sum() / len(nodes))
    got = {row["name"]: row["rank"] for row in person_influence_rank(film).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[n] - r[idx[n]] / r.sum()) for n in nodes) < 1e-9
