"""Member effects and the earnings report against a dense solution."""

import math
from collections import defaultdict

import numpy as np
import pytest

from marquee import jobs
from marquee.operators.ridge import member_effects


def dense(groups: dict, values: dict) -> dict:
    nodes = sorted({node for group in values for node in groups.get(group, ())})
    design = np.array([[1.0] + [node in groups.get(group, ()) for node in nodes] for group in values])
    penalty = np.diag([0.0] + [1.0] * len(nodes))
    found = np.linalg.solve(design.T @ design + penalty, design.T @ np.array(list(values.values())))
    return dict(zip(nodes, found[1:]))


def test_member_effects_equal_dense_solution(spark):
    draw = np.random.default_rng(1)
    groups = {g: {int(x) for x in draw.integers(0, 40, draw.integers(0, 7))} | ({99} if g % 2 else set()) for g in range(60)}
    values = {g: float(draw.normal()) * 3 + 10 for g in range(55)}
    members = spark.createDataFrame([(g, n) for g, some in groups.items() for n in some] + [(1, None)], "group long, node long")
    frame = spark.createDataFrame(list(values.items()), "group long, value double")
    found = {r.node: (r.groups, r.effect) for r in member_effects(members, frame).collect()}
    expected = dense(groups, values)
    assert set(found) == set(expected)
    assert all(abs(found[n][1] - expected[n]) < 1e-7 and found[n][0] == sum(n in groups[g] for g in values) for n in expected)
    assert member_effects(members, frame.where("false")).count() == 0


def test_person_earnings_effect(spark, sf001):
    raw = jobs.raw_tables(spark, sf001)
    revenue, groups = defaultdict(int), defaultdict(set)
    for r in jobs.single_film_daily_revenue(spark, sf001).collect():
        revenue[r.imdb_id, r.title] += r.revenue or 0
    for f in raw.film.collect():
        for names in (f.Director, f.Writer, f.Actors):
            for name in (names or "").split(","):
                name = name.strip()
                while name.endswith(")") and "(" in name:
                    name = name[:name.rindex("(")].strip()
                if name and name != "N/A":
                    groups[f.imdbID, f.Title].add(name)
    values = {key: math.log(total) for key, total in revenue.items() if total > 0}
    expected = dense(groups, values)
    found = {r.name: (r.films, r.multiplier) for r in jobs.person_earnings_effect(spark, sf001).collect()}
    assert set(found) == set(expected) and found
    assert all(found[name] == (sum(name in groups[key] for key in values), pytest.approx(math.exp(effect), rel=1e-6)) for name, effect in expected.items())
