"""Staffing of open projects: the same people as when everyone is compared for every project."""

from __future__ import annotations

import random

import pytest

from retailkit.operators import portfolio

TECHNOLOGIES = [f"tool {i}" for i in range(8)]  # made up for these tests, as are all people and projects


def _expected(projects, skills, places=5):
    known = {}
    for person, name, level, years in skills:
        own = known.setdefault(person, {})
        own[name] = max(own.get(name, -99), 2 * level + years)
    for project, owner, stack in projects:
        needed = set(stack.split(","))
        fit = [(-len(needed & own.keys()), -sum(own[t] for t in needed & own.keys()), p) for p, own in known.items() if p != owner and needed & own.keys()]
        for place, (n, score, person) in enumerate(sorted(fit)[:places], 1):
            yield project, place, person, len(needed), -n, -score


@pytest.mark.parametrize("rows_at_a_time", [portfolio.SLICE, 200])
def test_staffing_compares_everyone(spark, monkeypatch, rows_at_a_time):
    monkeypatch.setattr(portfolio, "SLICE", rows_at_a_time)
    rng = random.Random(5)
    skills = [(p, t, rng.randint(1, 5), rng.randint(0, 3)) for p in range(400) for t in rng.sample(TECHNOLOGIES, rng.choice([1, 2, 3, 8]))]
    projects = [(i, rng.randrange(400), ",".join(rng.sample(TECHNOLOGIES, rng.randint(1, 5)))) for i in range(150)]
    got = portfolio.project_staffing(
        spark.createDataFrame(projects, "id long, person_id long, tech_stack string").selectExpr("*", "CAST(NULL AS DATE) AS end_date"),
        spark.createDataFrame(skills, "person_id long, name string, level int, years int"),
        spark.range(400),
    )
    assert sorted(map(tuple, got.collect())) == sorted(_expected(projects, skills))


def test_few_people_are_compared_for_each_project(spark):
    rows = [(p, t, 10 + p % 7) for p in range(3000) for t in TECHNOLOGIES[: 1 + p % 8]]
    left = portfolio._contenders(spark.createDataFrame(rows, "person_id long, technology string, best int"), 6)
    assert 6 <= left.select("person_id").distinct().count() < 100
