"""Connected components against a plain union-find, and the number of rounds on long chains."""

from __future__ import annotations

import random

from epochal.operators import components
from epochal.sources import storage


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def result(df):
    rows = df.collect()
    found = {r.node: r.component for r in rows}
    assert len(found) == len(rows)
    return found | {c: c for c in found.values()}


def test_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(190)] + [(5, 5), (None, 4), (7, None), (8, 9), (9, 8)]
    df = spark.createDataFrame(links, "a long, b long")
    assert result(components.connected_components(df)) == union_find(links)


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._shorten
    monkeypatch.setattr(components, "_shorten", lambda links: rounds.append(1) or step(links))
    order = list(range(1000))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:], strict=False))
    found = result(components.connected_components(spark.createDataFrame(links, "a long, b long")))
    assert set(found.values()) == {0} and len(found) == 1000
    assert len(rounds) <= 12


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_records_without_a_group_stay_spread(spark):
    """Each task of the result holds its share of the records, also of those that share nothing."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        records = spark.range(4000).selectExpr("id item", "id label")
        links = spark.range(4000).selectExpr("id item", "greatest(id, 10) value")
        found = components.record_components(links, records)
        sizes = found.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
        assert sum(sizes) == 4000 and max(sizes) < 1000
        assert {r.item: r.label for r in found.collect()} == {i: 0 if i <= 10 else i for i in range(4000)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(storage, "TASK_ROWS", 10)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with storage.sized_tasks(spark.range(5), spark.range(10_000)):
        assert spark.conf.get(key) == "1000"
    assert spark.conf.get(key) == before
