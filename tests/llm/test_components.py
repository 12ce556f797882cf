"""Connected components against a plain search."""

from __future__ import annotations

import random

from matchform.llm import components
from matchform.llm.components import connected_components
from matchform.session import checkpointed


def test_components_of_stars_chains_and_pairs(spark):
    rng = random.Random(6)
    links = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(1000, 1060)] + [(2000 + 2 * i, 2001 + 2 * i) for i in range(50)]
    links += [(5, 5000), (5000, 5000), (1060, 900), *links[:20]]
    links = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in links]
    root = {n: n for link in links for n in link}
    for _ in root:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {n: r for n, r in root.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_rounds_leave_no_broadcasts_behind(spark, monkeypatch):
    steps = []

    def written(df):
        steps.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed(df)

    monkeypatch.setattr(components, "checkpointed", written)
    assert connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a int, b int")).count() == 2
    assert any("SortMergeJoin" in s for s in steps) and not any("Broadcast" in s for s in steps)


def test_few_links_are_written_to_few_files(spark, monkeypatch):
    files = []
    monkeypatch.setattr(components, "checkpointed", lambda df: files.append(len((kept := checkpointed(df)).inputFiles())) or kept)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 40)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        assert connected_components(spark.createDataFrame([(i, i + 1) for i in range(0, 400, 2)], "a int, b int")).count() == 200
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(files[1:]) <= spark.sparkContext.defaultParallelism
