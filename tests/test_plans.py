"""Physical plan shape: native expressions only, one shuffle for all windows, pruned scans."""

from __future__ import annotations

import os
import re

import pytest
from compare import stored_rows

from matchform.plans import features
from matchform.plans.features import build_match_features, build_team_form_history, read_matches


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_feature_plan_stays_in_the_jvm(spark, sf001):
    plan = physical(build_match_features(read_matches(spark, sf001)))
    assert "Python" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_all_windows_share_one_shuffle(spark, sf001):
    plan = physical(build_team_form_history(read_matches(spark, sf001)))
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    assert len(exchanges) == 1, exchanges
    kind, keys = exchanges[0]
    assert kind == "hashpartitioning" and keys.startswith("team")
    # One window operator per (partition, order) spec: team-venue, then team.
    assert len(re.findall(r"\bWindow \[", plan)) == 2


def test_no_window_without_partition_in_features(spark, sf001):
    plan = optimized(build_team_form_history(read_matches(spark, sf001)))
    for spec in re.findall(r"windowspecdefinition\(([^,]*),", plan):
        assert spec.strip() != "", "a window over the whole table moves every row to one task"


def test_scan_reads_only_needed_columns(spark, sf001):
    df = features.rolling_form(spark, sf001)
    scans = [n for n in _nodes(df) if n.nodeName().startswith("Scan")]
    assert scans
    for scan in scans:
        read = scan.schema().simpleString() if hasattr(scan, "schema") else ""
        assert "competition" not in read


def _nodes(df):
    plan = df._jdf.queryExecution().executedPlan()
    found, pending = [], [plan]
    while pending:
        node = pending.pop()
        found.append(node)
        children = node.children()
        pending.extend(children.apply(i) for i in range(children.size()))
        if node.nodeName() == "AdaptiveSparkPlan":
            pending.append(node.executedPlan())
    return found


def test_played_filter_reaches_the_scan(spark, sf001):
    plan = physical(features.team_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(home_goals), IsNotNull(away_goals)]" in plan


@pytest.mark.parametrize("job,last", [(features.match_features, None), (features.team_form_history, "is_home")])
def test_published_feature_tables_are_stored_in_order(spark, sf001, job, last):
    folder = os.path.dirname(job(spark, sf001).inputFiles()[0].removeprefix("file://"))
    rows = stored_rows(folder, "date", "match_id", *([last] if last else []))
    keys = [(d is None, d or 0, m, *(-x for x in rest)) for d, m, *rest in rows]
    assert keys and keys == sorted(keys)
