"""Landed JSON documents read from a folder tree, in batch and as a stream."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from matchform.sources.payloads import parse_landed_texts, read_landed_documents


def land(root, competition, season, stamp, body, pretty=False):
    folder = os.path.join(root, f"competition={competition}", f"season={season}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"pulled_at={stamp}.json"), "w", encoding="utf-8") as f:
        f.write(json.dumps(body, indent=2 if pretty else None, ensure_ascii=not pretty))


def match(date, home, away, hg, ag):
    # Made-up fixture in the feed's layout, with fields the reader ignores.
    return {
        "id": 1, "utcDate": date, "status": "FINISHED", "homeTeam": {"id": 7, "name": home},
        "awayTeam": {"id": 8, "name": away}, "score": {"winner": None, "fullTime": {"home": hg, "away": ag}},
    }


@pytest.fixture()
def landing(scratch):
    root = os.path.join(scratch, "landing")
    land(root, "AAA", 2024, "20240901T120000Z", {"season": 2024, "matches": [match("2024-08-10T14:00:00Z", "Ñorth", "South", 2, 0)]})
    land(
        root, "AAA", 2024, "20241001T120000Z",
        {"season": 2024, "matches": [match("2024-08-10T14:00:00Z", "Ñorth", "South", "3", 0), match(None, "East", "West", None, None)]},
        pretty=True,
    )
    land(root, "BBB", 2023, "20240101T000000Z", {"season": 2023, "count": 0})
    return root


def test_scan_reads_schema_fields_and_path_values(spark, landing):
    docs = read_landed_documents(spark, landing)
    rows = {(r["competition"], str(r["pulled_at"])): r for r in docs.collect()}
    assert set(rows) == {("AAA", "2024-09-01 12:00:00"), ("AAA", "2024-10-01 12:00:00"), ("BBB", "2024-01-01 00:00:00")}
    first = rows[("AAA", "2024-09-01 12:00:00")]["matches"][0]
    assert first["score"]["fullTime"]["home"] == "2" and first["homeTeam"]["name"] == "Ñorth"
    assert rows[("BBB", "2024-01-01 00:00:00")]["matches"] is None


def test_competition_filter_prunes_folders(spark, landing):
    docs = read_landed_documents(spark, landing).filter(F.col("competition") == "BBB")
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(competition" in plan
    assert docs.count() == 1


def test_invalid_json_fails(spark, scratch):
    folder = os.path.join(scratch, "bad", "competition=AAA", "season=2024")
    os.makedirs(folder)
    with open(os.path.join(folder, "pulled_at=20240901T120000Z.json"), "w") as f:
        f.write('{"matches": [')  # deliberately truncated for the test
    with pytest.raises(Exception):
        read_landed_documents(spark, os.path.join(scratch, "bad")).collect()


def landed_text(spark, body):
    path = "competition=A/season=2023/pulled_at=20240101T000000Z.json"
    return parse_landed_texts(spark.createDataFrame([(1, path, body)], "doc_id bigint, path string, body string"))


def test_whole_documents_parse_from_text(spark):
    assert landed_text(spark, ' {"season": 1, "matches": []}\n').first()["matches"] == []
    assert landed_text(spark, '{"season": 1}').first()["matches"] is None


# Deliberately broken bodies, made up for the test.
@pytest.mark.parametrize("body", ["", "  ", '{"matches": []} tail', '{"matches": []}{"matches": []}', '{"matches": []}, {}', '{"matches": ['])
def test_bodies_that_are_not_one_document_fail(spark, body):
    with pytest.raises(Exception, match="MALFORMED_RECORD|not one JSON document"):
        landed_text(spark, body).collect()
