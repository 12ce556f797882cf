"""Stored summaries of season files, added file by file."""

from __future__ import annotations

from compare import rows

from matchform.plans.canonical import season_union
from matchform.plans.file_drift import add_summaries, file_drift, summarise_files
from matchform.sources.tables import read_table


def test_summaries_added_in_two_runs_equal_those_of_the_whole_table(spark, sf001, scratch):
    union = season_union(read_table(spark, sf001, "season_rows"))
    path = f"{scratch}/summaries"
    first = union.where("crc32(source_file) % 2 = 0")
    assert 0 < first.count() < union.count()
    add_summaries(first, path)
    stored = add_summaries(union, path)
    assert rows(stored.collect()) == rows(summarise_files(union).collect())
    assert rows(file_drift(stored).collect()) == rows(file_drift(summarise_files(union)).collect())
