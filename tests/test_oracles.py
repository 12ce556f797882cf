"""Every job against its independent DuckDB statement, over the stored tables."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from matchform.plans import (
    features,
    features_sql,
)


@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


def test_flagship_matches_sql_at_larger_scale(spark, sf01):
    assert_same(features.match_features(spark, sf01), duck(sf01), features_sql.MATCH_FEATURES_SQL)
