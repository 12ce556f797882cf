"""DuckDB SQL that states what the jobs of ``file_drift`` return."""

from matchform.plans.canonical_sql import SEASON, UNION


def drift_sql(value: str) -> str:
    """Each file's distance from all other files in the shares of ``value``."""
    return f"""(
  SELECT f.source_file, sum(abs(own / f.size - (n - own) / nullif(total - f.size, 0))) / 2 AS drift
  FROM (SELECT source_file, count({value}) AS size, sum(count({value})) OVER () AS total FROM union_rows GROUP BY source_file) f
  CROSS JOIN (SELECT {value} AS value, count(*) AS n FROM union_rows WHERE {value} IS NOT NULL GROUP BY ALL) v
  CROSS JOIN LATERAL (SELECT count(*) AS own FROM union_rows u WHERE u.source_file = f.source_file AND {value} = v.value)
  WHERE f.size > 0 GROUP BY f.source_file
)"""


SEASON_FILE_DRIFT_SQL = f"""WITH {UNION.strip()},
named AS (SELECT *, try_cast(nullif(regexp_extract(source_file, 'matches_([0-9]+)[.]parquet$', 1), '') AS BIGINT) AS named FROM union_rows)
SELECT n.source_file, count(*) AS row_count, avg(CAST(date IS NULL AS INT)) AS undated_share,
       avg(CAST(home_goals IS NULL OR away_goals IS NULL AS INT)) AS unscored_share,
       avg(CAST({SEASON} <> named AS INT)) FILTER (date IS NOT NULL) AS off_season_share,
       any_value(g.drift) AS goals_drift, any_value(k.drift) AS kickoff_drift
FROM named n
LEFT JOIN {drift_sql("(home_goals + away_goals)")} g ON g.source_file = n.source_file
LEFT JOIN {drift_sql("hour(date)")} k ON k.source_file = n.source_file
GROUP BY n.source_file"""
