"""DuckDB SQL for the archive jobs in ``canonical``, in DuckDB's dialect.

The views ``season_rows`` (the archive table) must exist.  Kickoffs are parsed
with DuckDB's own TIMESTAMPTZ cast in a UTC session; names are trimmed with an
explicit list of the 29 characters Python's ``str.strip()`` removes.
"""

from __future__ import annotations

# Leading/trailing characters removed from a name inside the fixture id: the
# Unicode white space characters plus the separators U+001C..U+001F.
_EDGE = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_GOALS = """CASE WHEN try_cast({c} AS DECIMAL(38,18)) IS NULL THEN NULL
     WHEN try_cast({c} AS DECIMAL(38,18)) <> floor(try_cast({c} AS DECIMAL(38,18))) THEN error('fraction')
     ELSE CAST(try_cast({c} AS DECIMAL(38,18)) AS BIGINT) END"""

_UTC = "CAST(timezone('UTC', try_cast({c} AS TIMESTAMPTZ)) AS TIMESTAMP)"

_SEASON_FILE = (
    "regexp_extract(source_file, '([^/]*)$', 1) SIMILAR TO 'matches_.*[.]parquet' "
    "AND regexp_extract(source_file, '([^/]*)$', 1) <> 'matches_all.parquet'"
)

UNION = f"""
union_rows AS (
  SELECT source_file, row_in_file,
         {_UTC.format(c='date')} AS date,
         home_team, away_team,
         {_GOALS.format(c='home_goals')} AS home_goals,
         {_GOALS.format(c='away_goals')} AS away_goals,
         pull_timestamp, data_source
  FROM season_rows
  WHERE {_SEASON_FILE}
)"""


def _norm(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{_EDGE}+|{_EDGE}+$', '', 'g'))"


SEASON = "CAST(CASE WHEN month(date) >= 8 THEN year(date) ELSE year(date) - 1 END AS BIGINT)"
_ISO = (
    "strftime(date, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(date) % 1000000 <> 0 "
    "THEN strftime(date, '.%f') ELSE '' END || '+00:00'"
)
MATCH_ID = (
    f"sha1(concat_ws('|', COALESCE(CAST({SEASON} AS VARCHAR), '-1'), COALESCE({_ISO}, ''), "
    f"COALESCE({_norm('home_team')}, ''), COALESCE({_norm('away_team')}, '')))"
)

_CANONICAL = f"""{UNION},
canonical AS (
  SELECT {MATCH_ID} AS match_id, date, {SEASON} AS season,
         COALESCE(home_team, '') AS home_team, COALESCE(away_team, '') AS away_team,
         home_goals, away_goals,
         CASE WHEN home_goals > away_goals THEN 'HW' WHEN home_goals = away_goals THEN 'D'
              WHEN home_goals < away_goals THEN 'AW' END AS result
  FROM union_rows
)"""

SEASON_UNION_SQL = f"WITH {UNION.strip()}\nSELECT * FROM union_rows"

SEASON_FILES_SCAN_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY source_file) - 1 AS BIGINT) AS position,
       source_file, rows
FROM (SELECT source_file, count(*) AS rows FROM season_rows WHERE {_SEASON_FILE} GROUP BY source_file)"""

CONFORM_SCHEMA_SQL = (
    "SELECT date, home_team, away_team, home_goals, away_goals, pull_timestamp, data_source FROM season_rows"
)

COERCE_UTC_SQL = f"SELECT source_file, row_in_file, date AS date_text, {_UTC.format(c='date')} AS date FROM season_rows"

COERCE_GOALS_SQL = (
    f"SELECT source_file, row_in_file, {_GOALS.format(c='home_goals')} AS home_goals, "
    f"{_GOALS.format(c='away_goals')} AS away_goals FROM season_rows"
)

COERCE_STRINGS_SQL = (
    "SELECT source_file, row_in_file, COALESCE(home_team, '') AS home_team, "
    "COALESCE(away_team, '') AS away_team FROM season_rows"
)

RAW_ORDER_SQL = f"""WITH {UNION.strip()}
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS LAST, source_file, row_in_file) - 1 AS BIGINT) AS position,
       source_file, row_in_file, date
FROM union_rows"""

INFER_SEASON_SQL = f"WITH {UNION.strip()}\nSELECT source_file, row_in_file, date, {SEASON} AS season FROM union_rows"

STABLE_MATCH_ID_SQL = f"WITH {UNION.strip()}\nSELECT source_file, row_in_file, {MATCH_ID} AS match_id FROM union_rows"

CANONICAL_MATCHES_SQL = f"WITH {_CANONICAL.strip()}\nSELECT * FROM canonical"

CANONICAL_ORDER_SQL = f"""WITH {_CANONICAL.strip()}
SELECT CAST(row_number() OVER (ORDER BY season ASC NULLS LAST, date ASC NULLS LAST, home_team ASC NULLS LAST,
                                  away_team ASC NULLS LAST, home_goals ASC NULLS LAST, away_goals ASC NULLS LAST)
            - 1 AS BIGINT) AS position,
       match_id, season, date, home_team, away_team, home_goals, away_goals
FROM canonical"""

DUPLICATE_KEYS_SQL = f"""WITH {_CANONICAL.strip()}
SELECT match_id, home_team, away_team, count(*) AS rows
FROM canonical GROUP BY match_id, home_team, away_team HAVING count(*) > 1"""

UNIFY_SEASONS_SQL = (
    f"WITH {UNION.strip()}\nSELECT date, home_team, away_team, home_goals, away_goals, pull_timestamp, "
    "data_source FROM union_rows"
)

UNIFIED_AUDIT_SQL = f"""WITH {UNION.strip()}
SELECT count(*) AS row_count, count(*) FILTER (WHERE date IS NULL) AS null_dates, true AS columns_ok,
       count(*) FILTER (WHERE date IS NULL) = 0 AS passed
FROM union_rows"""

RAW_TABLE_SCAN_SQL = (
    f"WITH {UNION.strip()}\nSELECT date, home_team, away_team, home_goals, away_goals FROM union_rows"
)

SEASON_SINK_SQL = f"""SELECT competition,
       CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^matches_([0-9]+)[.]parquet$', 1) AS BIGINT)
         AS season,
       {_UTC.format(c='date')} AS date, home_team, away_team,
       {_GOALS.format(c='home_goals')} AS home_goals, {_GOALS.format(c='away_goals')} AS away_goals,
       pull_timestamp, data_source
FROM season_rows
WHERE {_SEASON_FILE}"""
