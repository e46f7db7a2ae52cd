"""Building blocks of the DuckDB SQL that states each job's result, which tests compare the jobs with.

Each fragment states the same rule as the Spark column expression of the
same name in ``lobbyspark.functions``, so both engines compute identical
values: exact decimal money, the same number pattern, the same white-space
class and the same ties-to-even rounding.
"""

from __future__ import annotations

from lobbyspark import params
from lobbyspark.functions.numbers import NUMBER_PATTERN

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def number_ok(x: str) -> str:
    return f"regexp_matches({trim(x)}, '{NUMBER_PATTERN}')"


def decimal(x: str) -> str:
    return f"(CASE WHEN {number_ok(x)} THEN TRY_CAST({trim(x)} AS DECIMAL(38,6)) END)"


def year(x: str) -> str:
    return (f"(CASE WHEN {number_ok(x)} THEN "
            f"TRY_CAST(trunc(TRY_CAST({trim(x)} AS DOUBLE)) AS INTEGER) END)")


def rnd(x: str, places: int) -> str:
    scale = float(10 ** places)
    return f"(round_even(({x}) * {scale}, 0) / {scale} + 0.0)"


def dbl(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({quoted(params.MISSING_TEXT)}))"


def keyword_flag(x: str, keywords=params.TOPIC_KEYWORDS) -> str:
    hits = " OR ".join(f"contains(lower({x}), '{k}')" for k in keywords)
    return f"(CASE WHEN {missing(x)} THEN false ELSE COALESCE({hits}, false) END)"


def code_flag(x: str, codes=params.TOPIC_CODES) -> str:
    parts = f"list_transform(string_split({x}, '|'), lambda e: {trim('e')})"
    return f"COALESCE(list_has_any({parts}, [{quoted(codes)}]), false)"


def agency_list(x: str) -> str:
    parts = f"list_transform(string_split({x}, '|'), lambda e: {trim('e')})"
    return f"list_filter({parts}, lambda e: e <> '' AND e <> 'nan')"


def code_list(x: str) -> str:
    parts = f"list_transform(string_split({x}, '|'), lambda e: {trim('e')})"
    return f"list_distinct(list_filter({parts}, lambda e: e <> ''))"


# Loaded filings: first row per filing id by line_no, typed spend and year,
# rows without a year dropped, sector by exact company.
LOADED = f"""
_first AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY filing_uuid ORDER BY line_no) AS _rn
    FROM filing_exports) WHERE _rn = 1
),
_typed AS (
  SELECT filing_uuid, filing_period, company, client_name_raw, registrant_name, issue_codes,
         specific_issues, agencies, line_no,
         COALESCE({decimal('lobbying_spend')}, CAST(0 AS DECIMAL(38,6))) AS spend,
         {year('filing_year')} AS year
  FROM _first
),
loaded AS (
  SELECT t.*, s.sector FROM _typed t LEFT JOIN company_sectors s ON t.company = s.company
  WHERE t.year IS NOT NULL
),
annual AS (
  SELECT company, year, sector, SUM(spend) AS usd FROM loaded
  WHERE company IS NOT NULL AND sector IS NOT NULL GROUP BY company, year, sector
)"""


def with_loaded(body: str, *ctes: str) -> str:
    """A full query: the loaded-filings CTEs, extra CTEs, then the body."""
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH {LOADED}{extra}\n{body}"


GROWTH_CTE = f"""growth AS (
  SELECT company, pre_avg, post_avg,
         CASE WHEN pre_avg IS NOT NULL AND post_avg IS NOT NULL AND pre_avg <> 0
              THEN {rnd('(post_avg - pre_avg) / pre_avg * 100.0', 1)} END AS growth_pct
  FROM (
    SELECT company,
      CASE WHEN count(*) FILTER (WHERE year < {params.SPLIT_YEAR}) > 0
           THEN {dbl(f'SUM(usd) FILTER (WHERE year < {params.SPLIT_YEAR})')}
                / count(*) FILTER (WHERE year < {params.SPLIT_YEAR}) END AS pre_avg,
      CASE WHEN count(*) FILTER (WHERE year >= {params.SPLIT_YEAR}) > 0
           THEN {dbl(f'SUM(usd) FILTER (WHERE year >= {params.SPLIT_YEAR})')}
                / count(*) FILTER (WHERE year >= {params.SPLIT_YEAR}) END AS post_avg
    FROM annual GROUP BY company)
),
signals AS (
  SELECT *, CASE WHEN growth_pct > {params.HIGH_URGENCY_ABOVE} THEN '{params.SIGNAL_HIGH}'
                 WHEN growth_pct > {params.ELEVATED_ABOVE} THEN '{params.SIGNAL_ELEVATED}'
                 WHEN growth_pct IS NULL AND pre_avg = 0 AND post_avg > 0 THEN '{params.SIGNAL_HIGH}'
                 ELSE '{params.SIGNAL_STABLE}' END AS signal
  FROM growth
)"""

YOY_CTE = f"""yoy AS (
  SELECT company, year, usd,
         CASE WHEN prev_year = year - 1 AND prev_usd <> 0
              THEN {rnd(f"({dbl('usd')} - {dbl('prev_usd')}) / {dbl('prev_usd')} * 100.0", 1)} END AS yoy_pct
  FROM (SELECT company, year, usd,
               lag(year) OVER (PARTITION BY company ORDER BY year) AS prev_year,
               lag(usd) OVER (PARTITION BY company ORDER BY year) AS prev_usd
        FROM annual)
)"""

TOP_AGENCIES_CTE = f"""credit AS (
  SELECT company, agency, SUM(spend) AS usd
  FROM (SELECT company, spend, unnest({agency_list('agencies')}) AS agency
        FROM loaded WHERE company IS NOT NULL)
  GROUP BY company, agency
),
tops AS (
  SELECT company, string_agg(agency, ', ' ORDER BY r) AS top_agencies
  FROM (SELECT company, agency,
               row_number() OVER (PARTITION BY company ORDER BY usd DESC, agency ASC) AS r
        FROM credit)
  WHERE r <= {params.TOP_AGENCIES} GROUP BY company
)"""

EXPOSURE_CTE = f"""exposure AS (
  SELECT company, count(*) AS topic_filings, {dbl('SUM(spend)')} AS topic_spend_usd,
         substring(min({{'l': line_no, 't': specific_issues}}).t, 1, {params.EXPOSURE_SAMPLE_CAP})
           AS sample_issue,
         {rnd(f"{dbl('SUM(spend)')} / 1e6", 2)} AS topic_spend_m
  FROM loaded WHERE company IS NOT NULL AND {keyword_flag('specific_issues')}
  GROUP BY company
)"""
