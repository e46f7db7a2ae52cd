"""Acquisition and ingest jobs over landed filing pages.

Each job takes a session and a data folder holding ``filing_pages`` and
``company_aliases``.  ``ingest_filing_pages`` writes its outputs (the
deduplicated filings as Parquet and as CSV, and the quarantined rejects)
under the session's output folder and returns the filings as written.
Constants ending in ``_SQL`` state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyspark import params
from lobbyspark.operators import ingest as ig
from lobbyspark.plans._sql import decimal, rnd, trim, year
from lobbyspark.session import output_dir, scratch_dir
from lobbyspark.sources.files import write_filings_csv
from lobbyspark.sources.tables import read_aliases, read_pages


def alias_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request of the acquisition: alias by year, with its query string."""
    return ig.alias_year_grid(read_aliases(spark, data_dir))


def resolve_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of each landed result from income and expenses, before any filtering."""
    return ig.resolve_spend(read_pages(spark, data_dir))


def flatten_filings_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept filing result of every landed page, with fetch id and position, before dedup."""
    flat = ig.flatten_pages(read_pages(spark, data_dir), read_aliases(spark, data_dir))
    return flat.select("fetch_id", "position", *ig.FILING_COLUMNS)


def ingest_filing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed pages into one row per filing; write filings (Parquet and CSV) and rejects.

    Outputs replace the previous run.  The returned table is the one written.
    """
    pages, aliases = read_pages(spark, data_dir), read_aliases(spark, data_dir)
    out = output_dir(spark, "page_ingest")
    # Parse every body once: the triaged rows are staged and both outputs read them.
    staged = scratch_dir(spark, "page-triage")
    ig.triage(pages, aliases).write.parquet(staged)
    triaged = spark.read.parquet(staged)
    ig.rejects_of(triaged).write.mode("overwrite").parquet(f"{out}/rejects")
    ig.first_in_ingest_order(ig.flatten_results(triaged)).select(*ig.FILING_COLUMNS).write.mode(
        "overwrite").parquet(f"{out}/filings")
    filings = spark.read.parquet(f"{out}/filings")
    write_filings_csv(filings, f"{out}/filings_csv")
    return filings


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed page or filing the ingest refuses, with its reason."""
    return ig.quarantine(read_pages(spark, data_dir), read_aliases(spark, data_dir))


def ingest_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings and spend before dedup, per company, alias and year, and per company."""
    return ig.ingest_tally(ig.flatten_pages(read_pages(spark, data_dir), read_aliases(spark, data_dir)))


def unmatched_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned client names that differ from the searched name."""
    return ig.unmatched_client_names(read_pages(spark, data_dir))


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest listed alias, and its company, for client names that the request list lacks."""
    return ig.alias_suggestions(read_pages(spark, data_dir), read_aliases(spark, data_dir))


def fetch_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good, throttled, failed and unreadable responses per crawl."""
    return ig.fetch_status_summary(read_pages(spark, data_dir))


def late_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages landed more than an hour after they were fetched."""
    return ig.late_page_audit(read_pages(spark, data_dir))


def amendment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ingested filings per company and year that are amendments, with their spend."""
    return ig.amendment_share(ig.flatten_pages(read_pages(spark, data_dir), read_aliases(spark, data_dir)))


def restart_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request chains to fetch again after a stopped crawl."""
    return ig.restart_fetch_plan(read_pages(spark, data_dir))


# ---------------------------------------------------------------- the same results in DuckDB SQL

def _amount(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN CAST(0 AS DECIMAL(38,6)) ELSE {decimal(x)} END)"


_ENTITY = ("list_transform(json_extract(f, '$.lobbying_activities[*].government_entities[*]'), "
           "lambda e: " + trim("CASE WHEN json_type(e) = 'VARCHAR' THEN e->>'$' ELSE e->>'$.name' END")
           + ")")

PAGES_CTE = f"""parsed AS (
  SELECT *, COALESCE(json_valid(body), false) AS json_ok,
         COALESCE(json_type(jbody, '$.results') = 'ARRAY', false) AS has_results
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM filing_pages)
),
labelled AS (
  SELECT p.*, a.company, a.alias_rank,
    CASE WHEN http_status <> 200 THEN 'http_status' WHEN NOT json_ok THEN 'bad_json'
         WHEN NOT has_results THEN 'no_results' WHEN a.company IS NULL THEN 'unlisted_alias' END
      AS page_reason
  FROM parsed p LEFT JOIN company_aliases a ON p.request_alias = a.alias
),
results AS (
  SELECT fetch_id, crawl_id, alias_rank, request_alias, request_year, page_no, company, page_reason,
         CAST(pos - 1 AS INTEGER) AS position, f
  FROM (SELECT *, unnest(l) AS f, generate_subscripts(l, 1) AS pos
        FROM (SELECT *, CAST(json_extract(jbody, '$.results') AS JSON[]) AS l FROM labelled
              WHERE http_status = 200 AND has_results))
),
resolved AS (
  SELECT *,
    CASE WHEN inc IS NULL OR exp IS NULL THEN NULL WHEN inc > 0 THEN inc ELSE exp END
      ::DECIMAL(18,2) AS spend,
    CASE WHEN inc IS NULL OR exp IS NULL THEN 'bad_amount'
         WHEN (f->'$.client') IS NULL OR json_type(f->'$.client') = 'NULL' THEN 'null_client'
         WHEN yr IS NULL THEN 'bad_year' END AS reason
  FROM (SELECT *, {_amount("f->>'$.income'")} AS inc, {_amount("f->>'$.expenses'")} AS exp,
               {year("f->>'$.filing_year'")} AS yr FROM results)
),
flat AS (
  SELECT fetch_id, position, crawl_id, alias_rank, request_alias, request_year, page_no,
    f->>'$.filing_uuid' AS filing_uuid, f->>'$.filing_type' AS filing_type, yr AS filing_year,
    f->>'$.filing_period' AS filing_period,
    company, COALESCE(f->>'$.client.name', '') AS client_name_raw,
    COALESCE(f->>'$.registrant.name', '') AS registrant_name, spend AS lobbying_spend,
    list_sort(list_distinct(list_filter(
      json_extract_string(f, '$.lobbying_activities[*].general_issue_code'),
      lambda c: c IS NOT NULL AND c <> ''))) AS issue_codes,
    substring(array_to_string(list_filter(
      json_extract_string(f, '$.lobbying_activities[*].specific_issues'),
      lambda t: t IS NOT NULL AND t <> ''), ' | '), 1, {params.ISSUE_TEXT_CAP}) AS specific_issues,
    list_sort(list_distinct(list_filter({_ENTITY}, lambda n: n IS NOT NULL AND n <> '')))
      [1:{params.AGENCY_CAP}] AS agencies
  FROM resolved WHERE page_reason IS NULL AND reason IS NULL AND spend <> 0
)"""

FILING_SELECT = ("filing_uuid, filing_year, filing_period, company, client_name_raw, registrant_name, "
                 "lobbying_spend, issue_codes, specific_issues, agencies")

ALIAS_YEAR_GRID_SQL = f"""SELECT alias, CAST(y AS INTEGER) AS year, company, alias_rank,
  'client_name=' || replace(url_encode(alias), '%20', '+') || '&filing_year=' || y
    || '&format=json&limit={params.PAGE_LIMIT}' AS query
FROM company_aliases, (SELECT unnest([{', '.join(str(y) for y in params.YEARS)}]) AS y)"""

RESOLVE_SPEND_SQL = f"""WITH {PAGES_CTE}
SELECT fetch_id, position, f->>'$.filing_uuid' AS filing_uuid, spend FROM resolved"""

FLATTEN_FILINGS_ALL_SQL = f"""WITH {PAGES_CTE}
SELECT fetch_id, position, {FILING_SELECT} FROM flat"""

INGEST_FILING_PAGES_SQL = f"""WITH {PAGES_CTE}
SELECT {FILING_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY filing_uuid
    ORDER BY crawl_id, alias_rank, request_year, page_no, fetch_id, position) AS _r FROM flat)
WHERE _r = 1"""

AMENDMENT_SHARE_SQL = f"""WITH {PAGES_CTE},
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY filing_uuid
      ORDER BY crawl_id, alias_rank, request_year, page_no, fetch_id, position) AS _r FROM flat)
  WHERE _r = 1
)
SELECT company, filing_year, count(*) AS filings,
  count(*) FILTER (WHERE COALESCE(ends_with(filing_type, 'A'), false)) AS amendments,
  count(*) FILTER (WHERE COALESCE(ends_with(filing_type, 'A'), false)) / count(*) * 100.0
    AS amendment_share_pct,
  CAST(COALESCE(SUM(lobbying_spend) FILTER (WHERE COALESCE(ends_with(filing_type, 'A'), false)), 0)
       AS DECIMAL(18,2)) AS amended_spend
FROM kept GROUP BY company, filing_year"""

QUARANTINE_REJECTS_SQL = f"""WITH {PAGES_CTE}
SELECT fetch_id, NULL::VARCHAR AS filing_uuid, page_reason AS reason FROM labelled
WHERE page_reason IS NOT NULL
UNION ALL
SELECT fetch_id, f->>'$.filing_uuid', reason FROM resolved
WHERE page_reason IS NULL AND reason IS NOT NULL"""

INGEST_TALLY_SQL = f"""WITH {PAGES_CTE}
SELECT CASE WHEN grouping(request_alias) = 0 THEN 'alias' ELSE 'company' END AS level, company,
  request_alias AS alias, request_year AS year, count(*) AS filings,
  {rnd("CAST(SUM(lobbying_spend) AS DOUBLE) / 1e6", 1)} AS spend_m
FROM flat GROUP BY GROUPING SETS ((company, request_alias, request_year), (company))"""

UNMATCHED_CLIENT_NAMES_SQL = f"""WITH {PAGES_CTE}
SELECT request_alias, client_name, count(*) AS results,
  upper({trim('client_name')}) = upper({trim('request_alias')}) AS case_only
FROM (SELECT request_alias, f->>'$.client.name' AS client_name FROM results)
WHERE client_name IS NOT NULL AND client_name <> request_alias
GROUP BY request_alias, client_name"""

FETCH_STATUS_SUMMARY_SQL = f"""WITH {PAGES_CTE}
SELECT crawl_id, http_status, count(*) AS pages, count(*) FILTER (WHERE NOT json_ok) AS bad_json,
  count(*) FILTER (WHERE json_ok AND NOT has_results) AS no_results,
  COALESCE(SUM(CASE WHEN has_results THEN json_array_length(jbody, '$.results') END), 0)::BIGINT
    AS results
FROM parsed GROUP BY crawl_id, http_status"""

LATE_PAGE_AUDIT_SQL = """SELECT fetch_id, request_alias, request_year, page_no,
  (epoch_us(landed_at) - epoch_us(fetched_at)) // 1000000 AS lag_seconds
FROM filing_pages WHERE epoch_us(landed_at) - epoch_us(fetched_at) > CAST(3600000000 AS BIGINT)"""

RESTART_FETCH_PLAN_SQL = f"""WITH {PAGES_CTE},
landed AS (
  SELECT DISTINCT crawl_id, request_alias, request_year, page_no,
    (jbody->>'$.next') IS NULL AS terminal
  FROM parsed WHERE http_status = 200 AND has_results
),
chains AS (
  SELECT c.crawl_id, c.request_alias, c.request_year,
    (SELECT min(page_no) FROM landed l WHERE l.crawl_id = c.crawl_id AND l.request_alias = c.request_alias
       AND l.request_year = c.request_year AND l.terminal) AS last
  FROM (SELECT DISTINCT crawl_id, request_alias, request_year FROM filing_pages) c
),
complete AS (
  SELECT ch.request_alias, ch.request_year,
    ch.last IS NOT NULL AND (SELECT count(DISTINCT page_no) FROM landed l WHERE l.crawl_id = ch.crawl_id
       AND l.request_alias = ch.request_alias AND l.request_year = ch.request_year
       AND l.page_no BETWEEN 1 AND ch.last) = ch.last AS ok
  FROM chains ch
)
SELECT p.request_alias, p.request_year,
  COALESCE((SELECT max(page_no) FROM landed l WHERE l.request_alias = p.request_alias
            AND l.request_year = p.request_year), 0)::INTEGER AS last_page,
  count(DISTINCT p.crawl_id) AS crawls
FROM filing_pages p
GROUP BY p.request_alias, p.request_year
HAVING NOT COALESCE((SELECT bool_or(ok) FROM complete c WHERE c.request_alias = p.request_alias
                     AND c.request_year = p.request_year), false)"""
