"""Report jobs over the flat filing export.

Each job takes a session and a data folder (holding ``filing_exports`` and
``company_sectors``), loads the filings the way every report reads them and
returns one report as a lazy DataFrame.  Constants ending in ``_SQL`` state
the same report in DuckDB SQL over tables of the same names; the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbyspark import params
from lobbyspark.operators import agencies as ag
from lobbyspark.operators import audits as au
from lobbyspark.operators import profiles as pr
from lobbyspark.operators import registrants as rg
from lobbyspark.operators import spend as sp
from lobbyspark.operators import topics as tp
from lobbyspark.operators.loading import load_filings, year_rejects
from lobbyspark.operators.turning import turning_quarters
from lobbyspark.plans._sql import (
    EXPOSURE_CTE, GROWTH_CTE, TOP_AGENCIES_CTE, YOY_CTE, agency_list, code_list, dbl, missing,
    quoted, rnd, trim, with_loaded,
)
from lobbyspark.plans._sql import code_flag as code_flag_sql
from lobbyspark.plans._sql import keyword_flag as keyword_flag_sql
from lobbyspark.session import output_dir, stage
from lobbyspark.sources.files import write_json_lines
from lobbyspark.sources.tables import read_exports, read_sectors


def loaded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded filings of a data folder (see ``operators.loading``)."""
    return load_filings(read_exports(spark, data_dir), read_sectors(spark, data_dir))


def _annual(spark, data_dir):
    return sp.annual_totals(loaded_filings(spark, data_dir))


# ---------------------------------------------------------------- loading

def load_filing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded filings with typed spend and year; rows with an unreadable year go to a rejects output."""
    exports = read_exports(spark, data_dir)
    year_rejects(exports).write.mode("overwrite").parquet(output_dir(spark, "export_year_rejects"))
    f = load_filings(exports, read_sectors(spark, data_dir))
    return f.select("filing_uuid", "year", "company", "sector", F.col("spend").cast("double").alias("spend"),
                    "registrant_name", "issue_codes", "specific_issues", "agencies", "line_no")


LOAD_FILING_EXPORTS_SQL = with_loaded("""SELECT filing_uuid, year, company, sector,
  CAST(spend AS DOUBLE) AS spend, registrant_name, issue_codes, specific_issues, agencies, line_no
FROM loaded""")


# ---------------------------------------------------------------- spend

def annual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual spend per company, year and sector, in dollars and millions."""
    return sp.annual_spend(loaded_filings(spark, data_dir))


ANNUAL_SPEND_SQL = with_loaded(f"""SELECT company, year, sector, {dbl('usd')} AS annual_spend_usd,
  {rnd(f"{dbl('usd')} / 1e6", 2)} AS annual_spend_m FROM annual""")


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean annual spend before and from the split year, growth percent and signal."""
    g = sp.growth_rates(_annual(spark, data_dir))
    y = params.SPLIT_YEAR
    return g.select("company", F.col("pre_avg").alias(f"pre_{y}_avg"),
                    F.col("post_avg").alias(f"post_{y}_avg"), "growth_pct", "signal")


GROWTH_RATES_SQL = with_loaded(f"""SELECT company, pre_avg AS pre_{params.SPLIT_YEAR}_avg,
  post_avg AS post_{params.SPLIT_YEAR}_avg, growth_pct, signal FROM signals""", GROWTH_CTE)


def emerging_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth signal with 'EMERGING PRESENCE' for companies without spend before the split year."""
    return sp.emerging_signal(_annual(spark, data_dir))


EMERGING_SIGNAL_SQL = with_loaded(f"""SELECT company,
  CASE WHEN pre_avg IS NULL THEN '{params.SIGNAL_EMERGING}' ELSE signal END AS signal
FROM signals""", GROWTH_CTE)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of each company's annual spend."""
    return sp.yoy_growth(_annual(spark, data_dir))


YOY_GROWTH_SQL = with_loaded(f"""SELECT company, year, {dbl('usd')} AS annual_spend_usd, yoy_pct
FROM yoy""", YOY_CTE)


def annualize_partial_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rate of the partial last year per company."""
    return sp.annualize_partial_year(_annual(spark, data_dir))


ANNUALIZE_PARTIAL_YEAR_SQL = with_loaded(f"""SELECT company, spend_m,
  spend_m * {params.PERIODS_PER_YEAR} / {params.PERIODS_SEEN} AS run_rate_m
FROM (SELECT company, {rnd(f"{dbl('SUM(usd)')} / 1e6", 1)} AS spend_m FROM annual
      WHERE year = {params.PARTIAL_YEAR} GROUP BY company)""")


def spend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company by year matrix of annual spend in millions."""
    return sp.spend_pivot(_annual(spark, data_dir))


SPEND_PIVOT_SQL = with_loaded("SELECT company, " + ", ".join(
    f"max(CASE WHEN year = {y} THEN {rnd(rnd(f'{dbl('usd')} / 1e6', 2), 1)} END) AS y{y}"
    for y in params.YEARS) + " FROM annual GROUP BY company")


def lobbying_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings, total spend and spend per filing in thousands per company."""
    return sp.lobbying_intensity(loaded_filings(spark, data_dir))


LOBBYING_INTENSITY_SQL = with_loaded(f"""SELECT company, count(*) AS total_filings,
  {dbl('SUM(spend)')} AS total_spend,
  {rnd(f"{dbl('SUM(spend)')} / count(*) / 1000.0", 1)} AS spend_per_filing_k
FROM loaded WHERE company IS NOT NULL GROUP BY company""")


def company_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend in millions per company, ranked largest first."""
    return sp.company_totals(loaded_filings(spark, data_dir))


COMPANY_TOTALS_SQL = with_loaded(f"""SELECT company, {rnd(f"{dbl('usd')} / 1e6", 1)} AS spend_m,
  CAST(row_number() OVER (ORDER BY usd DESC, company ASC) AS INTEGER) AS rank
FROM (SELECT company, SUM(spend) AS usd FROM loaded WHERE company IS NOT NULL GROUP BY company)""")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the loaded filings."""
    return sp.dataset_summary(loaded_filings(spark, data_dir))


DATASET_SUMMARY_SQL = with_loaded(f"""SELECT count(*) AS filings, count(DISTINCT company) AS companies,
  min(year) AS first_year, max(year) AS last_year,
  {rnd(f"{dbl('SUM(spend)')} / 1e6", 1)} AS total_spend_m FROM loaded""")


def sector_annual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per sector and year with companies and filings behind it."""
    return sp.sector_annual_spend(loaded_filings(spark, data_dir))


SECTOR_ANNUAL_SPEND_SQL = with_loaded(f"""SELECT sector, year, {dbl('SUM(spend)')} AS spend_usd,
  {rnd(f"{dbl('SUM(spend)')} / 1e6", 2)} AS spend_m, count(DISTINCT company) AS companies,
  count(*) AS filings
FROM loaded WHERE company IS NOT NULL AND sector IS NOT NULL GROUP BY sector, year""")


def quarterly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings and spend per company, year and reporting period."""
    return sp.quarterly_spend(loaded_filings(spark, data_dir))


QUARTERLY_SPEND_SQL = with_loaded(f"""SELECT company, year, filing_period, count(*) AS filings,
  {dbl('SUM(spend)')} AS spend FROM loaded WHERE company IS NOT NULL
GROUP BY company, year, filing_period""")


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting periods present per company and year, with filings and spend."""
    return sp.period_coverage(loaded_filings(spark, data_dir))


PERIOD_COVERAGE_SQL = with_loaded(f"""SELECT company, year, count(DISTINCT filing_period) AS periods,
  count(*) AS filings, {dbl('SUM(spend)')} AS spend FROM loaded WHERE company IS NOT NULL
GROUP BY company, year""")


def spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact spend percentiles per company."""
    return sp.spend_percentiles(loaded_filings(spark, data_dir))


SPEND_PERCENTILES_SQL = with_loaded("""SELECT company, count(*) AS filings,
  CAST(list_sort(list(spend))[(count(*) * 50 + 99) // 100] AS DOUBLE) AS p50,
  CAST(list_sort(list(spend))[(count(*) * 90 + 99) // 100] AS DOUBLE) AS p90,
  CAST(max(spend) AS DOUBLE) AS max_spend, CAST(SUM(spend) AS DOUBLE) / count(*) AS mean_spend
FROM loaded WHERE company IS NOT NULL GROUP BY company""")


def spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings far above their company's usual spend."""
    return sp.spend_outliers(loaded_filings(spark, data_dir))


SPEND_OUTLIERS_SQL = with_loaded(f"""SELECT f.filing_uuid, f.company, f.year, {dbl('f.spend')} AS spend,
  ({dbl('f.spend')} - s.mean) / s.sd AS z
FROM loaded f JOIN (
  SELECT company, {dbl('SUM(spend)')} / count(*) AS mean, stddev_pop({dbl('spend')}) AS sd
  FROM loaded WHERE company IS NOT NULL GROUP BY company HAVING count(*) >= 10) s
  ON f.company = s.company
WHERE {dbl('f.spend')} > s.mean + 3.0 * s.sd""")


def spend_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of annual spend per company."""
    return sp.spend_trend_slope(_annual(spark, data_dir))


SPEND_TREND_SLOPE_SQL = with_loaded(f"""SELECT company, count(*) AS years,
  regr_slope({dbl('usd')}, {dbl('year')}) AS slope_usd
FROM (SELECT company, year, SUM(usd) AS usd FROM annual GROUP BY company, year)
GROUP BY company HAVING count(*) >= 2""")


def spend_turning_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter in which each company's spending level shifted most, with the mean quarter before and after."""
    return turning_quarters(loaded_filings(spark, data_dir))


# ---------------------------------------------------------------- topics

def keyword_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword topic flag per loaded filing."""
    return tp.keyword_flags(loaded_filings(spark, data_dir))


KEYWORD_FLAG_SQL = with_loaded(
    f"SELECT filing_uuid, {keyword_flag_sql('specific_issues')} AS topic_flag FROM loaded")


def issue_code_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue-code topic flag per loaded filing."""
    return tp.issue_code_flags(loaded_filings(spark, data_dir))


ISSUE_CODE_FLAG_SQL = with_loaded(
    f"SELECT filing_uuid, {code_flag_sql('issue_codes')} AS topic_flag FROM loaded")


def keyword_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-flagged filings, spend and a text sample per company."""
    return tp.keyword_exposure(loaded_filings(spark, data_dir))


KEYWORD_EXPOSURE_SQL = with_loaded(
    "SELECT company, topic_filings, topic_spend_usd, sample_issue, topic_spend_m FROM exposure",
    EXPOSURE_CTE)


def topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-flagged spend per company, year and sector."""
    return tp.topic_trend(loaded_filings(spark, data_dir))


TOPIC_TREND_SQL = with_loaded(f"""SELECT company, year, sector, {dbl('SUM(spend)')} AS spend,
  {rnd(f"{dbl('SUM(spend)')} / 1e6", 2)} AS spend_m
FROM loaded WHERE company IS NOT NULL AND sector IS NOT NULL AND {code_flag_sql('issue_codes')}
GROUP BY company, year, sector""")


def topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-flagged share of each company's spend."""
    return tp.topic_share(loaded_filings(spark, data_dir))


TOPIC_SHARE_SQL = with_loaded(f"""SELECT company, total_spend_m, topic_spend_m,
  CASE WHEN total_spend_m <> 0 THEN {rnd('topic_spend_m / total_spend_m * 100.0', 1)} END AS share_pct,
  {rnd('total_spend_m - topic_spend_m', 1)} AS non_topic_m
FROM (SELECT company, {rnd(f"{dbl('SUM(spend)')} / 1e6", 1)} AS total_spend_m,
        {rnd(f"{dbl('COALESCE(SUM(spend) FILTER (WHERE ' + code_flag_sql('issue_codes') + '), 0)')} / 1e6", 1)}
          AS topic_spend_m
      FROM loaded WHERE company IS NOT NULL AND sector IS NOT NULL GROUP BY company)""")


def sector_topic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-flagged spend in millions per sector and overall."""
    return tp.sector_topic_rollup(loaded_filings(spark, data_dir))


SECTOR_TOPIC_ROLLUP_SQL = with_loaded(f"""SELECT sector, grouping(sector) = 1 AS is_total,
  {rnd(f"{dbl('SUM(spend)')} / 1e6", 1)} AS spend_m
FROM loaded WHERE company IS NOT NULL AND sector IS NOT NULL AND {code_flag_sql('issue_codes')}
GROUP BY ROLLUP (sector)""")


def keyword_hits_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings and spend mentioning each topic keyword."""
    return tp.keyword_hits_by_term(loaded_filings(spark, data_dir))


KEYWORD_HITS_BY_TERM_SQL = with_loaded(f"""SELECT k.keyword,
  count(f.filing_uuid) AS filings, {dbl('COALESCE(SUM(f.spend), 0)')} AS spend
FROM (SELECT unnest([{quoted(params.TOPIC_KEYWORDS)}]) AS keyword) k
LEFT JOIN (SELECT * FROM loaded WHERE NOT {missing('specific_issues')}) f
  ON contains(lower(f.specific_issues), k.keyword)
GROUP BY k.keyword""")


def topic_definition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings and spend per combination of the keyword and code flags."""
    return tp.topic_definition_agreement(loaded_filings(spark, data_dir))


TOPIC_DEFINITION_AGREEMENT_SQL = with_loaded(f"""SELECT keyword_flag, code_flag, count(*) AS filings,
  {dbl('SUM(spend)')} AS spend
FROM (SELECT {keyword_flag_sql('specific_issues')} AS keyword_flag, {code_flag_sql('issue_codes')} AS code_flag,
        spend FROM loaded)
GROUP BY keyword_flag, code_flag""")


def issue_code_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings, spend and companies per issue code and year."""
    return tp.issue_code_spend(loaded_filings(spark, data_dir))


ISSUE_CODE_SPEND_SQL = with_loaded(f"""SELECT code, year, count(*) AS filings,
  {dbl('SUM(spend)')} AS spend, count(DISTINCT company) AS companies
FROM (SELECT year, company, spend, unnest({code_list('issue_codes')}) AS code FROM loaded)
GROUP BY code, year""")


def issue_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-filed issue code pairs with filings and spend."""
    return tp.issue_code_pairs(loaded_filings(spark, data_dir))


ISSUE_CODE_PAIRS_SQL = with_loaded(f"""SELECT a.code AS code_a, b.code AS code_b, count(*) AS filings,
  {dbl('SUM(a.spend)')} AS spend
FROM (SELECT filing_uuid, spend, unnest({code_list('issue_codes')}) AS code FROM loaded) a
JOIN (SELECT filing_uuid, unnest({code_list('issue_codes')}) AS code FROM loaded) b
  ON a.filing_uuid = b.filing_uuid AND a.code < b.code
GROUP BY a.code, b.code""")


# ---------------------------------------------------------------- agencies

def explode_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per agency entry of a filing, with company, sector and spend."""
    return ag.explode_agencies(loaded_filings(spark, data_dir))


EXPLODE_AGENCIES_SQL = with_loaded(f"""SELECT filing_uuid, company, sector,
  unnest({agency_list('agencies')}) AS agency, {dbl('spend')} AS spend
FROM loaded WHERE company IS NOT NULL""")


def agency_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited spend per company and agency."""
    return ag.agency_spend(loaded_filings(spark, data_dir))


AGENCY_SPEND_SQL = with_loaded(
    f"SELECT company, agency, {dbl('usd')} AS spend FROM credit", TOP_AGENCIES_CTE)


def top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three agencies with most credited spend per company."""
    return ag.top_agencies(loaded_filings(spark, data_dir))


TOP_AGENCIES_SQL = with_loaded("SELECT company, top_agencies FROM tops", TOP_AGENCIES_CTE)


def agency_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies, filings and spend behind each agency."""
    return ag.agency_reach(loaded_filings(spark, data_dir))


AGENCY_REACH_SQL = with_loaded(f"""SELECT agency, count(DISTINCT company) AS companies,
  count(*) AS filings, {dbl('SUM(spend)')} AS spend
FROM (SELECT company, spend, unnest(list_distinct({agency_list('agencies')})) AS agency FROM loaded)
GROUP BY agency""")


def agency_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings and spend per agency and year."""
    return ag.agency_year_trend(loaded_filings(spark, data_dir))


AGENCY_YEAR_TREND_SQL = with_loaded(f"""SELECT agency, year, count(*) AS filings,
  {dbl('SUM(spend)')} AS spend
FROM (SELECT year, spend, unnest(list_distinct({agency_list('agencies')})) AS agency FROM loaded)
GROUP BY agency, year""")


def issue_agency_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings, spend and companies per (issue code, agency) named together on a filing."""
    return ag.issue_agency_spend(loaded_filings(spark, data_dir))


ISSUE_AGENCY_SPEND_SQL = with_loaded(f"""SELECT code, agency, count(*) AS filings,
  {dbl('SUM(spend)')} AS spend, count(DISTINCT company) AS companies
FROM (SELECT company, spend, code, unnest(list_distinct({agency_list('agencies')})) AS agency
      FROM (SELECT company, spend, agencies, unnest({code_list('issue_codes')}) AS code FROM loaded))
GROUP BY code, agency""")


def company_agency_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most alike companies by agency targeting, per company."""
    return ag.company_agency_similarity(loaded_filings(spark, data_dir))


COMPANY_AGENCY_SIMILARITY_SQL = with_loaded("""SELECT company, other, similarity,
  CAST(rank AS INTEGER) AS rank
FROM (
  SELECT c1.company, c2.company AS other,
    CASE WHEN COALESCE(n1.norm, 0) = 0 OR COALESCE(n2.norm, 0) = 0 THEN 0.0
         ELSE COALESCE(d.dot, 0.0) / (n1.norm * n2.norm) END AS similarity,
    row_number() OVER (PARTITION BY c1.company ORDER BY
      CASE WHEN COALESCE(n1.norm, 0) = 0 OR COALESCE(n2.norm, 0) = 0 THEN 0.0
           ELSE COALESCE(d.dot, 0.0) / (n1.norm * n2.norm) END DESC, c2.company ASC) AS rank
  FROM companies c1 JOIN companies c2 ON c1.company <> c2.company
  LEFT JOIN norms n1 ON n1.company = c1.company
  LEFT JOIN norms n2 ON n2.company = c2.company
  LEFT JOIN dots d ON d.a = c1.company AND d.b = c2.company)
WHERE rank <= 3""", TOP_AGENCIES_CTE,
    "vec AS (SELECT company, agency, CAST(usd AS DOUBLE) AS v FROM credit)",
    "companies AS (SELECT DISTINCT company FROM loaded WHERE company IS NOT NULL)",
    "norms AS (SELECT company, sqrt(SUM(v * v)) AS norm FROM vec GROUP BY company)",
    "dots AS (SELECT x.company AS a, y.company AS b, SUM(x.v * y.v) AS dot FROM vec x "
    "JOIN vec y ON x.agency = y.agency AND x.company <> y.company GROUP BY x.company, y.company)")


# ---------------------------------------------------------------- registrants

def registrant_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registrants and filings per company."""
    return rg.registrant_spread(loaded_filings(spark, data_dir))


REGISTRANT_SPREAD_SQL = with_loaded("""SELECT company, count(DISTINCT registrant_name) AS registrants,
  count(*) AS filings FROM loaded WHERE company IS NOT NULL GROUP BY company""")


def registrant_company_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-registrant edges with filings, spend and year span."""
    return rg.registrant_company_network(loaded_filings(spark, data_dir))


REGISTRANT_COMPANY_NETWORK_SQL = with_loaded(f"""SELECT company, registrant_name AS registrant,
  count(*) AS filings, {dbl('SUM(spend)')} AS spend, min(year) AS first_year, max(year) AS last_year
FROM loaded WHERE company IS NOT NULL AND registrant_name IS NOT NULL
GROUP BY company, registrant_name""")


def registrant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concentration of each company's spend across registrants."""
    return rg.registrant_concentration(loaded_filings(spark, data_dir))


REGISTRANT_CONCENTRATION_SQL = with_loaded(f"""SELECT company, count(*) AS registrants,
  10000.0 * SUM(s * s) AS hhi, arg_min(r, {{'neg': -usd, 'r': r}}) AS top_registrant,
  arg_min(s, {{'neg': -usd, 'r': r}}) * 100.0 AS top_share_pct
FROM (SELECT company, r, usd, {dbl('usd')} / {dbl('SUM(usd) OVER (PARTITION BY company)')} AS s
      FROM (SELECT company, registrant_name AS r, SUM(spend) AS usd FROM loaded
            WHERE company IS NOT NULL AND registrant_name IS NOT NULL AND spend > 0
            GROUP BY company, registrant_name))
GROUP BY company""")


def registrant_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registrant's share of the year's spend."""
    return rg.registrant_market_share(loaded_filings(spark, data_dir))


REGISTRANT_MARKET_SHARE_SQL = with_loaded(f"""SELECT a.registrant, a.year, a.filings,
  {dbl('a.usd')} AS spend,
  CASE WHEN t.total <> 0 THEN {dbl('a.usd')} / {dbl('t.total')} * 100.0 END AS share_pct
FROM (SELECT registrant_name AS registrant, year, count(*) AS filings, SUM(spend) AS usd FROM loaded
      WHERE registrant_name IS NOT NULL GROUP BY registrant_name, year) a
JOIN (SELECT year, SUM(spend) AS total FROM loaded GROUP BY year) t ON a.year = t.year""")


def registrant_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firms taken on and dropped by each company from one year to the next."""
    return rg.registrant_switching(loaded_filings(spark, data_dir))


REGISTRANT_SWITCHING_SQL = with_loaded(f"""SELECT company, year,
  count(*) FILTER (WHERE prev IS NULL) AS registrants_new,
  count(*) FILTER (WHERE cur IS NULL) AS registrants_dropped,
  count(*) FILTER (WHERE cur IS NOT NULL AND prev IS NOT NULL) AS registrants_kept,
  {dbl('COALESCE(SUM(cur) FILTER (WHERE prev IS NULL), 0)')} AS spend_new,
  {dbl('COALESCE(SUM(prev) FILTER (WHERE cur IS NULL), 0)')} AS spend_dropped
FROM (
  SELECT COALESCE(c.company, p.company) AS company, COALESCE(c.year, p.year) AS year, c.usd AS cur,
         p.usd AS prev
  FROM per c FULL OUTER JOIN (SELECT company, r, year + 1 AS year, usd FROM per) p
    ON c.company = p.company AND c.r = p.r AND c.year = p.year) x
WHERE EXISTS (SELECT 1 FROM yrs a JOIN yrs b ON a.company = b.company AND a.year = b.year + 1
              WHERE a.company = x.company AND a.year = x.year)
GROUP BY company, year""",
    "per AS (SELECT company, registrant_name AS r, year, SUM(spend) AS usd FROM loaded "
    "WHERE company IS NOT NULL AND registrant_name IS NOT NULL GROUP BY company, registrant_name, year)",
    "yrs AS (SELECT DISTINCT company, year FROM per)")


# ---------------------------------------------------------------- audits of the raw export

def uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids and rows in the raw export."""
    return au.uniqueness_audit(read_exports(spark, data_dir))


UNIQUENESS_AUDIT_SQL = """SELECT count(*) AS rows, count(DISTINCT filing_uuid) AS distinct_ids,
  count(*) - count(DISTINCT filing_uuid) AS duplicate_rows,
  count(*) - count(DISTINCT line_no) AS exact_copies,
  (SELECT count(*) FROM (SELECT filing_uuid FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM filing_exports)
                         GROUP BY filing_uuid HAVING count(*) > 1)) AS conflicting_ids
FROM filing_exports"""


def cross_company_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing ids labelled with more than one company."""
    return au.cross_company_duplicates(read_exports(spark, data_dir))


CROSS_COMPANY_DUPLICATES_SQL = """SELECT filing_uuid, count(DISTINCT company) AS companies,
  count(*) AS rows, first(company ORDER BY line_no) AS first_company
FROM filing_exports GROUP BY filing_uuid HAVING count(DISTINCT company) >= 2"""


def spend_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of raw spend text."""
    return au.spend_parse_audit(read_exports(spark, data_dir))


def _spend_class_sql() -> str:
    from lobbyspark.plans._sql import decimal, number_ok
    t = trim("lobbying_spend")
    return (f"CASE WHEN {missing(t)} THEN 'missing' "
            f"WHEN {number_ok('lobbying_spend')} AND {decimal('lobbying_spend')} < 0 THEN 'negative' "
            f"WHEN {number_ok('lobbying_spend')} AND {decimal('lobbying_spend')} IS NOT NULL THEN 'number' "
            "ELSE 'junk' END")


SPEND_PARSE_AUDIT_SQL = f"""SELECT class, count(*) AS rows, count(DISTINCT filing_uuid) AS filings
FROM (SELECT filing_uuid, {_spend_class_sql()} AS class FROM filing_exports) GROUP BY class"""


# ---------------------------------------------------------------- profiles and briefs

def _profile_input(spark, data_dir):
    return stage(loaded_filings(spark, data_dir).select(*pr.PROFILE_COLUMNS))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per company, also written as JSON lines (nulls kept) and read back."""
    profiles = pr.company_profiles(_profile_input(spark, data_dir))
    path = output_dir(spark, "company_profiles")
    write_json_lines(profiles, path)
    return spark.read.schema(profiles.schema).json(path)


COMPANY_PROFILES_SQL = with_loaded(f"""SELECT b.company, COALESCE(b.sector, 'UNKNOWN') AS sector,
  {rnd(f"COALESCE({dbl('t.usd')}, 0.0) / 1e6", 1)} AS total_spend_m,
  CASE WHEN g.company IS NULL THEN 0.0 ELSE g.growth_pct END AS growth_pct,
  CASE WHEN g.company IS NULL THEN 'UNKNOWN' ELSE g.signal END AS signal,
  COALESCE(tp.top_agencies, 'N/A') AS top_agencies,
  COALESCE(e.topic_filings, 0) AS topic_filings, COALESCE(e.topic_spend_m, 0.0) AS topic_spend_m,
  COALESCE(substring(b.sample.t, 1, {params.PROFILE_SAMPLE_CAP}), '') AS sample_issue
FROM (SELECT company, max(sector) AS sector,
        min(CASE WHEN NOT {missing('specific_issues')} THEN {{'l': line_no, 't': specific_issues}} END)
          AS sample
      FROM loaded WHERE company IS NOT NULL GROUP BY company) b
LEFT JOIN (SELECT company, SUM(usd) AS usd FROM annual GROUP BY company) t ON t.company = b.company
LEFT JOIN signals g ON g.company = b.company
LEFT JOIN tops tp ON tp.company = b.company
LEFT JOIN exposure e ON e.company = b.company""", GROWTH_CTE, TOP_AGENCIES_CTE, EXPOSURE_CTE)


def brief_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields of each company brief."""
    return pr.brief_header(loaded_filings(spark, data_dir))


BRIEF_HEADER_SQL = with_loaded(f"""SELECT a.company, upper(a.company) AS company_upper, a.sector,
  {rnd(f"{dbl('a.usd')} / 1e6", 1)} AS total_spend_m, g.signal, l.yoy_pct AS latest_yoy_pct
FROM (SELECT company, max(sector) AS sector, SUM(usd) AS usd FROM annual GROUP BY company) a
LEFT JOIN signals g ON g.company = a.company
LEFT JOIN (SELECT company, max(year) AS y FROM yoy GROUP BY company) m
  ON m.company = a.company
LEFT JOIN yoy l ON l.company = a.company AND l.year = m.y""", GROWTH_CTE, YOY_CTE)


def brief_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A briefing prompt per company, rendered from its profile fields."""
    return pr.brief_prompts(pr.company_profiles(_profile_input(spark, data_dir)))


def first_seen_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company of the earliest filing in file order."""
    return pr.first_seen_company(loaded_filings(spark, data_dir))


FIRST_SEEN_COMPANY_SQL = with_loaded("""SELECT min({'l': line_no, 'c': company}).c AS company,
  min({'l': line_no, 'c': company}).l AS line_no FROM loaded WHERE company IS NOT NULL""")


def ranked_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies ranked in the growth, topic and intensity reports."""
    return pr.ranked_reports(loaded_filings(spark, data_dir))


RANKED_REPORTS_SQL = with_loaded(f"""SELECT report, company, value,
  CAST(row_number() OVER (PARTITION BY report ORDER BY value DESC NULLS LAST, company ASC) AS INTEGER)
    AS rank
FROM (SELECT 'growth' AS report, company, growth_pct AS value FROM signals
      UNION ALL SELECT 'topic', company, topic_spend_usd FROM exposure
      UNION ALL SELECT 'intensity', company,
        {rnd(f"{dbl('SUM(spend)')} / count(*) / 1000.0", 1)}
        FROM loaded WHERE company IS NOT NULL GROUP BY company)""", GROWTH_CTE, EXPOSURE_CTE)
