"""From landed filing pages to clean, labelled, deduplicated filings.

Pipeline (all narrow until the dedup exchange):

1. parse each body once against the declared schema (``sources.pages``);
2. give every page a reject reason or none: status not 200, unreadable
   JSON, no results list, or a searched name missing from the alias list;
3. explode the results of good pages with their 0-based position, resolve
   spend from income and expenses, and give every result a reject reason or
   none: unreadable amount, missing client, unreadable year;
4. flatten kept results to the ten filing fields, dropping spend 0;
5. keep the first copy of each filing id in ingest order
   (crawl, alias rank, year, page, fetch id, position): one hash exchange on
   ``filing_uuid``.

The alias list is a small fixed dimension; the planner broadcasts it when
its size statistics allow and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lobbyspark import params
from lobbyspark.functions import parse_decimal, parse_year, trim_ws
from lobbyspark.functions import round_half_even as rnd
from lobbyspark.sources.pages import FILING_AMOUNTS, FILING_OUTLINE, entity_name, with_parsed_body

SPEND_TYPE = DecimalType(18, 2)
INGEST_ORDER = ("crawl_id", "alias_rank", "request_year", "page_no", "fetch_id", "position")
FILING_COLUMNS = (
    "filing_uuid", "filing_year", "filing_period", "company", "client_name_raw",
    "registrant_name", "lobbying_spend", "issue_codes", "specific_issues", "agencies",
)
PAGE_REASONS = ("http_status", "bad_json", "no_results", "unlisted_alias")
FILING_REASONS = ("bad_amount", "null_client", "bad_year")


def labelled_pages(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Parsed pages with the company and rank of their searched alias and a page reject reason."""
    parsed = with_parsed_body(pages)
    dim = aliases.select(F.col("alias").alias("_alias"), "company", "alias_rank")
    j = parsed.join(dim, parsed["request_alias"] == dim["_alias"], "left").drop("_alias")
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(~F.col("json_ok"), F.lit("bad_json"))
        .when(~F.col("has_results"), F.lit("no_results"))
        .when(F.col("company").isNull(), F.lit("unlisted_alias"))
    )
    return j.withColumn("page_reason", reason)


def _amount(c):
    """Income or expenses: null or '' count 0; a number or numeric text is read; other text gives null."""
    col = F.col(c)
    return F.when(col.isNull() | (col == F.lit("")), F.lit(0).cast("decimal(38,6)")).otherwise(
        parse_decimal(col))


def resolved_spend(income, expenses):
    """Income when above 0, else expenses; never their sum.  Null when either is unreadable or the result too large."""
    return F.when(income.isNull() | expenses.isNull(), F.lit(None)).when(
        income > 0, income).otherwise(expenses).try_cast(SPEND_TYPE)


def readable_results(pages: DataFrame) -> DataFrame:
    """Results of status-200 pages whose body parses with a results list, one row each.

    Expects parsed pages; keeps their landing columns and adds ``position``
    (0-based) and the raw result struct ``f``.
    """
    good = pages.where((F.col("http_status") == 200) & F.col("has_results"))
    keep = [c for c in pages.columns if c not in ("page", "body", "json_ok", "has_results", "page_reason")]
    return good.select(*keep, F.posexplode("page.results").alias("position", "f"))


def resolve_results(results: DataFrame) -> DataFrame:
    """Add ``income``, ``expenses``, ``spend``, ``year`` and the filing reject ``reason``."""
    r = results.withColumn("_income", _amount("f.income")).withColumn(
        "_expenses", _amount("f.expenses"))
    r = r.withColumn("spend", resolved_spend(F.col("_income"), F.col("_expenses"))).withColumn(
        "year", parse_year("f.filing_year"))
    filing_reason = (
        F.when(F.col("f").isNull(), F.lit(None))
        .when(F.col("spend").isNull(), F.lit("bad_amount"))
        .when(F.col("f.client").isNull(), F.lit("null_client"))
        .when(F.col("year").isNull(), F.lit("bad_year"))
    )
    reason = F.coalesce(F.col("page_reason"), filing_reason) if "page_reason" in results.columns else filing_reason
    return r.withColumn("reason", reason).drop("_income", "_expenses")


def _issue_codes(acts):
    codes = F.transform(acts, lambda a: a["general_issue_code"])
    return F.array_sort(F.array_distinct(F.filter(codes, lambda c: c.isNotNull() & (c != F.lit("")))))


def _issue_text(acts, cap: int):
    texts = F.filter(F.transform(acts, lambda a: a["specific_issues"]),
                     lambda t: t.isNotNull() & (t != F.lit("")))
    return F.substring(F.array_join(texts, " | "), 1, cap)


def _agencies(acts, cap: int):
    entities = F.flatten(F.transform(
        acts, lambda a: F.coalesce(a["government_entities"], F.array().cast("array<variant>"))))
    names = F.transform(entities, lambda e: trim_ws(entity_name(e)))
    kept = F.filter(names, lambda n: n.isNotNull() & (n != F.lit("")))
    return F.slice(F.array_sort(F.array_distinct(kept)), 1, cap)


def flatten_results(resolved: DataFrame, text_cap: int = params.ISSUE_TEXT_CAP,
                    agency_cap: int = params.AGENCY_CAP) -> DataFrame:
    """The ten filing fields of each kept result (no reject reason, spend not 0), with its origin."""
    kept = resolved.where(F.col("reason").isNull() & F.col("f").isNotNull() & (F.col("spend") != 0))
    acts = F.coalesce(F.col("f.lobbying_activities"),
                      F.array().cast(resolved.schema["f"].dataType["lobbying_activities"].dataType))
    return kept.select(
        "fetch_id", F.col("position").cast("int").alias("position"), "crawl_id", "alias_rank",
        "request_alias", "request_year", "page_no",
        F.col("f.filing_uuid").alias("filing_uuid"),
        F.col("f.filing_type").alias("filing_type"),
        F.col("year").alias("filing_year"),
        F.col("f.filing_period").alias("filing_period"),
        "company",
        F.coalesce(F.col("f.client.name"), F.lit("")).alias("client_name_raw"),
        F.coalesce(F.col("f.registrant.name"), F.lit("")).alias("registrant_name"),
        F.col("spend").alias("lobbying_spend"),
        _issue_codes(acts).alias("issue_codes"),
        _issue_text(acts, text_cap).alias("specific_issues"),
        _agencies(acts, agency_cap).alias("agencies"),
    )


def triage(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """One pass over landed pages: a row per result of a good page, and a row per rejected page.

    Each row carries its ``reason`` (page reason first, then filing reason)
    or none.  Both the quarantine and the flattened filings derive from
    this, so a job that needs both parses every body once.
    """
    labelled = labelled_pages(pages, aliases)
    good = F.col("page_reason").isNull()
    results = F.when(good & (F.col("http_status") == 200) & F.col("has_results"), F.col("page.results"))
    keep = [c for c in labelled.columns if c not in ("page", "body", "json_ok", "has_results")]
    rows = labelled.select(*keep, F.posexplode_outer(results).alias("position", "f"))
    rows = rows.where(F.col("page_reason").isNotNull() | F.col("f").isNotNull())
    return resolve_results(rows)


def flatten_pages(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every kept filing result of every landed page, before deduplication."""
    return flatten_results(triage(pages, aliases))


def rejects_of(triaged: DataFrame) -> DataFrame:
    """Rejected pages (filing id null) and rejected filings, with their reason."""
    r = triaged.where(F.col("reason").isNotNull())
    return r.select("fetch_id", F.when(F.col("page_reason").isNull(), F.col("f.filing_uuid")).alias(
        "filing_uuid"), "reason")


def first_in_ingest_order(flat: DataFrame) -> DataFrame:
    """Keep the first copy of each filing id in ingest order."""
    w = Window.partitionBy("filing_uuid").orderBy(*[F.col(c).asc() for c in INGEST_ORDER])
    return flat.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def export_rows(flat: DataFrame) -> DataFrame:
    """Flattened filings in the shape of the flat export: all text, lists joined by ``|``.

    Their place in ingest order stands in for ``line_no``.  It is a struct that
    compares like a line number, so no sort has to number the rows.
    """
    texts = [F.col(c).cast("string").alias(c) for c in FILING_COLUMNS if c not in ("issue_codes", "agencies")]
    return flat.select(*texts, *[F.array_join(c, "|").alias(c) for c in ("issue_codes", "agencies")],
                       F.struct(*INGEST_ORDER).alias("line_no"))


def ingest_pages(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """One clean, labelled row per filing id, in the ten filing columns."""
    return first_in_ingest_order(flatten_pages(pages, aliases)).select(*FILING_COLUMNS)


def quarantine(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every rejected page (filing id null) and every rejected filing of a good page, with its reason."""
    return rejects_of(triage(pages, aliases))


def resolve_spend(pages: DataFrame) -> DataFrame:
    """Spend of every result of a readable status-200 page, before any filtering (null if unreadable)."""
    results = readable_results(with_parsed_body(pages, filing=FILING_AMOUNTS))
    spend = resolved_spend(_amount("f.income"), _amount("f.expenses"))
    return results.select("fetch_id", F.col("position").cast("int").alias("position"),
                          F.col("f.filing_uuid").alias("filing_uuid"), spend.alias("spend"))


def ingest_tally(flat: DataFrame) -> DataFrame:
    """Before deduplication: filings and spend per (company, alias, year), and per company.

    Both levels come from one aggregate over grouping sets.
    """
    g = flat.groupingSets(
        [["company", "request_alias", "request_year"], ["company"]],
        "company", "request_alias", "request_year",
    ).agg(F.count(F.lit(1)).alias("filings"), F.sum("lobbying_spend").alias("_usd"),
          F.grouping_id().alias("_gid"))
    return g.select(
        F.when(F.col("_gid") == 0, F.lit("alias")).otherwise(F.lit("company")).alias("level"),
        "company", F.col("request_alias").alias("alias"), F.col("request_year").alias("year"),
        "filings", rnd(F.col("_usd").cast("double") / F.lit(1e6), 1).alias("spend_m"),
    )


def unmatched_client_names(pages: DataFrame) -> DataFrame:
    """Returned client names that differ from the searched name, counted per pair."""
    results = readable_results(with_parsed_body(pages, filing=FILING_OUTLINE))
    name = F.col("f.client.name")
    r = results.where(name.isNotNull() & (name != F.col("request_alias"))).select(
        "request_alias", name.alias("client_name"))
    a = r.groupBy("request_alias", "client_name").agg(F.count(F.lit(1)).alias("results"))
    return a.withColumn("case_only", F.upper(trim_ws(F.col("client_name")))
                        == F.upper(trim_ws(F.col("request_alias"))))


def fetch_status_summary(pages: DataFrame) -> DataFrame:
    """Per crawl and status: responses, unreadable bodies, bodies without results and result count."""
    p = with_parsed_body(pages, filing=FILING_OUTLINE)
    return p.groupBy("crawl_id", "http_status").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(~F.col("json_ok"), F.lit(1))).alias("bad_json"),
        F.count(F.when(F.col("json_ok") & ~F.col("has_results"), F.lit(1))).alias("no_results"),
        F.coalesce(F.sum(F.when(F.col("has_results"), F.size("page.results"))), F.lit(0)).cast(
            "long").alias("results"),
    )


def late_page_audit(pages: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Pages that reached the table more than ``max_lag_seconds`` after they were fetched."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))
    late = pages.where(lag_us > F.lit(max_lag_seconds * 1_000_000))
    return late.select("fetch_id", "request_alias", "request_year", "page_no",
                       F.timestamp_diff("SECOND", F.col("fetched_at"), F.col("landed_at")).cast(
                           "long").alias("lag_seconds"))


def restart_fetch_plan(pages: DataFrame) -> DataFrame:
    """Request chains with no complete crawl, so only those are fetched again.

    A chain (crawl, alias, year) is complete when pages 1..n are all landed
    readable with results and page n has no next link.
    """
    p = with_parsed_body(pages, filing=FILING_OUTLINE)
    chain = ["crawl_id", "request_alias", "request_year"]
    landed = (F.col("http_status") == 200) & F.col("has_results")
    # One row per (chain, page number) seen; the window then spans one chain's pages.
    per_page = p.groupBy(*chain, "page_no").agg(
        F.max(landed.cast("int")).alias("_landed"),
        F.max((landed & F.col("page.next").isNull()).cast("int")).alias("_terminal"),
    )
    w = Window.partitionBy(*chain)
    marked = per_page.withColumn(
        "_last", F.min(F.when(F.col("_terminal") == 1, F.col("page_no"))).over(w))
    c = marked.groupBy(*chain).agg(
        F.first("_last").alias("_last"),
        F.max(F.when(F.col("_landed") == 1, F.col("page_no"))).alias("_top"),
        F.count(F.when((F.col("_landed") == 1) & (F.col("page_no") >= 1)
                       & (F.col("page_no") <= F.col("_last")), F.lit(1))).alias("_have"),
    ).withColumn("_complete", F.col("_last").isNotNull() & (F.col("_have") == F.col("_last")))
    per = c.groupBy("request_alias", "request_year").agg(
        F.max(F.col("_complete").cast("int")).alias("_any_complete"),
        F.coalesce(F.max("_top"), F.lit(0)).cast("int").alias("last_page"),
        F.countDistinct("crawl_id").alias("crawls"),
    )
    return per.where(F.col("_any_complete") == 0).select(
        "request_alias", "request_year", "last_page", "crawls")


def amendment_share(flat: DataFrame) -> DataFrame:
    """Per company and filing year of ingested filings: filings, amendments and their share and spend.

    An amendment is a filing whose type ends in 'A' (a corrected or re-filed
    report); a high share flags companies whose disclosures keep changing.
    Counts use the deduplicated filings (first copy in ingest order).
    """
    kept = first_in_ingest_order(flat)
    amended = F.coalesce(F.col("filing_type").endswith("A"), F.lit(False))
    a = kept.groupBy("company", "filing_year").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count(F.when(amended, F.lit(1))).alias("amendments"),
        F.sum(F.when(amended, F.col("lobbying_spend"))).alias("_amended"),
    )
    return a.select(
        "company", "filing_year", "filings", "amendments",
        (F.col("amendments") / F.col("filings") * F.lit(100.0)).alias("amendment_share_pct"),
        F.coalesce(F.col("_amended"), F.lit(0)).cast("decimal(18,2)").alias("amended_spend"),
    )


def alias_year_grid(aliases: DataFrame, years=params.YEARS, page_limit: int = params.PAGE_LIMIT) -> DataFrame:
    """Every request of the acquisition: each alias for each year, with its encoded query string.

    The years are a short literal list exploded per alias row, so no join is needed.
    """
    g = aliases.select("alias", "company", "alias_rank",
                       F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    query = F.concat(F.lit("client_name="), F.url_encode("alias"), F.lit("&filing_year="),
                     F.col("year").cast("string"), F.lit(f"&format=json&limit={page_limit}"))
    return g.select("alias", F.col("year").cast("int").alias("year"), "company", "alias_rank",
                    query.alias("query"))


def normal_name(name: Column) -> Column:
    """A client name in upper case, with each run of characters other than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]+", " "))


def alias_suggestions(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each returned client name that no alias matches, the alias that takes the fewest edits to reach.

    Names count once per normal form.  The request list is one small row that every
    task holds, so each distinct name is compared where it is.
    """
    results = readable_results(with_parsed_body(pages, filing=FILING_OUTLINE))
    listed = aliases.select(normal_name(F.col("alias")).alias("name"), "alias_rank", "alias", "company")
    returned = results.select(normal_name(F.col("f.client.name")).alias("name"), F.col("f.filing_uuid").alias("filing_uuid")).where("name != ''")
    # Repeated pages repeat their filings; each id counts once.
    names = returned.distinct().groupBy("name").agg(F.count("filing_uuid").alias("filings")).join(listed, "name", "left_anti")
    request_list = listed.agg(F.collect_list(F.struct("name", "alias_rank", "alias", "company")).alias("listed"))
    nearest = F.array_min(F.transform("listed", lambda a: F.struct(
        F.levenshtein(F.col("name"), a["name"]).alias("distance"), a["alias_rank"].alias("alias_rank"), a["alias"].alias("alias"),
        a["company"].alias("company"))))
    return names.crossJoin(F.broadcast(request_list)).select("name", "filings", nearest.alias("a")).select(
        "name", "filings", "a.distance", "a.alias", "a.company")
