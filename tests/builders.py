"""Small hand-made tables for tests.  All names, amounts and texts are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

EXPORT_SCHEMA = (
    "filing_uuid string, filing_year string, filing_period string, company string, "
    "client_name_raw string, registrant_name string, lobbying_spend string, issue_codes string, "
    "specific_issues string, agencies string, line_no long"
)
PAGE_SCHEMA = (
    "fetch_id long, crawl_id long, request_alias string, request_year int, page_no int, "
    "http_status int, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string"
)


def export_row(uuid, year, company, spend, line_no, *, period="first_quarter", registrant="Firm A",
               codes=None, text=None, agencies=None, client=None):
    return (uuid, None if year is None else str(year), period, company, client or (company or "").upper(),
            registrant, None if spend is None else str(spend), codes, text, agencies, line_no)


def exports(spark, rows):
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def sectors(spark, pairs):
    return spark.createDataFrame(pairs, "company string, sector string")


def aliases(spark, rows):
    return spark.createDataFrame(rows, "alias string, company string, alias_rank int")


def filing(uuid, *, year=2023, income=None, expenses=None, client="ACME", registrant="Firm A",
           period="first_quarter", activities=None):
    f = {"filing_uuid": uuid, "filing_type": "Q1", "filing_year": year, "filing_period": period,
         "income": income, "expenses": expenses,
         "client": None if client is None else {"id": 1, "name": client},
         "registrant": {"id": 2, "name": registrant}, "dt_posted": "2023-04-01T00:00:00-04:00",
         "lobbying_activities": activities}
    return f


def body(results, next_url=None):
    return json.dumps({"count": len(results), "next": next_url, "previous": None, "results": results})


def page(fetch_id, alias, year, page_no, text_body, *, crawl=0, status=200, lag_minutes=1):
    fetched = datetime(2025, 8, 1) + timedelta(hours=fetch_id)
    return (fetch_id, crawl, alias, year, page_no, status, fetched, fetched + timedelta(minutes=lag_minutes),
            text_body)


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)
