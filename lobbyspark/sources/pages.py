"""Landed filing pages: declared JSON schema and parsing.

Each row of ``filing_pages`` is one HTTP response of the paged filings search.
A page is read first as a list of raw filings, then each filing by itself against
a declared schema, never an inferred one.  Scalars that arrive either as JSON
numbers or as text (years, amounts) are declared as strings, which keeps their
exact text for lenient parsing later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAMED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

ACTIVITY = T.StructType([
    T.StructField("general_issue_code", T.StringType()),
    T.StructField("specific_issues", T.StringType()),
    # Entities are plain strings or {id, name} objects; a variant keeps both forms apart.
    T.StructField("government_entities", T.ArrayType(T.VariantType())),
])

FILING = T.StructType([
    T.StructField("filing_uuid", T.StringType()),
    T.StructField("filing_type", T.StringType()),
    T.StructField("filing_year", T.StringType()),
    T.StructField("filing_period", T.StringType()),
    T.StructField("income", T.StringType()),
    T.StructField("expenses", T.StringType()),
    T.StructField("client", NAMED),
    T.StructField("registrant", NAMED),
    T.StructField("dt_posted", T.StringType()),
    T.StructField("lobbying_activities", T.ArrayType(ACTIVITY)),
])

# Just enough of a filing for audits of the crawl itself: its id and the returned
# client name.  Reading this outline skips the nested activities, the costly part.
FILING_OUTLINE = T.StructType([
    T.StructField("filing_uuid", T.StringType()),
    T.StructField("client", NAMED),
])

# Only the id and the two amounts, for spend resolution.
FILING_AMOUNTS = T.StructType([
    T.StructField("filing_uuid", T.StringType()),
    T.StructField("income", T.StringType()),
    T.StructField("expenses", T.StringType()),
])

# Filings stay raw text here, so that an odd field in one spoils no other.
PAGE = "array<struct<next:string,results:array<string>>>"


def with_parsed_body(pages: DataFrame, body_col: str = "body", filing: T.StructType = FILING) -> DataFrame:
    """Add ``page`` (next link and results, read as ``filing``), ``json_ok`` and ``has_results``.

    The body is read as the only element of a list, which makes text behind a
    complete page invalid, too.  A body without a list of results is parsed once
    more, to tell invalid JSON from other valid JSON.
    """
    listed = F.concat(F.lit("["), F.col(body_col), F.lit("]"))
    read = pages.withColumn("_read", F.from_json(listed, PAGE))
    one = F.when(F.size("_read") == 1, F.col("_read")[0])
    any_json = F.try_parse_json(listed)
    valid = F.try_variant_get(any_json, "$[0]", "variant").isNotNull() & F.try_variant_get(
        any_json, "$[1]", "variant").isNull()
    results = F.transform(one["results"], lambda r: F.from_json(r, filing))
    return (
        read.withColumn("has_results", one["results"].isNotNull())
        .withColumn("json_ok", F.when(F.col("has_results"), F.lit(True)).otherwise(F.coalesce(valid, F.lit(False))))
        .withColumn("page", F.struct(one["next"].alias("next"), results.alias("results")))
        .drop("_read")
    )


def entity_name(entity: Column) -> Column:
    """Name of a government entity: the string itself, or the ``name`` of an object."""
    return F.when(
        F.schema_of_variant(entity) == F.lit("STRING"),
        F.try_variant_get(entity, "$", "string"),
    ).otherwise(F.try_variant_get(entity, "$.name", "string"))
