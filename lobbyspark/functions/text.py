"""Text, list and topic predicates over filing columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lobbyspark import params

# Leading or trailing white space: tabs, line breaks, no-break and other Unicode spaces.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
WHITESPACE_EDGES = rf"^{_WS}+|{_WS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip white space of any kind from both ends (``trim`` only strips the space character)."""
    return F.regexp_replace(_col(c), WHITESPACE_EDGES, "")


def is_missing_text(c, missing: Iterable[str] = params.MISSING_TEXT) -> Column:
    """True for null and for the words that stand for a missing value."""
    c = _col(c)
    return c.isNull() | c.isin(list(missing))


def agency_list(c) -> Column:
    """Pipe-joined agency text as an array: entries trimmed, '' and 'nan' dropped, repeats kept."""
    parts = F.transform(F.split(_col(c), r"\|"), trim_ws)
    return F.filter(parts, lambda a: (a != F.lit("")) & (a != F.lit("nan")))


def code_list(c) -> Column:
    """Pipe-joined issue codes as a distinct array: entries trimmed, empty ones dropped."""
    parts = F.transform(F.split(_col(c), r"\|"), trim_ws)
    return F.array_distinct(F.filter(parts, lambda a: a != F.lit("")))


def code_flag(c, codes: Iterable[str] = params.TOPIC_CODES) -> Column:
    """True when any trimmed '|'-separated entry equals one of the codes exactly."""
    parts = F.transform(F.split(_col(c), r"\|"), trim_ws)
    wanted = F.array(*[F.lit(x) for x in codes])
    return F.coalesce(F.arrays_overlap(parts, wanted), F.lit(False))


def keyword_hit(c, keyword: str) -> Column:
    """True when the lower-cased text contains the keyword as a plain substring."""
    return F.coalesce(F.lower(_col(c)).contains(keyword), F.lit(False))


def keyword_flag(c, keywords: Iterable[str] = params.TOPIC_KEYWORDS,
                 missing: Iterable[str] = params.MISSING_TEXT) -> Column:
    """True when the lower-cased text contains any keyword; missing text is never flagged."""
    lowered = F.lower(_col(c))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | lowered.contains(k)
    return F.when(is_missing_text(c, missing), F.lit(False)).otherwise(F.coalesce(hit, F.lit(False)))
