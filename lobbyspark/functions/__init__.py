"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions``, so they run inside the
JVM under whole-stage code generation; none is a Python UDF.
"""

from lobbyspark.functions.numbers import (
    NUMBER_PATTERN,
    parse_decimal,
    parse_year,
    round_half_even,
    to_money,
)
from lobbyspark.functions.text import (
    WHITESPACE_EDGES,
    agency_list,
    code_list,
    is_missing_text,
    keyword_flag,
    keyword_hit,
    code_flag,
    trim_ws,
)

__all__ = [
    "NUMBER_PATTERN",
    "WHITESPACE_EDGES",
    "agency_list",
    "code_flag",
    "code_list",
    "is_missing_text",
    "keyword_flag",
    "keyword_hit",
    "parse_decimal",
    "parse_year",
    "round_half_even",
    "to_money",
    "trim_ws",
]
