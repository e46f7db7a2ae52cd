"""lobbyspark: lobbying-disclosure analytics as Spark DataFrame jobs.

Raw filing pages and flat filing exports go in; deduplicated, labelled filings
and the spend, topic, agency, registrant and profile reports come out.  Every
operator is a function from DataFrames to a DataFrame built on Spark's own
functions, so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["params", "session"]
