"""Default parameters of the reports.

Every operator takes these as arguments; the values here are the defaults the
reports were designed around.
"""

# Years the acquisition requests, and the year that splits "before" from "after".
YEARS = (2020, 2021, 2022, 2023, 2024, 2025)
SPLIT_YEAR = 2022

# The last year holds only part of its filings: two of four quarters.
PARTIAL_YEAR = 2025
PERIODS_SEEN = 2
PERIODS_PER_YEAR = 4

# Growth signal thresholds, in percent, and the labels they give.
HIGH_URGENCY_ABOVE = 30.0
ELEVATED_ABOVE = 10.0
SIGNAL_HIGH = "HIGH URGENCY"
SIGNAL_ELEVATED = "ELEVATED"
SIGNAL_STABLE = "STABLE/DECLINING"
SIGNAL_EMERGING = "EMERGING PRESENCE"
SIGNAL_UNKNOWN = "UNKNOWN"

# Topic keywords: lower-case plain substrings searched in the issue text.
# "hal " keeps its trailing space on purpose.
TOPIC_KEYWORDS = (
    "india", "indian", "icet", "quad", "dtti",
    "us-india", "u.s.-india", "major defense partner",
    "initiative on critical", "hal ", "bangalore",
    "mumbai", "new delhi", "rupee", "indo-pacific",
)

# Topic issue codes: a filing carrying any of these is on topic.
TOPIC_CODES = ("DEF", "TRD", "TEC", "AER", "FOR", "INT", "COM")

# Text values that stand for "missing" in exported text columns (exact case).
MISSING_TEXT = ("", "nan", "N/A", "NA", "None", "null")

# Caps applied while flattening filings and building samples.
ISSUE_TEXT_CAP = 600
AGENCY_CAP = 6
EXPOSURE_SAMPLE_CAP = 300
PROFILE_SAMPLE_CAP = 250
TOP_AGENCIES = 3

# Acquisition request settings.
PAGE_LIMIT = 25
