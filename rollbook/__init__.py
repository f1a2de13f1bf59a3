"""rollbook: term directory-information reports from student records, on Spark.

The library is a set of lazy DataFrame operators. ``sources`` reads and
validates the ten extracts and looks up term bounds; ``functions`` holds the
column expressions (code folding, ages, key slicing); ``operators`` the
generic joins and keep-the-best ranking; ``plans`` the report steps and the
report itself; ``jobs`` runnable entry points taking a session and a folder of
extracts; ``streaming`` a refresh of the report as new extracts arrive.
"""

from rollbook.plans.report import (
    REPORT_COLUMNS,
    REPORT_LABELS,
    directory_report,
    directory_report_all_terms,
    directory_report_credit_only,
    releasable_adults,
)
from rollbook.sources.load import Sources, load_sources
from rollbook.sources.terms import Request

__all__ = [
    "REPORT_COLUMNS",
    "REPORT_LABELS",
    "Request",
    "Sources",
    "load_sources",
]
