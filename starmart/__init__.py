"""Build, load, audit and query a star-schema sales mart on Apache Spark."""

from starmart.mart.refresh import open_mart, refresh
from starmart.plans.calendar import CalendarSpan
from starmart.plans.variants import ALT, MAIN, Variant
from starmart.session import build_session
from starmart.sources.tables import Sources
from starmart.storage.catalog import Mart

__all__ = [
    "ALT",
    "MAIN",
    "CalendarSpan",
    "Mart",
    "Sources",
    "Variant",
    "build_session",
    "open_mart",
    "refresh",
]
