"""Subscription revenue analytics on Spark: from raw billing extracts to the monthly MRR waterfall."""

from millrace.session import build_session
from millrace.window import DEFAULT_WINDOW, ReportingWindow

__all__ = ["DEFAULT_WINDOW", "ReportingWindow", "build_session"]
