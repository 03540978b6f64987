"""Clean messy offence records and report when, where and what kind of
offences happen, as Spark DataFrame jobs.

The most used entry points are re-exported here; the subpackages hold the
rest (functions, operators, sources, plans, streaming).
"""

from trafficpulse.operators.clean import clean_violations
from trafficpulse.operators.reports import pattern_reports, period_reports, slot_counts
from trafficpulse.plans.jobs import clean_job, nine_reports_job, pattern_reports_job, period_reports_job

__version__ = "0.1.0"

__all__ = [
    "clean_job",
    "clean_violations",
    "nine_reports_job",
    "pattern_reports",
    "pattern_reports_job",
    "period_reports",
    "period_reports_job",
    "slot_counts",
]
