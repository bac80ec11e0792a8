"""Spark analytics for loan-collections reporting.

The package turns billing, assignment, repayment, staffing and call tables into
reporting marts, chart series, headline KPIs and data-quality findings.  Every
function takes and returns DataFrames and is driven by an explicit as-of date,
so one code path serves daily refreshes and historical backfills alike.

Layers:

* ``sources``    declared schemas, table loading, extract envelopes, dataset sinks
* ``functions``  column expressions: calendar helpers, classifiers, lenient parsing
* ``operators``  reusable DataFrame operators: ratios, windows, grids, ranking
* ``plans``      marts, derived analytics, KPIs, quality checks and whole runs
* ``streaming``  empty by design: every source is a bounded table, refreshed by reruns
"""

from arrearlytics.config import REPORT_DATE

__all__ = ["REPORT_DATE"]
