"""Business parameters and category labels.

Values here are the defaults of the weekly collections report.  Every job
accepts them as arguments, so a different book can override them without
changing code.
"""

from __future__ import annotations

import datetime as _dt

# Default reporting (as-of) date used when a job is called without one.
REPORT_DATE = _dt.date(2026, 4, 20)

# Earliest billing date the M0 cohort mart ever reads.
BILLING_FLOOR = _dt.date(2025, 1, 1)

# Look-back windows, in days before the as-of date.
STAGE_LOOKBACK_DAYS = 90
WORKTIME_LOOKBACK_DAYS = 60
BILLING_LOOKBACK_DAYS = 360
CALL_EFFORT_LOOKBACK_DAYS = 100
CALL_LOG_LOOKBACK_DAYS = 120
DIALLER_LOOKBACK_DAYS = 60

# Collection modules and the M2 bucket in the stage ledger.
S_MODULES = ("S1", "S2", "S3")
M2_BUCKET = "M2"

# M1 snapshot segments: new and old cases.
M1_SEGMENTS = ("new", "old")

# Assign type that marks old (carried-over) cases in the stage ledger.
OLD_CASE_ASSIGN_TYPE = "MTD"

# Work-time eligibility: minimum call plus WA minutes, and name markers of
# team leads and dialler accounts that are not collectors.
MIN_WORK_MINUTES = 60
NON_COLLECTOR_NAME_MARKERS = ("TL", "PreCall", "precall")

# Caseload: queue area kept, and collector types per staffing mode.
COLLECTION_QUEUE_AREA = "collection_queue"
NON_PREDICTIVE_TYPES = ("EM", "BPO")
PREDICTIVE_TYPES = ("EM", "BPO", "AP")
PREDICTIVE_NAME_MARKER = "(RB)"

# Call effort: collector types and the settlement state analysed.
CALL_EFFORT_COLLECTOR_TYPES = ("EM", "BPO", "AP")
CALL_EFFORT_SETTLEMENT = "unsettled"

# Call log: outcome codes that imply a conversation took place, valid contact
# types, and the voicemail outcomes that do not count as a connect.
CONNECT_OUTCOME_CODES = (
    "VM", "VM_EC", "DEL_EC", "NR", "WP", "WP_EC",
    "CNPTP", "CNPTP_EC", "PTP", "PTP_EC", "LMS", "LMS_EC",
)
VALID_CONTACT_TYPES = ("S", "E", "I", "O", "N")
VOICEMAIL_CODES = ("VM", "VM_EC")

# Call type labels in report order, by call_type_code.
CALL_TYPE_ORDER = ("predictive", "ivr", "multi_dial", "manual_dial", "other")

# Dialler tasks excluded from the dialler mart (test tasks).
EXCLUDED_DIAL_TASKS = (184, 336)

# Dialler stages run in full-time mode besides those containing "RB".
FULL_TIME_STAGES = ("M2", "M5")

# Stage display order for dialler charts.
STAGE_ORDER = ("RA", "RB", "RC", "RD", "S2", "S3", "M2", "M4", "M5")

# The sixteen marts of a weekly extract, with the source table each reads.
MART_SOURCES = {
    "s_class_all": "stage_ledger",
    "s_class_new": "stage_ledger",
    "s_class_mtd": "stage_ledger",
    "m1_assignment_repayment": "m1_snapshot",
    "m0_billing": "billing_cohorts",
    "m0_billing_grouped": "billing_cohorts",
    "agency_daily": "agency_ledger",
    "worktime_total": "collector_days",
    "worktime_call": "collector_days",
    "worktime_wa": "collector_days",
    "m2_class_all": "stage_ledger",
    "case_stock": "case_stock_days",
    "full_call": "call_productivity",
    "connect_rate": "call_log",
    "precall_task": "dial_batches",
    "precall_afterkeep": "kept_case_calls",
}
