"""Business classifiers as column expressions.

All comparisons are exact: case and surrounding spaces count, and a null
comparison never matches, so a ``when`` chain falls through to its next rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearlytics import config as C


def contains_none(col: Column, markers) -> Column:
    """True when the text contains none of the markers (null text gives null)."""
    return ~reduce(lambda a, b: a | b, [col.contains(m) for m in markers])


def contains_any(col: Column, markers) -> Column:
    return reduce(lambda a, b: a | b, [col.contains(m) for m in markers])


def eligible_collector_day(
    min_minutes: float = C.MIN_WORK_MINUTES, markers=C.NON_COLLECTOR_NAME_MARKERS
) -> Column:
    """A collector-day that counts towards work time.

    Positive case stock, more than ``min_minutes`` of call plus WA minutes (a
    null term drops the day), a working day, and a named collector who is not a
    team lead or dialler account.
    """
    name = F.col("collector_name")
    return (
        (F.col("case_stock_cnt") > 0)
        & ((F.col("calling_minutes") + F.col("wa_minutes")) > F.lit(min_minutes))
        & (F.col("is_red_day") == "0")
        & name.isNotNull()
        & contains_none(name, markers)
    )


def staffing_mode(collector_type: Column, collector_name: Column) -> Column:
    """``non_predictive`` for in-house or BPO staff, ``predictive`` for dialler
    (``(RB)``) accounts of EM, BPO or AP, ``other`` otherwise."""
    rb = collector_name.contains(C.PREDICTIVE_NAME_MARKER)
    return (
        F.when(collector_type.isin(*C.NON_PREDICTIVE_TYPES) & ~rb, F.lit("non_predictive"))
        .when(collector_type.isin(*C.PREDICTIVE_TYPES) & rb, F.lit("predictive"))
        .otherwise(F.lit("other"))
    )


# Quality-scope classes of a call, in rule order.  Only ``in_scope`` calls
# enter the connect-rate analysis.
CALL_SCOPES = (
    "reminder_ivr", "collection_ivr", "no_case_id", "not_dialled", "no_call_uuid",
    "connected_no_note", "connected_no_signal", "note_without_connect",
    "unexpected_contact", "in_scope",
)


def call_scope() -> Column:
    """Classify a call-log row by the first anomaly rule it matches."""
    code = F.col("call_type_code")
    case_id = F.col("case_id")
    comment = F.col("collector_comment")
    connected = F.col("connected_ind")
    manual = code.isin("M", "N")
    return (
        F.when(code.isin("I", "A") & case_id.isNull(), F.lit("reminder_ivr"))
        .when(code.isin("I", "A"), F.lit("collection_ivr"))
        .when(case_id.isNull(), F.lit("no_case_id"))
        .when(F.col("calc_frequency") == "F", F.lit("not_dialled"))
        .when(manual & F.col("call_uuid").isNull(), F.lit("no_call_uuid"))
        .when(manual & (connected == "T") & comment.isNull(), F.lit("connected_no_note"))
        .when(manual & (connected == "T") & F.col("sip_hangup_cause").isNull(), F.lit("connected_no_signal"))
        .when((connected == "F") & comment.isin(*C.CONNECT_OUTCOME_CODES), F.lit("note_without_connect"))
        .when(~F.col("contact_type").isin(*C.VALID_CONTACT_TYPES), F.lit("unexpected_contact"))
        .otherwise(F.lit("in_scope"))
    )


def call_type(code: Column) -> Column:
    """Dialling channel of a call type code."""
    return (
        F.when(code.isin("E", "P"), F.lit("predictive"))
        .when(code == "I", F.lit("ivr"))
        .when(code == "M", F.lit("multi_dial"))
        .when(code == "N", F.lit("manual_dial"))
        .otherwise(F.lit("other"))
    )


def task_mode(task_type: Column) -> Column:
    """Dialler task mode: AT is full-time, MT is manual, anything else null."""
    return F.when(task_type == "AT", F.lit("full_time")).when(task_type == "MT", F.lit("manual"))


def stage_mode(stage: Column) -> Column:
    """Dialler mode of a stage: RB stages and M2, M5 are full-time."""
    return F.when(stage.contains("RB") | stage.isin(*C.FULL_TIME_STAGES), F.lit("full_time")).otherwise(
        F.lit("manual")
    )


def queue_count(config_json: Column) -> Column:
    """Number of queues in a task's ``queueIds``: commas in its text plus one.

    An empty list counts as one; a missing key, JSON null or malformed text
    gives null.
    """
    ids = F.get_json_object(config_json, "$.queueIds")
    return (F.length(ids) - F.length(F.regexp_replace(ids, ",", "")) + 1).cast("int")


def queue_label(area: Column, queue: Column) -> Column:
    """``area-queue`` without a repeated area prefix.

    (S1, S1RA) gives ``S1-RA``; (S3, S3) gives ``S3-``; a null queue gives
    ``S3-S3``.
    """
    suffix = (
        F.when(queue.isNull(), area)
        .when(queue.startswith(area), F.substr(queue, F.length(area) + 1))
        .otherwise(queue)
    )
    return F.concat(area, F.lit("-"), suffix)


def lenient_number(col: Column, default=None) -> Column:
    """Parse text as a number: null markers, blanks and junk give ``default``."""
    text = F.trim(col.cast("string"))
    parsed = F.when(~F.upper(text).isin("NULL", "NONE", "NAN", ""), text.try_cast("double"))
    parsed = F.when(~F.isnan(parsed), parsed)
    return F.coalesce(parsed, F.lit(default).cast("double")) if default is not None else parsed


def parse_metric(text: Column) -> Column:
    """Read a formatted metric: thousands separators, a trailing ``%`` and
    Unicode minus signs are accepted."""
    cleaned = F.regexp_replace(F.trim(text), r"[,\s]", "")
    cleaned = F.regexp_replace(cleaned, "%$", "")
    cleaned = F.translate(cleaned, "−–—－", "----")
    return cleaned.try_cast("double")
