"""Declared schemas of the collections source tables and how to read them.

Each source is read with a fixed schema and addressed by column name only.
Reading goes through ``select`` of the declared columns, so Spark prunes every
other column at the Parquet scan and pushes the jobs' date filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()

CALL_EFFORT_COUNTERS = (
    "self_full_frequency_case_cnt", "noself_full_frequency_case_cnt", "full_frequency_case_cnt",
    "call_cnt", "self_call_cnt", "noself_call_cnt", "call_case_cnt", "connected_case_cnt",
    "self_call_rengong_novm_connected_cnt", "self_nohusun_call_cnt",
    "case_call_rengong_novm_connected_cnt", "case_nohusun_call_cnt",
    "noself_call_rengong_novm_connected_cnt", "noself_nohusun_call_cnt",
    "self_call_connected_novm_duration", "noself_call_connected_novm_duration",
    "call_connected_novm_duration",
)

PASTDUE_DAYS = (1, 2, 4, 6, 8, 9, 11, 13, 16, 31)

SCHEMAS: dict[str, T.StructType] = {
    "stage_ledger": _schema(
        ("ledger_id", _L), ("p_date", _D), ("p_month", _S), ("case_type", _S), ("assign_type", _S),
        ("team_id", _L), ("assigned_principal", MONEY), ("overdue_added_principal", MONEY),
        ("repaid_principal", MONEY),
    ),
    "aging_ledger": _schema(
        ("p_date", _D), ("p_month", _S), ("installment_max_overdue_days", _I),
        ("assigned_principal", MONEY), ("overdue_added_principal", MONEY), ("repaid_principal", MONEY),
    ),
    "m1_snapshot": _schema(
        ("dt", _S), ("assigned_month", _S), ("month_day", _I), ("case_type", _S), ("team_id", _L),
        ("assigned_principal", MONEY), ("assigned_case_cnt", _L), ("repaid_principal", MONEY),
        ("repaid_case_cnt", _L),
    ),
    "billing_cohorts": _schema(
        ("bill_batch_id", _L), ("billing_date", _D), ("c_billing_user_overdue_ind", _I),
        ("product_code", _S), ("billing_instalment_cnt", _L), ("c_billing_instalment_cnt_pastdue_1d", _L),
        ("billing_principal", MONEY),
        *[(f"c_billing_principal_pastdue_{n}d", MONEY) for n in PASTDUE_DAYS],
    ),
    "agency_ledger": _schema(
        ("entry_id", _L), ("date", _D), ("mth", _S), ("case_type", _S), ("collector_ins", _S),
        ("repaid_principal", MONEY), ("mtd_daily_assign_amt", MONEY),
    ),
    "collector_days": _schema(
        ("p_date", _D), ("collector_name", _S), ("area_type", _S), ("area_ranking_type", _S),
        ("is_red_day", _S), ("case_stock_cnt", _L), ("calling_minutes", MONEY), ("wa_minutes", MONEY),
    ),
    "case_stock_days": _schema(
        ("dt", _S), ("case_group_type", _S), ("collector_type", _S), ("collector_name", _S),
        ("area_type", _S), ("is_red_day", _S), ("iswork", _I), ("case_stock_cnt", _L),
    ),
    "call_productivity": _schema(
        ("dt", _D), ("team_id", _L), ("case_type", _S), ("rank_type", _S), ("collector_type", _S),
        ("is_red_day", _S), ("is_completed_t0", _S), *[(c, _L) for c in CALL_EFFORT_COUNTERS],
    ),
    "call_log": _schema(
        ("policy_call_id", _L), ("created_date", _D), ("case_id", _L), ("call_type_code", _S),
        ("call_uuid", _S), ("collector_comment", _S), ("sip_hangup_cause", _S), ("contact_type", _S),
        ("calc_frequency", _S), ("connected_ind", _S), ("transfer_ind", _S),
    ),
    "dial_tasks": _schema(
        ("dt", _S), ("id", _L), ("type", _S), ("deleted", _S), ("case_source_config", _S),
        ("incoming_config", _S),
    ),
    "collector_dim": _schema(("dt", _S), ("collector_id", _S), ("available", _S)),
    "dial_batches": _schema(
        ("batch_id", _L), ("call_create_date", _D), ("task_id", _L), ("stage", _S), ("call_cnt", _L),
        ("conn_cnt", _L), ("agent_conn_cnt", _L), ("agent_conn_vm_cnt", _L), ("batch_duration", _L),
        ("avg_eff_duration", MONEY),
    ),
    "kept_case_calls": _schema(
        ("dt", _S), ("team_id", _L), ("stage", _S), ("stock_case_cnt", _L), ("reserve_case_cnt", _L),
        ("after_reserve_call_cnt", _L), ("after_reserve_connect_cnt", _L),
    ),
    "holiday_calendar": _schema(("date", _S), ("is_red_day", _I)),
}

# The twelve tables a weekly run reads.
REPORT_SOURCES = (
    "stage_ledger", "m1_snapshot", "billing_cohorts", "agency_ledger", "collector_days",
    "case_stock_days", "call_productivity", "call_log", "dial_tasks", "dial_batches",
    "kept_case_calls", "holiday_calendar",
)


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to their declared types.

    Casts are no-ops when the stored type already matches, so the scan keeps
    its column pruning and filter pushdown.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(cols)


def load_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read one source table with its declared schema.

    ``location`` is either a folder holding ``<name>.parquet`` (file or
    directory of part files), or a catalog database written ``catalog:<db>``.
    """
    if location.startswith("catalog:"):
        df = spark.read.table(f"{location[len('catalog:'):]}.{name}")
    else:
        path = os.path.join(location, f"{name}.parquet")
        df = spark.read.parquet(path)
    return conform_to(df, SCHEMAS[name])


def load_sources(spark: SparkSession, location: str, names=REPORT_SOURCES) -> dict[str, DataFrame]:
    """Lazily bound DataFrames for several sources in one location."""
    return {n: load_source(spark, n, location) for n in names}


# Main date column of each source, for month profiles and load monitoring.
MAIN_DATES = {
    "stage_ledger": "p_date", "m1_snapshot": "dt", "billing_cohorts": "billing_date", "agency_ledger": "date",
    "collector_days": "p_date", "case_stock_days": "dt", "call_productivity": "dt", "call_log": "created_date",
    "dial_tasks": "dt", "dial_batches": "call_create_date", "kept_case_calls": "dt", "holiday_calendar": "date",
    "aging_ledger": "p_date",
}

# Further names under which a source's column may arrive.
OTHER_NAMES = {
    "agency_ledger": {"date": ("dt", "p_date")},
    "dial_tasks": {"type": ("pre_type",)},
    "stage_ledger": {"p_date": ("dt",)},
}


def read_raw(spark: SparkSession, name: str, location: str) -> DataFrame:
    """A source table exactly as stored, every column (for whole-row checks)."""
    if location.startswith("catalog:"):
        return spark.read.table(f"{location[len('catalog:'):]}.{name}")
    return spark.read.parquet(os.path.join(location, f"{name}.parquet"))


def source_stamp(spark: SparkSession, location: str, names=REPORT_SOURCES) -> str | None:
    """A text that changes whenever a file of these tables does: their number, and a sum over paths, times and sizes.

    Lists the files without reading them.  Catalog tables have no stamp.
    """
    if location.startswith("catalog:"):
        return None
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [os.path.join(location, f"{n}.parquet") for n in names])
    one = F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")
    n, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
    return f"{n} files, {total}"
