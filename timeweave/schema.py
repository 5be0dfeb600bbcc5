"""Declared schemas and column roles of the tables the jobs read and write.

Every reader passes one of these schemas, so a job never depends on schema
inference and a file written with an unexpected type fails at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
PRICE = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ASSET_KEY = ("asset_id", "data_provider")
ASSET_ATTRIBUTES = (
    "data_provider_type",
    "asset_country",
    "asset_currency",
    "asset_price",
    "asset_maturity_tms",
)

# Column order of a bitemporal asset history without audit stamps.
HISTORY_FIELDS = (
    ("asset_id", LONG),
    ("data_provider", STR),
    ("data_provider_type", STR),
    ("start_tms", TS),
    ("end_tms", TS),
    ("last_chg_tms", TS),
    ("is_current", BOOL),
    ("asset_country", STR),
    ("asset_currency", STR),
    ("asset_price", PRICE),
    ("asset_maturity_tms", TS),
    ("txn_start_tms", TS),
    ("txn_end_tms", TS),
    ("is_latest_txn", BOOL),
)
AUDIT_FIELDS = (
    ("mesh_insrt_ts", TS),
    ("mesh_last_update_ts", TS),
    ("mesh_run_id", STR),
)
HISTORY_COLUMNS = tuple(n for n, _ in HISTORY_FIELDS)
AUDIT_COLUMNS = tuple(n for n, _ in AUDIT_FIELDS)
STORED_HISTORY_COLUMNS = HISTORY_COLUMNS + AUDIT_COLUMNS

DELTA_FIELDS = (
    ("delta_id", LONG),
    ("batch_id", LONG),
    ("asset_id", LONG),
    ("data_provider", STR),
    ("data_provider_type", STR),
    ("start_tms", TS),
    ("last_chg_tms", TS),
    ("asset_country", STR),
    ("asset_currency", STR),
    ("asset_price", PRICE),
    ("asset_maturity_tms", TS),
)
DELTA_COLUMNS = tuple(n for n, _ in DELTA_FIELDS)

RATING_KEY = ("asset_id", "qlty_rat_srce_typ")
RATING_LOG_FIELDS = (
    ("asset_id", STR),
    ("qlty_rat_srce_typ", STR),
    ("start_tms", TS),
    ("end_tms", TS),
    ("last_chg_tms", TS),
    ("rating_value", STR),
    ("a_enttyp", STR),
    ("a_timstamp", TS),
    ("log_seq", LONG),
)
RATING_LOG_COLUMNS = tuple(n for n, _ in RATING_LOG_FIELDS)
TIMELINE_FIELDS = (
    ("asset_id", STR),
    ("qlty_rat_srce_typ", STR),
    ("rating_value", STR),
    ("effective_start_date", TS),
    ("effective_end_date", TS),
    ("last_chg_tms", TS),
)
TIMELINE_COLUMNS = tuple(n for n, _ in TIMELINE_FIELDS)

ACTION_FIELDS = (
    ("log_seq", LONG),
    ("asset_id", STR),
    ("qlty_rat_srce_typ", STR),
    ("old_rating", STR),
    ("new_rating", STR),
    ("change_tms", TS),
)
ACTION_COLUMNS = tuple(n for n, _ in ACTION_FIELDS)

CLAIM_KEY = ("row_id", "row_type")
CLAIM_FIELDS = (
    ("row_id", STR),
    ("row_type", STR),
    ("data_source", STR),
    ("row_value", STR),
    ("start_ts", TS),
    ("end_ts", TS),
    ("change_ts", TS),
    ("claim_seq", LONG),
)
CLAIM_COLUMNS = tuple(n for n, _ in CLAIM_FIELDS)
RANKING_FIELDS = (("data_source", STR), ("rank_order", INT))
WINNER_FIELDS = (
    ("row_id", STR),
    ("row_type", STR),
    ("row_value", STR),
    ("start_ts", TS),
    ("end_ts", TS),
    ("data_source", STR),
    ("change_ts", TS),
)
WINNER_COLUMNS = tuple(n for n, _ in WINNER_FIELDS)

CUSTOMER_FIELDS = (
    ("cust_id", LONG),
    ("start_tms", STR),
    ("last_chg_tms", STR),
    ("datacol1", STR),
    ("datacol2", STR),
    ("datacol3", STR),
    ("row_seq", LONG),
)
CUSTOMER_DATA_COLUMNS = ("datacol1", "datacol2", "datacol3")

HISTORY_LINE_FIELDS = (("file_name", STR), ("line_no", INT), ("line", STR))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "asset_history": _struct(*(HISTORY_FIELDS + AUDIT_FIELDS)),
    "asset_delta": _struct(*DELTA_FIELDS),
    "rating_log": _struct(*RATING_LOG_FIELDS),
    "rating_timeline": _struct(*TIMELINE_FIELDS),
    "rating_actions": _struct(*ACTION_FIELDS),
    "source_claims": _struct(*CLAIM_FIELDS),
    "source_ranking": _struct(*RANKING_FIELDS),
    "winner_timeline": _struct(*WINNER_FIELDS),
    "cust_versions": _struct(*CUSTOMER_FIELDS),
    "history_lines": _struct(*HISTORY_LINE_FIELDS),
}

HISTORY_SCHEMA = _struct(*HISTORY_FIELDS)
