"""Input tables for the built-in jobs. Each is a file or folder named ``<name>.parquet`` under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "account_ops": "op_id bigint, accno string, holder_id bigint, operation string, amount bigint, op_time timestamp, "
    "posted_on date",
    "addresses": "row_no bigint, name string, age bigint, city string, state string, country string",
    "appliance_readings": "item string, reading_date string, temperature int",
    "case_reports": "sno string, report_date string, city string, country string, last_update string, "
    "confirmed string, deaths string, recovered string",
    "cloud_messages": "msg_id bigint, batch_no int, topic string, payload string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
    "l_shipdate timestamp_ntz",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "person_avro": "msg_id bigint, msg_key string, payload binary",
    "person_changes": "change_seq bigint, change_date date, id bigint, name string, city string",
    "person_dim": "id bigint, name string, city string, s_dt date, e_dt date, is_active string",
    "person_records": "record_id bigint, file_name string, file_format string, raw_text string",
    "phone_events": "phone_id string, feed string, action string, health string, ts timestamp, batch_no int",
    "staff": "id string, name string, age bigint, salary bigint, dept string, city string, country string, "
    "dob string, hired_on date, last_login timestamp",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "trade_messages": "msg_id bigint, batch_no int, msg_key string, payload string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a row ID that distinguishes duplicate rows in a Parquet table and is stable across scans."""
    return df.withColumn(
        id_col, F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
