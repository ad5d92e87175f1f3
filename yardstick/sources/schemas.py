"""Explicit schemas of the raw tables, written as Spark DDL.

Reading with a declared schema keeps jobs independent of file inference and
fails early when a producer changes a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_PARAM_VALUE = "struct<string_value:string,int_value:bigint,double_value:double>"

DDL = {
    "web_events": (
        "event_date string, event_timestamp bigint, event_name string, user_pseudo_id string, "
        f"event_params array<struct<key:string,value:{_PARAM_VALUE}>>, "
        "device struct<category:string,operating_system:string,language:string>, "
        "geo struct<country:string,region:string,city:string>, "
        "traffic_source struct<source:string,medium:string,name:string>, "
        "ecommerce struct<transaction_id:string,purchase_revenue_in_usd:double,"
        "total_item_quantity:bigint,unique_items:bigint>, "
        "items array<struct<item_id:string,item_name:string,item_category:string,"
        "price_in_usd:double,quantity:bigint>>"
    ),
    "web_users": (
        "user_pseudo_id string, first_seen_date date, device_category string, device_os string, "
        "country string, traffic_source string, traffic_medium string, source string"
    ),
    "experiments": (
        "experiment_id string, experiment_name string, feature_area string, start_date date, "
        "end_date date, experiment_type string, variant_count int, variants array<string>, "
        "hypothesis string"
    ),
    "assignments": "user_pseudo_id string, experiment_id string, variant string, assignment_date date",
    "search_telemetry": (
        "query_id string, user_id string, experiment_id string, treatment int, "
        "session_date timestamp, clicked int, dwell_time_seconds double, reformulated int, "
        "abandoned int, pre_experiment_engagement double, week_number int, user_segment string"
    ),
    "loan_applications": (
        "id bigint, applicant_id string, issue_d string, loan_amnt bigint, funded_amnt double, "
        "term string, int_rate string, installment double, grade string, sub_grade string, "
        "emp_title string, emp_length string, home_ownership string, annual_inc double, "
        "verification_status string, loan_status string, purpose string, addr_state string, "
        "dti double, fico_range_low double, fico_range_high double, revol_util string, "
        "earliest_cr_line string, application_type string"
    ),
    "macro_series": "series_id string, obs_date date, value double, realtime_start date",
    "score_log": (
        "request_id string, applicant_id string, model_version string, model_role string, "
        "default_prob double, decision string, decision_threshold double, "
        "features map<string,double>, home_ownership string, addr_state string, "
        "latency_ms double, status_code int, created_at timestamp"
    ),
    "outcome_log": "request_id string, actual_default int, observed_at timestamp",
    "tv_airings": (
        "airing_id bigint, aired_at timestamp, market string, network string, "
        "creative_id string, spot_length int, cost double, daypart string"
    ),
    "tv_traffic": "market string, minute_ts timestamp, sessions bigint",
    "device_sessions": (
        "session_id bigint, device_id string, device_type string, firmware_version string, "
        "region string, cdn string, started_at timestamp, playback_ms double, buffer_ms double, "
        "request_latency_ms double, bytes_transferred bigint, error_category string"
    ),
}


def schema_of(spark, name: str) -> T.StructType:
    """The declared StructType of a raw table."""
    return spark.createDataFrame([], DDL[name]).schema
