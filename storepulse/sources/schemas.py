"""Declared schemas of the five input tables.

Tax ids and order numbers are strings so leading zeros survive; times are
zone-less wall-clock values.
"""

from pyspark.sql import types as T

NPS_RESPONSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("external_id", T.LongType()),
    T.StructField("journey", T.StringType()),
    T.StructField("store_ref", T.StringType()),
    T.StructField("customer_ref", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("classification", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("survey_answered_at", T.TimestampNTZType()),
    T.StructField("order_created_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SALES_TRANSACTIONS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("order_line_total_value", T.DecimalType(18, 2)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_cpf", T.StringType()),
    T.StructField("customer_cnpj", T.StringType()),
    T.StructField("exclusive_physical", T.StructType([
        T.StructField("customer_cpf_ame", T.StringType()),
        T.StructField("employee_cpf", T.StringType()),
    ])),
    T.StructField("department", T.StringType()),
    T.StructField("payment_type", T.StringType()),
])

CUSTOMER_PROFILE = T.StructType([
    T.StructField("brand", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_cpf", T.StringType()),
    T.StructField("customer_cnpj", T.StringType()),
    T.StructField("customer_gender", T.StringType()),
    T.StructField("customer_birth_date", T.DateType()),
    T.StructField("customer_last_modification", T.TimestampNTZType()),
    T.StructField("customer_registration_date", T.TimestampNTZType()),
])

DIM_STORE = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("state", T.StringType()),
])

REASON_MAPPING = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("old_reason", T.StringType()),
    T.StructField("new_reason", T.StringType()),
    T.StructField("base_classification", T.StringType()),
    T.StructField("score_band", T.StringType()),
    T.StructField("reason_group", T.StringType()),
])

ORDER_STORES = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("store_id", T.LongType()),
])

SCHEMAS = {
    "nps_responses": NPS_RESPONSES,
    "sales_transactions": SALES_TRANSACTIONS,
    "customer_profile": CUSTOMER_PROFILE,
    "dim_store": DIM_STORE,
    "reason_mapping": REASON_MAPPING,
    "order_stores": ORDER_STORES,
}
