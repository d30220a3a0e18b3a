"""Explicit schemas and column orders of every table the jobs read or write.

Column order is part of the scored table's format: text exports are bound
by position when they are loaded back.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_COLUMNS = (
    "transaction_id",
    "customer_id",
    "amount_eur",
    "transaction_hour",
    "country",
    "merchant_category",
    "is_synthetic_anomaly",
)

FEATURE_COLUMNS = (
    "amount_log",
    "is_night_transaction",
    "is_foreign_country",
    "is_unusual_category",
)

MODEL_COLUMNS = ("model_prediction", "is_model_anomaly", "anomaly_score")

SCORED_COLUMNS = RAW_COLUMNS + FEATURE_COLUMNS + MODEL_COLUMNS + ("explanation",)

PAYMENT_COLUMNS = RAW_COLUMNS + ("booked_at", "received_at", "reference_text")

# Writer options for large payment tables. Most rows have a value of their own in these
# columns, so collecting a Parquet dictionary of them takes time and saves no space.
PLAIN_COLUMNS = {
    f"parquet.enable.dictionary#{c}": "false"
    for c in ("transaction_id", "booked_at", "received_at", "reference_text")
}

_RAW_FIELDS = [
    StructField("transaction_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("amount_eur", DoubleType()),
    StructField("transaction_hour", IntegerType()),
    StructField("country", StringType()),
    StructField("merchant_category", StringType()),
    StructField("is_synthetic_anomaly", IntegerType()),
]

PAYMENTS = StructType(
    _RAW_FIELDS
    + [
        StructField("booked_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("reference_text", StringType()),
    ]
)

SCORED = StructType(
    _RAW_FIELDS
    + [
        StructField("amount_log", DoubleType()),
        StructField("is_night_transaction", IntegerType()),
        StructField("is_foreign_country", IntegerType()),
        StructField("is_unusual_category", IntegerType()),
        StructField("model_prediction", IntegerType()),
        StructField("is_model_anomaly", IntegerType()),
        StructField("anomaly_score", DoubleType()),
        StructField("explanation", StringType()),
    ]
)

FOREST_MODELS = StructType(
    [
        StructField("model_id", LongType()),
        StructField("n_trees", IntegerType()),
        StructField("sample_size", IntegerType()),
        StructField("max_depth", IntegerType()),
        StructField("contamination", DoubleType()),
        StructField("score_offset", DoubleType()),
        StructField("fit_seed", LongType()),
        StructField("feature_order", ArrayType(StringType())),
        StructField("trained_at", TimestampNTZType()),
    ]
)

FOREST_NODES = StructType(
    [
        StructField("model_id", LongType()),
        StructField("tree_id", LongType()),
        StructField("node_id", LongType()),
        StructField("depth", IntegerType()),
        StructField("feature", StringType()),
        StructField("threshold", DoubleType()),
        StructField("node_size", LongType()),
        StructField("is_leaf", BooleanType()),
    ]
)

# The node table a fit produces, before it is tagged with a model id.
TREE_NODES = StructType([f for f in FOREST_NODES.fields if f.name != "model_id"])

# NOT NULL columns of the scored table: all but the key, amount_log and explanation.
NOT_NULL_COLUMNS = tuple(
    c for c in SCORED_COLUMNS if c not in ("transaction_id", "amount_log", "explanation")
)

TABLE_SCHEMAS = {
    "payments": PAYMENTS,
    "scored_payments": SCORED,
    "forest_models": FOREST_MODELS,
    "forest_nodes": FOREST_NODES,
}
