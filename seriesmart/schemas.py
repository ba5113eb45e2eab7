"""Explicit schemas for every stored table and file format.

Reads always pass one of these, so a new or odd file never changes a column
type through inference.
"""

from pyspark.sql import types as T

VALUE_TYPE = T.DecimalType(20, 8)          # stored observation value
MEAN_TYPE = T.DecimalType(24, 4)           # rounded monthly mean, minimum, maximum
PCT_TYPE = T.DecimalType(38, 2)            # rounded month-over-month change

SERIES_REGISTRY = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("slug", T.StringType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("unit", T.StringType()),
])

SERIES_HISTORY = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("year", T.IntegerType()),
])

ENRICHED_HISTORY = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("moving_avg", T.DoubleType()),
    T.StructField("pct_change", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

LANDED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("item_no", T.IntegerType()),
    T.StructField("data", T.StringType()),
    T.StructField("valor", T.DoubleType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", VALUE_TYPE),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

DAILY_SNAPSHOTS = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("item_no", T.IntegerType()),
    T.StructField("data", T.StringType()),
    T.StructField("valor", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("request_kind", T.StringType()),
    T.StructField("window_no", T.IntegerType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("latest_n", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Attempts of a full refetch, known by series, window and attempt.
REFETCH_RESPONSES = T.StructType([f for f in API_RESPONSES if f.name not in ("response_id", "request_kind",
                                                                             "window_no", "latest_n")])

# Item of a landed history file: one element of the file's JSON array.
LANDED_ITEM = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("valor", T.DoubleType()),
])

TABLES = {
    "series_registry": SERIES_REGISTRY,
    "series_history": SERIES_HISTORY,
    "landed_files": LANDED_FILES,
    "observations": OBSERVATIONS,
    "daily_snapshots": DAILY_SNAPSHOTS,
    "api_responses": API_RESPONSES,
    "refetch_responses": REFETCH_RESPONSES,
}
