"""Response bodies to typed rows, with every malformed item set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.functions import payloads as P
from seriesmart.schemas import VALUE_TYPE

ITEM_KEYS = ["response_id", "series_id", "request_kind", "window_no", "latest_n", "attempt"]


def payload_items(responses: DataFrame) -> DataFrame:
    """Every item of every status-200 body, classified.

    Columns: the response keys, ``position`` (0-based, null for a body that is
    not a JSON array), ``obs_date``, ``value`` and ``reason`` (null when valid).
    An empty array yields no row.  Bodies are decoded on the map side.
    """
    ok = responses.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    decoded = ok.select(*ITEM_KEYS, P.body_items(F.col("body")).alias("items"))
    exploded = decoded.select(*ITEM_KEYS, F.col("items").isNotNull().alias("is_array"),
                              F.posexplode_outer("items").alias("position", "item"))
    kept = (exploded.filter(~F.col("is_array") | F.col("position").isNotNull())
            .withColumns({"day": F.regexp_extract("item", P.USUAL_ITEM, 1), "number": F.regexp_extract("item", P.USUAL_ITEM, 2)}))
    usual = F.coalesce(F.col("day") != "", F.lit(False))
    item = F.col("item")
    typed = kept.withColumn("item", F.when(~usual, P.parse_item(item))).select(
        *ITEM_KEYS, "position", "is_array", (usual | P.item_is_object(item)).alias("is_object"),
        F.when(usual, P.usual_date(F.col("day"))).otherwise(P.item_date(item)).alias("obs_date"),
        F.when(usual, F.col("number").try_cast(VALUE_TYPE)).otherwise(P.item_value(item)).alias("value"))
    return typed.select(
        *ITEM_KEYS, "position", "obs_date", "value",
        F.when(~F.col("is_array"), F.lit(P.REASON_BAD_BODY))
         .otherwise(P.item_reason(F.col("is_object"), F.col("obs_date"), F.col("value"))).alias("reason"))


def valid_items(responses: DataFrame) -> DataFrame:
    """Typed rows of the valid items: day-first date and exact numeric value."""
    return payload_items(responses).filter(F.col("reason").isNull()).drop("reason")


def parse_payloads(responses: DataFrame) -> DataFrame:
    """``(response_id, series_id, position, obs_date, value)`` per valid item; repeats kept."""
    return valid_items(responses).select("response_id", "series_id", "position", "obs_date", "value")


def reject_malformed(responses: DataFrame) -> DataFrame:
    """``(response_id, series_id, position, reason)`` per rejected item or non-array body."""
    return (payload_items(responses).filter(F.col("reason").isNotNull())
            .select("response_id", "series_id", "position", "reason"))


def reject_summary(responses: DataFrame) -> DataFrame:
    """Rejected items per series and reason, with the number of responses they came from."""
    return (reject_malformed(responses)
            .groupBy("series_id", "reason")
            .agg(F.count(F.lit(1)).alias("rejects"),
                 F.count_distinct("response_id").alias("responses")))
