"""Classification of API payload items.

A response body is a JSON array of ``{"data": "DD/MM/YYYY", "valor": ...}``
items.  A body is split into the texts of its items first and each item is then
decoded on its own, so one that can't be decoded costs none of the others.  Items
become variants, which keep the JSON type: an object is told apart from a bare
number, and a numeric ``valor`` from a text one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmart.functions.dates import parse_day_first_date
from seriesmart.schemas import VALUE_TYPE

# A text value must be a plain decimal numeral: optional minus, digits, optional point and digits.
VALUE_TEXT = r"^-?\d+(\.\d+)?$"
# An item as the service writes it, with its date and a value that fits the type. It is read straight
# from its text; only others are taken apart as variants, which takes many times longer.
USUAL_ITEM = (r'^\{\s*"data"\s*:\s*"(\d\d/\d\d/(?!0000)\d{4})"\s*,'
              r'\s*"valor"\s*:\s*"?(-?\d{1,12}(?:\.\d{1,8})?)"?\s*\}$')
NUMERIC_JSON_TYPES = ("DECIMAL", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

REASON_NOT_OBJECT = "not_object"
REASON_BAD_DATE = "bad_date"
REASON_BAD_VALUE = "bad_value"
REASON_BAD_BODY = "bad_body"


JSON_OPTIONS = {"allowSingleQuotes": "false"}


def body_items(body: Column) -> Column:
    """The texts of the body's items; null when the body is not one whole JSON array.

    The body is decoded with a zero after it: a second array, or anything else behind the first
    one, then shows. Texts of strings come without their quotes, so one that looks like an
    object is replaced by an empty string.
    """
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", JSON_OPTIONS)
    whole = (F.size(parts) == 2) & body.rlike(r"^\s*\[")
    items = F.from_json(body, "array<string>", JSON_OPTIONS)
    typed = F.from_json(body, "array<variant>", JSON_OPTIONS)   # null if an object repeats a key
    as_text = F.coalesce(F.zip_with(items, typed, lambda text, item: F.when(F.schema_of_variant(item) == "STRING", '""').otherwise(text)), items)
    return F.when(whole, F.when(body.rlike(r'"\s*\{'), as_text).otherwise(items))


def parse_item(text: Column) -> Column:
    """An item's text as a variant. Of a key that an object repeats, the last one counts."""
    fields = F.from_json(text, "struct<data:variant,valor:variant>", JSON_OPTIONS)
    return F.coalesce(F.try_parse_json(text), F.when(text.startswith("{"), F.to_variant_object(fields)))


def usual_date(day: Column) -> Column:
    """``dd/MM/yyyy`` text as a date; null if there is no such day."""
    return F.concat_ws("-", day.substr(7, 4), day.substr(4, 2), day.substr(1, 2)).try_cast("date")


def item_is_object(item: Column) -> Column:
    return F.coalesce(F.schema_of_variant(item).startswith("OBJECT"), F.lit(False))


def item_date(item: Column) -> Column:
    """The item's ``data`` as a date when it is text written day first; else null."""
    field = F.try_variant_get(item, "$.data", "variant")
    text = F.try_variant_get(item, "$.data", "string")
    return F.when(F.schema_of_variant(field) == "STRING", parse_day_first_date(text))


def item_value(item: Column) -> Column:
    """The item's ``valor`` as an exact DECIMAL(20,8), or null when it is not acceptable.

    A JSON number is taken as written; text must be a plain decimal numeral once
    trimmed.  Magnitudes from 10^12 up do not fit the type and give null.
    """
    field = F.try_variant_get(item, "$.valor", "variant")
    kind = F.schema_of_variant(field)
    text = F.trim(F.try_variant_get(item, "$.valor", "string"))
    is_number = F.regexp_extract(kind, r"^([A-Z]+)", 1).isin(*NUMERIC_JSON_TYPES)
    from_number = F.try_variant_get(item, "$.valor", "decimal(20,8)")
    from_text = F.when(text.rlike(VALUE_TEXT), text.try_cast(VALUE_TYPE))
    return (F.when(is_number, from_number)
            .when(kind == "STRING", from_text))


def item_reason(is_object: Column, obs_date: Column, value: Column) -> Column:
    """Why an item is rejected, or null when it is valid; checks run object, date, value."""
    return (F.when(~is_object, F.lit(REASON_NOT_OBJECT))
            .when(obs_date.isNull(), F.lit(REASON_BAD_DATE))
            .when(value.isNull(), F.lit(REASON_BAD_VALUE)))
