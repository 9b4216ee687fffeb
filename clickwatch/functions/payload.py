"""Raw payloads: framed log lines, topic values and the JSON event record.

Log writers frame a file as one JSON array, so a line looks like ``[{...},``,
``{...},`` or ``{...}]``. ``strip_framing`` removes that framing and
``parse_event_text`` reads the first JSON object of what remains. Fields
are taken only with their JSON type: ``ip``/``type`` when they are strings,
``unix_time``/``category_id`` when they are integers that fit the column.
Each field is parsed as a VARIANT so the JSON token type is kept; the
typed read then happens in the JVM, with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The four event fields, in the order of the fixed event schema.
EVENT_FIELDS = ("ip", "unix_time", "type", "category_id")

# Key order of a serialised event record.
RECORD_KEY_ORDER = ("unix_time", "category_id", "ip", "type")

_CORRUPT = "_corrupt_record"
_RAW_SCHEMA = (
    "ip variant, unix_time variant, type variant, category_id variant, " + _CORRUPT + " string"
)

_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_LEADING_FRAME = r"^\s*(\[\s*)?"
_TRAILING_FRAME = r"(\s*[,\]])?\s*$"


def strip_framing(text: Column) -> Column:
    """Trim white space, one leading '[' and one trailing ',' or ']'."""
    return F.regexp_replace(F.regexp_replace(text, _LEADING_FRAME, ""), _TRAILING_FRAME, "")


def _raw_fields(body: Column) -> Column:
    """The event fields as variants, which keep the JSON type of each value.

    A key may come twice inside a value that is not read any further. Spark
    allows that by a setting of the session only, so it is switched on here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.from_json(body, _RAW_SCHEMA, _JSON_OPTIONS)


def _typed_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _typed_integer(v: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", sql_type))


def _typed_fields(raw: Column, body: Column) -> Column:
    is_object = F.coalesce(body.startswith("{") & raw.isNotNull() & raw[_CORRUPT].isNull(), F.lit(False))
    return F.struct(
        F.when(is_object, _typed_string(raw["ip"])).alias("ip"),
        F.when(is_object, _typed_integer(raw["unix_time"], "bigint")).alias("unix_time"),
        F.when(is_object, _typed_string(raw["type"])).alias("type"),
        F.when(is_object, _typed_integer(raw["category_id"], "int")).alias("category_id"),
        is_object.alias("is_object"),
        body.alias("body"),
    )


def parse_events(df: DataFrame, text: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """``df``'s kept columns plus the parsed fields of ``text``, each row parsed once.

    Framing strip and JSON parse are separate projections (Spark keeps them
    apart rather than repeat a costly expression), and the typed fields come
    out of a one-element generator, so filters on them cannot be pushed
    below it and trigger a second parse.
    """
    stripped = df.select(*keep, strip_framing(text).alias("_body"))
    raw = stripped.select(*keep, "_body", _raw_fields(F.col("_body")).alias("_raw"))
    return raw.select(*keep, F.inline(F.array(_typed_fields(F.col("_raw"), F.col("_body")))))


def parse_event_text(text: Column) -> Column:
    """Struct of the four typed event fields plus ``is_object`` and ``body``.

    ``body`` is the text left after stripping the framing. ``is_object`` is
    true when it begins with one complete JSON object; otherwise all four
    fields are null. Text after the first object is ignored.
    """
    body = strip_framing(text)
    return _typed_fields(_raw_fields(body), body)


def is_valid_utf8_bytes(value: Column) -> Column:
    """True when a binary value holds valid UTF-8 (null for a null value)."""
    return F.is_valid_utf8(value.cast("string"))


def event_json(prefix: str | None = None) -> Column:
    """Compact JSON of an event, keys ``unix_time, category_id, ip, type``.

    Null fields are left out, so an all-null event gives ``{}``.
    """
    cols = [F.col(f"{prefix}.{k}" if prefix else k).alias(k) for k in RECORD_KEY_ORDER]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
