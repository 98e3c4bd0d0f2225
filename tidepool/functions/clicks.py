"""The strict click codec as built-in column expressions.

Decoding parses each message once with ``from_json`` into VARIANT fields,
which keeps every field's JSON type so the strict rules can be checked
without a Python UDF:

* the value must be UTF-8 text of one JSON object with double quotes;
  text after the object is ignored and a repeated field keeps its last value;
* field names must be among the seven click fields, in exact case;
* string fields take strings verbatim and numbers as their JSON text;
* int fields take 32-bit integers, integer text such as "55", and
  fractions truncated toward zero;
* objects, arrays and booleans are rejected in every field;
* the literal ``null`` is skipped: it is neither a click nor a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.schemas import CLICK_FIELDS, CLICK_INT_FIELDS

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = ", ".join(f"`{c}` variant" for c in CLICK_FIELDS) + f", {_CORRUPT} string"
_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_BAD_FIELD_TYPES = ("BOOLEAN", "OBJECT", "ARRAY")
_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
# One member of a flat object, group 1 its value as written. \G ties each match to
# the end of the one before, so matching stops where the first object ends.
_MEMBER = r'\G\s*+[{,]\s*+"(?:[^"\\]++|\\.)*+"\s*+:\s*+("(?:[^"\\]++|\\.)*+"|[^\s,}"\[{]++)\s*+'
_MEMBER_OR_GAP = _MEMBER.replace(r'\[{]++)', r'\[{]*+)')  # for text whose nested values were cut out
# A string (group 1), or an array or object that holds no other; the outermost object is not matched.
_INNERMOST = r'("(?:[^"\\]++|\\.)*+")|(?<!^)[\[{](?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\]}]'
_MAX_DEPTH = 1000  # the JSON parser refuses deeper nesting

DECODE_STATUS_CLICK = "click"
DECODE_STATUS_SKIP = "skip"
DECODE_STATUS_REJECT = "reject"


def _without_nested(text: Column) -> Column:
    """An object's text with its nested arrays and objects cut out, from the inside out."""
    levels = F.least(F.length(F.regexp_replace(text, r"[^\[{]", "")), F.lit(_MAX_DEPTH))
    return F.aggregate(F.sequence(F.lit(1), levels), F.ltrim(text), lambda left, _: F.regexp_replace(left, _INNERMOST, "$1"))


def with_decoded(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Add ``_status``, ``_reason`` and the seven click columns to messages.

    Three projections: parse once, classify each field once, then decide.
    The parse is costly, so later steps refer to its result instead of
    repeating it inside every check.
    """
    keep_cols = [F.col(c) for c in keep]
    text = F.col("value").cast("string")
    # The parse sits inside a one-element explode: filters on its result can
    # then not be pushed below it, so each message is parsed exactly once
    # (and after any repartition), instead of once per later reference.
    once = F.explode(F.array(F.struct(
        F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("p"),
        F.call_function("json_object_keys", text).alias("k"),
    ))).alias("_g")
    parsed = messages.select(*keep_cols, F.col("value"), text.alias("_text"), once).select(
        *keep_cols, "value", "_text", F.col("_g.p").alias("_p"), F.col("_g.k").alias("_keys"))
    kinds = [
        F.regexp_extract(F.call_function("schema_of_variant", F.col("_p")[c]), r"^([A-Z]+)", 1).alias(f"_k_{c}")
        for c in CLICK_FIELDS
    ]
    values = []
    for c in CLICK_FIELDS:
        target = "int" if c in CLICK_INT_FIELDS else "string"
        values.append(
            F.call_function("try_variant_get", F.col("_p")[c], F.lit("$"), F.lit(target)).alias(f"_v_{c}"))
    classified = parsed.select(
        *keep_cols, "value", "_text", "_keys",
        (F.col("_p").isNull() | F.col("_p")[_CORRUPT].isNotNull()).alias("_corrupt"),
        *kinds, *values,
    )

    allowed = F.array(*[F.lit(c) for c in CLICK_FIELDS])
    unknown = F.array_except(F.col("_keys"), allowed)
    value = F.col("value")
    checks: list[tuple[Column, Column]] = [
        (value.isNull(), F.lit("null value")),
        (F.length(value) == 0, F.lit("empty value")),
        (~F.call_function("is_valid_utf8", F.col("_text")), F.lit("value is not UTF-8 text")),
        (F.trim(F.col("_text")) == "", F.lit("empty value")),
        (F.col("_corrupt") | F.col("_keys").isNull(),
         F.lit("not one JSON object with double-quoted names")),
        (F.size(unknown) > 0, F.concat(F.lit("unknown field: "), F.array_join(unknown, ", "))),
    ]
    columns: list[Column] = []
    for c in CLICK_FIELDS:
        kind, v = F.col(f"_k_{c}"), F.col(f"_v_{c}")
        checks.append((kind.isin(*_BAD_FIELD_TYPES), F.concat(F.lit(f"{c} holds a JSON "), F.lower(kind))))
        if c in CLICK_INT_FIELDS:
            present = (kind != "") & (kind != "VOID")
            checks.append((present & v.isNull(), F.lit(f"{c} is not a 32-bit integer")))
            columns.append(F.when(kind != "VOID", v).alias(c))
        else:
            # A number in a text field keeps its own spelling (5.90, 1e2), read
            # from the text since parsed numbers are re-rendered: members pair
            # with their decoded names by place, and the last of a name counts.
            # Fewer members than names mean a nested value that a later member
            # of the same name may replace; only then are nested values cut out first.
            members = F.regexp_extract_all(F.col("_text"), F.lit(_MEMBER), F.lit(1))
            place = (F.size("_keys") - F.array_position(F.reverse("_keys"), c)).cast("int")
            written = F.when(F.size(members) >= F.size("_keys"), F.get(members, place)).otherwise(
                F.get(F.regexp_extract_all(_without_nested(F.col("_text")), F.lit(_MEMBER_OR_GAP), F.lit(1)), place))
            columns.append(F.when(kind.isin(*_NUMBER_KINDS), written).when(kind != "VOID", v).alias(c))

    # The status needs only whether some rule breaks; the reason text is
    # built separately, so jobs that keep accepted clicks never compute it.
    broken = F.lit(False)
    for condition, _ in checks:
        broken = broken | F.coalesce(condition, F.lit(False))
    reason = F.lit(None).cast("string")
    for condition, why in reversed(checks):
        reason = F.when(condition, why).otherwise(reason)
    literal_null = value.isNotNull() & (F.trim(F.col("_text")) == "null")
    status = (
        F.when(literal_null, F.lit(DECODE_STATUS_SKIP))
        .when(broken, F.lit(DECODE_STATUS_REJECT))
        .otherwise(F.lit(DECODE_STATUS_CLICK))
    )
    return classified.select(*keep_cols, "value", status.alias("_status"), reason.alias("_reason"), *columns)


def decode_clicks(messages: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Accepted clicks: one row per accepted message, ``keep`` columns first."""
    decoded = with_decoded(messages, keep)
    return decoded.where(F.col("_status") == DECODE_STATUS_CLICK).select(*keep, *CLICK_FIELDS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that break the click schema, with the value and a reason."""
    decoded = with_decoded(messages, ("msg_offset",))
    return decoded.where(F.col("_status") == DECODE_STATUS_REJECT).select(
        "msg_offset", "value", F.col("_reason").alias("reason"))


def encode_clicks(clicks: DataFrame, keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Click rows as keyed JSON messages: key = user id bytes, value = JSON object.

    NULL fields are written as JSON null so every message holds all seven
    fields; strings keep their exact text.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in CLICK_FIELDS]), {"ignoreNullFields": "false"})
    return clicks.select(
        *keep,
        F.col("user_id").cast("binary").alias("key"),
        body.cast("binary").alias("value"),
    )


def click_time(timestamp_text: Column) -> Column:
    """Parse click time text (yyyy-MM-dd HH:mm:ss, UTC); other shapes give NULL."""
    shaped = timestamp_text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(shaped, F.try_to_timestamp(timestamp_text, F.lit("yyyy-MM-dd HH:mm:ss")))
