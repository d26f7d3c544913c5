"""Payment messages: JSON objects delivered as text in the ``value`` column.

Declared schema: createTime STRING, orderId BIGINT, payAmount DOUBLE,
payPlatform INT, provinceId INT.  A message is malformed when it is null, not
JSON, not a JSON object, or holds a declared field of the wrong JSON type
(a quoted number, a fraction where an integer is due, an INT out of range).
Missing fields and JSON nulls are NULL; unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.operators.rows import keep, refuse

SCHEMA_DDL = "createTime STRING, orderId BIGINT, payAmount DOUBLE, payPlatform INT, provinceId INT"
FIELDS = ["createTime", "orderId", "payAmount", "payPlatform", "provinceId"]


def _typed_fields(v: Column) -> dict[str, tuple[Column, Column]]:
    """For each declared field: (value when its JSON type is right, type-is-acceptable flag)."""
    out = {}
    for name in FIELDS:
        raw = J.field(v, name)
        t = J.json_type(raw)
        missing = J.is_absent_or_null(t)
        if name == "createTime":
            ok = J.is_string(t)
            val = F.when(ok, F.variant_get(raw, "$", "string"))
        elif name == "orderId":
            ok = J.is_integral(t)
            val = F.when(ok, F.variant_get(raw, "$", "bigint"))
        elif name == "payAmount":
            ok = J.is_number(t)
            val = F.when(ok, F.variant_get(raw, "$", "double"))
        else:
            as_int = F.try_variant_get(raw, "$", "int")
            ok = J.is_integral(t) & as_int.isNotNull()
            val = F.when(ok, as_int)
        out[name] = (val, missing | ok)
    return out


def decode(messages: DataFrame) -> DataFrame:
    """Every message with its typed fields and ``reason`` (NULL for a valid message).

    reason is the first of 'null', 'not_json', 'not_object', 'bad_type' that applies.
    The typed fields are the lenient reading: a field of the wrong type is NULL.
    """
    v = J.parse(F.col("value"))
    staged = messages.withColumn("_v", v)
    typed = _typed_fields(F.col("_v"))
    all_ok = None
    for _, ok in typed.values():
        all_ok = ok if all_ok is None else (all_ok & ok)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~J.is_object(F.col("_v")), F.lit("not_object"))
        .when(~all_ok, F.lit("bad_type"))
    )
    cols = [c for c in messages.columns if c not in FIELDS and c not in ("reason", "_v")]
    return staged.select(
        *cols,
        *[typed[n][0].alias(n) for n in FIELDS],
        reason.alias("reason"),
    )


def is_decoded(df: DataFrame) -> bool:
    """True for a table of already validated payments (typed fields, no message text)."""
    return "value" not in df.columns and set(FIELDS) <= set(df.columns)


def valid(messages: DataFrame) -> DataFrame:
    """Well-formed messages only, with typed fields.

    A table written by the decode job (see ``eventide.plans.payments.run_payment_decode``)
    is already valid and typed, and is returned as it is, so jobs over it skip the JSON parse.
    """
    if is_decoded(messages):
        return messages
    return keep(decode(messages), F.col("reason").isNull()).drop("reason")


def quarantine(messages: DataFrame) -> DataFrame:
    """Malformed messages: msg_offset, reason, and the original text."""
    return keep(decode(messages), F.col("reason").isNotNull()).select("msg_offset", "reason", "value")


def lenient(messages: DataFrame) -> DataFrame:
    """Lenient reading: a field of the wrong type is NULL; unusable messages are dropped.

    Dropped: null, not JSON, not an object, or an object in which none of the five
    declared fields yields a value.
    """
    d = decode(messages)
    usable = F.col("reason").isNull() | (F.col("reason") == "bad_type")
    any_field = None
    for n in FIELDS:
        c = F.col(n).isNotNull()
        any_field = c if any_field is None else (any_field | c)
    return keep(d, usable & any_field).select("msg_offset", *FIELDS)


def strict(messages: DataFrame) -> DataFrame:
    """Typed rows, failing the query on the first malformed message it meets."""
    return refuse(decode(messages), "payment message").select("msg_offset", *FIELDS)
