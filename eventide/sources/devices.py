"""Device reading messages: JSON objects in ``value``, decoded leniently.

Schema: device_name, ps_key, ps_id STRING; result_data MAP<STRING,STRING>;
device_type, result_code STRING; time_stamp TIMESTAMP (UTC, milliseconds).
String fields take JSON strings as they are and JSON numbers as their text;
result_data is kept only when it is an object whose values are all strings;
time_stamp reads 'YYYY-MM-DD HH:MM:SS[.fff]'.  Messages that are not JSON
objects, or yield no field, are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import json as J
from eventide.functions.times import utc_millis
from eventide.operators.rows import keep

TEXT_FIELDS = ["device_name", "ps_key", "ps_id", "device_type", "result_code"]
FIELDS = ["device_name", "ps_key", "ps_id", "result_data", "device_type", "result_code", "time_stamp"]


def _text(v: Column, name: str) -> Column:
    raw = J.field(v, name)
    return F.when(J.is_string(J.json_type(raw)), F.variant_get(raw, "$", "string"))


def _string_map(v: Column, name: str) -> Column:
    raw = J.field(v, name)
    entries = F.try_variant_get(raw, "$", "map<string,variant>")
    all_strings = F.forall(F.map_values(entries), lambda x: F.schema_of_variant(x) == "STRING")
    as_text = F.transform_values(entries, lambda k, x: F.variant_get(x, "$", "string"))
    return F.when(J.is_object(raw) & all_strings, as_text)


def outcomes(messages: DataFrame, numbers_as_text: bool = True) -> DataFrame:
    """Every message with the seven fields and ``outcome``; columns other than ``value`` pass through.

    outcome is the first of 'null', 'not_json', 'not_object' and 'no_field' that applies, else
    'decoded'.  ``numbers`` lists the text fields that the message gives as JSON numbers.
    """
    v = F.col("_v")
    numbers = F.array_compact(F.array(*[F.when(J.is_number(J.json_type(J.field(v, n))), F.lit(n)) for n in TEXT_FIELDS]))
    staged = messages.withColumn("_v", J.parse(F.col("value"))).withColumn("numbers", numbers)
    # parsed anew only where a number's text is asked for
    asked = F.size("numbers") > 0 if numbers_as_text else F.lit(False)
    staged = staged.withColumn("_n", F.when(asked, J.parse_number_texts(F.col("value"))))
    ts_raw = J.field(v, "time_stamp")
    ts_text = F.when(J.is_string(J.json_type(ts_raw)), F.variant_get(ts_raw, "$", "string"))
    cols = {n: F.coalesce(_text(v, n), F.try_variant_get("_n", f"$.{n}.n", "string")) for n in TEXT_FIELDS}
    cols["result_data"] = _string_map(v, "result_data")
    cols["time_stamp"] = utc_millis(ts_text)
    unusable = F.when(F.col("value").isNull(), "null").when(v.isNull(), "not_json").when(~J.is_object(v), "not_object")
    decoded = staged.select(*messages.columns, *[cols[n].alias(n) for n in FIELDS], "numbers", unusable.alias("_unusable"))
    outcome = F.coalesce("_unusable", *[F.when(F.col(n).isNotNull(), "decoded") for n in FIELDS], F.lit("no_field"))
    return decoded.withColumn("outcome", outcome).drop("_unusable")


def is_decoded(df: DataFrame) -> bool:
    """True for a table of already decoded messages (typed fields, no message text)."""
    return "value" not in df.columns and {*FIELDS, "numbers"} <= set(df.columns)


def decode(messages: DataFrame, numbers_as_text: bool = True) -> DataFrame:
    """Decoded messages (msg_offset, arrival_ts and the seven fields); unusable ones dropped.

    With ``numbers_as_text`` False a text field holding a JSON number is NULL
    (the stricter reading the window jobs use).  A table that the ingest job stored is read
    without parsing anything again.
    """
    if not is_decoded(messages):
        return keep(outcomes(messages, numbers_as_text), F.col("outcome") == "decoded").drop("outcome", "numbers", "value")
    if numbers_as_text:
        return messages.drop("numbers")
    return messages.withColumns({n: F.when(~F.array_contains("numbers", n), F.col(n)) for n in TEXT_FIELDS}).drop("numbers")


def sorted_json(m: Column) -> Column:
    """A map as a compact JSON object with keys ascending (NULL for a NULL map)."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))


DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def reading(raw: Column) -> Column:
    """A reading's text as a number; NULL when it is not a plain decimal number ('n/a', '')."""
    return F.when(raw.rlike(DECIMAL_RE), raw.try_cast("double"))
