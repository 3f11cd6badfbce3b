"""Payment payload codec: message bytes to typed fields and back.

A payment travels as one UTF-8 JSON object with eight fields. Parsing keeps
every message: a payload that cannot be read gives eight null fields, and the
row stays so it can still be counted, scored and stored.

A field takes its JSON value only when the value has the declared kind: the six
text fields must be JSON strings, `amount` a JSON number (integers and the NaN
literal included, a quoted number not) and `is_synthetic_fraud` a JSON boolean
(a quoted one not). Everything runs inside the JVM: one `from_json` call per
message, with the text fields read as VARIANT so their JSON kind can be checked
(a plain STRING field would silently turn the number 7 into the text "7").
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, StringType, StructField,
                               StructType)

# The eight payment fields, in payload order.
PAYMENT_FIELDS = [
    "transaction_id", "sender_id", "receiver_id", "amount",
    "currency_pair", "merchant_category", "timestamp", "is_synthetic_fraud",
]
TEXT_FIELDS = [f for f in PAYMENT_FIELDS if f not in ("amount", "is_synthetic_fraud")]

# The declared payment schema; every field is nullable.
PAYMENT_SCHEMA = StructType([
    StructField("transaction_id", StringType(), True),
    StructField("sender_id", StringType(), True),
    StructField("receiver_id", StringType(), True),
    StructField("amount", DoubleType(), True),
    StructField("currency_pair", StringType(), True),
    StructField("merchant_category", StringType(), True),
    StructField("timestamp", StringType(), True),
    StructField("is_synthetic_fraud", BooleanType(), True),
])

# Parse schema: text fields as VARIANT so that their JSON kind can be checked.
_PARSE_DDL = "array<struct<" + ", ".join(
    f"`{name}`: {'DOUBLE' if name == 'amount' else 'BOOLEAN' if name == 'is_synthetic_fraud' else 'VARIANT'}"
    for name in PAYMENT_FIELDS
) + ">>"

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# An amount that was read as NaN or infinite may have been written as text.
_QUOTED_AMOUNT = r'"amount"\s*:\s*"'
# The parser takes these number words, of which only NaN, as a field's value, is allowed in a payload.
_NUMBER_WORDS = ["NaN", "INF", "Infinity"]
_NAN_FIELD = r"(:\s*)NaN(?=\s*[,}])"


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text; null when the bytes are null or not UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _json_text(variant_field: Column) -> Column:
    """The string held by a VARIANT field, or null when it holds another kind."""
    return F.when(F.schema_of_variant(variant_field) == F.lit("STRING"),
                  F.variant_get(variant_field, "$", "string"))


def _one_standard_value(text: Column) -> Column:
    """Whether the text is one whole JSON value without other number words than NaN, as the first member of an object shows."""
    framed = F.concat(F.lit('{"value":'), F.regexp_replace(text, _NAN_FIELD, "$1null"), F.lit(',"end":1}'))
    return F.coalesce(F.get_json_object(framed, "$.end") == "1", F.lit(False))


def with_parsed_payload(df: DataFrame, value_col: str = "value", keep_text: bool = False) -> DataFrame:
    """Add the eight payment fields and `payload_ok` parsed from `value_col`.

    `payload_ok` is true when the value is a JSON object (even `{}`), false for
    a null value, invalid UTF-8, invalid JSON or JSON that is not an object. A
    row whose value is not an object gets eight null fields.
    """
    text = decode_payload(F.col(value_col))
    # The parser stops after the first value of a text. Read as the first of two
    # elements of an array, the text must be one whole object for the second to follow,
    # unless it closes the array itself. The few texts that may do so are checked again.
    framed = F.concat(F.lit("["), F.col("_payload_text"), F.lit(",{}]"))
    staged = (df.withColumn("_payload_text", text)
                .withColumn("_elements", F.from_json(framed, _PARSE_DDL, _PARSE_OPTIONS))
                .withColumn("_payload", F.when(F.size("_elements") == 2, F.get("_elements", F.lit(0)))))
    p = F.col("_payload")
    unusual = F.coalesce(F.isnan(p["amount"]) | (F.abs(p["amount"]) == float("inf")), F.lit(False))
    doubtful = reduce(Column.__or__, (F.col("_payload_text").contains(part) for part in ["]", *_NUMBER_WORDS]))
    is_object = p.isNotNull() & (~doubtful | _one_standard_value(F.col("_payload_text")))
    staged = staged.withColumn("payload_ok", F.coalesce(is_object, F.lit(False)))
    fields = []
    for name in PAYMENT_FIELDS:
        raw = p[name]
        value = _json_text(raw) if name in TEXT_FIELDS else raw
        if name == "amount":
            value = F.when(~(unusual & F.col("_payload_text").rlike(_QUOTED_AMOUNT)), raw)
        fields.append(F.when(F.col("payload_ok"), value).alias(name))
    out = staged.select("*", *fields).drop("_payload", "_elements")
    if not keep_text:
        out = out.drop("_payload_text")
    return out


def payload_problem(value_col: str = "value") -> Column:
    """Why a value is not a JSON object, or null when it is one.

    The first that applies of 'null_value', 'not_utf8', 'not_json' (empty,
    truncated or otherwise invalid) and 'not_object' (valid JSON of another
    kind, such as an array or the literal null).
    """
    value = F.col(value_col)
    text = decode_payload(value)
    strict = F.try_parse_json(text)
    return (F.when(value.isNull(), F.lit("null_value"))
             .when(text.isNull(), F.lit("not_utf8"))
             .when(F.col("payload_ok"), F.lit(None).cast("string"))
             .when(strict.isNotNull() & ~F.ltrim(text).startswith("{"), F.lit("not_object"))
             .otherwise(F.lit("not_json")))


def encode_payload(fields: list[str] | None = None) -> Column:
    """One JSON object text of `fields`, in that order, nulls written as JSON null.

    A NaN amount is written as null so that the text is standard JSON.
    """
    names = fields or PAYMENT_FIELDS
    cols = []
    for name in names:
        if name == "amount":
            cols.append(F.when(~F.isnan(F.col(name)), F.col(name)).alias(name))
        else:
            cols.append(F.col(name).alias(name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
