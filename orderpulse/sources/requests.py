"""Requests as JSON text: every field is checked before a load sees the record.

A request is one JSON object whose fields are those of a record table.  It is
parsed once as a variant, which keeps the types as they were sent, so that a
missing field, one of the wrong type and unreadable text can be told apart at any
depth.  Accepted requests go to their loads, which apply the business rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse import schemas

RECORD_SCHEMAS = {
    "catalog": schemas.CATALOG_RECORD,
    "profile": schemas.PROFILE_RECORD,
    "order": schemas.ORDER_RECORD,
    "status": schemas.STATUS_RECORD,
    "payment": schemas.PAYMENT_RECORD,
    "shipment": schemas.SHIPMENT_RECORD,
    "checkout": schemas.CHECKOUT_CHOICE,
}

# Fields a record of each kind may leave out or send as null; every other field is
# required, also inside nested objects and list items.
OPTIONAL = {
    "payment": {"transactionId", "paymentMethod"},
    "shipment": {"trackerId", "status"},
    "checkout": {"payment_method"},
}


def _sent(dtype: T.DataType) -> str:
    """The type that takes a JSON object or list apart without changing what is inside."""
    if isinstance(dtype, T.StructType):
        return f"struct<{', '.join(f'{name}: variant' for name in dtype.names)}>"
    return "array<variant>" if isinstance(dtype, T.ArrayType) else "variant"


def _fits(value: Column, parts: Column, dtype: T.DataType) -> Column:
    """Whether a JSON value that is present holds ``dtype``; ``parts`` is the value taken apart."""
    if isinstance(dtype, (T.StructType, T.ArrayType)):
        return parts.isNotNull()
    kind = F.schema_of_variant(value)
    if isinstance(dtype, T.StringType):
        return kind == "STRING"
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        text = F.try_variant_get(value, "$", "string")
        return (kind == "STRING") & text.rlike(r"^\d{4}-\d\d-\d\d") & text.try_cast(dtype).isNotNull()
    numeric = r"^(BIGINT|DECIMAL\(\d+,0\))$" if isinstance(dtype, T.IntegralType) else "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
    return kind.rlike(numeric) & F.try_variant_get(value, "$", dtype.simpleString()).isNotNull()


def _paths(dtype: T.DataType, path: str = "") -> list[str]:
    """The names of a value and of everything inside it, in the order in which faults count."""
    if isinstance(dtype, T.StructType):
        return [path] + [p for field in dtype.fields for p in _paths(field.dataType, f"{path}.{field.name}".lstrip("."))]
    return [path] + (_paths(dtype.elementType, f"{path}[]") if isinstance(dtype, T.ArrayType) else [])


def _fault(value: Column, parts: Column, dtype: T.DataType, path: str, paths: list[str], optional: set[str]) -> Column:
    """The number of the first fault of a value and of everything inside it, or null.

    A missing value has the place of its name in ``paths``, and a mistyped one comes
    behind all that can be missing.  So the least number is the fault to report, and
    each value is looked at once, in lists too.
    """
    number, inside = paths.index(path), F.lit(None)
    if isinstance(dtype, T.StructType):
        inside = F.least(F.lit(None), *[
            _fault(parts[field.name], F.try_variant_get(parts[field.name], "$", _sent(field.dataType)), field.dataType,
                   f"{path}.{field.name}".lstrip("."), paths, optional) for field in dtype.fields])
    elif isinstance(dtype, T.ArrayType):
        opened = F.try_variant_get(value, "$", f"array<{_sent(dtype.elementType)}>")
        inside = F.array_min(F.zip_with(parts, opened, lambda item, item_parts: _fault(
            item, item_parts, dtype.elementType, f"{path}[]", paths, optional)))
    return (F.when(value.isNull() | F.is_variant_null(value), F.lit(None if path in optional else number))
            .when(~_fits(value, parts, dtype), len(paths) + number).otherwise(inside))


def judge_requests(requests: DataFrame, kind: str, text_col: str = "text") -> DataFrame:
    """Adds ``outcome``, ``field`` and ``record`` to requests of one kind.

    The outcome is the first that applies: ``malformed`` (not one complete JSON
    object; null text too), ``missing_field``, ``wrong_type`` or ``accepted``.
    ``field`` names the first field at fault, and ``record`` is the typed record of
    an accepted request.  Fields that the record does not have are ignored.
    """
    schema = RECORD_SCHEMAS[kind]
    paths = _paths(schema)
    # In brackets, text behind the object makes the whole unreadable or a longer list.
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text_col, F.lit("]"))), "$", "array<variant>")
    parsed = requests.withColumn("_whole", whole) \
        .withColumn("_value", F.when(F.size("_whole") == 1, F.get("_whole", 0))) \
        .withColumn("_parts", F.try_variant_get("_value", "$", _sent(schema)))
    judged = parsed.withColumn("_fault", _fault(F.col("_value"), F.col("_parts"), schema, "", paths, OPTIONAL.get(kind, set())))
    outcome = (F.when(F.col("_parts").isNull(), "malformed").when(F.col("_fault") < len(paths), "missing_field")
               .when(F.col("_fault").isNotNull(), "wrong_type").otherwise("accepted"))
    field = F.when(F.col("_parts").isNotNull(), F.get(F.array(*map(F.lit, paths)), F.col("_fault") % len(paths)))
    return judged.withColumn("outcome", outcome).withColumn("field", field) \
        .withColumn("record", F.when(F.col("outcome") == "accepted", F.from_json(text_col, schema, schemas.JSON_OPTIONS))) \
        .drop("_whole", "_value", "_parts", "_fault")


def read_requests(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """(valid records, refused requests) of the JSON-lines files of one record kind.
    Refused requests keep their text, the outcome and the field at fault."""
    judged = judge_requests(spark.read.text(path).withColumnRenamed("value", "text"), kind)
    return (judged.where("outcome = 'accepted'").select("record.*"),
            judged.where("outcome != 'accepted'").select("text", "outcome", "field"))
