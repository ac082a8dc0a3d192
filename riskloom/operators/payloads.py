"""Parse and validate raw JSON request bodies, single or batched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    lit,
    posexplode_outer,
    when,
)

from riskloom.functions.json_values import (
    is_object,
    is_string,
    parse_json_strict,
    allow_duplicate_json_keys,
    extract_array,
    extract_fields,
    cast_json_value,
)
from riskloom.operators.requests import field_failure_conditions, failed_field_names
from riskloom.operators.skew import ensure_parallelism
from riskloom.schemas import REQUEST_FIELDS, REQUIRED_REQUEST_FIELDS, TEXT

SINGLE, BATCH = "single", "batch"


def parse_payloads(
    payloads: DataFrame, keep: Sequence[str] = ("payload_id",), lenient: bool = False
) -> DataFrame:
    """Return one row per request: ``keep``, ``item_no``, typed fields, ``fault`` and ``is_valid``.

    Items are numbered from 1. So that every payload appears in the output, a body that is not a
    request or a list of requests yields one invalid row with ``item_no`` 0, and an empty list
    yields one valid row with a null ``item_no``. Missing or unparseable fields are null, and
    ``fault`` describes the error. For duplicate JSON keys, the last value is used. ``lenient`` is
    passed to ``cast_json_value``.
    """
    allow_duplicate_json_keys(payloads.sparkSession)
    item = col("item")
    field_names = REQUEST_FIELDS.names
    items = _explode_items(ensure_parallelism(payloads, "payload_id"), keep).select(
        *keep,
        "item_no",
        extract_fields(item, field_names).alias("sent"),
        extract_fields(item, field_names, "string").alias("spelt"),
    )

    typed_values = {}
    failure_conditions = field_failure_conditions()
    for field in REQUEST_FIELDS:
        name = field.name
        text = col("spelt")[field.name]
        if field.dataType == TEXT:
            typed_values[name] = when(is_string(col("sent")[name]), text)
        else:
            typed_values[name] = cast_json_value(text, field.dataType, lenient)
        if name not in REQUIRED_REQUEST_FIELDS.names:
            cast_failed = text.isNotNull() & col(name).isNull()
            failure_conditions[name] = cast_failed | failure_conditions.get(
                name, lit(False)
            )

    # The array function also breaks whole-stage codegen here, before the code is too large to compile.
    failed_fields = array_compact(array(*failed_field_names(failure_conditions)))
    error_message = (
        when(col("item_no").isNull(), "")
        .when(col("item_no") == 0, "unreadable body")
        .when(col("sent").isNull(), "not an object")
        .otherwise(array_join(failed_fields, ","))
    )
    validated = items.withColumns(typed_values).select(
        *keep, "item_no", *field_names, error_message.alias("fault")
    )
    return validated.withColumn("is_valid", col("fault") == "")


def _explode_items(payloads: DataFrame, keep: Sequence[str]) -> DataFrame:
    document, kind = col("document"), col("kind")
    single_item_array = when((kind == SINGLE) & is_object(document), array(document))
    item_array = when(kind == BATCH, extract_array(document, "transactions")).otherwise(
        single_item_array
    )
    return (
        payloads.withColumn("document", parse_json_strict(col("body")))
        .withColumn("items", item_array)
        .withColumn("is_readable", col("items").isNotNull())
        .select(*keep, "is_readable", posexplode_outer("items").alias("index", "item"))
        .withColumn("item_no", when(col("is_readable"), col("index") + 1).otherwise(0))
    )
