"""Strict decoding of JSON topic records, for both batch and streaming DataFrames.

A value is valid only if it is exactly one complete UTF-8 JSON object. A field with the wrong type
is set to null without affecting the other fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_values,
    raise_error,
    schema_of_variant,
    size,
    sort_array,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from swipewatch.schema import (
    DELIVERY,
    FLAG,
    MESSAGE_V2,
    POSITION_COLUMNS,
    TEXT,
    field_paths,
    build_schema,
    select_fields,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RAW_COLUMNS = ("record_key", "record_value")
_OFFSETS_PER_PARTITION = 2**48
_MAYBE_COERCED_STRING_PATTERN = r"\n(true|false|[\[{])"
_COERCED_TYPE_PATTERN = "^(BOOLEAN|OBJECT|ARRAY)"


def value_text() -> Column:
    """Return `record_value` as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("record_value").cast("string"))


def _is_well_formed_json(wrapped_json: Column) -> Column:
    """Validate only the JSON syntax, which is cheap because no values are converted."""
    return from_json(wrapped_json, build_schema(closed=FLAG), _STRICT_JSON_OPTIONS)[
        "closed"
    ]


def _with_parsed_json(
    records: DataFrame, schema: StructType | MapType, json_col: Column
) -> DataFrame:
    # `from_json` ignores anything after the first value. Inside this wrapper object, any input but
    # a single complete value causes a syntax error, adds an item or hides the `closed` field.
    text = col("_text")
    corrupt_record = col("_frame.rejected")
    wrapper = from_json(
        concat(lit('{"items":['), text, lit('],"closed":true}')),
        build_schema(items=ArrayType(schema), closed=FLAG, rejected=TEXT),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "rejected"},
    )
    # The parser reports both syntax errors and type mismatches as corrupt records. Reparsing those
    # few records without types distinguishes the two.
    is_well_formed = when(corrupt_record.isNull(), col("_frame.closed")).otherwise(
        _is_well_formed_json(corrupt_record)
    )
    # Input that closes the wrapper's array itself cannot also be valid in a wrapper with no array.
    object_wrapper = concat(lit('{"item":'), text, lit(',"closed":true}'))
    has_balanced_brackets = ~text.contains("]") | _is_well_formed_json(object_wrapper)

    is_single_value = (
        is_well_formed & has_balanced_brackets & (size("_frame.items") == 1)
    )
    result_cols = {
        "message": when(is_single_value, get("_frame.items", 0)),
        "mistyped": corrupt_record.isNotNull(),
    }
    parsed = records.withColumn("_text", json_col).withColumn("_frame", wrapper)
    return parsed.withColumns(result_cols).drop("_text", "_frame")


def _text_fields_as_variants(schema: StructType) -> StructType:
    fields = {}
    for field in schema:
        if field.dataType == TEXT:
            fields[field.name] = VariantType()
        elif isinstance(field.dataType, StructType):
            fields[field.name] = _text_fields_as_variants(field.dataType)
        elif isinstance(field.dataType, MapType):
            fields[field.name] = MapType(TEXT, VariantType())
    return build_schema(**fields)


def _nullify_coerced_strings(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Set string fields to null where Spark coerced a boolean, object or array to a string.

    Only messages with a string that looks coerced are reparsed to check the original type.
    """
    string_paths = [
        path for path, data_type in field_paths(schema) if data_type == TEXT
    ]
    if not string_paths:
        return parsed
    joined_strings = concat_ws(
        "\n", lit(""), *[f"message.{path}" for path in string_paths]
    )
    variants = from_json(
        value_text(), _text_fields_as_variants(schema), _STRICT_JSON_OPTIONS
    )
    with_variants = parsed.withColumn(
        "_variants", when(joined_strings.rlike(_MAYBE_COERCED_STRING_PATTERN), variants)
    )

    cleaned = col("message")
    for path in string_paths:
        is_valid_string = (
            f"schema_of_variant(_variants.{path}) NOT RLIKE '{_COERCED_TYPE_PATTERN}'"
        )
        cleaned = cleaned.withField(
            path, expr(f"if({is_valid_string}, message.{path}, NULL)")
        )
    message = when(col("_variants").isNull(), col("message")).otherwise(cleaned)
    return with_variants.withColumn("message", message).drop("_variants")


def _prevent_reparsing(parsed: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown. Without it, Catalyst would inline the JSON parsing
    # into every downstream predicate on a message field.
    return parsed.withColumn("message", explode(array("message")))


def with_json_object(
    records: DataFrame, schema: StructType | MapType, json_col: Column
) -> DataFrame:
    """Parse `json_col` into a `message` column, which is null for invalid input.

    String fields accept values of any type. For a decoded message, `mistyped` flags a type
    mismatch in any other field.
    """
    return _prevent_reparsing(_with_parsed_json(records, schema, json_col))


def with_message(records: DataFrame, schema: StructType = MESSAGE_V2) -> DataFrame:
    """Decode `record_value` into `message`, or null if invalid. String fields accept numbers."""
    parsed = _with_parsed_json(records, schema, value_text()).drop("mistyped")
    return _prevent_reparsing(_nullify_coerced_strings(parsed, schema))


def with_checked_message(records: DataFrame) -> DataFrame:
    """Add the V2 `message` (null if invalid) and a `mistyped` flag for any type mismatch.

    Mismatches include a boolean, object or array in a string field, and a null `metadata` value.
    """
    string_paths = [
        path for path, data_type in field_paths(MESSAGE_V2) if data_type == TEXT
    ]

    def get_string_values(struct_name: str) -> Column:
        metadata_values = coalesce(map_values(f"{struct_name}.metadata"), array())
        return concat(
            array([f"{struct_name}.{path}" for path in string_paths]), metadata_values
        )

    maybe_coerced = concat_ws("\n", lit(""), get_string_values("message")).rlike(
        _MAYBE_COERCED_STRING_PATTERN
    )
    variants = from_json(
        value_text(), _text_fields_as_variants(MESSAGE_V2), _STRICT_JSON_OPTIONS
    )
    has_coerced_string = isnotnull("_variants") & exists(
        get_string_values("_variants"),
        lambda variant: schema_of_variant(variant).rlike(_COERCED_TYPE_PATTERN),
    )
    has_null_metadata_value = exists(map_values("message.metadata"), isnull)
    mistyped = (
        col("mistyped") | has_coerced_string | has_null_metadata_value
    ).eqNullSafe(True)
    return (
        with_json_object(records, MESSAGE_V2, value_text())
        .withColumn("_variants", when(maybe_coerced, variants))
        .withColumn("mistyped", explode(array(mistyped)))
        .drop("_variants")
    )


def decode_json(
    records: DataFrame,
    schema: StructType = MESSAGE_V2,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Replace the raw key and value with the message fields, which are all null if decoding fails.

    Pass `fields` to parse only those fields and skip the rest.
    """
    decoded = with_message(records, select_fields(schema, fields or schema.names))
    envelope_cols = [name for name in records.columns if name not in _RAW_COLUMNS]
    return decoded.select(*envelope_cols, "message.*")


def as_deliveries(records: DataFrame) -> DataFrame:
    """Decode JSON records to the archive schema, deriving `record_id` from partition and offset."""
    partition, offset = map(col, POSITION_COLUMNS)
    record_id = when(
        offset.between(0, _OFFSETS_PER_PARTITION - 1),
        partition * _OFFSETS_PER_PARTITION + offset,
    ).otherwise(raise_error("the record's offset does not fit into a record id"))
    return decode_json(records).select(
        record_id.alias("record_id"), *DELIVERY.names[1:]
    )


def _metadata_text() -> Column:
    pairs = transform(
        sort_array(map_entries("metadata")),
        lambda entry: concat(entry["key"], lit("="), coalesce(entry["value"], lit(""))),
    )
    return array_join(pairs, ";")


def flatten(transactions: DataFrame) -> DataFrame:
    """Flatten structs to scalar columns and serialize `metadata` as sorted `key=value;...` text."""
    columns: list[Column | str] = []
    for field in transactions.schema:
        if field.name == "metadata":
            columns.append(_metadata_text().alias("metadata_text"))
        elif isinstance(field.dataType, StructType):
            columns.append(f"{field.name}.*")
        else:
            columns.append(field.name)
    return transactions.select(*columns)
