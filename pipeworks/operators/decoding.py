"""Parse raw JSON or CSV text into typed columns in batch or streaming DataFrames, without dropping malformed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pipeworks.functions.parsing import JSON_END, JSON_START, is_json, parse_integer
from pipeworks.functions.text import split_on_chars, is_blank

MAX_INFERRED_FIELDS = 10_000

_CSV_FIELD = '(?:"(?:[^"]++|"")*+")?+[^,]*+'
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
}
_INFERRED_TYPES = {
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
    "DECIMAL": DoubleType(),
    "DOUBLE": DoubleType(),
}


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns. A null struct produces null values.

    Passing the struct through a generator stops Spark from inlining its expression into every downstream filter,
    so text is parsed only once per row.
    """
    return rows.select("*", F.inline(F.array(struct_col)))


def select_evaluated_once(rows: DataFrame, *columns: str, **exprs: Column) -> DataFrame:
    """Select columns and expensive expressions so downstream filters reuse the results instead of recomputing them."""
    return rows.select(
        F.inline(
            F.array(
                F.struct(*columns, *(expr.alias(name) for name, expr in exprs.items()))
            )
        )
    )


def decode_json(
    rows: DataFrame, column: str, schema: StructType | str, flag: str | None = None
) -> DataFrame:
    """Parse the JSON object in ``column`` and add the fields in ``schema``. Accepts single or double quotes.

    A field with a type mismatch is null, and all fields are null if the text is not a valid object. If ``flag`` is
    given, a boolean column with that name is true in either case.
    """
    text = F.col(column).cast("string")
    # The parser stops at the end of the object, so append a sentinel element to detect trailing content.
    wrapped = F.concat(
        F.lit(f'{{"{JSON_START}":['), text, F.lit(f',{{"{JSON_END}":true}}]}}')
    )
    element_schema = StructType(
        [*as_schema(schema), StructField(JSON_END, BooleanType())]
    )
    wrapper_schema = (
        StructType()
        .add(JSON_START, ArrayType(element_schema))
        .add("_complaint", "string")
    )
    options = _JSON_OPTIONS | {"columnNameOfCorruptRecord": "_complaint"}
    parsed = with_struct_fields(rows, F.from_json(wrapped, wrapper_schema, options))

    record = F.get(JSON_START, 0)
    is_valid = (
        record.isNotNull()
        & F.get(JSON_START, 1)[JSON_END].isNotNull()
        & F.isnull("_complaint")
    )
    # Rescan only rows with parse errors, to distinguish type mismatches from malformed JSON.
    validated_record = F.when(is_valid | (record.isNotNull() & is_json(text)), record)
    flag_cols = [(~is_valid).alias(flag)] if flag else []
    return (
        parsed.withColumn("_checked", validated_record)
        .select(*rows.columns, "_checked.*", *flag_cols)
        .drop(JSON_END)
    )


def decode_csv(
    rows: DataFrame, column: str, schema: StructType | str, *, quoted: bool = True
) -> DataFrame:
    """Parse the CSV line in ``column`` and add the fields in ``schema``. Missing fields are null; extras are ignored.

    If ``quoted`` is true, fields may be double-quoted, with inner quotes escaped by doubling, and empty fields are
    null. Otherwise the line is split on every comma and empty fields are empty strings.
    """
    text, schema = F.col(column).cast("string"), as_schema(schema)
    if quoted:
        string_schema = StructType(
            [StructField(field.name, StringType()) for field in schema]
        )
        # Spark's parser fails on lines with too many fields, so truncate the line to the fields in the schema.
        truncated = F.regexp_extract(
            text, f"^(?:{_CSV_FIELD},){{0,{len(schema) - 1}}}+{_CSV_FIELD}", 0
        )
        parsed = with_struct_fields(
            rows, F.from_csv(truncated, string_schema.toDDL(), {"escape": '"'})
        )
    else:
        record = F.struct(
            *(
                F.get("_pieces", index).alias(name)
                for index, name in enumerate(schema.names)
            )
        )
        parsed = with_struct_fields(
            rows.withColumn("_pieces", split_on_chars(text, ",")), record
        ).drop("_pieces")
    return parsed.withColumns(
        {field.name: _try_cast(F.col(field.name), field.dataType) for field in schema}
    )


def decode_json_arrays(
    documents: DataFrame,
    column: str,
    schema: StructType | str | None = None,
    flag: str = "corrupt",
) -> DataFrame:
    """Parse each document as a JSON array of objects and explode it into one row per element.

    Blank documents and empty arrays produce no rows. A malformed document produces one row of nulls with ``flag`` set.
    A top-level object is treated as a one-element array. If ``schema`` is omitted, it is inferred from all documents.
    """
    schema = (
        infer_element_schema(documents, column) if schema is None else as_schema(schema)
    )
    text = F.col(column)
    elements = F.when(
        is_json(text, "["), F.from_json(text, ArrayType(schema), _JSON_OPTIONS)
    )
    elements = elements.when(
        is_json(text), F.array(F.from_json(text, schema, _JSON_OPTIONS))
    )
    parsed = with_struct_fields(
        documents.filter(~is_blank(text)), F.struct(elements.alias("_elements"))
    )
    elements_or_placeholder = F.coalesce("_elements", F.array(F.lit(None).cast(schema)))
    other_cols = [name for name in documents.columns if name != column]
    flagged = parsed.select(
        *other_cols,
        elements_or_placeholder.alias("_elements"),
        F.col("_elements").isNull().alias(flag),
    )
    return flagged.select(*other_cols, F.inline("_elements"), flag)


def infer_element_schema(
    documents: DataFrame,
    column: str,
    share: float = 1.0,
    seed: int = 0,
    names: Sequence[str] | None = None,
) -> StructType:
    """Infer the schema of the objects in JSON arrays, optionally restricted to the fields in ``names``.

    Fields that hold only integers, only fractional numbers or only booleans become long, double or boolean. All others
    become strings. ``share`` is the fraction of documents to sample. Types inferred from a sample may be wrong:
    values of a different type in the remaining documents would be parsed as null.
    """
    sampled = documents if share >= 1 else documents.sample(fraction=share, seed=seed)
    objects = F.from_json(column, "array<map<string,variant>>", _JSON_OPTIONS)
    fields = sampled.select(F.explode(objects).alias("object")).select(
        F.explode("object").alias("name", "value")
    )
    if names is not None:
        fields = fields.filter(F.col("name").isin(*names))
    # Integers wider than 64 bits appear as DECIMAL(p,0). Keep that type name so they map to string and lose no digits.
    type_name = F.regexp_replace(
        F.schema_of_variant("value"), r"^DECIMAL\(\d+,[1-9]\d*\)", "DECIMAL"
    )
    field_types = fields.select(
        "name", F.when(~F.is_variant_null("value"), type_name).alias("kind")
    ).distinct()
    resolved_types = field_types.groupBy("name").agg(
        F.when(F.min("kind") == F.max("kind"), F.min("kind"))
    )
    inferred = resolved_types.take(MAX_INFERRED_FIELDS + 1)
    if len(inferred) > MAX_INFERRED_FIELDS:
        raise ValueError(
            f"More than {MAX_INFERRED_FIELDS} different fields; name those that are wanted"
        )
    return StructType(
        [
            StructField(name, _INFERRED_TYPES.get(type_name, StringType()))
            for name, type_name in sorted(inferred)
        ]
    )


def _try_cast(text: Column, data_type: DataType) -> Column:
    return (
        parse_integer(text, data_type)
        if isinstance(data_type, IntegralType)
        else text.try_cast(data_type)
    )
