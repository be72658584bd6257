"""JSON parsing with per-field type checks, built on Spark's own JSON reader.

`from_json` in PERMISSIVE mode keeps every field whose JSON type fits its column and nulls
the rest, recording the raw text in a corrupt-record field. Passing explicit options also
stops the optimizer from pruning the parse to the referenced fields, so a type error in any
schema key is still reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"

# Standard JSON only: no keys in single quotes, no NaN or Infinity, bare or as text.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, **STRICT}


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def parse_json_object(text: Column, schema: T.StructType) -> Column:
    """Parse text against `schema`; see the module docstring for the error behaviour."""
    return F.from_json(text, with_corrupt_field(schema), PARSE_OPTIONS)


def with_parsed(df: DataFrame, text: Column, schema: T.StructType, name: str) -> DataFrame:
    """Add the parsed struct of `text` as column `name`, parsed exactly once per row.

    The struct is produced by a generator over a one-element array. A later filter on fields
    derived from it cannot be pushed below a generator, so the optimizer never copies the
    parse into the filter, where it would run again for every field the filter reads.
    """
    return df.withColumn(name, F.explode(F.array(parse_json_object(text, schema))))


# JSON text of a number, a boolean, an object or an array. Spark's JSON reader reads any such
# value into a text column as this text; no city name, description or time looks like it.
LOOKS_NOT_TEXT = r"(?s)^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|[\[{].*)$"


def looks_not_text(value: Column) -> Column:
    """True when a value read into a text column could be the JSON text of a non-string."""
    return F.coalesce(value.rlike(LOOKS_NOT_TEXT), F.lit(False))


def json_text(v: Column) -> Column:
    """The text of a VARIANT holding a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def not_json_text(v: Column) -> Column:
    """True when a VARIANT holds a non-null JSON value that is not a string; never null."""
    return F.coalesce(v.isNotNull() & ~F.is_variant_null(v) & (F.schema_of_variant(v) != F.lit("STRING")), F.lit(False))


MARK = "end of the text"


def object_check(parsed: Column, text: Column) -> Column:
    """True when the text is one whole, valid JSON object; never null.

    The parser stops after the first object, so the text is also put into an array, before a
    mark that must then be the second element: whatever follows the object prevents that. This
    skips over the object's values without reading them. When
    the parser flagged the text, that may be a value of the wrong type inside a valid object,
    or text that is not an object at all (malformed, truncated, an array or a scalar). Only in
    that rare case is the text parsed a second time, as an object of any values.
    """
    whole = F.get_json_object(F.concat(F.lit("["), text, F.lit(f',"{MARK}"]')), "$[1]") == MARK
    any_object = F.from_json(text, T.MapType(T.StringType(), T.StringType()), STRICT).isNotNull()
    return F.coalesce(
        parsed.isNotNull() & whole & F.when(parsed[CORRUPT_FIELD].isNotNull(), any_object).otherwise(F.lit(True)), F.lit(False)
    )
