"""Strict JSON (RFC 8259) parsing on top of `from_json`.

Spark's JSON functions stop reading after the first value, so they accept trailing content. Wrapping
the text in a single-element array forces the parser to consume the entire input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OBJECT_SCHEMA = "map<string,string>"
_MAX_PARSER_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _MAX_PARSER_LIMIT,
    "maxNumLen": _MAX_PARSER_LIMIT,
    "maxStringLen": _MAX_PARSER_LIMIT,
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Group 1 skips whole strings up to the next unquoted number after a colon; group 2 is the number.
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+[-0-9]))*+:\s*+)({_NUMBER_PATTERN})'
)
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?[0-9]++[.eE])"


def _parse_wrapped_json(prefix: str, text: Column, suffix: str, schema: str) -> Column:
    return F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )


def _leaves_array_open(text: Column) -> Column:
    """Return false for input like `1]`, which would close the wrapper array early."""
    wrapped_object = _parse_wrapped_json('{"value":', text, "}", _OBJECT_SCHEMA)
    return ~text.contains("]") | wrapped_object.isNotNull()


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value. Duplicate object keys are allowed."""
    values = _parse_wrapped_json("[", text, "]", "array<string>")
    return F.array_size(values).eqNullSafe(1) & _leaves_array_open(text)


def with_object_fields(df: DataFrame, source_col: str, name: str) -> DataFrame:
    """Parse `source_col` into a string map column `name`, which is null for non-object input.

    The parser reads fractional numbers as doubles, turning 1.50 into 1.5 and losing precision on
    long numbers. Objects with such values are parsed again with their numbers quoted.
    """
    text = F.col(source_col)
    lossy_json = F.when(text.rlike(_LOSSY_NUMBER_PATTERN), text)
    quoted_json = F.regexp_replace(lossy_json, _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    parsed_df = df.withColumns(
        {
            "_objects": _parse_wrapped_json("[", text, "]", f"array<{_OBJECT_SCHEMA}>"),
            "_quoted": F.from_json(quoted_json, _OBJECT_SCHEMA, _STRICT_JSON_OPTIONS),
        }
    )
    fields = F.get("_objects", 0)

    def get_exact_value(key: Column, value: Column) -> Column:
        return F.when(value.rlike(r"\A[\[{]"), value).otherwise(
            get_field_text(F.col("_quoted"), key)
        )

    is_single_value = (F.array_size("_objects") == 1) & _leaves_array_open(text)
    fields = F.when(F.isnull("_quoted"), fields).otherwise(
        F.transform_values(fields, get_exact_value)
    )
    # The explode blocks predicate pushdown, which would re-parse the JSON for each later filter.
    fields_with_barrier = F.explode(F.array(F.when(is_single_value, fields)))
    return parsed_df.withColumn(name, fields_with_barrier).drop("_objects", "_quoted")


def get_field_text(fields: Column, name: Column | str) -> Column:
    """Look up a parsed JSON field, or null if missing. For duplicate keys, use the last value."""
    position_from_end = F.array_position(F.reverse(F.map_keys(fields)), name).cast(
        "int"
    )
    return F.get(F.map_values(fields), F.size(fields) - position_from_end)
