"""Strict JSON payload decoding that preserves every input row.

A payload is valid only if it is one complete UTF-8 JSON object. Missing or mistyped fields become
null without affecting other fields. For duplicate keys, the last value is used.

``from_json`` is fast, but in string fields it conflates ``true`` with ``"true"`` and reformats
decimals. It also keeps an earlier value when a duplicate key is mistyped. The few payloads that may be
affected are reparsed with an all-string schema, after adding type tags to their strings and numbers.

The helpers return Spark SQL strings, which for a wide schema are planned much faster than the same
expressions built with the Column API.
"""

import secrets
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from hirestream.schemas import LONG, STRING, TIMESTAMP, build_schema

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault'
)"""

# Key for both the frame that wraps a payload and its trailing sentinel element. It is random, so
# a payload cannot inject text that closes the frame and spoofs the rest of it.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"
_FIRST_SENTINEL_VALUE = f"get(_frame.{_SENTINEL_KEY}, 0)"

# Matches the contents of a JSON string, excluding the enclosing quotes.
_JSON_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

# ISO-8601 timestamps: the full form that Spark casts directly, and any basic or extended calendar form.
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_FULL_TIMESTAMP_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?{_TIMEZONE_PATTERN}\z"
)
_ISO_TIMESTAMP_PATTERN = rf"^(\d{{4}})(-?)(\d\d)\2(\d\d)(?:[T ](\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?{_TIMEZONE_PATTERN}?)?\z"

# Epoch-second bounds for the years 1 to 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    """Recursively yield the dotted path and data type of every non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType


def _timestamps_to_strings(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return build_schema(
            **{field.name: _timestamps_to_strings(field.dataType) for field in dtype}
        )
    return STRING if dtype == TIMESTAMP else dtype


def _sql_or(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def _add_sentinel_field(dtype: DataType) -> DataType:
    return (
        build_schema(dtype, **{_SENTINEL_KEY: STRING})
        if isinstance(dtype, StructType)
        else dtype
    )


def _with_parsed_frame(df: DataFrame, payload: str, dtype: DataType) -> DataFrame:
    """Parse the payload followed by a sentinel element into ``_frame``, so trailing content can be detected."""
    text = f"string({payload})"
    framed = (
        f"""concat('{{"{_SENTINEL_KEY}":[', {text}, ',{{"{_SENTINEL_KEY}":""}}]}}')"""
    )
    frame_schema = build_schema(
        **{_SENTINEL_KEY: ArrayType(_add_sentinel_field(dtype))}, fault=STRING
    ).simpleString()
    parsed = f"from_json(if(is_valid_utf8({text}), {framed}, NULL), '{frame_schema}', {_STRICT_JSON_OPTIONS})"
    return df.withColumn("_frame", expr(parsed))


def _is_valid_json_object(payload: str) -> str:
    """Build a predicate that ``_frame`` has exactly one object before its sentinel and no syntax errors."""
    # ``fault`` is set for both type and syntax errors. Parsing with no data fields detects only the latter.
    syntax_error = (
        f"from_json(string({payload}), 'fault string', {_STRICT_JSON_OPTIONS}).fault"
    )
    is_complete = f"{_FIRST_SENTINEL_VALUE} IS NOT NULL AND get(_frame.{_SENTINEL_KEY}, 1)['{_SENTINEL_KEY}'] IS NOT NULL"
    return f"{is_complete} AND (_frame.fault IS NULL OR {syntax_error} IS NULL)"


def _open(
    framed: DataFrame, payload: str, value_expr: str, output_col: str
) -> DataFrame:
    """Add ``value_expr`` as ``output_col``, or null if ``_frame`` is invalid.

    The generator blocks predicate pushdown, so filters on the column do not reparse the payload.
    """
    validated = framed.withColumn(
        "_body",
        expr(f"if({_is_valid_json_object(payload)}, array({value_expr}), NULL)"),
    )
    return validated.withColumn(output_col, explode_outer("_body")).drop(
        "_frame", "_body"
    )


def _add_type_tags(payload: str) -> str:
    """Prefix each string and key with ``s`` and rewrite each number as ``"n..."``, keeping the JSON valid."""
    tagged_strings = f"""regexp_replace(string({payload}), r'"({_JSON_STRING_BODY_PATTERN})"', '"s$1"')"""
    next_number_pattern = (
        rf'\G((?:[^"\d-]++|"{_JSON_STRING_BODY_PATTERN}")*+)([\d.eE+-]++)'
    )
    return f"""regexp_replace({tagged_strings}, r'{next_number_pattern}', '$1"n$2"')"""


def _strip_type_tags(tagged: str) -> str:
    """Reverse ``_add_type_tags`` on any fragment of its output."""
    return f"""regexp_replace({tagged}, r'"n([^"]*+)"|(")s({_JSON_STRING_BODY_PATTERN}")', '$1$2$3')"""


def _extract_tagged_fields(tagged: str, field_names: Iterable[str]) -> str:
    """Extract each field's last value as a tagged string, under its tagged field name."""
    schema_ddl = ", ".join(f"s{name} string" for name in field_names)
    return f"from_json({tagged}, '{schema_ddl}')"


def _cast_tagged_value(tagged: str, dtype: DataType) -> str:
    """Cast a tagged value to ``dtype``, or to null on a type mismatch. Timestamps remain strings."""
    if isinstance(dtype, StructType):
        fields = ", ".join(
            f"{_cast_tagged_value(f'sent.s{field.name}', field.dataType)} AS {field.name}"
            for field in dtype
        )
        return f"transform(array({_extract_tagged_fields(tagged, dtype.names)}), sent -> struct({fields}))[0]"
    tag = f"left({tagged}, 1)"
    value = f"substr({tagged}, 2)"
    if dtype == STRING:
        return f"if({tag} IN ('s', 'n'), {value}, NULL)"
    if dtype == TIMESTAMP:
        seconds = _cast_tagged_value(tagged, LONG)
        return f"""CASE WHEN {tag} = 's' THEN {value} WHEN {seconds} BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}
            THEN string(timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01')) END"""
    return f"if({tag} = 'n', try_cast({value} AS {dtype.simpleString()}), NULL)"


def _may_be_non_string(text: str, dtype: DataType) -> str:
    """Build a predicate for strings or timestamps that ``from_json`` may have coerced from another JSON type."""
    is_decimal = (
        rf"{text} < ':' AND {text} RLIKE r'^(-?\d+\.\d+(E-?\d+)?|.?-?Infinity.?|0)\z'"
    )
    is_scalar = (
        f"NOT contains({text}, ':')"
        if dtype == TIMESTAMP
        else f"{text} IN ('true', 'false') OR {is_decimal}"
    )
    return f"startswith({text}, '{{') OR startswith({text}, '[') OR {is_scalar}"


def _parse_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 string, defaulting to UTC. A plain cast would also accept ``now``."""
    normalised = f"regexp_replace({text}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$3-$4T$5:$7:$8.$9@$10;')"
    zero_filled = f"regexp_replace({normalised}, '(?<=[T:.])(?=[:.@])', '00')"
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{_FULL_TIMESTAMP_PATTERN}' THEN {text}
        WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN translate(replace({zero_filled}, '@;', 'Z'), '@;', '')
    END AS timestamp)"""


def with_json_keys(df: DataFrame, payload: str, output_col: str) -> DataFrame:
    """Add the payload's top-level keys as ``output_col``; null unless it is one complete JSON object."""
    return _open(
        _with_parsed_frame(df, payload, MapType(STRING, STRING)),
        payload,
        f"map_keys({_FIRST_SENTINEL_VALUE})",
        output_col,
    )


def with_json_array(
    df: DataFrame, payload: str, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, a struct describing the array at ``key``; null unless the payload is one JSON object.

    ``size`` is null unless the value is an array. ``first`` is the first element as JSON text if it is
    an object, rather than a string containing one. Numbers keep their original formatting.
    """
    items = f"{_FIRST_SENTINEL_VALUE}.{key}"
    tagged = f"{_extract_tagged_fields(_add_type_tags(payload), [key])}.s{key}"
    is_array = f"_frame.fault IS NULL OR startswith({tagged}, '[')"
    may_be_string = rf"""contains({payload}, '"{{') OR contains({payload}, r'"\u007')"""
    is_object = rf"startswith(get({items}, 0), '{{') AND (NOT ({may_be_string}) OR {tagged} RLIKE r'^\[\s*\{{')"
    may_be_reformatted = rf"""get({items}, 0) RLIKE r'":(?:-?\d++\.|0|"?-?Infinity)'"""
    raw_first = _strip_type_tags(f"get(from_json({tagged}, 'array<string>'), 0)")
    first = f"if({may_be_reformatted}, {raw_first}, get({items}, 0))"
    array_summary = (
        f"struct(array_size({items}) AS size, if({is_object}, {first}, NULL) AS first)"
    )
    value_expr = f"if({is_array}, {array_summary}, struct(int(NULL) AS size, string(NULL) AS first))"
    return _open(
        _with_parsed_frame(df, payload, build_schema(**{key: ArrayType(STRING)})),
        payload,
        value_expr,
        output_col,
    )


def decode_json(
    df: DataFrame, payload: str, schema: StructType, flag_mistyped: bool = False
) -> DataFrame:
    """Add a column for each field of ``schema``, parsed from the JSON in column ``payload``.

    Integers must be integer literals within their type's range. Timestamps are ISO-8601 strings or
    integer epoch seconds. Numbers in string fields keep their original formatting. A nested field
    ``a.b`` is flattened to the column ``a_b``.

    ``is_object`` indicates whether the payload is a valid JSON object. With ``flag_mistyped``,
    ``is_mistyped`` flags a type mismatch in a top-level numeric field or an invalid timestamp string.
    """
    leaf_types = dict(_iter_leaf_fields(schema))
    text_fields = {
        path: dtype
        for path, dtype in leaf_types.items()
        if dtype in (STRING, TIMESTAMP)
    }
    framed = _with_parsed_frame(df, payload, _timestamps_to_strings(schema))

    column_exprs = {
        path.replace(".", "_"): (
            _parse_iso_timestamp(f"_fields.{path}")
            if dtype == TIMESTAMP
            else f"_fields.{path}"
        )
        for path, dtype in leaf_types.items()
    }
    column_exprs["is_object"] = "_fields IS NOT NULL"
    if flag_mistyped:
        numeric_fields = {
            name: leaf_types[name]
            for name in schema.names
            if name in leaf_types and name not in text_fields
        }
        number_mismatch = _sql_or(
            f"m.s{n} IS NOT NULL AND {_cast_tagged_value(f'm.s{n}', dtype)} IS NULL"
            for n, dtype in numeric_fields.items()
        )
        timestamp_cols = [
            f"_fields.{path}"
            for path, dtype in text_fields.items()
            if dtype == TIMESTAMP
        ]
        has_bad_timestamp = _sql_or(
            f"{ts} IS NOT NULL AND {_parse_iso_timestamp(ts)} IS NULL"
            for ts in timestamp_cols
        )
        has_bad_number = f"exists(array({_extract_tagged_fields(_add_type_tags(payload), schema.names)}), m -> {number_mismatch})"
        has_type_error = (
            f"_frame.fault IS NOT NULL AND {_is_valid_json_object(payload)}"
        )
        framed = framed.withColumn(
            "_bad_number", expr(f"{has_type_error} AND {has_bad_number}")
        )
        column_exprs["is_mistyped"] = (
            f"_fields IS NOT NULL AND (_bad_number OR {has_bad_timestamp})"
        )

    is_ambiguous = _sql_or(
        _may_be_non_string(f"{_FIRST_SENTINEL_VALUE}.{path}", dtype)
        for path, dtype in text_fields.items()
    )
    reparsed = _cast_tagged_value(_add_type_tags(payload), _add_sentinel_field(schema))
    value_expr = f"if(_frame.fault IS NOT NULL OR {is_ambiguous}, {reparsed}, {_FIRST_SENTINEL_VALUE})"
    decoded = _open(framed, payload, value_expr, "_fields")
    return decoded.selectExpr(
        "*", *(f"{value_expr} AS {name}" for name, value_expr in column_exprs.items())
    ).drop("_fields", "_bad_number")
