"""JSON parsing for string columns, with strict whole-document validation and consistent value handling.

Spark's JSON parser is more lenient than the standard: it stops after the first value, accepts a single object as an
array and continues after some errors. The text is therefore wrapped in an array between two sentinels and parsed with
non-standard extensions disabled. It is a single valid value if and only if that array parses without error and has
three elements, including both sentinels. Each process generates a random sentinel, so input cannot spoof it.

Values are returned as strings: JSON strings are unescaped, and numbers keep their original digits. For duplicate keys,
the last value is used. The functions take the name of the string column.
"""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr

_SENTINEL = f"s{uuid4().hex[:12]}"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'error')"

_STRING_BODY = r'(?:[^"\\]++|\\[\s\S])*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Matches the opening quote of a string value (not a key) whose content starts like an object.
_STRING_LIKE_OBJECT = rf'"(?=(?: |\\[nrt]|\\u00(?:0[9aAdD]|20))*+(?:\{{|\\u007[bB]))(?!{_STRING_BODY}"\s*:)'


def _parse_with_sentinel(text: str, data_type: str, sentinel: str) -> str:
    """Build SQL to parse text as `data_type`, or null if invalid or mismatched. `sentinel` is JSON of that type."""
    envelope = f"""concat('{{"{_SENTINEL}":[{sentinel},', {text}, ',{sentinel}]}}')"""
    parsed = f"from_json({envelope}, '{_SENTINEL} array<{data_type}>, error string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"p.error IS NULL AND size(p.{_SENTINEL}) = 3 AND get(p.{_SENTINEL}, 0) = get(p.{_SENTINEL}, 2)"
    return f"get(get(filter(array({parsed}), p -> {is_valid}), 0).{_SENTINEL}, 1)"


def _is_valid_sql(text: str) -> str:
    parsed = _parse_with_sentinel(text, "string", f'"{_SENTINEL}"')
    return rf"({parsed} IS NOT NULL OR {text} RLIKE r'\A[ \t\r\n]*null[ \t\r\n]*\z')"


def _starts_with_bracket_sql(text: str, bracket: str) -> str:
    return rf"{text} RLIKE r'\A[ \t\r\n]*\{bracket}'"


def _quote_numbers(text: str) -> str:
    """Quote JSON numbers so the parser does not convert fractional values to doubles and reformat them."""
    quoted = rf"""regexp_replace({text}, r'"({_STRING_BODY})"?|({_NUMBER})(?=\s*[,}}\]])', '"$1$2"')"""
    return rf"IF({text} RLIKE r':\s*(?:-0|-?\d+[.eE])', {quoted}, {text})"


def _prefix_object_like_strings(text: str) -> str:
    """Prefix string values that look like JSON objects, to distinguish them from real objects after parsing."""
    return f"""regexp_replace({text}, r'{_STRING_LIKE_OBJECT}', '"_')"""


def _disambiguate_strings(text: str) -> str:
    # A string can only resemble an object with keys if it has escaped or single quotes, and few inputs have either.
    return rf"IF(contains({text}, '\\') OR contains({text}, '\''), {_prefix_object_like_strings(text)}, {text})"


def _build_string_schema(names: Sequence[str]) -> str:
    return "struct<" + ",".join(f"`{name}`:string" for name in names) + ">"


def is_valid_json(text: str) -> Column:
    """Check whether the text is exactly one valid JSON value."""
    return expr(_is_valid_sql(text))


def starts_with_bracket(text: str, bracket: str) -> Column:
    """Check whether the first character after JSON whitespace is `bracket`, which indicates a valid document's type."""
    return expr(_starts_with_bracket_sql(text, bracket))


def json_array(text: str, fields: Mapping[str, str]) -> Column:
    """Parse a JSON array into structs of string fields; `fields` maps each field name to its JSON key.

    Returns null if the text is not a valid array. Non-object elements become nulls at the same position; only arrays
    with such elements are parsed a second time, element by element.
    """
    keys = list(fields.values())
    fast_path = _parse_with_sentinel(
        "json",
        f"array<{_build_string_schema(keys)}>",
        f'[{{"{keys[0]}":"{_SENTINEL}"}}]',
    )
    elements, prefixed_elements = (
        f"from_json({json}, 'array<string>')"
        for json in ("json", _prefix_object_like_strings("json"))
    )
    element = f"IF(startswith(shape, '{{'), from_json(element, '{_build_string_schema(keys)}'), NULL)"
    is_array = f"{_starts_with_bracket_sql('json', '[')} AND {_is_valid_sql('json')}"
    fallback = f"IF({is_array}, zip_with({elements}, {prefixed_elements}, (element, shape) -> {element}), NULL)"
    parsed = expr(
        f"transform(array({_quote_numbers(text)}), json -> coalesce({fast_path}, {fallback}))[0]"
    )
    return parsed.cast(f"array<{_build_string_schema(list(fields))}>")


def json_elements(text: str, fields: Mapping[str, str]) -> Column:
    """Like `json_array`, but return an empty array if the text is null or not a valid array."""
    return coalesce(json_array(text, fields), array())


def json_members(text: str, keys: Sequence[str]) -> Column:
    """Extract the given keys of a JSON object as a struct of strings, so nested objects can be parsed further."""
    return expr(
        _parse_with_sentinel(
            _disambiguate_strings(text),
            _build_string_schema(keys),
            f'{{"{keys[0]}":"{_SENTINEL}"}}',
        )
    )


def json_entries(text: str) -> Column:
    """Like `json_members`, but return all members as an array of (`key`, `value`) structs."""
    is_object = f"{_starts_with_bracket_sql(text, '{')} AND {_is_valid_sql(text)}"
    entries = f"IF({is_object}, map_entries(from_json({_disambiguate_strings(text)}, 'map<string,string>')), NULL)"
    deduplicated = "filter(e, (entry, i) -> NOT array_contains(slice(e.key, i + 2, size(e)), entry.key))"
    return expr(
        f"transform(array({entries}), e -> IF(size(array_distinct(e.key)) = size(e), e, {deduplicated}))[0]"
    )
