"""Strict parsing of JSON text with an unknown schema.

``from_json`` has three limitations: it ignores content after the first document, cannot distinguish 7 from "7"
with a string schema, and normalizes 1.50 to 1.5. ``is_json`` detects trailing content. To preserve types,
``array_values`` and ``object_entries`` return *marked* values, in which every string is prefixed with a marker
character; decode them with ``value_kind`` and ``value_text``. To preserve number formatting,
``quote_lossy_numbers`` quotes numbers before parsing and ``unshield`` restores them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# No number, literal, array or object starts with this character.
_MARKER = "$"
_STRING_CONTENT = r'((?:[^"\\]++|\\.)*+)'

# Prefix that identifies a quoted number. U+FDD0 is a Unicode noncharacter reserved for internal use.
_NUMBER_SENTINEL = "﷐number﷐"
# Numbers the parser would reformat: those with a fraction or an exponent, and negative zero.
_LOSSY_NUMBER_PATTERN = r"-?\d++[.eE][\d.eE+-]++|-0(?!\d)"


def quote_lossy_numbers(text: Column) -> Column:
    """Quote numbers in well-formed JSON that the parser would reformat. Skip the rewrite if there are none."""
    skip_pattern = (
        rf'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER_PATTERN})-?\d++)*+'
    )
    quoted = F.regexp_replace(
        text,
        rf"\G({skip_pattern})({_LOSSY_NUMBER_PATTERN})",
        f'$1"{_NUMBER_SENTINEL}$2"',
    )
    return F.when(
        text.rlike(rf"[\[:,]\s*+(?:{_LOSSY_NUMBER_PATTERN})"), quoted
    ).otherwise(text)


def unshield(value: Column) -> Column:
    """Undo ``quote_lossy_numbers`` in a value parsed as a string, restoring the original numeric literals."""
    return F.when(
        value.contains(_NUMBER_SENTINEL),
        F.regexp_replace(value, f'"?{_NUMBER_SENTINEL}([^"]*+)"?', "$1"),
    ).otherwise(value)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON document. Never returns null."""
    # Append the text's hash as a sentinel. It parses as the second element only after a single, complete document.
    sentinel = F.xxhash64(text).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.get(parsed, 1).eqNullSafe(sentinel)


def _parse_marked(text: Column, schema: str) -> Column:
    marked = F.regexp_replace(text, f'"{_STRING_CONTENT}"', rf'"\{_MARKER}$1"')
    return F.when(
        is_json(text),
        F.from_json(quote_lossy_numbers(marked), schema, STRICT_JSON_OPTIONS),
    )


def array_values(text: Column) -> Column:
    """Return the marked elements of a JSON array, or null for any other input."""
    return _parse_marked(text, "array<string>")


def object_entries(text: Column) -> Column:
    """Return the marked ``key`` and ``value`` pairs of a JSON object, or null for any other input.

    Entries are sorted by key. For duplicate keys, only the last occurrence is kept.
    """

    def with_position(entry: Column, position: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"),
            position.alias("place"),
            entry["value"].alias("value"),
        )

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~F.get(entries, i + 1)["key"].eqNullSafe(entry["key"]),
        )

    sorted_entries = F.sort_array(
        F.transform(
            F.map_entries(_parse_marked(text, "map<string,string>")), with_position
        )
    )
    # Wrap the entries in a single-element array so the text is parsed once rather than on every reference.
    return F.transform(F.array(sorted_entries), deduplicate_keys)[0]


def value_kind(marked: Column) -> Column:
    """Return a marked value's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith(_MARKER), "string")
        .when(marked.startswith("["), "array")
        .when(marked.startswith("{"), "object")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def value_text(marked: Column) -> Column:
    """Return the unescaped content of a marked string, or the JSON text of any other value."""
    unmarked = F.regexp_replace(
        unshield(marked), rf'"\{_MARKER}{_STRING_CONTENT}"', '"$1"'
    )
    return F.when(marked.startswith(_MARKER), F.substr(marked, F.lit(2))).otherwise(
        unmarked
    )


def first_scalar(text: Column) -> Column:
    """Return the first element of a JSON array as text if it is a string, number or boolean, otherwise null."""
    # Fast path: nearly all arrays are compact lists of plain IDs, which don't need the JSON parser.
    plain_id = _regexp_extract_or_null(text, r'\A\["(\w*+)"(?:,"\w*+")*+]\z')
    unmarked_scalar = _regexp_extract_or_null(
        F.get(array_values(text), 0),
        rf"(?s)\A(?![\[{{])(?:\{_MARKER}|{_NUMBER_SENTINEL})?(.*)",
    )
    return F.coalesce(plain_id, unmarked_scalar)


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null if there is no match (``regexp_extract`` returns an empty string)."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)
