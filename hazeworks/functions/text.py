"""Column expressions for cleaning text and parsing delimited lists and JSON."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    lower,
    nullif,
    nvl,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    try_parse_json,
    when,
)

UNKNOWN = "Unknown"

# Strings that represent a missing value in CSV files.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "None", "NaN", "nan")

# The characters with the Unicode White_Space property, as a string and as a regex.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# A regex capturing each JSON number and the text before it, and a sentinel key no document uses.
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
)
_NUMBER_KEY = "number-5c1d9b7e"


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Trim text and replace null with 'Unknown'. Blank text becomes an empty string."""
    return coalesce(trim_whitespace(text), lit(UNKNOWN))


def is_known(column_name: str) -> Column:
    """Check that a place name column is not 'Unknown'. Null input returns null."""
    return col(column_name) != UNKNOWN


def missing_to_null(field: Column) -> Column:
    """Replace a CSV field with null if it exactly matches a missing-value marker."""
    return when(~field.isin(*MISSING_MARKERS), field)


def extract_full_match(text: Column | str, pattern: str, ending: str = "") -> Column:
    """Return the trimmed text, minus the `ending` suffix, if it fully matches `pattern`, else null.

    Use before casting to filter out invalid input, which costs `try_cast` an exception per row.
    """
    anchored_pattern = rf"^{_PADDING_PATTERN}({pattern}){ending}{_PADDING_PATTERN}\z"
    return get(regexp_extract_all(text, lit(anchored_pattern), 1), 0)


def unpack_ids(packed: Column | str) -> Column:
    """Parse the all-digit tokens of a ';'-delimited list as ids, keeping order and duplicates."""
    tokens = split(packed, ";")
    ids = transform(
        tokens, lambda token: extract_full_match(token, "[0-9]++").try_cast("bigint")
    )
    return array_compact(ids)


def join_non_null(values: Column) -> Column:
    """Join the non-null elements of an array with ';', returning '' if there are none."""
    return concat_ws(";", values.cast("array<string>"))


def pollutant_code(parameter: Column | str) -> Column:
    """Normalize to lowercase ASCII alphanumerics ('PM2.5' -> 'pm25'), or null if none remain."""
    normalized = nullif(lower(regexp_replace(parameter, "[^A-Za-z0-9]+", "")), lit(""))
    return coalesce(extract_full_match(parameter, "[a-z0-9]++"), normalized)


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse text into a struct of `fields`, or return null unless it is exactly one JSON object.

    A type mismatch nulls only the affected field. `from_json` ignores trailing content after the
    first value, so the text is wrapped in a single-element array followed by a sentinel field,
    which causes input with trailing content to be rejected.
    """
    wrapped = concat(lit('{"items":['), text, lit('],"whole":true}'))
    schema = f"items array<struct<{fields}>>, whole boolean, corrupt string"

    def extract_single_item(parsed: Column) -> Column:
        # Type mismatches and syntax errors are both marked corrupt, so reparse to tell them apart.
        is_well_formed = (
            parsed["corrupt"].isNull() | try_parse_json(wrapped).isNotNull()
        )
        is_valid = is_well_formed & parsed["whole"] & (size(parsed["items"]) == 1)
        return when(is_valid, get(parsed["items"], 0))

    return get(
        transform(
            array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_single_item
        ),
        0,
    )


def extract_json_items(text: Column | str, key: str) -> Column:
    """Extract the array under `key` in a well-formed JSON object as single-line JSON strings.

    Numbers are escaped as strings during parsing, since the parser would round them to doubles.
    """
    escaped = regexp_replace(
        text, _NEXT_JSON_NUMBER_PATTERN, f'$1{{"{_NUMBER_KEY}":"$2"}}'
    )
    items = from_json(escaped, f"`{key}` array<string>")[key]
    escaped_number_pattern = rf'\{{"{_NUMBER_KEY}":"([^"]++)"\}}'
    return transform(
        items,
        lambda item: regexp_replace(
            nvl(item, lit("null")), escaped_number_pattern, "$1"
        ),
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, such as the rules a row violates."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
