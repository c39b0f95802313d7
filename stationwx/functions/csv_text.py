"""Parse fields and normalize headers of CSV files with varying schemas.

Spark's CSV reader requires one schema for all files and matches columns by position. These
expressions operate on arrays instead, so a single scan handles any number of schemas.
"""

from __future__ import annotations

from collections.abc import Iterable

from stationwx.config import STATION, TIME_HEADER, UNIT_ALIASES, UNITS, HeaderRules
from stationwx.functions.numeric import to_number
from stationwx.functions.quoting import any_of, string

# Strings that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'
# Java matches a greedy character class in a tight loop; a possessive one costs a call per character.
_ALL_QUOTED = r'^"[^"]*"(?:,"[^"]*")*+\z'
_SIMPLE_FIELD = r'(?>"[^"\n]*"|[^",\n]*)'
_PLAIN_FIELD = r'^[^",\r\n]++\z'
_KEY_HEADERS = f"({string(TIME_HEADER)}, {string(STATION)})"
_LETTER_RUNS = r"\p{L}+|\P{L}+"

# Capped because regex matching uses stack space for each field in the pattern.
_MAX_TEMPLATE_FIELDS = 100


def split_fields(line: str) -> str:
    """Split a CSV line into an array of unquoted fields."""
    # Fields never contain a newline, so it can safely replace the commas outside quotes.
    delimited = f"regexp_replace(concat(',', {line}), {string(_FIELD)}, '\\n$1$2')"
    quote_aware_split = f"""split(replace(substr({delimited}, 2), '""', '"'), '\\n')"""
    # Fast path: fully quoted lines skip the regex rewrite unless a field has an embedded quote.
    inner = (
        f"CAST(substr(CAST({line} AS BINARY), 2, octet_length({line}) - 2) AS STRING)"
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {string(_ALL_QUOTED)} THEN split(replace({inner}, '","', '\\n'), '\\n')
        ELSE {quote_aware_split}
    END"""


def drop_matching_lines(lines: str, template: str) -> str:
    """Remove lines that match a field template from an array, without splitting them into fields.

    Args:
        template: Array of expected field values, with null as a wildcard. Lines that are too short
            or too unusually quoted to check are always kept. Empty lines are always dropped.
    """
    literal = r"concat('\\Q', replace(text, '\\E', '\\E\\\\E\\Q'), '\\E')"
    field_pattern = f"""CASE
        WHEN text IS NULL THEN {string(_SIMPLE_FIELD)}
        WHEN contains(text, '"') THEN '(?!)'
        WHEN contains(text, ',') THEN concat('"', {literal}, '"')
        ELSE concat('(?>"', {literal}, '"|', {literal}, ')')
    END"""
    field_count = (
        f"array_max(transform({template}, (text, i) -> if(text IS NULL, 0, i + 1)))"
    )
    prefix_pattern = f"array_join(transform(slice({template}, 1, {field_count}), text -> {field_pattern}), ',')"
    pattern = f"if({field_count} BETWEEN 1 AND {_MAX_TEMPLATE_FIELDS}, {prefix_pattern}, '(?!)')"
    text = rf"concat('\n', array_join({lines}, '\n'), '\n')"
    unmatched = (
        rf"regexp_replace({text}, concat('\n', {pattern}, '(?=[,\n])[^\n]*'), '')"
    )
    return rf"array_remove(split({unmatched}, '\n'), '')"


def quote_field(text: str) -> str:
    """Format a string as a CSV field, quoting it if needed."""
    quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
    return f"if({text} RLIKE {string(_PLAIN_FIELD)}, {text}, {quoted})"


def null_if_missing(field: str) -> str:
    """Return the field value, or null if it is a null marker."""
    return f"if({field} IN ({', '.join(map(string, NULL_MARKERS))}), NULL, {field})"


def distinct_cells(fields: str) -> str:
    """Return the distinct values in an array of fields, excluding nulls and null markers."""
    return (
        f"array_except({fields}, array(NULL, {', '.join(map(string, NULL_MARKERS))}))"
    )


def first_non_null(cells: str) -> str:
    """Return the first non-null element of an array."""
    return f"get(array_compact({cells}), 0)"


def best_cell(cells: str) -> str:
    """Return the first numeric cell in an array, falling back to the first non-null cell."""
    numeric_cells = f"filter({cells}, cell -> {to_number('cell')} IS NOT NULL)"
    return f"coalesce(get({numeric_cells}, 0), {first_non_null(cells)})"


def name_blank_headers(headers: str) -> str:
    """Replace each empty header in an array with 'Unnamed: <position>'."""
    return f"transform({headers}, (name, i) -> if(name = '', concat('Unnamed: ', i), name))"


def suffix_duplicate_headers(headers: str) -> str:
    """Append the suffix '.k' to the k-th duplicate of each header in an array."""
    preceding = f"slice({headers}, 1, i)"
    suffixed = f"concat(name, '.', i - size(array_remove({preceding}, name)))"
    return f"transform({headers}, (name, i) -> if(array_contains({preceding}, name), {suffixed}, name))"


def short_name(header: str) -> str:
    """Strip the unit or serial number suffix that starts at a header's first '(' or '_'."""
    stem = f"trim(substring_index(substring_index({header}, '(', 1), '_', 1))"
    return f"if({header} IN {_KEY_HEADERS}, {header}, {stem})"


def extract_unit(header: str) -> str:
    """Return the last recognized unit in a header's suffix in canonical form, or null if none."""
    unit_lookup = {unit: unit for unit in UNITS} | UNIT_ALIASES
    unit_map = f"map({', '.join(f'{string(alias)}, {string(unit)}' for alias, unit in unit_lookup.items())})"
    lookup_fn = (
        f"(piece, i) -> if(i > 0, try_element_at({unit_map}, trim(lower(piece))), NULL)"
    )
    return f"try_element_at(array_compact(transform(split({header}, '[(),_]'), {lookup_fn})), -1)"


def title_case(text: str) -> str:
    """Capitalize every run of letters, unlike ``initcap``, which only splits on spaces."""
    tokens = f"regexp_extract_all({text}, {string(_LETTER_RUNS)}, 0)"
    capitalize_fn = "run -> concat(upper(left(run, 1)), lower(substr(run, 2)))"
    return f"array_join(transform({tokens}, {capitalize_fn}), '')"


def canonical_name(header: str, rules: HeaderRules) -> str:
    """Normalize any variant of a header to its canonical name."""
    stem = short_name(header)
    pairs = ", ".join(
        f"{string(a.lower())}, {string(name)}" for a, name in rules.aliases.items()
    )
    aliases = f"CAST(map({pairs}) AS MAP<STRING, STRING>)"
    return f"""CASE
        WHEN {header} IN {_KEY_HEADERS} THEN {header}
        WHEN contains(lower({stem}), 'dew') THEN 'Dew'
        ELSE coalesce(try_element_at({aliases}, lower({stem})), {title_case(stem)})
    END"""


def contains_any(name: str, keywords: Iterable[str]) -> str:
    """Check whether a name contains any of the keywords, ignoring case."""
    return any_of(
        f"contains(lower({name}), {string(keyword.lower())})" for keyword in keywords
    )
