"""Parse raw CSV bytes into numbered lines and cells, using each file's own header.

There are two intermediate DataFrames, both of which retain the columns that identify a file:

*parsed files*
    One row per file, or per byte range of a large file, with ``encoding``, ``header_line``,
    ``column_count``, ``outcome`` and the decoded text.
*parts*
    One row per chunk of at most ``LINES_PER_PART`` lines, stored in ``lines``. Parts are
    repartitioned so that many tasks can parse one huge file and one task can parse many tiny files.
    Headers are processed once per part rather than once per line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from stationwx.functions.csv_text import (
    null_if_missing,
    name_blank_headers,
    suffix_duplicate_headers,
    split_fields,
)
from stationwx.functions.quoting import ident, string
from stationwx.operators.columns import derive, derive_once
from stationwx.sources.file_contents import WHOLE_FILE_RANGE_COLUMNS, with_file_contents

LINES_PER_PART = 2000
IS_LOADED = "outcome = 'loaded'"

# Aggregates part outcomes per file: a file is 'loaded' if any of its ranges is.
OUTCOME = "max(outcome)"

FieldSelector = Callable[[str], str] | None

_LEADING_BLANK_LINES = r"^(?: *+\n)*+"
_PART_PATTERN = rf"(?:[^\n]*\n){{1,{LINES_PER_PART}}}+"


def decode_files(files: DataFrame) -> DataFrame:
    """Add ``encoding`` and decoded ``text`` to a file table, with every line terminated by LF.

    Files are decoded as UTF-8 with any BOM stripped. If any byte is invalid, the whole file falls
    back to Latin-1.
    """
    is_utf8 = "coalesce(is_utf8, is_valid_utf8(CAST(file_bytes AS STRING)))"
    df = derive_once(
        with_file_contents(files), {"encoding": f"if({is_utf8}, 'utf-8', 'latin-1')"}
    )
    decoded_text = """CASE
        WHEN encoding = 'latin-1' THEN decode(file_bytes, 'ISO-8859-1')
        WHEN startswith(file_bytes, X'EFBBBF') THEN CAST(substr(file_bytes, 4) AS STRING)
        ELSE CAST(file_bytes AS STRING)
    END"""
    normalized_text = rf"concat(replace({decoded_text}, '\r\n', '\n'), '\n')"
    return derive_once(df, {"text": normalized_text}).drop("file_bytes")


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Extract each file's header (its first non-blank line) and determine its load outcome.

    ``outcome`` is 'failed' if there is no header, 'empty' if no data line fits within the header's
    column count, and 'loaded' otherwise.
    """
    leading_blanks = f"regexp_extract(text, {string(_LEADING_BLANK_LINES)}, 0)"
    df = derive_once(decode_files(files), {"_blanks": leading_blanks})
    df = derive_once(
        df,
        {
            "header_no": "length(replace(_blanks, ' ', '')) + 1",
            "header_line": r"substring_index(substr(text, length(_blanks) + 1), '\n', 1)",
        },
    )
    df = derive_once(
        df,
        {
            "column_count": f"if(header_line != '', size({split_fields('header_line')}), NULL)",
            "body": "substr(text, length(_blanks) + length(header_line) + 2)",
        },
    )
    is_valid_line = (
        f"line -> trim(line) != '' AND size({split_fields('line')}) <= column_count"
    )
    # The first data line is almost always valid, so check it before splitting the whole body.
    outcome = rf"""CASE
        WHEN column_count IS NULL THEN 'failed'
        WHEN exists(array(substring_index(body, '\n', 1)), {is_valid_line}) THEN 'loaded'
        WHEN exists(split(body, '\n'), {is_valid_line}) THEN 'loaded'
        ELSE 'empty'
    END"""
    df = derive_once(df.drop("text", "_blanks"), {"outcome": outcome})
    return derive(df, {"encoding": "if(outcome = 'failed', NULL, encoding)"})


def split_into_parts(parsed_files: DataFrame, file_key: str) -> DataFrame:
    """Split parsed files into parts and repartition them. Even an empty file has a part 0.

    ``lines`` holds ``line_no`` and ``line`` for each non-blank line after the header. ``line_no``
    is 1-based and counts every line in the file.

    Args:
        file_key: The column that identifies a file.
    """
    metadata_columns = [
        ident(column) for column in parsed_files.columns if column != "body"
    ]
    explode_expr = f"posexplode_outer(regexp_extract_all(body, {string(_PART_PATTERN)}, 0)) AS (part_no, _text)"
    parts = derive(
        parsed_files.selectExpr(*metadata_columns, explode_expr),
        {"part_no": "coalesce(part_no, 0)"},
    )
    line_no = f"int(lines_skipped) + header_no + part_no * {LINES_PER_PART} + i + 1"
    line_struct = f"struct({line_no} AS line_no, line AS line)"
    numbered_lines = rf"transform(split(_text, '\n'), (line, i) -> {line_struct})"
    lines = f"filter({numbered_lines}, numbered -> trim(numbered.line) != '')"
    # Offset each range's part numbers so they cannot collide with those of earlier ranges.
    part_no = f"int(lines_skipped DIV {LINES_PER_PART} + 2 * range_no) + part_no"
    repartitioned = parts.repartition(file_key, "range_no", "part_no")
    numbered_parts = derive(repartitioned, {"lines": lines, "part_no": part_no})
    return numbered_parts.drop("_text", "header_no", *WHOLE_FILE_RANGE_COLUMNS)


def with_headers(df: DataFrame) -> DataFrame:
    """Add a ``headers`` array to parsed files or parts, renaming blank and duplicate headers."""
    named_df = derive_once(
        df, {"_named": name_blank_headers(split_fields("header_line"))}
    )
    return derive_once(named_df, {"headers": suffix_duplicate_headers("_named")}).drop(
        "_named"
    )


def explode_lines(parts: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per line, with ``keep_columns``, column_count, line_no, line and fields."""
    lines = parts.selectExpr(*map(ident, keep_columns), "column_count", "inline(lines)")
    return derive_once(lines, {"fields": split_fields("line")})


def explode_data_lines(parts: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Apply :func:`explode_lines` and drop lines that have more fields than their header."""
    return explode_lines(parts, keep_columns).where("size(fields) <= column_count")


def field_at(position: str) -> str:
    """Build SQL for the cell at a 0-based position; null if missing or out of bounds."""
    return null_if_missing(f"get(fields, {position})")


def locate_cell(
    names: str, field_selector: FieldSelector = None, position_expr: str = "slot"
) -> tuple[str, str]:
    """Build SQL for the position of field ``name`` in a file and for the cell at ``position_expr``.

    Args:
        names: The array column of the parts that holds the field names.
        field_selector: Builds SQL to resolve the array of cells that share a field name. By
            default the leftmost cell is used.
    """
    if field_selector is None:
        return f"int(array_position({names}, name)) - 1", field_at(position_expr)
    positions = f"filter(sequence(0, column_count - 1), i -> get({names}, i) = name)"
    return positions, field_selector(
        f"transform({position_expr}, i -> {field_at('i')})"
    )


def read_cells(
    parts: DataFrame,
    names: str,
    keep_columns: Sequence[str],
    field_selector: FieldSelector = None,
    **requested_fields: str | Sequence[str],
) -> DataFrame:
    """Union files by column name, returning ``keep_columns``, line_no and cell arrays per data line.

    Arrays keep the generated code small regardless of column count; :func:`unpack_array` expands
    them into columns. See :func:`locate_cell` for ``names`` and ``field_selector``.

    Args:
        requested_fields: Maps each output array to SQL over the parts for the field names to read.
            Fields missing from a file yield null. Prefer one expression per name for a short, fixed
            list, since Spark compiles plain expressions but interprets lambda bodies.
    """
    lines, cell_exprs = locate_cells(
        parts, names, keep_columns, field_selector, **requested_fields
    )
    return derive(lines, cell_exprs).select(
        *map(ident, keep_columns), "line_no", *requested_fields
    )


def locate_cells(
    parts: DataFrame,
    names: str,
    keep_columns: Sequence[str],
    field_selector: FieldSelector = None,
    **requested_fields: str | Sequence[str],
) -> tuple[DataFrame, dict[str, str]]:
    """Return the parsed lines for :func:`read_cells` and SQL over ``fields`` for each array."""
    position_expr, cell_expr = locate_cell(names, field_selector)
    position_exprs, cell_exprs = {}, {}
    for array_column, field_names in requested_fields.items():
        cell_exprs[array_column] = f"transform(_{array_column}, slot -> {cell_expr})"
        if not isinstance(field_names, str):
            elements = (
                locate_cell(names, field_selector, f"_{array_column}[{i}]")[1]
                for i in range(len(field_names))
            )
            cell_exprs[array_column], field_names = (
                f"array({', '.join(elements)})",
                f"array({', '.join(field_names)})",
            )
        position_exprs[f"_{array_column}"] = (
            f"transform({field_names}, name -> {position_expr})"
        )
    return (
        explode_data_lines(
            derive(parts, position_exprs), [*keep_columns, *position_exprs]
        ),
        cell_exprs,
    )


def unpack_array(df: DataFrame, array_column: str, columns: Iterable[str]) -> DataFrame:
    """Replace an array column with one column per element, named in order from ``columns``."""
    return derive(
        df, {name: f"get({array_column}, {i})" for i, name in enumerate(columns)}
    ).drop(array_column)
