"""Reconcile headers across files.

These steps take sheets or parts (see :mod:`stationwx.sources.csv_parts`) and process their header
fields as arrays, so their query plans do not grow with the number of file schemas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stationwx.config import MEASURE_HEADERS, STATION, TIME_TEXT_HEADERS, HeaderRules
from stationwx.functions.csv_text import (
    canonical_name,
    contains_any,
    distinct_cells,
    first_non_null,
    drop_matching_lines,
    short_name,
    split_fields,
    extract_unit,
)
from stationwx.functions.numeric import normalize_numeric_text, to_numbers
from stationwx.functions.quoting import string, strings
from stationwx.operators.blocks import prepare_ordered_groups, drop_halo_rows
from stationwx.operators.columns import derive, derive_once, unpivot, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.sources.csv_parts import (
    IS_LOADED,
    FieldSelector,
    locate_cell,
    read_cells,
    unpack_array,
    with_headers,
)
from stationwx.sources.workspace import materialize

_SAMPLE_LINE_COUNT = 6


def truncate_headers(df: DataFrame) -> DataFrame:
    """Filter to loaded files, and add ``headers`` and their ``short_names``."""
    loaded = with_headers(df.where(IS_LOADED))
    return derive_once(
        loaded, {"short_names": f"transform(headers, h -> {short_name('h')})"}
    )


def canonicalize_headers(
    df: DataFrame, rules: HeaderRules = HeaderRules()
) -> DataFrame:
    """Apply :func:`truncate_headers`, then add ``canonical_names`` and ``names`` (junk is null)."""
    canonical_expr = f"transform(headers, h -> {canonical_name('h', rules)})"
    canonicalized = derive_once(
        truncate_headers(df), {"canonical_names": canonical_expr}
    )
    mask_junk = (
        f"(short, name) -> if({contains_any('short', rules.junk_words)}, NULL, name)"
    )
    return derive_once(
        canonicalized, {"names": f"zip_with(short_names, canonical_names, {mask_junk})"}
    )


def mask_station_header(df: DataFrame, names_column: str) -> DataFrame:
    """Null out a file's ``station`` field in ``names_column``, as the folder names the station."""
    masked_expr = f"zip_with(headers, {names_column}, (h, name) -> if(h = {string(STATION)}, NULL, name))"
    return derive(
        derive_once(df, {"_others": masked_expr}), {names_column: "_others"}
    ).drop("_others")


def find_time_columns(df: DataFrame, discover: bool = False) -> DataFrame:
    """Add ``time_names``, each file's column names for the fields in ``TIME_TEXT_HEADERS``.

    Args:
        discover: For the date and the time, use the first entry in ``names`` that contains the
            default name, or null if none does. Both may resolve to the same column.
    """
    default_names = list(TIME_TEXT_HEADERS.values())
    if not discover:
        return derive(df, {"time_names": strings(default_names)})
    candidates = f"array_except(names, {strings(default_names[:2])})"
    matches = (
        f"get(filter({candidates}, n -> {contains_any('n', [name])}), 0)"
        for name in default_names[2:]
    )
    time_names = f"concat({strings(default_names[:2])}, array({', '.join(matches)}))"
    return derive_once(df, {"time_names": time_names})


def mask_time_headers(names_expr: str) -> str:
    """Return SQL that nulls out the entries of a name array that the UTC timestamp replaces."""
    has_date_and_time = "time_names[2] IS NOT NULL AND time_names[3] IS NOT NULL"
    is_default_name = f"array_contains({strings(TIME_TEXT_HEADERS.values())}, n)"
    is_time_header = (
        f"{is_default_name} OR ({has_date_and_time} AND array_contains(time_names, n))"
    )
    return f"transform({names_expr}, n -> if({is_time_header}, NULL, n))"


def header_fields(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode :func:`canonicalize_headers` output into one row per field, with its names.

    ``fate`` is 'junk', 'duplicate' if an earlier field has the same canonical name, or 'kept'.
    """
    fields = df.selectExpr("*", "posexplode(headers) AS (field_no, header)")
    status_expr = """CASE
        WHEN names[field_no] IS NULL THEN 'junk'
        WHEN array_position(names, names[field_no]) <= field_no THEN 'duplicate'
        ELSE 'kept'
    END"""
    return fields.selectExpr(
        *keep_columns,
        "field_no",
        "header",
        "short_names[field_no] AS short_name",
        "canonical_names[field_no] AS canonical_name",
        f"{status_expr} AS fate",
    )


def coalesce_duplicate_columns(
    df: DataFrame,
    keep_columns: Sequence[str],
    measures: Mapping[str, str] = MEASURE_HEADERS,
) -> DataFrame:
    """Take each measure's first numeric value per line among the fields with its canonical name.

    ``rescued`` counts the measures that fell back to another sensor because the first had no value.
    """
    lines = read_cells(
        df, "names", keep_columns, to_numbers, sensors=strings(measures.values())
    )
    uses_fallback = "get(numbers, 0) IS NULL AND array_max(numbers) IS NOT NULL"
    coalesce_exprs = {
        "leftmost": f"transform(sensors, numbers -> {first_non_null('numbers')})",
        "rescued": f"size(filter(sensors, numbers -> {uses_fallback}))",
    }
    rows = unpack_array(derive_once(lines, coalesce_exprs), "leftmost", measures)
    return rows.select(*keep_columns, "line_no", *measures, "rescued")


def mask_constant_fields(
    df: DataFrame, source_column: str, selector: FieldSelector = None
) -> DataFrame:
    """Null out the ``names`` of fields that are constant within a source, such as stuck sensors.

    Numbers are compared by value and other cells as exact text. Each part is checked independently,
    which usually needs only its first two distinct values, and results are then combined by source.

    Args:
        df: Parts processed by :func:`find_time_columns`. Time columns are kept even if constant.
        selector: How fields that share a name will be read.
    """
    reading_names = mask_time_headers("names")
    mask_constant = (
        "(name, reading) -> if(array_contains(_constant, reading), NULL, name)"
    )
    constant_columns = materialize(_find_constant_columns(df, source_column, selector))
    parts = join_lookup(df, constant_columns, [source_column, "part_no"])
    parts = derive_once(
        parts, {"_names": f"zip_with(names, {reading_names}, {mask_constant})"}
    )
    return parts.drop("names", "_constant").withColumnRenamed("_names", "names")


def detect_header_drift(df: DataFrame) -> DataFrame:
    """Report the columns added or removed in each export since the station's previous export.

    Args:
        df: Export sheets processed by :func:`canonicalize_headers`.
    """
    schemas = df.selectExpr(
        STATION, "modified_at", "file_path", "array_compact(names) AS names"
    )
    lag_exprs = {"previous_path": "lag(file_path)", "previous_names": "lag(names)"}
    groups = prepare_ordered_groups(
        materialize(schemas),
        [STATION],
        ["modified_at", "file_path"],
        reach=1,
        offsets=lag_exprs,
    )
    changes = unpivot(
        drop_halo_rows(groups.rows),
        [STATION, "file_path", "previous_path"],
        [
            {"changed": "array_except(names, previous_names)", "drift": "'added'"},
            {"changed": "array_except(previous_names, names)", "drift": "'removed'"},
        ],
    )
    return changes.selectExpr(
        STATION,
        "file_path",
        "previous_path",
        "explode(changed) AS canonical_name",
        "drift",
    )


def find_unit_mismatches(df: DataFrame) -> DataFrame:
    """Report the units of each measure whose headers declare more than one unit within a station.

    Truncating a header discards its unit, so these readings would be mixed silently.

    Args:
        df: Sheets or parts with a ``source`` column, processed by :func:`canonicalize_headers`.
    """
    with_raw_headers = derive_once(df, {"written": split_fields("header_line")})
    fields = header_fields(
        with_raw_headers, ["source", STATION, "written[field_no] AS written"]
    )
    with_units = derive_once(
        fields.where("fate != 'junk'"), {"unit": extract_unit("written")}
    )
    keys = [STATION, "canonical_name", "unit"]
    units_by_source = summarize(
        with_units.where("unit IS NOT NULL"),
        [*keys, "source"],
        {"is_kept": "bool_or(fate = 'kept')"},
    )
    aggregates = {
        "source_count": "count(1)",
        "kept_source_count": "count_if(is_kept)",
        "first_source": "min(source)",
        "_units": f"count(1) OVER (PARTITION BY {STATION}, canonical_name)",
    }
    return (
        summarize(units_by_source, keys, aggregates).where("_units > 1").drop("_units")
    )


def _find_constant_columns(
    df: DataFrame, source_column: str, selector: FieldSelector
) -> DataFrame:
    """Return each source's constant column names, replicated per part to avoid join key skew."""
    slot_expr, cell_expr = locate_cell("names", selector)

    def parse_valid_lines(lines: str) -> str:
        split_lines = f"transform({lines}, line -> {split_fields('line')})"
        return f"filter({split_lines}, fields -> size(fields) <= column_count)"

    def get_distinct_values(lines: str) -> str:
        # Missing values are cheaper to remove after deduplication than from every line.
        value_expr = cell_expr if selector else "get(fields, slot)"
        return distinct_cells(f"transform({lines}, fields -> {value_expr})")

    # Check a small sample first: two distinct values prove that a field is not constant.
    sample_indices = (
        f"sequence(0, size(lines), int(size(lines) DIV {_SAMPLE_LINE_COUNT}) + 1)"
    )
    sample_lines = (
        f"array_compact(transform({sample_indices}, i -> get(lines, i).line))"
    )
    reading_names = f"array_compact(array_distinct({mask_time_headers('names')}))"
    parts = derive_once(
        df, {"probed": parse_valid_lines(sample_lines), "readings": reading_names}
    )
    parts = derive_once(parts, {"slots": f"transform(readings, name -> {slot_expr})"})
    value_pairs = (
        f"transform(slots, slot -> slice({get_distinct_values('probed')}, 1, 2))"
    )
    values_differ = " != ".join(
        normalize_numeric_text(f"get(pair, {i})") for i in (0, 1)
    )
    candidates = f"zip_with(readings, {value_pairs}, (name, pair) -> if({values_differ}, NULL, name))"
    parts = derive_once(parts, {"unproven": f"array_compact({candidates})"})

    # The other fields need a full scan, but lines matching a sampled line on them can be skipped.
    keep_candidates = "(text, i) -> if(array_contains(unproven, names[i]), text, NULL)"
    parts = derive_once(
        parts, {"model": f"transform(get(probed, 0), {keep_candidates})"}
    )
    lines_to_check = f"concat(probed, {parse_valid_lines(drop_matching_lines('lines.line', 'model'))})"
    parts = derive_once(
        parts, {"kept": f"if(size(unproven) > 0, {lines_to_check}, NULL)"}
    )
    candidate_values = (
        f"if(array_contains(unproven, name), {get_distinct_values('kept')}, NULL)"
    )
    field_structs = f"zip_with(readings, slots, (name, slot) -> struct(name AS name, {candidate_values} AS texts))"
    fields = parts.selectExpr(source_column, "part_no", f"inline({field_structs})")
    fields = derive_once(fields, {"first": normalize_numeric_text("get(texts, 0)")})
    varies_expr = (
        f"texts IS NULL OR exists(texts, t -> {normalize_numeric_text('t')} != first)"
    )
    field_stats = summarize(
        derive(fields, {"varies": varies_expr})
        .drop("texts")
        .repartition(source_column),
        [source_column, "name"],
        {
            "varies": "bool_or(varies) OR min(first) != max(first)",
            "part_no": "max(part_no)",
        },
    )
    aggregates = {"_constant": "collect_list(name)", "part_no": "max(part_no)"}
    constant_columns = summarize(
        field_stats.where("varies IS NOT TRUE"), [source_column], aggregates
    )
    return derive(constant_columns, {"part_no": "explode(sequence(0, part_no))"})
