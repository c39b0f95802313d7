"""Clean and normalize inconsistent source files into a single typed observations table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationwx.config import (
    MEASURE_HEADERS,
    MEASURES,
    STATION,
    TIME,
    TIME_TEXT_HEADERS,
    HeaderRules,
    RunOptions,
)
from stationwx.functions.csv_text import best_cell
from stationwx.functions.numeric import (
    normalize_numeric_text,
    finite_or_null,
    to_double,
    to_numbers,
)
from stationwx.functions.quoting import any_of, count_true, string, strings
from stationwx.functions.times import parse_utc
from stationwx.operators.cleaning import SENTINELS
from stationwx.operators.columns import derive, derive_once, summarize
from stationwx.operators.headers import (
    canonicalize_headers,
    mask_constant_fields,
    find_time_columns,
    header_fields,
    mask_time_headers,
    mask_station_header,
)
from stationwx.operators.other_measures import OTHER_ENTRIES, OTHERS, OTHERS_TYPE
from stationwx.plans.ingest import (
    LINE_ID,
    TIME_NAMES,
    SparseTable,
    collect_first_headers,
    resolve_timestamps,
)
from stationwx.session import run_concurrently
from stationwx.sources.csv_parts import locate_cells, read_cells, unpack_array
from stationwx.sources.sinks import materialize_as_parquet
from stationwx.sources.workspace import materialize_with_counts

CORE_COLUMNS = {header: column for column, header in MEASURE_HEADERS.items()}
CLEANED_COLUMNS = (*LINE_ID, STATION, TIME, *MEASURES, OTHERS)

# Map of a line's non-null raw ``cells``, keyed by the corresponding ``own_names``.
NON_NULL_CELLS = (
    "map_from_entries(filter(arrays_zip(own_names, cells), c -> c.cells IS NOT NULL))"
)


@dataclass(frozen=True)
class CleaningResult:
    """The result of :func:`clean_sources`.

    Attributes:
        lines: Materialized output of :func:`parse_lines`. Includes ``lost`` only if requested.
        traced_lines: The same rows, always including ``lost``. If that column was not materialized,
            each use reparses the files.
        found: Canonical names of columns that vary in at least one source, in first-seen order.
        measures: The subset of ``found`` selected for output.
    """

    lines: DataFrame
    traced_lines: DataFrame
    found: Sequence[str]
    measures: Sequence[str]

    @property
    def cleaned(self) -> SparseTable:
        """The cleaned rows, with core measures as columns and other measures in a map."""
        return SparseTable(
            drop_empty_lines(self.lines),
            build_measure_expressions(self.measures),
            [OTHER_ENTRIES],
        )

    def error_cells(self) -> DataFrame:
        """Return a single row with the count of error sentinels replaced with null."""
        return summarize(
            self.lines, [], {"error_cells": "coalesce(sum(error_cells), 0)"}
        )


def clean_sources(
    parts: DataFrame, options: RunOptions, stations: DataFrame, store_lost: bool = True
) -> CleaningResult:
    """Union sources under canonical headers, with a UTC timestamp and numeric measures.

    A measure is dropped from each source where it is constant, and omitted entirely if it is
    constant in every source. Excluded columns are dropped, followed by any rows left empty.

    Args:
        parts: The result of :func:`stationwx.plans.ingest.load_sources`.
        store_lost: Also materialize each line's ``lost`` cells, which are expensive to compute.
    """
    named_parts = resolve_field_names(parts, options)
    parsed = parse_lines(named_parts, options, stations)
    lines, found = run_concurrently(
        parts.sparkSession,
        lambda: materialize_as_parquet(
            parsed if store_lost else parsed.drop("lost"), "lines"
        ),
        lambda: list(collect_first_headers(named_parts, mask_time_headers("names"))),
    )
    measures = [name for name in found if name not in options.header_rules.unwanted]
    if not options.other_measures:
        measures = [name for name in measures if name in CORE_COLUMNS]
    return CleaningResult(lines, lines if store_lost else parsed, found, measures)


def resolve_field_names(parts: DataFrame, options: RunOptions) -> DataFrame:
    """Add ``time_names`` to each part, and ``names`` for its time and non-constant fields."""
    named_parts = mask_station_header(
        canonicalize_headers(parts, options.header_rules), "names"
    )
    named_parts = find_time_columns(named_parts, options.discover_times)
    return mask_constant_fields(
        named_parts, "source", best_cell if options.coalesce else None
    )


def parse_lines(
    named_parts: DataFrame, options: RunOptions, stations: DataFrame | None
) -> DataFrame:
    """Parse each data line from :func:`resolve_field_names` into a typed row.

    The cost of parsing a line depends only on its own file.

    In addition to ``CLEANED_COLUMNS``, ``is_empty`` flags lines with no values in the retained
    fields, ``error_cells`` counts error sentinels in those fields, and ``lost`` lists discarded
    cells: excluded (``unwanted``) ones and non-numeric ``text``. Only ``lost`` reads the excluded
    fields.
    """
    core = strings(CORE_COLUMNS)
    excluded = strings(options.header_rules.unwanted)
    non_core = (
        f"array_sort(array_except(array_compact({mask_time_headers('names')}), {core}))"
    )
    name_groups = {
        "own_names": f"array_except(further, {excluded})",
        "unwanted_names": f"array_intersect(further, {excluded})",
    }
    lines, cells = locate_cells(
        derive_once(derive_once(named_parts, {"further": non_core}), name_groups),
        "names",
        ["source", STATION, "time_names", *name_groups],
        best_cell if options.coalesce else None,
        times=TIME_NAMES,
        core=[string(header) for header in CORE_COLUMNS],
        cells="own_names",
        unwanted_cells="unwanted_names",
    )

    # Whole-stage codegen fuses the steps up to the first lambda, avoiding intermediate row copies.
    # Parse the timestamp and core measures first, since they account for most of the work.
    lines = derive_once(lines, {"times": cells["times"]})
    lines = resolve_timestamps(
        lines, stations if options.local_times else None, options.discover_times
    )
    lines = derive_once(lines, {"core": cells["core"]})
    measure_exprs = dict.fromkeys(MEASURES, "CAST(NULL AS DOUBLE)")
    core_cells = []
    for i, (header, measure) in enumerate(CORE_COLUMNS.items()):
        if header not in options.header_rules.unwanted:
            measure_exprs[measure] = to_double(f"core[{i}]")
            core_cells.append(f"core[{i}]")
    sentinels = [string(sentinel) for sentinel in SENTINELS]
    helper_exprs = {
        "core_errors": count_true(
            f"{cell} IN ({', '.join(sentinels)})" for cell in core_cells
        ),
        "has_core": any_of(f"{cell} IS NOT NULL" for cell in core_cells),
        "own_fields": "if(size(own_names) > 0, fields, NULL)",
    }
    lines = derive(
        derive_once(lines, measure_exprs), {m: finite_or_null(m) for m in MEASURES}
    )
    lines = derive_once(lines, helper_exprs)
    lines = derive(
        lines, {"unwanted_cells": cells["unwanted_cells"], "fields": "own_fields"}
    )
    lines = derive(
        derive(lines, {"cells": cells["cells"]}), {"numbers": to_numbers("cells")}
    )

    others = f"CAST(map() AS {OTHERS_TYPE})"
    if options.other_measures:
        non_null_map = (
            "map_filter(map_from_arrays(own_names, numbers), (_, x) -> x IS NOT NULL)"
        )
        others = f"if(array_max(numbers) IS NULL, {others}, {non_null_map})"
    error_counts = (f"size(cells) - size(array_remove(cells, {s}))" for s in sentinels)
    return lines.selectExpr(
        *LINE_ID,
        STATION,
        TIME,
        *MEASURES,
        f"{others} AS {OTHERS}",
        f"{_lost_cells_sql(options.header_rules)} AS lost",
        f"core_errors + {' + '.join(error_counts)} AS error_cells",
        "NOT has_core AND array_max(cells) IS NULL AS is_empty",
    )


def _lost_cells_sql(rules: HeaderRules) -> str:
    """Return SQL for the ``lost`` column in :func:`parse_lines`."""

    def build_entry(
        name: str, is_excluded: bool, cell: str, number: str = "NULL"
    ) -> str:
        text = (
            normalize_numeric_text(cell)
            if is_excluded
            else f"if({number} IS NULL, {cell}, NULL)"
        )
        return f"struct({name} AS name, {is_excluded} AS unwanted, {text} AS text)"

    core, is_lost = [], []
    for i, (header, measure) in enumerate(CORE_COLUMNS.items()):
        core.append(
            build_entry(string(header), header in rules.unwanted, f"core[{i}]", measure)
        )
        is_lost.append(f"core[{i}] IS NOT NULL AND {measure} IS NULL")
    entry_arrays = (
        f"if({any_of(is_lost)}, array({', '.join(core)}), array())",
        f"transform(cells, (cell, i) -> {build_entry('own_names[i]', False, 'cell', 'numbers[i]')})",
        f"transform(unwanted_cells, (cell, i) -> {build_entry('unwanted_names[i]', True, 'cell')})",
    )
    return f"filter(concat({', '.join(entry_arrays)}), cell -> cell.text IS NOT NULL)"


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop empty rows from the output of :func:`parse_lines` and select ``CLEANED_COLUMNS``."""
    return lines.where("NOT is_empty").select(*CLEANED_COLUMNS)


def build_measure_expressions(names: Iterable[str]) -> dict[str, str]:
    """Map each measure name to the SQL expression that reads it from a cleaned row."""
    return {name: CORE_COLUMNS.get(name, f"{OTHERS}[{string(name)}]") for name in names}


def parse_archive_readings(
    parts: DataFrame, rules: HeaderRules = HeaderRules()
) -> DataFrame:
    """Parse archive lines into typed rows without filtering. The archive has no wind gust data."""
    measures = {
        c: header for c, header in MEASURE_HEADERS.items() if c != "wind_gust_speed"
    }
    lines = read_cells(
        canonicalize_headers(parts, rules),
        "names",
        ["source", STATION, "fetch_id"],
        times=strings([TIME_TEXT_HEADERS["date_time_text"]]),
        cells=strings(measures.values()),
    )
    parsed = derive_once(
        lines, {TIME: parse_utc("trim(times[0])"), "numbers": to_numbers("cells")}
    )
    return unpack_array(parsed, "numbers", measures).select(
        *LINE_ID, STATION, "fetch_id", TIME, *measures
    )


def infer_timestamps(parts: DataFrame, rules: HeaderRules = HeaderRules()) -> DataFrame:
    """Return each export line's UTC timestamp and the inferred date and time column names."""
    named_parts = find_time_columns(canonicalize_headers(parts, rules), discover=True)
    lines = read_cells(
        named_parts, "names", ["file_path", STATION, "time_names"], times="time_names"
    )
    return resolve_timestamps(
        lines, discovered=True, source_as="time_source"
    ).selectExpr(
        "file_path",
        "line_no",
        STATION,
        "time_names[2] AS date_column",
        "time_names[3] AS time_column",
        TIME,
        "time_source",
    )


def build_text_table(rows: DataFrame, names: Iterable[str]) -> SparseTable:
    """Build a sparse table from rows whose ``cells`` map holds strings for a subset of ``names``."""
    cells = {name: f"cells[{string(name)}]" for name in names}
    return SparseTable(rows, cells, ["map_entries(cells)"])


def unite_sources(named_parts: DataFrame) -> SparseTable:
    """Union all source lines as strings under canonical headers, without filtering."""
    named_parts = mask_station_header(named_parts, "names")
    named_parts = derive_once(
        named_parts, {"own_names": "array_compact(array_distinct(names))"}
    )
    lines = read_cells(
        named_parts, "names", ["source", STATION, "own_names"], cells="own_names"
    )
    rows = derive_once(lines, {"own": NON_NULL_CELLS}).selectExpr(
        *LINE_ID, STATION, "own AS cells"
    )
    return build_text_table(rows, collect_first_headers(named_parts, "names"))


def build_column_catalog(named_parts: DataFrame, unioned: SparseTable) -> DataFrame:
    """Return source, header, non-null and null counts for each column of :func:`unite_sources`."""
    lineage = summarize(
        header_fields(named_parts, ["source"]).where("fate = 'kept'"),
        ["canonical_name"],
        {
            "source_count": "count(DISTINCT source)",
            "header_count": "count(DISTINCT header)",
        },
    )
    # Append a null name to every row so that its count gives the total row count.
    names = unioned.rows.selectExpr(
        "explode(array_append(map_keys(cells), NULL)) AS canonical_name"
    )
    counts, totals = materialize_with_counts(
        summarize(names, ["canonical_name"], {"filled": "count(1)"}),
        {"cells": "max(filled)"},
    )
    positions = named_parts.sparkSession.range(1, numPartitions=1).selectExpr(
        f"posexplode({strings(unioned.cells)}) AS (place, canonical_name)"
    )
    catalog = positions.join(lineage, "canonical_name").join(
        counts, "canonical_name", "left"
    )
    return catalog.selectExpr(
        "canonical_name",
        "place + 1 AS column_no",
        "source_count",
        "header_count",
        "coalesce(filled, 0) AS filled_cells",
        f"{totals['cells']}L - coalesce(filled, 0) AS null_cells",
    )
