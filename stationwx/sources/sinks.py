"""Write tables as CSV or Parquet, and read sorted tables back with row numbers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stationwx.functions.csv_text import quote_field
from stationwx.functions.quoting import ident, strings
from stationwx.operators.blocks import running_total
from stationwx.operators.columns import derive, summarize
from stationwx.operators.lookup import join_lookup
from stationwx.sources.workspace import (
    children,
    materialize,
    create_temp_folder,
    rename,
)

# Standard quoting, no trimming, nulls as empty fields, and microsecond-precision UTC timestamps.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}

DEFAULT_MAX_UNCOMPRESSED_CELLS = 50_000_000

# Writes standard Zstandard files. Unlike Hadoop's own codec, this one needs no system library.
_ZSTD_CODEC = "org.apache.parquet.hadoop.codec.ZstandardCodec"

# Matches the entries that a completed or interrupted write leaves in a CSV output folder.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+-[0-9a-f-]{36}.*\.(csv|txt).*|_SUCCESS|_temporary"
)


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    replace: bool = False,
    compress: bool = False,
) -> None:
    """Write a folder of CSV files. Reading them in file name order preserves any sort order.

    Args:
        headers: Maps the columns to write, in order, to their headers. Defaults to all columns.
        replace: Overwrite existing CSV output at ``path``. A folder that contains anything else
            is never overwritten.
        compress: Write ``.csv.zstd`` files.
    """
    headers = headers or {column: column for column in df.columns}
    with _case_sensitive_session(
        df.selectExpr(*map(ident, headers)), list(headers.values())
    ) as output_df:
        writer = _build_writer(
            output_df.toDF(*headers.values()), path, replace, compress
        )
        writer.options(**CSV_OPTIONS).csv(path)


def write_csv_lines(
    lines: DataFrame,
    path: str,
    headers: Sequence[str],
    replace: bool = False,
    compress: bool = False,
) -> None:
    """Write preformatted ``line`` values like :func:`write_csv`. Requires at least one row."""
    header = f"array_join(transform({strings(headers)}, h -> {quote_field('h')}), ',')"
    # The low 33 bits of this ID are the row index within a partition; each partition is one file.
    is_first_row = f"monotonically_increasing_id() % {1 << 33} = 0"
    text_df = lines.selectExpr(
        rf"concat(if({is_first_row}, concat({header}, '\n'), ''), line) AS text"
    )
    _build_writer(text_df, path, replace, compress).option("maxRecordsPerFile", 0).text(
        path
    )
    for name in children(lines.sparkSession, path):
        if _SPARK_OUTPUT_PATTERN.fullmatch(name) and ".txt" in name:
            rename(
                lines.sparkSession,
                f"{path}/{name}",
                f"{path}/{name.replace('.txt', '.csv')}",
            )


def should_compress(spark: SparkSession, cell_count: int) -> bool:
    """Return whether ``cell_count``, including empty cells, exceeds the compression threshold."""
    return cell_count > int(
        spark.conf.get(
            "spark.stationwx.maxPlainCells", str(DEFAULT_MAX_UNCOMPRESSED_CELLS)
        )
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output, failing if a header or value does not match the schema."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**CSV_OPTIONS, **strict_options).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage so that reads can prune columns."""
    return write_parquet(df, f"{create_temp_folder(df.sparkSession, label)}/rows")


def with_file_order_row_number(
    source_df: DataFrame, output_column: str = "row_no"
) -> DataFrame:
    """Add a 1-based row number ordered by file name and position, without shuffling the rows.

    Args:
        source_df: An untransformed DataFrame from a Parquet reader or :func:`read_csv`.
    """
    if "row_index" in source_df.select("_metadata.*").columns:
        indexed_df = source_df.selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index AS _at"
        )
    else:
        # These IDs are consecutive within an unsplit file. Materialize them to keep them stable.
        position = "monotonically_increasing_id() AS _at"
        indexed_df = materialize(
            source_df.selectExpr("*", "_metadata.file_name AS _file", position)
        )
    file_stats = summarize(
        indexed_df, ["_file"], {"_rows": "count(1)", "_last": "max(_at)"}
    )
    # Part numbers exceed their zero padding at 100,000 files, so sort by name length first.
    file_stats = materialize(
        derive(file_stats, {"_table": "0", "_length": "length(_file)"})
    )
    offsets = running_total(file_stats, ["_table"], ["_length", "_file"], "_rows")
    offsets = offsets.selectExpr("_file", "running_total - _last AS _offset")
    joined_df = join_lookup(indexed_df, offsets, ["_file"], "inner")
    return joined_df.selectExpr(
        *map(ident, source_df.columns), f"_offset + _at AS {ident(output_column)}"
    )


def _build_writer(
    df: DataFrame, path: str, replace: bool, compress: bool
) -> DataFrameWriter:
    writer = df.write.option("compression", _ZSTD_CODEC) if compress else df.write
    if replace and all(
        _SPARK_OUTPUT_PATTERN.fullmatch(name)
        for name in children(df.sparkSession, path)
    ):
        return writer.mode("overwrite")
    return writer.mode("errorifexists")


@contextmanager
def _case_sensitive_session(
    df: DataFrame, headers: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``df`` in a session that can write headers differing only by case, e.g. 'RH' and 'Rh'.

    A separate session is used so that ``spark.sql.caseSensitive`` does not leak into other jobs.
    """
    if len({header.lower() for header in headers}) == len(headers):
        yield df
        return
    spark = df.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {**spark.conf.getAll, "spark.sql.caseSensitive": "true"}.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    df.createGlobalTempView(view)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)
