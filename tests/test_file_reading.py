"""Tests for reading large files and directory trees. All files, valid or corrupt, are synthetic."""

from __future__ import annotations

import errno

import pytest

from stationwx.sources import file_tree
from stationwx.sources.csv_parts import explode_lines
from stationwx.sources.exports import read_export_parts, ingest_audit
from stationwx.sources.file_contents import read_with_retry, with_file_contents
from stationwx.sources.file_tree import read_file_tree
from tests.brute_force import Sheet
from tests.compare import assert_same_rows
from tests.conftest import settings

CSV_TEXT = (
    "Temp (°C),Note\r\n1,été\r\n\r\n2,日本\r\n3,a,b\r\n4\r\n"
    + "5,"
    + "x" * 40
    + "\r\n6,end"
)
FILES = {
    "plain.csv": CSV_TEXT.encode(),
    "marked.csv": CSV_TEXT.encode("utf-8-sig"),
    "late header.csv": f"\n  \r\n\n{CSV_TEXT}\n".encode("utf-8-sig"),
    "bad last byte.csv": CSV_TEXT.encode() + b"\xff",
    "marked and bad.csv": f"\n{CSV_TEXT}".encode("utf-8-sig") + b"\xff",
    "header only.csv": b"Date,Time,Temperature",
    "too wide.csv": b"Date\n" + b"1,2\n" * 9,
    "blank.csv": b" \n" * 20,
}


@pytest.mark.parametrize("range_bytes", [1, 7, 30])
def test_byte_range_reads_match_whole_file_reads(spark, tmp_path, range_bytes):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    files_df = read_file_tree(spark, str(tmp_path))
    with settings(spark, {"spark.stationwx.rangeBytes": str(range_bytes)}):
        parts_df = read_export_parts(files_df)
        ranges_df = with_file_contents(files_df.where("file_path = 'plain.csv'"))
    assert ranges_df.selectExpr("spark_partition_id()").distinct().count() > 1

    expected = [
        {
            "file_path": name,
            "encoding": sheet.encoding,
            "line_no": line_no,
            "line": line,
        }
        for name, content in FILES.items()
        for sheet in [Sheet.read(name, name, content)]
        for line_no, line, _ in sheet.lines
    ]
    lines_df = explode_lines(parts_df, ["file_path", "encoding"]).drop(
        "column_count", "fields"
    )
    assert_same_rows(lines_df, expected)
    assert_same_rows(ingest_audit(parts_df), ingest_audit(read_export_parts(files_df)))


def test_large_subtree_is_listed_by_multiple_tasks(spark, tmp_path):
    paths = {
        f"busy/{year}/{month}/a.csv" for year in range(3) for month in range(4)
    } | {"b.csv"}
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    with settings(spark, {"spark.stationwx.foldersPerTask": "2"}):
        files_df = read_file_tree(spark, str(tmp_path))
    rows = files_df.selectExpr("file_path", "spark_partition_id() AS task").collect()
    assert sorted(row.file_path for row in rows) == sorted(paths)
    assert len({row.task for row in rows}) > 2


def test_unpack_bounds_batch_size_regardless_of_file_size(spark, tmp_path, monkeypatch):
    original_write = file_tree._write_files

    def write_with_size_check(uri, batches):
        def check_batch_size(batch):
            if batch.nbytes > 16 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            return batch

        return original_write(uri, map(check_batch_size, batches))

    monkeypatch.setattr(file_tree, "_write_files", write_with_size_check)
    content = bytes(range(251)) * 100_000
    files = {
        f"a/{size}.csv": content[:size]
        for size in (0, 1, 1024, len(content), 1025, 2048)
    }
    rows = [("a/1.csv", b"replaced"), *files.items(), ("null.csv", None)]
    packed_df = spark.createDataFrame(
        rows, "file_path string, file_bytes binary"
    ).coalesce(1)
    file_tree.unpack_file_tree(packed_df, str(tmp_path))
    actual = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*.*")
    }
    assert actual == files | {"null.csv": b""}


def make_failing_reader(*errors: OSError):
    pending_errors = list(errors)

    def read() -> bytes:
        if pending_errors:
            raise pending_errors.pop()
        return b"content"

    return read


def test_retries_transient_errors_and_raises_on_persistent_outage(monkeypatch):
    monkeypatch.setattr("stationwx.sources.file_contents._RETRY_SECONDS", (0, 0))
    io_error = OSError(errno.EIO, "Cannot read 'Connection Bay/a.csv'")
    assert read_with_retry(make_failing_reader(io_error, TimeoutError())) == b"content"
    assert read_with_retry(make_failing_reader(*[io_error] * 3)) is None
    assert read_with_retry(make_failing_reader(PermissionError())) is None
    with pytest.raises(TimeoutError):
        read_with_retry(make_failing_reader(*[TimeoutError()] * 3))
