"""Tests for file ingestion. All file contents, including corrupt files, are synthetic."""

import gzip

import pytest

from quayside.plans.mapping import Mapping, Source
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables
from quayside.sources.folders import (
    HEADER_MISMATCH_REASON,
    WHOLE_GZIP_SETTING,
    list_folder_sources,
)
from quayside.sources.uploads import decode_uploads
from quayside.workflows.loading import load_delimited_folder, load_line_folder
from tests.shop import write_landing_file
from tests.support import assert_same_rows


@pytest.fixture
def warehouse(spark):
    """Return a warehouse whose Spark session reads even small files in multiple splits."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16000")
    return Warehouse.scratch(session)


def test_lines_are_numbered_across_splits_and_part_files(warehouse, tmp_path):
    lines = [f' "line, {i}\r.' if i % 100 else "" for i in range(5000)]
    write_landing_file(
        tmp_path,
        "a",
        1,
        b"\xef\xbb\xbf" + "".join(line + "\r\n" for line in lines).encode(),
    )
    write_landing_file(tmp_path, "a", 2, gzip.compress(b"second\nthird"), "part-2.gz")
    write_landing_file(tmp_path, "a", 2, b"first\n", "part-1.txt")
    write_landing_file(tmp_path, "b", 3, gzip.compress("misnamed ä\n".encode()))
    write_landing_file(tmp_path, "b", 4, b"fine\nbroken \xff\n")

    expected = [
        (1, "a", line_no, line or None) for line_no, line in enumerate(lines, 1)
    ]
    expected += [
        (2, "a", 1, "first"),
        (2, "a", 2, "second"),
        (2, "a", 3, "third"),
        (3, "b", 1, "misnamed ä"),
    ]
    assert_same_rows(load_line_folder(warehouse, str(tmp_path)), expected)
    assert_same_rows(
        WorkingTables(warehouse).refusals.read(),
        [(4, "b", None, "bytes do not fit the encoding")],
    )


@pytest.mark.parametrize(
    ("encoding", "expected"), [("LATIN1", ["\x80ä", "\x81"]), ("WIN1252", ["€ä"])]
)
def test_folders_are_decoded_strictly(warehouse, tmp_path, encoding, expected):
    write_landing_file(tmp_path, "a", 1, b"\x80\xe4\n")
    write_landing_file(tmp_path, "a", 2, b"\x81\n")
    assert_same_rows(
        load_line_folder(warehouse, str(tmp_path), encoding).select("c0"), zip(expected)
    )


def test_parses_quoted_fields_across_splits_and_blocks_and_rejects_malformed_files(
    warehouse, tmp_path
):
    long_text = "\n".join(f'say ""{i}"";' for i in range(5000))
    write_landing_file(
        tmp_path, "a", 1, f'id;text\r\n1;""\r\n2;"{long_text}"\r\n3;\r\n'.encode()
    )
    write_landing_file(tmp_path, "a", 2, b"text;id\nswapped;4\n")
    write_landing_file(tmp_path, "a", 3, b"id;text\n5;fine\n6\n")

    records_df = load_delimited_folder(warehouse, str(tmp_path), ";").select(
        "task_id", "record_no", "id", "text"
    )
    expected = [
        (1, 1, "1", ""),
        (1, 2, "2", long_text.replace('""', '"')),
        (1, 3, "3", None),
        (2, 1, "4", "swapped"),
    ]
    assert_same_rows(records_df, expected)
    working_tables = WorkingTables(warehouse)
    assert_same_rows(working_tables.refusals.read(), [(3, "a", None, "malformed line")])
    assert working_tables.raw_table("a", 2).columns == ["line_no", "text", "id"]


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["streamed", "from memory"])
def test_corrupt_gzip_files_are_rejected_without_affecting_others(
    warehouse, tmp_path, limit
):
    warehouse.spark.conf.set(WHOLE_GZIP_SETTING, limit)
    content = gzip.compress(b"line\n" * 50_000)
    for task_id, gzip_bytes in enumerate(
        [content, content[:-12], content[:-8] + bytes(8)]
    ):
        write_landing_file(tmp_path, "a", task_id, gzip_bytes, "file.gz")
    assert_same_rows(
        load_line_folder(warehouse, str(tmp_path)).groupBy("task_id").count(),
        [(0, 50_000)],
    )
    assert_same_rows(
        WorkingTables(warehouse).refusals.read(),
        [(task_id, "a", None, "damaged gzip") for task_id in (1, 2)],
    )


def test_part_files_must_have_matching_headers(warehouse, tmp_path):
    for task_id, header in (1, b"id;t"), (2, b"t;id"):
        write_landing_file(tmp_path, "a", task_id, b"id;t\r\n1;x\r\n", "part-1.txt")
        write_landing_file(
            tmp_path,
            "a",
            task_id,
            gzip.compress(header + b"\n2;y\nid;t\n"),
            "part-2.gz",
        )
    records_df = load_delimited_folder(warehouse, str(tmp_path), ";").drop(
        "import_name"
    )
    assert_same_rows(
        records_df, [(1, 1, "1", "x"), (1, 2, "2", "y"), (1, 3, "id", "t")]
    )
    assert_same_rows(
        WorkingTables(warehouse).refusals.read(),
        [(2, "a", None, HEADER_MISMATCH_REASON)],
    )


def test_folder_listing_uses_far_fewer_spark_tasks_than_deliveries(spark, tmp_path):
    for task_id in range(200):
        write_landing_file(tmp_path, "a", task_id, b"line\n")
    original_conf = spark.conf.getAll
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        assert list_folder_sources(spark, str(tmp_path)) == ["a"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        0
        < sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        < 40
    )
    assert spark.conf.getAll == original_conf


def test_empty_folder_returns_no_lines(warehouse, tmp_path):
    assert load_line_folder(warehouse, str(tmp_path)).isEmpty()


def test_files_outside_partition_layout_are_rejected(warehouse, tmp_path):
    (tmp_path / "loose.txt").write_text("x\n")
    with pytest.raises(ValueError, match="import_name="):
        load_line_folder(warehouse, str(tmp_path))


def test_large_upload_is_numbered_across_chunks_and_rejected_if_truncated(spark):
    content = "".join(f"{line_no:ä>40}\r\n" for line_no in range(1, 60_001)).encode()
    files = [(1, "a", gzip.compress(content)), (2, "a", gzip.compress(content)[:-1])]
    uploads_df = spark.createDataFrame(
        files, "task_id long, import_name string, file_bytes binary"
    )
    lines_df = decode_uploads(uploads_df, Mapping((Source("a"),)))
    checked_df = lines_df.selectExpr(
        "task_id", "problem", "line_text = lpad(line_no, 40, 'ä') AS is_right"
    )
    assert_same_rows(
        checked_df.groupBy(*checked_df.columns).count(),
        [(1, None, True, 60_000), (2, "damaged gzip", None, 1)],
    )
