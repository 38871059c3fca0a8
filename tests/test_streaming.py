"""Tests that streaming results match a single batch run despite late data, replays and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.jobs.streams import CURRENT_LEASES
from quayside.operators.staging import stage_table
from quayside.plans.mapping import Mapping
from quayside.sources.tables import LEASE_FIELDS, LEASE_SOURCE, TableReader
from quayside.streaming import ingest, live_reports
from quayside.streaming.queries import StreamRunner
from tests import shop
from tests.support import assert_same_rows, expected_rows


@pytest.fixture
def tables(spark, odd):
    return TableReader(spark, odd.folder)


@pytest.fixture
def run(tmp_path):
    return StreamRunner(str(tmp_path / "position"))


@pytest.fixture
def arrivals(spark, odd, tmp_path, run):
    """Return a function that yields a table's stream twice, adding another random half of its rows each time."""

    def stream_in_halves(name):
        table = pq.read_table(f"{odd.folder}/{name}.parquet")
        folder = tmp_path / f"{name}.parquet"
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        folder.mkdir()
        for half in (0, 1):
            pq.write_table(
                table.take(shuffled_indices[half::2]), folder / f"{half}.parquet"
            )
            yield TableReader(spark, str(tmp_path)).stream(name)
            delete_last_commit(run)

    return stream_in_halves


def delete_last_commit(run):
    """Delete the last checkpoint commit to simulate a crash after writing output, so the next run replays the batch."""
    commits_dir = Path(run.checkpoint) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_lines_are_staged_exactly_once(spark, odd, tables, arrivals, run, tmp_path):
    mapping = tables.mapping().only(["rent_ledger", "meter_feed"])
    output_path = str(tmp_path / "staged")
    for lines in arrivals("raw_lines"):
        ingest.stage_lines(lines, mapping, output_path, run).awaitTermination()
    staged = spark.read.parquet(output_path).select(
        "task_id", "line_no", "target_table", "staged_values"
    )
    assert_same_rows(staged, expected_rows("stream_route_to_targets", odd))


def test_stage_lines_rejects_sources_that_require_header(tables, run):
    with pytest.raises(ValueError):
        ingest.stage_lines(tables.stream("raw_lines"), shop.MAPPING, "unused", run)


def test_lookup_miss_is_retracted_when_lookup_row_arrives(
    warehouse, odd, tables, arrivals, run
):
    report = live_reports.get_lookup_report_table(warehouse)
    mapping = tables.mapping().only(["rent_ledger"])
    counts = []
    for lines in arrivals("raw_lines"):
        live_reports.stream_lookup_misses(
            report, lines, mapping, tables.published(), run
        ).awaitTermination()
        counts.append(report.read().count())
    misses = report.read().select(
        "task_id", "target_table", "target_column", "bad_value", "n_rows"
    )
    assert_same_rows(misses, expected_rows("stream_lookup_report", odd))
    assert counts[0] > counts[1]


def test_violations_are_counted_exactly_once(warehouse, odd, tables, arrivals, run):
    report = live_reports.get_regex_report_table(warehouse)
    mapping = tables.mapping().only([LEASE_SOURCE])
    for leases in arrivals("raw_leases"):
        staged = stage_table(leases, mapping, LEASE_SOURCE, LEASE_FIELDS)
        live_reports.stream_regex_violations(
            report, staged, mapping, "loaded_at", run
        ).awaitTermination()
    assert_same_rows(report.read(), expected_rows("stream_regex_report", odd))


def test_late_update_does_not_overwrite_newer_status(warehouse, odd, arrivals, run):
    status_table = live_reports.get_status_table(warehouse)
    for updates in arrivals("task_updates"):
        live_reports.stream_statuses(status_table, updates, run).awaitTermination()
    assert_same_rows(status_table.read(), expected_rows("stream_task_status", odd))


def test_valid_rows_are_upserted_and_invalid_rows_quarantined_once(
    warehouse, working, odd, tables, arrivals, run
):
    lease_table = ingest.get_current_rows_table(warehouse, CURRENT_LEASES, ["lease_no"])
    for leases in arrivals("raw_leases"):
        records = leases.withColumnRenamed("row_no", "line_no")
        staged = stage_table(
            records, Mapping.of(CURRENT_LEASES), LEASE_SOURCE, LEASE_FIELDS
        )
        ingest.upsert_valid_rows(
            lease_table, staged, CURRENT_LEASES, tables.published(), run
        ).awaitTermination()
    merged = lease_table.read().selectExpr(
        "lease_no", "task_id", "line_no", "* EXCEPT (lease_no, task_id, line_no)"
    )
    assert_same_rows(merged, expected_rows("stream_upsert_leases", odd))
    quarantined = working.quarantine.read().select("task_id", "line_no").collect()
    assert len(quarantined) == len(set(quarantined)) > 0


def test_landing_files_are_published_exactly_once(
    spark, warehouse, working, run, tmp_path
):
    folder = tmp_path / "drop"
    shop.write_landing_file(folder, "strangers", 9, b"x\n")
    for task_ids in ([shop.FLAWED, shop.RAGGED], [shop.CLEAN]):
        for task_id in task_ids:
            shop.write_landing_file(
                folder, "orders", task_id, shop.make_file_content(task_id)
            )
        ingest.publish_files(
            warehouse, ingest.watch_folder(spark, str(folder)), shop.MAPPING, run
        ).awaitTermination()
        delete_last_commit(run)
    assert_same_rows(
        warehouse.read("sales.orders").select("order_no", "import_task_id"),
        [(10, 1), (20, 2), (21, 2)],
    )
    expected_rejections = [
        (9, "unknown source"),
        (shop.RAGGED, "malformed line"),
        (shop.RAGGED, "malformed line"),
    ]
    assert_same_rows(
        working.refusals.read().select("task_id", "reason"), expected_rejections
    )


def test_additional_files_for_task_are_rejected_with_filename(
    spark, warehouse, working, run, tmp_path
):
    folder = tmp_path / "drop"
    for names in ("bc", "a"):
        for name in names:
            shop.write_landing_file(
                folder, "notes", 1, f"{name}\n{name}\n".encode(), name
            )
        ingest.publish_files(
            warehouse, ingest.watch_folder(spark, str(folder)), shop.MAPPING, run
        ).awaitTermination()
        delete_last_commit(run)
    assert_same_rows(warehouse.read("notes").select("note"), [("b",)] * 2)
    assert_same_rows(
        working.refusals.read().select("reason"),
        [(f"{name}: {ingest.DUPLICATE_FILE_REASON}",) for name in "ac"],
    )
