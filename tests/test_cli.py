"""End-to-end CLI tests, from file import to publishing and rollback."""

import pytest

from quayside.cli import main
from tests.shop import write_landing_file
from tests.support import JOBS, assert_same_rows

BUILDING_LINE_TEMPLATE = "{};Haus Ümit;00000001;12345;office;10,5;1999;t;01.02.2020;-\n"


@pytest.fixture
def quayside(warehouse, small):
    def run_cli(*args):
        location_args = [
            "--tables",
            small.folder,
            "--warehouse",
            warehouse.root,
            "--prefix",
            warehouse.prefix,
        ]
        main([*map(str, args), *location_args])

    return run_cli


def test_jobs_command_lists_names_and_descriptions(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs == {name: job.__doc__ for name, job in JOBS.items()}


def test_files_are_imported_published_restored_and_cleaned_up(
    warehouse, working, quayside, tmp_path, capsys
):
    def read_buildings():
        return warehouse.read("estate.buildings").select(
            "building_code", "building_name"
        )

    (tmp_path / "register.csv").write_bytes(
        BUILDING_LINE_TEMPLATE.format("B000000001").encode("latin-1")
    )
    write_landing_file(
        tmp_path / "large",
        "building_register",
        2,
        BUILDING_LINE_TEMPLATE.format("odd code").encode("latin-1"),
    )
    quayside("upload", "building_register", tmp_path / "register.csv", "--user", "me")
    quayside("import-folder", "building_register", tmp_path / "large")
    quayside("refresh", "--task", 2)
    assert "odd code" in capsys.readouterr().out

    quayside("publish", "fill_table", "--task", 1)
    quayside("publish", "recreate_table", "--target", "estate.%")
    assert_same_rows(read_buildings(), [("odd code", "Haus Ümit")])
    quayside("restore", "estate.buildings")
    quayside("cleanup", "--source", "building_register")
    assert_same_rows(read_buildings(), [("B000000001", "Haus Ümit")])
    assert working.staged.read().isEmpty()


def test_import_lines_stages_rows_and_leaves_nothing_to_resume(
    spark, small, working, quayside, tmp_path
):
    quayside("import-lines", "--source", "building_register")
    quayside("resume", "--output", tmp_path / "resumed")
    loadable_deliveries = [
        delivery
        for delivery in small.deliveries_of("building_register")
        if not delivery.malformed
    ]
    assert working.staged.read().count() == sum(
        len(delivery.staged) for delivery in loadable_deliveries
    )
    assert spark.read.parquet(str(tmp_path / "resumed")).isEmpty()


def test_watch_withdraw_and_maintenance_commands(spark, warehouse, quayside, tmp_path):
    write_landing_file(
        tmp_path / "drop",
        "building_register",
        1,
        BUILDING_LINE_TEMPLATE.format("B000000001").encode("latin-1"),
    )
    quayside("watch", tmp_path / "drop", tmp_path / "position")
    assert_same_rows(
        warehouse.read("estate.buildings").select("building_code"), [("B000000001",)]
    )
    quayside("withdraw", 1)
    assert warehouse.read("estate.buildings").isEmpty()
    for command in "check", "repair", "set-keys":
        quayside(command)
    quayside("nightly", "--now", "2000-01-01T03:00", "--output", tmp_path / "sources")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sources")).select("is_due").distinct(),
        [(False,)],
    )
