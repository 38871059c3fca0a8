"""Core import workflow: turn raw text into staged rows, error reports and pending publish steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from quayside.concurrency import run_concurrently
from quayside.functions import sql, status
from quayside.operators.checks import (
    REPORTED_CHECKS,
    STAGED_TABLE_KEY,
    find_invalid_values,
    compute_table_totals,
)
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import filter_by_tasks, skew_safe_join
from quayside.operators.lookups import PublishedTables
from quayside.operators.ordering import number_all_rows
from quayside.operators.staging import stage, stage_table, explode_targets
from quayside.operators.steps import (
    RAW,
    REPORTS,
    STAGED,
    list_publish_steps,
    build_registry_entries,
    step_names_sql,
)
from quayside.operators.tasks import get_max_task_id, find_interrupted_tasks
from quayside.plans.mapping import Mapping
from quayside.scratch import materialize
from quayside.sinks.warehouse import Warehouse, split_table_name
from quayside.sinks.working_tables import WorkingTables
from quayside.sources.deliveries import (
    DELIVERY_KEY,
    MALFORMED_REASON,
    Deliveries,
    rebalance_lines,
)
from quayside.sources.folders import decode_folder, list_folder_sources
from quayside.sources.whole_files import DecodedFiles, open_files
from quayside.workflows.loading import open_uploads

_COUNT_COLUMNS = ("n_staged", "n_regex", "n_lookup")


def import_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    mapping: Mapping,
    published: PublishedTables | None,
    source: str | None = None,
) -> DataFrame:
    """Import deliveries from stored lines, for one or all sources. Returns one row per delivery and target.

    If ``published`` is None, validation is skipped and no report is registered.
    """
    deliveries = Deliveries.of(
        lines, mapping if source is None else mapping.of_source(source)
    )
    tasks = deliveries.summary.selectExpr(
        *DELIVERY_KEY, f"IF(well_formed, NULL, '{MALFORMED_REASON}') AS reason"
    )
    _, totals = _run_import(WorkingTables(warehouse), tasks, deliveries, published)
    return (
        explode_targets(tasks, deliveries.mapping.staged_targets)
        .join(totals, STAGED_TABLE_KEY, "left")
        .selectExpr(
            "task_id",
            "target_table",
            "import_name",
            "IF(reason IS NULL, 'staged', 'rejected') AS outcome",
            *(f"coalesce({column}, 0) AS {column}" for column in _COUNT_COLUMNS),
            f"IF(reason IS NULL, {step_names_sql(deliveries.mapping)}, {sql.array([])}) AS pending_steps",
        )
    )


def import_uploads(
    warehouse: Warehouse,
    uploads: DataFrame,
    mapping: Mapping,
    published: PublishedTables,
) -> DataFrame:
    """Import uploaded files, isolating failures per file. Returns one row per upload from a known source.

    Decoded lines are temporary and are deleted when the import ends, except for sources in debug mode.
    """
    mapped_uploads = uploads.filter(sql.is_in("import_name", mapping.source_names))
    WorkingTables(warehouse).log_status(mapped_uploads, sql.literal(status.PREPARING))
    with open_uploads(mapped_uploads, mapping) as files:
        tasks, totals = _import_decoded_files(
            warehouse, files, mapped_uploads.select(*DELIVERY_KEY), mapping, published
        )
    count_exprs = {
        column: f"coalesce(sum({column}), 0)"
        for column in ("n_records", *_COUNT_COLUMNS)
    }
    return aggregate(
        union_all([tasks, totals]), DELIVERY_KEY, outcome="max(outcome)", **count_exprs
    )


def import_folder(
    warehouse: Warehouse,
    mapping: Mapping,
    published: PublishedTables,
    source: str | None,
    path: str,
) -> DataFrame:
    """Import the files of one source, or of all, under ``<path>/import_name=<source>/task_id=<n>/``.

    This is the way in for large files: they are read in parallel splits, while an upload is read by one task.
    Returns a row per task and target.
    """
    mapping = (
        mapping.only(list_folder_sources(warehouse.spark, path))
        if source is None
        else mapping.of_source(source)
    )
    with decode_folder(warehouse.spark, path, mapping) as decoded, open_files(
        decoded, mapping
    ) as files:
        tasks, totals = _import_decoded_files(
            warehouse, files, files.keys, mapping, published
        )
    count_exprs = (
        f"coalesce({column}, 0) AS {column}"
        for column in ("n_records", *_COUNT_COLUMNS)
    )
    per_target = explode_targets(tasks, mapping.staged_targets).join(
        totals, STAGED_TABLE_KEY, "left"
    )
    return per_target.selectExpr(
        "task_id", "target_table", "import_name", "outcome", *count_exprs
    )


def import_files(
    warehouse: Warehouse,
    mapping: Mapping,
    published: PublishedTables,
    source: str,
    path: str,
    user: str,
    role: str,
) -> DataFrame:
    """Create a ``task_board`` entry for a file, or for each file in a folder, and import the files as uploads."""
    working = WorkingTables(warehouse)
    files = (
        warehouse.spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    tasks = materialize(
        number_all_rows(files.select("path"), "path", "place").selectExpr(
            "path",
            f"{get_max_task_id(working.book('task_board'))}L + place AS task_id",
            f"{sql.NULL_TEXT} AS status",
            f"{sql.literal(mapping.source(source).name)} AS import_name",
            f"{sql.timestamp_literal(datetime.now(UTC))} AS start_time",
            f"{sql.literal(user)} AS maintainer_user",
            f"{sql.literal(role)} AS maintainer_role",
        )
    )
    working.append_to_book("task_board", tasks.drop("path"))
    uploads = skew_safe_join(
        files.selectExpr("path", "content AS file_bytes"), tasks, ["path"]
    )
    return import_uploads(warehouse, uploads, mapping, published)


def resume_imports(
    warehouse: Warehouse,
    lines: DataFrame,
    mapping: Mapping,
    published: PublishedTables | None = None,
) -> DataFrame:
    """Rerun staging for the interrupted tasks in ``task_board``, with error reports if ``published`` is given."""
    working = WorkingTables(warehouse)
    interrupted = materialize(
        find_interrupted_tasks(working.book("task_board"), working.book("task_updates"))
    )
    deliveries = Deliveries.of(
        filter_by_tasks(lines, interrupted.select(*DELIVERY_KEY)), mapping
    )
    reason_expr = f"CASE WHEN well_formed IS NULL THEN 'no raw data' WHEN NOT well_formed THEN '{MALFORMED_REASON}' END"
    with_summary = interrupted.join(deliveries.summary, DELIVERY_KEY, "left")
    tasks = materialize(
        with_summary.selectExpr(
            *DELIVERY_KEY, "status", "status_at", f"{reason_expr} AS reason"
        )
    )
    _, totals = _run_import(working, tasks, deliveries, published)
    return tasks.join(
        aggregate(totals, ["task_id"], n_staged="sum(n_staged)"), "task_id", "left"
    ).selectExpr(
        "task_id",
        "status AS stopped_at",
        f"{status.error_or_status('reason', status.STAGED)} AS new_status",
        "coalesce(n_staged, 0) AS n_staged",
    )


def restage(
    warehouse: Warehouse,
    mapping: Mapping,
    records: DataFrame | None = None,
    tasks: DataFrame | None = None,
) -> DataFrame:
    """Stage ``records``, overwriting the existing staged rows of ``tasks``, and return the new rows.

    ``records`` defaults to the stored raw records. The ``<target>_staged`` view exposes each target's rows as
    named string columns for ad hoc queries.
    """
    working = WorkingTables(warehouse)
    if records is None:
        records = working.raw.read().filter(
            sql.is_in("import_name", mapping.source_names)
        )
    delivery_keys = (records if tasks is None else tasks).select(*DELIVERY_KEY)
    return _register_and_store_staged(
        working, delivery_keys, stage(records, mapping), mapping
    )


def restage_table(
    warehouse: Warehouse,
    mapping: Mapping,
    source: str,
    raw: DataFrame,
    fields: Sequence[str],
) -> DataFrame:
    """Like ``restage``, but for a single source's raw table with ``task_id``, ``line_no`` and named ``fields``."""
    delivery_keys = raw.selectExpr("task_id", f"{sql.literal(source)} AS import_name")
    staged = stage_table(raw, mapping, source, fields)
    return _register_and_store_staged(
        WorkingTables(warehouse), delivery_keys, staged, mapping.only([source])
    )


def _register_and_store_staged(
    working: WorkingTables,
    delivery_keys: DataFrame,
    staged: DataFrame,
    mapping: Mapping,
) -> DataFrame:
    delivery_keys = materialize(delivery_keys.distinct())
    stored, *_ = run_concurrently(
        delivery_keys.sparkSession,
        [
            partial(working.store_staged, delivery_keys, staged, mapping),
            partial(
                working.register_tables,
                build_registry_entries(
                    explode_targets(delivery_keys, mapping.staged_targets), [STAGED]
                ),
            ),
            partial(working.record_unusable_expressions, mapping),
        ],
    )
    working.create_staged_views(mapping)
    return stored


def _import_decoded_files(
    warehouse: Warehouse,
    files: DecodedFiles,
    delivery_keys: DataFrame,
    mapping: Mapping,
    published: PublishedTables,
) -> tuple[DataFrame, DataFrame]:
    """Import decoded files. Returns each task's ``outcome`` and ``n_records``, and the totals per staged table."""
    working = WorkingTables(warehouse)
    tasks = materialize(delivery_keys.join(files.refusals(), DELIVERY_KEY, "left"))
    debug_lines = files.lines.filter(
        sql.is_in("import_name", mapping.sources_in_debug_mode)
    )
    (raw, totals), _ = run_concurrently(
        warehouse.spark,
        [
            partial(_run_import, working, tasks, files.deliveries, published),
            partial(
                working.decoded_lines.replace, tasks.select(*DELIVERY_KEY), debug_lines
            ),
        ],
    )
    outcome_expr = f"IF(reason IS NULL, 'staged', IF(reason = '{MALFORMED_REASON}', 'rejected', 'unreadable'))"
    tasks_with_counts = tasks.join(
        aggregate(raw, DELIVERY_KEY, n_records="count(*)"), DELIVERY_KEY, "left"
    )
    return (
        tasks_with_counts.selectExpr(
            *DELIVERY_KEY, f"{outcome_expr} AS outcome", "n_records"
        ),
        totals,
    )


def _run_import(
    working: WorkingTables,
    tasks: DataFrame,
    deliveries: Deliveries,
    published: PublishedTables | None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite all output of ``tasks``, marking those with a ``reason`` as failed. Returns raw records and totals.

    Tasks and intermediate data are registered first and the final status is logged last, so interrupted tasks
    can always be found, resumed and cleaned up. Reports are registered only after they are written.
    """
    spark = tasks.sparkSession
    mapping = deliveries.mapping
    delivery_keys = tasks.select(*DELIVERY_KEY)
    accepted_keys = tasks.filter("reason IS NULL").select(*DELIVERY_KEY)
    for schema in {split_table_name(target.name)[0] for target in mapping.targets}:
        working.warehouse.ensure_schema(schema)
    tables = union_all(
        [accepted_keys, explode_targets(accepted_keys, mapping.staged_targets)]
    )
    working.forget_reports(delivery_keys)
    run_concurrently(
        spark,
        [
            partial(working.register_tasks, delivery_keys),
            partial(
                working.register_tables, build_registry_entries(tables, [RAW, STAGED])
            ),
            partial(working.log_status, accepted_keys, sql.literal(status.LOADING)),
            partial(
                working.record_refusals, delivery_keys, tasks.dropna(subset="reason")
            ),
            partial(working.record_unusable_expressions, mapping),
        ],
    )

    raw = working.raw.replace(delivery_keys, deliveries.well_formed().records())
    staged = working.store_staged(
        delivery_keys, stage(rebalance_lines(raw), mapping), mapping
    )
    if published is None:
        violations = working.reports.read().limit(0)
    else:
        violations = find_invalid_values(
            rebalance_lines(staged), mapping, REPORTED_CHECKS, published
        )
    report, *_ = run_concurrently(
        spark,
        [
            partial(working.reports.replace, delivery_keys, violations),
            partial(working.register_steps, list_publish_steps(accepted_keys, mapping)),
            partial(working.create_staged_views, mapping),
        ],
    )
    if published is not None:
        working.register_tables(build_registry_entries(tables, REPORTS))
    working.log_status(tasks, status.error_or_status("reason", status.STAGED))
    return raw, compute_table_totals(staged, report)
