"""Scheduled import workflow. Trigger it from any job scheduler available on the cluster."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest

from quayside.functions import sql, status
from quayside.operators.frames import aggregate, union_all
from quayside.operators.joins import skew_safe_join
from quayside.operators.lookups import PublishedTables
from quayside.operators.steps import FILL
from quayside.plans.mapping import Mapping, mapping_rows
from quayside.plans.timers import get_due_sources, restart_timers
from quayside.scratch import materialize
from quayside.sinks.warehouse import Warehouse
from quayside.sinks.working_tables import WorkingTables
from quayside.sources.deliveries import DELIVERY_KEY, Deliveries
from quayside.workflows.publishing import JOB_ERRORS, Batch, publish_with_quality_gate

log = logging.getLogger(__name__)


def store_sources(warehouse: Warehouse, sources: DataFrame) -> None:
    """Store the source settings for the run, without moving an existing ``last_update`` backwards."""
    working = WorkingTables(warehouse)
    last_runs = working.book("import_source").selectExpr(
        "import_name", "last_update AS last_run"
    )
    merged = sources.join(last_runs, "import_name", "left")
    latest_update = greatest("last_update", "last_run")
    working.replace_book(
        "import_source",
        merged.withColumn("last_update", latest_update).drop("last_run"),
    )


def publish_due_deliveries(
    warehouse: Warehouse,
    lines: DataFrame,
    mapping: Mapping,
    published: PublishedTables,
    now: datetime,
) -> tuple[list[str], DataFrame]:
    """Publish the valid deliveries of the stored sources that are due at ``now``, then restart their timers.

    Timers are updated last and appends are idempotent, so an interrupted run is safe to retry. Deliveries that
    fail validation are retained for ``repair``. Returns the due sources and each delivery's outcome.
    """
    working = WorkingTables(warehouse)
    sources = working.book("import_source")
    due_sources = [
        row.import_name for row in mapping_rows(get_due_sources(sources, now))
    ]
    outcomes = _publish_sources(
        warehouse,
        _exclude_repaired_tasks(working, lines),
        mapping.only(due_sources),
        published,
    )
    working.replace_book("import_source", restart_timers(sources, due_sources, now))
    return due_sources, outcomes


def run_due_imports(
    warehouse: Warehouse,
    lines: DataFrame,
    mapping: Mapping,
    published: PublishedTables,
    now: datetime,
) -> DataFrame:
    """Run ``publish_due_deliveries`` and return one summary row per source."""
    due_sources, outcomes = publish_due_deliveries(
        warehouse, lines, mapping, published, now
    )
    count_exprs = {
        "n_completed": "count_if(outcome = 'published')",
        "n_failed": "count_if(outcome <> 'published')",
        "n_published": "sum(n_published)",
    }
    return (
        WorkingTables(warehouse)
        .book("import_source")
        .join(
            aggregate(outcomes, ["import_name"], **count_exprs), "import_name", "left"
        )
        .selectExpr(
            "import_name",
            f"{sql.is_in('import_name', due_sources)} AS is_due",
            *(f"coalesce({column}, 0) AS {column}" for column in count_exprs),
            "last_update",
        )
    )


def _exclude_repaired_tasks(working: WorkingTables, lines: DataFrame) -> DataFrame:
    """Exclude tasks already published from stored rows, since their raw lines still contain the original errors."""
    completed_fills = working.book("task_steps").filter(
        f"completed AND step_name = '{FILL}'"
    )
    repaired = (
        completed_fills.select(*DELIVERY_KEY)
        .distinct()
        .join(working.book("task_tables"), DELIVERY_KEY, "left_semi")
    )
    return (
        lines
        if repaired.isEmpty()
        else skew_safe_join(lines, repaired, DELIVERY_KEY, "left_anti")
    )


def _publish_sources(
    warehouse: Warehouse, lines: DataFrame, mapping: Mapping, published: PublishedTables
) -> DataFrame:
    """Publish all sources in one job. If it fails, retry each source separately to isolate the failure."""
    try:
        with Batch.of(Deliveries.of(lines, mapping)) as batch:
            return publish_with_quality_gate(
                warehouse, batch, published, keep_held=True
            )
    except JOB_ERRORS:
        log.exception("could not import %s", ", ".join(mapping.source_names))
    if len(mapping.sources) > 1:
        source_mappings = (mapping.only([name]) for name in mapping.source_names)
        return union_all(
            [
                _publish_sources(warehouse, lines, source_mapping, published)
                for source_mapping in source_mappings
            ]
        )
    tasks = (
        lines.filter(sql.is_in("import_name", mapping.source_names))
        .select(*DELIVERY_KEY)
        .distinct()
    )
    failed = materialize(
        tasks.selectExpr("*", "'import_error' AS outcome", "0L AS n_published")
    )
    WorkingTables(warehouse).log_status(
        failed, status.error_or_status("outcome", status.COMPLETED)
    )
    return failed
