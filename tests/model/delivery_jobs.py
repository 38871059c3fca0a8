"""Expected output rows for the delivery and upload jobs. Functions are named after the jobs they model."""

import calendar
import copy
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

from tests.model.values import (
    FAILED,
    JsonNumber,
    ascii_upper,
    blank_to_null,
    cast,
    evaluate,
    parse_json,
    decompress,
)
from tests.model.world import StagedRow, ReferenceModel, group_by, has_lookup

STAGED_STATUS = "pre import procedures completed"


def apply_pre_import_steps(model):
    for d in model.deliveries:
        for number, line in enumerate(d.prepared, start=1):
            yield d.task_id, line.line_no, number, line.text, line.text != line.original


def decode_upload_lines(model):
    return [(d.task_id, *line) for _, d in model.uploads if d for line in d.lines]


def read_upload_records(model):
    for _, d in model.uploads:
        if d and not d.malformed:
            yield from (
                (d.task_id, number, record.values)
                for number, record in enumerate(d.records, start=1)
            )


def find_repeated_uploads(model):
    first_ids = {}
    for upload in sorted(model["uploads"], key=lambda row: row.task_id):
        content = decompress(upload.file_bytes)
        first_id = (
            upload.task_id
            if content is None
            else first_ids.setdefault((upload.import_name, content), upload.task_id)
        )
        size = None if content is None else len(content)
        yield upload.task_id, upload.file_bytes[
            :2
        ] == b"\x1f\x8b", size, first_id, first_id != upload.task_id


def infer_raw_schemas(model):
    for name, deliveries in group_by(
        (d for d in model.deliveries if d.prepared), lambda d: d.name
    ).items():
        for previous, d in zip([None, *deliveries], deliveries):
            old_names = previous.names if previous else d.names
            added = sorted(set(d.names) - set(old_names))
            removed = sorted(set(old_names) - set(d.names))
            yield name, d.task_id, d.names, previous and previous.task_id, added, removed, old_names != d.names


def read_delimited_with_header(model):
    for d in model.deliveries:
        for record in d.records if d.source.has_headers else []:
            for position, field in enumerate(zip(d.names, record.values), start=1):
                yield d.task_id, record.line_no, position, *field


def read_headerless_delimited(model):
    for d in model.deliveries_of("building_register"):
        yield from (
            (d.task_id, record.line_no, *(record.values + [None] * 10)[:10])
            for record in d.records
        )


def snapshot_raw_strict(model):
    for d in model.deliveries:
        outcome = (
            (False, d.malformed[0].line_no, 0)
            if d.malformed
            else (True, None, len(d.records))
        )
        yield d.name, d.task_id, f"{d.name}_{d.task_id}", len(d.names), *outcome


def quarantine_malformed_lines(model):
    for d in model.deliveries:
        for line in d.malformed:
            n_fields = None if line.is_open else len(line.values)
            reason = (
                "open_quote"
                if line.is_open
                else "too_few" if n_fields < len(d.names) else "too_many"
            )
            yield d.task_id, line.line_no, d.name, reason, len(
                d.names
            ), n_fields, line.text


def staged_rows(deliveries):
    return [
        (d.task_id, row.line_no, row.table, list(row.values.values()))
        for d in deliveries
        for row in d.staged
    ]


def stage_all_targets(model):
    return staged_rows(model.deliveries)


def stream_route_to_targets(model):
    return staged_rows(
        d
        for d in model.deliveries
        if d.source.csv_delimiter == "\x07" and not d.source.has_headers
    )


def route_records_to_targets(model):
    for d in model.deliveries:
        yield from (
            (d.task_id, r.line_no, sorted(t.target_table for t in d.routes(r)))
            for r in d.records
        )


def routing_audit(model):
    for d in model.deliveries:
        routes = [d.routes(record) for record in d.records]
        line_counts = (
            len(d.lines),
            len(d.stored) - len(d.lines),
            len(d.lines) - len(d.prepared),
            len(d.malformed),
        )
        record_counts = (
            len(d.records),
            routes.count([]),
            sum(len(targets) > 1 for targets in routes),
        )
        n_routed = sum(bool(target.columns) for targets in routes for target in targets)
        yield d.name, d.task_id, *line_counts, *record_counts, len(
            d.staged
        ), n_routed - len(d.staged)


def unrouted_key_report(model):
    unrouted = [
        (d.name, value, d.task_id, record.line_no)
        for d in model.deliveries
        for record in d.records
        if not d.routes(record)
        for value in {d.routing_value(record, target) for target in d.all_targets}
    ]
    for key, rows in group_by(unrouted, lambda row: row[:2]).items():
        yield *key, len(rows), len({row[2] for row in rows}), *min(
            row[2:] for row in rows
        )


def group_findings_by_value(findings):
    return group_by(
        findings, lambda f: (f.row.table, f.column.target_column, f.value)
    ).items()


def build_long_report(deliveries, kind, rule_attr):
    for d in deliveries:
        for key, findings in group_findings_by_value(d.found(kind)):
            yield d.task_id, *key, getattr(findings[0].column, rule_attr), len(
                findings
            ), min(f.row.line_no for f in findings)


def regex_report_long(model):
    return build_long_report(model.deliveries, "regex", "rgx_check_name")


def lookup_report_long(model):
    return build_long_report(model.deliveries, "lookup", "lookup_table")


def cast_failure_report(model):
    normalized_model = ReferenceModel(model.folder)
    for column in normalized_model["column_router"]:
        column.target_type = column.target_type.lower()
    return build_long_report(normalized_model.deliveries, "cast", "target_type")


def reconcile_control_totals(model):
    def sum_column(rows, column):
        values = [
            value
            for row in rows
            if (value := row.typed()[column]) not in (None, FAILED)
        ]
        return sum(values) if values else None

    for d in model.deliveries_of("rent_ledger"):
        trailers = d.staged_in("control.trailers")
        postings = d.staged_in("ledger.postings")
        counts = sum_column(trailers, "n_postings"), len(postings)
        amounts = (
            sum_column(trailers, "total_amount"),
            sum_column(postings, "amount") or 0,
        )
        conditions = {
            "no_totals": None in counts + amounts,
            "count_differs": len({*counts}) > 1,
        }
        conditions |= {"amount_differs": len({*amounts}) > 1, "balanced": True}
        yield d.task_id, *counts, *amounts, next(
            status for status in conditions if conditions[status]
        )


def stream_lookup_report(model):
    return [
        (*row[:4], row[5])
        for row in build_long_report(
            model.deliveries_of("rent_ledger"), "lookup", "lookup_table"
        )
    ]


def lookups(model):
    return [
        (d, c)
        for d in model.deliveries
        for target in d.targets
        for c in target.columns
        if has_lookup(c)
    ]


def lookup_report_null_aware(model):
    for d, column in lookups(model):
        if d.staged_in(column.target_table):
            misses = sorted({f.value for f in d.found("lookup") if f.column is column})
            report_fields = (
                (True, [], len(misses))
                if None in d.lookup_keys(column)[1]
                else (False, misses, 0)
            )
            yield d.task_id, column.target_table, column.target_column, *report_fields


def explain_lookup_misses(model):
    for d in model.deliveries:
        for (table, name, value), findings in group_findings_by_value(
            d.found("lookup")
        ):
            keys = d.lookup_keys(findings[0].column)[1] - {None}
            causes = [("filtered", None)] * (
                value in d.lookup_keys(findings[0].column, filtered=False)[1]
            )
            causes += sorted(
                ("case", key) for key in keys if ascii_upper(key) == ascii_upper(value)
            )
            causes += sorted(
                ("zeros", key) for key in keys if key.lstrip("0") == value.lstrip("0")
            )
            yield d.task_id, table, name, value, len(findings), *[
                *causes,
                ("absent", None),
            ][0]


def set_foreign_keys(model):
    def cast_valid_values(values, column):
        return [
            value
            for text in values
            if (value := cast(text, column.target_type)) not in (None, FAILED)
        ]

    for d, column in lookups(model):
        key_counts = Counter(
            cast_valid_values(d.lookup_keys(column, filtered=False)[0], column)
        )
        fk_values = cast_valid_values(
            (
                row.values[column.target_column]
                for row in d.staged_in(column.target_table)
            ),
            column,
        )
        orphans = sum(value not in key_counts for value in fk_values)
        duplicates = sum(count > 1 for count in key_counts.values())
        yield d.task_id, column.target_table, column.target_column, orphans, duplicates, orphans == duplicates == 0


def source_quality_trend(model):
    def get_source_month(d):
        return d.name, min(row.received_at for row in d.stored).date().replace(day=1)

    for key, deliveries in group_by(model.deliveries, get_source_month).items():
        n_staged = sum(len(d.staged) for d in deliveries)
        invalid = [
            {f.row for d in deliveries for f in d.found(kind)}
            for kind in ("regex", "lookup", "cast")
        ]
        error_rate = len(set().union(*invalid)) / n_staged if n_staged else None
        yield *key, len(deliveries), sum(
            len(d.malformed) for d in deliveries
        ), n_staged, *map(len, invalid), error_rate


def error_report_changes(model):
    for deliveries in group_by(model.deliveries, lambda d: d.name).values():
        previous = Counter()
        for d in deliveries:
            current = Counter(
                (f.row.table, f.column.target_column, f.kind, f.value)
                for f in d.found("regex", "lookup")
            )
            for key in current | previous:
                trend = (
                    "new"
                    if key not in previous
                    else "recurring" if key in current else "resolved"
                )
                yield d.task_id, *key, trend, current[key], previous[key]
            previous = current


def quarantine_invalid_rows(model):
    for d in model.deliveries:
        for row, findings in group_by(d.findings, lambda f: f.row).items():
            yield d.task_id, row.line_no, row.table, sorted(
                f"{f.kind}:{f.column.target_column}" for f in findings
            )


def with_staged_rows(delivery, rows):
    """Copy the delivery with the given staged rows, clearing cached findings so they are recomputed."""
    updated = copy.copy(delivery)
    updated.staged = rows
    vars(updated).pop("findings", None)
    return updated


def cascade_rejected_rows(model):
    for d in model.deliveries:
        rejected, iteration = {f.row for f in d.findings}, 0
        while rejected:
            yield from (
                (d.task_id, row.line_no, row.table, iteration) for row in rejected
            )
            d = with_staged_rows(d, [row for row in d.staged if row not in rejected])
            rejected, iteration = {f.row for f in d.findings}, iteration + 1


def fix_and_refresh_reports(model):
    def normalize_row(row):
        values = dict(row.values)
        if row.table == "ledger.postings":
            values["currency"] = values["currency"] and ascii_upper(values["currency"])
            for name in ("account_no", "reverses_no"):
                values[name] = (
                    None if values[name] is None else values[name].rjust(12, "0")
                )
        return StagedRow(row.record, row.target, values)

    for d in model.deliveries_of("rent_ledger"):
        fixed = with_staged_rows(d, [normalize_row(row) for row in d.staged])
        for table in (
            t.target_table for t in d.targets if t.target_table.startswith("ledger.")
        ):
            counts = [
                len(version.found(kind, table=table))
                for kind in ("regex", "lookup")
                for version in (d, fixed)
            ]
            yield d.task_id, table, *counts


def import_downloaded_deliveries(model):
    for d in model.deliveries:
        for target in d.targets:
            table = target.target_table
            steps = ["recreate_table", "fill_table"] + ["set_fk"] * any(
                map(has_lookup, target.columns)
            )
            counts = (
                len(d.staged_in(table)),
                len(d.found("regex", table=table)),
                len(d.found("lookup", table=table)),
            )
            yield d.task_id, table, d.name, *(
                ("rejected", 0, 0, 0, []) if d.malformed else ("staged", *counts, steps)
            )


def import_uploaded_files(model):
    for upload, d in model.uploads:
        if d is None or d.malformed:
            yield upload.task_id, upload.import_name, (
                "rejected" if d else "unreadable"
            ), 0, 0, 0, 0
        else:
            counts = (
                len(d.records),
                len(d.staged),
                len(d.found("regex")),
                len(d.found("lookup")),
            )
            yield d.task_id, d.name, "staged", *counts


def stream_drop_folder_import(model):
    for _, d in model.uploads:
        for target in d.targets if d else []:
            if rows := d.published(target.target_table):
                yield d.task_id, target.target_table, len(rows)


def publish_gated(model):
    for d in model.deliveries:
        if d.malformed:
            yield d.name, d.task_id, "rejected", 0, 0
        elif d.findings:
            n_findings = len(d.found("regex", "lookup"))
            yield d.name, d.task_id, (
                "blocked" if n_findings else "cast_error"
            ), n_findings, 0
        else:
            yield d.name, d.task_id, "published", 0, len(d.staged)


def is_due(source, now=datetime(2026, 1, 1, 3)):
    if (
        not source.automate
        or source.last_update is None
        or source.download_interval is None
    ):
        return False
    months, days, hours = (amount or 0 for amount in source.download_interval.values())
    year, month = divmod(
        source.last_update.year * 12 + source.last_update.month - 1 + months, 12
    )
    day = min(source.last_update.day, calendar.monthrange(year, month + 1)[1])
    return datetime(year, month + 1, day) + timedelta(days=days, hours=hours) <= now


def scheduled_import_run(model):
    outcomes = group_by(publish_gated(model), lambda row: row[0])
    for name, source in model.sources.items():
        if is_due(source):
            published = [row[4] for row in outcomes[name] if row[2] == "published"]
            yield name, True, len(published), len(outcomes[name]) - len(published), sum(
                published
            ), date(2026, 1, 1)
        else:
            yield name, False, 0, 0, 0, source.last_update


def repair_blocked_deliveries(model):
    for d in (d for d in model.deliveries if is_due(d.source, datetime(2026, 1, 2, 3))):
        if d.malformed or not d.findings:
            yield d.name, d.task_id, *(
                ("rejected", 0, 0, 0)
                if d.malformed
                else ("published", 0, 0, len(d.staged))
            )
            continue
        invalid_cells = {
            (f.row, f.column.target_column) for f in d.found("regex", "lookup")
        }
        nullified = [
            {k: None if (row, k) in invalid_cells else v for k, v in row.values.items()}
            for row in d.staged
        ]
        rows = [
            StagedRow(row.record, row.target, values)
            for row, values in zip(d.staged, nullified)
        ]
        errors = with_staged_rows(d, rows).findings
        yield d.name, d.task_id, "blocked" if errors else "repaired", len(
            invalid_cells
        ), len(errors), (0 if errors else len(d.staged))


def group_usable_by_source(model):
    return group_by(
        (d for d in model.deliveries if d.is_usable(None)), lambda d: d.name
    ).values()


def withdraw_appended_deliveries(model):
    statuses = get_current_statuses(model)
    failed_ids = {
        task.task_id
        for task in model["task_board"]
        if (statuses[task.task_id] or "").startswith("error")
    }
    for deliveries in group_usable_by_source(model):
        for table in (target.target_table for target in deliveries[0].targets):
            row_counts = {d.task_id: len(d.staged_in(table)) for d in deliveries}
            deleted_counts = [
                n for task_id, n in row_counts.items() if n and task_id in failed_ids
            ]
            n_before = sum(row_counts.values()) + len(model["buildings"]) * (
                table == "estate.buildings"
            )
            yield table, n_before, n_before - sum(deleted_counts), len(deleted_counts)


def deliver_tasks_to_databases(model):
    for *older, d in group_usable_by_source(model):
        destination = (
            d.source.target_host,
            d.source.target_port,
            d.source.target_database,
        )
        for table in (target.target_table for target in d.targets):
            n_backup_rows = (
                sum(len(previous.staged_in(table)) for previous in older)
                if older
                else None
            )
            yield table, *destination, d.task_id, len(d.staged_in(table)), n_backup_rows


def rebuild_targets_with_keys(model):
    def get_typed_keys(table, column):
        comparison_types = {int: Decimal, float: Decimal}
        return [
            (comparison_types.get(type(v), type(v)), v)
            for row in tables[table]
            if (v := row[column]) is not None
        ]

    def is_valid_fk(column):
        if column.lookup_column not in column_names.get(column.lookup_table, ()):
            return False
        keys = get_typed_keys(column.lookup_table, column.lookup_column)
        return len(keys) == len(set(keys)) and set(
            get_typed_keys(column.target_table, column.target_column)
        ) <= set(keys)

    latest_by_source = {d.name: d for d in model.deliveries if not d.malformed}
    rebuilt = [
        (d, target.target_table, target.columns)
        for d in latest_by_source.values()
        for target in d.targets
    ]
    tables = {"estate.buildings": [vars(row) for row in model["buildings"]]}
    column_names = {"estate.buildings": list(tables["estate.buildings"][0])}
    for d, table, columns in rebuilt:
        tables[table] = [
            row.typed()
            for row in d.staged_in(table)
            if FAILED not in row.typed().values()
        ]
        column_names[table] = [column.target_column for column in columns]
    for d, table, columns in rebuilt:
        invalid_fks = sorted(
            column.target_column
            for column in filter(has_lookup, columns)
            if not is_valid_fk(column)
        )
        counts = len(d.staged_in(table)) - len(tables[table]), len(tables[table])
        n_backup_rows = len(model["buildings"]) if table == "estate.buildings" else None
        yield table, d.task_id, *counts, n_backup_rows, invalid_fks, (
            not invalid_fks if any(map(has_lookup, columns)) else None
        )


def get_current_statuses(model):
    statuses = {task.task_id: task.status for task in model["task_board"]}
    sorted_updates = sorted(
        model["task_updates"], key=lambda update: (update.updated_at, update.update_id)
    )
    return statuses | {update.task_id: update.status for update in sorted_updates}


def resume_interrupted_imports(model):
    statuses = get_current_statuses(model)
    deliveries = {(d.task_id, d.name): d for d in model.deliveries}
    for task in model["task_board"]:
        status, d = statuses[task.task_id], deliveries.get(
            (task.task_id, task.import_name)
        )
        if status not in ("completed", STAGED_STATUS) and not (status or "").startswith(
            "error"
        ):
            if d is None or d.malformed:
                yield task.task_id, status, (
                    "error: malformed line" if d else "error: no raw data"
                ), 0
            else:
                yield task.task_id, status, STAGED_STATUS, len(d.staged)


def run_pending_steps(model):
    fill_steps = [
        s
        for s in model["task_steps"]
        if s.step_name == "fill_table" and s.target_table.startswith("ledger.")
    ]
    by_completed = {
        flag: {(s.task_id, s.target_table) for s in fill_steps if s.completed is flag}
        for flag in (True, False)
    }
    deliveries = {
        (d.task_id, target.target_table): d
        for d in model.deliveries
        for target in d.all_targets
    }
    for steps in group_by(
        by_completed[False] - by_completed[True], lambda step: step[0]
    ).values():
        succeeds = all(
            deliveries[step].is_usable(step[1]) for step in steps if step in deliveries
        )
        for step in steps:
            if step not in deliveries:
                yield *step, "no_data", 0
            else:
                yield *step, *(
                    ("completed", len(deliveries[step].staged_in(step[1])))
                    if succeeds
                    else ("failed", 0)
                )


def get_published_rows(model, table):
    return [
        (d.task_id, row.line_no, *row.typed().values())
        for d in model.deliveries
        for row in d.published(table)
    ]


def import_market_survey(model):
    tables = ("market.class_a", "market.class_b", "market.class_c")
    return [
        (table, *row) for table in tables for row in get_published_rows(model, table)
    ]


def import_fixed_width_ledger(model):
    return get_published_rows(model, "ledger.postings")


def import_json_meter_feed(model):
    return get_published_rows(model, "energy.readings")


def import_ticket_export(model):
    return get_published_rows(model, "service.tickets")


def get_delivered_buildings(model):
    """Return the typed building rows of each usable delivery, oldest first."""
    usable = [
        d
        for d in model.deliveries_of("building_register")
        if d.is_usable("estate.buildings")
    ]
    return [[row.typed() for row in d.staged_in("estate.buildings")] for d in usable]


def publish_append_by_name(model):
    appended = [
        (*row.values(), None) for rows in get_delivered_buildings(model) for row in rows
    ]
    return [tuple(vars(row).values()) for row in model["buildings"]] + appended


def publish_recreate_with_backup(model):
    batches = get_delivered_buildings(model)
    existing_table = "estate.buildings_old" if batches else "estate.buildings"
    existing_rows = [
        (existing_table, *vars(row).values()) for row in model["buildings"]
    ]
    return existing_rows + [
        ("estate.buildings", *row.values(), None)
        for rows in batches[-1:]
        for row in rows
    ]


def restore_target_backup(model):
    rolled_back = [
        ("estate.buildings_old", *row.values(), None)
        for rows in get_delivered_buildings(model)[-1:]
        for row in rows
    ]
    return [
        ("estate.buildings", *vars(row).values()) for row in model["buildings"]
    ] + rolled_back


def publish_upsert_latest(model):
    latest_by_code = {
        row["building_code"]: row
        for rows in get_delivered_buildings(model)
        for row in rows
    }
    latest_by_code.pop(None, None)
    yield from (
        tuple((vars(row) | latest_by_code.get(row.building_code, {})).values())
        for row in model["buildings"]
    )
    for code in latest_by_code.keys() - {
        row.building_code for row in model["buildings"]
    }:
        yield *latest_by_code[code].values(), None


def group_values_by_field(model):
    cells = [
        (d.name, name, value)
        for d in model.deliveries
        for r in d.records
        for name, value in r.fields.items()
    ]
    return {
        key: [blank_to_null(cell[2]) for cell in group]
        for key, group in group_by(cells, lambda c: c[:2]).items()
    }


def truncation_report(model):
    for d in model.deliveries:
        for column in (column for target in d.targets for column in target.columns):
            if column.target_type.startswith("varchar("):
                values = {
                    row.line_no: row.values[column.target_column]
                    for row in d.staged_in(column.target_table)
                }
                limit = int(column.target_type[8:-1])
                if oversized := {
                    line_no: len(value)
                    for line_no, value in values.items()
                    if len(value or "") > limit
                }:
                    stats = (
                        len(oversized),
                        sum(oversized.values()) - limit * len(oversized),
                        max(oversized.values()),
                    )
                    yield d.task_id, column.target_table, column.target_column, column.target_type, *stats, min(
                        oversized
                    )


def get_referenced_fields(targets):
    names = set()
    for target in targets:
        expressions = [
            expr
            for column in target.columns
            for expr in (column.value_path, column.row_filter)
        ]
        for expr in filter(
            None,
            expressions + [target.routing_key_path] * (target.routing_key is not None),
        ):
            evaluate(expr, SimpleNamespace(get=names.add))
    return names


def field_coverage_report(model):
    values = group_values_by_field(model)
    for source, deliveries in group_by(
        (d for d in model.deliveries if d.prepared), lambda d: d.name
    ).items():
        referenced = get_referenced_fields(deliveries[0].all_targets)
        for name in referenced.union(*(d.names for d in deliveries)):
            n_present = sum(name in d.names for d in deliveries)
            n_missing = len(deliveries) - n_present if name in referenced else 0
            status = (
                "partly_missing"
                if n_present and n_missing
                else "missing" if n_missing else "mapped"
            )
            n_non_null = sum(
                value is not None for value in values.get((source, name), ())
            )
            yield source, name, (
                status if name in referenced else "ignored"
            ), n_present, n_missing, n_non_null


def append_overlap_report(model):
    seen = set()
    for d in model.deliveries:
        for table, rows in group_by(d.staged, lambda row: row.table).items():
            distinct = {(table, *row.values.values()) for row in rows}
            counts = (
                len(rows),
                len(distinct - seen),
                len(distinct & seen),
                len(rows) - len(distinct),
            )
            yield d.task_id, d.name, table, *counts
            seen |= distinct


def suggest_field_types(model):
    for key, cells in group_values_by_field(model).items():
        values = [value for value in cells if value is not None]
        candidate_types = (
            "int4",
            "int8",
            "float8",
            "bool",
            "date",
            "timestamp",
            "varchar",
        )
        if not values or 100 * sum(
            bool(re.match("0[0-9]", value)) for value in values
        ) > len(values):
            candidate_types = ("varchar",)
        failure_counts = (
            (name, sum(cast(value, name) is FAILED for value in values))
            for name in candidate_types
        )
        suggestion = next(
            (name, count) for name, count in failure_counts if count * 10 <= len(values)
        )
        yield *key, cells.count(None), len(values), max(
            map(len, values), default=None
        ), *suggestion


def json_path_inventory(model):
    json_types = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        list: "empty_array",
        dict: "empty_object",
    }

    def collect_leaves(node, path):
        if node and isinstance(node, dict):
            return [
                leaf
                for key, child in node.items()
                for leaf in collect_leaves(child, f"{path}.{key}")
            ]
        if node and isinstance(node, list):
            return [
                leaf for child in node for leaf in collect_leaves(child, path + "[]")
            ]
        return [(path, json_types.get(type(node), "null"))]

    rows = [row for row in model["raw_lines"] if row.import_name == "meter_feed"]
    roots = {(row.task_id, row.line_no): parse_json(row.line_text) for row in rows}
    objects = {
        line_key: root
        for line_key, root in roots.items()
        if root and isinstance(root, dict)
    }
    leaves = [
        (leaf, line_key)
        for line_key, root in objects.items()
        for leaf in collect_leaves(root, "$")
    ]
    for leaf, occurrences in group_by(leaves, lambda pair: pair[0]).items():
        yield *leaf, len(occurrences), len(set(occurrences)), len(
            {line_key[0] for _, line_key in occurrences}
        )
