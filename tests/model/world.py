"""In-memory reference model that loads tables as Python rows and processes each delivery line by line."""

from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model.values import (
    FAILED,
    cast,
    compiled,
    cut,
    evaluate,
    decode_file_lines,
    preprocess_line,
    split_line,
)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def has_lookup(column):
    return column.lookup_table is not None and column.lookup_column is not None


def collect_keys(rows, column, condition):
    keys = [
        row.get(column)
        for row in rows
        if condition is None or evaluate(condition, row) is True
    ]
    return keys, set(keys)


class ReferenceModel:
    def __init__(self, folder):
        self.folder = folder
        self._tables = {}
        self._published_keys = {}
        self.sources = {row.import_name: row for row in self["import_source"]}
        self.patterns = {
            row.rgx_check_name: compiled(row.check_expression)
            for row in self["rgx_lib"]
        }
        self.targets = {row.target_table: row for row in self["table_router"]}
        for name, target in self.targets.items():
            columns = [
                c
                for c in self["column_router"]
                if (c.target_table, c.import_name) == (name, target.import_name)
            ]
            target.columns = sorted(
                columns,
                key=lambda c: (
                    c.column_order is None,
                    c.column_order or 0,
                    c.target_column,
                ),
            )

    def __getitem__(self, name):
        if name not in self._tables:
            rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            self._tables[name] = [SimpleNamespace(**row) for row in rows]
        return self._tables[name]

    def published_keys(self, column, condition):
        if (column, condition) not in self._published_keys:
            rows = [vars(row) for row in self["buildings"]]
            self._published_keys[column, condition] = collect_keys(
                rows, column, condition
            )
        return self._published_keys[column, condition]

    @cached_property
    def deliveries(self):
        lines_by_delivery = group_by(
            self["raw_lines"], lambda row: (row.task_id, row.import_name)
        )
        return [
            Delivery(
                self,
                name,
                task_id,
                sorted({(row.line_no, row.line_text) for row in rows}),
                stored=rows,
            )
            for (task_id, name), rows in sorted(lines_by_delivery.items())
            if name in self.sources
        ]

    def deliveries_of(self, source_name):
        return [
            delivery for delivery in self.deliveries if delivery.name == source_name
        ]

    @cached_property
    def uploads(self):
        """Return (upload, delivery) pairs for known sources. The delivery is None if the file is unreadable."""
        decoded_uploads = []
        for upload in self["uploads"]:
            if source := self.sources.get(upload.import_name):
                lines = decode_file_lines(upload.file_bytes, source.source_encoding)
                numbered_lines = list(enumerate(lines or [], start=1))
                delivery = Delivery(
                    self,
                    upload.import_name,
                    upload.task_id,
                    numbered_lines,
                    spans_lines=True,
                )
                decoded_uploads.append((upload, None if lines is None else delivery))
        return decoded_uploads

    @cached_property
    def lease_deliveries(self):
        deliveries = []
        for task_id, rows in group_by(
            self["raw_leases"], lambda row: row.task_id
        ).items():
            deliveries.append(Delivery(self, "lease_roll", task_id, []))
            deliveries[-1].records = [
                SimpleNamespace(line_no=row.row_no, fields=vars(row)) for row in rows
            ]
        return deliveries


class Delivery:
    def __init__(self, model, name, task_id, lines, stored=(), spans_lines=False):
        self.world = model
        self.name = name
        self.task_id = task_id
        self.lines = lines
        self.stored = stored
        self.source = source = model.sources[name]
        self.all_targets = [
            target for target in model.targets.values() if target.import_name == name
        ]
        self.targets = [target for target in self.all_targets if target.columns]
        self.prepared = []
        for line_no, raw_text in lines:
            if (text := preprocess_line(raw_text, source.pre_import_steps)) is None:
                continue
            if (
                spans_lines
                and self.prepared
                and split_line(self.prepared[-1].text, source.csv_delimiter)[1]
            ):
                self.prepared[-1].text += "\n" + text
            else:
                self.prepared.append(
                    SimpleNamespace(line_no=line_no, text=text, original=raw_text)
                )
        for line in self.prepared:
            line.values, line.is_open = split_line(line.text, source.csv_delimiter)
        first_row = self.prepared[0].values if self.prepared else []
        self.names = (
            [name or "" for name in first_row]
            if source.has_headers
            else [f"c{i}" for i in range(len(first_row))]
        )
        self.records, self.malformed = [], []
        for line in self.prepared[source.has_headers :]:
            line.fields = dict(reversed(list(zip(self.names, line.values))))
            (
                self.malformed
                if line.is_open or len(line.values) != len(first_row)
                else self.records
            ).append(line)

    def routing_value(self, record, target):
        return cut(
            evaluate(target.routing_key_path, record.fields),
            target.routing_key_from,
            target.routing_key_length,
        )

    def routes(self, record):
        return [
            target
            for target in self.all_targets
            if None in (target.routing_key, target.routing_key_path)
            or self.routing_value(record, target) == target.routing_key
        ]

    @cached_property
    def staged(self):
        rows = []
        for record in self.records:
            for target in self.routes(record):
                filters = [
                    c.row_filter for c in target.columns if c.row_filter is not None
                ]
                if target.columns and all(
                    evaluate(condition, record.fields) is True for condition in filters
                ):
                    values = {
                        c.target_column: self._staged_value(record, c)
                        for c in target.columns
                    }
                    rows.append(StagedRow(record, target, values))
        return rows

    def _staged_value(self, record, column):
        value = cut(
            evaluate(column.value_path, record.fields),
            column.value_from,
            column.value_length,
        )
        return (
            None
            if value
            == (
                self.source.null_value
                if column.null_value is None
                else column.null_value
            )
            else value
        )

    def staged_in(self, table):
        return [row for row in self.staged if row.table == table]

    def lookup_keys(self, column, filtered=True):
        """Return the keys of the column's lookup table as both a list and a set."""
        condition = column.lookup_filter if filtered else None
        if any(
            target.target_table == column.lookup_table for target in self.all_targets
        ):
            rows = [row.values for row in self.staged_in(column.lookup_table)]
            return collect_keys(rows, column.lookup_column, condition)
        if column.lookup_table == "estate.buildings":
            return self.world.published_keys(column.lookup_column, condition)
        return [], set()

    @cached_property
    def findings(self):
        findings = []
        for target in self.targets:
            for column in target.columns:
                pattern = self.world.patterns.get(column.rgx_check_name)
                keys = self.lookup_keys(column)[1] if has_lookup(column) else None
                for row in self.staged_in(target.target_table):
                    if (value := row.values[column.target_column]) is None:
                        continue
                    failed = {
                        "regex": pattern and not pattern.search(value),
                        "lookup": keys is not None and value not in keys,
                        "cast": cast(value, column.target_type) is FAILED,
                    }
                    findings += [
                        SimpleNamespace(kind=k, row=row, column=column, value=value)
                        for k in failed
                        if failed[k]
                    ]
        return findings

    def found(self, *kinds, table=None):
        return [
            f for f in self.findings if f.kind in kinds and table in (None, f.row.table)
        ]

    def is_usable(self, table):
        return not self.malformed and not self.found("cast", table=table)

    def published(self, table):
        return self.staged_in(table) if self.is_usable(table) else []


class StagedRow:
    def __init__(self, record, target, values):
        self.record = record
        self.target = target
        self.values = values
        self.line_no = record.line_no
        self.table = target.target_table

    def typed(self):
        return {
            c.target_column: cast(self.values[c.target_column], c.target_type)
            for c in self.target.columns
        }
