"""The mapping model: sources, their target tables, and the extraction and validation rules for each column."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row

from quayside.concurrency import run_concurrently
from quayside.functions.casts import normalize_type_name
from quayside.functions.regex import Pattern, usable_pattern

WORKING_SCHEMA = "import_tmp"
DEFAULT_SCHEMA = "default"

# Delimiters that disable splitting: the bell character, which does not occur in text files, and the empty string.
WHOLE_LINE_DELIMITERS = ("\x07", "")

# The mapping is maintained by hand and embedded in the query plan, so its tables must stay small.
MAX_MAPPING_ROWS = 100_000


@dataclass(frozen=True)
class PreImportStep:
    """A pre-import step that replaces each match of a pattern, or drops matching lines if ``replacement`` is None."""

    pattern: Pattern
    replacement: str | None = None


@dataclass(frozen=True)
class Source:
    """Read options for the files of an external source."""

    name: str
    csv_delimiter: str = "\x07"
    has_headers: bool = False
    encoding: str = "UTF8"
    pre_import_steps: str | None = None
    debugmode: bool = False

    @property
    def delimiter(self) -> str | None:
        """The field delimiter, or None if each line is a single field."""
        return (
            None if self.csv_delimiter in WHOLE_LINE_DELIMITERS else self.csv_delimiter
        )

    @property
    def line_steps(self) -> list[PreImportStep]:
        """The steps parsed from ``/PATTERN/d`` and ``s/PATTERN/TEXT/g`` lines; all other lines are ignored."""
        steps = []
        for line in re.split(r"\r?\n", self.pre_import_steps or ""):
            match = re.fullmatch(r"/(.*)/d", line) or re.fullmatch(
                r"s/((?:[^/\\]|\\.)*)/(.*)/g", line
            )
            if match and (pattern := usable_pattern(match[1])):
                steps.append(PreImportStep(pattern, *match.groups()[1:]))
        return steps


@dataclass(frozen=True)
class Lookup:
    """A referential integrity check: values must exist in ``column`` of ``table``, filtered by ``condition``."""

    table: str
    column: str
    condition: str | None = None


@dataclass(frozen=True)
class TargetColumn:
    """A column of a target table. ``path`` and ``pattern`` use PostgreSQL syntax."""

    name: str
    path: str = "c0"
    start: int = 1
    length: int | None = None
    null_token: str = ""
    type_name: str = "varchar"
    check_name: str | None = None
    pattern: str | None = None
    lookup: Lookup | None = None


@dataclass(frozen=True)
class Route:
    """A routing rule that matches a record if the trimmed substring of ``path`` equals ``key``."""

    key: str
    path: str
    start: int = 1
    length: int | None = None


@dataclass(frozen=True)
class Target:
    """A table loaded with the source records that match its route, if any, and pass its ``row_filters``."""

    name: str
    source: str
    columns: tuple[TargetColumn, ...] = ()
    route: Route | None = None
    row_filters: tuple[str, ...] = ()

    @property
    def has_lookup(self) -> bool:
        return any(column.lookup for column in self.columns)

    @property
    def expressions(self) -> list[str]:
        """All expressions that the target evaluates against a record's fields."""
        routing_paths = [self.route.path] if self.route else []
        return [
            *routing_paths,
            *(column.path for column in self.columns),
            *self.row_filters,
        ]

    def position(self, column_name: str) -> int | None:
        """Return the column's zero-based index in the staged values, or None if the target has no such column."""
        return next(
            (
                index
                for index, column in enumerate(self.columns)
                if column.name == column_name
            ),
            None,
        )


@dataclass(frozen=True)
class Mapping:
    """Sources and their targets. Build one in code or load it with ``from_tables``."""

    sources: tuple[Source, ...]
    targets: tuple[Target, ...] = ()

    @classmethod
    def of(cls, target: Target) -> Mapping:
        """Build a single-target mapping whose source uses the default settings."""
        return cls((Source(target.source),), (target,))

    @classmethod
    def from_tables(
        cls,
        import_source: DataFrame,
        table_router: DataFrame | None = None,
        column_router: DataFrame | None = None,
        rgx_lib: DataFrame | None = None,
    ) -> Mapping:
        """Load the mapping tables. Targets of unknown sources and columns of unknown targets are left out."""
        tables = (import_source, table_router, column_router, rgx_lib)
        sources, routers, columns, checks = run_concurrently(
            import_source.sparkSession,
            [partial(mapping_rows, table) for table in tables],
        )
        null_tokens = {source.import_name: source.null_value for source in sources}
        patterns = {check.rgx_check_name: check.check_expression for check in checks}
        columns_by_target = defaultdict(list)
        for row in sorted(columns, key=_column_sort_key):
            columns_by_target[row.import_name, row.target_table].append(row)
        targets = [
            _build_target(
                row,
                columns_by_target[row.import_name, row.target_table],
                null_tokens[row.import_name],
                patterns,
            )
            for row in sorted(routers, key=lambda row: row.target_table)
            if row.import_name in null_tokens
        ]
        return cls(
            tuple(sorted(map(_build_source, sources), key=lambda source: source.name)),
            tuple(targets),
        )

    @property
    def source_names(self) -> list[str]:
        return [source.name for source in self.sources]

    @property
    def sources_in_debug_mode(self) -> list[str]:
        return [source.name for source in self.sources if source.debugmode]

    @property
    def sources_without_headers(self) -> list[str]:
        return [source.name for source in self.sources if not source.has_headers]

    @property
    def lookup_tables(self) -> list[str]:
        return sorted(
            {
                column.lookup.table
                for target in self.targets
                for column in target.columns
                if column.lookup
            }
        )

    @cached_property
    def staged_targets(self) -> list[Target]:
        """The targets with at least one column; rows are staged only for these."""
        return [target for target in self.targets if target.columns]

    def source(self, name: str) -> Source:
        for source in self.sources:
            if source.name == name:
                return source
        raise ValueError(f"the mapping has no source {name!r}")

    def target(self, name: str) -> Target:
        for target in self.targets:
            if target.name == name:
                return target
        raise ValueError(f"the mapping has no target {name!r}")

    def with_standard_types(self) -> Mapping:
        """Return a copy with PostgreSQL type aliases, such as ``integer``, normalized to their canonical names."""

        def normalize_types(target: Target) -> Target:
            columns = (
                replace(column, type_name=normalize_type_name(column.type_name))
                for column in target.columns
            )
            return replace(target, columns=tuple(columns))

        return Mapping(self.sources, tuple(map(normalize_types, self.targets)))

    def only(self, source_names: Iterable[str]) -> Mapping:
        """Return the mapping filtered to the given sources and their targets."""
        names = set(source_names)
        return Mapping(
            tuple(source for source in self.sources if source.name in names),
            tuple(target for target in self.targets if target.source in names),
        )

    def of_source(self, name: str) -> Mapping:
        """Return the mapping filtered to one source, raising ``ValueError`` if it does not exist."""
        return self.only([self.source(name).name])

    def only_targets(self, target_names: Iterable[str]) -> Mapping:
        """Return the mapping filtered to the given targets and their sources."""
        names = set(target_names)
        targets = tuple(target for target in self.targets if target.name in names)
        return Mapping(self.sources, targets).only(target.source for target in targets)


def mapping_rows(table: DataFrame | None) -> list[Row]:
    """Collect a mapping table or similarly small DataFrame, raising ``ValueError`` above ``MAX_MAPPING_ROWS``."""
    rows = [] if table is None else table.take(MAX_MAPPING_ROWS + 1)
    if len(rows) > MAX_MAPPING_ROWS:
        raise ValueError(f"a mapping table may hold at most {MAX_MAPPING_ROWS} rows")
    return rows


def _column_sort_key(row: Row) -> tuple[bool, int, str]:
    return row.column_order is None, row.column_order or 0, row.target_column


def _build_source(row: Row) -> Source:
    return Source(
        name=row.import_name,
        csv_delimiter=row.csv_delimiter,
        has_headers=row.has_headers,
        encoding=row.source_encoding,
        pre_import_steps=row.pre_import_steps,
        debugmode=row.debugmode,
    )


def _build_target(
    row: Row, column_rows: list[Row], default_null_token: str, patterns: dict[str, str]
) -> Target:
    route = None
    if row.routing_key is not None and row.routing_key_path is not None:
        route = Route(
            row.routing_key,
            row.routing_key_path,
            row.routing_key_from,
            row.routing_key_length,
        )
    columns = tuple(
        _build_column(column, default_null_token, patterns.get(column.rgx_check_name))
        for column in column_rows
    )
    filters = dict.fromkeys(
        column.row_filter for column in column_rows if column.row_filter is not None
    )
    return Target(row.target_table, row.import_name, columns, route, tuple(filters))


def _build_column(
    row: Row, default_null_token: str, pattern: str | None
) -> TargetColumn:
    has_lookup = row.lookup_table is not None and row.lookup_column is not None
    return TargetColumn(
        name=row.target_column,
        path=row.value_path,
        start=row.value_from,
        length=row.value_length,
        null_token=default_null_token if row.null_value is None else row.null_value,
        type_name=row.target_type,
        check_name=row.rgx_check_name,
        pattern=pattern,
        lookup=(
            Lookup(row.lookup_table, row.lookup_column, row.lookup_filter)
            if has_lookup
            else None
        ),
    )
