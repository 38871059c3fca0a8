"""Routing records to their targets and extracting the staged text values.

All sources and targets are processed in one pass without a shuffle: a record is exploded into one row per
matching target, and a single projection extracts the values for whichever target a row belongs to. A staged row
has ``target_table`` and ``staged_values``, the target's values in column order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from quayside.functions import sql
from quayside.functions.casts import cast_to
from quayside.functions.expressions import reads_json
from quayside.functions.text import clean, cut
from quayside.plans.binding import Expression, Scope, bind
from quayside.plans.mapping import Mapping, Target, TargetColumn
from quayside.sources.deliveries import LINE_KEY, Deliveries

_MAX_FUSED_COLUMNS = 12


class BoundTargets:
    """The routes, row filters and value paths of a mapping's targets, as SQL over the ``records`` attribute.

    ``fields`` lists the text columns of a raw table. If it is omitted, records must have ``field_values``.
    """

    def __init__(
        self,
        records_df: DataFrame,
        mapping: Mapping,
        fields: Sequence[str] | None = None,
        values: bool = True,
    ) -> None:
        self._scopes = {
            source.name: (
                Scope.of_records(source) if fields is None else Scope.of_columns(fields)
            )
            for source in mapping.sources
        }
        expressions = []
        for target in mapping.targets:
            paths = [target.route.path] if target.route else []
            paths += [column.path for column in target.columns if values]
            expressions += [self._path(target, path) for path in paths] + self._filters(
                target
            )
        self.records, self._sql = bind(records_df, expressions)

    def routing_value(self, target: Target) -> str:
        route = target.route
        return cut(self._sql[self._path(target, route.path)], route.start, route.length)

    def is_routed(self, target: Target) -> str:
        return (
            f"({self.routing_value(target)} <=> {sql.literal(target.route.key)})"
            if target.route
            else "true"
        )

    def is_staged(self, target: Target) -> str:
        return " AND ".join(
            [
                self.is_routed(target),
                *(self._sql[predicate] for predicate in self._filters(target)),
            ]
        )

    def trimmed_values(self, target: Target) -> str:
        return sql.array(
            cut(self._sql[self._path(target, column.path)], column.start, column.length)
            for column in target.columns
        )

    def _path(self, target: Target, text: str) -> Expression:
        return Expression(self._scopes[target.source], text)

    def _filters(self, target: Target) -> list[Expression]:
        return [
            Expression(self._scopes[target.source], text, is_condition=True)
            for text in target.row_filters
        ]


def source_targets_sql(
    targets: Iterable[Target], build_expr: Callable[[Target], str]
) -> str:
    """Build SQL for a string array of the distinct ``build_expr`` expressions for the targets of the row's source."""
    exprs_by_source: dict[str, list[str]] = {}
    for target in targets:
        exprs_by_source.setdefault(target.source, []).append(build_expr(target))
    arrays = {
        source: sql.array(dict.fromkeys(exprs))
        for source, exprs in exprs_by_source.items()
    }
    return sql.switch("import_name", arrays, sql.array([]))


def column_constants_sql(
    targets: Iterable[Target], get_constant: Callable[[TargetColumn], str]
) -> str:
    """Build SQL for an array with one string literal from ``get_constant`` per column of the row's target."""
    arrays = {
        t.name: sql.array(sql.literal(get_constant(column)) for column in t.columns)
        for t in targets
    }
    return sql.switch("target_table", arrays, sql.array([]))


def matching_targets_sql(
    targets: Iterable[Target], predicate: Callable[[Target], str]
) -> str:
    """Build SQL for an array of the target names of the row's source, with null for those that fail ``predicate``."""
    return source_targets_sql(
        targets,
        lambda target: f"IF({predicate(target)}, {sql.literal(target.name)}, NULL)",
    )


def stage(
    records_df: DataFrame,
    mapping: Mapping,
    keep: Sequence[str] = LINE_KEY,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return one staged row per record and matching target, with the record's ``keep`` columns.

    Sources that read JSON use a separate plan branch, so other records avoid the Python UDF overhead. Streaming
    input uses a single branch, since a second would double its state.
    """
    targets = mapping.staged_targets
    json_sources = {
        target.source for target in targets if any(map(reads_json, target.expressions))
    }
    other_sources = {target.source for target in targets} - json_sources
    if json_sources and other_sources and not records_df.isStreaming:
        other_df, json_df = (
            stage(
                records_df.filter(sql.is_in("import_name", sorted(names))),
                mapping.only(names),
                keep,
                fields,
            )
            for names in (other_sources, json_sources)
        )
        return other_df.union(json_df)
    bound = BoundTargets(
        records_df, mapping.only_targets(target.name for target in targets), fields
    )
    exprs_by_source = {}
    for target in targets:
        struct_sql = f"({sql.literal(target.name)} AS target_table, {bound.trimmed_values(target)} AS _values)"
        exprs_by_source.setdefault(target.source, []).append(
            f"IF({bound.is_staged(target)}, {struct_sql}, NULL)"
        )
    empty_array = sql.array([], "STRUCT<target_table: STRING, _values: ARRAY<STRING>>")
    rows_sql = sql.switch(
        "import_name",
        {source: sql.array(exprs) for source, exprs in exprs_by_source.items()},
        empty_array,
    )
    if sum(len(target.columns) for target in targets) > _MAX_FUSED_COLUMNS:
        rows_sql = sql.without_whole_stage_codegen(rows_sql, "import_name")
    max_columns = max((len(target.columns) for target in targets), default=0)
    values_sql = sql.array(
        f"nullif(get(_values, {i}), get(_tokens, {i}))" for i in range(max_columns)
    )
    # inline_outer also blocks predicate pushdown into the projection, which would evaluate it again.
    return (
        bound.records.selectExpr(*keep, f"{rows_sql} AS _rows")
        .selectExpr(*keep, "inline_outer(_rows)")
        .filter("target_table IS NOT NULL")
        .selectExpr(
            "*",
            f"{column_constants_sql(targets, lambda column: column.null_token)} AS _tokens",
        )
        .selectExpr(
            *keep,
            "target_table",
            f"slice({values_sql}, 1, size(_values)) AS staged_values",
        )
    )


def stage_deliveries(deliveries: Deliveries) -> DataFrame:
    """Stage all records in the deliveries."""
    return stage(deliveries.records(), deliveries.mapping)


def stage_table(
    raw_df: DataFrame, mapping: Mapping, source: str, fields: Sequence[str]
) -> DataFrame:
    """Stage a raw table of ``source`` whose ``fields`` are named columns. Other columns are passed through."""
    records_df = raw_df.selectExpr("*", f"{sql.literal(source)} AS import_name")
    keep = [sql.identifier(name) for name in records_df.columns if name not in fields]
    return stage(records_df, mapping.only([source]), keep, fields)


def extract_columns(
    raw_df: DataFrame,
    columns: Sequence[TargetColumn],
    keep: Sequence[str],
    row_filter: str = "true",
) -> DataFrame:
    """Extract named staged columns directly from a table. An unsupported expression raises immediately."""
    scope = Scope.of_columns(raw_df.columns)
    paths = [Expression(scope, column.path) for column in columns]
    predicate = Expression(scope, row_filter, True)
    bound_df, bound_sql = bind(raw_df, [*paths, predicate], strict=True)
    return bound_df.filter(bound_sql[predicate]).selectExpr(
        *keep,
        *(
            f"{clean(bound_sql[path], column.start, column.length, column.null_token)} AS {sql.identifier(column.name)}"
            for path, column in zip(paths, columns)
        ),
    )


def select_text_rows(
    staged_df: DataFrame, target: Target, keep: Sequence[str] = ("task_id", "line_no")
) -> DataFrame:
    """Select one target's staged rows as named text columns in column order, followed by ``keep``."""
    return _select_target_rows(staged_df, target, keep, lambda value, _: value)


def select_typed_rows(
    staged_df: DataFrame, target: Target, keep: Sequence[str] = ("task_id", "line_no")
) -> DataFrame:
    """Like ``select_text_rows``, but cast to the declared types. Rows that fail a cast must be filtered out first."""
    return _select_target_rows(staged_df, target, keep, cast_to)


def explode_targets(df: DataFrame, targets: Iterable[Target]) -> DataFrame:
    """Explode each row into one row per target in ``targets`` that its source feeds, adding ``target_table``."""
    names_sql = source_targets_sql(targets, lambda target: sql.literal(target.name))
    return df.selectExpr("*", f"explode({names_sql}) AS target_table")


def _select_target_rows(
    staged_df: DataFrame,
    target: Target,
    keep: Sequence[str],
    convert: Callable[[str, str], str],
) -> DataFrame:
    columns = [
        f"{convert(f'get(staged_values, {position})', column.type_name)} AS {sql.identifier(column.name)}"
        for position, column in enumerate(target.columns)
    ]
    return staged_df.filter(f"target_table = {sql.literal(target.name)}").selectExpr(
        *columns, *keep
    )
