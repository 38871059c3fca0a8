"""Validate that staged values exist in the lookup tables their columns reference.

A lookup into a target of the same source is checked against the staged rows of the same delivery. This needs
no join: values and lookup keys are matched in one aggregation, which also combines hot values before the
shuffle. All other lookups are checked by joining the keys of a published table.
"""

from __future__ import annotations

from collections.abc import Iterable
from collections.abc import Mapping as Named
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.functions import sql
from quayside.functions.casts import cast_to
from quayside.functions.text import ascii_upper
from quayside.operators.cells import (
    LOOKUP,
    ColumnIndex,
    IndexedColumn,
    CellSelector,
    select_cells,
)
from quayside.operators.frames import aggregate, create_empty_df
from quayside.operators.joins import SideTable, skew_safe_join
from quayside.plans.binding import Expression, Scope, bind
from quayside.plans.mapping import Lookup, Mapping
from quayside.scratch import materialize
from quayside.sources.deliveries import DELIVERY_KEY

PublishedTables = Named[str, DataFrame]

COLUMN_KEY = [*DELIVERY_KEY, "column_id"]
VALUE_KEY = [*COLUMN_KEY, "value"]
_LOOKUP_JOIN_KEY = ["lookup_id", "value"]


def build_lookup_selectors(
    col: IndexedColumn, with_nulls: bool = False
) -> list[CellSelector]:
    """Build selectors for a column's values if it has a lookup, and for the lookup keys if they are also staged."""

    def build_predicate(value: str) -> str:
        return "true" if with_nulls else f"{value} IS NOT NULL"

    value_selectors = (
        [CellSelector(col, LOOKUP, build_predicate)] if col.column.lookup else []
    )
    return value_selectors + (
        [CellSelector(col, LOOKUP, build_predicate, is_key=True)] if col.parent else []
    )


def select_lookup_cells(
    staged_df: DataFrame, columns: Iterable[IndexedColumn], with_nulls: bool = False
) -> DataFrame:
    """Select the cells that hold referencing values or staged keys for the columns' lookups."""
    return select_cells(
        staged_df,
        (
            selector
            for col in columns
            for selector in build_lookup_selectors(col, with_nulls)
        ),
    )


def count_cell_values(cells_df: DataFrame) -> DataFrame:
    """Count the referencing rows and the matching lookup rows per delivery, column, check and value.

    ``n_offered`` ignores the lookup's filter and ``n_keys`` applies it.
    """
    return aggregate(
        cells_df,
        [*VALUE_KEY, "check_kind"],
        n_rows="count_if(NOT is_key)",
        first_line_no="min(IF(is_key, NULL, line_no))",
        n_offered="count_if(is_key)",
        n_keys="count_if(is_key AND admitted)",
    )


class PublishedKeys:
    """The keys of published lookup tables. Columns with the same lookup share one ``lookup_id``.

    With ``typed``, keys are compared in the referencing column's type rather than as text.
    """

    def __init__(
        self, column_index: ColumnIndex, published: PublishedTables, typed: bool = False
    ) -> None:
        self._published = published
        self._ids: dict[tuple[Lookup, str], int] = {}

        def assign_lookup_id(col: IndexedColumn) -> int:
            lookup = col.column.lookup
            if lookup is None or col.parent or lookup.table not in published:
                return -1
            return self._ids.setdefault(
                (lookup, col.column.type_name if typed else "text"), len(self._ids)
            )

        self.lookup_id = column_index.constant(assign_lookup_id, "INT")

    @property
    def is_empty(self) -> bool:
        return not self._ids

    def counts(self, spark: SparkSession) -> DataFrame:
        """Count the published rows per ``lookup_id`` and ``value``, including null.

        ``n_published`` ignores the lookup's filter and ``n_admitted`` applies it.
        """
        empty_df = create_empty_df(
            spark, "lookup_id int, value string, admitted boolean"
        )
        table_names = sorted({lookup.table for lookup, _ in self._ids})
        keys_df = reduce(DataFrame.union, map(self._keys_of, table_names), empty_df)
        return aggregate(
            keys_df,
            _LOOKUP_JOIN_KEY,
            n_published="count(*)",
            n_admitted="count_if(admitted)",
        )

    def admitted(self, spark: SparkSession) -> SideTable:
        """Return the keys that pass their lookup's filter. ``facts["with_null"]`` lists lookups with a null key."""
        keys_df = (
            self.counts(spark)
            .filter("n_admitted > 0")
            .selectExpr(*_LOOKUP_JOIN_KEY, "true AS _published")
        )
        return SideTable.of(
            keys_df, with_null="collect_set(IF(value IS NULL, lookup_id, NULL))"
        )

    def flag_unknown(
        self, value_counts_df: DataFrame, valid_keys: SideTable | None = None
    ) -> DataFrame:
        """Add ``is_unknown`` to the value counts, true where no staged or published lookup key matches."""
        value_counts_df = value_counts_df.selectExpr(
            "*", f"{self.lookup_id} AS lookup_id"
        )
        if self.is_empty:
            return value_counts_df.selectExpr("*", "n_keys = 0 AS is_unknown")
        joined_df = (
            valid_keys or self.admitted(value_counts_df.sparkSession)
        ).join_evenly(value_counts_df, _LOOKUP_JOIN_KEY, "left")
        return joined_df.selectExpr(
            "* EXCEPT (_published)", "n_keys = 0 AND _published IS NULL AS is_unknown"
        )

    def _keys_of(self, table_name: str) -> DataFrame:
        """Extract the keys of all lookups into one table in a single scan."""
        table_df = self._published[table_name]
        scope = Scope.of_columns(table_df.columns)
        lookups = {
            lookup_id: spec
            for spec, lookup_id in self._ids.items()
            if spec[0].table == table_name
        }
        conditions = {lookup.condition for lookup, _ in lookups.values()} - {None}
        bound_df, bound_exprs = bind(
            table_df,
            (
                Expression(scope, condition, is_condition=True)
                for condition in sorted(conditions)
            ),
        )
        filter_exprs = {
            expression.text: bound_sql for expression, bound_sql in bound_exprs.items()
        }
        key_structs = []
        for lookup_id, (lookup, type_name) in lookups.items():
            value = _normalise_join_key(
                f"string({scope.field(lookup.column) or 'NULL'})", type_name
            )
            key_structs.append(
                f"({lookup_id} AS id, {value} AS value, {filter_exprs.get(lookup.condition, 'true')} AS admitted)"
            )
        return bound_df.selectExpr(f"inline({sql.array(key_structs)})")


def find_unmatched_values(
    candidates_df: DataFrame, column_index: ColumnIndex, published: PublishedTables
) -> DataFrame:
    """Return counts of the values that have no matching lookup key. Values from other checks are all retained.

    Published keys small enough to broadcast are anti-joined first, so matched values never reach the shuffle.
    Larger key sets are joined after aggregation, which reduces a hot value to one row per delivery.
    """

    def count_unmatched_in_staged(df: DataFrame) -> DataFrame:
        return count_cell_values(df).filter("n_rows > 0 AND n_keys = 0")

    published_keys = PublishedKeys(column_index, published)
    if published_keys.is_empty:
        return count_unmatched_in_staged(candidates_df)
    valid_keys = published_keys.admitted(candidates_df.sparkSession)

    def drop_published_matches(df: DataFrame) -> DataFrame:
        keyed_df = df.selectExpr(
            "*",
            f"IF(check_kind = '{LOOKUP}', {published_keys.lookup_id}, -1) AS lookup_id",
        )
        return valid_keys.join_evenly(keyed_df, _LOOKUP_JOIN_KEY, "left_anti").drop(
            "lookup_id"
        )

    return (
        count_unmatched_in_staged(drop_published_matches(candidates_df))
        if valid_keys.fits_broadcast
        else drop_published_matches(count_unmatched_in_staged(candidates_df))
    )


def build_null_aware_report(
    staged_df: DataFrame, mapping: Mapping, published: PublishedTables
) -> DataFrame:
    """Build the lookup report with SQL ``NOT IN`` semantics: a null key hides all of a column's unmatched values."""
    column_index = ColumnIndex(mapping)
    published_keys = PublishedKeys(column_index, published)
    valid_keys = published_keys.admitted(staged_df.sparkSession)
    has_published_null = sql.is_in("lookup_id", valid_keys.facts["with_null"])
    values_df = materialize(
        published_keys.flag_unknown(
            count_cell_values(
                select_lookup_cells(staged_df, column_index.columns, with_nulls=True)
            ),
            valid_keys,
        )
    )
    is_unmatched = "is_unknown AND n_rows > 0 AND value IS NOT NULL"
    counts_df = aggregate(
        values_df,
        COLUMN_KEY,
        n_staged="sum(n_rows)",
        has_null_key=f"bool_or(value IS NULL AND n_keys > 0 OR {has_published_null})",
        n_misses=f"count_if({is_unmatched})",
    )
    column_stats = SideTable.of(counts_df.filter("n_staged > 0"))
    # Collect only the reported values into an array; values hidden by a null key are just counted.
    reported_columns = column_stats.narrowed(lambda df: df.filter("NOT has_null_key"))
    unmatched_df = reported_columns.join_to(
        values_df.filter(is_unmatched), COLUMN_KEY, "left_semi"
    )
    reported_df = aggregate(
        unmatched_df, COLUMN_KEY, reported="sort_array(collect_list(value))"
    )
    return column_stats.frame.join(reported_df, COLUMN_KEY, "left").selectExpr(
        "task_id",
        *column_index.names(),
        "has_null_key",
        f"coalesce(reported, {sql.array([])}) AS reported",
        "IF(has_null_key, n_misses, 0) AS n_hidden",
    )


def explain_misses(
    staged_df: DataFrame, mapping: Mapping, published: PublishedTables
) -> DataFrame:
    """Return each unmatched value with its likely ``cause``, suggesting a key for case or leading-zero mismatches.

    Values and keys are normalised to the same three forms and equi-joined on them, avoiding pairwise comparison.
    """
    column_index = ColumnIndex(mapping)
    published_keys = PublishedKeys(column_index, published)
    values_df = published_keys.flag_unknown(
        count_cell_values(select_lookup_cells(staged_df, column_index.columns))
    )
    values_df = materialize(values_df.filter("is_unknown OR n_offered > 0"))

    staged_scope = "concat_ws('/', column_id, task_id, import_name)"
    published_scope = "string(lookup_id)"
    forms_expr = f"posexplode(array(value, {ascii_upper('value')}, trim(LEADING '0' FROM value))) AS (cause_no, form)"
    join_keys = ["scope", "cause_no", "form"]
    unmatched_df = values_df.filter("is_unknown AND n_rows > 0").selectExpr(
        *VALUE_KEY,
        "n_rows",
        f"IF(lookup_id < 0, {staged_scope}, {published_scope}) AS scope",
        forms_expr,
    )
    lookup_keys_df = (
        values_df.filter("n_offered > 0")
        .selectExpr(f"{staged_scope} AS scope", "value", "n_keys")
        .union(
            published_keys.counts(staged_df.sparkSession).selectExpr(
                published_scope, "value", "n_admitted"
            )
        )
        .selectExpr("*", forms_expr)
        .filter("cause_no = 0 OR n_keys > 0")
    )
    suggestions_df = aggregate(lookup_keys_df, join_keys, key="min(value)").join(
        unmatched_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    best_matches_df = aggregate(
        skew_safe_join(unmatched_df, suggestions_df, join_keys, "left"),
        [*VALUE_KEY, "n_rows"],
        best="min(IF(key IS NULL, NULL, struct(cause_no, key)))",
    )
    return best_matches_df.selectExpr(
        "task_id",
        *column_index.names(),
        "value AS bad_value",
        "n_rows",
        f"coalesce({sql.literal_at('best.cause_no', ['filtered', 'case', 'zeros'])}, 'absent') AS cause",
        "IF(best.cause_no > 0, best.key, NULL) AS suggestion",
    )


def check_foreign_keys(
    deliveries_df: DataFrame,
    staged_df: DataFrame,
    mapping: Mapping,
    published: PublishedTables,
) -> DataFrame:
    """Check, per delivery, whether each lookup is a valid foreign key with no orphans and no duplicate keys.

    Unlike the lookup report, this compares typed values and ignores the lookup's filter.
    """
    column_index = ColumnIndex(mapping)
    published_keys = PublishedKeys(column_index, published, typed=True)
    lookup_columns = [col for col in column_index.columns if col.column.lookup]
    typed_key_exprs = {
        col.number: _normalise_join_key("value", col.column.type_name)
        for col in lookup_columns
    }
    values_df = select_lookup_cells(staged_df, lookup_columns).withColumn(
        "value", expr(sql.switch("column_id", typed_key_exprs, "value"))
    )
    values_df = count_cell_values(values_df).selectExpr(
        "*", f"{published_keys.lookup_id} AS lookup_id"
    )
    referenced_keys = SideTable.of(
        published_keys.counts(staged_df.sparkSession).filter("value IS NOT NULL")
    )
    violations_df = referenced_keys.join_evenly(
        values_df, _LOOKUP_JOIN_KEY, "left"
    ).selectExpr(
        *COLUMN_KEY,
        "IF(value IS NOT NULL AND n_offered = 0 AND n_published IS NULL, n_rows, 0) AS orphans",
        "IF(value IS NOT NULL AND n_offered > 1, 1, 0) AS repeats",
    )

    column_ids_by_source: dict[str, list[str]] = {}
    for col in lookup_columns:
        column_ids_by_source.setdefault(col.target.source, []).append(str(col.number))
    column_id_arrays = {
        source: sql.array(ids) for source, ids in column_ids_by_source.items()
    }
    all_lookups_df = deliveries_df.selectExpr(
        *DELIVERY_KEY,
        f"explode({sql.switch('import_name', column_id_arrays, sql.array([], 'INT'))})",
        "0L",
        "0",
    )
    totals_df = aggregate(
        violations_df.union(all_lookups_df),
        COLUMN_KEY,
        n_orphans="sum(orphans)",
        repeats="sum(repeats)",
    )
    totals_df = totals_df.selectExpr("*", f"{published_keys.lookup_id} AS lookup_id")
    published_duplicates_df = aggregate(
        referenced_keys.frame,
        ["lookup_id"],
        published_repeats="count_if(n_published > 1)",
    )
    return (
        skew_safe_join(totals_df, published_duplicates_df, ["lookup_id"], "left")
        .selectExpr(
            *DELIVERY_KEY,
            *column_index.names(),
            "n_orphans",
            "coalesce(published_repeats, repeats) AS n_repeated_keys",
        )
        .selectExpr("*", "n_orphans = 0 AND n_repeated_keys = 0 AS accepted")
    )


def _normalise_join_key(value: str, type_name: str) -> str:
    """Build SQL for the canonical string form of a typed value. Adding zero normalises -0.0 to 0.0."""
    return (
        f"string({cast_to(value, type_name)}{' + 0D' if type_name == 'float8' else ''})"
    )
