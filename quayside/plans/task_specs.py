"""Per-task views of the mapping and source settings, for users and external tools.

Each string is built once per target or source and then joined to the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.functions.status import is_active
from quayside.operators.frames import aggregate
from quayside.operators.joins import skew_safe_join
from quayside.operators.steps import STAGED_TABLE_NAME_SQL

_COLUMN_ORDER = "column_order IS NULL, column_order, target_column"

# SQL expressions that format the run settings, in output order.
_SETTING_EXPRS = (
    """concat('debugmode="', debugmode, '"')""",
    """concat('source_encoding="', source_encoding, '"')""",
    r"""concat('csv_delimiter="', replace(csv_delimiter, '"', '\\"'), '"')""",
    """concat('has_headers=', has_headers)""",
    """concat('download_link="', download_link, '"')""",
    r"""concat('pre_import_steps="', replace(pre_import_steps, '"', '\\"'), '"')""",
)
_SETTINGS_SEPARATOR = r"';\n\n'"


def describe_targets(
    routers_df: DataFrame, columns_df: DataFrame, patterns_df: DataFrame
) -> DataFrame:
    """Return the ordered ``column_spec``, ``patterns`` and ``lookup_tables`` of each target that has columns."""
    target_keys = ["import_name", "target_table"]
    aggregated_df = aggregate(
        columns_df.join(routers_df, target_keys, "left_semi").join(
            patterns_df, "rgx_check_name", "left"
        ),
        target_keys,
        ordered=f"sort_array(collect_list(struct({_COLUMN_ORDER}, target_type, check_expression)))",
        lookup_tables="sort_array(collect_set(IF(lookup_column IS NULL, NULL, lookup_table)))",
    )
    return aggregated_df.selectExpr(
        *target_keys,
        "array_join(transform(ordered, c -> concat(c.target_column, '::', c.target_type)), ', ') AS column_spec",
        "filter(ordered.check_expression, pattern -> pattern IS NOT NULL) AS patterns",
        "lookup_tables",
    )


def build_task_mappings(
    tasks_df: DataFrame, sources_df: DataFrame, target_specs_df: DataFrame
) -> DataFrame:
    """Return one row for each task and target of its source, skipping tasks with an unknown source."""
    known_specs_df = target_specs_df.join(sources_df, "import_name", "left_semi")
    return skew_safe_join(tasks_df, known_specs_df, ["import_name"]).selectExpr(
        "task_id",
        "target_table",
        f"{STAGED_TABLE_NAME_SQL} AS staged_table",
        f"{is_active()} AS active_task",
        "column_spec",
        "patterns",
        "lookup_tables",
    )


def format_task_settings(tasks_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Format each task's run settings as a single string, omitting null settings and their separators."""
    settings_df = sources_df.selectExpr(
        "import_name",
        f"concat_ws({_SETTINGS_SEPARATOR}, {', '.join(_SETTING_EXPRS)}) AS text",
    )
    return skew_safe_join(tasks_df, settings_df, ["import_name"], "left").selectExpr(
        "task_id",
        "text IS NOT NULL AS has_source",
        f"concat_ws({_SETTINGS_SEPARATOR}, concat('task_id=', task_id), text) AS settings",
    )
