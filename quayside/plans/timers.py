"""Import scheduling for sources. The current time is always passed in so that runs are reproducible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from quayside.functions import sql

# Add months first, clamping to the end of the month, then add days and hours.
_DUE_AT_EXPR = """IF(download_interval IS NULL, NULL,
    CAST(add_months(last_update, coalesce(download_interval.n_months, 0)) AS TIMESTAMP_NTZ)
    + make_dt_interval(coalesce(download_interval.n_days, 0), coalesce(download_interval.n_hours, 0)))"""


def get_due_sources(sources_df: DataFrame, now: datetime) -> DataFrame:
    """Return automated sources whose interval has elapsed. A source with no interval or no last update is never due."""
    return (
        sources_df.filter("automate")
        .selectExpr("import_name", "download_link", f"{_DUE_AT_EXPR} AS due_at")
        .filter(f"due_at <= {sql.timestamp_literal(now)}")
        .selectExpr(
            "*",
            f"({sql.timestamp_literal(now)} - due_at) div INTERVAL 1 HOUR AS hours_overdue",
        )
    )


def restart_timers(
    sources_df: DataFrame, source_names: list[str], now: datetime
) -> DataFrame:
    """Return all sources, with ``last_update`` set to the date of ``now`` for those in ``source_names``."""
    update_expr = f"IF({sql.is_in('import_name', source_names)}, date({sql.timestamp_literal(now)}), last_update) AS last_update"
    return sources_df.selectExpr(
        *(
            update_expr if column == "last_update" else column
            for column in sources_df.columns
        )
    )
