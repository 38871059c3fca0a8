"""Read a folder of Parquet tables: mapping configuration, raw input, published data and task metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.mapping import Mapping
from quayside.sources.deliveries import Deliveries

BUILDINGS_TABLE = "estate.buildings"
LEASE_SOURCE = "lease_roll"
LEASE_ROW_KEY = ["task_id", "row_no"]
# The string columns of the raw lease table, in file order.
LEASE_FIELDS = (
    "lease_no unit_ref tenant_name contact postcode use_class lease_state start_date end_date area_sqm "
    "monthly_rent currency index_linked extras terms remark"
).split()

MAPPING_TABLES = ("import_source", "table_router", "column_router", "rgx_lib")

SCHEMAS = {
    "import_source": """
        import_name string, download_link string,
        download_interval struct<n_months: int, n_days: int, n_hours: int>, last_update date,
        description string, automate boolean, debugmode boolean, target_host string, target_port int,
        target_database string, source_encoding string, pre_import_steps string, has_headers boolean,
        csv_delimiter string, null_value string, licence_link string, license_summary string,
        maintainer_user string, maintainer_role string""",
    "table_router": """
        target_table string, import_name string, routing_key string, routing_key_path string,
        routing_key_from smallint, routing_key_length smallint""",
    "column_router": """
        target_table string, target_column string, import_name string, value_path string,
        value_from smallint, value_length smallint, null_value string, target_type string,
        rgx_check_name string, lookup_table string, lookup_column string, lookup_filter string,
        row_filter string, column_order int""",
    "rgx_lib": """
        rgx_check_name string, check_expression string, description string, common_data_type string,
        valid_example string""",
    "raw_lines": """
        task_id bigint, import_name string, line_no bigint, line_text string, received_at timestamp_ntz""",
    "uploads": """
        task_id bigint, import_name string, file_name string, uploaded_at timestamp_ntz, file_bytes binary""",
    "raw_leases": "task_id bigint, row_no bigint, loaded_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in LEASE_FIELDS),
    "buildings": """
        building_code string, building_name string, district_code string, postcode string, use_class string,
        floor_area decimal(10,2), built_year int, is_active boolean, valid_from date, successor_code string,
        surveyor_note string""",
    "task_board": """
        task_id bigint, status string, import_name string, start_time timestamp_ntz,
        maintainer_user string, maintainer_role string""",
    "task_updates": "update_id bigint, task_id bigint, status string, updated_at timestamp_ntz",
    "task_steps": """
        task_id bigint, import_name string, step_name string, target_table string, completed boolean""",
    "role_members": "member_name string, role_name string",
}


@dataclass(frozen=True)
class TableReader:
    """Reads ``<folder>/<name>.parquet``, either a single file or a directory, with its declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def named(self, *names: str) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}

    def stream(self, name: str, max_bytes_per_trigger: int = 256 << 30) -> DataFrame:
        """Read the table as a file stream, processing any backlog in batches of about ``max_bytes_per_trigger``."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def mapping(self, last_table: str = "rgx_lib") -> Mapping:
        """Load the mapping from its tables, from ``import_source`` up to and including ``last_table``."""
        names = MAPPING_TABLES[: MAPPING_TABLES.index(last_table) + 1]
        return Mapping.from_tables(*(self[name] for name in names))

    def deliveries(
        self, last_table: str = "rgx_lib", source: str | None = None
    ) -> Deliveries:
        """Read the deliveries in ``raw_lines`` for one or all sources, loading the mapping up to ``last_table``."""
        mapping = self.mapping(last_table)
        return Deliveries.of(
            self["raw_lines"], mapping if source is None else mapping.only([source])
        )

    def lease_records(self) -> DataFrame:
        """Read the raw leases, renaming ``row_no`` to ``line_no`` to match the staged schema."""
        return self["raw_leases"].withColumnRenamed("row_no", "line_no")

    def published(self) -> dict[str, DataFrame]:
        """Return the published tables that lookups can reference, keyed by target name."""
        return {BUILDINGS_TABLE: self["buildings"]}
