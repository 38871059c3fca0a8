"""From delivered lines to records.

A delivery is the lines of one file: the rows with one ``import_name`` and ``task_id``. Its first line
after the pre-import steps fixes the number of fields and, if the source has headers, their names.

A delivery may be huge, so it is never gathered in one task. One aggregating pass finds each delivery's
first line and whether all others fit it; after that, lines are handled in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from quayside.functions import sql
from quayside.functions.fields import (
    get_field_by_name,
    has_open_quote,
    count_occurrences,
    collapse_quoted_sections,
    split_fields,
)
from quayside.functions.matching import matches, replace_matches, register_regex_udfs
from quayside.operators.frames import (
    aggregate,
    deduplicate_within_batches,
    rebalance_small_input,
)
from quayside.operators.joins import SideTable
from quayside.operators.ordering import BLOCK_COLUMN, get_block_id, number_rows
from quayside.plans.mapping import Mapping, Source

DELIVERY_KEY = ["task_id", "import_name"]
LINE_KEY = [*DELIVERY_KEY, "line_no"]
MALFORMED_REASON = "malformed line"

# Text per task. Staging costs far more per byte than adaptive execution assumes when it merges partitions.
_MIN_TASK_BYTES = 1 << 20
# Records per task, as a sort holds them: split into fields, and each with the field names of its delivery.
_MAX_TASK_BYTES = 128 << 20
_BYTES_PER_RECORD = 96
_BYTES_PER_FIELD = 24
# A block with more rows than this holds mostly resent copies.
_MAX_BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Deliveries:
    """A set of deliveries, ready to be read as records.

    ``summary`` has one row per delivery: ``first_line_no`` and ``field_names`` (null if no line is left
    after the steps), ``well_formed``, ``n_stored`` (resent lines included) and the earliest ``received_at``.
    ``mapping`` holds only the sources that occur, so that plans stay small however many are configured.
    """

    mapping: Mapping
    _lines: DataFrame
    _heads: SideTable
    _is_prepared: bool
    _is_selection: bool = False

    @classmethod
    def of(
        cls, lines: DataFrame, mapping: Mapping, prepared: bool = False
    ) -> Deliveries:
        """The deliveries in stored lines, which may be resent and in any order. Unknown sources are skipped.

        ``prepared`` says that the lines are distinct and have already passed the pre-import steps.
        """
        lines = lines.filter(sql.is_in("import_name", mapping.source_names))
        stepped = (
            _mark_not_dropped(lines) if prepared else apply_line_steps(lines, mapping)
        )
        layout = f"octet_length(array_join(field_names, '')) + {_BYTES_PER_FIELD} * array_size(field_names)"
        heads = SideTable.of(
            _summarize_deliveries(stepped, mapping),
            sources="collect_set(import_name)",
            text_bytes="coalesce(sum(text_bytes), 0)",
            record_bytes=f"coalesce(sum(text_bytes + n_stored * ({_BYTES_PER_RECORD} + nvl({layout}, 0))), 0)",
            n_refused="count_if(NOT well_formed)",
            fullest_block="coalesce(max(fullest_block), 0)",
        )
        lines = _deduplicate_if_skewed(lines, heads.facts["fullest_block"])
        return cls(mapping.only(heads.facts["sources"]), lines, heads, prepared)

    @property
    def summary(self) -> DataFrame:
        return self._heads.frame

    @property
    def keys(self) -> DataFrame:
        return self.summary.select(*DELIVERY_KEY)

    def well_formed(self) -> Deliveries:
        """Only the deliveries without a malformed line, for loads that are all or nothing."""
        heads = self._heads.narrowed(lambda summary: summary.filter("well_formed"))
        return replace(
            self,
            _heads=heads,
            _is_selection=self._is_selection or self._heads.facts["n_refused"] > 0,
        )

    def of_sources(self, names: Iterable[str]) -> Deliveries:
        """Only the deliveries of the named sources."""
        mapping = self.mapping.only(names)
        wanted = sql.is_in("import_name", mapping.source_names)
        heads = self._heads.narrowed(lambda summary: summary.filter(wanted))
        return replace(
            self, mapping=mapping, _lines=self._lines.filter(wanted), _heads=heads
        )

    def refusals(self) -> DataFrame:
        """The deliveries that such a load refuses, with the ``reason``."""
        return self.summary.filter("NOT well_formed").selectExpr(
            *DELIVERY_KEY, f"'{MALFORMED_REASON}' AS reason"
        )

    def lines(self) -> DataFrame:
        """Every distinct line with its ``line_kind``: dropped, header, malformed or record.

        Records have ``field_names`` and ``field_values``; other lines have no values.
        """
        return self._classified().selectExpr(
            *LINE_KEY,
            "line_text",
            "line_kind",
            "field_names",
            f"IF(line_kind = 'record', {_split_fields_expr('line_text', self.mapping)}, NULL) AS field_values",
        )

    def records(self) -> DataFrame:
        """The well-formed data lines, as ``field_names`` and ``field_values`` in file order."""
        return (
            self._classified()
            .filter("line_kind = 'record'")
            .selectExpr(
                *LINE_KEY,
                "field_names",
                f"{_split_fields_expr('line_text', self.mapping)} AS field_values",
            )
        )

    def malformed(self) -> DataFrame:
        """The data lines with an unclosed quote or a wrong number of fields, and the ``reason``."""
        heads = self._heads.narrowed(lambda summary: summary.filter("NOT well_formed"))
        return (
            replace(self, _heads=heads, _is_selection=True)
            ._classified()
            .filter("line_kind = 'malformed'")
            .selectExpr(
                *LINE_KEY,
                """CASE WHEN open_quote THEN 'open_quote' WHEN n_fields < size(field_names) THEN 'too_few'
                        ELSE 'too_many' END AS reason""",
                "size(field_names) AS n_expected",
                "IF(open_quote, NULL, n_fields) AS n_found",
                "line_text",
            )
        )

    def _classified(self) -> DataFrame:
        return _with_line_stats(self._with_heads(), self.mapping).selectExpr(
            "*",
            f"""CASE WHEN dropped THEN 'dropped'
                     WHEN line_no = first_line_no AND {_has_headers_expr(self.mapping)} THEN 'header'
                     WHEN well_formed OR (NOT open_quote AND n_fields = size(field_names)) THEN 'record'
                     ELSE 'malformed' END AS line_kind""",
        )

    def _with_heads(self) -> DataFrame:
        """Give each distinct line its delivery's layout, shuffling the lines at most once."""
        heads = self._heads.narrowed(
            lambda summary: summary.select(
                *DELIVERY_KEY, "first_line_no", "field_names", "well_formed"
            )
        )
        lines = self._lines.select(
            *LINE_KEY, "line_text", get_block_id("line_no").alias(BLOCK_COLUMN)
        )
        blocks = lines.select(*DELIVERY_KEY, BLOCK_COLUMN)
        if heads.fits_broadcast and self._is_selection:
            lines = heads.join_to(lines, DELIVERY_KEY, "left_semi")
        if self._is_prepared:
            lines = _mark_not_dropped(lines)
        else:
            by_block = lines.repartition(self._n_tasks(), *DELIVERY_KEY, BLOCK_COLUMN)
            lines = _deduplicate_within_blocks(apply_line_steps(by_block, self.mapping))
        if heads.fits_broadcast:
            return heads.join_to(lines, DELIVERY_KEY)
        return lines.join(
            blocks.distinct().join(heads.frame, DELIVERY_KEY),
            [*DELIVERY_KEY, BLOCK_COLUMN],
        )

    def _n_tasks(self) -> int:
        facts = self._heads.facts
        cores = self._lines.sparkSession.sparkContext.defaultParallelism
        busy_cores = min(cores, facts["text_bytes"] // _MIN_TASK_BYTES + 1)
        return max(2, busy_cores, facts["record_bytes"] // _MAX_TASK_BYTES + 1)


def apply_line_steps(lines: DataFrame, mapping: Mapping) -> DataFrame:
    """Run each source's pre-import steps in order: rewrite ``line_text`` and add the flag ``dropped``."""
    dropped, rewritten = {}, {}
    for source in mapping.sources:
        dropped[source.name], rewritten[source.name] = _compile_line_steps(source)
    return lines.selectExpr(
        "* EXCEPT (line_text)",
        register_regex_udfs(
            lines.sparkSession,
            f"{sql.switch('import_name', rewritten, 'line_text')} AS line_text",
        ),
        register_regex_udfs(
            lines.sparkSession,
            f"{sql.switch('import_name', dropped, 'false')} AS dropped",
        ),
    )


def rebalance_lines(rows: DataFrame) -> DataFrame:
    """Even out stored records or staged rows, which lie in one folder per source or target."""
    return rebalance_small_input(rows, "task_id", get_block_id("line_no"))


def renumber_lines(lines: DataFrame, mapping: Mapping) -> DataFrame:
    """The lines left after the pre-import steps, with gapless ``prepared_no`` and whether they ``changed``."""
    known = _deduplicate_if_skewed(
        lines.filter(sql.is_in("import_name", mapping.source_names))
    )
    kept = (
        apply_line_steps(
            known.selectExpr(*LINE_KEY, "line_text", "line_text AS original"), mapping
        )
        .filter("NOT dropped")
        .selectExpr(*LINE_KEY, "line_text", "line_text <> original AS changed")
        .withColumn(BLOCK_COLUMN, get_block_id("line_no"))
    )
    return number_rows(
        _deduplicate_within_blocks(kept), DELIVERY_KEY, "line_no", "prepared_no"
    )


def parse_undelimited_records(lines: DataFrame, mapping: Mapping) -> DataFrame:
    """Records of sources without header and delimiter. These need no first line, so streams work too."""
    if any(source.has_headers or source.delimiter for source in mapping.sources):
        raise ValueError(
            "only lines of sources without header and delimiter can be read one by one"
        )
    known = lines.filter(sql.is_in("import_name", mapping.source_names))
    prepared = (
        apply_line_steps(known, mapping)
        .filter("NOT dropped")
        .select(*LINE_KEY, "line_text")
    )
    return to_single_field_records(
        deduplicate_within_batches(prepared).dropDuplicates(["task_id", "line_no"])
    )


def to_single_field_records(lines: DataFrame) -> DataFrame:
    """Each line as a record with the one field ``c0``."""
    values = split_fields("line_text", None)
    return lines.selectExpr(
        *LINE_KEY, "array('c0') AS field_names", f"{values} AS field_values"
    )


def select_named_fields(
    records: DataFrame, names: Iterable[str], keep: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Records as a table with one text column per name; null where a delivery lacks the field."""
    columns = (f"{get_field_by_name(name)} AS {sql.identifier(name)}" for name in names)
    return records.selectExpr(*keep, *columns)


def explode_fields(records: DataFrame) -> DataFrame:
    """One row per record and field. ``is_shadowed`` marks a field whose name an earlier one already has."""
    return records.selectExpr(
        "*", "posexplode(field_values) AS (at, field_value)"
    ).selectExpr(
        *LINE_KEY,
        "at + 1 AS field_no",
        "get(field_names, at) AS field_name",
        "field_value",
        "array_position(field_names, get(field_names, at)) <= at AS is_shadowed",
    )


def is_delimited_expr(mapping: Mapping) -> str:
    """SQL for whether a line's source splits its lines, and so gives quotes a meaning."""
    return sql.is_in(
        "import_name", (source.name for source in mapping.sources if source.delimiter)
    )


def _deduplicate_if_skewed(lines: DataFrame, fullest: int | None = None) -> DataFrame:
    """Fold resent copies by an aggregation if they would swamp the ``fullest`` block; else spare that shuffle."""
    if fullest is None:
        fullest = (
            lines.groupBy("task_id", get_block_id("line_no"))
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
    return (
        lines.select(*LINE_KEY, "line_text").distinct()
        if fullest > _MAX_BLOCK_ROWS
        else lines
    )


def _deduplicate_within_blocks(lines: DataFrame) -> DataFrame:
    """Drop resent copies. The result is partitioned by block and in file order, which later steps use."""
    before = lag("line_no").over(
        Window.partitionBy(*DELIVERY_KEY, BLOCK_COLUMN).orderBy("line_no")
    )
    return (
        lines.withColumn("_before", before)
        .filter("NOT _before <=> line_no")
        .drop("_before")
    )


def _mark_not_dropped(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", "false AS dropped")


def _has_headers_expr(mapping: Mapping) -> str:
    return sql.is_in(
        "import_name", (source.name for source in mapping.sources if source.has_headers)
    )


def _compile_line_steps(source: Source) -> tuple[str, str]:
    """SQL for whether the source's steps drop a line, and for the text that they leave."""
    drops, text = [], "line_text"
    for step in source.line_steps:
        if step.replacement is None:
            drops.append(matches(text, step.pattern))
        else:
            text = replace_matches(
                text, step.pattern, step.replacement.replace("\\", "\\\\")
            )
    return " OR ".join(drops) or "false", text


def _split_fields_expr(line: str, mapping: Mapping) -> str:
    by_source = {
        source.name: split_fields(line, source.delimiter) for source in mapping.sources
    }
    return sql.switch("import_name", by_source, split_fields(line, None))


def _with_line_stats(lines: DataFrame, mapping: Mapping) -> DataFrame:
    """Add ``n_fields`` and ``open_quote``, which are counted without splitting the line."""
    delimiters = {
        source.name: sql.literal(source.delimiter) for source in mapping.sources
    }
    return lines.selectExpr(
        "*",
        f"{sql.switch('import_name', delimiters, sql.NULL_TEXT)} AS _delimiter",
        f"IF({is_delimited_expr(mapping)}, {collapse_quoted_sections('line_text')}, NULL) AS _unquoted",
    ).selectExpr(
        "* EXCEPT (_delimiter, _unquoted)",
        f"IF(_delimiter IS NULL, 1, {count_occurrences('_unquoted', '_delimiter')} + 1) AS n_fields",
        f"_delimiter IS NOT NULL AND {has_open_quote('line_text')} AS open_quote",
    )


def _summarize_deliveries(lines: DataFrame, mapping: Mapping) -> DataFrame:
    has_headers = _has_headers_expr(mapping)
    header_fields = _split_fields_expr(
        "head.header", mapping.only(s.name for s in mapping.sources if s.has_headers)
    )
    received_at = (
        "received_at"
        if "received_at" in lines.columns
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )
    blocks = aggregate(
        _with_line_stats(
            lines.withColumn(BLOCK_COLUMN, get_block_id("line_no")), mapping
        ).selectExpr(
            *DELIVERY_KEY,
            BLOCK_COLUMN,
            f"{received_at} AS received_at",
            "octet_length(line_text) + 1 AS text_bytes",
            f"IF(dropped, NULL, struct(line_no, n_fields, IF({has_headers}, line_text, NULL) AS header)) AS line",
            "IF(open_quote AND NOT dropped, line_no, NULL) AS open_line",
        ),
        [*DELIVERY_KEY, BLOCK_COLUMN],
        head="min(line)",
        fewest_fields="min(line.n_fields)",
        most_fields="max(line.n_fields)",
        last_open_line="max(open_line)",
        n_stored="count(*)",
        text_bytes="sum(text_bytes)",
        received_at="min(received_at)",
    )
    totals = aggregate(
        blocks,
        DELIVERY_KEY,
        head="min(head)",
        ragged="min(fewest_fields) <> max(most_fields)",
        last_open_line="max(last_open_line)",
        fullest_block="max(n_stored)",
        n_stored="sum(n_stored)",
        text_bytes="sum(text_bytes)",
        received_at="min(received_at)",
    )
    return totals.selectExpr(
        *DELIVERY_KEY,
        "head.line_no AS first_line_no",
        f"""CASE WHEN head IS NULL THEN NULL
                 WHEN {has_headers} THEN transform({header_fields}, name -> coalesce(name, ''))
                 ELSE transform(sequence(0, head.n_fields - 1), at -> concat('c', at)) END AS field_names""",
        f"""head IS NULL OR NOT ragged
            AND (last_open_line IS NULL OR last_open_line = head.line_no AND {has_headers}) AS well_formed""",
        "n_stored",
        "fullest_block",
        "text_bytes",
        "received_at",
    )
