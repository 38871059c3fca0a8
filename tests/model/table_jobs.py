"""Expected output rows for the raw lease and mapping jobs. Functions are named after the jobs they model."""

import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from types import SimpleNamespace

from tests.model.delivery_jobs import group_findings_by_value, staged_rows
from tests.model.values import (
    FAILED,
    blank_to_null,
    cast,
    cut,
    evaluate,
    is_known_type,
    extract_json_text,
    parse_json,
)
from tests.model.world import has_lookup


def restage_from_raw_snapshot(model):
    return staged_rows(model.lease_deliveries)


def regex_report_wide(model):
    names = (
        "lease_no",
        "building_code",
        "tenant_name",
        "contact",
        "start_date",
        "monthly_rent",
    )
    for d in model.lease_deliveries:
        findings = d.found("regex", table="lease.contracts")
        yield d.task_id, *(
            sorted({f.value for f in findings if f.column.target_column == name})
            for name in names
        )


def stream_regex_report(model):
    for key, findings in group_findings_by_value(
        f for d in model.lease_deliveries for f in d.found("regex")
    ):
        load_times = [f.row.record.fields["loaded_at"] for f in findings]
        yield *key, len(findings), min(load_times), max(load_times)


def extract_json_paths(model):
    paths = (("deposit", "months"), ("deposit", "kind"), ("notice",), ("breaks", 0))
    for row in model["raw_leases"]:
        is_valid = None if row.terms is None else parse_json(row.terms) is not FAILED
        yield row.task_id, row.row_no, is_valid, *(
            blank_to_null(extract_json_text(row.terms, *path)) for path in paths
        )


def extract_by_pattern_and_mask(model):
    def extract_group(pattern, text):
        match = re.search(pattern, text or "", re.ASCII | re.DOTALL)
        return match and match[1]

    for row in (
        row
        for row in model["raw_leases"]
        if extract_group(r"\A(L-\d{10})\Z", row.lease_no)
    ):
        rent = extract_group(r"\A(\d{1,3}(\.\d{3}){0,2},\d\d)\Z", row.monthly_rent)
        start_date = cast(
            extract_group(r"\A(\d{4}-\d\d-\d\d)\Z", row.start_date), "date"
        )
        extracted = (
            extract_group(r"/(\d+)-", row.unit_ref),
            extract_group(r"(-?\d+(\.\d+)?)", row.area_sqm),
            extract_group("-([^-]*)", row.lease_state),
            rent and f"{Decimal(rent.replace('.', '').replace(',', '.')):,}",
            (
                None
                if start_date in (None, FAILED)
                else f"{start_date:%d %b} {start_date.year:04}"
            ),
            f"{row.tenant_name or ''} ({row.postcode or ''})",
        )
        yield row.task_id, row.row_no, *map(blank_to_null, extracted)


def check_mapping_expressions(model):
    settings = [(row, None, "routing_key_path") for row in model["table_router"]]
    for name in "value_path", "row_filter", "lookup_filter":
        settings += [(row, row.target_column, name) for row in model["column_router"]]
    for row, column, setting in settings:
        if (expr := getattr(row, setting)) is not None:
            names, source = set(), model.sources.get(row.import_name)
            evaluate(expr, SimpleNamespace(get=names.add))
            is_positional = (
                source and not source.has_headers and setting != "lookup_filter"
            )
            is_known = not is_positional or all(
                re.fullmatch("c[0-9]+", name) for name in names
            )
            result = sorted(names), "usable" if is_known else "unknown_field"
            yield row.target_table, column, setting, expr, *(
                ([], "invalid") if "no_such" in expr else result
            )


def cast_strict_per_task(model):
    rows = [
        (
            row.task_id,
            row.row_no,
            cast(blank_to_null(row.tenant_name), "varchar(12)"),
            cast(blank_to_null(row.start_date), "date"),
            cast(
                None if cut(row.area_sqm) == "n/a" else cut(row.area_sqm),
                "numeric(8,2)",
            ),
            cast(blank_to_null(row.index_linked), "bool"),
            cast(blank_to_null(row.unit_ref, 12, 2), "int4"),
        )
        for row in model["raw_leases"]
    ]
    rejected_task_ids = {row[0] for row in rows if FAILED in row}
    return [row for row in rows if row[0] not in rejected_task_ids]


def array_literal(text):
    if not re.fullmatch(r"\{.*\}", text):
        return FAILED
    items = []
    rest = text[1:-1].strip(" ") and text[1:-1] + ","
    while rest:
        item = re.match(r' *(?:"([^"]*)"|([^",{} ][^",{}]*?)) *,', rest)
        if item is None:
            return FAILED
        items.append(
            item[1]
            if item[2] is None
            else None if item[2].upper() == "NULL" else item[2]
        )
        rest = rest[item.end() :]
    return items


def interval(text):
    tokens = [token for token in text.split(" ") if token]
    amounts = Counter()
    for amount, unit in zip(tokens[::2], [*tokens[1::2], ""]):
        if not re.fullmatch("[0-9]+", amount) or unit.removesuffix("s") not in (
            "year",
            "mon",
            "day",
        ):
            return FAILED
        amounts[unit.removesuffix("s")] += int(amount)
    parts = 12 * amounts["year"] + amounts["mon"], amounts["day"]
    return parts if max(parts) < 2**31 else FAILED


def instant(text):
    match = re.fullmatch(
        r"([0-9-]{10}T[0-9:]{8})(?:Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))", text
    )
    if match is None or (local := cast(match[1], "timestamp")) is FAILED:
        return FAILED
    return (
        local
        - timedelta(hours=int(match[2] + match[3]), minutes=int(match[2] + match[4]))
        if match[2]
        else local
    )


def cast_rich_types(model):
    for row in model["raw_leases"]:
        raw_values = (
            row.extras,
            extract_json_text(row.terms, "notice"),
            extract_json_text(row.terms, "signed"),
        )
        parsers = (array_literal, interval, instant)
        values = [
            blank_to_null(text) and parse(cut(text))
            for text, parse in zip(raw_values, parsers)
        ]
        failed_columns = [
            name
            for name, value in zip(("extras", "notice", "signed"), values)
            if value is FAILED
        ]
        extras, notice, signed = (
            None if value is FAILED else value for value in values
        )
        yield row.task_id, row.row_no, extras, *(
            notice or (None, None)
        ), signed, failed_columns


def validate_table_constraints(model):
    valid_codes = {row.building_code for row in model["buildings"]}
    key_counts = Counter((row.task_id, row.lease_no) for row in model["raw_leases"])
    for row in model["raw_leases"]:
        area = cast(row.area_sqm, "numeric(8,2)")
        start = cast(row.start_date, "date")
        violations = {
            "lease_no_not_null": row.lease_no is None,
            "lease_no_unique": row.lease_no is not None
            and key_counts[row.task_id, row.lease_no] > 1,
            "tenant_not_blank": cut(row.tenant_name) == "",
            "currency_allowed": row.currency not in (None, "EUR", "CHF"),
            "area_positive": area not in (None, FAILED) and area <= 0,
            "start_in_range": start not in (None, FAILED)
            and not date(1990, 1, 1) <= start <= date(2030, 12, 31),
            "building_exists": row.unit_ref is not None
            and row.unit_ref[:10] not in valid_codes,
        }
        yield from (
            (row.task_id, row.row_no, name) for name in violations if violations[name]
        )


def stream_upsert_leases(model):
    valid_codes = {None} | {row.building_code for row in model["buildings"]}
    latest = {}
    for row in sorted(model["raw_leases"], key=lambda row: (row.task_id, row.row_no)):
        lease = blank_to_null(row.lease_no)
        code = blank_to_null(row.unit_ref, 1, 10)
        area = blank_to_null(row.area_sqm)
        typed = cast(blank_to_null(row.start_date), "date"), cast(
            None if area == "n/a" else area, "numeric(8,2)"
        )
        if lease and code in valid_codes and FAILED not in typed:
            latest[lease] = (
                lease,
                row.task_id,
                row.row_no,
                code,
                blank_to_null(row.tenant_name),
                *typed,
            )
    return latest.values()


def get_lease_values(model):
    """Return the trimmed, non-blank values of each text column in raw_leases."""
    names = list(vars(model["raw_leases"][0]))[3:]
    return {
        name: [
            value for row in model["raw_leases"] if (value := cut(getattr(row, name)))
        ]
        for name in names
    }


def profile_patterns(model):
    types = {row.rgx_check_name: row.common_data_type for row in model["rgx_lib"]}
    patterns = {name: pattern for name, pattern in model.patterns.items() if pattern}
    for column, values in get_lease_values(model).items():
        counts = {
            name: sum(bool(pattern.search(value)) for value in values)
            for name, pattern in patterns.items()
        }
        for rank, name in enumerate(
            sorted(counts, key=lambda name: (-counts[name], name)), start=1
        ):
            match_rate = counts[name] / len(values) if values else None
            yield column, name, types[name], len(values), counts[name], match_rate, rank


def regex_library_selftest(model):
    for row in model["rgx_lib"]:
        pattern = model.patterns[row.rgx_check_name]
        if pattern is None:
            status = "no_pattern" if row.check_expression is None else "invalid"
        elif row.valid_example is None:
            status = "no_example"
        else:
            status = "pass" if pattern.search(row.valid_example) else "fail"
        yield row.rgx_check_name, status, sum(
            c.rgx_check_name == row.rgx_check_name for c in model["column_router"]
        )


def validate_mapping_config(model):
    for name, target in model.targets.items():
        violations = {
            "unknown_source": target.import_name not in model.sources,
            "no_columns": not target.columns,
            "half_route": (target.routing_key is None)
            != (target.routing_key_path is None),
        }
        yield from ((name, None, rule) for rule in violations if violations[rule])
    mapped_columns = {(c.target_table, c.target_column) for c in model["column_router"]}
    for c in model["column_router"]:
        violations = {
            "unknown_target": c.target_table not in model.targets
            or c not in model.targets[c.target_table].columns,
            "unknown_type": not is_known_type(c.target_type),
            "unusable_regex": c.rgx_check_name is not None
            and not model.patterns.get(c.rgx_check_name),
            "half_lookup": (c.lookup_table is None) != (c.lookup_column is None),
            "unknown_lookup": has_lookup(c)
            and (c.lookup_table, c.lookup_column) not in mapped_columns,
            "padded_token": cut(c.null_value) != c.null_value,
        }
        yield from (
            (c.target_table, c.target_column, rule)
            for rule in violations
            if violations[rule]
        )
