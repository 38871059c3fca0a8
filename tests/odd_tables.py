"""The small test tables extended with edge cases. All added rows, including corrupt files, are synthetic."""

import gzip
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.sources.tables import SCHEMAS

WHEN = datetime(2025, 9, 30, 23, 59, 59)
FIRST_TASK_ID = 900_001


def make_posting_line(
    posting_no, account_no, reverses="", currency="EUR", amount="1.50"
):
    return f"PO{posting_no:0>12}{account_no:12}2025-01-31{amount:>12}{currency}{reverses and reverses.zfill(12):12}😀 memo"


def make_account_line(account_no, building="B000000001", state="O"):
    return f"AC{account_no:0>12}0000000001{building}{state}"


def reading(values, extra_fields=""):
    return f'{{"kind":"reading","meter":{{"id":"M-000000001"}},"at":"2025-01-01T00:00:00","values":{values}{extra_fields}}}'


MARKET_HEADER = "Gebiet-Nr,Ortsname,Lageklasse,Stichjahr"
DELIVERIES = [
    ("market_survey", [MARKET_HEADER]),
    (
        "market_survey",
        [
            '"Lageklasse",,Ortsname,Ortsname,""',
            "A,,first,second,",
            'B ,x,"a,b",c,""',
            "a,,,,",
        ],
    ),
    ("market_survey", ['Lageklasse,"Ortsname,Stichjahr', "A,x", "C,y"]),
    (
        "market_survey",
        [
            MARKET_HEADER,
            "1,x,A,2020",
            "",
            "1,x,A,2020,5",
            '1,"x,A,2020',
            '1,x"y""z"w,A,+2020',
        ],
    ),
    (
        "market_survey",
        [MARKET_HEADER, "123456789," + "ü" * 70_000 + ",A,\t1999 ", "1,x,B,2147483648"],
    ),
    ("repair_tickets", ["# only a banner", "-- page 1 --"]),
    (
        "repair_tickets",
        [
            "#",
            "Ticket ¦ Priority¦Building|~|Detail",
            'T#1 ¦ 1-urgent¦B1|~|"{""trade"":""a¦b""}"',
        ],
    ),
    (
        "building_register",
        ["X1;a;1;1;x;1,005;0000;ON;29.02.2024;X2"] * 2
        + [";b;1;1;ß;-0,001;1;f;01.01.0001;-"],
    ),
    ("building_register", ["X1;newer;1;1;x;99999999,995;1;t;29.02.2023;-"]),
    (
        "rent_ledger",
        [
            "",
            "TN0000000001" + "Zoë".ljust(30) + "000002020-02-29",
            make_account_line("1"),
            make_account_line("2", state="C"),
            make_account_line("3", building="b000000001"),
            "AC" + " " * 32 + "O",
            make_posting_line("1", "000000000001", reverses="1"),
            make_posting_line("2", "000000000001", reverses="3"),
            make_posting_line("3", "000000000001", reverses="2"),
            make_posting_line("4", "000000000003"),
            *(
                make_posting_line(str(number), "000000000001", reverses=str(number - 1))
                for number in (5, 6)
            ),
            make_posting_line("7", "1", currency="chf", amount="1e2"),
            make_posting_line("8", "000000000002", currency="   "),
            "PO",
            "po",
        ],
    ),
    (
        "meter_feed",
        [
            "   ",
            reading("[12345678.50,-1]", ',"unit":"k\\u0057h","estimated":true'),
            reading('["1e2",null]', ',"unit":"x","unit":" m3 "'),
            reading("[1]") + " trailing",
            reading("[NaN]"),
            reading("[01]"),
            reading("[]", ',"extra":{"a.b":{},"":[[],[0]]}'),
            '[{"kind":"reading"}]',
            "{'kind':'reading'}",
            '{"kind":null}',
            '{"kind":"alarm","alarm":{"level":"2","text":"' + "long " * 20 + '"}}',
        ],
    ),
    ("odd_feed", ["k$a$1", "k$A$01", "k$$", "t$it's$${x}", "t$\\$%", "e$z$9"]),
    ("odd_feed", ["t$only text$1"]),
    ("not_a_source", ["x"]),
]

PLAIN_CSV = f"{MARKET_HEADER}\r\n1,x,A,2020\r\n".encode()
UPLOADS = [
    ("market_survey", b""),
    ("market_survey", gzip.compress(b"")),
    ("market_survey", b"\xef\xbb\xbf"),
    ("market_survey", b"\n"),
    ("market_survey", PLAIN_CSV),
    ("market_survey", gzip.compress(PLAIN_CSV[:9]) + gzip.compress(PLAIN_CSV[9:])),
    ("market_survey", gzip.compress(PLAIN_CSV)[:-5]),
    ("market_survey", gzip.compress(PLAIN_CSV) + b"rest"),
    ("market_survey", b"\x1f\x8b"),
    ("market_survey", PLAIN_CSV + b"\xff"),
    (
        "market_survey",
        PLAIN_CSV + b'2,"two\r\n\r\n""lines""",B,2021\n3,lone\rreturn,C,2022',
    ),
    ("market_survey", PLAIN_CSV + b'2,"never closed,B,2021\n3,y,C,2022\n'),
    ("market_survey", b'"Lage\nklasse",Ortsname\nA,x\n'),
    ("market_survey", b'Ortsname,"header never closed\nA,x\n'),
    ("repair_tickets", b"Ticket|~|Text\nT#1|~|\x81\n"),
    ("repair_tickets", b'Ticket|~|Text\nT#1|~|"\x80\n# dropped inside quotes\nend"\n'),
    ("rent_ledger", b'TN0000000001"\xe4\n\nTR0000000000 0.00\r\r\n'),
    ("odd_feed", b"k$a$1\n"),
    ("not_a_source", PLAIN_CSV),
]

SOURCE = {
    "import_name": "odd_feed",
    "download_interval": {"n_months": 1, "n_days": None, "n_hours": 3},
    "last_update": date(2025, 1, 31),
    "automate": True,
    "debugmode": False,
    "target_host": "localhost",
    "target_port": 1,
    "target_database": "odd",
    "source_encoding": "EBCDIC",
    "pre_import_steps": 'not a step\ns/%/\\1"$0"/g',
    "has_headers": False,
    "csv_delimiter": "$",
    "null_value": "",
    "license_summary": "none",
    "maintainer_user": "nobody",
    "maintainer_role": "loop_b",
}
ROUTES = {"Odd.keys": "k", "odd.uses": None, ".it's text": "t", "odd.empty": "e"}
COLUMNS = [
    ("Odd.keys", "value", "c1", {}),
    ("Odd.keys", "line_no", "c2", {"target_type": "int2"}),
    (
        "odd.uses",
        "no key",
        "c1",
        {"lookup_table": "Odd.keys", "lookup_column": "absent"},
    ),
    (
        "odd.uses",
        "no.rows",
        "c1",
        {"lookup_table": "odd.empty", "lookup_column": "value"},
    ),
    (
        "odd.uses",
        "no`table",
        "c1",
        {"lookup_table": "odd.absent", "lookup_column": "value"},
    ),
    (
        "odd.uses",
        "elsewhere",
        "c1",
        {"lookup_table": "ledger.tenants", "lookup_column": "tenant_no"},
    ),
    (
        "odd.uses",
        "unpublished",
        "c1",
        {"lookup_table": "estate.buildings", "lookup_column": "absent"},
    ),
    (
        "odd.uses",
        "few",
        "c2",
        {
            "lookup_table": "Odd.keys",
            "lookup_column": "line_no",
            "lookup_filter": "value = 'a'",
        },
    ),
    ("odd.uses", "unknown", "no_such_function(c0)", {"column_order": -1}),
    (
        "odd.uses",
        "failing",
        "split_part(c0, ',', 0)",
        {"rgx_check_name": "plot_number"},
    ),
    ("odd.uses", "before_start", "c1", {"value_from": 0}),
    ("odd.uses", "beyond", "c7", {"target_type": "money", "null_value": " x"}),
    ("odd.uses", "typeless", "c2", {"target_type": "INT4", "value_from": 2}),
    (".it's text", "task_id", "c1", {}),
]

LEASES = [
    {},
    {
        "lease_no": "  ",
        "unit_ref": " ",
        "tenant_name": "",
        "terms": "",
        "extras": " ",
        "end_date": "",
    },
    {
        "lease_no": " L-1 ",
        "unit_ref": "😀" * 16,
        "tenant_name": "\t x ",
        "contact": "a@b@ß",
        "end_date": "1.2",
    },
    {
        "lease_no": "L-1",
        "area_sqm": "0.004",
        "start_date": "1989-12-31",
        "currency": "eur",
        "extras": "{}",
    },
    {
        "lease_no": "L-1",
        "area_sqm": "999999.995",
        "extras": '{ a b , "c,d",null,"NULL"}',
        "terms": "null",
    },
    {
        "lease_no": "L-2",
        "terms": '{"notice":"1 day","notice":"1 year 2 mons","breaks":[1.10],"deposit":3}',
    },
    {
        "lease_no": "L-3",
        "terms": '{"notice":"1 week","signed":"2024-02-29T23:30:00-01:45"}',
        "extras": "{a",
    },
    {
        "lease_no": "L-4",
        "terms": '{"signed":"2023-02-29T00:00:00Z"} ',
        "use_class": "  ",
        "remark": 'a"\r\n\tb\\',
    },
]
SUCCESSORS = [
    ("X1", "X1"),
    ("X2", "X3"),
    ("X3", "X4"),
    ("X4", "X3"),
    ("X5", "gone"),
    ("X6", None),
    ("X6", "X5"),
]
GRANTS = [
    ("loop_a", "loop_b"),
    ("loop_b", "loop_a"),
    ("lead_analyst", "loop_a"),
    ("alone", "alone"),
    ("", "Loop_a "),
]
STATUSES = [None, "error", "Error: x", "completed ", "completed", "import raw data"]


def _make_edge_case_rows():
    tasks = list(enumerate(DELIVERIES, start=FIRST_TASK_ID))
    # Line numbers start below zero, have gaps and span several blocks. Each delivery's last line appears three times.
    lines = [
        {
            "task_id": task_id,
            "import_name": source,
            "line_no": i * 700 - 1,
            "line_text": text,
            "received_at": WHEN,
        }
        for task_id, (source, texts) in tasks
        for i, text in [*enumerate(texts), *[(len(texts) - 1, texts[-1])] * 2]
    ]
    route_defaults = {
        "import_name": "odd_feed",
        "routing_key_path": "c0",
        "routing_key_from": 1,
    }
    column_defaults = {
        "import_name": "odd_feed",
        "value_from": 1,
        "target_type": "varchar",
    }
    task_defaults = {
        "start_time": WHEN,
        "maintainer_user": "alone",
        "maintainer_role": "loop_b",
    }
    step_defaults = {"step_name": "fill_table", "target_table": "ledger.tenants"}
    return {
        "import_source": [SOURCE],
        "table_router": [
            route_defaults | {"target_table": name, "routing_key": key}
            for name, key in ROUTES.items()
        ],
        "column_router": [
            column_defaults
            | {"target_table": table, "target_column": name, "value_path": path}
            | overrides
            for table, name, path, overrides in COLUMNS
        ],
        "raw_lines": lines[::-1],
        "uploads": [
            {
                "task_id": task_id,
                "import_name": source,
                "file_name": "a.gz",
                "uploaded_at": WHEN,
                "file_bytes": content,
            }
            for task_id, (source, content) in enumerate(
                UPLOADS, start=2 * FIRST_TASK_ID
            )
        ],
        "raw_leases": [
            {"task_id": task_id, "row_no": row_no, "loaded_at": WHEN} | row
            for task_id, rows in (
                (FIRST_TASK_ID, LEASES),
                (FIRST_TASK_ID + 1, LEASES[:2]),
                (FIRST_TASK_ID + 2, LEASES[5:]),
            )
            for row_no, row in enumerate(rows)
        ],
        "buildings": [
            {},
            {},
            *({"building_code": old, "successor_code": new} for old, new in SUCCESSORS),
        ],
        "task_board": [
            task_defaults | {"task_id": task_id, "import_name": source}
            for task_id, (source, _) in tasks
        ],
        "task_updates": [
            {
                "update_id": 10 * FIRST_TASK_ID + i,
                "task_id": FIRST_TASK_ID + i // 2,
                "status": status,
                "updated_at": WHEN,
            }
            for i, status in [*enumerate(STATUSES + STATUSES[::-1])] * 2
        ],
        "task_steps": [
            step_defaults
            | {"task_id": task_id, "import_name": source, "completed": completed}
            for task_id, (source, _) in tasks
            for completed in (None, False)
        ],
        "role_members": [
            {"member_name": member, "role_name": role} for member, role in GRANTS * 2
        ],
    }


def write_edge_case_tables(input_folder, output_folder):
    edge_case_rows = _make_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(f"{input_folder}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, table]),
            f"{output_folder}/{name}.parquet",
        )
