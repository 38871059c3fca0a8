"""A minimal mapping and synthetic deliveries for the workflow tests."""

from quayside.plans.mapping import Lookup, Mapping, Route, Source, Target, TargetColumn
from quayside.sources.deliveries import Deliveries

CUSTOMERS = Target(
    "sales.customers",
    "orders",
    (
        TargetColumn("customer_no", "key", type_name="int4"),
        TargetColumn(
            "country", "text", check_name="country_code", pattern="^[[:upper:]]{2}$"
        ),
    ),
    Route("C", "kind"),
)
ORDERS = Target(
    "sales.orders",
    "orders",
    (
        TargetColumn("order_no", "key", type_name="int4"),
        TargetColumn(
            "customer_no",
            "text",
            type_name="int4",
            lookup=Lookup("sales.customers", "customer_no"),
        ),
    ),
    Route("O", "kind"),
)
NOTES = Target("notes", "notes", (TargetColumn("note"),))
MAPPING = Mapping(
    (Source("notes", debugmode=True), Source("orders", ",", True)),
    (NOTES, CUSTOMERS, ORDERS),
)

CLEAN = 1
FLAWED = 2
UNCASTABLE = 3
RAGGED = 4
NOTE = 5
FILES = {
    CLEAN: ("orders", ["kind,key,text", "C,1,DE", "O,10,1"]),
    FLAWED: ("orders", ["key,kind,text", "2,C,fr", "20,O,2", "21,O,9"]),
    UNCASTABLE: ("orders", ["kind,key,text", "C,3,IT", "O,x,3"]),
    RAGGED: ("orders", ["kind,key,text", "C,4,ES", "O,40"]),
    NOTE: ("notes", ['a "note']),
}
LINES_SCHEMA = "task_id bigint, import_name string, line_no bigint, line_text string"


def make_lines(spark, files=FILES):
    rows = [
        (task_id, source, i, line)
        for task_id, (source, lines) in files.items()
        for i, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def deliveries_of(spark, files=FILES):
    return Deliveries.of(make_lines(spark, files), MAPPING)


def make_file_content(task_id):
    return "".join(line + "\r\n" for line in FILES[task_id][1]).encode()


def write_landing_file(root, source, task_id, content, file_name="file.txt"):
    folder = root / f"import_name={source}" / f"task_id={task_id}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_bytes(content)
