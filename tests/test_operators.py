"""Test generic operators against brute-force results, covering skew, deep chains, and broadcast and shuffle joins."""

import random
from collections import Counter
from itertools import product

import pytest

from quayside.operators import cascade, constraints
from quayside.operators.graphs import (
    find_terminal_nodes,
    transitive_closure,
    find_reachable_nodes,
)
from quayside.operators.joins import SideTable, skew_safe_join
from quayside.operators.line_sets import LineSet
from quayside.operators.ordering import number_rows, with_previous_row
from quayside.operators.roles import filter_visible_child_rows
from quayside.plans.mapping import Lookup, Mapping, Target, TargetColumn
from quayside.scratch import materialize, measure
from tests.support import assert_same_rows, get_executed_plan

EDGES_SCHEMA = "origin string, node string"


def compute_shortest_distances(edges, origin):
    """Return the shortest path length (at least one edge) to each node reachable from ``origin``."""
    distances, frontier, hops = {}, {origin}, 0
    while frontier:
        hops += 1
        frontier = {
            node for start, node in edges if start in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_regular_join(either_spark, how):
    df = either_spark.range(600).selectExpr(
        "IF(id % 2 = 0, 1, nullif(id % 7, 3)) AS key"
    )
    lookup_df = either_spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, label string"
    )
    assert_same_rows(
        skew_safe_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_identical_hot_key_rows_span_partitions_when_side_table_is_too_large_to_broadcast(
    shuffling_spark,
):
    session = shuffling_spark.newSession()
    settings = {
        "spark.quayside.broadcastBytes": "0",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in {
        **settings,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }.items():
        session.conf.set(name, value)
    side_table = SideTable.of(session.range(1).toDF("key"))
    joined_df = side_table.join_to(
        session.range(6000, numPartitions=48).selectExpr("0L AS key"), ["key"]
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert (
        sum(partition_sizes.values()) == 6000 and max(partition_sizes.values()) < 4500
    )


@pytest.mark.parametrize("descending", [False, True])
def test_rows_are_numbered_across_blocks(spark, descending):
    df = spark.range(-3000, 9000, 7).selectExpr("int(id % 5 = 0) AS team", "id")
    row_number_expr = f"row_number() OVER (PARTITION BY team ORDER BY id {'DESC' if descending else 'ASC'})"
    numbered_df = number_rows(df, ["team"], "id", "place", descending).select(
        "team", "id", "place"
    )
    assert_same_rows(numbered_df, df.selectExpr("*", row_number_expr).collect())


def test_with_previous_row_matches_lag_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    df = session.range(500).selectExpr("IF(id % 3 = 0, id % 4, NULL) AS team", "id")
    actual_df = with_previous_row(df, ["team"], ["id"], ["id"]).select(
        "team", "id", "previous.id"
    )
    assert_same_rows(
        actual_df,
        df.selectExpr("*", "lag(id) OVER (PARTITION BY team ORDER BY id)").collect(),
    )


def test_transitive_closure_terminates_on_cycles_and_has_no_depth_limit(spark):
    rng = random.Random(1)
    edges = [(f"c{i}", f"c{i + 1}") for i in range(70)]
    edges += [(str(rng.randrange(25)), str(rng.randrange(25))) for _ in range(40)]
    expected = [
        (origin, *entry)
        for origin in dict(edges)
        for entry in compute_shortest_distances(edges, origin).items()
    ]
    assert_same_rows(
        transitive_closure(spark.createDataFrame(edges, EDGES_SCHEMA)), expected
    )


def test_transitive_closure_computes_longest_path(spark):
    edges_df = spark.createDataFrame(
        [*zip("abcde", "bcdef"), ("a", "f"), ("b", "e")], EDGES_SCHEMA
    )
    assert (
        transitive_closure(edges_df, longest=True)
        .filter("origin = 'a' AND node = 'f'")
        .first()
        .hops
        == 5
    )


def test_find_reachable_nodes_starts_from_seed_nodes(spark):
    edges_df = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")], EDGES_SCHEMA
    )
    assert_same_rows(
        find_reachable_nodes(edges_df, ["a", "z"]),
        [("a", "a", 0), ("a", "b", 1), ("a", "c", 1), ("z", "z", 0)],
    )
    assert find_reachable_nodes(edges_df, []).isEmpty()


def test_find_terminal_nodes_resolves_chains_and_returns_null_for_cycles(spark):
    chain = [(str(i), str(i + 1)) for i in range(100)]
    cycle = [("tail", "x"), ("x", "y"), ("y", "x")]
    expected = [(origin, "100", 100 - int(origin)) for origin, _ in chain] + [
        (edge[0], None, None) for edge in cycle
    ]
    assert_same_rows(
        find_terminal_nodes(spark.createDataFrame(chain + cycle, EDGES_SCHEMA)),
        expected,
    )


def test_cascade_computes_exact_reject_rounds_in_few_iterations(spark, monkeypatch):
    foreign_keys = [TargetColumn(name, lookup=Lookup("t", "key")) for name in "ab"]
    columns = TargetColumn("key"), *foreign_keys, TargetColumn("c", pattern="ok")
    rng = random.Random(0)
    rows = [
        (0, line_no, [str(line_no), str(line_no - 1), None, "ok"])
        for line_no in range(1000)
    ]
    for task_id, line_no in product(range(1, 30), range(40)):
        keys = [
            str(line_no % 30),
            *(rng.choice([None, str(rng.randrange(30))]) for _ in "ab"),
        ]
        rows.append((task_id, line_no, [*keys, "ok" if rng.random() < 0.85 else "bad"]))

    expected, newly_rejected = {}, [
        row for row in rows if row[2][3] == "bad" or row[2][1] == "-1"
    ]
    for reject_round in range(len(rows)):
        expected |= {row[:2]: reject_round for row in newly_rejected}
        remaining = [row for row in rows if row[:2] not in expected]
        keys = {(task_id, values[0]) for task_id, _, values in remaining}
        if not (
            newly_rejected := [
                row
                for row in remaining
                if any(value and (row[0], value) not in keys for value in row[2][1:3])
            ]
        ):
            break

    iterations = []
    monkeypatch.setattr(
        cascade,
        "measure",
        lambda edges_df, **metrics: iterations.append(1)
        or measure(edges_df, **metrics),
    )
    staged_df = spark.createDataFrame(
        rows, "task_id bigint, line_no bigint, staged_values array<string>"
    )
    staged_df = materialize(
        staged_df.selectExpr("*", "'s' AS import_name", "'t' AS target_table")
    )
    rejected_df = cascade.cascade_rejections(
        staged_df, Mapping.of(Target("t", "s", columns)), {}
    )
    assert {
        (row.task_id, row.line_no): row.reject_round for row in rejected_df.collect()
    } == expected
    assert expected[0, 999] == 999 and len(iterations) <= 14


def test_child_rows_inherit_source_visibility(spark):
    grants_df = spark.createDataFrame(
        [("me", "desk"), ("desk", "all")], "member_name string, role_name string"
    )
    sources_df = spark.createDataFrame(
        [("open", "all"), ("shut", "board")],
        "import_name string, maintainer_role string",
    )
    df = spark.createDataFrame(
        zip(["open", "open", "shut", "unknown", None]), "import_name string"
    )
    assert_same_rows(
        filter_visible_child_rows(df, sources_df, grants_df, "me"), [("open",)] * 2
    )


def test_constraints_work_on_any_table(spark):
    df = spark.createDataFrame(
        [(1, "a", 5), (2, "a", None), (3, " ", 0), (4, None, 9)],
        "id int, tag string, n int",
    )
    rules = [
        constraints.NotNull("set", "tag"),
        constraints.NotBlank("filled", "tag"),
        constraints.Unique("once", "tag"),
        constraints.Positive("positive", "n"),
        constraints.Between("small", "n", 0, 5),
        constraints.OneOf("allowed", "tag", ["a"]),
        constraints.References("known", "n", spark.range(6), "id"),
    ]
    violations_by_id = {
        1: "once",
        2: "once small known",
        3: "filled positive allowed",
        4: "set small known",
    }
    expected = [
        (row_id, name)
        for row_id, names in violations_by_id.items()
        for name in names.split()
    ]
    assert_same_rows(
        constraints.find_violations(df, rules, ["id"], defaults={"n": 7}), expected
    )


def test_cascade_excludes_leaf_rows_from_iterations(spark, monkeypatch):
    columns = TargetColumn("key"), TargetColumn("parent", lookup=Lookup("t", "key"))
    values_expr = "array(string(id), string(least(id - 1, 2))) AS staged_values"
    select_exprs = (
        "1L AS task_id",
        "'s' AS import_name",
        "id AS line_no",
        "'t' AS target_table",
        values_expr,
    )
    staged_df = materialize(spark.range(3000).selectExpr(*select_exprs))
    edge_counts = []

    def measure_spy(edges_df, **metrics):
        edge_counts.append(edges_df.count())
        return measure(edges_df, **metrics)

    monkeypatch.setattr(cascade, "measure", measure_spy)
    rejected_df = cascade.cascade_rejections(
        staged_df, Mapping.of(Target("t", "s", columns)), {}
    )
    assert_same_rows(
        rejected_df.select("line_no", "reject_round"),
        [(i, min(i, 3)) for i in range(3000)],
    )
    assert max(edge_counts) < 10


def test_line_set_keeps_or_removes_only_its_members(either_spark):
    members = [(1, -1), (1, 0), (1, 2047), (1, 2048), (2, 5), (2, 2**40)]
    non_members = [(1, 5), (1, 4096), (1, -2048), (2, 0), (3, 0), (1, None), (None, 0)]
    line_set = LineSet.of(
        either_spark.createDataFrame(members * 2, "task_id bigint, line_no bigint")
    )
    df = either_spark.createDataFrame(
        members + non_members, "task_id bigint, line_no bigint"
    )
    assert_same_rows(line_set.keep(df), members)
    assert_same_rows(line_set.remove(df), non_members)
