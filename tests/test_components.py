"""Connected components against a union-find over the same edges."""

from __future__ import annotations


from coursepulse.operators.components import bipartite_components, connected_components
from coursepulse.plans import graphs
from coursepulse.schemas import DEPARTMENT_SCHEMA, LOG_COLUMN_NAMES, RAW_LOG_SCHEMA
from coursepulse.sources.tables import read_departments, read_logs


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_chain_needs_several_rounds(spark):
    # A made-up path graph: left 1-2-3-4-5 linked through right nodes 10..13.
    edges = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 11), (3, 12), (4, 12), (4, 13), (5, 13), (9, 20)],
                                  "l int, r int")
    left, right = bipartite_components(edges, "l", "r")
    assert dict(tuple(r) for r in left.collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 9: 9}
    assert dict(tuple(r) for r in right.collect()) == {10: 1, 11: 1, 12: 1, 13: 1, 20: 9}


def test_long_chain_and_odd_edges(spark):
    # A made-up path of 300 nodes in shuffled order, a loop, a repeat and a NULL end.
    n = 300
    order = [(i * 7919) % n for i in range(n)]
    edges = [(order[i], order[i + 1]) for i in range(n - 1)] + [(900, 900), (1001, 1000), (1001, 1000), (None, 5)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(got) == n + 2
    assert dict(map(tuple, got)) == {**{i: 0 for i in range(n)}, 1000: 1000, 1001: 1000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_student_course_components(spark, tables_dir):
    logs = read_logs(spark, tables_dir)
    pairs = logs.where("userid IS NOT NULL AND courseid IS NOT NULL").select("courseid", "userid").distinct().collect()
    comp = union_find_components((("c", r[0]), ("u", r[1])) for r in pairs)
    groups = {}
    for (kind, node), root in comp.items():
        g = groups.setdefault(root, {"c": set(), "u": set()})
        g[kind].add(node)
    expected = sorted((min(g["c"]), len(g["c"]), len(g["u"])) for g in groups.values())
    got = sorted(tuple(r) for r in graphs.student_course_components(logs).collect())
    assert got == expected


def test_department_components_on_made_up_rows(spark):
    # Departments 1-2 share course 10, 2-3 share course 20, 4 is alone, 99 is unknown.
    shown = ["courseid", "userid", "depart"]
    data = [(10, 1, 1), (10, 2, 2), (20, 3, 2), (20, 4, 3), (30, 5, 4), (30, 6, 99), (None, 7, 5)]
    logs = spark.createDataFrame(
        [tuple(dict(zip(shown, r)).get(c) for c in LOG_COLUMN_NAMES) for r in data], RAW_LOG_SCHEMA
    )
    depts = spark.createDataFrame([(i, f"D{i}") for i in range(1, 6)], DEPARTMENT_SCHEMA)
    got = sorted(tuple(r) for r in graphs.department_course_components(logs, depts).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_department_components_on_tables(spark, tables_dir):
    logs, depts = read_logs(spark, tables_dir), read_departments(spark, tables_dir)
    known = {r[0] for r in depts.collect()}
    pairs = [tuple(r) for r in logs.where("courseid IS NOT NULL AND depart IS NOT NULL")
             .select("depart", "courseid").distinct().collect() if r[0] in known]
    comp = union_find_components((("d", d), ("c", c)) for d, c in pairs)
    members = {}
    for (kind, node), root in comp.items():
        if kind == "d":
            members.setdefault(root, []).append(node)
    expected = sorted((d, min(m), len(m)) for m in members.values() for d in m)
    got = sorted(tuple(r) for r in graphs.department_course_components(logs, depts).collect())
    assert got == expected
