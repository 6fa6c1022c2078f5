"""Partitions brought up to date after edits equal partitions grown anew."""

import random

import pytest

from orrery.operators.regrow import EditedGraph, regrow_labels
from orrery.plans import edits
from orrery.session import work_dir

ROUNDS = 4


def grown(lists, seeds):
    """Label and depth of every vertex, by plain breadth-first rounds."""
    state = {v: (v, 0) for v in seeds if v in lists}
    for depth in range(1, ROUNDS + 1):
        offers = {}
        for v, (label, at) in state.items():
            if at == depth - 1 and label > 0:
                for target in lists[v]:
                    if target in lists and target not in state:
                        offers[target] = max(label, offers.get(target, label))
        state |= {v: (label, depth) for v, label in offers.items()}
    return {v: state.get(v, (-1, None)) for v in lists}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_regrown_labels_equal_new_ones(spark, seed):
    rng = random.Random(seed)
    ids = range(-1, 120)
    before = {v: {rng.choice(ids) for _ in range(rng.choice([0, 1, 1, 2, 3]))} for v in ids if rng.random() < 0.9}
    after = dict(before)
    for v in rng.sample(list(ids), 15):
        if rng.random() < 0.4:
            after.pop(v, None)
        else:
            after[v] = {rng.choice(ids) for _ in range(2)}
    seeds = [-1, 500, *rng.sample(list(ids), 8)]
    old, want = grown(before, seeds), grown(after, seeds)

    links = [(v, t, kept) for lists, kept in ((before, False), (after, True)) for v, targets in lists.items() for t in targets]
    edited = [(v, v in after) for v in ids if before.get(v) != after.get(v)]
    graph = EditedGraph(spark.createDataFrame(links, "src long, dst long, kept boolean"),
                        spark.createDataFrame(edited, "vertex_id long, declared boolean"))
    frame = spark.createDataFrame([(v, *state) for v, state in old.items()], "vertex_id long, label long, depth int")
    seed_rows = spark.createDataFrame([(v,) for v in set(seeds)], "vertex_id long")
    rows = regrow_labels(frame, graph, seed_rows, ROUNDS, work_dir(spark, "regrow")).collect()
    got = {row.vertex_id: (row.old_label, row.label, row.depth) for row in rows}
    assert len(got) == len(rows)
    assert got == {v: (old.get(v, (None,))[0], *want.get(v, (None, None))) for v in old.keys() | want.keys() if old.get(v) != want.get(v)}


def test_links_to_vertices_are_found_without_moving_others(spark, scratch):
    lists = spark.createDataFrame([(1, [2, 3], None), (2, [3], None), (3, [], None)], "vertex_id long, targets array<long>, updated_at timestamp")
    graph = edits.WeeklyGraph(edits.base_table(lists), scratch).edits_of(2900)
    rows = sorted(map(tuple, graph.links_by_target.collect()))
    assert rows == sorted(map(tuple, graph.links.collect())) == [(1, 2, True), (1, 3, True), (2, 3, True)]
    for links, end in ((graph.links, "src"), (graph.links_by_target, "dst")):
        assert "Exchange" not in links.groupBy(end).count()._jdf.queryExecution().executedPlan().toString()


def test_weekly_moves_lead_to_the_partition_of_the_merged_graph(spark, small):
    moves = edits.weekly_repartition_job(spark, small).collect()
    assert len({(row.week, row.vertex_id) for row in moves}) == len(moves) > 0
    assert all(row.week.weekday() == 0 and row.old_label != row.new_label for row in moves)
    state = {row.vertex_id: row.label for row in edits.label_partition(spark, small).collect()}
    for row in sorted(moves, key=lambda row: row.week):
        assert state.pop(row.vertex_id, None) == row.old_label
        if row.new_label is not None:
            state[row.vertex_id] = row.new_label
    want = edits._labels_after_merge(spark, small, "main", edits.LABEL_ROUNDS).collect()
    assert state == {row.vertex_id: row.label for row in want}
