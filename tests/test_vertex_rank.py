"""Vertex ranks against the solution of their linear equations."""

import numpy as np

from orrery.operators.rank import rank_vertices
from orrery.plans import graph
from orrery.sources.tables import read_table


def solved(vertices, links, damping=0.85):
    number, n = {v: i for i, v in enumerate(vertices)}, len(vertices)
    moves = np.zeros((n, n))
    for source, target in links:
        moves[number[target], number[source]] = 1
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    return dict(zip(vertices, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def test_ranks_solve_their_equations(spark, small):
    rows = read_table(spark, small, "adjacency").collect()
    vertices = sorted({r.vertex_id for r in rows})
    links = {(r.vertex_id, t) for r in rows for t in r.targets or [] if t != r.vertex_id} & {(a, b) for a in vertices for b in vertices}
    expected, found = solved(vertices, links), {r.vertex_id: r.rank for r in graph.vertex_rank(spark, small).collect()}
    assert found.keys() == expected.keys()
    assert max(abs(found[v] - rank) / rank for v, rank in expected.items()) < 0.001
    assert abs(sum(found.values()) - 1) < 0.001


def test_slowly_mixing_ring_and_empty_graph(spark, scratch):
    """A long ring with one way out mixes slowly, and its last vertex has no link."""
    links = [(i, (i + 1) % 30) for i in range(30)] + [(0, 30)]
    found = rank_vertices(spark.range(31).withColumnRenamed("id", "vertex_id"), spark.createDataFrame(links, "src long, dst long"), f"{scratch}/ring")
    expected = solved(range(31), links)
    assert all(abs(r.rank - expected[r.vertex_id]) < 0.001 * expected[r.vertex_id] for r in found.collect())
    none = spark.createDataFrame([], "src long, dst long")
    assert rank_vertices(none.selectExpr("src as vertex_id"), none, f"{scratch}/none").count() == 0


def test_many_blocks_and_links_to_unknown_ids(spark, scratch):
    """Ranks do not depend on how vertices are dealt into blocks; vertex 0 is a hub."""
    rng = np.random.default_rng(5)
    links = {(int(a), int(b)) for a, b in rng.integers(0, 200, (900, 2)) if a != b and a % 7} | {(i, 0) for i in range(1, 200) if i % 7}
    frame = spark.createDataFrame([*links, (1, 999), (999, 1)], "src long, dst long")
    expected = solved(range(200), links)
    found = rank_vertices(spark.range(200).withColumnRenamed("id", "vertex_id"), frame, f"{scratch}/blocks", block=16).collect()
    assert len(found) == 200
    assert all(abs(r.rank - expected[r.vertex_id]) < 0.001 * expected[r.vertex_id] for r in found)
