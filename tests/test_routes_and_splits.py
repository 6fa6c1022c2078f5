"""Agreement of clusterings, routes from seeds, random seeds and graphs split into files, against plain Python."""

import collections
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from orrery.operators.agreement import clustering_agreement
from orrery.operators.graph import grow_labels, random_vertices, seed_paths, split_adjacency
from orrery.plans import clustering, graph, jobs
from orrery.sources.tables import read_table
from orrery.sources.textfiles import read_adjacency


def test_agreement_counts_every_pair(spark):
    rng = random.Random(1)
    rows = [[rng.randrange(3), rng.randrange(3), 7, i] for i in range(60)]
    rows += [[row[0], *row[1:]] for row in rows[:20]]
    found = {(r.a, r.b): r.agreement for r in clustering_agreement(spark.createDataFrame([(r,) for r in rows], "clusters array<int>")).collect()}
    pairs = list(itertools.combinations(rows, 2))
    assert found == {(a, b): pytest.approx(sum((p[a] == q[a]) == (p[b] == q[b]) for p, q in pairs) / len(pairs))
                     for a, b in itertools.combinations(range(4), 2)}


def test_agreement_does_not_depend_on_cluster_numbers_or_overflow(spark):
    halves = spark.range(8).select(F.array((F.col("id") % 2), 5 - F.col("id") % 2).alias("clusters"))
    assert clustering_agreement(halves).collect()[0].agreement == 1
    assert clustering_agreement(halves.limit(1)).count() == 0


def test_start_set_agreement(spark, small):
    rows = {(r.set_a, r.set_b): r.agreement for r in clustering.start_set_agreement(spark, small).collect()}
    names = sorted({name for pair in rows for name in pair})
    assert sorted(rows) == list(itertools.combinations(names, 2)) and len(names) == 4
    sets = {name: dict(clustering.final_assignments(spark, small, name).select("obs_id", "cid").collect()) for name in names[:2]}
    ids = sorted(sets[names[0]])
    table = collections.Counter((sets[names[0]][i], sets[names[1]][i]) for i in ids)
    together = lambda counts: sum(n * (n - 1) // 2 for n in counts.values())
    left, right = (collections.Counter() for _ in range(2))
    for (a, b), n in table.items():
        left[a] += n
        right[b] += n
    total = len(ids) * (len(ids) - 1) // 2
    assert rows[names[0], names[1]] == pytest.approx((total + 2 * together(table) - together(left) - together(right)) / total, rel=1e-12)


def test_paths_lead_back_to_the_nearest_seed(spark, small):
    targets = collections.defaultdict(set)
    for row in read_table(spark, small, "adjacency").collect():
        targets[row.vertex_id].update(row.targets or [])
    state = {r.vertex_id: r for r in graph.bfs_partition(spark, small).collect() if r.label != -1}
    paths = {r.vertex_id: r for r in graph.nearest_seed_paths(spark, small).collect()}
    assert paths.keys() == state.keys()
    before = collections.defaultdict(list)
    for source, listed in targets.items():
        for target in listed:
            if source in state and target in state and state[source].label == state[target].label and state[source].depth + 1 == state[target].depth:
                before[target].append(source)
    for vertex, row in paths.items():
        assert row.label == state[vertex].label == row.path[0] and row.path[-1] == vertex
        assert len(set(row.path)) == len(row.path) == state[vertex].depth + 1
        if len(row.path) > 1:
            assert row.path[:-1] == paths[min(before[vertex])].path


def test_paths_through_a_hub(spark, scratch):
    """A hub whose edges lie in several parts passes its route on to every target."""
    rows = [(1, [2, 2, 1]), (2, list(range(10, 400))), (3, [2]), (10, None)]
    adjacency = spark.createDataFrame(rows, "vertex_id long, targets array<long>")
    edges = split_adjacency(adjacency, f"{scratch}/edges")
    seeds = spark.createDataFrame([(1,), (3,)], "vertex_id long")
    labelled = grow_labels(spark, edges, seeds, None, "min", f"{scratch}/grow").labelled
    paths = {r.vertex_id: r.path for r in seed_paths(spark, edges, labelled, scratch).collect()}
    assert paths == {1: [1], 2: [1, 2], 3: [3]} | {i: [1, 2, i] for i in range(10, 400)}
    assert seed_paths(spark, edges, labelled.where("false"), f"{scratch}/none").count() == 0


def test_random_vertices_have_equal_chances(spark):
    """Ids that are declared fifty times are drawn no more often than others."""
    vertices = spark.createDataFrame([(i,) for i in range(-5, 21) for _ in range(50 if i % 2 else 1)], "vertex_id long")
    drawn = collections.Counter()
    for seed in range(60):
        draw = sorted(r.vertex_id for r in random_vertices(vertices, 10, seed).collect())
        assert len(set(draw)) == 10 and draw[0] > 0
        drawn.update(draw)
    assert draw == sorted(r.vertex_id for r in random_vertices(vertices.repartition(5), 10, 59).collect())
    assert len(random_vertices(vertices, 99, 0).collect()) == 20
    assert all(12 <= drawn[i] <= 48 for i in range(1, 21))  # 30 expected, standard deviation 3.9


def test_random_seed_partition(spark, small, scratch):
    found = {r.vertex_id: (r.label, r.depth) for r in jobs.random_seed_partition_job(spark, small, k=6, out_dir=f"{scratch}/a").collect()}
    seeds = {vertex for vertex, (_, depth) in found.items() if depth == 0}
    assert len(seeds) == 6 and all(found[seed][0] == seed for seed in seeds)
    targets = collections.defaultdict(set)
    for row in spark.read.parquet(f"{scratch}/a/accepted").collect():
        targets[row.vertex_id].update(row.targets)
    expected, frontier = {seed: (seed, 0) for seed in seeds}, seeds
    for depth in range(1, 9):
        reached = collections.defaultdict(list)
        for source in frontier:
            for target in targets[source] - expected.keys():
                reached[target].append(expected[source][0])
        expected |= {target: (min(labels), depth) for target, labels in reached.items()}
        frontier = {target for target in reached if expected[target][0] > 0}
    assert found == {vertex: (-1, None) for vertex in targets} | expected
    sizes = collections.Counter(label for label, _ in found.values())
    lines = [r.value for r in spark.read.text(f"{scratch}/a/sizes.txt").collect()]
    assert sorted(lines) == sorted(f"{label}\t{size}" for label, size in sizes.items())


def test_split_graph_reads_back(spark, scratch):
    """Two made-up files with a repeated vertex, an undeclared neighbour and a bad line."""
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/one.txt", "w") as file:
        file.write("".join(f"{i},{i + 1},{i + 1},{i}\n" for i in range(1, 40)) + "7,99,1\noops\n")
    with open(f"{scratch}/in/two.txt", "w") as file:
        file.write("100,101\n101,100,3\n102\n500,501\n501\n502\n503\n")
    rows = jobs.split_graph_files(spark, f"{scratch}/in", f"{scratch}/out", file_vertices=2).collect()
    found = {r.vertex_id: r for r in rows}
    assert len(found) == len(rows) == 46
    labels = {vertex: row.label for vertex, row in found.items()}
    targets = {i: {i, i + 1} for i in range(1, 40)} | {100: {101}, 101: {100, 3}, 500: {501}} | dict.fromkeys((102, 501, 502, 503), set())
    targets[7] |= {99, 1}
    for vertex, row in found.items():
        inside = sorted(t for t in targets[vertex] if t in labels and labels[t] == row.label)
        assert (row.inside, row.outside) == (inside, sorted(targets[vertex] - set(inside)))
    assert -1 in labels.values()
    for label in set(labels.values()):
        folder = f"{scratch}/out/clusters/label={label}"
        back = {r.vertex_id: sorted(r.targets) for r in read_adjacency(spark, folder).collect()}
        assert back == {vertex: row.inside for vertex, row in found.items() if row.label == label}
    large = max(collections.Counter(labels.values()).items(), key=lambda item: item[1])[0]
    assert len([name for name in os.listdir(f"{scratch}/out/clusters/label={large}") if name.endswith(".txt")]) > 1
    assert [r.line for r in spark.read.parquet(f"{scratch}/out/rejects").collect()] == ["oops"]
