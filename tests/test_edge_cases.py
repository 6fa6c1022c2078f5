"""Hand-made inputs: ties, duplicate and far centroids, empty clusters, dirty lines, tiny graphs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.operators.kmeans import kmeans_step, kmeans_step_combined
from orrery.operators.nearest import CentroidSet, assign_nearest, nearest_sql
from orrery.plans.graph import TypedGraph, bfs_labels, bfs_state, label_growth, label_state
from orrery.plans import jobs
from orrery.sources.lines import centroid_lists, classify_graph_lines, classify_point_lines

TIE_CENTROIDS = CentroidSet(np.array([0, 1, 2, 3]), np.array([0.0, 4.0, 4.0, 100.0]), np.array([0.0, 0.0, 0.0, 100.0]))


def tie_points(spark):
    return spark.createDataFrame([(0.0, 0.0), (1.0, 3.0), (2.0, 0.0), (5.0, 0.0), (5.0, 2.0)], "x double, y double")


def test_step_breaks_ties_to_lowest_cid_and_drops_empty(spark):
    rows = sorted(tuple(r) for r in kmeans_step(tie_points(spark), TIE_CENTROIDS).collect())
    assert rows == [(0, 1.0, 1.0, 3), (1, 5.0, 1.0, 2)]


def test_combined_step_equals_plain_step(spark):
    pts = tie_points(spark).withColumn("batch", (F.col("x") > 1).cast("int"))
    partials, merged = kmeans_step_combined(pts, TIE_CENTROIDS, ["batch"])
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, kmeans_step(pts, TIE_CENTROIDS).collect()))
    assert partials.count() == 3


def test_arrow_assignment_equals_sql_twin(spark):
    pts = tie_points(spark)
    a = sorted(map(tuple, assign_nearest(pts, TIE_CENTROIDS).collect()))
    b = sorted(map(tuple, nearest_sql(pts, TIE_CENTROIDS).collect()))
    assert a == b


def test_assignment_ignores_partitioning(spark):
    rng = np.random.default_rng(7)
    pts = spark.createDataFrame([(float(x), float(y)) for x, y in rng.integers(0, 20480, (500, 2)) / 1024],
                                "x double, y double")
    grid = CentroidSet(np.arange(16), np.repeat(np.arange(4) * 5.0 + 2.5, 4), np.tile(np.arange(4) * 5.0 + 2.5, 4))
    one = sorted(map(tuple, kmeans_step(pts.repartition(1), grid).collect()))
    many = sorted(map(tuple, kmeans_step(pts.repartition(7), grid).collect()))
    assert one == many


def test_unusable_points_get_no_cluster(spark):
    pts = spark.createDataFrame([(float("nan"), 1.0), (None, 1.0), (float("inf"), 0.0), (1.0, 1.0)],
                                "x double, y double")
    got = [r["cid"] for r in assign_nearest(pts, TIE_CENTROIDS).collect()]
    assert got == [None, None, None, 0]


def test_empty_centroid_set_is_rejected(spark):
    with pytest.raises(ValueError):
        kmeans_step(tie_points(spark), CentroidSet(np.array([]), np.array([]), np.array([])))


def test_point_line_classes(spark):
    # Made-up raw lines covering every kind of dirt the reader must handle.
    lines = [" 1.5 , 2\t", "3,4,extra", ".5,5.", "+1E+2,-3e-1\r", "7.25,", "1e400,2", "NaN,1",
             "Infinity,2", "x,y", "12.5;40.75", "1.5", "\xa0", "", "   \r", "3,5o"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r["line"]: (r["kind"], r["x"], r["y"]) for r in classify_point_lines(df).collect()}
    assert got[" 1.5 , 2\t"] == ("accepted", 1.5, 2.0)
    assert got["3,4,extra"] == ("accepted", 3.0, 4.0)
    assert got[".5,5."] == ("accepted", 0.5, 5.0)
    assert got["+1E+2,-3e-1\r"] == ("accepted", 100.0, -0.3)
    for bad in ["7.25,", "1e400,2", "NaN,1", "Infinity,2", "x,y", "12.5;40.75", "1.5", "\xa0", "3,5o"]:
        assert got[bad][0] == "rejected", bad
    assert got[""][0] == "blank" and got["   \r"][0] == "blank"


def test_graph_line_classes(spark):
    # Made-up adjacency lines with lone ids, trailing commas, padding and malformed fields.
    lines = ["5", "1,2,2,", " 3 , 4 ", "-5,+6", "1,,2", "7,+", "12-3,4", "9223372036854775808,1", "", ","]
    df = spark.createDataFrame([("g", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r["line"]: (r["kind"], r["vertex_id"], r["targets"]) for r in classify_graph_lines(df).collect()}
    assert got["5"] == ("accepted", 5, [])
    assert got["1,2,2,"] == ("accepted", 1, [2, 2])
    assert got[" 3 , 4 "] == ("accepted", 3, [4])
    assert got["-5,+6"] == ("accepted", -5, [6])
    for bad in ["1,,2", "7,+", "12-3,4", "9223372036854775808,1", ","]:
        assert got[bad][0] == "rejected", bad
    assert got[""][0] == "blank"


def test_centroid_lines_number_non_blank_lines_and_fail_on_bad_ones(spark):
    df = spark.createDataFrame([("s", 1, "1,2"), ("s", 2, ""), ("s", 3, " 3 , 4 "), ("s", 4, "5,6,")],
                               "set_name string, line_no int, line string")
    assert sorted(map(tuple, centroid_lists(df).collect())) == [("s", 0, 1.0, 2.0), ("s", 1, 3.0, 4.0), ("s", 2, 5.0, 6.0)]
    bad = spark.createDataFrame([("s", 1, "1,2"), ("s", 2, "oops")], "set_name string, line_no int, line string")
    with pytest.raises(ValueError):
        centroid_lists(bad)


SMALL_GRAPH = [(1, [3, 3, 1]), (2, [3, 4]), (0, [6]), (3, [5, 9]), (4, [1]), (5, []), (6, [])]


def small_graph(spark, scratch):
    adj = spark.createDataFrame(SMALL_GRAPH, "vertex_id bigint, targets array<bigint>")
    seeds = spark.createDataFrame([(1,), (2,), (0,)], "vertex_id bigint")
    return TypedGraph(spark, adj, scratch), seeds


def test_bfs_small_graph(spark, scratch):
    g, seeds = small_graph(spark, scratch)
    got = {r["vertex_id"]: r["label"] for r in bfs_state(g, bfs_labels(g, seeds).labelled).collect()}
    assert got == {1: 1, 3: 1, 5: 1, 9: 1, 2: 2, 4: 2, 0: -1, 6: -1}


def test_label_propagation_small_graph(spark, scratch):
    g, seeds = small_graph(spark, scratch)
    got = {r["vertex_id"]: r["label"] for r in label_state(g, label_growth(g, seeds).labelled).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: -1}


def test_graph_jobs_on_raw_lines(spark, scratch):
    lines = ["1,3,3,1", "2,3,4", "0,6", "3,5,9", "4,1", "5", "6"]
    folder = os.path.join(scratch, "data")
    (spark.createDataFrame([("g.txt", i + 1, t) for i, t in enumerate(lines)],
                           "file_name string, line_no bigint, line string")
     .write.parquet(os.path.join(folder, "graph_lines.parquet")))
    bfs = {r["label"]: r["size"] for r in jobs.bfs_partition_job(spark, folder, seeds_per_file=3,
                                                                  out_dir=os.path.join(scratch, "b")).collect()}
    assert bfs == {1: 4, 2: 2, -1: 2}
    lab = {r["label"]: r["size"] for r in jobs.label_partition_job(spark, folder, seeds_per_file=3,
                                                                    out_dir=os.path.join(scratch, "l")).collect()}
    assert lab == {0: 1, 1: 1, 2: 4, -1: 1}
    text = spark.read.text(os.path.join(scratch, "b", "sizes.txt")).collect()
    assert [r.value for r in text] == ["-1\t2", "1\t4", "2\t2"]


def test_all_distances_in_bounded_chunks(spark, monkeypatch):
    from orrery.operators import nearest

    points = {1: (0.0, 0.0), 2: (3.0, 4.0), 3: (-1.5, 2.25), 4: (1e6, -1e6), 5: (3.0, 4.0)}
    centroids = {2: (0.0, 0.0), 0: (1.0, 1.0), 1: (3.0, 4.0)}
    pts = spark.createDataFrame([(i, *p) for i, p in points.items()], "obs_id long, x double, y double")
    cs = CentroidSet.from_rows([(c, *p) for c, p in centroids.items()])
    monkeypatch.setattr(nearest, "MATRIX_CELLS", 4)
    got = {(r.obs_id, r.cid): r.dist for r in nearest.distances_to_all(pts, cs, ["obs_id"]).collect()}
    assert got == {(i, c): pytest.approx(np.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2), rel=1e-15)
                   for i, p in points.items() for c, q in centroids.items()}


def test_hub_edges_are_spread_and_never_shuffled(spark, scratch):
    from orrery.operators.graph import expand, split_edges

    # vertex 0 points at everyone, and everyone points at vertex 1
    edges = [(0, i) for i in range(2, 4000)] + [(i, 1) for i in range(2, 4000)]
    split = split_edges(spark.createDataFrame(edges, "src long, dst long"), f"{scratch}/edges", part_edges=300)
    assert split.hubs.collect() == [(0, 14)]
    files = (split.edges.where("src = 0").groupBy("_metadata.file_name").count()).collect()
    assert len(files) > 3
    frontier = spark.createDataFrame([(i, i) for i in range(3000)], "vertex_id long, label long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        offers = expand(frontier, split, "max")
        plan = offers._jdf.queryExecution().executedPlan().toString()
        got = {r.vertex_id: r.label for r in offers.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == {i: 0 for i in range(2, 4000)} | {1: 2999}
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    # the bucketed edges are sorted for the join where they lie
    assert "Filter" in lines[scan - 1] and "Sort" in lines[scan - 2]


def test_readings_are_valid_or_rejected_once(spark, odd, scratch):
    from orrery.plans.observations import valid_observations

    valid_observations(spark, odd, scratch)
    parts = [spark.read.parquet(f"{scratch}/{name}").select("obs_id") for name in ("valid", "rejects")]
    every = spark.read.parquet(f"{odd}/observations.parquet").select("obs_id").distinct()
    both = parts[0].unionByName(parts[1])
    assert both.count() == every.count() == both.distinct().count()
    assert every.join(both, "obs_id", "left_anti").isEmpty()


def test_large_station_runs_in_several_parts(spark, small):
    from orrery.plans.clustering import kmeans_per_source

    whole = {(r.source, r.cid): r for r in kmeans_per_source(spark, small, steps=2).collect()}
    parted = {(r.source, r.cid): r for r in kmeans_per_source(spark, small, steps=2, part_points=50).collect()}
    assert set(whole) == set(parted)
    assert all(parted[key].n == row.n and parted[key].cx == pytest.approx(row.cx) for key, row in whole.items())
