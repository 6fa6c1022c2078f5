"""Laws that have no single SQL statement: restarts, batching, bounds of the approximate queries."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from orrery.plans import clustering, edits, files, graph, jobs, observations
from orrery.plans.clustering import load_centroids
from orrery.sources.tables import table_path
from orrery.streaming.assign import start_assign_stream
from orrery.streaming.common import run_until_drained, table_stream
from orrery.streaming.ingest import start_point_ingest_stream
from orrery.streaming.merge import start_edit_merge_stream
from orrery.streaming.partials import current_partials, start_partials_stream
from orrery.plans.edits import VertexTable, base_table, edited_vertices, present
from orrery.sources.tables import read_table


def rows(df, cols=None):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


def split_table(spark, folder, name, out, parts, order, only=None):
    """Write a table as ``parts`` single files in ``order`` so a stream sees several batches."""
    import pyarrow.parquet as pq

    os.makedirs(out, exist_ok=True)
    pdf = pq.read_table(table_path(folder, name)).sort_by(
        [(c[:-5], "descending") if c.endswith(" DESC") else (c, "ascending") for c in order])
    size = math.ceil(pdf.num_rows / parts)
    for p in range(parts):
        if only is None or p in only:
            pq.write_table(pdf.slice(p * size, size), f"{out}/part-{p}.parquet")


def test_kmeans_resume_equals_unbroken_run(spark, small, scratch):
    whole = rows(jobs.kmeans_iterate_job(spark, small, out_dir=f"{scratch}/whole"))
    for stop in (1, 3, 4):
        out = f"{scratch}/stop{stop}"
        jobs.kmeans_iterate_resumable(spark, small, out_dir=out, max_new_steps=stop)
        # a half-written next step: data files but no commit marker
        os.makedirs(f"{out}/steps/step={stop + 1}")
        open(f"{out}/steps/step={stop + 1}/part-0.parquet", "w").close()
        assert rows(jobs.kmeans_iterate_resumable(spark, small, out_dir=out)) == whole


def test_kmeans_iterate_job_matches_fixed_run_history(spark, small, scratch):
    hist = clustering.kmeans_step_history(spark, small, out_dir=f"{scratch}/h")
    last = rows(hist.where(F.col("step") == 5).drop("step"))
    assert last == rows(clustering.kmeans_iterate(spark, small))


def test_bfs_resume_equals_unbroken_run(spark, small, scratch):
    whole = rows(jobs.bfs_partition_job(spark, small, out_dir=f"{scratch}/whole"))
    out = f"{scratch}/stopped"
    jobs.bfs_partition_resumable(spark, small, out_dir=out, max_new_rounds=3)
    assert rows(jobs.bfs_partition_resumable(spark, small, out_dir=out)) == whole
    for r in range(9):
        a = jobs.round_state(spark, f"{scratch}/whole", r)
        b = jobs.round_state(spark, out, r)
        assert rows(a) == rows(b)


def test_bfs_job_states_equal_typed_graph_states(spark, small, scratch):
    from orrery.sources.lines import accepted_adjacency, first_lines

    jobs.bfs_partition_job(spark, small, out_dir=f"{scratch}/job").collect()
    acc = accepted_adjacency(read_table(spark, small, "graph_lines"))
    g = graph.TypedGraph(spark, acc.select("vertex_id", "targets"), f"{scratch}/typed")
    labelled = graph.bfs_labels(g, first_lines(acc, 10).select("vertex_id"), 8).labelled
    cols = ["vertex_id", "label", "depth"]
    for r in range(9):
        want = rows(graph.bfs_state(g, labelled.where(F.col("depth") <= r)), cols)
        assert rows(jobs.round_state(spark, f"{scratch}/job", r), cols) == want


def test_round_states_end_with_partition(spark, small):
    states = graph.bfs_round_states(spark, small)
    final = rows(states.where(F.col("round") == 8).drop("round"))
    assert final == rows(graph.bfs_partition(spark, small))


def test_seed_reach_agrees_within_eight_rounds(spark, small):
    full = graph.seed_reach_full(spark, small).where(F.col("depth") <= 8)
    part = graph.bfs_partition(spark, small).where(F.col("depth").isNotNull())
    assert rows(full) == rows(part)


def test_partials_by_source_sum_to_step(spark, small):
    p = clustering.cluster_partials_by_source(spark, small)
    merged = p.groupBy("cid").agg((F.sum("sum_x") / F.sum("n")).alias("cx"), (F.sum("sum_y") / F.sum("n")).alias("cy"),
                                  F.sum("n").alias("n"))
    assert rows(merged) == rows(clustering.kmeans_step_query(spark, small), ["cid", "cx", "cy", "n"])


def test_objective_never_rises(spark, small):
    sse = [r["sse"] for r in clustering.kmeans_objective_by_step(spark, small).orderBy("step").collect()]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(sse, sse[1:]))


def test_converged_run_is_a_fixed_point(spark, small):
    conv = clustering.kmeans_converge(spark, small, max_steps=100)
    steps = conv.first()["steps"]
    if steps < 100:
        from orrery.operators.kmeans import kmeans_step
        from orrery.operators.nearest import CentroidSet
        cs = CentroidSet.from_frame(conv)
        again = rows(kmeans_step(clustering.load_points(spark, small), cs))
        assert again == rows(conv.drop("steps"))


def test_stream_assign_survives_restart_and_batching(spark, small, scratch):
    live = f"{scratch}/obs"
    cs = load_centroids(spark, small)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    order = ["ingest_time", "obs_id"]
    # the first run sees two of four files; the restarted run picks up the rest
    split_table(spark, small, "observations", live, 4, order, only={0, 1})
    run_until_drained(start_assign_stream(table_stream(spark, live, 1), cs, out, ck))
    split_table(spark, small, "observations", live, 4, order, only={2, 3})
    run_until_drained(start_assign_stream(table_stream(spark, live, 1), cs, out, ck))
    got = spark.read.parquet(f"{out}/assigned")
    expect = clustering.assign_nearest_query(spark, small).join(
        observations.valid_observations(spark, small).select("obs_id", "event_time"), "obs_id")
    cols = ["obs_id", "cid", "dist", "event_time"]
    assert rows(got, cols) == rows(expect, cols)


def test_stream_partials_equal_step_after_a_restart(spark, small, scratch):
    src, table = f"{scratch}/obs", f"{scratch}/state"
    cs = load_centroids(spark, small)
    for files_seen in ({0}, {1, 2}):
        split_table(spark, small, "observations", src, 3, ["ingest_time", "obs_id"], only=files_seen)
        run_until_drained(start_partials_stream(table_stream(spark, src, 1), cs, table, f"{scratch}/ck"))
    got = current_partials(spark, table)
    assert rows(got, ["cid", "cx", "cy", "n"]) == rows(clustering.kmeans_step_query(spark, small), ["cid", "cx", "cy", "n"])


def test_stream_merge_equals_batch_merge_in_any_order_and_over_a_restart(spark, small, scratch):
    src, rejects = f"{scratch}/edits", f"{scratch}/rejects"
    VertexTable(spark, f"{scratch}/table").commit(base_table(read_table(spark, small, "adjacency")))
    expect = rows(edits.adjacency_merge(spark, small))
    for files_seen in ({0}, {1, 2}):
        # newest edits first, so late arrivals must not undo newer ones
        split_table(spark, small, "link_changes", src, 3, ["changed_at DESC", "change_id"], only=files_seen)
        table = VertexTable(spark, f"{scratch}/table")
        run_until_drained(start_edit_merge_stream(table_stream(spark, src, 1), table, rejects, f"{scratch}/ck"))
    assert rows(present(table.current())) == expect
    # a replayed batch
    table.merge(edited_vertices(spark.read.parquet(f"{src}/part-2.parquet")))
    assert rows(present(table.current())) == expect
    # a repeated edit may arrive in several batches
    assert set(rows(spark.read.parquet(rejects).drop("batch"))) == set(rows(edits.link_change_rejects(spark, small)))


def test_stream_ingest_equals_reader(spark, small, scratch):
    src = f"{scratch}/lines"
    split_table(spark, small, "point_lines", src, 3, ["file_time", "file_name", "line_no"])
    run_until_drained(start_point_ingest_stream(table_stream(spark, src, 1), f"{scratch}/out", f"{scratch}/ck"))
    got = spark.read.parquet(f"{scratch}/out/points")
    expect = files.read_point_lines(spark, small).join(
        read_table(spark, small, "point_lines").select("file_name", "line_no", "file_time"), ["file_name", "line_no"])
    cols = ["file_name", "line_no", "x", "y", "file_time"]
    assert rows(got, cols) == rows(expect, cols)


def _counts_by_window(df):
    return {(r["window_start"], r["cid"]): r["n"] for r in
            df.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "cid")
            .agg(F.count(F.lit(1)).alias("n")).collect()}


def test_windows_close_once_over_batches_and_a_restart(spark, small, scratch):
    from orrery.streaming.windows import start_window_counts_stream, window_counts

    cs = load_centroids(spark, small)
    src, root, ck = f"{scratch}/obs", f"{scratch}/counts", f"{scratch}/ck"
    for files_seen in ({0, 1}, {2, 3}):
        split_table(spark, small, "observations", src, 4, ["ingest_time", "obs_id"], only=files_seen)
        run_until_drained(start_window_counts_stream(spark, table_stream(spark, src, 1), cs, root, ck))
    counted = window_counts(spark, root, ck).collect()
    got = {(r["window_start"], r["cid"]): r["n"] for r in counted}
    assert len(got) == len(counted)
    usable = (clustering.assign_nearest_query(spark, small)
              .join(observations.valid_observations(spark, small).select("obs_id", "event_time", "ingest_time"), "obs_id"))
    every = _counts_by_window(usable)
    # readings delivered within an hour of their time are never late
    on_time = _counts_by_window(usable.where(F.col("ingest_time") < F.col("event_time") + F.expr("INTERVAL 1 HOUR")))
    assert set(on_time) <= set(got) <= set(every)
    assert all(on_time.get(key, 0) <= n <= every[key] for key, n in got.items())


def test_merging_the_same_edits_again_changes_nothing(spark, small, scratch):
    once = rows(edits.adjacency_merge(spark, small, out_dir=scratch))
    assert rows(edits.adjacency_merge(spark, small, out_dir=scratch)) == once
    assert once == rows(edits.merged_graph(spark, small))


def folder_size(path):
    return sum(os.path.getsize(os.path.join(top, name)) for top, _, names in os.walk(path) for name in names)


def test_a_merge_writes_in_proportion_to_its_edits(spark, medium, scratch):
    table = VertexTable(spark, scratch, most_changes=3)
    table.commit(base_table(read_table(spark, medium, "adjacency")))
    expected, before = {r["vertex_id"]: r["targets"] for r in table.current().collect()}, folder_size(scratch)
    for vertex in sorted(expected)[:2]:
        edit = spark.sql(f"SELECT 1L change_id, {vertex}L vertex_id, ' Upsert ' op, array(9L, NULL, 7L, 9L) targets, now() changed_at")
        edits.merge_edits_into(table, edit)
        expected[vertex] = [7, 9]
    assert folder_size(scratch) - before < 10_000 < before
    # another session finds the layers, and enough of them become a new base
    again = VertexTable(spark, scratch, most_changes=3)
    assert {r["vertex_id"]: r["targets"] for r in again.current().collect()} == expected
    edits.merge_edits_into(again, edit.withColumn("op", F.lit("delete")).withColumn("change_id", F.lit(2).cast("long")))
    assert len(again.layers.bases()) == 2 and not again.layers.change_numbers()
    assert {r["vertex_id"] for r in present(again.current()).collect()} == expected.keys() - {vertex}


def test_a_half_written_merge_is_never_read(spark, small, scratch):
    table = VertexTable(spark, scratch)
    table.commit(base_table(read_table(spark, small, "adjacency")))
    whole = rows(table.current())
    os.makedirs(f"{scratch}/changes=1")
    assert rows(table.current()) == whole
    edits.merge_edits_into(table, read_table(spark, small, "link_changes"))
    assert rows(present(table.current())) == rows(edits.merged_graph(spark, small))


def test_history_holds_the_graph_of_every_moment(spark, small, scratch):
    history = edits.adjacency_history(spark, small, scratch).persist()
    for moment in ("2026-01-01 00:00:00+00:00", "2026-01-20 12:00:00+00:00", "2026-02-15 00:00:00+00:00", "2027-01-01 00:00:00+00:00"):
        then = F.lit(moment).cast("timestamp")
        at = history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= then)) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
        as_of = edits.adjacency_as_of(spark, small, moment).withColumnRenamed("last_change_id", "change_id")
        assert rows(at, ["vertex_id", "targets", "change_id"]) == rows(as_of, ["vertex_id", "targets", "change_id"])
    numbers = history.groupBy("vertex_id").agg(F.max("version").alias("last"), F.count("*").alias("n"), F.count_distinct("version").alias("kinds"))
    assert numbers.where("last != n or kinds != n").isEmpty() and not numbers.where("n > 2").isEmpty()


def test_history_takes_edits_in_any_order(spark, small, scratch):
    whole = rows(edits.adjacency_history(spark, small), ["vertex_id", "version"])
    changes = read_table(spark, small, "link_changes")
    history = edits.VertexHistory(spark, scratch)
    history.start(base_table(read_table(spark, small, "adjacency")))
    late = changes.where("change_id % 3 = 0")
    for batch in (changes.where("change_id % 3 != 0"), late, late):
        history.merge(edited_vertices(batch))
    assert rows(history.current(), ["vertex_id", "version"]) == whole
    assert history.current().exceptAll(edits.adjacency_history(spark, small)).isEmpty()


def test_moves_turn_old_clusters_into_new_ones(spark, small):
    moves = edits.repartition_moves(spark, small).collect()
    sizes = {r["label"]: r["size"] for r in graph.label_cluster_sizes(spark, small).collect()}
    assert moves and all(m["old_label"] != m["new_label"] for m in moves)
    for m in moves:
        for label, change in ((m["old_label"], -1), (m["new_label"], 1)):
            if label is not None:
                sizes[label] = sizes.get(label, 0) + change
    want = {r["label"]: r["size"] for r in edits.partition_after_merge(spark, small).collect()}
    assert {label: n for label, n in sizes.items() if n} == want


def test_hypot_step_equals_plain_step_where_no_point_differs(spark, small):
    got = clustering.kmeans_step_hypot(spark, small)
    assert got.where("differs > 0").isEmpty()
    assert rows(got.drop("differs")) == rows(clustering.kmeans_step_query(spark, small))


def test_sample_is_seeded_and_within_bounds(spark, medium):
    a = rows(observations.sample_observations(spark, medium, seed=5), ["obs_id"])
    b = rows(observations.sample_observations(spark, medium, seed=5), ["obs_id"])
    n = observations.valid_observations(spark, medium).count()
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_heavy_hitters_bounds(spark, medium):
    got = {r["vertex_id"]: r["est_entries"] for r in graph.approx_in_degree_heavy_hitters(spark, medium).collect()}
    con = duckdb.connect()
    counts = dict(con.execute(f"SELECT t, count(*) FROM (SELECT unnest(targets) t FROM "
                              f"read_parquet('{table_path(medium, 'adjacency')}')) WHERE t IS NOT NULL GROUP BY t").fetchall())
    total = sum(counts.values())
    for v, c in counts.items():
        if c >= 0.005 * total:
            assert v in got
        if c < 0.004 * total:
            assert v not in got
    for v, est in got.items():
        assert abs(est - counts[v]) <= 0.001 * total


def test_quantiles_within_rank_error(spark, small):
    q = {r["cid"]: r for r in clustering.approx_distance_quantiles(spark, small).collect()}
    dists = {}
    for r in clustering.assign_nearest_query(spark, small).collect():
        dists.setdefault(r["cid"], []).append(r["dist"])
    for cid, ds in dists.items():
        ds.sort()
        n = len(ds)
        assert q[cid]["n"] == n
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            lo, hi = max(1, math.floor((p - 0.01) * n)), min(n, math.ceil((p + 0.01) * n))
            assert ds[lo - 1] <= q[cid][col] <= ds[hi - 1]


def test_partition_by_start_set_totals(spark, small):
    sizes = graph.partition_by_start_set(spark, small)
    declared = read_table(spark, small, "adjacency").select("vertex_id").distinct().count()
    for r in sizes.groupBy("start_set").agg(F.sum("size").alias("t")).collect():
        assert r["t"] == declared
    main = rows(sizes.where(F.col("start_set") == "main").drop("start_set"))
    assert main == rows(graph.label_cluster_sizes(spark, small))


def _lloyd(xy, cid, cxy, steps):
    """Plain NumPy Lloyd steps: nearest by root of squares, lowest cid on ties, empty clusters dropped."""
    import numpy as np

    for _ in range(steps):
        d = np.sqrt(((xy[:, None, :] - cxy[None, :, :]) ** 2).sum(axis=2))
        j = np.argmin(d, axis=1)
        keep = np.unique(j)
        n = np.bincount(j, minlength=len(cid))[keep]
        cxy = np.stack([np.bincount(j, weights=xy[:, a], minlength=len(cid))[keep] / n for a in (0, 1)], axis=1)
        cid = cid[keep]
    return cid, cxy, n


def test_kmeans_per_source_equals_separate_runs(spark, small):
    import numpy as np
    import pandas as pd

    obs = pd.read_parquet(table_path(small, "observations"), columns=["obs_id", "source", "x", "y"])
    obs = obs[np.isfinite(obs["x"].astype(float)) & np.isfinite(obs["y"].astype(float))]
    obs = obs.drop_duplicates("obs_id")
    obs["source"] = obs["source"].str.strip().str.lower()
    start = load_centroids(spark, small, "grid_100")
    got = {(r["source"], r["cid"]): r for r in clustering.kmeans_per_source(spark, small).collect()}
    want = {}
    for station, part in obs.groupby("source"):
        cid, cxy, n = _lloyd(part[["x", "y"]].to_numpy(float), start.cid.copy(),
                             np.stack([start.cx, start.cy], axis=1), 5)
        for c, (x, y), k in zip(cid, cxy, n):
            want[(station, int(c))] = (x, y, int(k))
    assert set(got) == set(want)
    for key, (x, y, k) in want.items():
        r = got[key]
        assert r["n"] == k
        assert math.isclose(r["cx"], x, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["cy"], y, rel_tol=1e-9, abs_tol=1e-9)


def test_iterate_job_quarantine_equals_reject_query(spark, odd, scratch):
    jobs.kmeans_iterate_job(spark, odd, out_dir=f"{scratch}/job").collect()
    written = spark.read.parquet(f"{scratch}/job/rejects")
    cols = ["file_name", "line_no", "line", "reason"]
    assert rows(written, cols) == rows(files.point_line_rejects(spark, odd), cols)


def test_kmeans_iterate_hypot_equals_numpy_hypot_run(spark, small):
    import numpy as np
    import pandas as pd

    obs = pd.read_parquet(table_path(small, "observations"), columns=["obs_id", "x", "y"])
    obs = obs[np.isfinite(obs["x"].astype(float)) & np.isfinite(obs["y"].astype(float))].drop_duplicates("obs_id")
    xy = obs[["x", "y"]].to_numpy(float)
    start = load_centroids(spark, small, "grid_100")
    cid, cxy = start.cid.copy(), np.stack([start.cx, start.cy], axis=1)
    for _ in range(5):
        j = np.argmin(np.hypot(xy[:, None, 0] - cxy[None, :, 0], xy[:, None, 1] - cxy[None, :, 1]), axis=1)
        keep = np.unique(j)
        n = np.bincount(j, minlength=len(cid))[keep]
        cxy = np.stack([np.bincount(j, weights=xy[:, a], minlength=len(cid))[keep] / n for a in (0, 1)], axis=1)
        cid = cid[keep]
    got = {r["cid"]: r for r in clustering.kmeans_iterate_hypot(spark, small).collect()}
    assert sorted(got) == [int(c) for c in cid]
    for c, (x, y), k in zip(cid, cxy, n):
        r = got[int(c)]
        assert r["n"] == k
        assert math.isclose(r["cx"], x, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["cy"], y, rel_tol=1e-9, abs_tol=1e-9)


def _usable_points_frame(folder):
    import numpy as np
    import pandas as pd

    obs = pd.read_parquet(table_path(folder, "observations"), columns=["obs_id", "x", "y"])
    ok = np.isfinite(obs["x"].astype(float)) & np.isfinite(obs["y"].astype(float))
    return obs[ok].drop_duplicates("obs_id").reset_index(drop=True)


def _numpy_history(xy, start, steps):
    """Centroid lists (cid, positions) at step 0..steps, by plain NumPy Lloyd steps."""
    import numpy as np

    cid, cxy = start.cid.copy(), np.stack([start.cx, start.cy], axis=1)
    hist = [(cid, cxy)]
    for _ in range(steps):
        cid, cxy, _n = _lloyd(xy, cid, cxy, 1)
        hist.append((cid, cxy))
    return hist


def _nearest(xy, cid, cxy):
    import numpy as np

    d = np.sqrt(((xy[:, None, :] - cxy[None, :, :]) ** 2).sum(axis=2))
    j = np.argmin(d, axis=1)
    return cid[j], d[np.arange(len(xy)), j]


def test_moves_drift_and_final_assignments_equal_numpy_runs(spark, small):
    import numpy as np

    pts = _usable_points_frame(small)
    xy = pts[["x", "y"]].to_numpy(float)
    start = load_centroids(spark, small, "grid_100")
    hist = _numpy_history(xy, start, 5)
    labels = [_nearest(xy, c, p)[0] for c, p in hist]

    moves = {r["step"]: r for r in clustering.assignment_moves_by_step(spark, small).collect()}
    for s in range(1, 6):
        assert moves[s]["moved"] == int((labels[s] != labels[s - 1]).sum())
        assert moves[s]["clusters"] == len(np.unique(labels[s]))

    final_cid, final_xy = hist[-1]
    got = {r["obs_id"]: r for r in clustering.final_assignments(spark, small).collect()}
    want_cid, want_d = _nearest(xy, final_cid, final_xy)
    assert len(got) == len(pts)
    for oid, c, d in zip(pts["obs_id"], want_cid, want_d):
        assert got[int(oid)]["cid"] == int(c)
        assert math.isclose(got[int(oid)]["dist"], d, rel_tol=1e-9, abs_tol=1e-9)

    drift = {r["cid"]: r for r in clustering.centroid_drift(spark, small).collect()}
    final = {int(c): p for c, p in zip(final_cid, final_xy)}
    for c, x0, y0 in zip(start.cid, start.cx, start.cy):
        r = drift[int(c)]
        last = max([s for s in range(1, 6) if int(c) in set(hist[s][0].tolist())], default=0)
        assert r["last_step"] == last
        if int(c) in final:
            fx, fy = final[int(c)]
            assert math.isclose(r["cx"], fx, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r["shift"], math.hypot(fx - x0, fy - y0), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert r["cx"] is None and r["shift"] is None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merged_adjacency_equals_pandas_union(spark, request, which):
    import pandas as pd

    folder = request.getfixturevalue(which)
    adj = pd.read_parquet(table_path(folder, "adjacency"), columns=["vertex_id", "targets", "updated_at"])
    want = {}
    for vid, part in adj.groupby("vertex_id"):
        ts = set()
        for lst in part["targets"]:
            if lst is not None:
                ts.update(int(t) for t in lst if t is not None and not pd.isna(t))
        want[int(vid)] = (tuple(sorted(ts)), len(part))
    got = {r["vertex_id"]: (tuple(r["targets"]), r["rows"]) for r in graph.merged_adjacency(spark, folder).collect()}
    assert got == want
