"""Each query against its DuckDB reference statement over the same tables."""

import pytest

from orrery.plans import clustering, edits, files, graph, jobs, observations
from tests.compare import compare, duck

CASES = [
    (observations.valid_observations, observations.VALID_OBSERVATIONS_SQL),
    (observations.observation_rejects, observations.OBSERVATION_REJECTS_SQL),
    (observations.observation_quality_report, observations.OBSERVATION_QUALITY_REPORT_SQL),
    (clustering.point_centroid_distances, clustering.POINT_CENTROID_DISTANCES_SQL),
    (clustering.assign_nearest_query, clustering.ASSIGN_NEAREST_SQL),
    (clustering.kmeans_step_query, clustering.KMEANS_STEP_SQL),
    (clustering.cluster_partials_by_source, clustering.CLUSTER_PARTIALS_BY_SOURCE_SQL),
    (clustering.kmeans_iterate, clustering.KMEANS_ITERATE_SQL),
    (clustering.kmeans_objective, clustering.KMEANS_OBJECTIVE_SQL),
    (clustering.cluster_spread, clustering.CLUSTER_SPREAD_SQL),
    (clustering.farthest_points_per_cluster, clustering.FARTHEST_POINTS_PER_CLUSTER_SQL),
    (clustering.boundary_points, clustering.BOUNDARY_POINTS_SQL),
    (clustering.cluster_counts_by_day, clustering.CLUSTER_COUNTS_BY_DAY_SQL),
    (clustering.empty_clusters, clustering.EMPTY_CLUSTERS_SQL),
    (graph.edge_list, graph.EDGE_LIST_SQL),
    (graph.vertex_degrees, graph.VERTEX_DEGREES_SQL),
    (graph.dangling_targets, graph.DANGLING_TARGETS_SQL),
    (graph.top_in_degree, graph.TOP_IN_DEGREE_SQL),
    (graph.bfs_partition, graph.BFS_PARTITION_SQL),
    (graph.bfs_cluster_sizes, graph.BFS_CLUSTER_SIZES_SQL),
    (graph.bfs_depth_histogram, graph.BFS_DEPTH_HISTOGRAM_SQL),
    (graph.label_partition, graph.LABEL_PARTITION_SQL),
    (graph.label_cluster_sizes, graph.LABEL_CLUSTER_SIZES_SQL),
    (edits.link_change_rejects, edits.LINK_CHANGE_REJECTS_SQL),
    (edits.adjacency_merge, edits.ADJACENCY_MERGE_SQL),
    (edits.adjacency_as_of, edits.ADJACENCY_AS_OF_SQL),
    (files.read_point_lines, files.READ_POINT_LINES_SQL),
    (files.point_line_rejects, files.POINT_LINE_REJECTS_SQL),
    (files.point_file_summary, files.POINT_FILE_SUMMARY_SQL),
    (files.read_centroid_lines, files.READ_CENTROID_LINES_SQL),
    (files.read_adjacency_lines, files.READ_ADJACENCY_LINES_SQL),
    (files.adjacency_line_rejects, files.ADJACENCY_LINE_REJECTS_SQL),
    (files.graph_file_summary, files.GRAPH_FILE_SUMMARY_SQL),
    (files.first_n_seeds, files.FIRST_N_SEEDS_SQL),
    (jobs.kmeans_step_job, jobs.KMEANS_STEP_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small, query, sql):
    assert compare(query(spark, small), duck(small), sql) == []


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert compare(query(spark, odd), duck(odd), sql) == []
