"""Raw text files in and text lines out: exact round trips on files the tests write."""

import os

import numpy as np
from pyspark.sql import functions as F

from orrery.sources.textfiles import (
    read_adjacency,
    read_centroid_text,
    read_centroids,
    read_points,
    read_size_text,
    read_text_lines,
    write_centroids,
    write_sizes,
)


def write_file(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_line_numbers_survive_splitting(spark, scratch):
    # a file large enough to be read as several splits, plus a second small file
    lines = [f"{i},{i * 2}" for i in range(1, 60001)]
    write_file(f"{scratch}/pts/a.txt", "\n".join(lines) + "\n")
    write_file(f"{scratch}/pts/b.txt", "1,1\r\n\n 2 , 3\t\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_text_lines(spark, f"{scratch}/pts")
        a = got.where(F.col("file_name").endswith("a.txt"))
        assert a.rdd.getNumPartitions() > 1
        bad = a.where(F.col("line") != F.concat(F.col("line_no").cast("string"), F.lit(","),
                                                 (F.col("line_no") * 2).cast("string"))).count()
        assert bad == 0 and a.count() == 60000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    b = {r["line_no"]: r["line"] for r in got.where(F.col("file_name").endswith("b.txt")).collect()}
    assert b == {1: "1,1\r", 2: "", 3: " 2 , 3\t"}
    pts = read_points(spark, f"{scratch}/pts").where(F.col("file_name").endswith("b.txt"))
    assert sorted((r["line_no"], r["x"], r["y"]) for r in pts.collect()) == [(1, 1.0, 1.0), (3, 2.0, 3.0)]


def test_centroid_round_trip(spark, scratch):
    # made-up centroids, including values printed in scientific form
    write_file(f"{scratch}/c/cents.txt", "1.5,2.25\n\n1.0E7,2.5E-4\r\n-3,0\n")
    cents = read_centroids(spark, f"{scratch}/c")
    assert sorted(map(tuple, cents.collect())) == [(0, 1.5, 2.25), (1, 1.0e7, 2.5e-4), (2, -3.0, 0.0)]
    for style in ("plain", "paren"):
        out = f"{scratch}/out-{style}"
        write_centroids(cents, out, style, order=["cx", "cy"])
        back = sorted(map(tuple, read_centroid_text(spark, out).collect()))
        assert back == sorted((r["cx"], r["cy"]) for r in cents.collect())
    lines = [r.value for r in spark.read.text(f"{scratch}/out-plain").collect()]
    assert lines == ["-3.0,0.0", "1.5,2.25", "1.0E7,2.5E-4"]


def test_size_round_trip(spark, scratch):
    sizes = spark.createDataFrame([(-1, 7), (12, 3), (5, 40)], "label bigint, size bigint")
    write_sizes(sizes, f"{scratch}/tab", "tab")
    assert [r.value for r in spark.read.text(f"{scratch}/tab").collect()] == ["-1\t7", "5\t40", "12\t3"]
    write_sizes(sizes, f"{scratch}/paren", "paren")
    for d in ("tab", "paren"):
        assert sorted(map(tuple, read_size_text(spark, f"{scratch}/{d}").collect())) == [(-1, 7), (5, 40), (12, 3)]


def test_adjacency_files(spark, scratch):
    write_file(f"{scratch}/g/g.txt", "1,3,3,1\n2, 3,4,\n\n9,x\n5\n")
    got = {r["vertex_id"]: (r["line_no"], r["targets"]) for r in read_adjacency(spark, f"{scratch}/g").collect()}
    assert got == {1: (1, [3, 3, 1]), 2: (2, [3, 4]), 5: (5, [])}


def test_jobs_from_text_files_to_text_lines(spark, scratch):
    from orrery.plans import jobs

    # made-up points around two centres, with a line that is no point
    write_file(f"{scratch}/p/a/1.txt", "0,0\n0,2\nnone\n")
    write_file(f"{scratch}/p/b/2.txt", "10,10\n12,10\r\n")
    write_file(f"{scratch}/start.txt", "1,1\n\n9,9\n")
    got = jobs.kmeans_text_files(spark, f"{scratch}/p", f"{scratch}/start.txt", f"{scratch}/k")
    assert sorted(map(tuple, got.collect())) == [(0, 0.0, 1.0, 2), (1, 11.0, 10.0, 2)]
    assert sorted(r.value for r in spark.read.text(f"{scratch}/k/centroids.txt").collect()) == ["(0.0,1.0)", "(11.0,10.0)"]
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/k/rejects").collect()] == ["none"]

    write_file(f"{scratch}/g/g.txt", "1,3,3,1\n2,3,4\n0,6\n3,5,9\n4,1\n5\n6\n")
    lines = jobs.bfs_text_files(spark, f"{scratch}/g", f"{scratch}/b", seeds_per_file=3)
    assert sorted(map(tuple, lines.collect())) == [(1, "-1\t2"), (2, "1\t4"), (3, "2\t2")]
    assert [r.value for r in spark.read.text(f"{scratch}/b/sizes.txt").collect()] == ["-1\t2", "1\t4", "2\t2"]
    jobs.labels_on_lines(read_text_lines(spark, f"{scratch}/g"), f"{scratch}/l", seeds_per_file=3)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/l/sizes.txt").collect()) == ["(-1,1)", "(0,1)", "(1,1)", "(2,4)"]


def test_numbers_are_the_shortest_that_read_back(spark):
    from orrery.functions.text import double_text

    want = {2.0**-44: "5.684341886080802E-14", 1e23: "1.0E23", 2e23: "2.0E23", 0.0: "0.0", 0.001: "0.001", 500.0: "500.0",
            -20000.0: "-20000.0", 37.25: "37.25", 1e7: "1.0E7", 2.5e-4: "2.5E-4", 0.1 + 0.2: "0.30000000000000004",
            1 / 3: "0.3333333333333333", 9999999.999999998: "9999999.999999998"}
    df = spark.createDataFrame([(v,) for v in want], "v double")
    assert {r["v"]: r["t"] for r in df.select("v", double_text(F.col("v")).alias("t")).collect()} == want


def test_rows_are_numbered_in_order_across_tasks(spark, scratch):
    from orrery.sources.sinks import numbered

    df = spark.range(0, 50_000).select((F.col("id") * 7919 % 50_000 - 10).alias("label"))
    assert numbered(df, "label", "at", f"{scratch}/n").where("at != label + 11").isEmpty()
