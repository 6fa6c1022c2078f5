"""Readers and validation reports for raw point, centroid and adjacency files."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.text import paren_pair, paren_size, plain_pair, tab_size
from orrery.operators.nearest_tiles import Tiles
from orrery.operators.nearest_tree import NearestTree
from orrery.plans.clustering import start_centroid_table
from orrery.plans.graph import label_cluster_sizes
from orrery.plans.observations import usable_points
from orrery.session import work_dir
from orrery.sources.lines import (
    ACCEPTED,
    BLANK,
    REJECTED,
    accepted_adjacency,
    accepted_points,
    centroid_lists,
    classify_graph_lines,
    classify_point_lines,
    first_lines,
    rejected_adjacency,
    rejected_points,
)
from orrery.sources.sinks import numbered, write_lines, write_table
from orrery.sources.tables import read_table

#: About how many file points decide where the plane is cut into tiles.
TILE_SAMPLE = 100_000


def _count_kind(kind: str):
    return F.sum((F.col("kind") == kind).cast("bigint")).alias(kind)


# ---------------------------------------------------------------- point files

def read_point_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed points from raw point lines; accepted rows and rejects are written as tables."""
    out = out_dir or work_dir(spark, "point-lines")
    lines = read_table(spark, folder, "point_lines")
    parsed = classify_point_lines(lines).persist()
    try:
        write_table(parsed.where(F.col("kind") == ACCEPTED).select("file_name", "line_no", "x", "y"),
                    f"{out}/points")
        write_table(parsed.where(F.col("kind") == REJECTED).select("file_name", "line_no", "line", "reason"),
                    f"{out}/rejects")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/points")


def point_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw point lines that are neither blank nor valid, with their text as stored."""
    return rejected_points(read_table(spark, folder, "point_lines"))


def point_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per point file: lines, blank, accepted, rejected and the last line number."""
    parsed = classify_point_lines(read_table(spark, folder, "point_lines"))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), _count_kind(BLANK), _count_kind(ACCEPTED), _count_kind(REJECTED),
        F.max("line_no").alias("last_line_no"))


def nearest_file_point(spark: SparkSession, folder: str, part_sites: int = 50_000, part_readings: int = 200_000) -> DataFrame:
    """The nearest point of the raw point files for every usable reading; ties to the first in file and line order.

    The plane is cut into tiles with about ``part_sites`` file points each.  A reading is compared with those of its own
    tile, and with another tile's only where that begins no farther away than the nearest point found.  Tiles
    with many readings are searched in parts of about ``part_readings``.
    """
    here = F.struct("file_name", "line_no")
    sites = (accepted_points(read_table(spark, folder, "point_lines")).groupBy((F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y"))
             .agg(F.min(here).alias("site")).select("x", "y", "site.*"))
    work = work_dir(spark, "nearest-file-point")
    write_table(sites, f"{work}/sites")
    sites = spark.read.parquet(f"{work}/sites")
    number = sites.count()
    sample = sites.where(F.pmod(F.xxhash64("x", "y"), F.lit(number // TILE_SAMPLE + 1)) == 0).select("x", "y").toArrow()
    readings = usable_points(read_table(spark, folder, "observations")).select("obs_id", "x", "y")
    if not len(sample):
        return spark.createDataFrame([], "obs_id long, file_name string, line_no long, dist double")
    tiles = Tiles(sample["x"].to_numpy(), sample["y"].to_numpy(), -(-number // part_sites))

    def tile_of(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(tiles.of(x.to_numpy(), y.to_numpy()))

    tile = F.arrow_udf(tile_of, returnType="int")("x", "y").alias("tile")
    write_table(readings.select("*", tile), f"{work}/readings")
    sites = sites.select("*", tile)
    write_table(_nearest_in_tile(spark.read.parquet(f"{work}/readings"), sites, tiles, part_readings), f"{work}/own-tile")
    own = spark.read.parquet(f"{work}/own-tile")
    found = ["obs_id", "file_name", "line_no", "dist"]
    doubtful = own.where(F.size("others") > 0)
    more = _nearest_in_tile(doubtful.select("obs_id", "x", "y", F.explode("others").alias("tile")), sites, tiles, part_readings)
    best = (doubtful.unionByName(more).groupBy("obs_id", "x", "y").agg(F.min(F.struct("dist", "file_name", "line_no")).alias("best"))
            .select("obs_id", "best.*"))
    return own.where(F.size("others") == 0).select(found).unionByName(best.select(found))


def _nearest_in_tile(readings: DataFrame, sites: DataFrame, tiles: Tiles, part_readings: int) -> DataFrame:
    """The nearest site in the ``tile`` that each reading names, and the ``others`` that can hold one as near."""
    parts = readings.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / F.lit(part_readings)).cast("int").alias("parts"))
    dealt = readings.join(F.broadcast(parts), "tile").select("obs_id", "x", "y", "tile", F.pmod(F.xxhash64("obs_id"), "parts").cast("int").alias("part"))
    shared = sites.join(F.broadcast(parts), "tile").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def search(own: pa.Table, near: pa.Table) -> pa.Table:
        near = near.select(["x", "y", "file_name", "line_no"]).sort_by([("file_name", "ascending"), ("line_no", "ascending")])
        x, y = own["x"].to_numpy(), own["y"].to_numpy()
        at, distance = NearestTree(near["x"].to_numpy(), near["y"].to_numpy()).nearest(x, y)
        site = near.select(["file_name", "line_no"]).take(pa.array(at, mask=at < 0))
        point, other = tiles.within(x, y, distance)
        order = np.argsort(point, kind="stable")
        ends = np.r_[0, np.cumsum(np.bincount(point, minlength=len(x)))].astype(np.int32)
        others = pa.ListArray.from_arrays(pa.array(ends), pa.array(other[order].astype(np.int32)))
        return pa.table({"obs_id": own["obs_id"], "x": own["x"], "y": own["y"], "file_name": site["file_name"], "line_no": site["line_no"],
                         "dist": distance, "others": others}).filter(pa.array(at >= 0))

    return (dealt.groupBy("tile", "part").cogroup(shared.select("x", "y", "file_name", "line_no", "tile", "part").groupBy("tile", "part"))
            .applyInArrow(search, "obs_id long, x double, y double, file_name string, line_no long, dist double, others array<int>"))


def read_centroid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered centroid lists from raw centroid files (a bad non-blank line fails the job)."""
    return centroid_lists(read_table(spark, folder, "centroid_lines"))


# ---------------------------------------------------------------- adjacency files

def read_adjacency_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed adjacency rows from raw lines; accepted rows and rejects are written as tables."""
    out = out_dir or work_dir(spark, "adjacency-lines")
    parsed = classify_graph_lines(read_table(spark, folder, "graph_lines")).persist()
    try:
        write_table(parsed.where(F.col("kind") == ACCEPTED)
                    .select("file_name", "line_no", "vertex_id", "targets"), f"{out}/adjacency")
        write_table(parsed.where(F.col("kind") == REJECTED).select("file_name", "line_no", "line"),
                    f"{out}/rejects")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/adjacency")


def adjacency_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw adjacency lines that are neither blank nor valid, with their text as stored."""
    return rejected_adjacency(read_table(spark, folder, "graph_lines"))


def graph_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per adjacency file: line classes, accepted neighbour entries and lone vertices."""
    parsed = classify_graph_lines(read_table(spark, folder, "graph_lines"))
    acc = F.col("kind") == ACCEPTED
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), _count_kind(BLANK), _count_kind(ACCEPTED), _count_kind(REJECTED),
        F.coalesce(F.sum(F.when(acc, F.size("targets"))), F.lit(0)).cast("bigint").alias("entries"),
        F.sum((acc & (F.size("targets") == 0)).cast("bigint")).alias("lone"))


def first_n_seeds(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Seeds chosen as the first n accepted vertex lines of each adjacency file."""
    acc = accepted_adjacency(read_table(spark, folder, "graph_lines"))
    return first_lines(acc, n).select("file_name", "line_no", "vertex_id")


# ---------------------------------------------------------------- text renderings

def centroid_text_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Centroids as ``x,y`` and ``(x,y)`` lines; plain lines written per set in rank order."""
    c = start_centroid_table(spark, folder)
    w = Window.partitionBy("set_name").orderBy("cx", "cy", "cid")
    df = c.select("set_name", "cid", plain_pair(F.col("cx"), F.col("cy")).alias("plain_line"),
                  paren_pair(F.col("cx"), F.col("cy")).alias("paren_line"),
                  F.row_number().over(w).cast("int").alias("plain_rank"))
    out = out_dir or work_dir(spark, "centroid-text")
    (df.repartition("set_name").sortWithinPartitions("set_name", "plain_rank")
     .select("set_name", F.col("plain_line").alias("value"))
     .write.mode("overwrite").partitionBy("set_name").text(out))
    return df


def size_text_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Largest-label cluster sizes as ``label<TAB>size`` and ``(label,size)`` lines."""
    out = out_dir or work_dir(spark, "size-text")
    ranked = numbered(label_cluster_sizes(spark, folder), "label", "tab_rank", f"{out}/numbered")
    df = ranked.select("label", tab_size(F.col("label"), F.col("size")).alias("tab_line"),
                       paren_size(F.col("label"), F.col("size")).alias("paren_line"), "tab_rank")
    write_lines(df, "tab_line", f"{out}/sizes.txt", order=["tab_rank"])
    return df


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Raw point lines classed blank / accepted / rejected, with the two parsed fields.
POINT_LINES_CTE = r"""
pl_t AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS tl FROM point_lines),
pl_f AS (SELECT *, string_split(tl, ',') AS fs FROM pl_t),
pl_g AS (SELECT *, trim(fs[1], ' ' || chr(9) || chr(13)) AS f1, trim(fs[2], ' ' || chr(9) || chr(13)) AS f2 FROM pl_f),
pl AS (
  SELECT *,
    CASE WHEN tl = '' THEN 'blank'
         WHEN len(fs) >= 2
              AND regexp_full_match(f1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND regexp_full_match(f2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(f1 AS DOUBLE)) AND isfinite(TRY_CAST(f2 AS DOUBLE)) THEN 'accepted'
         ELSE 'rejected' END AS kind
  FROM pl_g)
"""

READ_POINT_LINES_SQL = "WITH " + POINT_LINES_CTE + """
SELECT file_name, line_no, CAST(f1 AS DOUBLE) AS x, CAST(f2 AS DOUBLE) AS y FROM pl WHERE kind = 'accepted'
"""

POINT_LINE_REJECTS_SQL = "WITH " + POINT_LINES_CTE + r"""
SELECT file_name, line_no, line,
       CASE WHEN len(fs) < 2 THEN 'one_field'
            WHEN NOT coalesce(regexp_full_match(f1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                              AND isfinite(TRY_CAST(f1 AS DOUBLE)), false) THEN 'bad_x'
            ELSE 'bad_y' END AS reason
FROM pl WHERE kind = 'rejected'
"""

POINT_FILE_SUMMARY_SQL = "WITH " + POINT_LINES_CTE + """
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE kind = 'accepted') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE kind = 'rejected') AS BIGINT) AS rejected,
       max(line_no) AS last_line_no
FROM pl GROUP BY file_name
"""

READ_CENTROID_LINES_SQL = r"""
WITH t AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS tl FROM centroid_lines),
f AS (SELECT *, string_split(tl, ',') AS fs FROM t WHERE tl <> '')
SELECT set_name, CAST(row_number() OVER (PARTITION BY set_name ORDER BY line_no) - 1 AS INTEGER) AS cid,
       CAST(trim(fs[1], ' ' || chr(9) || chr(13)) AS DOUBLE) AS cx,
       CAST(trim(fs[2], ' ' || chr(9) || chr(13)) AS DOUBLE) AS cy
FROM f
"""

# Raw adjacency lines classed blank / accepted / rejected, with the parsed fields.
GRAPH_LINES_CTE = r"""
gl_t AS (SELECT *, trim(line, ' ' || chr(13)) AS tl FROM graph_lines),
gl_f AS (SELECT *, list_transform(string_split(regexp_replace(tl, '[ \r,]+$', ''), ','),
                                  lambda f: trim(f, ' ' || chr(13))) AS fs FROM gl_t),
gl AS (
  SELECT *,
    CASE WHEN tl = '' THEN 'blank'
         WHEN regexp_replace(tl, '[ \r,]+$', '') <> ''
              AND len(list_filter(fs, lambda f: NOT coalesce(regexp_full_match(f, '[+-]?[0-9]+')
                                                       AND TRY_CAST(f AS BIGINT) IS NOT NULL, false))) = 0
         THEN 'accepted' ELSE 'rejected' END AS kind
  FROM gl_f)
"""

READ_ADJACENCY_LINES_SQL = "WITH " + GRAPH_LINES_CTE + """
SELECT file_name, line_no, CAST(fs[1] AS BIGINT) AS vertex_id,
       list_transform(fs[2:], lambda f: CAST(f AS BIGINT)) AS targets
FROM gl WHERE kind = 'accepted'
"""

ADJACENCY_LINE_REJECTS_SQL = "WITH " + GRAPH_LINES_CTE + "SELECT file_name, line_no, line FROM gl WHERE kind = 'rejected'"

GRAPH_FILE_SUMMARY_SQL = "WITH " + GRAPH_LINES_CTE + """
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank,
       CAST(count(*) FILTER (WHERE kind = 'accepted') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE kind = 'rejected') AS BIGINT) AS rejected,
       CAST(coalesce(sum(len(fs) - 1) FILTER (WHERE kind = 'accepted'), 0) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE kind = 'accepted' AND len(fs) = 1) AS BIGINT) AS lone
FROM gl GROUP BY file_name
"""

FIRST_N_SEEDS_SQL = "WITH " + GRAPH_LINES_CTE + """
SELECT file_name, line_no, vertex_id FROM (
  SELECT file_name, line_no, CAST(fs[1] AS BIGINT) AS vertex_id,
         row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rn
  FROM gl WHERE kind = 'accepted')
WHERE rn <= 10
"""
