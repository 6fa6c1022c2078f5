"""Ranks of vertices by a random walk along links, in blocks of vertices.

Vertices are dealt into blocks and numbered within them.  A block's ranks are one array,
and so are the links that leave it, so a round adds up ranks array by array.  What a
block passes on to another is one sum for each vertex reached.  Links are written
once, next to the ranks of their sources, and do not move again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orrery.operators.graph import write_bucketed

#: Vertices of a block, on average.
BLOCK = 1 << 17


def _numbered(vertices: DataFrame, blocks: int, path: str) -> DataFrame:
    """``vertex_id``, its ``block`` and its ``place`` there, from 0."""

    def number(group: pa.Table) -> pa.Table:
        return group.append_column("place", pa.array(np.arange(len(group), dtype=np.int32)))

    block = F.pmod(F.xxhash64("vertex_id"), F.lit(blocks)).cast("int").alias("block")
    vertices.select("vertex_id", block).groupBy("block").applyInArrow(number, "vertex_id long, block int, place int").write.parquet(path)
    return vertices.sparkSession.read.schema("vertex_id long, block int, place int").parquet(path)


def _linked_blocks(numbered: DataFrame, links: DataFrame) -> DataFrame:
    """Per ``block``: its links as arrays, ordered by target, and the number of links ``out`` of each vertex."""
    source = numbered.select(F.col("vertex_id").alias("src"), "block", F.col("place").alias("source"))
    target = numbered.select(F.col("vertex_id").alias("dst"), F.col("block").alias("to_block"), F.col("place").alias("target"))
    placed = links.join(target, "dst").join(source, "src").select("block", "source", "to_block", "target")

    def pack(vertices: pa.Table, own: pa.Table) -> pa.Table:
        source, to_block, target = (own[name].to_numpy() for name in ("source", "to_block", "target"))
        order = np.lexsort((target, to_block))
        out = np.bincount(source, minlength=len(vertices)).astype(np.int32)
        return pa.table({"block": vertices["block"][:1], **{name: pa.array([column.tobytes()], pa.binary()) for name, column in (
            ("source", source[order]), ("to_block", to_block[order]), ("target", target[order]), ("out", out))}})

    return (numbered.select("block", "place").groupBy("block").cogroup(placed.groupBy("block"))
            .applyInArrow(pack, "block int, source binary, to_block binary, target binary, out binary"))


def _passed_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block passes on to the ``target`` vertices of others."""
    for batch in batches:
        for row in batch.to_pylist():
            source, to_block, target, out = (np.frombuffer(row[name], np.int32) for name in ("source", "to_block", "target", "out"))
            if not len(source):
                continue
            first = np.flatnonzero(np.r_[True, (target[1:] != target[:-1]) | (to_block[1:] != to_block[:-1])])
            sums = np.add.reduceat((np.frombuffer(row["rank"]) / np.maximum(out, 1))[source], first)
            to_block, target = to_block[first], target[first]
            starts = np.flatnonzero(np.r_[True, to_block[1:] != to_block[:-1]])
            ends = np.r_[starts[1:], len(to_block)]
            yield pa.record_batch({
                "block": to_block[starts], "target": pa.array([target[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                "sum": pa.array([sums[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})


def rank_vertices(vertices: DataFrame, links: DataFrame, work: str, damping: float = 0.85, change: float = 5e-5,
                  most_rounds: int = 200, block: int = BLOCK) -> DataFrame:
    """``(vertex_id, rank)``: the share of a random walk along ``links`` (src, dst) that each vertex gets.

    The walk follows a link with the chance ``damping``, and else starts again anywhere; it also does so where a
    vertex has no link.  ``vertices`` and ``links`` are distinct, and links join two different vertices; those to or
    from other ids are left out.  Rounds go on until no rank changes by more than the part ``change`` of itself.  Each
    is one job, which writes the new ranks and finds the two figures that the next round needs.
    """
    spark = vertices.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = max(vertices.count(), 1)
    numbered = _numbered(vertices, -(-n // block), f"{work}/numbered")
    linked = write_bucketed(_linked_blocks(numbered, links), f"{work}/links", ["block"], buckets)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outs = [np.frombuffer(out, np.int32) for out in batch["out"].to_pylist()]
            yield pa.record_batch({"block": batch["block"], "out": batch["out"], "change": pa.array([0.0] * len(outs)),
                                   "rank": pa.array([np.full(len(out), 1 / n).tobytes() for out in outs], pa.binary()),
                                   "stuck": pa.array([float((out == 0).sum() / n) for out in outs])})

    schema = "block int, out binary, change double, rank binary, stuck double"
    ranks = write_bucketed(linked.select("block", "out").mapInArrow(begin, schema), f"{work}/ranks/round=0", ["block"], buckets)
    stuck = ranks.agg(F.coalesce(F.sum("stuck"), F.lit(0.0))).first()[0]
    for r in range(1, most_rounds + 1):
        def renew(batches: Iterator[pa.RecordBatch], alike: float = (1 - damping + damping * stuck) / n) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    before, out = np.frombuffer(row["rank"]), np.frombuffer(row["out"], np.int32)
                    received = np.zeros(len(before))
                    for part in row["parts"] or []:
                        received[np.frombuffer(part["target"], np.int32)] += np.frombuffer(part["sum"])
                    rank = alike + damping * received
                    yield pa.record_batch({"block": pa.array([row["block"]], pa.int32()), "out": pa.array([row["out"]], pa.binary()),
                                           "change": [float((np.abs(rank - before) / rank).max())],
                                           "rank": pa.array([rank.tobytes()], pa.binary()), "stuck": [float(rank[out == 0].sum())]})

        passed = (ranks.select("block", "rank").join(linked, "block").select("source", "to_block", "target", "out", "rank")
                  .mapInArrow(_passed_on, "block int, target binary, sum binary")
                  .groupBy("block").agg(F.collect_list(F.struct("target", "sum")).alias("parts")))
        seen = Observation(f"ranks{r}")
        new = (ranks.select("block", "out", "rank").join(passed, "block", "left").mapInArrow(renew, schema)
               .observe(seen, F.max("change").alias("change"), F.sum("stuck").alias("stuck")))
        ranks = write_bucketed(new, f"{work}/ranks/round={r}", ["block"], buckets)
        figures = seen.get
        stuck = figures["stuck"] or 0.0
        if (figures["change"] or 0.0) <= change:
            break

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rank in zip(batch["block"].to_pylist(), map(np.frombuffer, batch["rank"].to_pylist())):
                places = np.arange(len(rank), dtype=np.int32)
                yield pa.record_batch({"block": np.full(len(rank), number, np.int32), "place": places, "rank": rank})

    return (ranks.select("block", "rank").mapInArrow(single, "block int, place int, rank double")
            .join(numbered, ["block", "place"]).select("vertex_id", "rank"))
