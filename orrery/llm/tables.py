"""Intermediate tables of the operators, kept on the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orrery.session import checkpoint_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared folder and read it back.

    The returned table has no lineage to recompute and a known size, so Spark
    broadcasts it in later joins only when it is small enough.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The runs of equal keys in sorted batches, also where a run spans batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and any(held[-1][key][-1] != batch[key][0] for key in keys):
            yield _one(held)
            held = []
        changes = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            values = batch[key].to_numpy()
            changes |= values[1:] != values[:-1]
        edges = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(edges, edges[1:]):
            yield _one([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(edges[-1]))
    if held:
        yield _one(held)


def _one(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
               order: list[str] | None = None) -> DataFrame:
    """Apply ``function`` to the rows of each group, for very many small groups.

    ``keys`` are whole numbers without nulls; ``order`` sorts the rows of a group.  A
    task streams through its sorted groups, which costs far less for each group
    than a grouped map does.  A group must fit in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        waiting = 0
        for group in _groups((b for b in batches if b.num_rows), keys):
            out = function(group)
            if out.num_rows:
                rows.append(out)
                waiting += out.num_rows
            if waiting > 4096:
                yield _one(rows)
                rows, waiting = [], 0
        if rows:
            yield _one(rows)

    return df.repartition(*keys).sortWithinPartitions(*keys, *(order or [])).mapInArrow(run, schema)
