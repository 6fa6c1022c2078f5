"""One-pass frequency sketches.

``heavy_hitters`` runs the Misra-Gries summary inside every task (vectorised
per Arrow batch: count the batch, merge into the task's counters, subtract the
(k+1)-th largest count when more than k counters remain), then adds the task
summaries.  With k = ceil(1/error) counters per task, every estimate is below
the true count by at most ``error * N``, and the summaries that cross the
network are at most k rows per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misra_gries_summaries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Per-task Misra-Gries counters ``(item, count, total)``.

    ``total`` is the number of items the task saw, carried on one extra row
    with a null item.
    """
    k = int(counters)

    def summarise(batches):
        import numpy as np
        import pandas as pd

        items = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        total = 0
        for pdf in batches:
            vals = pdf[column].to_numpy(dtype=np.int64)
            total += len(vals)
            if len(vals) == 0:
                continue
            u, c = np.unique(vals, return_counts=True)
            allv = np.concatenate([items, u])
            allc = np.concatenate([counts, c])
            ui, inv = np.unique(allv, return_inverse=True)
            cc = np.bincount(inv, weights=allc).astype(np.int64)
            if len(ui) > k:
                cut = np.partition(cc, len(cc) - k - 1)[len(cc) - k - 1]
                cc = cc - cut
                keep = cc > 0
                ui, cc = ui[keep], cc[keep]
            items, counts = ui, cc
        out = pd.DataFrame({"item": pd.array(items, dtype="Int64"),
                            "count": counts, "total": np.zeros(len(items), dtype=np.int64)})
        tail = pd.DataFrame({"item": pd.array([None], dtype="Int64"), "count": [0], "total": [total]})
        yield pd.concat([out, tail], ignore_index=True)

    return df.select(F.col(column).cast("bigint").alias(column)).mapInPandas(
        summarise, schema=f"item bigint, count bigint, total bigint").withColumnRenamed("item", column)


def heavy_hitters(df: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Items whose frequency is at least ``share`` of all rows, with estimated counts.

    Guarantees: every item with count >= share*N is reported; none with count <
    (share - error)*N is; each estimate lies within error*N below the true count.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    summaries = misra_gries_summaries(df, column, math.ceil(1 / error)).cache()
    try:
        total = summaries.agg(F.sum("total")).collect()[0][0] or 0
        merged = (summaries.where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.sum("count").alias("est_entries")))
        rows = merged.where(F.col("est_entries") >= F.lit((share - error) * total)).collect()
    finally:
        summaries.unpersist()
    spark = df.sparkSession
    return spark.createDataFrame([(r[column], int(r["est_entries"])) for r in rows],
                                 f"{column} bigint, est_entries bigint")
