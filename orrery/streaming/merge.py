"""Streaming upsert of graph edits into the adjacency table.

Each micro-batch is merged into the table as a small layer of the vertices that it
edits, by the same rule as in the batch merge.  Order of
arrival, repeats, restarts and replayed batches never change the table.  Edits
with an unknown op go to ``{root}/rejects``, one folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.plans.edits import VertexTable, base_table, edited_vertices, present, rejected_edits
from orrery.session import work_dir
from orrery.sources.tables import read_table
from orrery.streaming.common import folder_table_stream, run_until_drained, write_batch


def start_edit_merge_stream(edits: DataFrame, table: VertexTable, rejects: str, checkpoint: str, trigger: dict | None = None):
    """Start merging a stream of raw edits into ``table``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(rejected_edits(batch), rejects, batch_id)
        table.merge(edited_vertices(batch))
        batch.unpersist()

    writer = (edits.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def link_change_stream_merge(spark: SparkSession, folder: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the edit stream into the adjacency table as it arrives; last edit per vertex wins."""
    out = out_dir or work_dir(spark, "stream-merge")
    table = VertexTable(spark, f"{out}/table")
    if not table.exists():
        table.commit(base_table(read_table(spark, folder, "adjacency")))
    stream = folder_table_stream(spark, folder, "link_changes", max_files_per_trigger=max_files_per_trigger)
    run_until_drained(start_edit_merge_stream(stream, table, f"{out}/rejects", f"{out}/_checkpoint"))
    return present(table.current())
