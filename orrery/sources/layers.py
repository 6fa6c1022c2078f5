"""Tables that grow by small layers over a base.

A change is written as a layer of its own, so its cost depends on the change, not on the
table.  Readers combine the newest base with the layers after it.  Only committed
layers count, so a write that stops part-way is never seen.  Replaced layers stay until
their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.sources.sinks import committed_rounds, numbered_folders


class Layers:
    """The folders ``{root}/base=n`` and ``{root}/changes=n``, numbered in one sequence."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema

    def bases(self) -> list[int]:
        return committed_rounds(self.spark, self.root, "base")

    def change_numbers(self) -> list[int]:
        """The committed changes since the newest base."""
        return [n for n in committed_rounds(self.spark, self.root, "changes") if n > max(self.bases(), default=-1)]

    def add(self, rows: DataFrame, kind: str = "changes") -> None:
        """Write a layer; a new ``base`` replaces all that came before."""
        used = [n for name in ("base", "changes") for n in numbered_folders(self.spark, self.root, name)]
        rows.write.parquet(f"{self.root}/{kind}={max(used, default=-1) + 1}")

    def base(self) -> DataFrame:
        if not self.bases():
            raise ValueError(f"no committed base under {self.root}")
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/base={max(self.bases())}")

    def changes(self) -> DataFrame:
        """The rows of all changes since the newest base, with the number of their ``layer``."""
        out = self.spark.createDataFrame([], f"{self.schema}, layer int")
        for n in self.change_numbers():
            out = out.unionByName(self.spark.read.schema(self.schema).parquet(f"{self.root}/changes={n}").withColumn("layer", F.lit(n)))
        return out
