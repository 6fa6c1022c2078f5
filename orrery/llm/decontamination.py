"""Search of texts for passages of benchmark items, with Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of an item is a pattern.  A table of
shifts, keyed by the last two words under the search position, says how far the
search may jump because no pattern could end earlier.  Where the shift is zero,
the patterns that end in those two words are compared directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.llm.words import PLAIN, text_bytes
from orrery.sources.tables import read_table


def _words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(PLAIN).split()


class _Patterns:
    """Shift and hash tables of patterns of one length in words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.longest = length - self.block + 1
        self.shifts: dict = {}
        self.ending: defaultdict = defaultdict(lambda: defaultdict(set))

    def add(self, words: tuple, item: int) -> None:
        for end in range(self.block, self.length + 1):
            block = words[end - self.block : end]
            self.shifts[block] = min(self.shifts.get(block, self.longest), self.length - end)
        self.ending[words[-self.block :]][words].add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """Start and items of every occurrence."""
        at, n, block, length, longest = self.length, len(words), self.block, self.length, self.longest
        shift_of = self.shifts.get
        while at <= n:
            key = tuple(words[at - block : at])
            shift = shift_of(key, longest)
            if shift:
                at += shift
                continue
            items = self.ending[key].get(tuple(words[at - length : at]))
            if items:
                yield at - length, items
            at += 1


def _tables(items: list[tuple], window: int) -> list[_Patterns]:
    """Patterns of all windows; an item with fewer words is one pattern of its own length."""
    by_length: dict[int, _Patterns] = {}
    for item, text in items:
        words = tuple(_words((text or "").encode()))
        length = min(window, len(words))
        if length:
            patterns = by_length.setdefault(length, _Patterns(length))
            for start in range(len(words) - length + 1):
                patterns.add(words[start : start + length], item)
    for patterns in by_length.values():
        patterns.ending = {end: dict(found) for end, found in patterns.ending.items()}
    return list(by_length.values())


def _item_parts(items: DataFrame, part_chars: int) -> Iterator[list[tuple]]:
    """The items in lists whose texts add up to ``part_chars`` characters, or one longer item."""
    part, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        if part and size + len(row.text or "") > part_chars:
            yield part
            part, size = [], 0
        part.append((row.item_id, row.text))
        size += len(row.text or "")
    yield part


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10, part_chars: int = 8_000_000) -> DataFrame:
    """Where texts repeat ``window`` consecutive words of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id`` and ``text``.
    Returns for every row ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence) and ``items`` (ids of the items that occur, sorted as strings).
    Null texts have no words.  An item with fewer words than a window is looked
    for as a whole; one without words is never found.  Items with a null id mark
    words but are not listed.

    The pattern tables are broadcast, so the items are read in parts of at most
    ``part_chars`` characters.  The texts are searched once for each part and the
    findings combined; a usual set of benchmarks is one part.
    """
    docs, spark = docs.select("doc_id", "text", F.lit(0).cast("long").alias("row")), docs.sparkSession
    parts = _item_parts(items, part_chars)
    first, more = next(parts), next(parts, None)
    if more is not None:
        # the findings of several searches meet by row, since ids may be missing or repeated
        docs = saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def searched(part: list[tuple]) -> DataFrame:
        tables = spark.sparkContext.broadcast(_tables(part, window))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, hits, found = [], [], []
                for text in text_bytes(batch["text"]):
                    words, at, items_here = _words(text), set(), set()
                    for patterns in tables.value:
                        for start, of_items in patterns.find(words):
                            at.update(range(start, start + patterns.length))
                            items_here |= of_items
                    n_words.append(len(words))
                    hits.append(np.array(sorted(at), np.int32))
                    found.append(sorted(str(item) for item in items_here if item is not None))
                yield pa.record_batch({"row": batch["row"], "doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                                       "hits": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(found, pa.list_(pa.string()))})

        return docs.mapInArrow(search, f"row long, doc_id {id_type}, n_words long, hits array<int>, items array<string>")

    out = searched(first)
    if more is not None:
        for part in chain([more], parts):
            out = out.unionByName(searched(part))
        out = out.groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"),
                                        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
                                        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return out.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, with a digest of the items found."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
