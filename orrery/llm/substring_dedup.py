"""Removal of word passages that occur more than once in a corpus.

A passage counts from ``window`` consecutive words on.  Hashing every window of
every text would move several times the size of the corpus, so the search starts
from anchors: runs of ``window - period + 1`` words that begin at positions whose
remainder modulo ``period`` lies in a difference cover.  For any two equal
windows there is an offset below ``period`` at which both reach a cover position,
so they share an aligned anchor, whatever their places are.

1. Count the anchors of all texts and keep those that occur twice or more.
2. Extend: around repeated anchors, hash the full windows and keep those that
   occur twice or more.  A bit array of limited size tells tasks which anchors
   repeat; a wrong hit there only adds a window to the exact count.
3. Remove every word that a repeated window covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.llm.words import Windows, text_bytes, word_hashes
from orrery.sources.tables import read_table

#: Perfect difference sets: every remainder modulo the period is a difference of two members.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 6, 8, 18), 31: (0, 1, 3, 8, 12, 18)}


def _period(window: int) -> int:
    return max((p for p in COVERS if p <= max(3, 0.62 * window)), default=3)


class _Anchors:
    """Finds the word hashes and anchor hashes of texts."""

    def __init__(self, window: int):
        self.window, self.period = window, _period(window)
        self.windows = Windows()
        self.cover = np.zeros(self.period, bool)
        self.cover[list(COVERS[self.period])] = True

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes, anchor positions and anchor hashes; no anchors in texts below one window."""
        words = word_hashes(text.split())
        if len(words) < self.window:
            return words, np.empty(0, np.int64), np.empty(0, np.uint64)
        runs = self.windows.of(words, self.window - self.period + 1)
        at = np.flatnonzero(np.resize(self.cover, len(runs)))
        return words, at, runs[at]


class _BitArray:
    """Tells whether a hash may be among the repeated anchors: a Bloom filter with three bits a hash."""

    shifts = (0, 17, 34)

    def __init__(self, repeated: DataFrame, max_bits: int):
        self.bits = min(max_bits, max(16, int(repeated.count() * 16).bit_length()))
        places = F.array(*(F.expr(f"shiftrightunsigned(shiftleft(hash, {shift}), {64 - self.bits})") for shift in self.shifts))
        rows = (repeated.select(F.explode(places).alias("place"))
                .groupBy(F.shiftright("place", 6).alias("slot"))
                .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("set")).toArrow())
        self.slots = np.zeros(1 << (self.bits - 6), np.uint64)
        self.slots[rows["slot"].to_numpy()] = rows["set"].to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        held = np.ones(len(hashes), bool)
        for shift in self.shifts:
            place = (hashes << np.uint64(shift)) >> np.uint64(64 - self.bits)
            held &= (self.slots[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
        return held


def _candidates(anchors: _Anchors, repeated: _BitArray, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a text, and the starts of its windows that hold a repeated anchor."""
    words, at, found = anchors.of(text)
    if not len(at):
        return words, at
    marks = np.zeros(len(words) + 1, np.int64)
    marks[at[repeated.may_hold(found)] + 1] = 1
    marks = np.cumsum(marks)
    starts = np.arange(len(words) - anchors.window + 1)
    return words, starts[marks[starts + anchors.period] > marks[starts]]


def remove_repeated_passages(docs: DataFrame, window: int = 35, max_filter_bits: int = 29) -> DataFrame:
    """Texts without the words of passages that start more than once in ``docs``; ``window`` is at least 3.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``text`` (the kept words joined by one blank) for every
    row.  Windows are judged on the input, so both places of a repeated passage
    lose it.  Null and empty texts have no words; texts shorter than a window
    keep all words.  Rows that repeat a ``doc_id`` lose the positions found in
    any of them.  ``max_filter_bits`` bounds the broadcast bit array to 2**bits
    bits; a fuller array costs time, never results.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")

    def anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _Anchors(window)
        for batch in batches:
            found = [anchors.of(text)[2] for text in text_bytes(batch["text"])]
            values, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.record_batch({"hash": values.view(np.int64), "n": counts.astype(np.int64)})

    repeated = saved(docs.select("text").mapInArrow(anchor_hashes, "hash long, n long")
                     .groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash"), "repeated-anchors")
    known = spark.sparkContext.broadcast(_BitArray(repeated, max_filter_bits))

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = _Anchors(window), Windows()
        for batch in batches:
            ids, starts, hashes = [], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for text in text_bytes(batch["text"]):
                words, at = _candidates(anchors, known.value, text)
                ids.append(len(at))
                if len(at):
                    starts.append(at)
                    hashes.append(windows.of(words, window)[at])
            rows = pa.array(np.repeat(np.arange(len(ids)), ids))
            yield pa.record_batch({"doc_id": batch["doc_id"].take(rows), "at": np.concatenate(starts).astype(np.int32),
                                   "hash": np.concatenate(hashes).view(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    places = docs.mapInArrow(open_windows, f"doc_id {id_type}, at int, hash long")
    twice = places.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    removed = places.join(twice, "hash", "left_semi").groupBy("doc_id").agg(F.collect_set("at").alias("starts"))

    def split_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _Anchors(window)
        for batch in batches:
            is_open = [len(_candidates(anchors, known.value, text)[1]) > 0 for text in text_bytes(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": batch["text"], "open": pa.array(is_open, pa.bool_())})

    def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(text_bytes(batch["text"]), batch["starts"]):
                words = text.split()
                if starts.is_valid and len(starts):
                    edges = np.zeros(len(words) + window + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    covered = np.cumsum(edges)[: len(words)] > 0
                    left = [word for word, gone in zip(words, covered.tolist()) if not gone]
                else:
                    left = words
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                                   "n_removed": pa.array(n_removed, pa.int64()),
                                   "text": pa.array(kept, pa.binary()).cast(pa.string())})

    split = docs.mapInArrow(split_off, f"doc_id {id_type}, text string, open boolean")
    untouched = split.where("not open").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts"))
    touched = split.where("open").select("doc_id", "text").join(removed, "doc_id", "left")
    return untouched.unionByName(touched).mapInArrow(
        keep_words, f"doc_id {id_type}, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that occur again, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
