"""Phrases whose words belong together, mined with a sample and a negative border.

Every phrase that occurs often enough must be counted exactly, but counting all word
runs of a corpus would move several times its size.  A phrase can only be frequent
if all its parts are, which Toivonen's method uses as follows.

1. Phrases that are frequent in a sample of the texts, at a lowered threshold, are
   taken as known.
2. A pass over all texts counts the known phrases and their negative border: those
   that are not known but whose parts all are.  Every single word belongs to it.
3. Where phrases of the border turn out frequent, the known ones were not all.  They
   are added, and further passes count the longer phrases that this opens, until
   nothing new is frequent.

Phrases travel as 64-bit keys made from their words and their language; the text of
the frequent ones is looked up at the end.  Tasks learn which phrases are known from
a bit array of limited size.  A wrong hit there only counts a phrase too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.llm.words import Windows, text_bytes
from orrery.sources.tables import read_table

#: Stands for the characters that end a piece; this byte occurs in no UTF-8 text.
BREAK = 255
#: Maps A-Z to a-z, tabs to blanks, and the characters that end a piece to BREAK.
PIECES = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else BREAK if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256))
#: Words in the longest phrases.
LONGEST = 3
UNKNOWN_LANGUAGE = "und"


def _language_key(language: str | None) -> np.uint64:
    return np.uint64(xxhash.xxh3_64_intdigest(UNKNOWN_LANGUAGE if language is None else language))


class _Part:
    """Some texts joined into one, mapped by PIECES and with a BREAK between them, since long arrays cost less than many short ones."""

    def __init__(self, first: int, texts: list[bytes], languages: list[str | None]):
        self.first, self.text = first, bytes([BREAK]).join(texts).translate(PIECES)
        self.ends = np.cumsum([len(text) + 1 for text in texts])
        self.languages = np.fromiter(map(_language_key, languages), np.uint64, len(languages))

    def rows_of(self, places: np.ndarray) -> np.ndarray:
        """Which text each place lies in."""
        return np.searchsorted(self.ends, places, side="right")


def _parts(batch: pa.RecordBatch, size: int = 500_000) -> Iterator[_Part]:
    """The texts of a batch, joined up to about ``size`` bytes."""
    texts, languages = text_bytes(batch["text"]), batch["lang"].to_pylist()
    first, held = 0, 0
    for row, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or row == len(texts):
            yield _Part(first, texts[first:row], languages[first:row])
            first, held = row, 0


class _Runs:
    """Keys of word runs; the last two bits of a key tell the number of words."""

    def __init__(self):
        self.windows = Windows()

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start, end and number of the piece of each word; ``text`` is mapped by PIECES."""
        data = np.frombuffer(text, np.uint8)
        ends_piece = data == BREAK
        edges = np.flatnonzero(np.diff(np.r_[True, (data == 32) | ends_piece, True]))
        starts, ends = edges[::2], edges[1::2]
        return self.windows.of_bytes(data, starts, ends), starts, ends, np.cumsum(ends_piece)[starts]

    def keys(self, hashes: np.ndarray, length: int, language: np.ndarray | np.uint64) -> np.ndarray:
        """The key of the run of ``length`` words at every start."""
        return ((self.windows.of(hashes, length) ^ language) & ~np.uint64(3)) | np.uint64(length)

    def of(self, part: _Part) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length from one word on: the key of every start, and whether the run stays inside a piece."""
        hashes, starts, _, pieces = self.words(part.text)
        languages = part.languages[part.rows_of(starts)]
        fits = [max(0, len(hashes) - length + 1) for length in range(1, LONGEST + 1)]
        return [(self.keys(hashes, length, languages[:n]), pieces[length - 1 :] == pieces[:n]) for length, n in enumerate(fits, 1)]


class _Known:
    """Tells whether a key may be among the given ones: one bit for each value of its leading bits."""

    def __init__(self, keys: DataFrame, max_bits: int):
        self.bits = min(max_bits, max(16, int(keys.count() * 32).bit_length()))
        slots = (keys.select(F.shiftrightunsigned("key", 64 - self.bits).alias("place"))
                 .groupBy(F.shiftright("place", 6).alias("slot"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("set")).toArrow())
        self.slots = np.zeros(1 << (self.bits - 6), np.uint64)
        self.slots[slots["slot"].to_numpy()] = slots["set"].to_numpy().view(np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - self.bits)
        return (self.slots[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1

    def opened(self, runs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """For each length, the runs whose parts are all known; the only part of a single word is the empty phrase."""
        out, parts = [], np.ones(len(runs[0][0]) + 1, bool)
        for keys, inside in runs:
            out.append(inside & parts[:-1] & parts[1:])
            parts = out[-1] & self.may_hold(keys)
        return out


def _count(texts: DataFrame, known: list[Broadcast], longest: int = LONGEST) -> DataFrame:
    """Counts of the runs that the last of ``known`` opens and no earlier one does; of all runs where none is given.

    The first count also holds the number of words of each language, as its empty phrase.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_of = _Runs()
        for batch in batches:
            found, totals = [np.empty(0, np.uint64)], {}
            for part in _parts(batch):
                runs = runs_of.of(part)
                chosen = [inside for _, inside in runs]
                if known:
                    chosen = known[-1].value.opened(runs)
                    for earlier in known[:-1]:
                        chosen = [now & ~before for now, before in zip(chosen, earlier.value.opened(runs))]
                found.extend(keys[at] for (keys, _), at in zip(runs[:longest], chosen))
                if len(known) < 2:
                    _, starts, _, _ = runs_of.words(part.text)
                    words = np.bincount(part.rows_of(starts), minlength=len(part.languages))
                    for empty, n in zip((part.languages & ~np.uint64(3)).tolist(), words.tolist()):
                        totals[empty] = totals.get(empty, 0) + n
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch({"key": np.r_[keys, np.fromiter(totals, np.uint64, len(totals))].view(np.int64),
                                   "n": np.r_[n, np.fromiter(totals.values(), np.int64, len(totals))]})

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _length(key: str = "key") -> Column:
    return F.col(key).bitwiseAND(F.lit(3))


def frequent_phrases(texts: DataFrame, least: int, share: float = 0.2, max_bits: int = 29) -> DataFrame:
    """``key`` and exact count ``n`` of every phrase that occurs at least ``least`` times in its language.

    ``share`` is the part of the texts that the sample takes, by their hash.  It decides
    how many passes are needed, never what they find.
    """
    spark = texts.sparkSession
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1000)) < int(1000 * share))
    known = saved(_count(sample, [], LONGEST - 1).where((F.col("n") >= max(2, int(least * share / 2))) & (_length() > 0)).select("key"),
                  "sample-phrases")
    filters, found = [], None
    while True:
        filters.append(spark.sparkContext.broadcast(_Known(known, max_bits)))
        frequent = saved(_count(texts, filters).where(F.col("n") >= least), "frequent-phrases")
        found = frequent if found is None else found.unionByName(frequent)
        failures = saved(found.where(_length().isin(*range(1, LONGEST))).select("key").join(known, "key", "left_anti"), "border-failures")
        if failures.isEmpty():
            return found
        known = known.unionByName(failures)


def _spelled_out(texts: DataFrame, phrases: DataFrame, max_bits: int) -> DataFrame:
    """``key``, ``lang`` and ``phrase`` of the given keys; every task reports a phrase about once."""
    wanted = texts.sparkSession.sparkContext.broadcast(_Known(phrases, max_bits))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_of, seen = _Runs(), np.empty(0, np.uint64)
        for batch in batches:
            parts, languages = list(_parts(batch)), batch["lang"].to_pylist()
            keys, rows, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for number, part in enumerate(parts):
                for run_keys, inside in runs_of.of(part)[1:]:
                    at = np.flatnonzero(inside & wanted.value.may_hold(run_keys))
                    keys.append(run_keys[at])
                    rows.append(np.full(len(at), number))
                    starts.append(at)
            keys, first = np.unique(np.concatenate(keys), return_index=True)
            fresh = ~np.isin(keys, seen, assume_unique=True)
            keys, first = keys[fresh], first[fresh]
            seen = keys if len(seen) > 4_000_000 else np.r_[seen, keys]
            rows, starts = np.concatenate(rows)[first], np.concatenate(starts)[first]
            order = np.argsort(rows, kind="stable")
            phrases, own, at_part = [], [], -1
            for number, start, key in zip(rows[order].tolist(), starts[order].tolist(), keys[order].tolist()):
                if number != at_part:
                    at_part, part = number, parts[number]
                    _, first_bytes, last_bytes, _ = runs_of.words(part.text)
                    texts_of = part.rows_of(first_bytes) + part.first
                phrases.append(b" ".join(part.text[first_bytes[start] : last_bytes[start + (key & 3) - 1]].split()))
                own.append(languages[texts_of[start]])
            yield pa.record_batch({"key": keys[order].view(np.int64),
                                   "lang": pa.array(own, pa.string()).fill_null(UNKNOWN_LANGUAGE),
                                   "phrase": pa.array(phrases, pa.binary()).cast(pa.string())})

    return texts.mapInArrow(spell, "key long, lang string, phrase string").distinct()


def _with_parts(phrases: DataFrame) -> DataFrame:
    """Add the key of the language and, for every cut, the keys of both parts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_of = _Runs()
        for batch in batches:
            sizes = batch["key"].to_numpy() & 3
            own = np.fromiter(map(_language_key, batch["lang"].to_pylist()), np.uint64, len(sizes))
            hashes = runs_of.words(b" ".join(text_bytes(batch["phrase"])))[0]
            start = np.cumsum(sizes) - sizes
            for k in range(1, LONGEST):
                at = np.flatnonzero(sizes > k)
                right = np.zeros(len(at), np.uint64)
                for size in range(k + 1, LONGEST + 1):
                    here = sizes[at] == size
                    right[here] = runs_of.keys(hashes, size - k, np.uint64(0))[start[at][here] + k]
                left = runs_of.keys(hashes, k, np.uint64(0))[start[at]]
                languages = own[at] & ~np.uint64(3)
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(at)).columns, pa.array(languages.view(np.int64)), pa.array(np.full(len(at), k, np.int32)),
                     pa.array((left ^ languages).view(np.int64)), pa.array((right ^ languages).view(np.int64))],
                    [*batch.schema.names, "empty", "k", "first_part", "rest"])

    return phrases.mapInArrow(cut, "key long, lang string, phrase string, a long, empty long, k int, first_part long, rest long")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50, share: float = 0.2,
                 max_bits: int = 29) -> DataFrame:
    """The phrases of two and three words that belong together most, for each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A-Z count as lower
    case.  Phrases do not cross the characters ``. , ; : ! ?`` or line ends.  A null
    text is empty, a null ``lang`` is ``und``.  A phrase needs ``least``
    occurrences in its language, repeated rows included.

    Returns ``lang``, ``rank`` (from 1, up to ``top``), ``phrase``, its count ``a``, the
    counts ``l`` and ``r`` of its two parts, the number ``n`` of words in the language,
    and ``score``, a million times a * a / (l * r) rounded down, at the cut where that
    is lowest.  A phrase is left out if a longer one around it makes up
    ``inside_percent`` of its occurrences.  Ties go to the more frequent phrase, then to
    the first in byte order.  Without texts there are no rows.
    """
    texts = docs.select("text", "lang").where("text is not null")
    counts = frequent_phrases(texts, least, share, max_bits)
    phrases = counts.where(_length() > 1)
    spelled = _spelled_out(texts, phrases.select("key"), max_bits).join(phrases.withColumnRenamed("n", "a"), "key")
    cuts = saved(_with_parts(spelled), "phrase-cuts")

    longer = (cuts.where(_length() == LONGEST).select(F.explode(F.array("first_part", "rest")).alias("key"), "a")
              .where(_length() == LONGEST - 1).groupBy("key").agg(F.max("a").alias("longest")))
    left = counts.select(F.col("key").alias("first_part"), F.col("n").alias("l"))
    right = counts.select(F.col("key").alias("rest"), F.col("n").alias("r"))
    big = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r")}
    score = F.call_function("div", 1_000_000 * big["a"] * big["a"], big["l"] * big["r"])
    scored = (cuts.join(left, "first_part").join(right, "rest").withColumn("score", score)
              .groupBy("key", "lang", "phrase", "a", "empty").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .join(longer, "key", "left").where(F.expr(f"longest is null or 100 * longest < {inside_percent} * a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "cut.l", "cut.r", "empty", "cut.score").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top)
            .join(counts.select(F.col("key").alias("empty"), "n"), "empty")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(read_table(spark, folder, "documents"))
