"""Language-model scores from a probabilistic suffix tree over words.

The root of the tree knows the smoothed frequency of every word.  Below it,
contexts of the last one, two and three words predict the next word.  A context's
prediction stays in the tree only where its counts diverge from what its own shorter
suffix expects by enough evidence (count times log ratio), so the tree holds
repeated wording and drops chance pairs.  A word is scored in the longest
context that the tree holds, and its shorter suffixes share what that leaves over.

The tree is never in one place.  Every token goes, with the words before it, to the
part of the tree that its last word leads to; there the contexts are counted, tested
and applied to the tokens, and only sums for each text come back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.llm.words import text_bytes
from orrery.sources.tables import read_table

#: Stands for the end of a text; white space never occurs in words.
TEXT_END = b"\n"
#: Words in the longest contexts.
LONGEST = 3
DISCOUNT = 0.75
#: A token ``word`` after ``w3 w2 w1``, all as numbers: from 1 up for the most frequent words, a hash from RARE up for others, 0 before
#: the first word. It counts ``n`` times in contexts of more than ``low`` and at most ``high`` words.
TOKEN = np.dtype([("w1", "i8"), ("w2", "i8"), ("w3", "i8"), ("word", "i8"), ("n", "i8"), ("doc", "i4"), ("low", "i2"), ("high", "i2")])
#: What a part of the tree adds to the score of a text, or (with a ``word``) a rare word whose frequency it replaces.
GAIN = np.dtype([("doc", "i8"), ("word", "i8"), ("score", "f8")])
RARE = 1 << 47
_MULTIPLIER = np.int64(0x1E3779B97F4A7C15)


def _tokens(text: bytes) -> list[bytes]:
    tokens = text.lower().split()
    tokens.append(TEXT_END)
    return tokens


def _saved_alone(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a saved table, without the shuffle files that it was made from."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return saved(df, name)
    finally:
        conf.set(key, before)


def _word_counts(texts: DataFrame, held: int = 400_000) -> DataFrame:
    """Every distinct word with its count in learning texts (0 if it occurs only in others)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})

        for batch in batches:
            for text, learn in zip(text_bytes(batch["text"]), batch["learn"].to_pylist()):
                counts.update(_tokens(text) if learn else dict.fromkeys(_tokens(text), 0))
                if len(counts) > held:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _hash(word: bytes) -> int:
    """The hash of a word, as ``xxhash64(word) | -2**63`` gives it in Spark."""
    return (xxhash.xxh64_intdigest(word, 42) | 1 << 63) - (1 << 64)


def _numbers(words: np.ndarray) -> np.ndarray:
    """Numbers of words from their short numbers or hashes."""
    return np.where(words < 0, words & (RARE - 1) | RARE, words)


def _short(numbers: np.ndarray) -> np.ndarray:
    """Short numbers, and -1 for rare words."""
    return np.where(numbers < RARE, numbers, -1)


def _mixed(*numbers: np.ndarray) -> np.ndarray:
    """One well spread number, not negative, for each row of numbers."""
    mixed = np.int64(0)
    for column in numbers:
        mixed = (mixed + column) * _MULTIPLIER
        mixed = mixed ^ (mixed >> np.int64(32))
    return (mixed * _MULTIPLIER >> np.int64(20)) & np.int64((1 << 43) - 1)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal sorted keys start."""
    if not len(keys[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.r_[True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys])])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of each distinct key, and for every row the place of its key among them."""
    order = np.argsort(keys)
    first = _starts(keys[order])
    places = np.empty(len(keys), np.int32)
    places[order] = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(np.r_[first, len(keys)]))
    return order[first], places


def _wide(rows: np.ndarray) -> np.ndarray:
    """The same rows as a table of whole numbers of eight bytes, which is faster to rearrange."""
    return np.ascontiguousarray(rows).view(np.int64).reshape(len(rows), rows.dtype.itemsize // 8)


def _packed(rows: np.ndarray) -> bytes:
    """Rows as compressed bytes, the first bytes of all rows before the second ones, which makes them much shorter."""
    planes = [np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8).T for column in _wide(rows).T]
    return pa.compress(np.concatenate(planes).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * dtype.itemsize, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(dtype.itemsize, n).T).view(dtype).reshape(n)


def _slices(batches: Iterator[pa.RecordBatch], most: int = 8_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut between texts where more than ``most`` bytes have come together."""
    for batch in batches:
        texts = text_bytes(batch["text"])
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size > most or end == len(texts):
                yield batch.slice(start, end - start), texts[start:end]
                start, size = end, 0


def _text_tokens(texts: list[bytes], learn: list[bool], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of texts with the words before them, and their short numbers or hashes; those of learning texts count once."""
    words, lengths = [], []
    for text in texts:
        tokens = _tokens(text)
        own = np.fromiter(map(numbers.get, tokens, repeat(0)), np.int64, len(tokens))
        rare = np.flatnonzero(own == 0)
        own[rare] = [_hash(tokens[i]) for i in rare.tolist()]
        words += [np.zeros(LONGEST, np.int64), own]
        lengths.append(len(tokens))
    hashes = np.concatenate(words)
    at, words = np.flatnonzero(hashes), _numbers(hashes)
    rows = np.zeros(len(at), TOKEN)
    rows["doc"] = np.repeat(np.arange(len(texts)), lengths)
    rows["n"] = np.array(learn)[rows["doc"]]
    rows["high"] = LONGEST
    for back, name in enumerate(("word", "w1", "w2", "w3")):
        rows[name] = words[at - back]
    return rows, hashes[at]


class Places:
    """Deals tokens to parts of the tree by the word before them.

    A word before more tokens than half a part should hold has a ``spread`` of several
    parts.  Its tokens are dealt by the word before it, or by two words where that
    pair is as frequent (``pairs``).  What follows such a context is counted
    beforehand, and the counts go to all parts of the word.
    """

    def __init__(self, parts: int, spread: np.ndarray):
        self.parts, self.spread, self.pairs = parts, spread, np.empty(0, np.int64)

    def width(self, words: np.ndarray) -> np.ndarray:
        return self.spread[_short(words)]

    def low(self, rows: np.ndarray) -> np.ndarray:
        """The number of words in the longest frequent context of each token."""
        low = (self.width(rows["w1"]) > 1).astype(np.int8)
        if len(self.pairs):
            low[(low > 0) & np.isin(_mixed(rows["w2"], rows["w1"]), self.pairs)] = 2
        # no word stands before the first one, so longer contexts would say the same once more
        low[(low > 0) & (rows["w1"] == 0)] = LONGEST
        return low

    def of(self, rows: np.ndarray) -> np.ndarray:
        before = np.where(rows["low"] == 2, _mixed(rows["w2"], rows["w3"]), np.where(rows["low"] == LONGEST, rows["word"], rows["w2"]))
        return (_mixed(rows["w1"]) + _mixed(before) % self.width(rows["w1"])) % self.parts


def _followers(texts: DataFrame, numbers: Broadcast, places: Broadcast, length: int) -> DataFrame:
    """How often words follow the frequent contexts of ``length`` words in learning texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in _slices(batches):
            rows, _ = _text_tokens(own, batch["learn"].to_pylist(), numbers.value)
            low = places.value.low(rows)
            rows = rows[(rows["n"] > 0) & (low >= length) & ((rows["w1"] != 0) | (length == 1))]
            if length == 1:
                rows["w2"] = 0
            first, group = _groups(_mixed(rows["w1"], rows["w2"], rows["word"]))
            yield pa.record_batch({name: rows[name][first] for name in ("w1", "w2", "word")} | {"n": np.bincount(group, minlength=len(first))})

    return texts.mapInArrow(count, "w1 long, w2 long, word long, n long").groupBy("w1", "w2", "word").agg(F.sum("n").alias("n"))


PACKED = "part long, slice long, n long, data binary"


def _packed_rows(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    part, piece, n, data = zip(*rows) if rows else ((), (), (), ())
    return pa.record_batch({"part": pa.array(part, pa.int64()), "slice": pa.array(piece, pa.int64()), "n": pa.array(n, pa.int64()),
                            "data": pa.array(data, pa.binary())})


def _dealt_followers(followers: DataFrame, places: Broadcast, length: int) -> DataFrame:
    """The counts of frequent contexts, packed for every part that has tokens of them."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros(batch.num_rows, TOKEN)
            for name in ("w1", "w2", "word", "n"):
                rows[name] = batch[name].to_numpy()
            rows["doc"], rows["low"], rows["high"] = -1, length - 1, length
            rows = rows[np.lexsort((rows["word"], rows["w2"], rows["w1"]))]
            for own in np.split(rows, _starts(rows["w1"])[1:]) if len(rows) else []:
                word = own["w1"][:1]
                first, data = int(_mixed(word)[0]), _packed(own)
                yield _packed_rows([((first + i) % places.value.parts, -1, len(own), data) for i in range(int(places.value.width(word)[0]))])

    return followers.mapInArrow(deal, PACKED)


def _gains(rows: np.ndarray, chances: np.ndarray, least_gain: float) -> tuple[np.ndarray, np.ndarray]:
    """What the tree adds to the log10 probability of each token, and where it replaces the frequency of a rare word.

    ``chances`` are the root's probabilities of words with short numbers; its last one is the most that a rare word has.
    """
    word = np.ascontiguousarray(rows["word"])
    rare, mixed = word >= RARE, _mixed(word)
    root = chances[_short(word)]
    # probability from contexts alone, and the share that they leave to the root
    own_chance, rest = np.zeros(len(rows)), np.ones(len(rows))
    # what follows a context once at most does so after longer ones too, and only others can stay in the tree
    at, contexts, able = np.arange(len(rows)), np.zeros(len(rows), np.int32), np.arange(len(rows))
    for length, name in enumerate(("w1", "w2", "w3"), 1):
        first_of_context, contexts = _groups(contexts.astype(np.int64) * _MULTIPLIER + _mixed(rows[name][at]))
        times = np.where((rows["low"][at] < length) & (length <= rows["high"][at]), rows["n"][at], 0)
        total = np.bincount(contexts, times, len(first_of_context))
        first, pairs = _groups(contexts[able].astype(np.int64) * _MULTIPLIER + mixed[at[able]])
        n = np.bincount(pairs, times[able], len(first))
        again = n > 1
        some, n = able[first[again]], n[again]
        context, token = contexts[some], at[some]
        expected = own_chance[token] + rest[token] * root[token]
        kept = n * np.log(n / total[context] / expected) >= least_gain
        own = np.zeros(len(first))
        own[again] = np.where(kept, (n - DISCOUNT) / total[context], 0)
        left = (1 - np.bincount(context, own[again], len(total)))[contexts]
        own_chance[at] *= left
        rest[at] *= left
        own_chance[at[able]] += own[pairs]
        open_contexts, open_tokens = np.zeros(len(total), bool), np.zeros(len(at), bool)
        open_contexts[context], open_tokens[able] = True, again[pairs]
        stay = open_contexts[contexts]
        at, contexts, able = at[stay], contexts[stay], np.flatnonzero(open_tokens[stay])
    replaced = rare & (own_chance > 0)
    return np.log10(np.where(replaced, own_chance, np.where(rare, rest, own_chance / root + rest))), replaced


class TextSums:
    """What texts need from the root: sums over their short-numbered words, and their rare words for a join."""

    def __init__(self, known: np.ndarray, chances: np.ndarray, hashes: np.ndarray):
        self.known, self.base, self.hashes = np.r_[known[:-1], 0], np.r_[np.log10(chances[:-1]), 0], hashes

    def of(self, batch: pa.RecordBatch, doc: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """One row for each text and rare word.  The sums stand in the first row of a text, so that they need no join of their own."""
        number = np.maximum(hashes, -1)
        rare = np.flatnonzero(number < 0)
        # a text without rare words has its least frequent one, zero times
        plain = np.flatnonzero(np.bincount(doc[rare], minlength=batch.num_rows) == 0)
        last = np.maximum.reduceat(number, _starts(doc))
        docs, words = np.r_[doc[rare], plain], np.r_[hashes[rare], self.hashes[last[plain]]]
        times = np.repeat([1, 0], [len(rare), len(plain)])
        order = np.lexsort((words, docs))
        docs, words, times = docs[order], words[order], times[order]
        each = _starts(docs, words)
        docs, words, times = docs[each], words[each], np.add.reduceat(times, each)
        first = np.zeros(len(docs), bool)
        first[_starts(docs)] = True
        sums = {"n_tokens": np.bincount(doc), "own_known": np.bincount(doc, self.known[number]).astype(np.int64),
                "own_base": np.bincount(doc, self.base[number])}
        at = pa.array(docs)
        return pa.record_batch({"doc": at, "doc_id": batch["doc_id"].take(at), "learn": batch["learn"].take(at), "word": words, "times": times}
                               | {name: np.where(first, values[docs], 0) for name, values in sums.items()})


def _dealt_tokens(texts: DataFrame, numbers: Broadcast, places: Broadcast, sums: Broadcast) -> DataFrame:
    """All tokens, packed for the parts of the tree, and under negative part numbers the sums of their texts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (batch, own) in enumerate(_slices(batches)):
            piece = TaskContext.get().partitionId() << 32 | i
            rows, hashes = _text_tokens(own, batch["learn"].to_pylist(), numbers.value)
            text_sums = sums.value.of(batch, rows["doc"], hashes)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, text_sums.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(text_sums)
            out = [(-1 - piece, piece, text_sums.num_rows, sink.getvalue().to_pybytes())]
            rows["low"] = places.value.low(rows)
            part = places.value.of(rows)
            # like tokens side by side take less room
            order = np.argsort(part << 38 | (rows["w1"] & 0x3FFFF) << 20 | np.minimum(rows["doc"], 0xFFFFF))
            rows, part = np.take(_wide(rows), order, axis=0).view(TOKEN).reshape(-1), part[order]
            first = _starts(part)
            out += [(int(part[start]), piece, end - start, _packed(rows[start:end])) for start, end in zip(first.tolist(), [*first[1:].tolist(), len(part)])]
            yield _packed_rows(out)

    return texts.mapInArrow(deal, PACKED)


def score_texts(docs: DataFrame, least_gain: float = 12.0, short_numbers: int = 262_142, part_tokens: int = 1_500_000) -> DataFrame:
    """Score texts by a suffix tree learned from the rows marked ``learn``.

    ``docs`` has ``doc_id``, ``text`` and ``learn``.  Words are runs of characters
    other than white space, with A-Z in lower case; every text ends in one more
    token.  Returns per ``doc_id`` and ``learn``: ``n_tokens``, ``n_known``
    (tokens that learning texts hold), ``train_tokens`` (their number in all),
    ``base_score`` (log10 probability under word frequencies smoothed by 0.1) and
    ``score`` (log10 probability under the tree).  Null texts count as empty, a
    null ``learn`` as false.

    A prediction stays in the tree if it occurred more than once and its evidence
    reaches ``least_gain`` nats, whatever the size of the corpus, and contexts know every
    word.  The ``short_numbers`` most frequent words only take less room; other words go
    by a 63-bit hash, get their frequency by a join in which no word is frequent
    any more, and a prediction of one leaves nothing to the root.  The tree has as many
    parts as it takes to deal each about ``part_tokens`` tokens.
    """
    texts, spark = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn")), docs.sparkSession
    counts = _saved_alone(_word_counts(texts), "word-counts")
    train_tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    chance = (F.col("n") + 0.1) / F.lit(train_tokens + 0.1 * (kinds + 1))
    number = F.xxhash64("word").bitwiseOR(F.lit(-(1 << 63)))
    top = counts.orderBy(F.desc("n"), "word").limit(short_numbers).select("word", "n", chance.alias("chance"), number.alias("hash")).toArrow()
    times, chances = np.r_[0, top["n"].to_numpy(), 0], np.r_[1, top["chance"].to_numpy(), 1]
    chances[-1] = chances[-2]
    numbers = {word: i for i, word in enumerate(top["word"].to_pylist(), 1)}
    # a word and the end of a text take about six bytes each
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 6)).first()[0] or 0
    parts = 1 + size // (6 * part_tokens)
    # as many texts start as end
    times[0] = times[numbers.get(TEXT_END, 0)]
    places = Places(parts, np.where(times > part_tokens // 2, np.minimum(parts, 4 * times // part_tokens), 1))
    numbers, sums = spark.sparkContext.broadcast(numbers), spark.sparkContext.broadcast(TextSums(times > 0, chances, np.r_[0, top["hash"].to_numpy()]))
    dealt = []
    if places.spread.max() > 1:
        single = _saved_alone(_followers(texts, numbers, spark.sparkContext.broadcast(places), 1), "followers")
        pairs = single.where((F.col("n") > part_tokens // 2) & (F.col("word") != numbers.value.get(TEXT_END, 0))).select("w1", "word").toArrow()
        frequent = [(single, 1)]
        if len(pairs):
            places = Places(parts, places.spread)
            places.pairs = _mixed(pairs["w1"].to_numpy(), pairs["word"].to_numpy())
            frequent.append((_followers(texts, numbers, spark.sparkContext.broadcast(places), 2), 2))
        at = spark.sparkContext.broadcast(places)
        dealt = [_dealt_followers(followers, at, length) for followers, length in frequent]
    tokens = _dealt_tokens(texts, numbers, spark.sparkContext.broadcast(places), sums)
    for followers in dealt:
        tokens = tokens.union(followers)

    def apply_part(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:
            return table
        lengths = table["n"].to_pylist()
        rows, end = np.empty(sum(lengths), TOKEN), 0
        for data, n in zip(table["data"], lengths):
            rows[end : end + n] = _unpacked(data.as_py(), n, TOKEN)
            end += n
        scores, replaced = _gains(rows, chances, least_gain)
        out, end = [], 0
        for piece, n in zip(table["slice"].to_pylist(), lengths):
            start, end = end, end + n
            if piece < 0:
                continue
            doc, word, other = rows["doc"][start:end], rows["word"][start:end], replaced[start:end]
            gained = np.bincount(doc, scores[start:end])
            changed = np.flatnonzero(gained)
            gains = np.zeros(len(changed) + np.count_nonzero(other), GAIN)
            gains["doc"] = np.r_[changed, doc[other]]
            gains["score"][: len(changed)] = gained[changed]
            gains["word"][len(changed) :] = word[other]
            if len(gains):
                out.append((0, piece, len(gains), _packed(gains)))
        return pa.Table.from_batches([_packed_rows(out)])

    def add_up(table: pa.Table) -> pa.Table:
        gains = [np.empty(0, GAIN)]
        for part, n, data in zip(table["part"].to_pylist(), table["n"].to_pylist(), table["data"]):
            if part < 0:
                rows = pa.ipc.open_stream(data.as_py()).read_all()
            else:
                gains.append(_unpacked(data.as_py(), n, GAIN))
        gains = np.concatenate(gains)
        docs, words, own_score, used = rows["doc"].to_numpy(), rows["word"].to_numpy(), rows["own_base"].to_numpy().copy(), rows["times"].to_numpy().copy()
        first = _starts(docs)
        own_score[first] += np.bincount(gains["doc"], gains["score"], len(first))
        replaced = gains[gains["word"] > 0]
        keys = _mixed(docs, _numbers(words))
        order = np.argsort(keys)
        np.subtract.at(used, order[np.searchsorted(keys, _mixed(replaced["doc"], replaced["word"]), sorter=order)], 1)
        return rows.drop_columns("doc").append_column("own_score", pa.array(own_score)).append_column("used", pa.array(used))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    gains = _saved_alone(tokens.groupBy("part").applyInArrow(apply_part, PACKED), "suffix-tree-gains")
    rows = (gains.groupBy("slice")
            .applyInArrow(add_up, f"doc_id {id_type}, learn boolean, word long, times long, n_tokens long, own_known long, own_base double, "
                                  "own_score double, used long"))
    words = counts.select(number.alias("word"), (F.col("n") > 0).cast("long").alias("known"), F.log10(chance).alias("base"))
    return (rows.join(words, "word").groupBy("doc_id", "learn")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.expr("own_known + times * known")).alias("n_known"),
                 F.sum(F.expr("own_base + times * base")).alias("base_score"), F.sum(F.expr("own_score + used * base")).alias("score"))
            .withColumn("train_tokens", F.lit(train_tokens).cast("long")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from nine tenths of them chosen by their id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return score_texts(docs).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score")
