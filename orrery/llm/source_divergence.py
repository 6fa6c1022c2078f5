"""How the wording of each source departs from the others of its language.

Copies of a text, which large corpora hold in thousands, are collapsed first: equal
texts of a language become one group with the number of times each source holds it.
The group is tokenized once, and its counts enter with those numbers as weights.  Tasks
collapse what they hold before anything moves, so a text that fills a third of the
corpus reaches its group as one row for each batch.

The comparison of sources is sparse: only terms that one of two sources uses are
evaluated.  All other terms share one value for the pair and are added as a number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.llm.words import text_bytes
from orrery.sources.tables import read_table

#: Maps A-Z to a-z and every other ASCII character that is no letter to a blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
#: Shares are whole numbers of this part of one.
SCALE = 1_000_000_000


def _collapsed(docs: DataFrame) -> DataFrame:
    """One row for each text, language and source of a batch, with the number of its copies."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(["lang", "text", "source"]).aggregate([([], "count_all")])
            yield from groups.rename_columns(["lang", "text", "source", "copies"]).to_batches()

    return docs.mapInArrow(collapse, "lang string, text string, source string, copies long")


class _TermCounts:
    """Weighted counts and document frequencies of terms, by language and source."""

    def __init__(self):
        self.counts: dict[tuple[str, str], Counter] = {}
        self.documents: dict[tuple[str, str], Counter] = {}

    def add(self, text: bytes, copies: dict[tuple[str, str], int]) -> None:
        terms = text.translate(LETTERS).split()
        distinct = Counter(terms) if sum(copies.values()) > 1 else None
        for group, weight in copies.items():
            counts, documents = self.counts.setdefault(group, Counter()), self.documents.setdefault(group, Counter())
            if weight == 1:
                counts.update(terms)
                documents.update(set(terms))
            else:
                for term, n in distinct.items():
                    counts[term] += n * weight
                    documents[term] += weight

    def __len__(self) -> int:
        return sum(map(len, self.counts.values()))

    def rows(self) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in self.counts.items():
            documents = self.documents[lang, source]
            yield pa.record_batch({
                "lang": pa.array([lang] * len(counts), pa.string()), "source": pa.array([source] * len(counts), pa.string()),
                "term": pa.array(list(counts), pa.binary()).cast(pa.string()), "n": pa.array(list(counts.values()), pa.int64()),
                "documents": pa.array([documents[term] for term in counts], pa.int64())})


def term_counts(docs: DataFrame, held: int = 1_000_000) -> DataFrame:
    """``lang``, ``source``, ``term``, its count ``n`` and its number of ``documents``, each text tokenized once.

    Rows are partial sums: a task reports what it holds after ``held`` terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, group, copies = _TermCounts(), None, {}
        for batch in batches:
            columns = batch["lang"].to_pylist(), batch["source"].to_pylist(), text_bytes(batch["text"]), batch["copies"].to_pylist()
            for lang, source, text, n in zip(*columns):
                if (lang, text) != group:
                    if group:
                        terms.add(group[1], copies)
                    group, copies = (lang, text), {}
                copies[lang, source] = copies.get((lang, source), 0) + n
            if len(terms) > held:
                yield from terms.rows()
                terms = _TermCounts()
        if group:
            terms.add(group[1], copies)
        yield from terms.rows()

    texts = _collapsed(docs).withColumn("digest", F.xxhash64("text"))
    return (texts.repartition("lang", "digest").sortWithinPartitions("lang", "digest", "text").drop("digest")
            .mapInArrow(count, "lang string, source string, term string, n long, documents long"))


def _kept_terms(counts: DataFrame, least_documents: int) -> DataFrame:
    """``lang``, ``term`` and its ``uses`` (source, n) for terms in enough documents of their language."""
    return (counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).drop("documents"))


def _share(count: Column, size: Column) -> Column:
    """The smoothed share of a term, as a whole number from 1 on; exact for counts of any size."""
    return F.call_function("div", F.lit(SCALE) * (count + 1).cast("decimal(28,0)"), F.greatest(size, F.lit(1)).cast("decimal(38,0)")) + 1


def _shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The same shares inside tasks, by long division in three steps."""
    share, rest = np.zeros(len(counts), np.int64), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, sizes)
        share = share * 1000 + digits
    return share + 1


class _Gaps:
    """Sums over the terms that one of two sources of a language uses, as matrices of sources."""

    def __init__(self, sizes: np.ndarray):
        self.sizes, self.unused = sizes, _shares(np.zeros(len(sizes), np.int64), sizes)
        self.values, self.terms = np.zeros((2, len(sizes), len(sizes)), np.int64)

    def add(self, terms: np.ndarray, sources: np.ndarray, counts: np.ndarray) -> None:
        """Add terms by their uses: numbers of the term and the source, and the count."""
        shares = np.tile(self.unused, (terms.max() + 1, 1))
        shares[terms, sources] = _shares(counts, self.sizes[sources])
        used = np.zeros(shares.shape, bool)
        used[terms, sources] = True
        for source, unused in enumerate(self.unused):
            own = used[:, source]
            for rows, first in ((own, shares[own, source, None]), (~own, unused)):
                gaps = (first - shares[rows]) ** 2 // shares[rows]
                counted = own[rows, None] | used[rows]
                self.values[source] += np.where(counted, gaps, 0).sum(axis=0)
                self.terms[source] += counted.sum(axis=0)


def _gaps(terms: DataFrame, groups: pa.Table) -> DataFrame:
    """Partial sums for each pair of sources: ``value``, and the number of ``terms`` in it."""
    sizes: dict[str, dict[str, int]] = {}
    for lang, source, size in zip(*(groups[name].to_pylist() for name in ("lang", "source", "size"))):
        sizes.setdefault(lang, {})[source] = size
    known = terms.sparkSession.sparkContext.broadcast(sizes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, _Gaps] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                own = known.value[lang]
                gaps = found.setdefault(lang, _Gaps(np.array(list(own.values()), np.int64)))
                rows = batch["uses"].filter(pc.equal(batch["lang"], lang))
                uses = rows.flatten()
                numbers = pc.index_in(uses.field("source"), pa.array(list(own), pa.string())).to_numpy()
                of_term = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
                gaps.add(of_term, numbers, uses.field("n").to_numpy())
        for lang, gaps in found.items():
            names = pa.array(list(known.value[lang]), pa.string())
            source, item = np.indices(gaps.values.shape).reshape(2, -1)
            yield pa.record_batch({"lang": pa.array([lang] * len(source), pa.string()), "source": names.take(pa.array(source)),
                                   "item": names.take(pa.array(item)), "value": gaps.values.ravel(), "terms": gaps.terms.ravel()})

    return terms.mapInArrow(compare, "lang string, source string, item string, value long, terms long")


def divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark a source.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored and nulls
    count as empty strings.  Terms are runs of letters and non-ASCII characters, A-Z in
    lower case; those in fewer than ``least_documents`` documents of the language are left
    out, copies counting each time.  A term's share p of a source or of the whole language is
    its count plus one, in billionths of all counts so smoothed.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 for each
    source and part; ties by ``item``).  Part ``pair`` has the sum of (p - q)^2 / q over all terms for
    every other source, q being its shares.  Part ``term`` has the same value for up to
    ``top_terms`` single terms that the source uses more than its language does.  Every
    quotient is rounded down.  Sources without terms get pairs; an empty table gives no rows.

    The sizes of all sources are broadcast.  They are few against the result, which has a row for
    every pair of them.
    """
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "text", "source")))
    terms = saved(_kept_terms(term_counts(texts), least_documents), "source-terms")
    uses = terms.select("lang", "term", F.explode("uses").alias("use")).select("lang", "term", "use.*")
    kinds = terms.groupBy("lang").agg(F.count("*").alias("kinds"))
    used = uses.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    groups = saved(texts.select("lang", "source").distinct().join(kinds, "lang", "left").join(used, ["lang", "source"], "left")
                   .na.fill(0, ["kinds", "used"]).withColumn("size", F.col("used") + F.col("kinds")), "source-sizes")
    languages = groups.groupBy("lang").agg((F.sum("used") + F.first("kinds")).alias("lang_size"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    sums = _gaps(terms, groups.select("lang", "source", "size").toArrow()).groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"), F.sum("terms").alias("terms"))
    unused = _share(F.lit(0), F.col("size"))
    others = groups.select("lang", F.col("source").alias("item"), unused.alias("q"))
    pairs = (groups.select("lang", "source", "kinds", unused.alias("p")).join(others, "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value", "terms"])
             .withColumn("value", F.expr("value + (kinds - terms) * ((p - q) * (p - q) div q)"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank")))

    everywhere = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["n"])
    marks = (terms.select("lang", F.col("term").alias("item"), everywhere.alias("total"), F.explode("uses").alias("use"))
             .select("lang", "item", "total", "use.*")
             .join(groups.select("lang", "source", "size"), ["lang", "source"]).join(languages, "lang")
             .withColumn("p", _share(F.col("n"), F.col("size"))).withColumn("q", _share(F.col("total"), F.col("lang_size")))
             .where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q"))
             .select("lang", "source", F.lit("term").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
             .where(F.col("rank") <= top_terms))
    return pairs.unionByName(marks)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The distance between all sources of each language, and the 200 terms that mark each most."""
    return divergence(read_table(spark, folder, "documents"))
