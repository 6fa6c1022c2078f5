"""Mixing of sources to target weights by Sainte-Lague apportionment.

Words are dealt out in equal blocks.  Each block goes to the source with the
highest quotient target / (2 * blocks so far + 1), and a source's blocks go to its
shards in the same way, by their sizes.  A shard then takes its quota along a
seeded order of its documents, and starts over if the quota exceeds its words.
All steps are DataFrame operations, and no shard grows with the hottest source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.sources.tables import read_table

#: A word: a run of characters other than white space.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], key: str, weight: str, seats: str) -> DataFrame:
    """Sainte-Lague seats of each party: ``group``, ``key`` and ``quota``.

    ``seats`` holds the number of seats of the party's group.  With n parties and S
    seats, every quota is the rounded exact share times one factor between
    1 - n / 2S and 1 + n / 2S.  So only the few seats around the exact share compete by
    their quotients, and the seats below them are certain.
    """
    whole = Window.partitionBy(*group)
    share = F.col(seats) * F.col(weight) / F.sum(weight).over(whole)
    spread = F.count("*").over(whole) / (2 * F.greatest(F.col(seats), F.lit(1)))
    bounded = (parties.where(F.col(weight) > 0)
               .select(*group, key, weight, seats,
                       F.greatest(F.floor(share * (1 - spread) - 0.5), F.lit(0)).alias("certain"),
                       F.ceil(share * (1 + spread) + 0.5).alias("most"))
               .withColumn("open", F.col(seats) - F.sum("certain").over(whole)))
    best = Window.partitionBy(*group).orderBy(F.desc("quotient"), key)
    contested = (bounded.withColumn("seat", F.explode(F.sequence(F.col("certain") + 1, F.greatest("most", F.col("certain") + 1))))
                 .withColumn("quotient", F.col(weight) / (2 * F.col("seat") - 1))
                 .withColumn("won", (F.row_number().over(best) <= F.col("open")).cast("long")))
    return contested.groupBy(*group, key).agg((F.first("certain") + F.sum("won")).alias("quota"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``number``, ``source_size`` and ``target`` of every source.

    Sources in the order of their names, null last, take the ``weights`` in turn and
    share ``share`` times all words.  A target stops at ``most`` times the source's
    size; the others take over the excess by weight until none is above.
    """
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") - 1) % len(weights) + 1))
               .withColumn("limit", most * F.col("source_size")))
    # sources reach their limits in the order of limit / weight; the level is what one unit of weight gets in the end
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy()
    level = (F.lit(share) * F.sum("source_size").over(everything) - full) / F.sum("weight").over(rest)
    levels = sources.withColumn("level", F.when(level * F.col("weight") <= F.col("limit"), level))
    return levels.select("source", "number", "source_size", F.least(
        F.col("limit"), F.coalesce(F.max("level").over(everything) * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = 16, shards: int = 4096, shard_words: int = 2000, seed: int = 1, kept: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns for every row ``doc_id``,
    ``source``, ``size`` (words; 0 for null), ``source_size``, ``target`` (of its source) and
    ``taken``: words that the mix takes from the document's start, where more than ``size``
    means that it is repeated.  No document gives more than ``most`` times its words.  The
    same input and ``seed`` always give the same mix.  Null is a source of its own.

    All sources together have about ``shards`` shards of at least ``shard_words`` words, in
    proportion to their sizes.  The result also has the columns ``kept`` of ``docs``.
    """
    sizes = saved(docs.select(*kept, "doc_id", "source", n_words(F.col("text")).alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, share, most).withColumn("all", F.lit(0))
    blocks = F.round(F.sum("target").over(Window.partitionBy("all")) / block_words).cast("long")
    quotas = apportion(targets.withColumn("seats", blocks), ["all"], "number", "target", "seats")
    in_all = F.sum("source_size").over(Window.partitionBy("all"))
    n_shards = F.greatest(F.lit(1), F.least(F.floor(F.col("source_size") / shard_words), F.ceil(shards * F.col("source_size") / F.greatest(in_all, F.lit(1)))))
    sources = saved(targets.withColumn("n_shards", n_shards.cast("long")).join(quotas, ["all", "number"], "left")
                    .select(F.col("source").alias("name"), "number", "source_size", "target", "n_shards", "quota"), "source-targets")

    dealt = (sizes.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "n_shards")))
    shard_sizes = dealt.groupBy("number", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("seats"))
    shard_quotas = apportion(shard_sizes, ["number"], "shard", "shard_size", "seats")
    budgets = saved(shard_sizes.join(shard_quotas, ["number", "shard"])
                    .select("number", "shard", "shard_size", (F.col("quota") * block_words).alias("budget")), "shard-budgets")

    before = (Window.partitionBy("number", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size", *kept)
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    rounds = F.floor(F.col("budget") / F.col("shard_size"))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("budget") - rounds * F.col("shard_size") - F.col("start")))
    taken = F.least(rounds * F.col("size") + last, F.floor(most * F.col("size")))
    return (dealt.withColumn("start", start).join(budgets, ["number", "shard"], "left")
            .select(*kept, "doc_id", "source", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The rows that a mix of ``docs`` consists of, by the options of ``mix_sources``.

    Every row is a whole document.  One that the mix takes in part is taken once more or not,
    whichever is nearer, and a document that is taken twice has a row for each ``round``.  All
    columns stay, whatever their names; ``round`` is left out where ``docs`` has a column of that
    name.  Rows may lack a ``doc_id`` or share one.  If no text has words, there are no rows.
    """
    packed = saved(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    mix = mix_sources(packed.select("row", "document.doc_id", "document.source", "document.text"), **options, kept=("row",))
    times = mix.where("taken > 0").select("row", F.round(F.col("taken") / F.col("size")).cast("int").alias("times")).where("times > 0")
    rows = packed.join(times, "row").select("document", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("round"))
    return rows.select("document.*", *([] if "round" in docs.columns else ["round"]))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document in a mix with source weights 5, 2, 1, one and a half times the corpus in size."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source")
