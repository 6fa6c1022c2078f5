"""Groups of thousands of near copies: all links are found, at a cost in proportion to the group."""

import numpy as np
from pyspark.sql import functions as F

from orrery.llm import near_dedup
from orrery.llm.tables import map_groups


def test_cost_grows_with_the_group_not_its_square(spark):
    """Ids in a made-up group are alike, but for 40 of them, which are alike in fours."""
    rows = {}

    def alike(part):
        ids = part["doc_id"].to_numpy()
        kind = np.where((ids % 50 == 0) & (ids <= 2000), -(ids // 200) - 1, 0)
        return near_dedup._stars(ids, kind)

    for size in (2000, 4000):
        seen = []

        def compare(parts):
            seen.append(parts.count())
            return map_groups(parts, ["part"], alike, "a long, b long").where("a != b")

        members = spark.range(1, size + 1).select(F.lit(7).cast("long").alias("group"), F.col("id").alias("doc_id"), F.lit(size).cast("long").alias("members"))
        found = {r.doc_id: r.component for r in near_dedup._linked_groups(members, 100, compare).collect()}
        for i in range(1, size + 1):
            apart = i % 50 == 0 and i <= 2000
            alike_ids = [j for j in range(i // 200 * 200, i // 200 * 200 + 200, 50) if 0 < j <= 2000] if apart else [1]
            assert found.get(i, i) == min(alike_ids)
        rows[size] = sum(seen)
    assert rows[4000] <= 2.2 * rows[2000] and rows[2000] < 4 * 2000


def test_near_copies_join_through_each_other(spark):
    """Invented copies of one text, each with its own changed words, in nodes far smaller than the group."""
    rng = np.random.default_rng(8)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(f"x{rng.integers(1 << 30)}" if i == at else word for i, word in enumerate(base)) for at in rng.integers(0, 120, 400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(words[i : i + 3]) for i in range(len(words) - 2)} for words in map(str.split, texts)]
    group = list(range(400))
    for a in range(400):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 95 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table, 3, 95, node_size=48).collect()}
    assert found == dict(enumerate(group))


def test_lookalikes_stay_in_one_node_a_tree(spark):
    """Invented texts that share most words: however many there are, each takes one path through every tree."""
    rng = np.random.default_rng(9)
    texts = [" ".join(f"x{rng.integers(1 << 30)}" if rng.random() < 0.05 else f"w{i}" for i in range(150)) for _ in range(300)]
    sets = near_dedup._features(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 8)
    found = near_dedup._nodes(sets, 2).groupBy("doc_id").count().agg(F.max("count"), F.count("*")).first()
    assert found[0] <= 8 and found[1] > 290
