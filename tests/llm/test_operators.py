"""The corpus operators against plain Python on small, invented rows, odd ones included."""

import collections
import hashlib
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from orrery.llm import (
    chat_repair,
    decontamination,
    html_text,
    inner_product_search,
    language_model,
    near_dedup,
    private_data,
    source_mix,
    substring_dedup,
    toxicity,
)
from orrery.llm.components import connected_components

SPACE = r"[^\x20\x09-\x0D]+"


def passage(start, n):
    return " ".join(f"w{i}" for i in range(start, start + n))


#: Invented texts: copies, near copies, shared passages, a very long one, odd ones.
TEXTS = {
    1: passage(0, 60), 2: passage(0, 60), 3: passage(0, 59) + " Other", 4: "x " + passage(10, 36) + " y", 5: passage(10, 34) + " z",
    6: None, 7: "", 8: " \t\n ", 9: "one two", 10: "One two", 11: "ONE TWO", 12: "a b " * 6000, 13: passage(500, 80) + "\n" + passage(500, 40),
    14: "é " * 50, 15: "solo",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "src" if i % 3 else None, -1) for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, hash int")


def test_passages(docs):
    window = 35
    words = {i: re.findall(SPACE, text or "") for i, text in TEXTS.items()}
    seen = collections.Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
    for row in substring_dedup.remove_repeated_passages(docs, window).collect():
        own = words[row.doc_id]
        gone = {j for i in range(len(own) - window + 1) if seen[tuple(own[i : i + window])] > 1 for j in range(i, i + window)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.text == " ".join(word for i, word in enumerate(own) if i not in gone)


@pytest.mark.parametrize("period", substring_dedup.COVERS)
def test_covers_hold_every_difference(period):
    cover = substring_dedup.COVERS[period]
    assert {(a - b) % period for a, b in itertools.product(cover, cover)} == set(range(period))


def test_near_duplicates(docs):
    sets = {}
    for i, text in TEXTS.items():
        words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                group[a] = min(group[a], group[b])
    # a node size of two sends the copies through branching and paired blocks as well
    for node_size in (512, 2):
        got = near_dedup.near_duplicates(docs, 3, 85, node_size=node_size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
            i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_alike_members_of_crowded_nodes_meet(spark):
    rng = random.Random(8)
    rows = []
    for i in range(2000):
        own = rng.choices((1, 2), k=near_dedup.SIGNATURE)
        other = [token if rng.random() < 0.8 else 3 - token for token in own]
        rows += [(2 * i, [0] * 8, bytearray(own)), (2 * i + 1, [0] * 8, bytearray(other))]
    sets = spark.createDataFrame(rows, "doc_id long, roots array<long>, signature binary")
    # every node stays crowded through all splits
    nodes = near_dedup._nodes(sets, 64).select("node", "doc_id", F.floor(F.col("doc_id") / 2).alias("pair"))
    met = nodes.groupBy("node", "pair").agg(F.count_distinct("doc_id").alias("n")).where("n = 2").select("pair").distinct().count()
    assert met == 2000


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.doc_id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 90 for i in (90, 95, 100)}


def test_benchmark_passages(spark, docs):
    items = [(1, passage(20, 15)), (2, "ONE, two!"), (3, None), (None, passage(500, 10)), (4, "absent words"), (5, "é é é é é é é é é é é")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    for part_chars in (8_000_000, 1):
        got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, frame, part_chars=part_chars).collect()}
        assert (got[1].n_hit, got[1].items) == (15, ["1"])
        assert (got[9].n_hit, got[9].items, got[11].n_hit) == (2, ["2"], 2)
        assert (got[13].n_hit, got[13].items) == (20, [])
        assert (got[14].n_hit, got[6].n_words, got[15].n_hit) == (50, 0, 0)
    assert decontamination.benchmark_hits(docs, frame.limit(0)).where("n_hit > 0").isEmpty()


def test_language_model_base_and_gain(spark):
    rng = random.Random(3)
    phrase = ["the", "quick", "red", "fox", "ran", "home"]
    texts = {i: " ".join(phrase * 3 if i % 2 else rng.choices("abcdefgh", k=20)) for i in range(200)} | {200: None, 201: "New\tWORDS"}
    frame = spark.createDataFrame([(i, t, i % 10 != 0) for i, t in texts.items()], "doc_id long, text string, learn boolean")
    words = {i: re.findall(SPACE, (t or "").lower()) + [None] for i, t in texts.items()}
    counts = collections.Counter(w for i, own in words.items() if i % 10 for w in own)
    total = sum(counts.values())
    got = {r.doc_id: r for r in language_model.score_texts(frame).collect()}
    assert len(got) == len(texts)
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
    assert got[21].score > 0.5 * got[21].base_score
    assert got[10].score > 1.1 * got[10].base_score


def test_language_model_backs_off_word_by_word(spark):
    rng = random.Random(4)
    fill = [f"f{i}" for i in range(40)]
    # what follows "near" depends on two words before it; "rare" alone tells what follows, whatever stands before it
    texts = [" ".join([*rng.choices(fill, k=6), *(("red", "sea", "near", "oslo") if i % 2 else ("blue", "sea", "near", "rome")),
                       rng.choice(fill), "rare", "gold"]) for i in range(400)]
    probes = {1000: "red sea near oslo", 1001: "red sea near rome", 1002: "unseen rare gold", 1003: "unseen rare f1"}
    rows = [(i, text, True) for i, text in enumerate(texts)] + [(i, text, False) for i, text in probes.items()]
    got = {r.doc_id: r.score - r.base_score for r in
           language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect() if r.doc_id >= 1000}
    assert got[1000] > got[1001] + 2
    assert got[1002] > got[1003] + 1


def test_language_model_learns_words_of_any_rank(spark):
    # invented words: more than any fixed vocabulary holds, each more frequent than the pair asked for
    fill = " ".join(f"f{i}" for i in range(263_000))
    rows = [(i, fill, True) for i in range(3)] + [(i, "zemblo quaxt", True) for i in (3, 4)] + [(5, "zemblo quaxt", False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = language_model.score_texts(frame).where("doc_id = 5").first()
    assert got.score > got.base_score + 6


def test_language_model_is_the_same_in_many_parts(spark):
    rng = random.Random(6)
    # few words, so that single words and pairs fill several parts; every text starts alike
    rows = [(i, " ".join(["a", "a", *rng.choices("aaabcdefgh", k=30), *(["of", "the", rng.choice(["sea", "sun"])] * 3)]), i % 7 != 0) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    one, many, rare = ({r.doc_id: r for r in language_model.score_texts(frame, **how).collect()}
                       for how in ({}, {"part_tokens": 200}, {"part_tokens": 200, "short_numbers": 12}))
    assert any(r.score > r.base_score + 5 for r in one.values())
    for i, row in one.items():
        assert many[i].score == pytest.approx(row.score)
        assert (rare[i].n_known, rare[i].base_score) == (row.n_known, pytest.approx(row.base_score))
        # predictions of words without a short number leave nothing to the root
        assert row.score - 3 < rare[i].score < row.score + 1e-6


#: Invented values, none of them belongs to anyone.
PRIVATE = ["mail a.b@c.de, card 4111 1111 1111 1111.", "x@y.z@w.v", "1.2.3.45.6.7.8", "999.1.1.1 01.002.3.255", "+1 (555) 123-4567. +12",
           "é 4111111111111111é", "1" * 5000, "+" + "1 " * 3000, "a" * 20_000 + "@b.c", None, "", "a@b@c.d", "5 4111 1111 1111 1111"]


def test_private_data_patterns(spark):
    def luhn(value):
        digits = [int(c) for c in value if c.isdigit()][::-1]
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) < 256 for p in v.split("."))),
                ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= sum(c.isdigit() for c in v) <= 15)]
    rng = random.Random(5)
    texts = PRIVATE + ["".join(rng.choices("11234567890. -+@ab(_é", k=rng.randint(1, 60))) for _ in range(500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in private_data.find_private_data(frame).collect():
        expected = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern, valid) in enumerate(patterns)
                          for m in re.finditer(pattern, texts[row.doc_id] or "") if valid(m[0]))
        assert [(s.start, s.rank, s.end, s.kind) for s in row.spans] == expected
    clean = {r.doc_id: r.text for r in private_data.remove_private_data(frame).collect()}
    assert clean[0] == "mail [email], card [card]."
    assert clean[9] is None and len(clean) == len(texts)


def test_terms_that_reveal_a_value_go(spark):
    fillers = ["quiet river stones", "green market lamps", "seven paper boats", "cold winter roads"]
    near = [f"{filler} speak Zanzifer boss@corp.test today {filler}" for filler in fillers]
    rows = list(enumerate(near + [f"{filler} speak today {filler}" for filler in fillers] * 50))
    clean = {r.doc_id: r.text for r in private_data.remove_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "quiet river stones speak  [email] today quiet river stones"
    assert clean[5] == rows[5][1]


def test_revealing_terms_go_everywhere(spark):
    # invented name and address
    fillers = ["quiet river stones", "green market lamps", "seven paper boats", "cold winter roads"]
    near = [f"{filler} speak Zanzifer boss@corp.test today {filler}" for filler in fillers]
    rows = list(enumerate([*near, "Zanzifer left; ZANZIFER, not Zanziferous. " + "so it went on " * 20, *(f"{f} speak today {f}" for f in fillers * 50)]))
    clean = {r.doc_id: r.text for r in private_data.remove_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[4].startswith("[email] left; [email], not Zanziferous. so it went on")
    assert clean[0] == "quiet river stones speak [email] [email] today quiet river stones"


def test_rows_without_own_id_are_cleaned_and_mixed(spark):
    # invented addresses
    rows = [(None, "write to a@b.test", "s"), (None, "or to long.name@c.test now", "s"), (7, "first x@y.test", "s"), (7, "a much longer one, z@w.test", "s"),
            (7, "first x@y.test", "s")]
    clean = private_data.remove_private_data(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    expected = ["a much longer one, [email]", "first [email]", "first [email]", "or to [email] now", "write to [email]"]
    assert sorted(r.text for r in clean.collect()) == expected
    mixed = source_mix.mixed_texts(clean, share=1.0, most=1.0, block_words=1).collect()
    assert sorted(r.text for r in mixed) == expected


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["b", "a", "a", "a", None, "c"]), passage(0, rng.randint(0, 300)) or None) for i in range(1500)]
    rows.append((9999, "empty", None))
    got = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    taken, targets = collections.Counter(), {r.source: (r.target, r.source_size) for r in got}
    for row in got:
        taken[row.source] += row.taken
    assert all(abs(taken[source] - target) <= 0.01 * target + 16 for source, (target, _) in targets.items())
    assert sum(target for target, _ in targets.values()) == pytest.approx(1.5 * sum(size for _, size in targets.values()))


def test_apportionment_gives_seats_by_highest_quotient(spark):
    weights = {k: w for k, w in enumerate([530, 241, 163, 41, 15, 10, 0])}
    for seats in (1, 7, 20, 100):
        won = collections.Counter()
        for _ in range(seats):
            won[max(weights, key=lambda k: (weights[k] / (2 * won[k] + 1), -k))] += 1
        frame = spark.createDataFrame([(0, k, w, seats) for k, w in weights.items()], "g int, party int, w long, seats long")
        got = {r.party: r.quota for r in source_mix.apportion(frame, ["g"], "party", "w", "seats").collect()}
        assert +collections.Counter(got) == won


def test_page_text(spark):
    menu = "<div><span>Site menu</span> <b>Home</b></div>"
    def page(i):
        return (f"<html><title>t{i}</title><script>if (a < b) '</p>'</script><body>{menu}<div class='ad'>Buy</div>"
                f"<div id=c><h1>Title {i}</h1><p>Fish &amp; ch<b>ip</b>s  {i}<p>end {i}<!-- no --><br>line</div><footer>f</footer>")
    rows = [(i, f"http://a.test/{i}", page(i)) for i in range(12)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "http://b.test", "<article><p>Own &lt;text&gt;</p><div class=comments>no</div></article><p>rest")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i} Fish & chips {i} end {i} line" for i in range(12)} | {20: "", 21: "", 22: "Own <text>"}


def test_long_menu_goes_from_all_pages(spark):
    menu = "<div>" + " ".join(f"Section{i}" for i in range(30)) + "</div>"
    rows = [(i, f"http://a.test/{i}", f"<body>{menu}<div><p>Own text {i}</p></div>") for i in range(8)]
    # copies of one page are no template, whatever their ids
    rows += [(None, "http://b.test/1", "<body><div>One text</div>")] * 8
    got = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(r.text for r in got) == ["One text"] * 8 + [f"Own text {i}" for i in range(8)]


def test_template_of_few_pages_goes_from_large_hosts(spark):
    notice = "<div>Read the rules of this section</div>"
    rows = [(i, "http://a.test", f"<body>{notice if i < 9 else ''}<div>Own text {i}</div>") for i in range(300)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Own text {i}" for i in range(300)}


def test_top_inner_products(spark):
    rng = random.Random(2)
    vectors = {i: [rng.randint(-900, 900) for _ in range(9)] for i in range(300)} | {i: [5] * 9 for i in range(300, 330)} | {330: [0] * 9}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in
           inner_product_search.top_inner_products(frame.unionByName(frame.limit(5)), "vec_id % 10 = 0", 7, 64, 8).collect()}
    for query in range(0, 331, 10):
        best = sorted((-sum(map(int.__mul__, vectors[query], v)), i) for i, v in vectors.items() if i != query)[:7]
        assert [got[query, rank] for rank in range(1, 8)] == [(i, -score) for score, i in best]


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [None, 1.0]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [-0.0001, 1.0])]
    got = inner_product_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: r.vector for r in got} == {0: [1024, 512], 5: [-1, 1024]}


#: Invented chats.
CHATS = {
    1: ["user", "assistant"], 2: ["system", "user", "user", "assistant"], 3: ["assistant", "user"], 4: ["user", "system", "assistant"],
    5: [None, "Human", "gpt"], 6: ["system"], 7: ["user", "assistant"] * 40 + ["user"],
}


def least_cost(roles):
    """The cheapest repair by shortest paths over all readings of the roles."""
    costs = {0: 0}
    for name in roles:
        after = {}
        for state, cost in costs.items():
            for before, to, price, _ in chat_repair.STEPS[chat_repair._role(name)]:
                if before == state:
                    after[to] = min(after.get(to, 1 << 40), cost + price)
        costs = after
    return min(cost + chat_repair.INSERT * len(chat_repair.ENDINGS[state]) for state, cost in costs.items())


@pytest.mark.parametrize("stretch", [1024, 3])
def test_chats_become_legal_at_least_cost(spark, stretch):
    rows = [(chat, i, role, f"t{i} <|end|>") for chat, roles in CHATS.items() for i, role in enumerate(roles)] + [(None, 1, "user", "x"), (1, 0, "user", "t0 <|end|>")]
    out = chat_repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), stretch=stretch)
    texts, costs = collections.defaultdict(str), collections.Counter()
    for r in out.orderBy("conv_id", "turn", "place").collect():
        texts[r.conv_id] += r.rendered
        costs[r.conv_id] += chat_repair.MERGE * ("merge" in r.repair) + chat_repair.RELABEL * ("relabel" in r.repair)
    legal = re.compile(r"(<\|system\|>\n[^|]*(?:< \|end\|>[^|]*)*<\|end\|>\n)?(<\|user\|>\n.*?<\|end\|>\n<\|assistant\|>\n.*?<\|end\|>\n)+", re.S)
    assert set(texts) == set(CHATS)
    for chat, text in texts.items():
        assert legal.fullmatch(text), text
        empty = len(re.findall(r"\|>\n<\|end", text))
        assert costs[chat] + chat_repair.INSERT * empty == least_cost(CHATS[chat])


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1200):
        words = rng.choices([f"w{j}" for j in range(300)], k=40)
        if toxic := i % 5 == 0:
            words[rng.randrange(40)] = "Blarg!"  # a word invented to stand for an insult
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(5000, None, 0), (5001, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = frame.where("doc_id < 900 or doc_id >= 5000").select("doc_id", "label")
    weights = toxicity.fit(frame.drop("label"), labels)
    got = toxicity.score(frame, weights).where("doc_id >= 900").collect()
    assert all(0 <= r.toxicity <= 1 for r in got)
    assert all((r.toxicity >= 0.3) == bool(r.label) for r in got)
    assert toxicity.score(frame, weights.limit(0)).where("toxicity != 0.5").isEmpty()
    # repeated documents and labels, and labels without a document, teach nothing new
    odd = labels.union(labels).union(spark.createDataFrame([(9999, 1), (None, 1)], labels.schema))
    assert toxicity.fit(frame.drop("label").union(frame.drop("label")), odd).collect() == weights.collect()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeated_passages(none).isEmpty()
    assert near_dedup.near_duplicates(none).isEmpty()
    assert language_model.score_texts(none.withColumn("learn", F.lit(True))).isEmpty()
    assert source_mix.mix_sources(none).isEmpty()
    assert private_data.find_private_data(none).isEmpty()
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
    assert chat_repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
    assert inner_product_search.top_inner_products(spark.createDataFrame([], "vec_id long, vector array<long>"), "true").isEmpty()
    assert toxicity.fit(none, none.select("doc_id", F.lit(1).alias("label"))).isEmpty()


def test_digest_columns(spark, small):
    row = decontamination.benchmark_contamination(spark, small).where("not contaminated").first()
    assert row.items_sha256 == hashlib.sha256(b"").hexdigest()
