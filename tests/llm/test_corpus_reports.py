"""Phrases, source distances and nearest vectors against plain Python, on invented rows, odd ones included."""

import collections
import math
import random
import re

import numpy as np
import pytest

from orrery.llm import collocations, nearest_vectors, source_divergence


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts of few words, so that phrases repeat, with copies, nulls, empty and long texts."""
    rng = random.Random(5)
    words = ["red", "Red", "blue", "sky", "é", "the", "x1", "don't", "sea"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randrange(1, 40)))
             for _ in range(150)]
    out = [(text, rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", "", None]), i) for i, text in enumerate(texts)]
    copies = [("The red sea, the red sea.", "en", source, -1) for source in ["a"] * 40 + ["b"] * 3]
    return out + copies + [(None, "en", "a", 0), ("", None, None, 0), (" ,. ", "fr", "z", 0), ("new york " * 5000, "de", "b", 0), ("12 !", "xx", "only", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The columns ``key`` and ``n`` clash with names that the operators use themselves."""
    return spark.createDataFrame([(*row, "k") for row in rows], "text string, lang string, source string, n int, key string")


def expected_phrases(rows, least, top):
    counts = collections.defaultdict(collections.Counter)
    for text, lang, *_ in rows:
        own = counts["und" if lang is None else lang]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            own[()] += len(words)
            own.update(words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        candidates = [phrase for phrase, n in own.items() if len(phrase) > 1 and n >= least]
        hidden = {part for phrase in candidates if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 2 * own[phrase] >= own[part]}
        found = []
        for phrase in set(candidates) - hidden:
            score, k = min((1_000_000 * own[phrase] ** 2 // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -own[phrase], " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, own[()], -score


@pytest.mark.parametrize("share, least, top", [(0.0, 10, 2000), (0.3, 3, 7), (1.0, 10, 2000)])
def test_collocations_are_exact_whatever_the_sample_holds(docs, rows, share, least, top):
    found = sorted(map(tuple, collocations.collocations(docs, least=least, top=top, share=share).collect()))
    assert found == sorted(expected_phrases(rows, least, top))
    assert len(found) > 10


def test_a_full_filter_costs_time_only(docs, rows):
    found = sorted(map(tuple, collocations.collocations(docs, max_bits=6).collect()))
    assert found == sorted(expected_phrases(rows, 10, 2000))


def test_scores_pass_64_bits():
    """A share of 10**13 occurrences is still exact."""
    sizes, counts = np.array([4 * 10**13 + 7]), np.array([10**13])
    assert source_divergence._shares(counts, sizes)[0] == 1 + 10**9 * (10**13 + 1) // (4 * 10**13 + 7)


def expected_divergence(rows, top):
    uses, holders = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        uses[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang, held in holders.items():
        kept = [term for term, n in held.items() if n >= 3]
        own = {source: count for (of, source), count in uses.items() if of == lang}
        own[None] = sum(own.values(), collections.Counter())
        share = {source: {t: 1 + 10**9 * (count[t] + 1) // (sum(count[k] for k in kept) + len(kept)) for t in kept} for source, count in own.items()}
        gap = lambda p, q: (p - q) ** 2 // q
        for source in set(own) - {None}:
            p, q = share[source], share[None]
            pairs = sorted((-sum(gap(p[t], share[other][t]) for t in kept), other.encode()) for other in set(own) - {None, source})
            marks = sorted((-gap(p[t], q[t]), t.encode()) for t in kept if own[source][t] and p[t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", marks)):
                yield from ((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("top", [2, 200])
def test_divergence(docs, rows, top):
    found = sorted(map(tuple, source_divergence.divergence(docs, top_terms=top).collect()))
    assert found == sorted(expected_divergence(rows, top))


def test_copies_reach_their_group_collapsed(docs):
    """The 43 copies of one text move as one row for each source and batch."""
    rows = source_divergence._collapsed(docs.coalesce(1).select("lang", "text", "source")).where("text like 'The red sea, the%'").collect()
    assert sorted((row.source, row.copies) for row in rows) == [("a", 40), ("b", 3)]


def clustered(n, seed, width=12):
    """Invented vectors around few centres, of very different lengths."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((9, width))
    return (centres[rng.integers(0, 9, n)] + 0.4 * rng.standard_normal((n, width))) * rng.uniform(0.5, 2, (n, 1))


def test_nearest_vectors_reach_their_recall(spark):
    vectors = clustered(3000, 3)
    vectors[1000:2000] = vectors[0]  # one vector makes up a third of all rows
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, list int")
    found = collections.defaultdict(list)
    for row in nearest_vectors.nearest_vectors(table, "vec_id % 20 = 0", k=10, part_rows=100).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
        assert math.isclose(row.score, vectors[row.query_id] @ vectors[row.vec_id], rel_tol=1e-12)
    hits = 0
    for query in range(0, 3000, 20):
        scores = np.round(vectors @ vectors[query], 9)
        best = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != query][:10]
        hits += len(set(best) & {vec_id for vec_id, _ in found[query]})
        assert found[query] == sorted(found[query], key=lambda match: (-match[1], match[0]))
    assert hits >= 0.93 * 10 * 150


def test_vectors_without_a_direction_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (20, [0.0, 0.0]), (1, None), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, []),
            (6, [2.0]), (None, [9.0, 9.0]), (7, [-1.0, -0.0]), (40, [1.0, 0.0]), (40, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest_vectors(table, "vec_id % 20 = 0", k=3).orderBy("query_id", "rank").collect()
    assert list(map(tuple, found)) == [(0, 1, 6, 2.0), (0, 2, 40, 1.0), (0, 3, 7, -1.0), (40, 1, 6, 2.0), (40, 2, 0, 1.0), (40, 3, 7, -1.0)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert collocations.collocations(docs).count() == 0
    assert source_divergence.divergence(docs).count() == 0
    assert nearest_vectors.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0
