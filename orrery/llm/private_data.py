"""Removal of personal data and of the terms that reveal it.

Patterns find email addresses, IP addresses, card numbers and phone numbers.  These
values are protected entities.  A term may give one away even where the value itself is
gone, so the corpus tells how strongly terms near a value point at it: the
pointwise mutual information of term and value, as a share of the value's own
information content.  Terms whose share exceeds a threshold are generalised to
the kind of value they reveal, or removed if they reveal it all but fully, wherever
they occur in the corpus.

Everything is an expression or a join of DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm.tables import saved
from orrery.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# The patterns find the longest match at the leftmost place without trying again from
# within a run of characters, so their time stays linear on very long runs.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to be tried.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_BYTE = "0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
WORD = r"\p{L}{4,}"
#: Characters on either side of a value in which its context lies.
REACH = 80


def _located(text: Column, pattern: Column) -> Column:
    """Every match with its place: array of (start, end, value), in code points."""
    matches = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                         lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + F.length(match["value"])
        one = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))
    # the text after the last match is a gap without a value
    return F.aggregate(F.filter(matches, lambda match: match["value"].isNotNull()), empty, add, lambda done: done["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                         .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(digits, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _spans_of_kind(text: Column, rank: int, kind: str) -> Column:
    valid = F.filter(_located(text, F.lit(PATTERNS[kind])), lambda match: _is_valid(kind, match["value"]))
    spans = F.transform(valid, lambda match: F.struct(
        match["start"].alias("start"), F.lit(rank).alias("rank"), match["end"].alias("end"), F.lit(kind).alias("kind"),
        match["value"].alias("value")))
    tried = text.contains(HINTS[kind]) if HINTS[kind] else text.rlike("[0-9][ -]?[0-9]")
    return F.when(tried, spans).otherwise(F.array().cast(SPANS))


def personal_spans(text: Column) -> Column:
    """The personal data of a text by start and kind: array of (start, rank, end, kind, value); empty for null."""
    found = F.concat(*(_spans_of_kind(text, rank, kind) for rank, kind in enumerate(KINDS)))
    return F.when(text.isNull(), F.array().cast(SPANS)).otherwise(F.array_sort(found))


def _context_terms(found: DataFrame) -> DataFrame:
    """The terms around every value: ``row``, ``entity``, ``kind``, ``term``, ``start`` and the context's hash."""
    left_from = F.greatest(F.lit(0), F.col("start") - REACH)
    left = F.substring("text", left_from + 1, F.col("start") - left_from)
    right = F.substring("text", F.col("end") + 1, F.lit(REACH))

    def terms(side: str, pattern: str, base: str) -> Column:
        return F.transform(_located(F.col(side), F.lit(pattern)), lambda match: F.struct(
            F.lower(match["value"]).alias("term"), (match["start"] + F.col(base)).alias("start")))

    # words that the reach may have cut are left out
    sides = F.concat(terms("left", rf"(?<=[^\p{{L}}]){WORD}", "left_from"), terms("right", rf"{WORD}(?=[^\p{{L}}])", "right_from"))
    return (found.select("row", "text", F.explode("spans").alias("span"))
            .select("row", "text", "span.start", "span.end", "span.kind", F.xxhash64("span.kind", F.lower("span.value")).alias("entity"))
            .select("row", "kind", "entity", left.alias("left"), right.alias("right"), left_from.alias("left_from"), F.col("end").alias("right_from"))
            .select("row", "kind", "entity", F.xxhash64("left", "right").alias("context"), F.explode(sides).alias("word"))
            .select("row", "kind", "entity", "context", "word.term", "word.start"))


def revealing_terms(docs: DataFrame, near: DataFrame, generalise_at: float, remove_at: float, least_contexts: int = 3) -> DataFrame:
    """The terms that disclose a value, each with the ``mark`` that replaces it: nothing, or the kind of value in brackets.

    With n occurrences of a term, m of them near the value, v places of the value and N
    words, the share of the value's information that the term gives away is
    1 + log(m / n) / log(N / v).  Only terms met in ``least_contexts`` different
    contexts of the value count, since copies of one text are no evidence.
    """
    pairs = (near.select("row", "kind", "entity", "context", "term", "start").distinct().groupBy("kind", "entity", "term")
             .agg(F.count("*").alias("m"), F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= least_contexts))
    places = near.groupBy("entity").agg(F.count_distinct("row", "context").alias("v"))
    words = (docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("n")))
    total = saved(words, "term-counts")
    n_words = total.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    share = 1 + F.log(F.least(F.lit(1.0), F.col("m") / F.col("n"))) / F.log(F.greatest(F.lit(2.0), F.lit(n_words) / F.col("v")))
    mark = F.when(F.col("share") >= remove_at, F.lit("")).otherwise(F.concat(F.lit("["), "kind", F.lit("]")))
    return (pairs.join(total, "term").join(places, "entity").withColumn("share", share)
            .where(F.col("share") >= generalise_at).groupBy("term").agg(F.min(mark).alias("mark")))


def _located_data(docs: DataFrame, generalise_at: float = 0.85, remove_at: float = 0.95) -> DataFrame:
    """All rows and columns of ``docs`` with the ``spans`` and ``terms`` of their texts.

    Personal data is found in the row itself.  Terms come by a join on a digest of the
    text, so neither missing nor repeated ids matter.
    """
    spans = personal_spans(F.col("text"))
    held = saved(docs.select("text", spans.alias("spans")).where(F.size("spans") > 0)
                 .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    near = saved(_context_terms(held), "value-contexts")
    reveal = saved(revealing_terms(docs, near, generalise_at, remove_at), "revealing-terms")
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    marks = (docs.select(F.md5("text").alias("digest"), F.explode(words).alias("word"))
             .join(reveal, F.lower("word") == F.col("term")).groupBy("digest")
             .agg(F.map_from_entries(F.collect_set(F.struct("word", "mark"))).alias("marks")))
    # words hold letters only, so they stand for themselves in a pattern
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys("marks"), "|"), F.lit(r")(?!\p{L})"))
    terms = F.transform(_located(F.col("text"), pattern), lambda match: F.struct(
        match["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), match["end"].alias("end"), F.lit(TERM).alias("kind"),
        F.element_at("marks", match["value"]).alias("value")))
    outside = F.filter(F.coalesce(terms, F.array().cast(SPANS)), lambda t: ~F.exists(
        "spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return (docs.withColumn("digest", F.md5("text")).join(saved(marks, "terms-of-texts"), "digest", "left")
            .withColumn("spans", spans).withColumn("terms", outside).drop("digest", "marks"))


def find_private_data(docs: DataFrame, generalise_at: float = 0.85, remove_at: float = 0.95) -> DataFrame:
    """The places of personal data and of revealing terms in every text.

    ``docs`` has ``doc_id`` and ``text``.  Returns for every row ``doc_id``, ``spans``
    (personal data) and ``terms`` (all occurrences of terms that disclose a value, outside
    all spans): arrays of (start, rank, end, kind, value), by start, in code points with
    the end exclusive.  A term's ``value`` is the mark that replaces it.  Null texts have
    neither.
    """
    return _located_data(docs.select("doc_id", "text"), generalise_at, remove_at)


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced: personal data by its kind in brackets, terms by their mark."""

    def replace(done: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == TERM, span["value"]).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), mark)
        apart = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["pieces"], F.array(piece))).otherwise(done["pieces"]).alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    return F.aggregate(spans, start, replace, lambda done: F.concat(
        F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def remove_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing terms replaced in ``text``; all rows and columns stay, whatever their names."""
    packed = docs.select("text", F.struct(*docs.columns).alias("document"))
    found = _located_data(packed).withColumn("found", F.array_sort(F.concat("spans", "terms")))
    clean = F.when(F.size("found") > 0, sanitised(F.col("text"), F.col("found"))).otherwise(F.col("text"))
    return found.select(*((clean if name == "text" else F.col("document")[name]).alias(name) for name in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, with the terms that reveal it."""
    found = find_private_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *(_count(kind).alias(f"n_{kind}") for kind in KINDS), F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("spans", "terms"))).alias("spans"), F.size("terms").cast("long").alias("n_terms"))
