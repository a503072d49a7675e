"""Personal data in texts: email and IP addresses, card and phone numbers.

Strict patterns give the spans that always count.  Looser patterns give candidates, such as
a phone number without its country code or ``name (at) site.org``.  Several labelers vote on
every span, strict and loose: its pattern, lists of known endings and prefixes, its length,
and the words before it.  Nobody has labelled these spans, so expectation-maximisation
estimates from the votes alone how reliable each labeler is, and with that how likely each
span is personal data.  A classifier over other features of the spans is trained on these
likelihoods and decides which candidates are added.

Everything is built-in Spark expressions.  Texts are read once and stay in place; only counts
of vote patterns and feature values are shuffled, of which there are a few hundred at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.readers import table_path
from .running import with_running

KINDS = ("email", "ip", "card", "phone")

# Written so that a long run of matching characters is read once, not from each of its places:
# a match can only begin at the run's start or where the last match ended (\G).
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![A-Za-z0-9+.-])[0-9(][0-9]{1,4}[ ()/.-]{1,2}[0-9][0-9 ()/.-]{4,18}[0-9](?![A-Za-z0-9])",
}
# What a text must hold for a pattern to be tried at all.
NEEDS = {"email": "[@\\[(]", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": "[0-9]"}

# What the labelers know: usual endings of mail hosts, prefixes of card issuers and of countries.
KNOWN = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu)\z",
    "ip": r"\A(?!0|10\.|127\.|22[4-9]|2[3-5][0-9]\.)",
    "card": r"\A(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"\A\+ ?(1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
CUES = {
    "email": r"(?i)(mail|contact|write to|kontakt|correo|courriel)\W*(\w+\W+)?\z",
    "ip": r"(?i)\b(ip|address|host|server|from)\W*\z",
    "card": r"(?i)\b(card|visa|mastercard|credit|karte|carte|tarjeta)\W*(\w+\W+)?\z",
    "phone": r"(?i)\b(tel|phone|call|mobile|fax|telefon|tél|teléfono)\W*(\w+\W+)?\z",
}
MISLEADING = r"(?i)(version|isbn|order|page|total|sum|price|date|id|no|nr|[$€£#=])\W*\z"

CONTEXT = 40
LABELERS = 4
ROUNDS = 20
MIN_LIKELIHOOD = 0.95


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the check digit of the Luhn rule."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        twice = digit * (1 + place % 2)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"\A(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|\z)){4}\z"),
        "card": F.length(digits).between(12, 19) & passes_luhn(digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _parts(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern, each with the gap of text before it."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())
    return F.when(text.rlike(NEEDS[kind]), parts).otherwise(F.lit([]).cast("array<struct<gap:string,match:string>>"))


def _spans(parts: str, before: str, kind: str, strict: bool) -> Column:
    """The valid matches as spans; ``end`` is exclusive, in code points.

    A match begins after all gaps and matches before it, whose length is in ``before``.
    """
    def span(place: Column) -> Column:
        gap, match = place["part"]["gap"], place["part"]["match"]
        begin = place["before"] + F.length(gap)
        return F.struct(F.lit(kind).alias("kind"), begin.alias("start"), (begin + F.length(match)).alias("end"), match.alias("value"),
                        F.lit(strict).alias("strict"), F.substring(gap, -CONTEXT, CONTEXT).alias("before"))

    placed = F.arrays_zip(F.col(parts).alias("part"), F.col(before).alias("before"))
    return F.transform(F.filter(placed, lambda p: _valid(kind, p["part"]["match"])), span)


def _drop_overlapping(found: DataFrame) -> DataFrame:
    """Keep of ``loose`` the spans that overlap no strict one.

    In the order of their starts, a span is free if all strict ones before it end before it
    starts, and the next strict one starts after it ends.
    """
    last = (1 << 31) - 1
    by_start = F.array_sort(F.transform(F.concat("strict", "loose"), lambda s: F.struct(s["start"].alias("start"), s.alias("span"))))
    spans = found.withColumn("spans", F.when(F.size("loose") > 0, by_start).otherwise(F.slice(by_start, 1, 0))["span"])
    spans = spans.withColumns({
        "ends": F.transform("spans", lambda s: F.when(s["strict"], s["end"]).otherwise(0)),
        "starts": F.transform(F.reverse("spans"), lambda s: F.when(s["strict"], s["start"]).otherwise(last))})
    spans = with_running(spans, {"ended": "ends"}, 0, lambda a, b: F.greatest(a, b))
    spans = with_running(spans, {"next": "starts"}, last, lambda a, b: F.least(a, b))
    placed = F.arrays_zip(F.col("spans").alias("span"), F.col("ended").alias("ended"), F.reverse("next").alias("next"))
    free = F.filter(placed, lambda p: ~p["span"]["strict"] & (p["ended"] <= p["span"]["start"]) & (p["next"] >= p["span"]["end"]))
    return spans.select("doc_id", "strict", F.transform(free, lambda p: p["span"]).alias("loose"))


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, strict, loose): spans of the strict patterns, and those of the loose ones that
    overlap none of them."""
    text = F.coalesce("text", F.lit(""))
    searches = [(f"strict {k}", k, STRICT[k], True) for k in KINDS] + [(f"loose {k}", k, p, False) for k, p in LOOSE.items()]
    parts = docs.select("doc_id", *[_parts(text, kind, pattern).alias(name) for name, kind, pattern, _ in searches])
    sized = parts.withColumns({f"{name} sizes": F.transform(name, lambda p: F.length(p["gap"]) + F.length(p["match"]))
                               for name, *_ in searches})
    placed = with_running(sized, {f"{name} before": f"{name} sizes" for name, *_ in searches}, 0, lambda a, b: a + b)
    spans = {strict: F.concat(*[_spans(name, f"{name} before", kind, strict) for name, kind, _, own in searches if own == strict])
             for strict in (True, False)}
    return _drop_overlapping(placed.select("doc_id", spans[True].alias("strict"), spans[False].alias("loose")))


def _by_kind(kind: Column, make: Callable[[str], Column]) -> Column:
    return F.coalesce(*[F.when(kind == k, make(k)) for k in KINDS])


def votes(span: Column) -> Column:
    """What each labeler says of a span: 2 personal data, 0 not, 1 nothing."""
    value, before = span["value"], span["before"]

    def says(yes: Column, no: Column) -> Column:
        return F.when(yes, 2).when(no, 0).otherwise(1)

    known = _by_kind(span["kind"], lambda k: (_digits(value) if k == "card" else value).rlike(KNOWN[k]))
    cue = _by_kind(span["kind"], lambda k: before.rlike(CUES[k]))
    size = F.length(_digits(value))
    likely = _by_kind(span["kind"], lambda k: {"card": size.isin(15, 16), "phone": size.between(10, 13)}.get(k, F.length(value) > 6))
    return F.array(says(span["strict"], ~span["strict"]), says(known, F.lit(False)), says(likely, ~likely),
                   says(cue, before.rlike(MISLEADING)))


def features(span: Column) -> Column:
    """Properties of a span that the classifier learns from, each with few values."""
    value = span["value"]
    texts = [F.least(F.length(_digits(value)), F.lit(20)), F.regexp_extract(value, "([^A-Za-z0-9])", 1),
             F.least(F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")), F.lit(6)),
             F.regexp_extract(span["before"], r"([^\w\s])\s*\z", 1), span["before"].rlike(r"\d\W*\z")]
    return F.array(*[F.concat(span["kind"], F.lit(f" {i} "), t.cast("string")) for i, t in enumerate(texts)])


def _likelihoods(patterns: Column) -> Column:
    """Expectation-maximisation over the vote patterns of one kind (votes, n).

    Each round takes the current likelihoods, measures how often each labeler gives each vote
    on personal data and elsewhere, and computes the likelihoods anew.
    """
    def total(q: Column, labeler: Column | None = None, vote: Column | None = None, yes: bool = True) -> Column:
        def add(done: Column, p: Column) -> Column:
            weight = p["p"]["n"] * (p["q"] if yes else 1 - p["q"])
            return done + (weight if labeler is None else F.when(F.get(p["p"]["votes"], labeler) == vote, weight).otherwise(0.0))
        return F.aggregate(F.arrays_zip(patterns.alias("p"), q.alias("q")), F.lit(0.0), add)

    def once(q: Column, _: Column) -> Column:
        def anew(p: Column) -> Column:
            odds = F.aggregate(F.sequence(F.lit(0), F.lit(LABELERS - 1)), F.log((total(q) + 1) / (total(q, yes=False) + 1)),
                               lambda done, i: done + F.log((total(q, i, F.get(p["votes"], i)) + 1) / (total(q) + 3))
                               - F.log((total(q, i, F.get(p["votes"], i), False) + 1) / (total(q, yes=False) + 3)))
            return 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))))
        return F.transform(patterns, anew)

    first = F.transform(patterns, lambda p: F.aggregate(p["votes"], F.lit(0.0), lambda a, v: a + v) / (2 * LABELERS))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), first, once)


def train_classifier(found: DataFrame) -> dict[str, float]:
    """Weight of each feature value, learned from all spans of ``find_candidates``."""
    spans = (found.select(F.explode(F.concat("strict", "loose")).alias("span"))
             .select("span.kind", votes(F.col("span")).alias("votes"), features(F.col("span")).alias("features")))
    counted = spans.groupBy("kind", "votes", "features").agg(F.count("*").cast("double").alias("n")).checkpoint()
    patterns = (counted.groupBy("kind", "votes").agg(F.sum("n").alias("n"))
                .groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("p")))
    judged = (patterns.select("kind", F.explode(F.arrays_zip("p", _likelihoods(F.col("p")).alias("q"))).alias("x"))
              .select("kind", "x.p.votes", "x.q"))
    yes, no = F.sum(F.col("n") * F.col("q")), F.sum(F.col("n") * (1 - F.col("q")))
    known = counted.join(judged, ["kind", "votes"])
    prior = known.groupBy("kind").agg((yes + 1).alias("all_yes"), (no + 1).alias("all_no"))
    weights = (known.select("kind", "n", "q", F.explode("features").alias("feature")).groupBy("kind", "feature")
               .agg((yes + 0.5).alias("yes"), (no + 0.5).alias("no")).join(prior, "kind")
               .select("feature", F.log(F.col("yes") / F.col("all_yes")) - F.log(F.col("no") / F.col("all_no"))))
    return dict(map(tuple, [*weights.collect(), *prior.select("kind", F.log(F.col("all_yes") / F.col("all_no"))).collect()]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, strict, spans) for every row of ``docs`` (doc_id, text).

    ``strict`` has the spans of the strict patterns, ``spans`` those and the added ones, both by
    start, then in the order of ``KINDS``.  A null text is empty.  Repeated rows stay repeated.
    """
    shared_dir(docs.sparkSession)
    found = find_candidates(docs).checkpoint()
    weights = train_classifier(found)
    if weights:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])

        def likely(span: Column) -> Column:
            odds = F.aggregate(F.concat(F.array(span["kind"]), features(span)), F.lit(0.0),
                               lambda total, name: total + F.coalesce(F.try_element_at(table, name), F.lit(0.0)))
            return 1 / (1 + F.exp(-odds)) >= MIN_LIKELIHOOD
        added = F.filter("loose", likely)
    else:
        added = F.col("loose")

    def ordered(spans: Column) -> Column:
        rank = F.array(*map(F.lit, KINDS))
        return F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"),
            s["kind"].alias("kind"), s["value"].alias("value"))))

    return found.select("doc_id", ordered(F.col("strict")).alias("strict"), ordered(F.concat("strict", added)).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the ``documents`` table: per document the number of strict spans of each
    kind, their hash, and all spans as ``kind:start:end``."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(spark.read.parquet(table_path(root, "documents")))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size("strict") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
