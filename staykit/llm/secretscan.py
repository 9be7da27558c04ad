"""Credentials and other random strings in text.

Three patterns find credentials by their form: assignments to a telling name,
access key ids and long hexadecimal runs. Beyond them, every long token is
read by two first-order Markov models of characters, one of random strings and
one of ordinary identifiers; a token far likelier to be random is reported
too. All of it is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staykit.llm.corpus import read_documents, whole_texts

#: Kinds of credentials in the order in which they are listed, their patterns,
#: and the group and least length that a match must have.
CREDENTIALS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
#: Stands for each character of a credential; no text holds this code point.
MASK = "\uffff"
#: No secret is found in a text without such a run.
LONG_RUN = r"[A-Za-z0-9+/_.=-]{12,}"
#: A whole run of token characters that no credential touches.
FREE_TOKEN = rf"(?<![{MASK}A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}+(?!{MASK})"
MATCHES_AT_ONCE = 256
#: Natural logarithm of how much likelier "random" must be than "ordinary".
LEAST_RATIO = 12.0
#: Documents, drawn by a hash of the id, whose words stand for ordinary ones.
TRAINING_DOCUMENTS = 2000
#: Code points of token characters lie from "+" to "z".
FIRST, LAST = ord("+"), ord("z")
WIDTH = LAST - FIRST + 1

#: Weight, in counts, of a character's own share beside its pairs.
BACKED = 10

SPANS = "array<struct<start: int, rank: int, kind: string, end: int>>"


def bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is read."""
    return F.transform(F.array(value), use)[0]


def matched_parts(text: Column, pattern: str) -> Column:
    """Each leftmost match that doesn't overlap an earlier one, with the text in
    the ``gap`` before it; the last part has no match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.arrays_zip(F.split(text, pattern).alias("gap"), matches.alias("match"))


def found_spans(text: Column, pattern: str, kind: str, rank: int, keep=None) -> Column:
    """Spans of all leftmost matches that don't overlap, in code points; with
    ``keep``, a condition on a match, only those that meet it. Matches are taken
    a few hundred at a time, so that no long list is copied for each of them."""
    none = F.array().cast(SPANS)

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")
        )
        wanted = part["match"].isNotNull() if keep is None else part["match"].isNotNull() & keep(part["match"])
        return F.struct(
            end.alias("at"), F.when(wanted, F.concat(found["spans"], F.array(span))).otherwise(found["spans"]).alias("spans")
        )

    def shifted(run: Column, by: Column) -> Column:
        return F.transform(run["spans"], lambda span: F.struct(
            (span["start"] + by).alias("start"), span["rank"].alias("rank"), span["kind"].alias("kind"), (span["end"] + by).alias("end")
        ))

    def joined(runs: Column) -> Column:
        starts = F.aggregate(
            runs, F.array(F.lit(0)), lambda starts, run: F.concat(starts, F.array(F.element_at(starts, -1) + run["at"]))
        )
        return F.flatten(F.zip_with(runs, F.slice(starts, 1, F.size(runs)), shifted))

    def spans(parts: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(parts), F.lit(MATCHES_AT_ONCE))
        empty = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return bound(F.transform(first, lambda i: F.aggregate(F.slice(parts, i, F.lit(MATCHES_AT_ONCE)), empty, add)), joined)

    return F.when(text.rlike(pattern), bound(matched_parts(text, pattern), spans)).otherwise(none)


def long_enough(group: int, least: int, pattern: str):
    return lambda match: F.char_length(F.regexp_extract(match, pattern, group)) >= least


def masked(text: Column, pattern: str, keep) -> Column:
    """``text`` with every character of the matches that ``keep`` accepts
    replaced by MASK."""
    def part(p: Column) -> Column:
        cover = F.repeat(F.lit(MASK), F.char_length(p["match"]))
        return F.concat(p["gap"], F.when(p["match"].isNull(), "").when(keep(p["match"]), cover).otherwise(p["match"]))

    return bound(
        text, lambda t: F.when(t.rlike(pattern), F.array_join(F.transform(matched_parts(t, pattern), part), "")).otherwise(t)
    )


def without_credentials(text: Column) -> Column:
    """``text`` with all credentials that the three patterns find masked."""
    text = F.translate(text, MASK, " ")
    for pattern, group, least in CREDENTIALS.values():
        text = masked(text, pattern, long_enough(group, least, pattern))
    return text


def credential_spans(text: Column) -> Column:
    """Spans of the three patterns, by start, then kind as listed."""
    kinds = [
        found_spans(text, pattern, kind, rank, long_enough(group, least, pattern))
        for rank, (kind, (pattern, group, least)) in enumerate(CREDENTIALS.items())
    ]
    return F.sort_array(F.concat(*kinds))


def labelled_tokens(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Samples to learn from: ``token`` and ``is_random``. Random ones are
    digests of ids in the usual notations; ordinary ones are the words of
    about ``training_documents`` documents, also in capitals."""
    share = training_documents / max(docs.count(), 1)
    drawn = whole_texts(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    digest = F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256)
    coded = F.base64(F.unhex(digest))
    random = drawn.select(F.explode(F.array(digest, coded, F.upper(coded))).alias("token"), F.lit(True).alias("is_random"))
    word = F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9_-]{6,}"), F.lit(0)))
    words = drawn.select(word.alias("word"))
    ordinary = words.select(F.explode(F.array("word", F.upper("word"))).alias("token"), F.lit(False).alias("is_random"))
    return random.unionAll(ordinary)


def train(samples: DataFrame) -> list[float]:
    """For each pair of neighbouring characters, the logarithm of how much
    likelier the second is after the first in random strings than in ordinary
    ones. Counts of pairs, which the alphabet bounds, reach the driver."""
    places = F.sequence(F.lit(1), F.char_length("token") - 1)
    pairs = samples.where(F.char_length("token") > 1).select(
        "is_random", F.explode(F.transform(places, lambda i: F.substring(F.col("token"), i, F.lit(2)))).alias("pair")
    )
    counts = {True: [[0] * WIDTH for _ in range(WIDTH)], False: [[0] * WIDTH for _ in range(WIDTH)]}
    for is_random, pair, n in pairs.groupBy("is_random", "pair").count().collect():
        a, b = (ord(c) - FIRST for c in pair)
        if 0 <= a < WIDTH and 0 <= b < WIDTH:
            counts[is_random][a][b] += n
    random, ordinary = transitions(counts[True]), transitions(counts[False])
    return [round(math.log(x / y), 3) for x, y in zip(random, ordinary)]


def transitions(counts: list[list[int]]) -> list[float]:
    """Probability of each character after each, row by row; after characters
    with few counts, mostly the character's own share."""
    totals = [sum(column) + 0.5 for column in zip(*counts)]
    shares = [total / sum(totals) for total in totals]
    return [(n + BACKED * share) / (sum(row) + BACKED) for row in counts for n, share in zip(row, shares)]


def random_ratio(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token: random over ordinary."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)
    steps = F.zip_with(
        codes, F.slice(codes, 2, F.greatest(F.char_length(token), F.lit(1))), lambda a, b: F.get(F.lit(ratios), a * WIDTH + b)
    )
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.coalesce(step, F.lit(0.0)))


def is_random(ratios: list[float]):
    return lambda token: random_ratio(token, ratios) > LEAST_RATIO


def free_tokens(text: Column, ratios: list[float]) -> Column:
    """Spans of random tokens that touch no credential."""
    spans = bound(
        without_credentials(text), lambda hidden: found_spans(hidden, FREE_TOKEN, RANDOM, len(CREDENTIALS), is_random(ratios))
    )
    return F.when(text.rlike(LONG_RUN), spans).otherwise(F.array().cast(SPANS))


def with_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with the ``credentials`` that the patterns find in ``text``
    and ``spans``, which adds random tokens that touch none of them. Spans are
    in code points, end exclusive, by start, then kind. A null text has none.
    Columns of these names are replaced."""
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("credentials", credential_spans(text))
    return found.withColumn("spans", F.sort_array(F.concat("credentials", free_tokens(text, ratios))))


def cleaned(text: Column, ratios: list[float], mark: str = "[SECRET]") -> Column:
    """``text`` with a mark in place of every secret, one for secrets without
    anything between them."""
    hidden = masked(without_credentials(text), FREE_TOKEN, is_random(ratios))
    shown = bound(hidden, lambda t: F.when(F.contains(t, F.lit(MASK)), F.regexp_replace(t, f"{MASK}+", mark.replace("$", r"\$"))).otherwise(text))
    return F.when(text.rlike(LONG_RUN), shown).otherwise(text)


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span, overlapping ones together, replaced."""

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"]).alias("out"),
        )

    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        replace,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))),
    )


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scanned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the patterns'
    spans and the list of all spans."""
    docs = read_documents(spark, source_dir)
    found = with_spans(docs.select("doc_id", "text"), train(labelled_tokens(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("credentials", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, CREDENTIALS)
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("credentials")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
