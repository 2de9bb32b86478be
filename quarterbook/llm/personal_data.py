"""Personal data in texts: fixed formats, and identifiers found by the company they keep.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their format. They
then act as seeds: the two words before them are patterns, patterns that mostly announce one kind
of seed are trusted, and what else follows a trusted pattern is taken for an identifier of that
kind, which in turn supports further patterns. All steps are Spark SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.spans import joined, with_matches
from quarterbook.llm.storage import stored, text_key, whole_text

#: Possessive repeats (``++``) match the same text as plain ones here and never backtrack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
HINTS = {"email": "@", "phone": "+"}
KINDS = list(PATTERNS)
IP_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"

#: What may be an identifier: a word with a digit or an at sign, and the groups of digits after it.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [0-9(]\S*+)*+"
#: The two words before a candidate are looked for in so many characters first, then in all before it.
CONTEXT_CHARS = 64
ROUNDS = 3
#: Least confidence of a trusted pattern: its believed instances over all its instances plus one.
TRUSTED = 0.8


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern passes the kind's further test."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(IP_PARTS)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _seed_kind(value: Column) -> Column:
    """The first kind of which the value holds an accepted match, or null."""
    return F.coalesce(*(
        F.when(F.exists(F.regexp_extract_all(value, F.lit(PATTERNS[kind]), F.lit(0)), lambda m: _holds(kind, m)), kind)
        for kind in KINDS))


def last_two_words(text: Column) -> Column:
    """The two words that end a text with white space after them, however long they are; else ''."""
    near = F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)
    enough = F.when(near.rlike(r"\s\S++\s++\S++\s++\z"), near).otherwise(text)
    return F.regexp_extract(enough, r"(?<!\S)(\S++\s++\S++)\s++\z", 1)


def _candidate(c: Column) -> Column:
    return F.struct(c["start"], c["end"], c["value"].alias("value"), F.lower(c["before"]).alias("pattern"),
                    _seed_kind(c["value"]).alias("kind"))


def trusted_patterns(edges: DataFrame, rounds: int = ROUNDS, trusted: float = TRUSTED) -> DataFrame:
    """Patterns that announce one kind: pattern, kind, confidence.

    ``edges`` links each pattern to each distinct instance seen after it (pattern, value, kind; the
    kind is null unless the instance is a seed). Every round scores the patterns by the belief in
    their instances and then the other instances by their best trusted pattern.
    """
    believed = edges.select("pattern", "value", F.col("kind").alias("held"), F.when(
        F.col("kind").isNotNull(), 1.0).otherwise(0.0).alias("belief"))
    for k in range(rounds):
        sums = believed.groupBy("pattern").agg(F.count("*").alias("n"), *(
            F.sum(F.when(F.col("held") == kind, F.col("belief")).otherwise(0.0)).alias(kind) for kind in KINDS))
        best = F.greatest(*(F.struct(F.col(kind).alias("sum"), F.lit(kind).alias("kind")) for kind in KINDS))
        patterns = sums.select("pattern", best["kind"].alias("kind"), (best["sum"] / (F.col("n") + 1)).alias("confidence")
                               ).filter(F.col("confidence") >= trusted)
        if k < rounds - 1:
            instances = edges.filter(F.col("kind").isNull()).select("pattern", "value").join(patterns, "pattern").groupBy(
                "value").agg(F.max(F.struct("confidence", "kind")).alias("best"))
            believed = edges.join(instances, "value", "left").select(
                "pattern", "value", F.coalesce("kind", "best.kind").alias("held"),
                F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))).alias("belief"))
    return patterns


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id, base, added.

    Both are arrays of (kind, start, end, value) in code points, end exclusive; ``base`` holds the
    matches of the fixed formats by kind and start, ``added`` what trusted patterns discovered.
    A null text counts as empty; an empty text has empty arrays. Repeated rows and ids are kept as
    they are. Other columns are not read.
    """
    texts = documents.select("doc_id", whole_text(F.col("text")).alias("text"))
    found = with_matches(texts, "text", PATTERNS | {"candidate": CANDIDATE}, HINTS, {"candidate": last_two_words})
    scanned = stored(found.select(
        "doc_id", text_key(F.col("text")).alias("text_key"),
        F.concat(*(F.transform(F.filter(kind, lambda m: _holds(kind, m["value"])), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
            for kind in KINDS)).alias("base"),
        F.transform("candidate", _candidate).alias("candidates")), "personal-data")

    seen = scanned.select("text_key", F.explode("candidates").alias("c")).select("text_key", "c.*").filter("pattern != ''")
    edges = seen.groupBy("pattern", F.lower("value").alias("value")).agg(F.max("kind").alias("kind"))
    patterns = trusted_patterns(edges).select("pattern", F.col("kind").alias("announced"))
    added = seen.filter(F.col("kind").isNull()).join(patterns, "pattern").groupBy("text_key").agg(F.array_sort(F.collect_set(
        F.struct(F.col("announced").alias("kind"), "start", "end", "value"))).alias("added"))
    return scanned.join(added, "text_key", "left").select(
        "doc_id", "base", F.coalesce("added", F.array().cast(added.schema["added"].dataType)).alias("added"))


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts per kind and digests of the spans that ``find_personal_data`` returns."""
    def of(kind: str) -> Column:
        return F.filter("base", lambda s: s["kind"] == kind)

    every = F.concat("base", "added")
    ordered = F.concat(*(F.array_sort(F.filter(every, lambda s: s["kind"] == kind)) for kind in KINDS))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(ordered).alias("spans"))
