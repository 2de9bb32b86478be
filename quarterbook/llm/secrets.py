"""Secrets in texts: known formats, and tokens too random to be words.

Passwords after a key word, cloud access ids and long hex strings are found by their format.
Any other long token is a secret when it looks drawn at random from its alphabet. Three tests look
for structure: the chi-squared distance of its characters from a uniform alphabet, the number of runs
above and below the alphabet's middle, and the correlation of neighbouring characters. What passes
them is held against the corpus's ordinary words and structured long tokens: how often each character
follows another there says how probable an ordinary token is. Its probability over that of a random
one bounds the p-value for "this token is ordinary", and a Benjamini-Hochberg threshold per length
class bounds the share of false discoveries. All steps are Spark SQL.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.llm.spans import joined, with_matches
from quarterbook.llm.storage import stored, whole_text

#: Possessive repeats (``++``) match the same text as plain ones here and never backtrack.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+([A-Za-z0-9+/_.=-]++)"""
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}+", "hex": r"[0-9a-f]{32,}+"}
HINTS = {"access": "AKIA"}
KINDS = [*PATTERNS, "random"]
LEAST_VALUE = 8

#: Tokens of these characters and this length are put to the tests.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Encodings from the narrowest alphabet to the widest; a token has the first that holds it.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "capital hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "capitals and digits": string.digits + string.ascii_uppercase,
    "small letters and digits": string.digits + string.ascii_lowercase,
    "alphanumeric": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/-_",
}
#: Departures from randomness that every token may have: chi-squared distance for each character, and
#: the size of the runs' and the neighbours' correlation. Structure exceeds them by so many deviations.
STRUCTURE, DEVIATIONS = {"chi": 0.3, "runs": 0.1, "serial": 0.1}, 3.5
#: Words whose neighbouring characters are counted; those as long as a token only if they have structure.
WORD, TOKEN_LENGTH = r"[A-Za-z0-9+/_-]{2,}+", 20
#: Share of false discoveries allowed, steps of -log10(p) that are told apart, and the largest step.
FALSE_SHARE, STEPS_PER_DECADE, LAST_STEP = 0.01, 10, 400


def has_structure(token: Column, alphabet: str) -> Column:
    """Whether one of the three tests tells the token from random draws of the alphabet."""
    k, n = len(alphabet), F.length(token).cast("double")
    squares = F.aggregate(F.array_distinct(F.split(token, "")), F.lit(0.0), lambda total, c: total + F.pow(
        (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"), F.lit(2.0)))
    shift = STRUCTURE["chi"] * n
    chi = (k * squares / n - n - (k - 1 + shift)) / F.sqrt(2 * (k - 1 + 2 * shift))

    halves = F.translate(token, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    changes = F.lit(0.0)
    for edge in ("01", "10"):
        changes += (F.length(halves) - F.length(F.replace(halves, F.lit(edge), F.lit("")))) / 2
    runs = (F.abs(1 - 2 * changes / (n - 1)) - STRUCTURE["runs"]) * F.sqrt(n - 1)

    middle, variance = (k + 1) / 2, (k * k - 1) / 12
    products = _over_neighbours(token, alphabet, lambda last, x: F.when(last > 0, (last - middle) * (x - middle)).otherwise(0.0))
    serial = (F.abs(products / (n - 1) / variance) - STRUCTURE["serial"]) * F.sqrt(n - 1)
    return F.greatest(chi, runs, serial) > DEVIATIONS


def _over_neighbours(token: Column, alphabet: str, value: Callable[[Column, Column], Column]) -> Column:
    """The sum of ``value`` over each character's predecessor and itself, as places in the alphabet from 1; 0 before the first."""
    def add(so_far: Column, c: Column) -> Column:
        x = F.instr(F.lit(alphabet), c)
        return F.struct(x.alias("last"), (so_far["sum"] + value(so_far["last"], x)).alias("sum"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.split(token, ""), start, add, lambda end: end["sum"])


def _by_encoding(token: Column, value: Callable[[Column, str], Column]) -> Column:
    """``value`` of the token and the alphabet of its encoding."""
    encoding = _encoding(token)
    return F.coalesce(*(F.when(encoding == name, value(token, alphabet)) for name, alphabet in ALPHABETS.items()))


def ordinary_neighbours(texts: DataFrame) -> dict[str, int]:
    """How often two characters stand side by side in ordinary words and in long tokens with structure."""
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).groupBy("word").count()
    ordinary = words.filter((F.length("word") < TOKEN_LENGTH) | _by_encoding(F.col("word"), has_structure))
    pairs = ordinary.select(F.explode(F.regexp_extract_all("word", F.lit("(?=(..))"), F.lit(1))).alias("pair"), "count")
    return {row["pair"]: row["n"] for row in pairs.groupBy("pair").agg(F.sum("count").alias("n")).collect()}  # 66^2 rows at most


def surprise(neighbours: dict[str, int], alphabet: str) -> list[float]:
    """For each character and the next, log10 of the next one's probability in random over that in ordinary tokens.

    Unseen neighbours share the weight of as many sightings as there are different ones (Witten-Bell),
    so a character that ordinary words never have says nothing.
    """
    seen, different = Counter(), Counter()
    for pair, n in neighbours.items():
        seen[pair[0]] += n
        different[pair[0]] += 1
    return [math.log10((seen[a] + different[a]) / (len(alphabet) * neighbours.get(a + b, 0) + different[a])) if seen[a] else 0.0
            for a in alphabet for b in alphabet]


def randomness(token: Column, alphabet: str, neighbours: dict[str, int]) -> Column:
    """-log10 of the p-value for "this token is ordinary"; 0 for a token with structure.

    Ordinary tokens are x times as probable when random with a chance of 1/x at most.
    """
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in surprise(neighbours, alphabet))), " ").cast("array<double>")
    evidence = _over_neighbours(token, alphabet, lambda last, x: F.when(
        last > 0, F.get(table, (last - 1) * len(alphabet) + x - 1)).otherwise(0.0))
    return F.when(has_structure(token, alphabet), 0.0).otherwise(F.greatest(evidence, F.lit(0.0)))


def _encoding(token: Column) -> Column:
    """The first alphabet that holds every character of the token."""
    out = F.lit("base64")
    for name in list(ALPHABETS)[-2::-1]:
        out = F.when(F.translate(token, ALPHABETS[name], "") == "", name).otherwise(out)
    return out


def _length_class(token: Column) -> Column:
    return F.floor(F.log2(F.length(token)))


def discovery_thresholds(tested: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Per length class, the least step of -log10(p) at which tokens count as discoveries.

    ``tested`` has length_class and step. There are at most 31 classes of ``LAST_STEP`` steps, so
    the result is small whatever the input's size.
    """
    counts = tested.groupBy("length_class", "step").count()
    of_class = Window.partitionBy("length_class")
    ranked = counts.withColumn("tests", F.sum("count").over(of_class)).withColumn(
        "so_far", F.sum("count").over(of_class.orderBy(F.desc("step"))))
    passes = F.pow(F.lit(10.0), -F.col("step") / STEPS_PER_DECADE) <= false_share * F.col("so_far") / F.col("tests")
    return ranked.filter(passes).groupBy("length_class").agg(F.min("step").alias("least_step"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every document: doc_id, base, added.

    Both are arrays of (start, kind_no, end, kind, value) by start and then kind, in code points,
    end exclusive; ``base`` holds the matches of the known formats, ``added`` the random tokens.
    A null text counts as empty; an empty text has empty arrays. Repeated rows and ids are kept as
    they are. Other columns are not read.
    """
    def span(s: Column, kind: str) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), s["end"].alias("end"),
                        F.lit(kind).alias("kind"), s["value"].alias("value"))

    def tested(s: Column) -> Column:
        found = _by_encoding(s["value"], lambda token, alphabet: randomness(token, alphabet, neighbours))
        step = F.least(F.floor(found * STEPS_PER_DECADE), F.lit(LAST_STEP))
        return F.struct(_length_class(s["value"]).alias("length_class"), step.alias("step"), span(s, "random").alias("span"))

    texts = documents.select("doc_id", whole_text(F.col("text")).alias("text"))
    neighbours = ordinary_neighbours(texts)
    found = with_matches(texts, "text", PATTERNS | {"token": TOKEN}, HINTS)
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= LEAST_VALUE)
    scanned = stored(found.withColumn("assign", long_enough).select(
        "doc_id", F.array_sort(F.concat(*(F.transform(k, lambda s: span(s, k)) for k in PATTERNS))).alias("base"),
        F.transform("token", tested).alias("tokens")), "secrets")

    tests = scanned.select(F.explode("tokens").alias("t")).select("t.length_class", "t.step")
    least = {row["length_class"]: row["least_step"] for row in discovery_thresholds(tests).collect()}  # 31 rows at most

    def discovered(t: Column) -> Column:
        return F.coalesce(*(F.when(t["length_class"] == c, t["step"] >= step) for c, step in least.items()), F.lit(False))

    return scanned.select("doc_id", "base", F.transform(F.filter("tokens", discovered), lambda t: t["span"]).alias("added"))


def secrets_report(found: DataFrame) -> DataFrame:
    """Counts per kind and digests of the spans that ``find_secrets`` returns."""
    return found.select(
        "doc_id", *(F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.array_sort(F.concat("base", "added"))).alias("spans"))
