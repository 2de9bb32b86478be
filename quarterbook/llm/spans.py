"""Where patterns match in texts, with Spark SQL functions alone.

Spark returns the strings that a pattern matches but not their places. Splitting the text by the
same pattern gives the pieces between the matches; running sums over the lengths of pieces and
matches then give every match's start and end in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Running sums double their reach in each step; 2^31 is more than any text's length.
DOUBLINGS = 31


def running_sums(values: Column) -> Column:
    """Prefix sums of an integer array, in log2(size) passes over it."""
    steps = F.transform(F.sequence(F.lit(0), F.lit(DOUBLINGS - 1)), lambda e: F.pow(F.lit(2), e).cast("long"))
    return F.aggregate(
        steps, values,
        lambda sums, step: F.when(F.size(sums) > step, F.transform(
            sums, lambda x, i: x + F.when(i >= step, F.get(sums, (i - step).cast("int"))).otherwise(F.lit(0))
        )).otherwise(sums))


def with_matches(frame: DataFrame, text: str, patterns: dict[str, str], hints: dict[str, str] | None = None,
                 context: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Add one column per pattern: array<struct<start, end, value[, before]>> of its leftmost matches.

    ``hints`` names a string that every match of a pattern contains, so that texts without it are
    passed over cheaply. ``context`` names what to keep as ``before`` of the text between the
    previous match and each match. Patterns are Java regular expressions that never
    match the empty string; ``text`` must not be null.
    """
    hints, context, own = hints or {}, context or {}, list(frame.columns)
    none = F.array().cast("array<string>")
    found = {f"{k}_found": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()}
    for k, hint in hints.items():
        found[f"{k}_found"] = F.when(F.contains(F.col(text), F.lit(hint)), found[f"{k}_found"]).otherwise(none)
    pieces = {f"{k}_pieces": F.when(F.size(f"{k}_found") > 0, F.split(text, p, -1)).otherwise(none)
              for k, p in patterns.items()}
    steps = {
        f"{k}_starts": running_sums(F.transform(f"{k}_found", lambda m, i: F.length(F.get(f"{k}_pieces", i)) + F.when(
            i > 0, F.length(F.get(f"{k}_found", i - 1))).otherwise(F.lit(0))))
        for k in patterns}

    def span(k: str, m: Column, i: Column) -> Column:
        start = F.get(f"{k}_starts", i)
        parts = [start.alias("start"), (start + F.length(m)).alias("end"), m.alias("value")]
        if k in context:
            parts.append(context[k](F.get(f"{k}_pieces", i)).alias("before"))
        return F.struct(*parts)

    spans = {k: F.transform(f"{k}_found", lambda m, i: span(k, m, i)) for k in patterns}
    return frame.withColumns(found).withColumns(pieces).withColumns(steps).select(
        *own, *(column.alias(k) for k, column in spans.items()))


def joined(spans: Column) -> Column:
    """Spans with a ``kind`` as one string, kind:start:end, comma-joined in array order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
