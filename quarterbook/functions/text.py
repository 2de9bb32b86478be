"""Text expressions: white space, keyword matching and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words whose presence in an account description marks an expense line.
EXPENSE_KEYWORDS = ("EVENTO", "SINISTRO", "DESPESA", "PROVIS")

# Unicode White_Space characters: tab to carriage return, space, next line, no-break space,
# ogham space, the en quad to hair space range, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = (["\t", "\n", "\u000b", "\f", "\r", " ", "\u0085", "\u00a0", "\u1680"]
               + [chr(c) for c in range(0x2000, 0x200B)]
               + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"])

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove white space (Unicode aware) at both ends; `trim` alone removes only spaces.

    Spaces are trimmed by the fast built-in; the regular expression runs only for the rare
    values that still begin or end with another white-space character.
    """
    c = F.col(col) if isinstance(col, str) else col
    spaced = F.trim(c)
    edge = F.substring(spaced, 1, 1).isin(WHITE_SPACE) | F.substring(spaced, -1, 1).isin(WHITE_SPACE)
    return F.when(edge, F.regexp_replace(spaced, _EDGE_SPACE, "")).otherwise(spaced)


def keyword_pattern(keywords=EXPENSE_KEYWORDS) -> str:
    """Case-insensitive regex matching any keyword as a substring."""
    return "(?i)(" + "|".join(keywords) + ")"


def names_expense(description: Column | str, keywords=EXPENSE_KEYWORDS) -> Column:
    """True when the description contains one of the keywords in any case; null never matches."""
    col = F.col(description) if isinstance(description, str) else description
    return F.coalesce(col.rlike(keyword_pattern(keywords)), F.lit(False))


def is_blank(col: Column | str) -> Column:
    """Null, empty or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_ws(c) == "")


def has_table_extension(name: Column | str) -> Column:
    """Member names ending in .csv or .txt, in any case."""
    c = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.lower(c).rlike(r"\.(csv|txt)\z"), F.lit(False))


def normalize_header_field(field: Column) -> Column:
    """Header cell as compared: double quotes removed, white space trimmed, upper case."""
    return F.upper(strip_ws(F.regexp_replace(field, '"', "")))
