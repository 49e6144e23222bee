"""Column expressions used across jobs. All are built-in Spark functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c) -> Column:
    """Case-fold by Unicode lower-casing; accents and spaces stay significant."""
    return F.lower(c if isinstance(c, Column) else F.col(c))


def trunc_seconds(c) -> Column:
    """A zone-less timestamp truncated to the whole second (sessions run in UTC)."""
    col = c if isinstance(c, Column) else F.col(c)
    return F.date_trunc("second", col).cast("timestamp_ntz")


def row_key(*cols) -> Column:
    """Name a row in reports: key parts as text joined by '|', a null part written as empty."""
    parts = [F.coalesce((c if isinstance(c, Column) else F.col(c)).cast("string"), F.lit(""))
             for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


# In a search word, '%' and '_' are wildcards and a backslash makes the next character
# literal. Spark's LIKE rejects a backslash before an ordinary character, so such a pair
# becomes the bare character; escaped wildcards and backslashes stay escaped, and a lone
# trailing backslash becomes an escaped backslash.
_ESCAPES = r"(?s)(\\[%_\\])|\\(.)|(\\)$"


def like_pattern(word) -> Column:
    """The search word as a LIKE pattern with '\\' as escape character."""
    col = word if isinstance(word, Column) else F.col(word)
    return F.regexp_replace(col, _ESCAPES, "$1$2$3$3")
