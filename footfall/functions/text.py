"""Number parsing, tokenisation and composite keys. Text is never trimmed, case-folded or normalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "+"


def number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Signs, padding and the string `null` return null."""
    return F.when(text.rlike(r"^\d{1,18}\z"), text.try_cast("long"))


def tokens(line: Column) -> Column:
    """Split on commas, dropping only trailing empty tokens.

    `a,,b,,` has three tokens, `,,` has none, and an empty line has one empty token.
    """
    trimmed = F.rtrim(line, F.lit(","))
    return F.when((trimmed == "") & (line != ""), F.array()).otherwise(
        F.split(trimmed, ",")
    )


def non_empty_tokens(line: Column) -> Column:
    return F.array_remove(F.split(line, ","), "")


def composite_key(prefix: Column, suffix: Column) -> Column:
    """Build a row key such as `2024-03-05+198.51.100.1`."""
    return F.concat(prefix.cast("string"), F.lit(KEY_SEPARATOR), suffix)


def key_prefix(row_key: Column) -> Column:
    """Return the first component of a composite key, or null if the key has no separator."""
    return F.when(
        row_key.contains(KEY_SEPARATOR), F.substring_index(row_key, KEY_SEPARATOR, 1)
    )
