"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches any Unicode letter, digit or combining mark.
TERM_CHARACTER = r"[\p{LD}\p{M}]"


def terms(text: Column | str) -> Column:
    """Tokenise text into lowercase alphanumeric terms."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{TERM_CHARACTER}+"), 0)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Null input returns 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes. Null input returns empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def pack_documents(docs_df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return `doc`, `text` and a `row` struct of all input columns, avoiding collisions with intermediate columns.

    `doc` sorts by key and includes a text hash to distinguish different texts with null or duplicate keys.
    """
    doc_id = F.struct(F.col(key_col).alias("key"), F.hash(text_col).alias("text_hash"))
    return docs_df.select(
        doc_id.alias("doc"), F.col(text_col).alias("text"), F.struct("*").alias("row")
    )


def unpack_rows(packed_df: DataFrame, added_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct, adding or replacing columns from `added_cols`."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns |= {name.lower(): value.alias(name) for name, value in added_cols.items()}
    return packed_df.select(*columns.values())


def fold(key_col: str, num_folds: int) -> Column:
    """Assign each row a zero-based fold index using the CRC-32 of its key cast to a string."""
    return F.crc32(F.col(key_col).cast("string")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
