"""Helpers for building document keys and joining per-document results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join

MAX_BROADCAST_BYTES = 16 << 20
_SIEVE_WORDS = 1 << 18


def utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a join and sort key for documents that handles null and duplicate ids.

    The key sorts by ``doc_id``, nulls last, then by a hash of the text. Rows with the same id
    and text have the same key.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def packed(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``packed`` and add ``result_cols``, overwriting columns with the same name."""
    row = F.col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, row_bytes: Column, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a materialised ``table`` if its measured size allows; otherwise use a skew join."""
    table_bytes = table.select(F.sum(row_bytes + 64)).first()[0] or 0
    return (
        df.join(F.broadcast(table), key, how)
        if table_bytes <= MAX_BROADCAST_BYTES
        else skew_join(df, table, key, how)
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Broadcasts a bounded-size, single-hash Bloom filter. One million keys give a false positive rate of about 6%.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), _SIEVE_WORDS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key), 64).cast("int")
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )
