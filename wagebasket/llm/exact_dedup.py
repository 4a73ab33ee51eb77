"""Exact text deduplication with a two-pass Bloom filter, using only built-in Spark functions.

The first pass sets four bits per text hash and records the bits that are set more than once. The
second pass probes each row against those bits. A row missing any of them is guaranteed unique and
goes straight to the output; only the remaining candidates are shuffled and compared by full SHA-256.

This is a blocked Bloom filter: each hash maps to one 64-bit word and sets one bit in each quarter.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    conv,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from wagebasket.folders import pin
from wagebasket.llm.documents import text_or_empty
from wagebasket.operators.joins import join_skewed
from wagebasket.operators.sizing import DEFAULT_LIMITS, Limits

_BITS_PER_HASH = 4
_HASHES_PER_WORD = 2
_BROADCAST_BYTES_PER_WORD = 48


def mark_exact_duplicates(
    docs: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Among identical texts, the row with the largest id is kept; null ids sort first. Exactly one row
    per group is kept, even if entire rows are duplicated. Null text is treated as an empty string.
    Other columns are ignored.
    """
    row_id = monotonically_increasing_id().alias("serial")
    hashed = pin(docs.select("doc_id", _text_sha256(), row_id))
    unique, candidates = split_duplicate_candidates(hashed, limits)

    groups = candidates.groupBy("text_sha256").agg(
        F.max(struct("doc_id", "serial")).alias("last"), count("*").alias("group_size")
    )
    canonical_rows = groups.selectExpr(
        "text_sha256",
        "last.doc_id AS keep_id",
        "last.serial AS keep_serial",
        "group_size",
    )
    singleton_cols = {
        "keep_id": col("doc_id"),
        "keep_serial": col("serial"),
        "group_size": lit(1),
    }
    return (
        join_skewed(candidates, pin(canonical_rows), ["text_sha256"], limits=limits)
        .unionByName(unique.withColumns(singleton_cols))
        .withColumn("kept", col("serial") == col("keep_serial"))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, preserving all input columns."""
    rows = docs.select(struct("*").alias("row"), _text_sha256())
    unique, candidates = split_duplicate_candidates(rows, limits)
    canonical_row = max_by("row", struct("row.doc_id")).alias("row")
    return unique.unionByName(
        candidates.groupBy("text_sha256").agg(canonical_row)
    ).select("row.*")


def split_duplicate_candidates(
    hashed: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose `text_sha256` is guaranteed unique and possible duplicates."""
    bloom_filter, num_words = _build_duplicate_filter(hashed, limits)
    probed = hashed.join(
        broadcast(bloom_filter), _filter_word_index(num_words) == col("word"), "left"
    )
    is_candidate = (
        col("twice").bitwiseAND(_filter_bitmask()).eqNullSafe(_filter_bitmask())
    )
    return tuple(
        probed.filter(condition).select(hashed.columns)
        for condition in (~is_candidate, is_candidate)
    )


def _build_duplicate_filter(hashed: DataFrame, limits: Limits) -> tuple[DataFrame, int]:
    """Return the filter words with bits set more than once, and the filter length in words.

    A filter too large to broadcast is shrunk by OR-ing words together. This adds false positives
    to the full comparison but never causes a false negative.
    """
    num_words = max(1, hashed.count() // _HASHES_PER_WORD)
    num_broadcast_words = min(
        num_words, max(1, limits.broadcast_bytes // _BROADCAST_BYTES_PER_WORD)
    )
    num_words -= num_words % num_broadcast_words

    def insert_entry(acc: Column, entry: Column) -> Column:
        repeated_bits = when(entry.copies > 1, entry.bits).otherwise(
            acc.once.bitwiseAND(entry.bits)
        )
        return _filter_word(
            acc.once.bitwiseOR(entry.bits), acc.twice.bitwiseOR(repeated_bits)
        )

    # Duplicates are pre-aggregated map-side, and each word has at most 16 ** 4 distinct entries.
    entries = hashed.groupBy(
        _filter_word_index(num_words).alias("word"), _filter_bitmask().alias("bits")
    ).agg(count("*").alias("copies"))
    empty_word = _filter_word(lit(0).cast("long"), lit(0).cast("long"))
    populated_word = aggregate(
        collect_list(struct("bits", "copies")), empty_word, insert_entry
    )
    bloom_filter = (
        entries.groupBy("word")
        .agg(populated_word.twice.alias("twice"))
        .filter(bit_count("twice") >= _BITS_PER_HASH)
        .groupBy((col("word") % num_broadcast_words).alias("word"))
        .agg(bit_or("twice").alias("twice"))
    )
    return pin(bloom_filter), num_broadcast_words


def _text_sha256() -> Column:
    return sha2(text_or_empty(), 256).alias("text_sha256")


def _parse_hash_digits(start: int, length: int) -> Column:
    return conv(substring("text_sha256", start + 1, length), 16, 10).cast("long")


def _filter_word_index(num_words: int) -> Column:
    return _parse_hash_digits(_BITS_PER_HASH, 15) % num_words


def _filter_bitmask() -> Column:
    positions = [
        (_parse_hash_digits(i, 1) + 16 * i).cast("int") for i in range(_BITS_PER_HASH)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _filter_word(seen_bits: Column, repeated_bits: Column) -> Column:
    return struct(seen_bits.alias("once"), repeated_bits.alias("twice"))
