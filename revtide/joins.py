"""Join helpers: salting for skewed keys, and Bloom filters for joining a batch to a much larger table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    count,
    desc,
    expr,
    lit,
    xxhash64,
)

from revtide.functions.columns import aliased_columns
from revtide.sizing import (
    get_broadcast_threshold,
    estimate_plan_bytes,
    get_shuffle_partitions,
)

_SMALL_INPUT_BYTES = 16 * 1024 * 1024
_TINY_INPUT_BYTES = 256 * 1024
_PROBE_FRACTION = 0.01
_ROWS_PER_SALT = 10_000
_MIN_HOT_KEYS = 100
# Filter size in 64-bit words. One million keys set less than 1% of the bits.
_BLOOM_FILTER_WORDS = 2**21
# These settings give the packed Bloom filter a false positive rate of about 1.5%.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_MIN_BLOOM_FILTER_WORDS = 2**14

# Maps a key hash to its number of salt buckets, as returned by `hot_keys`.
SaltCounts = Mapping[int, int]


def balanced_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    probe: Callable[[], SaltCounts] | None = None,
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join, salting the hot keys of ``facts``.

    Hot keys are detected by one eager scan of the join keys, which is skipped if ``facts`` fits in a single task or
    ``lookup`` is small enough to broadcast. Salting only affects partitioning, so the result matches a plain join.
    Callers that join the same table repeatedly can pass a ``probe`` that caches the hot keys.
    """
    probe = probe or partial(hot_keys, facts, on)
    return salted_join(
        facts, lookup, on, how, {} if _can_skip_salting(facts, lookup) else probe()
    )


def shuffled_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salts: SaltCounts | None = None,
) -> DataFrame:
    """Like :func:`balanced_join`, but for similarly sized inputs: use a sort-merge join unless ``lookup`` is tiny.

    A broadcast would save little here, and would send an entire input through the driver each time it is used.
    Pass precomputed ``salts`` to skip the hot key scan.
    """
    if estimate_plan_bytes(lookup) <= _TINY_INPUT_BYTES:
        return balanced_join(facts, lookup, on, how)
    return salted_join(
        facts,
        lookup.hint("merge"),
        on,
        how,
        compute_salt_counts(facts, on) if salts is None else salts,
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an inner :func:`balanced_join` that salts the hot keys of both sides, including keys hot in both."""
    if _can_skip_salting(left, right) and _can_skip_salting(right, left):
        return left.join(right, list(on))
    right_salts = {} if _can_skip_salting(right, left) else hot_keys(right, on)
    left, right = _salt_and_replicate(
        left,
        right,
        on,
        {} if _can_skip_salting(left, right) else hot_keys(left, on),
        "_salt",
    )
    right, left = _salt_and_replicate(right, left, on, right_salts, "_other_salt")
    return left.join(right, [*on, "_salt", "_other_salt"]).drop("_salt", "_other_salt")


def hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Estimate the hot keys from a sample and return the number of salt buckets for each key hash."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    top_keys = (
        rows.select(xxhash64(*key).alias("hash"))
        .sample(fraction=_PROBE_FRACTION, seed=0)
        .groupBy("hash")
        .agg(ceil(count("*") / (_PROBE_FRACTION * _ROWS_PER_SALT)).alias("salts"))
        .filter("salts > 1")
        .orderBy(desc("salts"))
        # At most n_partitions keys can each exceed the average partition size.
        .take(max(n_partitions, _MIN_HOT_KEYS))
    )
    return {row.hash: min(row.salts, n_partitions) for row in top_keys}


def compute_salt_counts(rows: DataFrame, key: Sequence[str]) -> SaltCounts:
    """Return the :func:`hot_keys` of ``rows``, or an empty mapping without scanning if it fits in a single task."""
    return (
        {} if estimate_plan_bytes(rows) <= _SMALL_INPUT_BYTES else hot_keys(rows, key)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salts_by_hash: Mapping[int, int],
) -> DataFrame:
    """Join after salting the given :func:`hot_keys` in ``facts`` and replicating only those keys' ``lookup`` rows.

    The salt is derived from the fact row's source partition ID. This spreads even exact duplicates and, unlike a
    random salt, is deterministic across task retries.
    """
    if not salts_by_hash:
        return facts.join(lookup, list(on), how)
    salted_facts, replicated_lookup = _salt_and_replicate(
        facts, lookup, on, salts_by_hash, "_salt"
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def bloom_prefilter(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop most rows of ``table`` whose ``key`` is not in ``batch``, with no false negatives or shuffle of ``table``.

    The batch is reduced to a Bloom filter of bounded size, so it can always be broadcast.
    Larger batches produce more false positives for the subsequent exact join to remove.
    """
    return (
        table
        if estimate_plan_bytes(table) <= _SMALL_INPUT_BYTES
        else _bitmap_join(table, batch, key, "left_semi")
    )


def approx_count_keys(batch: DataFrame, key: str) -> int:
    """Return the approximate distinct count of ``key``, counting null as a value. The result is at least 1."""
    return max(batch.agg(approx_count_distinct(xxhash64(key))).first()[0], 1)


def packed_bloom_prefilter(
    table: DataFrame, batch: DataFrame, key: str, n_keys: int | None = None
) -> DataFrame:
    """Like :func:`bloom_prefilter`, but pack several keys into each word to reduce the broadcast size.

    The batch's distinct keys are counted eagerly unless ``n_keys`` is given.
    """
    if estimate_plan_bytes(table) <= _SMALL_INPUT_BYTES:
        return table
    n_keys = n_keys or approx_count_keys(batch, key)
    n_words = min(
        max(n_keys // _KEYS_PER_WORD, _MIN_BLOOM_FILTER_WORDS), _BLOOM_FILTER_WORDS
    )
    # Once the filter reaches its maximum size, set fewer bits per key to avoid saturating it.
    bits_per_key = max(min(32 * n_words // n_keys, _BITS_PER_KEY), 1)
    return _bitmap_join(table, batch, key, "left_semi", n_words, bits_per_key)


def semi_join_keys(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    n_keys: int | None = None,
    salts: SaltCounts | None = None,
) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` is in ``batch``, using null-safe equality.

    Passing the batch's ``n_keys`` or the table's ``salts`` saves one scan each.
    """
    candidates = packed_bloom_prefilter(table, batch, key, n_keys)
    return null_safe_filter_join(
        candidates,
        batch.select(key).distinct(),
        key,
        "left_semi",
        partial(shuffled_join, salts=salts),
    )


def anti_join_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` is not in ``batch``. Only Bloom filter matches are shuffled."""
    if _can_skip_salting(table, batch.select(key)):
        return null_safe_filter_join(table, batch, key, "left_anti", balanced_join)
    candidates, unmatched = (
        _bitmap_join(table, batch, key, how) for how in ("left_semi", "left_anti")
    )
    return unmatched.union(
        null_safe_filter_join(candidates, batch, key, "left_anti", balanced_join)
    )


def null_safe_filter_join(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    how: str,
    join_fn: Callable[..., DataFrame] = shuffled_join,
) -> DataFrame:
    """Perform a null-safe ``left_semi`` or ``left_anti`` join with ``join_fn``, salting null like any other hot key.

    If ``table`` already has ``_key`` from :func:`with_null_safe_key`, the column is preserved, so a window partitioned
    by ``_key`` can reuse the join's shuffle and sort.
    """
    return join_fn(
        with_null_safe_key(table, key),
        with_null_safe_key(batch, key).select("_key"),
        ["_key"],
        how,
    ).select(*table.columns)


def with_null_safe_key(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``_key`` column that wraps ``key`` in a struct, so the join key is never null."""
    return rows.withColumn("_key", expr(f"struct({key})"))


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    salts_by_hash: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot-key row of ``skewed_df`` and replicate matching ``other_df`` rows for every salt."""
    if not salts_by_hash:
        return skewed_df.withColumn(salt_col, lit(0)), other_df.withColumn(
            salt_col, lit(0)
        )
    when_clauses = " ".join(
        f"WHEN {key_hash}L THEN {n_salts}"
        for key_hash, n_salts in salts_by_hash.items()
    )
    n_salts_sql = f"CASE xxhash64({', '.join(on)}) {when_clauses} ELSE 1 END"
    return (
        skewed_df.selectExpr(
            "*", f"pmod(spark_partition_id(), {n_salts_sql}) AS {salt_col}"
        ),
        other_df.selectExpr(
            "*", f"explode(sequence(0, {n_salts_sql} - 1)) AS {salt_col}"
        ),
    )


def _bitmap_join(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    how: str,
    n_words: int = _BLOOM_FILTER_WORDS,
    bits_per_key: int = 1,
) -> DataFrame:
    *bit_hashes, word_hash = (
        f"shiftright(xxhash64({key}), {6 * i})" for i in range(bits_per_key + 1)
    )
    word_index = f"pmod({word_hash}, {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int({bit_hash} & 63))" for bit_hash in bit_hashes
    )
    bitmap = batch.groupBy(*aliased_columns(_word=word_index)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask})")
    )
    return table.join(
        broadcast(bitmap),
        expr(f"{word_index} = _word AND ({bitmask}) & ~_bits = 0"),
        how,
    )


def _can_skip_salting(large: DataFrame, lookup: DataFrame) -> bool:
    """Check whether a plain join is enough: ``large`` fits in a single task, or Spark will broadcast ``lookup``."""
    return estimate_plan_bytes(large) <= _SMALL_INPUT_BYTES or estimate_plan_bytes(
        lookup
    ) <= get_broadcast_threshold(large.sparkSession)
