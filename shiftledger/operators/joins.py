"""Join helpers that handle skewed keys."""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shiftledger.operators.sizing import fits_broadcast, get_shuffle_partitions

_MAX_HOT_KEYS = 10_000
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join skewed `rows` to a lookup table of any size, using an inner, left, semi or anti join.

    A small lookup is broadcast. Otherwise one pass over the join key detects hot keys that would overload a
    shuffle partition. Each is salted in proportion to its frequency, and only its lookup rows are replicated.
    The planner estimates an aggregate to be as large as its input, so stage a lookup that is likely much smaller.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), on, how)

    key_hash = xxhash64(*on)
    num_partitions = get_shuffle_partitions(rows)
    # Round salt counts up to powers of two so that each row is checked against only a few key sets.
    keys_by_salt_count = defaultdict(list)
    for hot_key, fraction in _frequent_values(
        rows, key_hash, one_in=min(2 * num_partitions, _MAX_HOT_KEYS)
    ).items():
        keys_by_salt_count[
            2 ** math.ceil(math.log2(fraction * num_partitions * _SALTS_PER_PARTITION))
        ].append(hot_key)
    if not keys_by_salt_count:
        return rows.join(lookup, on, how)

    num_salts = coalesce(
        *(
            when(key_hash.isin(keys), count)
            for count, keys in keys_by_salt_count.items()
        ),
        lit(1),
    )
    # The input partition id spreads exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = pmod(F.hash(*rows.columns).cast("long") + spark_partition_id(), num_salts)
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def _frequent_values(rows: DataFrame, value: Column, one_in: int) -> dict[int, float]:
    """Estimate the frequency of each value found in at least 1/`one_in` of the rows, using a fixed-size sketch."""
    top_k = expr(f"approx_top_k(value, {one_in}, {16 * one_in})")
    total, value_counts = (
        rows.select(value.alias("value")).agg(F.count("*"), top_k).first()
    )
    return {
        item: count / total for item, count in value_counts if count * one_in >= total
    }


def prefilter_right_side(
    right_df: DataFrame, rows: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Prefilter `right_df` for use as the right side of an outer or anti join from `rows`.

    These joins can only broadcast their right side, which here is the large one. When `rows` is small, a
    broadcast semi join first reduces `right_df` to the matching keys, which avoids shuffling it in full.
    """
    left_keys_df = rows.select(*join_keys)
    return (
        right_df.join(broadcast(left_keys_df), join_keys, "left_semi")
        if fits_broadcast(left_keys_df)
        else right_df
    )


def anti_join(rows: DataFrame, right_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the `rows` with no match in `right_df`. Their keys must be non-null; `right_df` may have duplicates."""
    return rows.join(
        prefilter_right_side(right_df.select(*join_keys), rows, join_keys).distinct(),
        join_keys,
        "left_anti",
    )
