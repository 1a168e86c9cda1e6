"""Many-to-one joins that tolerate key skew on the many side."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table that has one row per join key. Null keys never match.

    Spark broadcasts the lookup table only if it is below the session's broadcast threshold.
    Otherwise both sides are shuffled, and adaptive query execution (AQE) splits partitions skewed
    by a hot key or null keys across several tasks. AQE only does this when both sides read directly
    from a shuffle, which is not the case for a table just aggregated by the join key. Null-safe
    equality hashes differently from the plain key, forcing a separate shuffle of the lookup table
    so that the skew join optimization still applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    aliased_lookup = lookup.filter(all_not_null(*keys)).withColumnsRenamed(aliases)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(aliased_lookup, join_conditions, how).drop(*aliases.values())


def with_counts(
    rows: DataFrame, events: DataFrame, key: str, /, **aggs: Column
) -> DataFrame:
    """Add per-key event aggregates to each row, defaulting to zero. Unmatched events are ignored.

    Events are aggregated before the join, so a hot key shuffles only one row per input partition.
    """
    return _fill_nulls_with_zero(
        join_lookup(rows, _aggregate_events(events, key, aggs), key), aggs
    )


def counts_per_key(
    keys_df: DataFrame, events: DataFrame, key: str, /, **aggs: Column
) -> DataFrame:
    """Like `with_counts`, but for unique keys, which have no skew and need no extra shuffle."""
    return _fill_nulls_with_zero(
        keys_df.join(_aggregate_events(events, key, aggs), key, "left"), aggs
    )


def with_membership_flag(
    rows: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key appears in `members`."""
    member_keys = members.select(key).distinct().withColumn(flag_col, F.lit(True))
    return join_lookup(rows, member_keys, key).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def _aggregate_events(
    events: DataFrame, key: str, aggs: Mapping[str, Column]
) -> DataFrame:
    return events.groupBy(key).agg(*(expr.alias(name) for name, expr in aggs.items()))


def _fill_nulls_with_zero(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return rows.withColumns({name: F.coalesce(name, F.lit(0)) for name in columns})
