"""Ordered computations over groups too large for one task.

A window function sorts an entire group in a single task. These operators range-partition the rows
into blocks, process the blocks in parallel, and combine the results using one summary row per
block. The `block` column is non-decreasing in sort order.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkmill.operators.histograms import build_histogram
from perkmill.session import get_shuffle_partitions

MAX_BLOCKS = 4_096


def compute_quantile_boundaries(
    df: DataFrame, value: Column, num_blocks: int | None = None
) -> list[float]:
    """Return at least one boundary for balanced blocks (default: a block per shuffle partition)."""
    num_blocks = max(
        2, num_blocks or min(get_shuffle_partitions(df.sparkSession), MAX_BLOCKS)
    )
    probabilities = [index / num_blocks for index in range(1, num_blocks)]
    quantiles = F.percentile_approx(
        value.cast("double"), probabilities, max(100, 4 * num_blocks)
    )
    return sorted(set(df.agg(quantiles).first()[0] or [0.0]))


def with_block(df: DataFrame, value: Column, boundaries: Sequence[float]) -> DataFrame:
    """Add `block`, the number of boundaries at or below `value`, which must be non-null."""
    splits = [float("-inf"), *boundaries, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="block")
    bucketed = bucketizer.transform(df.withColumn("_position", value.cast("double")))
    return bucketed.withColumn("block", F.col("block").cast("int")).drop("_position")


def exact_percentiles(df: DataFrame, value_col: str, percents: Sequence[int]) -> list:
    """Return the exact nearest-rank percentile of `value_col` for each percentage.

    Row counts per block (at most `MAX_BLOCKS` blocks) locate each percentile, so only the blocks
    containing one are sorted. Values must be non-null. Empty input returns an empty list.
    """
    bucketed = with_block(
        df.select(value_col),
        F.col(value_col),
        compute_quantile_boundaries(df, F.col(value_col)),
    )
    block_sizes = dict(sorted(bucketed.groupBy("block").count().collect()))
    if not block_sizes:
        return []
    blocks = list(block_sizes)
    row_offsets = list(accumulate(block_sizes.values(), initial=0))

    def locate_percentile(percent: int) -> tuple[int, int]:
        rank = (percent * row_offsets[-1] + 99) // 100
        index = bisect_left(row_offsets, rank) - 1
        return blocks[index], rank - row_offsets[index]

    positions = [locate_percentile(percent) for percent in percents]
    candidates = bucketed.filter(F.col("block").isin([block for block, _ in positions]))
    percentile_exprs = (
        F.min(
            F.when(
                (F.col("block") == block) & (F.col("rows_up_to") >= rank),
                F.col(value_col),
            )
        )
        for block, rank in positions
    )
    return list(
        build_histogram(candidates, ["block"], value_col).agg(*percentile_exprs).first()
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    sums: Sequence[str],
    minimums: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative `running_<name>` columns per non-null key, including tied rows.

    Each column in `sums` also gets `total_<name>`, its sum over all rows with that key.
    """
    agg_funcs = {name: F.sum for name in sums} | {name: F.min for name in minimums}
    block_keys = [*keys, "block"]
    key_window = Window.partitionBy(*keys)
    preceding_blocks = key_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = (
        df.groupBy(*block_keys)
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
        .select(
            *block_keys,
            *(
                func(name).over(preceding_blocks).alias(f"_{name}")
                for name, func in agg_funcs.items()
            ),
            *(F.sum(name).over(key_window).alias(f"total_{name}") for name in sums),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(order_by)
    running = {
        name: F.sum(name).over(block_window) + F.coalesce(f"_{name}", F.lit(0))
        for name in sums
    }
    running |= {
        name: F.least(F.min(name).over(block_window), f"_{name}") for name in minimums
    }
    return (
        df.join(prefix_aggregates, block_keys)
        .withColumns({f"running_{name}": expr for name, expr in running.items()})
        .drop(*(f"_{name}" for name in agg_funcs))
    )
