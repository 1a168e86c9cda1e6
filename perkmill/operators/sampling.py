"""Deterministic sampling, reproducible from a seed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkmill.functions.flags import all_not_null


def sample_keys(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to `size` distinct non-null keys, numbered from 1 in `draw_no`.

    Keys are ordered by the MD5 hash of `<seed>:<key>`. Each partition keeps only its first
    `size` keys, which avoids a global sort.
    """
    key_hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    keys = df.filter(all_not_null(key)).select(key).distinct()
    sampled = keys.withColumn("ticket", key_hash).orderBy("ticket", key).limit(size)
    sorted_keys = F.sort_array(F.collect_list(F.struct("ticket", key)))[key]
    return (
        sampled.agg(sorted_keys.alias("keys"))
        .select(F.posexplode("keys").alias("index", key))
        .select(key, (F.col("index") + 1).alias("draw_no"))
    )
