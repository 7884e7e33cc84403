"""DataFrame size estimates for broadcast and partitioning decisions."""

from pyspark.sql import DataFrame

# Below this much input per core, a scan has too few row groups to keep every core busy.
_BYTES_PER_CORE = 32 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is the file size for a scan and an overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before adaptive query execution coalesces small ones."""
    return _get_sql_conf(df).numShufflePartitions()


def repartition_if_small(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key_col)
        if estimate_size_bytes(df) < num_cores * _BYTES_PER_CORE
        else df
    )


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
