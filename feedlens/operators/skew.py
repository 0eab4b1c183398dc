"""Salted joins for skewed data, where one key holds a large share of the rows.

Each row of a hot key gets a hash-based salt, and the other side's rows for that key are replicated
once per salt value. All other keys use a single salt and add no overhead. The salt depends only on
the row's content, so it is deterministic across task retries.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.settings import ROWS_PER_SALT, SHUFFLE_PARTITIONS

SALT_COLUMN = "lane"
# Caps the broadcast list. An omitted key has under 1/MAX_HOT_KEYS of the rows and gets one salt.
MAX_HOT_KEYS = 100_000
# Additional salts would map to the same tasks without adding parallelism.
_MAX_SALTS_PER_PARTITION = 4
# Keeps the number of shuffle blocks proportional to what the session was sized for.
_MAX_TASKS_PER_PARTITION = 16
# Sampling this many rows per salt estimates its row count to within about 7%.
_SAMPLES_PER_SALT = 200


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed for rows that are exploded after a shuffle.

    By default Spark sizes tasks by shuffled bytes, which would create too few and cause spills.
    """
    target_tasks = max(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_SALT.value(spark)
    )
    return min(target_tasks, _MAX_TASKS_PER_PARTITION * SHUFFLE_PARTITIONS.value(spark))


def join_on(
    facts: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    """Join on identically named key columns, with an optional additional ``condition``."""
    if condition is None:
        return facts.join(other, keys, how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined = facts.join(
        other.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())


class HotKeys:
    """The keys of a table that have too many rows for one task.

    Detection takes one scan and estimates row counts per key from a sample. The estimates only
    affect partitioning, so sampling error never changes the join result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._spark = rows.sparkSession
        rows_per_salt = ROWS_PER_SALT.value(self._spark)
        samples_per_salt = min(_SAMPLES_PER_SALT, rows_per_salt)
        self._listed = (
            rows.sample(samples_per_salt / rows_per_salt, seed=0)
            .groupBy(*keys)
            .agg(F.ceil(F.count("*") / samples_per_salt).alias("_lanes"))
            .filter(F.col("_lanes") > 1)
            .orderBy(F.desc("_lanes"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )

    def __len__(self) -> int:
        return self._listed.num_rows

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with non-hot keys and those with hot keys, in that order."""
        return (
            rows.join(self._lanes, self.keys, "left_anti"),
            rows.join(self._lanes, self.keys, "left_semi"),
        )

    def deal(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add the salt column by hashing ``spread_by``, whose columns should vary within a key."""
        salt = F.pmod(F.xxhash64(*spread_by), F.col("_lanes"))
        return self._with_lane_count(rows).withColumn(SALT_COLUMN, salt).drop("_lanes")

    def join(
        self,
        facts: DataFrame,
        other: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join, salting the hot keys."""
        if not self:
            return join_on(facts, other, self.keys, how, condition)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
        replicated = (
            self._with_lane_count(other)
            .withColumn(SALT_COLUMN, all_salts)
            .drop("_lanes")
        )
        salted = self.deal(facts, spread_by)
        return join_on(
            salted, replicated, [*self.keys, SALT_COLUMN], how, condition
        ).drop(SALT_COLUMN)

    @cached_property
    def _lanes(self) -> DataFrame:
        max_salts = F.lit(
            _MAX_SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.value(self._spark)
        )
        hot_keys = self._spark.createDataFrame(self._listed)
        return F.broadcast(hot_keys.withColumn("_lanes", F.least("_lanes", max_salts)))

    def _with_lane_count(self, rows: DataFrame) -> DataFrame:
        hot_keys = self._lanes.select(F.struct("*").alias("_hot"))
        key_conditions = [
            F.col(key).eqNullSafe(F.col("_hot")[key]) for key in self.keys
        ]
        num_salts = F.coalesce("_hot._lanes", F.lit(1))
        return (
            rows.join(hot_keys, key_conditions, "left")
            .withColumn("_lanes", num_salts)
            .drop("_hot")
        )


def uniform_salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    num_salts: int,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join with ``num_salts`` salts for every key, when ``facts`` cannot be counted in advance."""
    salted = facts.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    )
    replicated = other.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return join_on(
        salted, replicated.hint("merge"), [*keys, SALT_COLUMN], how, condition
    ).drop(SALT_COLUMN)


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join with salting on the hot keys of ``facts``, which is read twice, so materialize it first.

    Neither side is broadcast. Spark would estimate their sizes from the compressed source files
    and could collect a table on the driver after its rows have been exploded.
    """
    return HotKeys(facts, keys).join(facts, other.hint("merge"), spread_by, how)
