"""Global row numbering for large tables without a single-partition sort."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from contextlib import nullcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from fitloom.execution import cached, get_parallelism
from fitloom.functions.scalars import array_literal, named, seeded_index

MIN_ROWS_PER_RANGE = 20_000
MAX_ROWS_PER_RANGE = 2_000_000
MIN_RANGES = 4
MAX_RANGES = 65_536
SAMPLED_KEYS_PER_RANGE = 20


class Ordering:
    """A global ascending order on ``keys``, which together must uniquely identify a row. Nulls sort first.

    Rows are partitioned into key ranges of similar size. A row's position is the total size of all earlier ranges plus
    its offset within its own. Boundaries are computed once, so later reads of ``df`` and retried tasks see the same
    ranges. They use the full composite key, so a skewed leading key is split across ranges.

    With ``weight``, each row occupies that many positions. Computing the ranges scans the keys three times;
    set ``cache_keys`` if each scan would repeat a filter or shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str | Column],
        weight: str | None = None,
        cache_keys: bool = False,
    ):
        self._df, self._weight = df, weight
        self._keys = [named(key) if isinstance(key, str) else key for key in keys]
        keys_df = df.select(
            _composite_key(self._keys).alias("_key"), self._span().alias("_span")
        )
        with cached(keys_df) if cache_keys else nullcontext():
            n_rows = keys_df.count()
            self._n_ranges = _choose_range_count(df.sparkSession, n_rows)
            self._cuts = _cuts(keys_df, n_rows, self._n_ranges)
            sizes = dict(
                self._with_range(keys_df).groupBy("_range").sum("_span").collect()
            )
        self._starts = [
            0,
            *accumulate(sizes.get(range_id, 0) for range_id in range(self._n_ranges)),
        ]

    @property
    def size(self) -> int:
        """The total number of positions."""
        return self._starts[-1]

    def with_position(
        self, name: str = "pos", rows: DataFrame | None = None
    ) -> DataFrame:
        """Add each row's zero-based start position. Pass ``rows`` to number the same table with extra columns."""
        ranged = self._ranged(self._df if rows is None else rows)
        return self._numbered(ranged.repartitionById(self._n_ranges, "_range"), name)

    def rows_at(self, positions: Sequence[int]) -> dict[int, Row]:
        """Collect the rows at a small number of positions, sorting only the ranges that contain them."""
        range_ids = {bisect_right(self._starts, position) - 1 for position in positions}
        numbered = self._numbered(
            self._ranged(self._df).filter(col("_range").isin(range_ids)), "_first"
        )
        first = col("_first")
        last = col("_first") + self._span() - 1
        matches = F.filter(
            array_literal(sorted(set(positions)), "array<bigint>"),
            lambda pos: pos.between(first, last),
        )
        matched_df = numbered.withColumn("_position", explode(matches)).drop("_first")
        return {row["_position"]: row for row in matched_df.collect()}

    def _span(self) -> Column:
        return named(self._weight) if self._weight else lit(1)

    def _ranged(self, rows: DataFrame) -> DataFrame:
        return self._with_range(
            rows.withColumn("_key", _composite_key(self._keys))
        ).drop("_key")

    def _with_range(self, df: DataFrame) -> DataFrame:
        """Add ``_range``, the number of boundaries at or below the row's ``_key``, using binary search."""
        key, range_id = col("_key"), lit(0)
        for bit in reversed(range((self._n_ranges - 1).bit_length())):
            candidate = range_id + (1 << bit)
            at_or_above = try_element_at(self._cuts, candidate) <= key
            df = df.withColumn(
                "_range", when(at_or_above, candidate).otherwise(range_id)
            )
            range_id = col("_range")
        return df

    def _numbered(self, rows: DataFrame, name: str) -> DataFrame:
        window = (
            Window.partitionBy("_range")
            .orderBy(*self._keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_total = F.sum(self._span()) if self._weight else row_number()
        offset = array_literal(self._starts, "array<bigint>")[col("_range")]
        return rows.withColumn(
            name, offset + running_total.over(window) - self._span()
        ).drop("_range")


def with_position(
    df: DataFrame, order: Sequence[str | Column], name: str = "pos"
) -> DataFrame:
    """Number the rows 0 to n - 1 in ascending order of the ``order`` columns, which must uniquely identify a row."""
    return Ordering(df, order).with_position(name)


def first_per_label(df: DataFrame, label: str, order: str) -> DataFrame:
    """Return the row with the smallest ``order`` value for each label. Each task shuffles only one row per label."""
    return (
        df.groupBy(named(label))
        .agg(min_by(struct("*"), named(order)).alias("_first"))
        .select("_first.*")
    )


def _choose_range_count(spark: SparkSession, n_rows: int) -> int:
    """Use one range per core or shuffle partition if there are enough rows, and more if ranges would be too large."""
    target = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(
        MAX_RANGES,
        max(
            MIN_RANGES,
            min(target, n_rows // MIN_ROWS_PER_RANGE),
            n_rows // MAX_ROWS_PER_RANGE,
        ),
    )


def _composite_key(keys: Sequence[Column]) -> Column:
    return (
        keys[0]
        if len(keys) == 1
        else struct(*(key.alias(f"k{i}") for i, key in enumerate(keys)))
    )


def _cuts(keys_df: DataFrame, n_rows: int, n_ranges: int) -> Column:
    """Return range boundaries as a sorted array literal of evenly spaced keys from a bounded sample."""
    stride = max(1, n_rows // (n_ranges * SAMPLED_KEYS_PER_RANGE))
    sampled = keys_df.filter(seeded_index(0, stride, col("_key")) == 0)
    keys = col("keys")
    range_ids = sequence(lit(1).cast("bigint"), lit(n_ranges - 1))
    bounds = transform(
        range_ids,
        lambda range_id: get(keys, (range_id * F.size(keys) / n_ranges).cast("int")),
    )
    # Serialize as JSON so keys of any type reach the literal without Python type or time zone conversion.
    bounds_json = (
        sampled.agg(sort_array(collect_list("_key")).alias("keys"))
        .select(to_json(bounds))
        .first()[0]
    )
    return sort_array(
        from_json(lit(bounds_json), ArrayType(keys_df.schema["_key"].dataType))
    )
