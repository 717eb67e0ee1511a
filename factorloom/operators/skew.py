"""Joins and running totals that stay parallel under data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.functions.windows import TimeSeriesWindow
from factorloom.sources.scratch import materialize

MAX_BROADCAST_KEY_BYTES = 64 * 2**20
_BYTES_PER_KEY = 48

# Bitmask (a long) recording which of the 64 salts occur in a key's rows.
_SALT_MASK_EXPR = "bit_or(shiftleft(1L, _salt))"

# A large lookup value is replicated once per this many matching rows.
ROWS_PER_SALT = 10_000

# Salt only the hottest keys to bound the broadcast size. Any other key holds under 0.01% of the rows.
MAX_SALTED_KEYS = 10_000


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int = 16,
) -> DataFrame:
    """Join to a lookup table that is unique by key, salting to distribute each key over several tasks.

    The salt is a hash of ``spread_by``, so partitioning is deterministic across task retries.
    Salting also forces a separate shuffle of the lookup table. Adaptive query execution (AQE) needs
    that to split a partition that is still skewed: it skips joins whose other side is an aggregate
    on the join keys. If the lookup table turns out to be small, AQE broadcasts it instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the unmatched rows of the lookup")
    # Keep the salt non-nullable, or Spark adds a filter that prevents shuffle reuse between the two sides.
    salt_expr = f"coalesce(pmod(xxhash64({', '.join(spread_by)}), {salts}), 0)"
    salted_df = with_columns(rows, _salt=f"int({salt_expr})")
    replicated_df = with_columns(lookup_df, _salt=f"explode(sequence(0, {salts - 1}))")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join to a lookup table too large to replicate in full. Scans ``rows`` twice.

    Each lookup row is replicated only to the salts that occur for its key. A rare key therefore needs one copy,
    while a hot key is distributed over 64 tasks, which adaptive query execution may split further.
    """
    salted_df = _with_salt(rows, spread_by)
    matched_lookup_df = (
        salted_df.groupBy(*keys)
        .agg(*alias_exprs(_salts=_SALT_MASK_EXPR))
        .join(lookup_df, list(keys))
    )
    return salted_df.join(
        _explode_salts(matched_lookup_df), [*keys, "_salt"], how
    ).drop("_salt")


def salted_lookup_large_values(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join like ``look_up``, for values larger than hundreds of rows. Salts per key scale with its row count."""
    counts = rows.groupBy(key).agg(
        *alias_exprs(_copies=f"ceil(count(*) / {ROWS_PER_SALT})")
    )
    hot_keys_df = F.broadcast(
        counts.filter("_copies > 1")
        .orderBy(F.desc("_copies"), key)
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            df.join(hot_keys_df, key, "left").fillna({"_copies": 1}), _salt=salt_expr
        ).drop("_copies")

    replicated_df = add_salt(lookup_df, "explode(sequence(0, _copies - 1))")
    return (
        add_salt(rows, f"pmod(xxhash64({spread_by}), _copies)")
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    having: str = "true",
    **agg_exprs: str,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but using a salted join as in ``look_up``.

    Groups that have a null key or fail ``having`` are dropped.
    """
    salted_df = _with_salt(rows, spread_by)
    aggregates_df = (
        salted_df.groupBy(*keys)
        .agg(*alias_exprs(_salts=_SALT_MASK_EXPR, **agg_exprs))
        .filter(having)
    )
    return salted_df.join(_explode_salts(aggregates_df), [*keys, "_salt"]).drop("_salt")


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return with_columns(rows, _salt=f"int(xxhash64({spread_by}) & 63)")


def _explode_salts(groups_df: DataFrame) -> DataFrame:
    salts = "filter(sequence(0, 63), salt -> bit_get(_salts, salt) = 1)"
    return with_columns(groups_df, _salt=f"explode({salts})").drop("_salts")


@dataclass(frozen=True)
class KeySet:
    """Distinct keys for filtering large tables, materialized and sized once.

    A small set is broadcast to avoid shuffling the filtered table. A large set uses a salted join.
    """

    keys: DataFrame
    is_broadcast: bool

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "KeySet":
        """Build a key set from the distinct values of ``columns``."""
        keys = materialize(rows.select(*columns).distinct())
        key_length_expr = " + ".join(
            f"octet_length(string({column}))" for column in columns
        )
        estimated_bytes = (
            keys.selectExpr(f"sum({_BYTES_PER_KEY} + {key_length_expr})").first()[0]
            or 0
        )
        return cls(keys, estimated_bytes <= MAX_BROADCAST_KEY_BYTES)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._filter(rows, "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self._filter(rows, "left_anti")

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        columns = self.keys.columns
        if self.is_broadcast:
            filtered_df = rows.join(F.broadcast(self.keys), columns, how)
        else:
            # Include the partition ID in the salt, since nothing else distinguishes exact duplicates.
            with_partition_id_df = with_columns(rows, _origin="spark_partition_id()")
            filtered_df = salted_join(
                with_partition_id_df, self.keys.hint("merge"), columns, ["*"], how
            )
        return filtered_df.select(*rows.columns)


def with_running_totals(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str],
    counts: Sequence[str],
) -> DataFrame:
    """Add an exclusive running sum ``<count>_before`` and a group total ``<count>_total`` for each count.

    A plain window would sort each group in a single task. To support groups of any size, this
    range-partitions the rows, sums each partition separately and combines only the partition totals.
    ``order`` must be unique within a group.
    """
    # Range bounds are sampled, so materialize the result to give both consumers the same partitioning.
    partitioned_df = rows.repartitionByRange(*group_columns, *order)
    materialized_df = materialize(
        with_columns(partitioned_df, _range="spark_partition_id()")
    )

    range_key = [*group_columns, "_range"]
    group_window = TimeSeriesWindow("_range", group_columns)
    range_window = TimeSeriesWindow(", ".join(order), range_key)
    range_totals_df = materialized_df.groupBy(*range_key).agg(
        *alias_exprs(**{c: f"sum({c})" for c in counts})
    )
    offsets_df = range_totals_df.selectExpr(
        *range_key,
        *(f"sum({c}) {group_window.so_far} - {c} AS {c}_before" for c in counts),
        *(f"sum({c}) {group_window.whole} AS {c}_total" for c in counts),
    )
    running_sum_exprs = {
        f"{c}_before": f"{c}_before + sum({c}) {range_window.so_far} - {c}"
        for c in counts
    }
    return with_columns(
        materialized_df.join(offsets_df, range_key), **running_sum_exprs
    )
