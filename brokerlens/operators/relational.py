"""Reusable table operators the jobs are built from.

Each one is a composition of DataFrame operations, so Catalyst sees the whole
plan: no operator collects rows or loops over groups on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, ts: str, upto=None) -> DataFrame:
    """Rows of the newest ``ts`` value (on or before ``upto`` when given).

    The newest value is a one-row aggregate used as a scalar subquery, so
    the plan is two scans with partition pruning and no shuffle of the rows.
    """
    if upto is not None:
        df = df.where(F.col(ts) <= F.lit(upto))
    newest = df.agg(F.max(ts).alias("_newest"))
    return df.where(F.col(ts) == newest.scalar())


def pick_greatest(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the row that sorts last under ``order`` (a ``max_by`` on a struct).

    Ties on ``order`` go to the row with the greatest remaining columns, so
    the result never depends on input order.  Implemented as an aggregate,
    it combines map-side, so a hot key never lands whole on one task.
    """
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(c) for c in rest],
    )
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_p"))
    return picked.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_per_key(df: DataFrame, keys: list[str], ts: str, lo=None, hi=None) -> DataFrame:
    """Newest row per key by ``ts``, optionally only among ``lo <= ts <= hi`` (an as-of lookup)."""
    if lo is not None:
        df = df.where(F.col(ts) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(ts) <= F.lit(hi))
    return pick_greatest(df, keys, [ts])


def pick_least(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the lowest ``order`` values (ties: lowest other columns)."""
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_p"))
    return picked.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in rest]).select(*df.columns)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """UNION of several key sets: one ``distinct`` over the concatenation."""
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """EXCEPT: distinct rows of ``a`` not in ``b``, NULLs comparing equal."""
    return a.subtract(b)


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int | Column,
                    rank_col: str = "_rank") -> DataFrame:
    """First ``k`` rows per group under ``order``; ``k`` may be a column (per-group N)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    limit = k if isinstance(k, Column) else F.lit(k)
    return ranked.where(F.col(rank_col) <= limit)


def not_in_subquery(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``key NOT IN (SELECT key FROM right)`` with SQL's NULL rule.

    One NULL on the right removes every row; a NULL on the left never passes.
    """
    has_null = right.where(F.col(key).isNull()).limit(1).exists()
    kept = left.where(F.col(key).isNotNull()).join(right.select(key).distinct(), key, "left_anti")
    return kept.where(~has_null)


def conditional_update(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE cond, as one projection: every right-hand side sees the old row."""
    return df.select(*[
        F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ])


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], update_if: Column | None,
                 assignments: dict[str, str], on_duplicate: str = "fail") -> DataFrame:
    """MERGE: matched target rows take ``assignments`` (target column -> source column) when
    ``update_if`` holds; unmatched source rows are inserted.  Keys never match on NULL.

    A target row matched by several source rows fails the job (``on_duplicate="fail"``) or
    takes one of them, the one with the greatest assigned values (``on_duplicate="first"``).
    ``update_if`` may use target columns and source columns prefixed ``src_``.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    src_cols = sorted(set(assignments.values()))
    src = source.where(not_null).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(*[F.col(c).alias(c) for c in src_cols])).alias("_s"))
    src = src.select(*keys, "_n", *[F.col(f"_s.{c}").alias(f"src_{c}") for c in src_cols])
    j = target.join(src, keys, "left")
    matched = F.col("_n").isNotNull()
    if on_duplicate == "fail":
        # A filter runs even for queries that need no column of the result, such as a count.
        j = j.where(F.when(F.col("_n") > 1, F.raise_error(F.lit("several source rows match one target row"))
                           .cast("boolean")).otherwise(True))
    cond = matched if update_if is None else matched & F.coalesce(update_if, F.lit(False))
    updated = j.select(*[
        F.when(cond, F.col(f"src_{assignments[c]}")).otherwise(F.col(c)).alias(c) if c in assignments
        else F.col(c) for c in target.columns])
    inserted = source.join(target.select(*keys).where(not_null).distinct(), keys, "left_anti")
    types = {f.name: f.dataType for f in target.schema.fields}
    fill = [
        F.col(c).alias(c) if c in keys
        else F.col(assignments[c]).cast(types[c]).alias(c) if c in assignments
        else F.col(c).cast(types[c]).alias(c) if c in source.columns
        else F.lit(None).cast(types[c]).alias(c)
        for c in target.columns
    ]
    return updated.unionByName(inserted.select(*fill))


def merge_as_of(events: DataFrame, snapshots: DataFrame, keys: list[str], at: str) -> DataFrame:
    """``events`` with the columns of the newest snapshot of their keys on or before ``at``, null where there is none.

    Both sides are sorted together by key and time and each event takes the
    last snapshot before it, so no event meets more than one.  ``snapshots``
    has one row per key and ``at``.  Sum a hot key's events per day beforehand:
    all events of a key are sorted in one task.
    """
    found = [c for c in snapshots.columns if c not in (*keys, at)]
    own = [c for c in events.columns if c not in (*keys, at)]
    left = events.select(*keys, at, F.lit(1).alias("_side"), F.struct(*own).alias("_event"))
    right = snapshots.select(*keys, at, F.lit(0).alias("_side"), F.struct(*found).alias("_snapshot"))
    order = Window.partitionBy(*keys).orderBy(at, "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = left.unionByName(right, allowMissingColumns=True).withColumn(
        "_last", F.last("_snapshot", ignorenulls=True).over(order))
    return merged.where("_side = 1").select(*keys, at, *[F.col(f"_event.{c}").alias(c) for c in own],
                                            *[F.col(f"_last.{c}").alias(c) for c in found])
