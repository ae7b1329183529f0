"""Keyed merges: a current table and ordered changes give the next table.

Changes carry ``_seq``, a struct that orders them (for messages: time, partition,
offset, match position), and optionally ``_unset``, the names of the columns a change
leaves unset.  Each merge is a single aggregation by key over the union of the current
rows (ranked before every change) and the changes, so it costs one shuffle by key and
benefits from partial aggregation on hot keys.  Exact copies of a change (a redelivered
message) have equal ``_seq`` and equal values, so merges are idempotent under replay.

* :func:`insert_ignore`: the first write of a key wins, existing rows are kept;
* :func:`upsert`: the last write wins, replacing the whole row;
* :func:`upsert_partial`: the last write of each *set* column wins; unset columns keep
  the stored value, or take the default (else NULL) for a new key;
* :func:`insert_conflicts`: keys written more than once, for strict inserts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.operators.joins import row_count_at_most
from wavelake.schemas import TableSpec

SEQ = "_seq"
UNSET = "_unset"


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is smallest by ``order`` (NULL sorts first).

    The remaining columns break ties, so the choice is deterministic.
    """
    cols = df.columns
    rest = [c for c in cols if c not in order and c not in keys]
    ordering = F.struct(*[F.col(c) for c in order + rest])
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row")
    return df.groupBy(*keys).agg(best).select("_row.*")


def last_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (NULL sorts first)."""
    cols = df.columns
    rest = [c for c in cols if c not in order and c not in keys]
    ordering = F.struct(*[F.col(c) for c in order + rest])
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row")
    return df.groupBy(*keys).agg(best).select("_row.*")


def is_set(name: str, has_unset: bool = True) -> Column:
    """Whether a change writes column ``name``."""
    if not has_unset:
        return F.lit(True)
    return ~F.coalesce(F.array_contains(F.col(UNSET), F.lit(name)), F.lit(False))


def ranked(current: DataFrame | None, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Union of current rows (rank 0) and changes (rank 1) with a common order column."""
    has_unset = UNSET in changes.columns
    seq_type = changes.schema[SEQ].dataType
    change_cols = [F.col(c).cast(spec.type_of(c)).alias(c) for c in spec.columns]
    unset = F.col(UNSET) if has_unset else F.array().cast("array<string>")
    ch = changes.select(*change_cols, F.struct(F.lit(1).alias("r"), F.col(SEQ).alias("s")).alias("_ord"),
                        unset.alias(UNSET))
    if current is None:
        return ch
    cur = current.select(*[F.col(c).cast(spec.type_of(c)).alias(c) for c in spec.columns],
                         F.struct(F.lit(0).alias("r"), F.lit(None).cast(seq_type).alias("s")).alias("_ord"),
                         F.array().cast("array<string>").alias(UNSET))
    return cur.unionByName(ch)


def _fill_unset(spec: TableSpec, has_unset: bool) -> list[Column]:
    out = []
    for c in spec.columns:
        default = spec.defaults.get(c)
        fallback = F.lit(default).cast(spec.type_of(c)) if default is not None else F.lit(None).cast(spec.type_of(c))
        out.append(F.when(is_set(c, has_unset), F.col(c)).otherwise(fallback).alias(c))
    return out


def insert_ignore(current: DataFrame | None, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Insert new keys from their first change; later changes and existing keys are ignored."""
    has_unset = UNSET in changes.columns
    rows = ranked(current, changes, spec)
    rows = rows.select(*_fill_unset(spec, has_unset), "_ord")
    best = F.min_by(F.struct(*[F.col(c) for c in spec.values]), F.col("_ord")).alias("_row")
    return (rows.groupBy(*spec.keys).agg(best)
            .select(*spec.keys, *[F.col(f"_row.{c}").alias(c) for c in spec.values])
            .select(*spec.columns))


def upsert(current: DataFrame | None, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Insert or replace whole rows by key; the last change wins."""
    has_unset = UNSET in changes.columns
    rows = ranked(current, changes, spec).select(*_fill_unset(spec, has_unset), "_ord")
    best = F.max_by(F.struct(*[F.col(c) for c in spec.values]), F.col("_ord")).alias("_row")
    return (rows.groupBy(*spec.keys).agg(best)
            .select(*spec.keys, *[F.col(f"_row.{c}").alias(c) for c in spec.values])
            .select(*spec.columns))


def upsert_partial(current: DataFrame | None, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert where each change only writes the columns it sets.

    Per key and column, the value of the last change that set the column wins (an
    explicit NULL included); a column no change ever set keeps the stored value, or
    takes its default, else NULL, for a new key.
    """
    has_unset = UNSET in changes.columns
    rows = ranked(current, changes, spec)
    aggs = []
    for c in spec.values:
        ord_if_set = F.when(is_set(c, has_unset), F.col("_ord"))
        aggs.append(F.max_by(F.col(c), ord_if_set).alias(c))
        aggs.append(F.max(ord_if_set).isNotNull().alias(f"_set_{c}"))
    merged = rows.groupBy(*spec.keys).agg(*aggs)
    out = []
    for c in spec.values:
        default = spec.defaults.get(c)
        fallback = F.lit(default).cast(spec.type_of(c)) if default is not None else F.lit(None).cast(spec.type_of(c))
        out.append(F.when(F.col(f"_set_{c}"), F.col(c)).otherwise(fallback).alias(c))
    return merged.select(*spec.keys, *out).select(*spec.columns)


def effective_changes(changes: DataFrame, spec: TableSpec, operation: str) -> DataFrame:
    """The changes that still decide something; merging them gives what merging all would.

    Of inserts, each key's first one stays.  Of upserts, those stay that were the last to set
    some column, at most one for each column of a key, and they leave unset what a later one
    has set.  A change that arrives afterwards but belongs before them therefore merges as if
    none had been dropped.
    """
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in spec.keys]
    if operation == "insert":
        first = F.min_by(F.struct(*changes.columns), F.col(SEQ)).alias("_row")
        return changes.groupBy(*spec.keys).agg(first).select("_row.*")
    has_unset = UNSET in changes.columns
    last = [F.max(F.when(is_set(c, has_unset), F.col(SEQ))).alias(f"_last_{c}") for c in spec.values]
    lasts = changes.groupBy(*[F.col(k).alias(f"_k_{k}") for k in spec.keys]).agg(F.max(SEQ).alias("_last"), *last)
    decides = {c: F.coalesce(F.col(SEQ) == F.col(f"_last_{c}"), F.lit(False)) & is_set(c, has_unset) for c in spec.values}
    unset = F.array_compact(F.array(*[F.when(~d, F.lit(c)) for c, d in decides.items()])).cast("array<string>")
    kept = F.col(SEQ) == F.col("_last")  # a key exists even if none of its columns was ever set
    for d in decides.values():
        kept = kept | d
    rows = changes.join(lasts, same).where(kept).withColumn(UNSET, unset).select(*dict.fromkeys([*changes.columns, UNSET]))
    return rows.dropDuplicates([*spec.keys, SEQ])


def insert_conflicts(changes: DataFrame, keys: list[str], current: DataFrame | None = None,
                     count_name: str = "occurrences") -> DataFrame:
    """Keys that a strict insert would write twice: repeated in ``changes`` or present already.

    One row per conflicting key with the number of change rows carrying it.  Partial
    aggregation keeps hot keys cheap; the optional ``current`` side only contributes its
    keys through a semi join.
    """
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    counts = (changes.where(not_null)
              .groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)))
    repeated = counts.where(F.col(count_name) > 1)
    if current is None:
        return repeated
    existing = counts.join(current.select(*keys).distinct(), on=keys, how="left_semi")
    return repeated.unionByName(existing).distinct()


def merge_touched(current: DataFrame | None, changes: DataFrame, keys: list[str], merge,
                  max_touched: int = 1_000_000) -> DataFrame:
    """Apply ``merge(current, changes)`` only where the changes touch ``current``.

    When the distinct keys of ``changes`` are proven few (at most ``max_touched``), they
    are broadcast: rows of ``current`` with other keys pass through untouched, without a
    shuffle, and only the affected rows are merged with the changes.  Otherwise the
    whole table is merged.  The result equals ``merge(current, changes)`` either way.
    """
    if current is None:
        return merge(None, changes)
    touched = changes.select(*keys).distinct()
    if not row_count_at_most(touched, max_touched):
        return merge(current, changes)
    touched = F.broadcast(touched)
    untouched = current.join(touched, on=keys, how="left_anti")
    affected = current.join(touched, on=keys, how="left_semi")
    merged = merge(affected, changes)
    return untouched.select(*merged.columns).unionByName(merged)
