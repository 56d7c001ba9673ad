"""Skew-safe per-camera ordered operations.

One camera may send a third of all frames, so a window partitioned only by
camera would put that camera in one task.  These helpers split each camera's
timeline into time buckets, work inside (camera, bucket) groups, and repair
the bucket edges with a small table of one row per (camera, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = "1 hour"


_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _micros(width: str) -> int:
    n, unit = width.split()
    return int(float(n) * _UNITS[unit.rstrip("s")] * 1_000_000)


def time_bucket(ts: Column, width: str = DEFAULT_BUCKET) -> Column:
    """Start of the fixed-width bucket holding ``ts`` (NULL stays NULL; unlike
    ``window``, no row is filtered out)."""
    us = _micros(width)
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(us)))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    out = left.join(right, cond, "left")
    for k in keys:
        out = out.drop(right[k])
    return out


def with_previous(df: DataFrame, by: list[str], order: list[str], cols: list[str],
                  ts: str, bucket_width: str = DEFAULT_BUCKET, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the value in the row before, per
    ``by`` in ``order``; NULL for a group's first row.  ``ts`` is the leading
    time column of ``order`` used to bucket the timeline.
    """
    d = df.withColumn("_b", time_bucket(F.col(ts), bucket_width))
    w = Window.partitionBy(*by, "_b").orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    last = (d.groupBy(*by, "_b")
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")))
    carry = last.select(*by, "_b",
                        F.lag("_last").over(Window.partitionBy(*by).orderBy("_b")).alias("_carry"))
    d = _null_safe_join(d, carry, [*by, "_b"])
    for c in cols:
        d = d.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col("_carry")[c])
                         .otherwise(F.col(prefix + c)))
    return d.drop("_b", "_rn", "_carry")


def with_nearest(df: DataFrame, by: list[str], order: list[str], values: dict[str, str],
                 ts: str, later: bool = False, bucket_width: str = DEFAULT_BUCKET) -> DataFrame:
    """For each name and column of ``values``, add the column's last value that isn't null up to and
    including each row, per ``by`` in ``order``; with ``later``, the first one from the row on.
    ``ts`` leads ``order``."""
    turn, pick = (F.desc, F.min_by) if later else (F.asc, F.max_by)
    d = df.withColumn("_b", time_bucket(F.col(ts), bucket_width))
    inside = Window.partitionBy(*by, "_b").orderBy(*map(turn, order)).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy(turn("_b")).rowsBetween(Window.unboundedPreceding, -1)
    edges = (d.groupBy(*by, "_b").agg(*[pick(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_{n}") for n, c in values.items()])
             .select(*by, "_b", *[F.last(f"_{n}", ignorenulls=True).over(before).alias(f"_{n}") for n in values]))
    return (_null_safe_join(d, edges, [*by, "_b"])
            .withColumns({n: F.coalesce(F.last(c, ignorenulls=True).over(inside), f"_{n}") for n, c in values.items()})
            .drop("_b", *[f"_{n}" for n in values]))


def with_number(df: DataFrame, by: list[str], order: list[str], name: str, ts: str,
                bucket_width: str = DEFAULT_BUCKET) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... for the rows of each group in ``order``, which ``ts`` leads."""
    d = df.withColumn("_b", time_bucket(F.col(ts), bucket_width))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = d.groupBy(*by, "_b").agg(F.count("*").alias("_n")).select(*by, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from"))
    here = F.row_number().over(Window.partitionBy(*by, "_b").orderBy(*order))
    return _null_safe_join(d, counts, [*by, "_b"]).withColumn(name, F.col("_from") + here - 1).drop("_b", "_from")


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int,
                    rank_name: str = "rank", salt_buckets: int = 64,
                    salt_cols: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows per group in ``order``, ranked 1..k.

    A first pass keeps the top ``k`` within (group, salt) so a hot group is
    spread over ``salt_buckets`` tasks; the second pass ranks the at most
    k × salt_buckets survivors of each group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_cols or df.columns)]), salt_buckets)
    d = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*by, "_salt").orderBy(*order)
    d = d.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy(*by).orderBy(*order)
    return (d.withColumn(rank_name, F.row_number().over(w2).cast("int"))
            .filter(F.col(rank_name) <= k).drop("_salt", "_r1"))


def runs(df: DataFrame, by: list[str], ts: str, sig: list[str],
         bucket_width: str = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of consecutive rows (per ``by``, in ``ts`` order) with equal ``sig``.

    Returns ``by`` + run_start, run_end (first and last ``ts``) and n_rows.
    Runs are found inside (group, time bucket) first; only the at most two
    runs per bucket that touch its edges are stitched across buckets, so no
    task holds a whole camera.
    """
    d = (df.withColumn("_b", time_bucket(F.col(ts), bucket_width))
         .withColumn("_sig", F.struct(*sig)))
    w = Window.partitionBy(*by, "_b").orderBy(ts, "_sig")
    d = d.withColumn("_new", F.coalesce(F.lag("_sig").over(w) != F.col("_sig"), F.lit(True)))
    d = d.withColumn("_lr", F.sum(F.col("_new").cast("int"))
                     .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = (d.groupBy(*by, "_b", "_lr")
             .agg(F.min(ts).alias("run_start"), F.max(ts).alias("run_end"),
                  F.count(F.lit(1)).alias("n_rows"), F.first("_sig").alias("_sig")))
    wl = Window.partitionBy(*by, "_b")
    local = (local.withColumn("_first", F.col("_lr") == 1)
             .withColumn("_last", F.col("_lr") == F.max("_lr").over(wl)))
    interior = local.filter(~F.col("_first") & ~F.col("_last"))
    boundary = local.filter(F.col("_first") | F.col("_last"))
    wb = Window.partitionBy(*by).orderBy("_b", "_lr")
    cont = (F.col("_first") & F.coalesce(F.lag("_last").over(wb), F.lit(False))
            & (F.lag("_sig").over(wb) == F.col("_sig")) & (F.lag("_b").over(wb) < F.col("_b")))
    boundary = boundary.withColumn("_cont", F.coalesce(cont, F.lit(False)))
    boundary = boundary.withColumn(
        "_g", F.sum(F.when(F.col("_cont"), 0).otherwise(1))
        .over(wb.rowsBetween(Window.unboundedPreceding, 0)))
    merged = (boundary.groupBy(*by, "_g")
              .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                   F.sum("n_rows").alias("n_rows")))
    cols = [*by, "run_start", "run_end", F.col("n_rows").cast("bigint").alias("n_rows")]
    return interior.select(*cols).unionByName(merged.select(*cols))
