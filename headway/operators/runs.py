"""Sessions and runs over a vehicle's report history, without one task per vehicle.

A window over a vehicle's whole history would put that vehicle (possibly a large share
of all rows) into one task. Both operators here work in two passes instead:

1. per (vehicle, day bucket), a window splits the reports into pieces;
2. the pieces (a handful per vehicle-day) are stitched per vehicle across bucket edges
   with a second, tiny window.

The result equals a single window over each vehicle's full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_S = 86400


def _bucket(ts: str, bucket_s: int):
    return F.floor(F.col(ts) / bucket_s)


def session_pieces(df: DataFrame, entity: str, ts: str, gap_s: int, tags: str | None = None, bucket_s: int = BUCKET_S) -> DataFrame:
    """Pass 1 of :func:`sessions`: the sessions of each (entity, time bucket) on its own.

    Returns ``entity, _b, _first, _last, _n`` (and ``_tags``, the distinct non-NULL
    ``tags`` values) per piece. Pieces of one bucket are more than ``gap_s`` apart, so a
    bucket holds at most ``bucket_s / gap_s + 1`` of them.
    """
    b = df.withColumn("_b", _bucket(ts, bucket_s))
    w = Window.partitionBy(entity, "_b").orderBy(ts)
    gap = F.col(ts) - F.lag(ts).over(w)
    b = b.withColumn("_new", F.coalesce(gap > gap_s, F.lit(True)).cast("int"))
    b = b.withColumn("_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    aggs = [F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count("*").alias("_n")]
    if tags:
        aggs.append(F.collect_set(tags).alias("_tags"))
    return b.groupBy(entity, "_b", "_piece").agg(*aggs).drop("_piece")


def stitch_sessions(pieces: DataFrame, entity: str, gap_s: int, tags: bool = False) -> DataFrame:
    """Pass 2 of :func:`sessions`: join an entity's pieces across bucket edges.

    Pieces must not overlap in time (true of pieces from :func:`session_pieces`).
    """
    w2 = Window.partitionBy(entity).orderBy("_first")
    pgap = F.col("_first") - F.lag("_last").over(w2)
    pieces = pieces.withColumn("_new", F.coalesce(pgap > gap_s, F.lit(True)).cast("int"))
    pieces = pieces.withColumn("_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    out_aggs = [F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"), F.sum("_n").alias("n_rows")]
    if tags:
        out_aggs.append(F.array_distinct(F.flatten(F.collect_list("_tags"))).alias("tags"))
    return pieces.groupBy(entity, "_session").agg(*out_aggs).drop("_session")


def sessions(df: DataFrame, entity: str, ts: str, gap_s: int, tags: str | None = None, bucket_s: int = BUCKET_S) -> DataFrame:
    """Split each entity's rows (ordered by epoch seconds ``ts``) into sessions.

    A new session starts when the gap to the previous row exceeds ``gap_s``. Returns one
    row per session: ``entity, first_ts, last_ts, n_rows`` and, when ``tags`` is given,
    ``tags`` = the distinct non-NULL values of that column in the session.
    """
    pieces = session_pieces(df, entity, ts, gap_s, tags, bucket_s)
    return stitch_sessions(pieces, entity, gap_s, tags is not None)


def state_runs(
    df: DataFrame, entity: str, ts: str, state: str, gap_s: int, order: list[str], first_cols: list[str],
    bucket_s: int = BUCKET_S,
) -> DataFrame:
    """Maximal runs of consecutive rows with the same ``state`` and no gap over ``gap_s``.

    Rows of an entity are ordered by ``ts`` then ``order``. ``state`` may be NULL (such
    rows still break runs but form runs of their own). Returns one row per run:
    ``entity, state, first_ts, last_ts, n_rows`` and ``first_cols`` taken from the run's
    first row.
    """
    b = df.withColumn("_b", _bucket(ts, bucket_s))
    w = Window.partitionBy(entity, "_b").orderBy(ts, *order)
    prev_state = F.lag(state).over(w)
    gap = F.col(ts) - F.lag(ts).over(w)
    same = F.coalesce(F.col(state).eqNullSafe(prev_state) & (gap <= gap_s), F.lit(False))
    b = b.withColumn("_new", (~same).cast("int"))
    b = b.withColumn("_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min(F.struct(F.col(ts), *[F.col(c) for c in order], *[F.col(c).alias(f"_f_{c}") for c in first_cols]))
    pieces = b.groupBy(entity, "_b", "_piece", state).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count("*").alias("_n"), first.alias("_fr")
    )
    # Pieces are ordered by their first row's full sort key, so pieces that start at
    # the same second keep the row order of pass 1.
    w2 = Window.partitionBy(entity).orderBy("_b", "_fr")
    pgap = F.col("_first") - F.lag("_last").over(w2)
    cont = F.coalesce(F.col(state).eqNullSafe(F.lag(state).over(w2)) & (pgap <= gap_s), F.lit(False))
    pieces = pieces.withColumn("_new", (~cont).cast("int"))
    pieces = pieces.withColumn("_run", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    runs = pieces.groupBy(entity, "_run", state).agg(
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"), F.sum("_n").alias("n_rows"),
        F.min_by("_fr", "_first").alias("_fr"),
    )
    return runs.select(entity, state, "first_ts", "last_ts", "n_rows", *[F.col(f"_fr._f_{c}").alias(c) for c in first_cols])
