"""Graph operators on DataFrames: connected components and earliest-arrival rounds.

Connected components use the alternating large-star / small-star rounds of Kiveris
et al. ("Connected Components in MapReduce and Beyond", SoCC 2014): every round is a
hash aggregate and a join over the edge list, the number of rounds grows with the
logarithm of the component diameter rather than with the diameter, and each round's
edges are checkpointed so lineage stays short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import checkpoint_root, fresh_dir


def _ordered(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, self-loops and repeats removed."""
    return (
        edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .where(F.col("a") < F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return _ordered(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    m = e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
    spokes = e.join(m, e.b == m.u).select(F.col("a").alias("src"), F.col("m").alias("dst"))
    centre = m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return _ordered(spokes.unionByName(centre))


def _signature(e: DataFrame) -> tuple:
    """Size and order-free hash of an edge list, to see whether a round changed it."""
    h = F.xxhash64("a", "b")
    return tuple(e.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 32))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest node id of the component of every node that has an edge: id, component_id.

    ``edges`` has ``src`` and ``dst`` (undirected) of any one orderable type. Rounds go on
    until one changes nothing; each round's edges are written to the shared folder, so
    lineage stays short and a lost executor costs no more than one round.
    """
    spark = edges.sparkSession

    def stored(e: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "edges")
        e.write.parquet(path)
        return spark.read.schema(e.schema).parquet(path)

    e = stored(_ordered(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())))
    before = _signature(e)
    while before[0]:
        e = stored(_small_star(_large_star(e)))
        after = _signature(e)
        if after == before:
            break
        before = after
    # Converged: every component is a star around its smallest node.
    spokes = e.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
    centres = e.select(F.col("a").alias("id"), F.col("a").alias("component_id")).distinct()
    return spokes.unionByName(centres)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component, and the component size.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected). Edge
    endpoints are nodes too.
    """
    label = component_labels(edges)
    all_nodes = nodes.select("id").unionByName(label.select("id")).where(F.col("id").isNotNull()).distinct()
    labelled = all_nodes.join(label, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    sizes = labelled.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return labelled.join(sizes, "component_id").select("id", "component_id", "component_size")


def earliest_arrivals(calls: DataFrame, origins: DataFrame, horizon_end: int) -> DataFrame:
    """Earliest arrival at every stop by riding trips, in rounds of one more boarding.

    ``calls``: trip_id, stop_id, stop_sequence, arr_s, dep_s (valid times only).
    ``origins``: stop_id, arrival_s (reached with 0 boardings). Round k boards, at
    any call whose departure is at or after the time its stop was reached within
    k - 1 boardings, and reaches every later call of the trip at its arrival. A
    stop keeps the round in which its final earliest arrival was first reached, which
    is the fewest boardings among paths attaining it. Returns stop_id, arrival_s,
    boardings for arrivals up to ``horizon_end``.
    """
    spark = calls.sparkSession
    checkpoint_root(spark)
    calls = calls.where(F.col("arr_s") <= horizon_end).checkpoint()
    best = origins.select("stop_id", F.col("arrival_s").cast("long"), F.lit(0).alias("boardings")).checkpoint()
    for k in count(1):
        boards = calls.join(best.select("stop_id", F.col("arrival_s").alias("_reach")), "stop_id").where(
            F.col("dep_s") >= F.col("_reach")
        )
        first_board = boards.groupBy("trip_id").agg(F.min("stop_sequence").alias("_board_seq"))
        rides = calls.join(first_board, "trip_id").where(F.col("stop_sequence") > F.col("_board_seq"))
        reached = rides.groupBy("stop_id").agg(F.min("arr_s").alias("_new"))
        merged = best.join(reached, "stop_id", "full_outer")
        improved = F.col("_new").isNotNull() & (F.col("arrival_s").isNull() | (F.col("_new") < F.col("arrival_s")))
        nxt = merged.select(
            "stop_id",
            F.when(improved, F.col("_new")).otherwise(F.col("arrival_s")).alias("arrival_s"),
            F.when(improved, F.lit(k)).otherwise(F.col("boardings")).alias("boardings"),
            improved.alias("_improved"),
        ).checkpoint()
        changed = nxt.where("_improved").limit(1).count() > 0
        best = nxt.drop("_improved")
        if not changed:
            break
    return best.where(F.col("arrival_s") <= horizon_end).select(
        "stop_id", "arrival_s", F.col("boardings").cast("int").alias("boardings")
    )
