"""Connected components of a graph given as a DataFrame of edges, and other work on keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in the cluster's shared work folder and read back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def perhaps_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``_perhaps``: false only where ``key`` is certainly not among the values of ``keys``.

    The values set bits in a map of 4 MB, whatever their number; only the map is broadcast. It spares a
    join from shuffling wide rows that have no partner.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(1 << 25))
    bits = keys.select(F.shiftright(place, 15).alias("_bucket"), place.bitwiseAND(32767).alias("_bit"))
    bits = bits.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    placed = rows.withColumn("_bucket", F.shiftright(place, 15)).join(F.broadcast(bits), "_bucket", "left")
    bit = place.bitwiseAND(32767)
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))), F.lit(2)) == 1
    return placed.withColumn("_perhaps", F.coalesce(found, F.lit(False))).drop("_bucket", "_bits")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a``, ``b``) other than the roots themselves.

    A root is the smallest node of its component. Two steps alternate until the edges stop changing:
    each node first hands its larger neighbours, then its smaller ones, to the smallest node it knows.
    Both are a grouped minimum, combined before the shuffle, and an equi-join, whose skewed keys
    adaptive execution splits; so a node with very many neighbours needs no task of its own.
    """

    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    state = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = fingerprint(state)
    while before[0]:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        state = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = state.groupBy("a").agg(F.min("b").alias("m"))
        moved = state.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        state = written(moved.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct(), "edges")
        after = fingerprint(state)
        if after == before:
            break
        before = after
    return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
