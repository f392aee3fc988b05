"""From shared keys to groups: candidate links without all pairs, and connected components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.staging import staged

#: Members drawn for each key in the first and in the second round.  Keys with no more members are then compared in full.
PIVOTS = (3, 16)
#: Members of a key that a block is meant to hold when all are compared.
BLOCK = 1024
#: Bytes of content that a block is meant to hold.
BLOCK_BYTES = 8 << 20

#: From the contents of some members, a function that tells which of several members are similar to one, all given by their places.
Comparer = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Every round a node takes the smallest label around it and then that label's own label, so
    labels travel twice as far each time.  Nodes with very many links are summed before the shuffle.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = (
            both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("mid")
        )
        after = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        new = staged(hooked.join(after, "mid").select("node", "before", F.least("mid", "far").alias("component")))
        if new.where("component != before").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")


def _differing_bits(x: str, y: str) -> F.Column:
    bits = F.lit(0)
    for s in ("s1", "s2"):
        bits = bits + F.bit_count(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}")))
    return bits


def _joining_links(most_bits: int, comparer: Comparer):
    """Of the members of two blocks (sides 0 and 1, or one side that meets itself), the links that join components.

    Of the pairs with near sketches, only those are compared whose members no earlier link has joined.
    """
    def run(rows: pa.Table) -> pa.Table:
        node, s1, s2, component, side = (rows[c].to_numpy() for c in ("node", "s1", "s2", "component", "side"))
        similar = comparer(rows["content"].combine_chunks())
        one, two = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        two = one if rows["i"][0] == rows["j"][0] else two
        sketches = [s.view(np.uint64) for s in (s1, s2)]
        label, links = component.copy(), []
        for x in one:
            near = two[(label[two] != label[x]) & (sum(np.bitwise_count(s[two] ^ s[x]).astype(np.int16) for s in sketches) <= most_bits)]
            found = near[similar(x, near)] if len(near) else near
            if len(found):
                joined, first = np.unique(label[found], return_index=True)
                links += [(node[x], node[y]) for y in found[first]]
                label[np.isin(label, joined)] = label[x]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return run


def _remaining_links(placed: DataFrame, most_bits: int, comparer: Comparer) -> DataFrame:
    """Links ``a``, ``b`` that join all similar members of a key that still lie in different components.

    ``placed`` holds the members of keys with several components, with their ``content``, ``main`` being the key's largest component.
    Members of it need not meet each other.  Blocks of bounded size meet inside tasks.
    """
    settled = F.col("component") == F.col("main")
    parts = lambda chosen: F.ceil(F.greatest(
        F.count_if(chosen) / BLOCK, F.sum(F.when(chosen, F.col("bytes")).otherwise(0)) / BLOCK_BYTES
    )).cast("int")
    blocks = placed.groupBy("key").agg(parts(~settled).alias("open"), parts(settled).alias("closed"))
    block = F.when(settled, F.col("open") + F.pmod(F.hash("node"), F.col("closed"))).otherwise(F.pmod(F.hash("node"), F.col("open")))
    partners = F.sequence(F.lit(0), F.when(settled, F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1)
    meeting = placed.join(blocks, "key").withColumn("block", block).withColumn("other", F.explode(partners))
    return meeting.select(
        "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "s1", "s2", "component",
        (F.col("block") > F.col("other")).cast("int").alias("side"), "content",
    ).groupBy("key", "i", "j").applyInArrow(_joining_links(most_bits, comparer), "a long, b long")


def link_members(
    members: DataFrame, most_bits: int, verifier: Callable[[DataFrame], tuple[Callable[[DataFrame], DataFrame], DataFrame]],
    comparer: Comparer,
) -> DataFrame:
    """Verified links ``a``, ``b`` that join similar nodes that share a key, directly or through others.

    ``members`` has a row (key, node, s1, s2) for each key of a node, s1 and s2 being a 128-bit sketch
    of it.  Pairs whose sketches differ in more than ``most_bits`` bits are not looked at.  ``verifier`` gets
    every ``node`` that shares a key, and returns a function that keeps the truly similar ones of the pairs ``a``, ``b``, and
    a table of each node's ``content`` and its ``bytes``.  ``comparer`` decides the same from contents inside a task.

    Most links are found without comparing all pairs.  Each member is first compared with a few nodes drawn from the
    key's members, and the links found make components.  Where members of a key lie in different components, those outside
    the key's largest are compared with sixteen more.  That settles all keys with no more members than are drawn, and so most.
    What is still apart in larger ones is compared in full inside tasks, which return only links that join components.
    So no similar pair that shares a key stays unlinked, and the number of links grows with the members, not with their pairs.
    """
    repeated = members.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    members = staged(members.join(repeated.select("key"), "key").withColumn("component", F.col("node")))
    node = F.struct("node", "s1", "s2", "component")
    verify, contents = verifier(members.select("node").distinct())
    asking, placed, links = members, members, None
    for turn, pivots in enumerate(PIVOTS):
        place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("key", "node", F.lit(turn))))
        drawn = placed.select("key", node.alias("p"), place.alias("place")).where(F.col("place") <= pivots)
        pairs = (
            asking.select("key", node.alias("m")).join(drawn, "key")
            .where((F.col("m.component") != F.col("p.component")) & (_differing_bits("m", "p") <= most_bits))
            .select(F.least("m.node", "p.node").alias("a"), F.greatest("m.node", "p.node").alias("b")).distinct()
        )
        found = staged(verify(staged(pairs)))
        links = found if links is None else links.unionByName(found)
        located = staged(
            members.drop("component").join(connected_components(links), "node", "left")
            .withColumn("component", F.coalesce("component", "node"))
        )
        mixed = (
            located.groupBy("key", "component").count().groupBy("key")
            .agg(F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("parts"), F.sum("count").alias("size"))
            .where((F.col("parts") > 1) & (F.col("size") > pivots))
            .select("key", F.col("largest.component").alias("main"))
        )
        placed = staged(located.join(mixed, "key"))
        asking = placed.where("component != main")
    return links.unionByName(staged(_remaining_links(placed.join(contents, "node"), most_bits, comparer)))
