"""Near-duplicate documents by weighted MinHash signatures.

Signatures come from throwing darts.  Every shingle owns a region of the plane of weight and
rank, cut into cells whose darts are drawn from a hash of shingle and cell, so two documents that
share a shingle see the same darts in it.  A document keeps the darts that fall below the weight
of their shingle, and of these the one of lowest rank in each coordinate of the signature.  Two
documents agree in a coordinate with a probability equal to their weighted Jaccard similarity,
and the work for a document grows with its length plus the signature's, not with their product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.groups import connected_components, link_members
from cohortlab.llm.staging import read_table, staged
from cohortlab.llm.textbytes import mix, shingles, text_runs, uniform

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
SLOTS = BANDS * ROWS
#: Darts thrown for a document at first, enough to hit all coordinates of nearly every signature.
DARTS = SLOTS * (math.log(SLOTS) + 3)
#: Of 100 coordinates' parities, how many may differ: at a similarity of 0.8 ten do on average, over 20 in 1 of 1,000.
MOST_BITS = 20
#: Length of the lowest cell along the rank axis; each further cell reaches twice as far as all before.
LOWEST = 2.0**-7


@cache
def _dart_counts(mean: float) -> np.ndarray:
    """Cumulative Poisson distribution of the number of darts in a cell of this area."""
    most = int(mean + 12 * math.sqrt(mean) + 12)
    logs = np.arange(most) * math.log(mean) - mean - np.array([math.lgamma(i + 1) for i in range(most)])
    return np.cumsum(np.exp(logs))


def _cells(weight: np.ndarray) -> Iterator[tuple[np.ndarray, float, float]]:
    """Strips of the weight axis: elements that reach into the strip, where it begins, and its width."""
    low, width = 0.0, 1.0
    while len(inside := np.flatnonzero(weight > low)):
        yield inside, low, width
        low, width = low + width, low + width


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, owners: int, slots: int = SLOTS) -> np.ndarray:
    """Signature of each of ``owners`` weighted sets, given as parallel arrays of owner, element hash and weight.

    A row of 64-bit dart ids per set; a set without weight has a row of zeros.
    """
    found = np.zeros((owners, slots), np.uint64)
    total = np.bincount(owner, weight, owners)
    reach = np.zeros(owners)
    reach[total > 0] = slots * (math.log(slots) + 3) / total[total > 0]
    open_sets = total > 0
    while open_sets.any():
        use = open_sets[owner]
        own, el, wt = owner[use], element[use].astype(np.uint64), weight[use]
        slot, rank, dart = [], [], []
        for strip, (inside, low, width) in enumerate(_cells(wt)):
            begin, length, cell = 0.0, LOWEST, 0
            while len(inside := inside[reach[own[inside]] > begin]):
                seed = mix(el[inside] ^ mix(np.uint64([strip * 64 + cell + 1]))[0])
                count = np.searchsorted(_dart_counts(length * width), uniform(seed), "right")
                which = np.repeat(np.arange(len(inside)), count)
                if len(which):
                    nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                    one = mix(seed[which] + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
                    at = begin + length * uniform(one)
                    set_of = own[inside[which]]
                    keep = at < reach[set_of]
                    one, at, set_of, which = mix(one[keep]), at[keep], set_of[keep], which[keep]
                    keep = low + width * uniform(mix(one)) < wt[inside[which]]
                    one, at, set_of = one[keep], at[keep], set_of[keep]
                    slot.append(set_of * slots + (one % np.uint64(slots)).astype(np.int64))
                    rank.append(at / reach[set_of])
                    dart.append(one)
                begin, length, cell = begin + length, begin + length, cell + 1
        if slot:
            slot, rank, dart = map(np.concatenate, (slot, rank, dart))
            order = np.argsort(slot + rank)
            slot, dart = slot[order], dart[order]
            first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else slot
            found.reshape(-1)[slot[first]] = dart[first] | np.uint64(1 << 63)
        open_sets &= (found == 0).any(axis=1)
        found[open_sets] = 0
        reach[open_sets] *= 2
    return found


def _describe(by_count: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, end, data, starts in text_runs(batch.column(1)):
                for row in range(first, end, 60_000):
                    part = starts[row - first : min(row + 60_000, end) - first + 1]
                    yield _described(ids.slice(row, len(part) - 1), data[part[0] : part[-1]], part - part[0], by_count)
    return run


def _described(ids: pa.Array, data: np.ndarray, starts: np.ndarray, by_count: bool) -> pa.RecordBatch:
    n = len(ids)
    text, element, often = shingles(data, starts, WORDS)
    signature = dart_signatures(text, element, often.astype(float) if by_count else np.ones(len(text)), n)
    size = np.bincount(text, minlength=n)
    if len(text):
        bands = signature.reshape(n, BANDS, ROWS).copy()
        with np.errstate(over="ignore"):
            for i in range(1, ROWS):
                bands[:, :, 0] = mix(bands[:, :, 0]) + bands[:, :, i]
            bands = mix(bands[:, :, 0] + np.arange(BANDS, dtype=np.uint64))
    else:
        bands = np.zeros((n, BANDS), np.uint64)
    parity = mix(signature) & np.uint64(1)
    half = SLOTS // 2
    places = np.uint64(1) << np.arange(half, dtype=np.uint64)
    return pa.RecordBatch.from_arrays([
        ids.cast(pa.int64()),
        pa.array(_identity(text, element, often, n, by_count)),
        pa.array(size.astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))),
        pa.array((parity[:, :half] * places).sum(axis=1, dtype=np.uint64).view(np.int64)),
        pa.array((parity[:, half:] * places).sum(axis=1, dtype=np.uint64).view(np.int64)),
    ], names=["doc_id", "node", "n_shingles", "bands", "s1", "s2"])


def _identity(text: np.ndarray, element: np.ndarray, often: np.ndarray, n: int, by_count: bool) -> np.ndarray:
    """A 64-bit hash of each text's whole set of shingles, with their counts where these weigh."""
    whole = np.zeros(n, np.uint64)
    if len(text):
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        seed = mix(element ^ (often.astype(np.uint64) << np.uint64(48))) if by_count else mix(element)
        whole[text[first]] = mix(np.add.reduceat(seed, first))
    return whole.view(np.int64)


def _sets(by_count: bool):
    """Identity and shingles of each text; where counts weigh, a shingle's further occurrences are elements too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, starts in text_runs(batch.column(0)):
                for row in range(first, end, 60_000):
                    part = starts[row - first : min(row + 60_000, end) - first + 1]
                    n = len(part) - 1
                    text, element, often = shingles(data[part[0] : part[-1]], part - part[0], WORDS)
                    node = _identity(text, element, often, n, by_count)
                    if by_count:
                        nth = np.arange(often.sum()) - np.repeat(np.cumsum(often) - often, often)
                        text, element = np.repeat(text, often), np.repeat(element, often) ^ mix(nth.astype(np.uint64))
                    offsets = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(node), pa.ListArray.from_arrays(pa.array(offsets), pa.array(element.view(np.int64)))],
                        names=["node", "elements"],
                    )
    return run


def _same_shingles(similarity: float):
    """Tell by their shingles which texts have a Jaccard similarity of ``similarity`` or more with one."""
    def prepare(content: pa.ListArray):
        at, element = content.offsets.to_numpy(), content.values.to_numpy()

        def similar(one: int, others: np.ndarray) -> np.ndarray:
            own = np.sort(element[at[one] : at[one + 1]])
            size = at[others + 1] - at[others]
            every = np.concatenate([element[at[i] : at[i + 1]] for i in others])
            shared = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
            common = np.add.reduceat(shared.astype(np.int64), np.cumsum(size) - size)
            return common >= similarity * (len(own) + size - common)
        return similar
    return prepare


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, by_count: bool = False) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (doc_id, text; other columns are not read).

    Two texts are near duplicates if their sets of five-word shingles have a Jaccard similarity of
    ``similarity`` or more, checked on the complete sets; with ``by_count`` a shingle weighs as much as it
    occurs.  Groups are closed under such links.  One row per input row: doc_id, group_id (smallest doc_id
    of the group), group_size (rows), n_shingles, kept (one row of each group).

    Null and empty texts and texts without a word link with nothing and stay.  Texts of one to four
    words match only texts of the same words.  Rows that repeat a doc_id are compared by text like any other;
    all rows of a group's smallest doc_id count as kept.  Texts that occur only under null ids match equal
    texts alone, and stay.
    """
    described = staged(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _describe(by_count), "doc_id long, node long, n_shingles int, bands array<long>, s1 long, s2 long"
        )
    )
    worded = described.where("n_shingles > 0")
    nodes = worded.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("s1").alias("s1"), F.min("s2").alias("s2"))
    one = worded.join(nodes.select("node", "doc_id"), ["node", "doc_id"]).dropDuplicates(["node"])
    members = one.select(F.explode("bands").alias("key"), "node", "s1", "s2")

    def verifier(shared: DataFrame):
        wanted = shared.join(nodes, "node").select("doc_id").distinct()
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        sets = staged(
            texts.join(wanted, "doc_id").select("text").mapInArrow(_sets(by_count), "node long, elements array<long>")
            .dropDuplicates(["node"])
        )

        def verify(pairs: DataFrame) -> DataFrame:
            both = pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a").join(
                sets.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b"
            )
            common = F.size(F.array_intersect("x", "y"))
            return both.where(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b")

        return verify, sets.select("node", F.col("elements").alias("content"), (8 * F.size("elements")).alias("bytes"))

    components = connected_components(link_members(members, MOST_BITS, verifier, _same_shingles(similarity)))
    placed = described.select("doc_id", "node", "n_shingles").join(components, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("component"),
    )
    groups = placed.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return placed.join(groups, "component", "left").select(
        "doc_id",
        F.coalesce("group_id", "doc_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        "n_shingles",
        F.coalesce("group_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole texts of all documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
