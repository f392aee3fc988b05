"""Near-duplicate vectors: spherical k-means cells, blocked cosine products inside them, one vector per group.

Two vectors whose cosine reaches the threshold can still lie on two sides of a cell border.  How near
to a border such a vector must be follows from geometry, so every vector also visits the cells
where it could have a partner, and no link is lost.  Cells are cut into blocks of bounded size.  A task
multiplies two blocks and returns link counts and a spanning forest, never the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.groups import connected_components
from cohortlab.llm.staging import read_table, staged

SIMILARITY = 0.95
#: Vectors that a cell is meant to hold, and that a block of a product is meant to hold.
CELL, BLOCK = 4096, 2048
#: The centres go to every task; more cells than this would make them too large.
MOST_CELLS = 1024
ITERATIONS = 5


def _packed(width: int):
    """Vectors as bytes of doubles, zeros added up to ``width``; null for vectors that link with nothing."""
    def pack(values: np.ndarray) -> bytes | None:
        largest = np.abs(values).max(initial=0.0)
        if not np.isfinite(largest) or largest == 0:
            return None
        # A largest component of 1 keeps squares from overflowing or vanishing.
        return np.pad(values / largest, (0, width - len(values))).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                pack(v.values.to_numpy(zero_copy_only=False).astype(np.float64)) if v.is_valid else None for v in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["vec_id", "packed"])
    return run


def _unit_rows(packed: pd.Series) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest_sums(centres: np.ndarray):
    """Per batch and cell, the sum of the unit vectors nearest to the cell's centre."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = _unit_rows(batch["packed"])
                cell = (rows @ centres.T).argmax(axis=1)
                found = np.unique(cell)
                yield pd.DataFrame({"cell": found, "total": [rows[cell == c].sum(axis=0).tolist() for c in found]})
    return run


def spherical_centres(vectors: DataFrame, cells: int) -> np.ndarray:
    """Unit centres by Lloyd's iterations over all vectors; the driver gets one sum for each cell."""
    centres = _unit_rows(vectors.orderBy("node").limit(cells).toPandas()["packed"])
    for _ in range(ITERATIONS if len(centres) > 1 else 0):
        parts = vectors.select("packed").mapInPandas(_nearest_sums(centres), "cell long, total array<double>")
        sums = parts.select("cell", F.posexplode("total")).groupBy("cell", "pos").agg(F.sum("col").alias("x")).toPandas()
        moved = np.zeros_like(centres)
        moved[sums["cell"], sums["pos"]] = sums["x"]
        size = np.linalg.norm(moved, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, moved / np.maximum(size, 1e-9), centres)
    return centres


def _visits(centres: np.ndarray, similarity: float):
    """Each vector in its own cell, and as a visitor in each later cell that may hold a partner of it.

    With c and e the centres of two cells, a vector x of the first can have a partner in the second only if
    x(c - e) <= sin(angle) |c - e|, where cos(angle) is the similarity.
    """
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) * math.sqrt(1 - similarity**2) + 1e-9

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            near = _unit_rows(batch["packed"]) @ centres.T
            own = near.argmax(axis=1)
            visit = near.max(axis=1)[:, None] - near <= apart[own]
            visit &= np.arange(len(centres)) > own[:, None]
            row, cell = np.nonzero(visit)
            for rows, cells, visitor in ((np.arange(len(batch)), own, False), (row, cell, True)):
                for at in range(0, len(rows), 10_000):
                    yield batch.iloc[rows[at : at + 10_000]].assign(cell=cells[at : at + 10_000], visitor=visitor)
    return run


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest node that each row and each column reaches through the links of one product."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, none).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _product(similarity: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "node"])
        one, two = rows[rows["side"] == 0], rows[rows["side"] == 1]
        same = rows["i"].iat[0] == rows["j"].iat[0]
        two = one if same else two
        empty = pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
        if not len(one) or not len(two):
            return empty
        linked = _unit_rows(one["packed"]) @ _unit_rows(two["packed"]).T >= similarity
        if same:
            np.fill_diagonal(linked, False)
        a, b = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(a):
            return empty
        linked, one, two = linked[np.ix_(a, b)], one.iloc[a], two.iloc[b]
        left, right = _forest(linked, one["node"].to_numpy(), two["node"].to_numpy())
        found = [pd.DataFrame({"node": one["node"], "links": linked @ two["copies"].to_numpy(), "root": left})]
        if not same:
            found.append(pd.DataFrame({"node": two["node"], "links": one["copies"].to_numpy() @ linked, "root": right}))
        return pd.concat(found)
    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and groups of all rows of ``vectors`` (vec_id, embedding; other columns are not read).

    Every pair with a cosine of ``similarity`` or more, in double precision, is linked.  One row per input row:
    vec_id, n_links (rows linked directly), component_id (smallest vec_id reachable by links, its own
    included) and kept (whether it is that vector).

    Vectors that are null, empty or zero, or hold a null or non-finite component, link with nothing and stay.  A shorter
    vector counts as if zeros followed.  Rows that repeat a vec_id are compared like any other; rows with a null
    vec_id have links, but never name a group that has another id.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = staged(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .mapInArrow(_packed(max(width, 1)), "vec_id long, packed binary")
        .withColumn("node", F.when(F.col("packed").isNotNull(), F.xxhash64("packed")))
    )
    distinct = staged(rows.where("packed is not null").groupBy("node", "packed").agg(F.count("*").alias("copies")))
    cells = min(MOST_CELLS, max(1, math.ceil(distinct.count() / CELL)))
    centres = spherical_centres(distinct, cells)
    placed = staged(distinct.mapInPandas(
        _visits(centres, similarity), "node long, packed binary, copies long, cell long, visitor boolean"
    ))
    blocks = placed.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("visitor")) / BLOCK).cast("int").alias("own"),
        F.ceil(F.count_if("visitor") / BLOCK).cast("int").alias("visiting"),
    ).where("own > 0")
    block = F.when(F.col("visitor"), F.col("own") + F.pmod(F.hash("node"), F.greatest("visiting", F.lit(1)))).otherwise(
        F.pmod(F.hash("node"), F.col("own"))
    )
    partners = F.sequence(F.lit(0), F.when(F.col("visitor"), F.col("own")).otherwise(F.col("own") + F.col("visiting")) - 1)
    products = (
        placed.join(blocks, "cell").withColumn("block", block)
        .select("cell", "node", "packed", "copies", "block", F.explode(partners).alias("other"))
        .select("cell", "node", "packed", "copies", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                (F.col("block") > F.col("other")).cast("int").alias("side"))
    )
    found = staged(products.groupBy("cell", "i", "j").applyInPandas(_product(similarity), "node long, links long, root long"))
    components = connected_components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = distinct.select("node", "copies").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    counted = links.join(components, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    joined = staged(rows.select("vec_id", "node").join(counted, "node", "left"))
    groups = joined.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    component_id = F.coalesce("component_id", "vec_id")
    return joined.join(groups, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups over all embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
