"""Least squares with classical and cluster-robust covariance, and its diagnostics.

The design is a list of Spark column expressions: intercept, the 0/1
treatment code, numeric covariates and treatment-coded dummies of each
factor's observed levels (the first level in ascending order is the
baseline).  Nothing row-level reaches the driver:

* rows travel as they are, a handful of columns each; the 0/1 columns exist only
  as NumPy matrices inside the tasks, one batch at a time;
* cross-product matrices (X'X with X'y and y'y) are summed per partition with
  NumPy and the partials are added up by Spark, so only k x k numbers are collected;
* only the k x k solve runs on the driver, on X'X scaled to a unit diagonal
  (raw income beside 0/1 columns makes the unscaled matrix ill-conditioned);
* SSE, residual moments and per-cluster score sums come from further passes over
  the same rows; for other uses the residual is also a Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.columns import ARM, ITEM, TREATMENT, UNIT

MODEL_NUMERIC = ("age", "income")
MODEL_FACTORS = ("gender", "education", "employment", "relationship_status", "product_id")
RANK_TOLERANCE = 1e-10
# Widest design whose k x k partial matrices are summed per partition; a wider one needs a factor absorbed.
MAX_DESIGN_COLUMNS = 2000


class DesignTooWide(ValueError):
    """The factors have more levels than a dense design can code; ``absorbed.fit_absorbed`` takes one of them out."""


def cross_products(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Sum over rows of v v' for v = the given numeric columns, as a dense matrix.

    Each partition reduces its Arrow batches to one k x k partial with NumPy;
    Spark then adds the partials element-wise (one small shuffle of k*k values
    per partition) and only the k*k totals are collected.
    """
    k = len(cols)

    def partial(batches):
        acc = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            acc += x.T @ x
        yield pd.DataFrame({"pos": np.arange(k * k, dtype=np.int64), "v": acc.ravel()})

    return _total(df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(partial, "pos long, v double"), k * k).reshape(k, k)


def _total(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of arrays of ``size`` numbers, given as rows (pos, v)."""
    out = np.zeros(size)
    for row in parts.groupBy("pos").agg(F.sum("v").alias("v")).collect():
        out[row["pos"]] = row["v"]
    return out


def _numbers(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(values.size)), pa.array(values.ravel())], names=["pos", "v"])


def _level_sort_key(factor_is_numeric: bool):
    return (lambda v: int(v)) if factor_is_numeric else (lambda v: v.encode("utf-8"))


@dataclass
class Design:
    """Model terms and their column expressions."""

    terms: list[str]
    columns: list[Column]
    levels: dict[str, list[str]] = field(default_factory=dict)
    #: Places of the columns that the treatment multiplies in the last columns.
    moderated: list[int] = field(default_factory=list)

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def coded(self) -> int:
        """Number of columns that code the factors' levels."""
        return sum(max(len(values) - 1, 0) for values in self.levels.values())

    def inputs(self) -> list[Column]:
        """What ``matrix`` needs of a row: treatment, numeric covariates, and the factors as text."""
        return [*self.columns[1 : self.k - self.coded - len(self.moderated)], *(F.col(f).cast("string") for f in self.levels)]

    def matrix(self) -> Callable[[Sequence[pa.Array]], np.ndarray]:
        """A function for tasks that turns a batch of the ``inputs`` into rows of the design."""
        k, moderated = self.k, self.moderated
        plain = k - self.coded - len(moderated)
        levels = [pa.array(values, pa.string()) for values in self.levels.values()]

        def build(inputs: Sequence[pa.Array]) -> np.ndarray:
            x = np.zeros((len(inputs[0]), k))
            x[:, 0] = 1.0
            for i, column in enumerate(inputs[: plain - 1], 1):
                x[:, i] = column.to_numpy(zero_copy_only=False)
            at = plain
            for values, column in zip(levels, inputs[plain - 1 :]):
                code = pc.fill_null(pc.index_in(column, value_set=values), 0).to_numpy(zero_copy_only=False)
                row = np.flatnonzero(code)
                x[row, at + code[row] - 1] = 1.0
                at += max(len(values) - 1, 0)
            x[:, at:] = x[:, moderated] * x[:, [1]]
            return x
        return build


def model_rows(frame: DataFrame, y: str = "wtp", numeric=MODEL_NUMERIC, factors=MODEL_FACTORS) -> DataFrame:
    """Rows with the outcome and every covariate present."""
    keep = F.col(y).isNotNull()
    for c in list(numeric) + list(factors):
        keep = keep & F.col(c).isNotNull()
    return frame.where(keep)


def observed_levels(rows: DataFrame, factors=MODEL_FACTORS) -> dict[str, list[str]]:
    """Distinct levels of each factor among the rows, ascending (numeric order for numeric factors).

    Raises ``DesignTooWide`` if there are more levels than a design can code; no more than that reach the driver.
    """
    if not factors:
        return {}
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])
    combinations = rows.select(*factors).distinct()  # most factors have few levels, so this leaves few rows to take apart
    found = combinations.select(F.explode(pairs).alias("p")).select("p.factor", "p.level").distinct().limit(MAX_DESIGN_COLUMNS + 1).collect()
    if len(found) > MAX_DESIGN_COLUMNS:
        raise DesignTooWide(f"the factors {', '.join(factors)} have more than {MAX_DESIGN_COLUMNS} levels")
    numeric = {f.name: f.dataType.typeName() in ("long", "integer", "short", "byte") for f in rows.schema.fields}
    levels: dict[str, list[str]] = {f: [] for f in factors}
    for r in found:
        levels[r["factor"]].append(r["level"])
    return {f: sorted(v, key=_level_sort_key(numeric.get(f, False))) for f, v in levels.items()}


def build_design(levels: dict[str, list[str]], treatment: str = TREATMENT, arm: str = ARM, numeric=MODEL_NUMERIC,
                 moderator: str | None = None) -> Design:
    """The design's columns; with ``moderator``, also the treatment times each column of that covariate or factor."""
    terms = ["Intercept", "treatment", *numeric]
    cols = [F.lit(1.0), F.col(arm).eqNullSafe(F.lit(treatment)).cast("double"), *[F.col(c).cast("double") for c in numeric]]
    for factor, values in levels.items():
        for level in values[1:]:
            terms.append(f"{factor}[{level}]")
            cols.append((F.col(factor).cast("string") == F.lit(level)).cast("double"))
    moderated = [i for i, term in enumerate(terms) if moderator and (term == moderator or term.startswith(f"{moderator}["))]
    terms += [f"treatment:{terms[i]}" for i in moderated]
    cols += [cols[1] * cols[i] for i in moderated]
    return Design(terms, cols, levels, moderated)


def scaled_inverse(xtx: np.ndarray) -> tuple[np.ndarray, int]:
    """Pseudo-inverse of X'X and the numerical rank, both from the unit-diagonal scaling.

    The scaling makes the rank independent of units, of rare levels and of the number of rows.  In a
    rank-deficient design the scaled inverse is projected onto the row space of X in the original
    units, which gives the minimum-norm coefficients.
    """
    d = np.sqrt(np.diag(xtx))
    d = np.where(d > 0, d, 1.0)
    value, vector = np.linalg.eigh(xtx / np.outer(d, d))
    keep = value > RANK_TOLERANCE * value.max()
    inverse = (vector[:, keep] / value[keep]) @ vector[:, keep].T / np.outer(d, d)
    if not keep.all():
        null = vector[:, ~keep] / d[:, None]
        basis, _ = np.linalg.qr(null / np.linalg.norm(null, axis=0))
        project = np.eye(len(d)) - basis @ basis.T
        inverse = project @ inverse @ project
    return inverse, int(keep.sum())


@dataclass
class OLSFit:
    design: Design
    rows: DataFrame
    y: str
    n: int
    rank: int
    xtx: np.ndarray
    beta: np.ndarray
    bread: np.ndarray
    sse: float
    sst: float
    resid_moments: dict[str, float]

    @property
    def df_resid(self) -> int:
        return self.n - self.rank

    def release(self) -> None:
        """Drop the cached model rows once every pass over them is done."""
        self.rows.unpersist()

    def residual(self) -> Column:
        """The residual y - X beta as a Spark expression."""
        fitted = sum((F.lit(float(b)) * c for b, c in zip(self.beta, self.design.columns)), F.lit(0.0))
        return F.col(self.y).cast("double") - fitted


def fit_ols(frame: DataFrame, y: str = "wtp", treatment: str = TREATMENT, numeric=MODEL_NUMERIC, factors=MODEL_FACTORS,
            moderator: str | None = None) -> OLSFit:
    """Fit wtp-style OLS over the frame; the model's columns are persisted for the passes that follow.

    With ``moderator``, the treatment effect may differ with that covariate or factor.
    """
    used = {UNIT, ITEM, ARM, y, *numeric, *factors}
    rows = model_rows(frame, y, numeric, factors).select(*[c for c in frame.columns if c in used])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        levels = observed_levels(rows, factors)
    except DesignTooWide:
        rows.unpersist()
        raise
    design = build_design(levels, treatment, numeric=numeric, moderator=moderator)
    k, matrix = design.k, design.matrix()
    inputs = rows.select(*(c.alias(f"_{i}") for i, c in enumerate(design.inputs())), F.col(y).cast("double").alias("_y"))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            *given, outcome = batch.columns
            v = np.column_stack([matrix(given), outcome.to_numpy(zero_copy_only=False)])
            total += v.T @ v
        yield _numbers(total)

    m = _total(inputs.mapInArrow(products, "pos long, v double"), (k + 1) ** 2).reshape(k + 1, k + 1)
    xtx, xty = m[:k, :k], m[:k, k]
    n = int(round(xtx[0, 0]))
    bread, rank = scaled_inverse(xtx)
    beta = bread @ xty
    mean = xty[0] / n if n else float("nan")

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(5)
        for batch in batches:
            *given, outcome = batch.columns
            v = outcome.to_numpy(zero_copy_only=False)
            e = v - matrix(given) @ beta
            total += [e @ e, e.sum(), (e ** 3).sum(), (e ** 4).sum(), ((v - mean) ** 2).sum()]
        yield _numbers(total)

    sums = _total(inputs.mapInArrow(moments, "pos long, v double"), 5) if n else np.full(5, np.nan)
    sse, s1, s3, s4, sst = map(float, sums)
    return OLSFit(design, rows, y, n, rank, xtx, beta, bread, sse, sst, {"s1": s1, "s3": s3, "s4": s4})


def classical_table(fit: OLSFit) -> list[tuple]:
    """(term, coef, se, t, df) rows with se from SSE / (N - rank) times pinv(X'X)."""
    sigma2 = fit.sse / fit.df_resid if fit.df_resid > 0 else float("nan")
    var = np.diag(fit.bread) * sigma2
    out = []
    for term, b, v in zip(fit.design.terms, fit.beta, var):
        se = math.sqrt(float(v)) if v >= 0 else None
        t = float(b) / se if se else None
        out.append((term, float(b), se, t))
    return out


def cluster_covariance(fit: OLSFit, cluster: str = UNIT) -> tuple[np.ndarray, int]:
    """Cluster-robust covariance G/(G-1) (N-1)/(N-K) B (sum s s') B and the cluster count G.

    Rows are sorted by cluster within each partition, so a task sums the scores s of a cluster as its rows pass by and
    never holds more than a batch, however large the cluster.
    """
    k, n, beta, matrix = fit.design.k, fit.n, fit.beta, fit.design.matrix()
    rows = fit.rows.select(
        F.col(cluster).alias("_cluster"), *(c.alias(f"_{i}") for i, c in enumerate(fit.design.inputs())),
        F.col(fit.y).cast("double").alias("_y"),
    )

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, clusters, last, left = np.zeros((k, k)), 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            name, *given, outcome = batch.columns
            x = matrix(given)
            scores = x * (outcome.to_numpy(zero_copy_only=False) - x @ beta)[:, None]
            code = pc.fill_null(name.dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
            sums = np.add.reduceat(scores, np.flatnonzero(np.append(True, code[1:] != code[:-1])), axis=0)
            if left is not None and name[0].as_py() == last:
                sums[0] += left
            elif left is not None:
                sums = np.vstack([left, sums])
            total += sums[:-1].T @ sums[:-1]
            clusters += len(sums) - 1
            last, left = name[-1].as_py(), sums[-1]
        if left is not None:
            total += np.outer(left, left)
            clusters += 1
        yield _numbers(np.append(total, clusters))

    sums = _total(rows.repartition("_cluster").sortWithinPartitions("_cluster").mapInArrow(products, "pos long, v double"), k * k + 1)
    meat, g = sums[:-1].reshape(k, k), int(round(sums[-1]))
    factor = (g / (g - 1)) * ((n - 1) / (n - k)) if g > 1 and n > k else float("nan")
    return factor * fit.bread @ meat @ fit.bread, g


def wald(beta: np.ndarray, cov: np.ndarray) -> tuple[float, int]:
    """F = z' pinv(R) z / q that all the coefficients are zero, with q = rank(R).

    z holds their z statistics and R their correlations, so the test does not depend on the unit of
    any covariate.  One cut-off decides both the rank and the pseudo-inverse.
    """
    if not len(beta) or not np.isfinite(cov).all():
        return float("nan"), 0
    se = np.sqrt(np.clip(np.diag(cov), 0, None))
    se = np.where(se > 0, se, np.inf)
    value, vector = np.linalg.eigh(cov / np.outer(se, se))
    keep = value > RANK_TOLERANCE * value.max()
    q = int(keep.sum())
    along = vector[:, keep].T @ (beta / se)
    return (float(np.sum(along ** 2 / value[keep]) / q) if q else float("nan")), q


def wald_all_slopes(beta: np.ndarray, cov: np.ndarray) -> tuple[float, int]:
    """The joint test of every slope: all terms but the intercept."""
    return wald(beta[1:], cov[1:, 1:])


def normality(fit: OLSFit) -> dict[str, float]:
    """Skew, kurtosis, Jarque-Bera and D'Agostino omnibus statistics of the residuals (population moments)."""
    n = fit.n
    mean = fit.resid_moments["s1"] / n
    # Central moments from raw power sums; the OLS residual mean is ~0 with an intercept.
    m2 = fit.sse / n - mean ** 2
    s3 = fit.resid_moments["s3"] / n
    s4 = fit.resid_moments["s4"] / n
    m3 = s3 - 3 * mean * (fit.sse / n) + 2 * mean ** 3
    m4 = s4 - 4 * mean * s3 + 6 * mean ** 2 * (fit.sse / n) - 3 * mean ** 4
    skew = m3 / m2 ** 1.5
    kurt = m4 / m2 ** 2
    jb = n / 6.0 * (skew ** 2 + (kurt - 3) ** 2 / 4.0)
    zs = skewness_z(skew, n)
    zk = kurtosis_z(kurt, n)
    omni = zs ** 2 + zk ** 2
    out = {"skew": skew, "kurtosis": kurt, "jb": jb, "jb_p": math.exp(-jb / 2), "omnibus": omni,
           "omnibus_p": math.exp(-omni / 2)}
    return {k: float(v) for k, v in out.items()}


def skewness_z(skew: float, n: int) -> float:
    """Standard normal score of a sample skewness (D'Agostino 1970), from 8 values on.

    Under normality the skewness has the variance and excess kurtosis below; a Johnson SU curve with
    the same moments maps it to a normal score.
    """
    if n < 8:
        return float("nan")
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    excess = 36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared = math.sqrt(2 * excess + 4) - 1
    scale = math.sqrt(2 * variance / (w_squared - 1))
    return math.asinh(skew / scale) / math.sqrt(math.log(w_squared) / 2)


def kurtosis_z(kurtosis: float, n: int) -> float:
    """Standard normal score of a sample kurtosis (Anscombe and Glynn 1983), from 8 values on.

    The standardised kurtosis follows nearly a scaled inverse chi-square with ``freedom`` degrees of
    freedom, matched on the third moment; its cube root is close to normal (Wilson and Hilferty).
    """
    if n < 8:
        return float("nan")
    spread = math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5))) / (n + 1)
    standard = (kurtosis - 3 * (n - 1) / (n + 1)) / spread
    third = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / third * (2 / third + math.hypot(1, 2 / third))
    ratio = (1 - 2 / freedom) / (1 + standard * math.sqrt(2 / (freedom - 4)))
    return (1 - 2 / (9 * freedom) - math.cbrt(ratio)) * math.sqrt(4.5 * freedom)


def durbin_watson(fit: OLSFit, order: Sequence[str] = (UNIT, ITEM), partitions: int | None = None) -> float:
    """Sum of squared successive residual differences in (unit, item) order, over SSE.

    Rows are range-partitioned on the order keys (ties broken by the residual,
    as the order among equal keys is open) and sorted within each partition; each partition returns its inner sum and its first and last
    residual, and only those few numbers per partition are stitched on the
    driver.  No window puts all rows in one partition.
    """
    e = fit.residual()
    keyed = fit.rows.select(*order, e.alias("e"))
    parts = partitions or max(1, int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # The residual is the last range key, so rows repeating one (unit, item) can split across partitions.
    ranged = keyed.repartitionByRange(parts, *order, "e").sortWithinPartitions(*order, "e")
    keys = list(order)

    def inner(batches):
        last = None
        first = None
        first_key = None
        total = 0.0
        count = 0
        for pdf in batches:
            if pdf.empty:
                continue
            v = pdf["e"].to_numpy(dtype=float)
            if first is None:
                first = v[0]
                first_key = [pdf[c].iloc[0] for c in keys]
            if last is not None:
                total += (v[0] - last) ** 2
            total += float(np.sum(np.diff(v) ** 2))
            last = v[-1]
            count += len(v)
        if count:
            row = {"inner": [total], "first_e": [first], "last_e": [last]}
            for i, c in enumerate(keys):
                row[f"k{i}"] = [int(first_key[i])]
            yield pd.DataFrame(row)

    schema = "inner double, first_e double, last_e double, " + ", ".join(f"k{i} long" for i in range(len(keys)))
    pieces = sorted(ranged.mapInPandas(inner, schema).collect(), key=lambda r: tuple(r[f"k{i}"] for i in range(len(keys))))
    total = sum(p["inner"] for p in pieces)
    for a, b in zip(pieces, pieces[1:]):
        total += (b["first_e"] - a["last_e"]) ** 2
    return float(total / fit.sse)


def condition_number(fit: OLSFit) -> float:
    """sqrt(largest / smallest eigenvalue) of the unscaled X'X; infinite if the design is rank deficient.

    The smallest eigenvalue is read off the inverse, where it is the largest and so exact.
    """
    if fit.rank < fit.design.k:
        return float("inf")
    return math.sqrt(np.linalg.eigvalsh(fit.xtx).max() * np.linalg.eigvalsh(fit.bread).max())
