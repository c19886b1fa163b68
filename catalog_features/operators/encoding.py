"""Category index, one-hot vectors and their principal components.

The index is a frequency ranking of the distinct non-NULL primary
categories (ties by code point order), with the extra index K for a
missing category.  One-hot vectors drop that extra slot, so they have K
slots and a missing category is all zeros.  Principal components follow from
how many categories have how many rows: the covariance of one-hot vectors is a
diagonal of shares less one outer product, so no K x K matrix is ever built.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.sinks import save_scratch

COMPONENTS = 15
# The index has K + 1 small rows; up to this many it is broadcast, so a
# category holding a large share of the rows never lands in one join task.
MAX_BROADCAST_CATEGORIES = 1_000_000


def _index_with_k(categories: DataFrame, col: str) -> tuple[DataFrame, int]:
    counts = categories.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    known = counts.where(F.col(col).isNotNull())
    # Ranked within ranges, to which the sizes of the ranges before are added.  The ranges
    # are written, as Spark may draw others when it computes them again.
    order = [F.desc("rows"), F.asc(col)]
    ranges = save_scratch(known.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "category_ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))  # a row per range
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.join(F.broadcast(starts), "range").select((F.col("start") + place - 1).cast("int").alias("category_index"), col, "rows")
    k = ranges.count()
    missing = counts.where(F.col(col).isNull()).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")
    ).select(F.lit(k).cast("int").alias("category_index"),
             F.lit(None).cast("string").alias(col), "rows")
    return ranked.unionByName(missing), k


def category_index(categories: DataFrame, col: str = "category") -> DataFrame:
    """category_index, category, rows: one row per distinct non-NULL
    category plus the NULL row at index K (rows possibly 0)."""
    return _index_with_k(categories, col)[0]


@dataclass
class CategoryEncoding:
    """A fitted index: the index table and its number of known categories."""
    index: DataFrame
    k: int

    def attach(self, rows: DataFrame, per_category: DataFrame, col: str = "category") -> DataFrame:
        """``rows`` with the columns of their category; NULL is a category of its own."""
        lookup = per_category.withColumnRenamed(col, "_cat")
        if self.k < MAX_BROADCAST_CATEGORIES:
            lookup = F.broadcast(lookup)
        return rows.join(lookup, rows[col].eqNullSafe(lookup["_cat"]), "left").drop("_cat")

    def transform(self, rows: DataFrame, col: str = "category") -> DataFrame:
        """Add category_index and one_hot (array of K doubles)."""
        joined = self.attach(rows, self.index.select(col, "category_index"), col)
        k = self.k
        if k == 0:
            one_hot = F.array().cast("array<double>")
        else:
            one_hot = F.transform(
                F.sequence(F.lit(0), F.lit(k - 1)),
                lambda i: F.when(i == F.col("category_index"), F.lit(1.0)).otherwise(F.lit(0.0)))
        return joined.withColumn("one_hot", one_hot)

    def with_vector(self, encoded: DataFrame, out: str = "one_hot_vec") -> DataFrame:
        """Sparse one-hot vector of K slots from category_index.

        The index column carries nominal metadata with K + 1 values, so the
        encoder's dropped last slot is exactly the missing-category index.
        """
        meta = {"ml_attr": {"type": "nominal", "num_vals": self.k + 1, "name": "category_index"}}
        indexed = encoded.withColumn(
            "category_index_ml", F.col("category_index").cast("double").alias("category_index_ml",
                                                                               metadata=meta))
        encoder = OneHotEncoder(inputCols=["category_index_ml"], outputCols=[out], dropLast=True,
                                handleInvalid="error")
        return encoder.fit(indexed).transform(indexed).drop("category_index_ml")


def fit_encoding(categories: DataFrame, col: str = "category") -> CategoryEncoding:
    index, k = _index_with_k(categories, col)
    return CategoryEncoding(index=index, k=k)


@dataclass(frozen=True)
class Component:
    """One principal component, as a function of a category's share and index.

    ``pole`` is a share that some categories have.  The variance of a component lies
    ``below`` it by some amount, and the entry of a category is its share over its
    distance to that variance.  Categories of equal share add components of exactly that
    variance among themselves: the first ``place`` of them against the next one.
    """
    variance: float
    pole: float
    below: float
    norm: float
    first_index: int = 0
    place: int = 0

    def entry(self, share: Column, index: Column) -> Column:
        if self.place:
            offset = index - self.first_index
            return (F.when((offset >= 0) & (offset < self.place), 1.0).when(offset == self.place, -float(self.place))
                    .otherwise(0.0) / self.norm)
        return share / ((share - self.pole) + self.below) / self.norm


def share_components(shares: np.ndarray, many: np.ndarray, components: int = COMPONENTS) -> list[Component]:
    """The first components of one-hot vectors with ``many`` categories of each of ``shares``, which fall.

    Between two neighbouring shares lies one variance v with ``sum(share^2 / (share - v)) = 1``,
    and one more below the least; halving the interval finds each.
    """
    found: list[Component] = []
    for i, pole in enumerate(shares.tolist()):
        first = int(many[:i].sum())
        for place in range(1, min(int(many[i]), components - len(found) + 1)):
            found.append(Component(pole, pole, 0.0, (place * (place + 1)) ** 0.5, first, place))
        if len(found) >= components:
            break
        low, high = 0.0, pole - (float(shares[i + 1]) if i + 1 < len(shares) else 0.0)
        for _ in range(200):
            below = (low + high) / 2
            if below in (low, high):
                break
            if (many * shares ** 2 / ((shares - pole) + below)).sum() > 1:
                low = below
            else:
                high = below
        norm = np.sqrt((many * (shares / ((shares - pole) + high)) ** 2).sum())
        found.append(Component(max(0.0, pole - high), pole, high, float(norm)))
    return found[:components]


@dataclass
class CategoryComponents:
    """Principal components fitted on a category index."""
    index: DataFrame
    total: int
    components: list[Component]
    variance: float

    def explained_variance(self) -> list[float]:
        """Each component's share of the whole variance."""
        return [c.variance / self.variance if self.variance else 0.0 for c in self.components]

    def projections(self) -> DataFrame:
        """The index with ``category_pca``, the (not centred) projection of each category's
        one-hot vector; all zeros for a missing category."""
        share = F.col("rows") / self.total
        entries = F.array(*(c.entry(share, F.col("category_index")) for c in self.components))
        return self.index.withColumn("category_pca", F.when(F.col("category").isNotNull(), entries).otherwise(
            F.array(*[F.lit(0.0)] * len(self.components))))


def fit_components(index: DataFrame, components: int = COMPONENTS) -> CategoryComponents:
    """Fit on a category index.  Only the different row counts reach the driver, of which n
    rows have fewer than ``sqrt(2 n)``."""
    counts = index.groupBy(F.col("category").isNull().alias("missing"), "rows").agg(F.count(F.lit(1)).alias("many")).collect()
    total = sum(r["rows"] * r["many"] for r in counts)
    known = sorted(((r["rows"], r["many"]) for r in counts if not r["missing"]), reverse=True)
    k = sum(many for _, many in known)
    if k < components:
        raise ValueError(f"{components} principal components need at least {components} categories; found {k}")
    shares, many = np.array([rows / total for rows, _ in known]), np.array([many for _, many in known])
    return CategoryComponents(index, total, share_components(shares, many, components), float((many * shares * (1 - shares)).sum()))


def mean_vectors(fitted: CategoryComponents) -> DataFrame:
    """count_total and the element-wise means of both vectors over all rows."""
    rows = fitted.projections().withColumn("share", F.col("rows") / fitted.total)
    in_order = F.array_sort(F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category_index", "share"))))
    return rows.agg(
        F.sum("rows").alias("count_total"), F.transform(in_order, lambda x: x["share"]).alias("meanVector_categoryOneHot"),
        F.array(*(F.sum(F.col("share") * F.get("category_pca", i)) for i in range(len(fitted.components)))).alias("meanVector_categoryPCA"))
