"""Testing a ridge model month by month, each month by a model of all earlier ones.

The models are never fitted one by one. A row is written as raw terms: its numbers, which of them
are missing, and one indicator for each category level or missing category. Filling, scaling and
dropping levels are linear in these, so the sums of their products by month, added up over the
earlier months, give every model. One scan sums the products, one more scores the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.models import category_counts
from ledgerline.session import fresh_dir
from ledgerline.sources.sinks import write_parquet
from ledgerline.tables import literal_frame
from ledgerline.workers import ship_package


@dataclass
class RawTerms:
    """The order of the raw terms: 1, numbers, missing numbers, then for each category its levels and missing."""

    numeric: Sequence[str]
    levels: dict[str, list[str]]

    def width(self) -> int:
        return 1 + 2 * len(self.numeric) + sum(len(x) + 1 for x in self.levels.values())

    def of(self, rows: pd.DataFrame) -> np.ndarray:
        table, at = np.zeros((len(rows), self.width())), 1 + 2 * len(self.numeric)
        table[:, 0] = 1
        for i, column in enumerate(self.numeric):
            values = rows[column].to_numpy(np.float64, na_value=np.nan)
            table[:, 1 + i], table[:, 1 + len(self.numeric) + i] = np.nan_to_num(values), np.isnan(values)
        for column, levels in self.levels.items():
            code = pd.Categorical(rows[column], categories=levels).codes.astype(np.int64)
            table[np.arange(len(rows)), at + np.where(code < 0, len(levels), code)] = 1
            at += len(levels) + 1
        return table

    def features(self, products: np.ndarray, medians: dict[str, float]) -> np.ndarray:
        """The model's features as weights of the raw terms, fitted on the rows that ``products`` sums up."""
        n, wanted, at = products[0, 0], [], 1 + 2 * len(self.numeric)
        for i, column in enumerate(self.numeric):
            filled = np.zeros(self.width())
            filled[1 + i], filled[1 + len(self.numeric) + i] = 1, medians[column]
            mean = filled @ products[:, 0] / n
            filled[0] = -mean
            deviation = np.sqrt(max(0.0, filled @ products @ filled / n))
            wanted.append(filled / deviation if deviation > 1e-7 * abs(mean) else filled)
        for levels in self.levels.values():
            counts = products[0, at:at + len(levels)]
            for level in np.flatnonzero(counts > 0):
                indicator = np.zeros(self.width())
                indicator[at + level] = 1
                indicator[at + len(levels)] = level == counts.argmax()  # missing ones count as the mode, the first of equals
                wanted.append(indicator)
            at += len(levels) + 1
        return np.array(wanted)


def ridge_weights(products: np.ndarray, by_label: np.ndarray, features: np.ndarray, alpha: float) -> np.ndarray:
    """Weights of the raw terms that minimise the squared error plus ``alpha`` times that of the features' own weights."""
    n, sums = products[0, 0], features @ products[:, 0]
    spread = features @ products @ features.T - np.outer(sums, sums) / n
    weights = np.linalg.solve(spread + alpha * np.eye(len(features)), features @ by_label - sums * by_label[0] / n)
    raw = weights @ features
    raw[0] += (by_label[0] - weights @ sums) / n
    return raw


def monthly_products(rows: DataFrame, month: str, label: str, terms: RawTerms) -> dict[str, np.ndarray]:
    """For each month the sums of products of all raw terms, with those of the label in the last column."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, part in batch.groupby(month):
                table = terms.of(part)
                product = table.T @ np.column_stack([table, part[label]])
                sums[name] = sums.get(name, 0) + product
        for name, product in sums.items():
            yield pd.DataFrame({"month": name, "cell": np.arange(product.size), "value": product.ravel()})

    ship_package()
    cells = rows.mapInPandas(add_up, "month string, cell int, value double").groupBy("month", "cell").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    for cell in cells.collect():
        found.setdefault(cell["month"], np.zeros(terms.width() * (terms.width() + 1)))[cell["cell"]] = cell["value"]
    return {name: found[name].reshape(terms.width(), -1) for name in sorted(found)}


def medians_before(rows: DataFrame, month: str, numeric: Sequence[str], tested: Sequence[str]) -> dict[str, dict[str, float]]:
    """For each month in ``tested`` the exact median of each numeric column over the rows of all earlier months.

    Each row is read once, whatever the number of months: a value is kept with its count before each of them. The values are
    sorted in ranges; the sums of the ranges give each its first rank.
    """
    if not tested:
        return {}
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in numeric])
    names = [f"before{i}" for i in range(len(tested))]
    counted = (rows.select(month, F.inline(values)).where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("feature", "value")
               .agg(*[F.count_if(F.col(month) < name).alias(n) for n, name in zip(names, tested)]))
    path = write_parquet(counted.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()),
                         fresh_dir(rows.sparkSession, "value_counts"))
    ranges = rows.sparkSession.read.parquet(path)
    sums = ranges.groupBy("feature", "part").agg(*[F.sum(n).alias(n) for n in names]).orderBy("feature", "part").collect()
    ended, starts = {c: np.zeros(len(tested), np.int64) for c in numeric}, []
    for r in sums:
        starts.append((r["feature"], r["part"], ended[r["feature"]].tolist()))
        ended[r["feature"]] = ended[r["feature"]] + [r[n] for n in names]
    if not starts:
        return {name: {} for name in tested}
    first = literal_frame(rows.sparkSession, starts, "feature string, part int, starts array<bigint>")
    size = literal_frame(rows.sparkSession, [(c, n.tolist()) for c, n in ended.items()], "feature string, sizes array<bigint>")
    upto = Window.partitionBy("feature", "part").orderBy("value")
    placed = ranges.join(F.broadcast(first), ["feature", "part"]).join(F.broadcast(size), "feature")
    placed = placed.select("feature", "value", "sizes", *[(F.col("starts")[i] + F.sum(n).over(upto)).alias(n) for i, n in enumerate(names)])
    # Of n values the median lies midway between those of rank (n + 1) / 2, rounded down and up.
    middle = [F.min(F.when(2 * F.col(n) >= F.col("sizes")[i] + more, F.when(F.col("sizes")[i] > 0, F.col("value")))).alias(f"{side}{i}")
              for i, n in enumerate(names) for side, more in (("low", 0), ("high", 1))]
    found = placed.groupBy("feature").agg(*middle).collect()
    return {name: {r["feature"]: r[f"low{i}"] + (r[f"high{i}"] - r[f"low{i}"]) * 0.5 for r in found if r[f"low{i}"] is not None}
            for i, name in enumerate(tested)}


def ridge_backtest(rows: DataFrame, month: str, label: str, numeric: Sequence[str], categorical: Sequence[str],
                   alpha: float = 1.0, min_rows: int = 20) -> DataFrame:
    """(month, train_rows, test_rows, r2, mae, rmse) for each month with at least ``min_rows`` earlier rows.

    Every model equals one fitted on the earlier rows alone, its medians, scales, modes and levels included. Rows need a
    month and a label. r2 is NULL where all labels of the month are equal.
    """
    columns = [F.col(month).alias("month"), F.col(label).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in numeric],
               *[F.col(c).cast("string").alias(c) for c in categorical]]
    rows = rows.select(*columns)
    terms = RawTerms(numeric, {c: sorted(level for level in counts if level is not None)
                               for c, counts in category_counts(rows, categorical).items()})
    by_month = monthly_products(rows, "month", "label", terms)
    months, before, earlier = list(by_month), {}, np.zeros((terms.width(), terms.width() + 1))
    for name in months:
        before[name], earlier = earlier, earlier + by_month[name]
    tested = [name for name in months if before[name][0, 0] >= min_rows]
    medians = medians_before(rows, "month", numeric, tested)
    weights, means = {}, {}
    for name in tested:
        missing = [c for c in numeric if medians[name].get(c) is None]
        if missing:
            raise ValueError(f"no values of {missing} before {name}")
        products, by_label = before[name][:, :-1], before[name][:, -1]
        weights[name] = ridge_weights(products, by_label, terms.features(products, medians[name]), alpha)
        means[name] = by_month[name][0, -1] / by_month[name][0, 0]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby("month"):
                if name in weights:
                    error, labels = part["label"] - terms.of(part) @ weights[name], part["label"]
                    yield pd.DataFrame({"month": [name], "train_rows": [round(before[name][0, 0])], "n": [len(part)], "absolute": [error.abs().sum()],
                                        "squared": [(error**2).sum()], "total": [((labels - means[name])**2).sum()], "low": [labels.min()], "high": [labels.max()]})

    parts = rows.mapInPandas(score, "month string, train_rows long, n long, absolute double, squared double, total double, low double, high double")
    n, squared = F.sum("n"), F.sum("squared")
    return (parts.groupBy("month", "train_rows")
            .agg(n.alias("test_rows"), F.when(F.min("low") < F.max("high"), 1 - squared / F.sum("total")).alias("r2"),
                 (F.sum("absolute") / n).alias("mae"), F.sqrt(squared / n).alias("rmse")))
