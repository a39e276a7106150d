"""Fitted preprocessing and regression models as Spark ML pipelines.

Preprocessing statistics (medians, moments, modes, category levels) are
computed with Spark aggregates over the training rows only, then frozen into
the pipeline's first stages, so they are saved and reloaded with the model as
one artifact. Category levels become sparse indicators. Model fitting is
MLlib: ridge solves the normal equations (one distributed pass builds the Gram
matrix) or, with more than 4,096 features, iterates; the tree ensemble is
MLlib's random forest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import exact_percentiles
from ledgerline.sources.sinks import write_parquet
from ledgerline.tables import literal_frame

MOST_LEVELS = 100_000
#: Intervals that trees cut a number's range into.
MAX_BINS = 32
#: Tree nodes that the driver holds at a time; a node takes about half a kilobyte while it is fitted.
NODES_AT_ONCE = 500_000


@dataclass
class Preprocessing:
    """Frozen statistics of the feature preparation."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    medians: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    fills: dict = field(default_factory=dict)
    levels: dict = field(default_factory=dict)
    scale: bool = True
    fill_mode: str = "mode"

    def terms(self) -> list[str]:
        return list(self.numeric) + [f"{c}={lv}" for c in self.categorical for lv in self.levels[c]]


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def category_counts(rows: DataFrame, categorical: Sequence[str]) -> dict[str, dict[str | None, int]]:
    """Rows of each level of each category, missing ones under None. A model keeps its levels on the driver,
    so more than MOST_LEVELS in all are an error: such a column is an identifier, not a category."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(_quote(c)).cast("string").alias("level")) for c in categorical])
    found = rows.select(F.inline(entries)).groupBy("feature", "level").count().limit(MOST_LEVELS + 1).collect()
    if len(found) > MOST_LEVELS:
        raise ValueError(f"{list(categorical)} have more than {MOST_LEVELS} levels")
    counts: dict[str, dict[str | None, int]] = {c: {} for c in categorical}
    for r in found:
        counts[r["feature"]][r["level"]] = r["count"]
    return counts


def fit_preprocessing(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                      scale: bool = True, fill_mode: str = "mode", constant: str = "missing") -> Preprocessing:
    """Medians of numeric columns (interpolated), population moments after filling,
    category fills (mode with ties to the smallest value, or a constant) and levels."""
    p = Preprocessing(list(numeric), list(categorical), scale=scale, fill_mode=fill_mode)
    if numeric:
        entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(_quote(c)).cast("double").alias("v"))
                            for c in numeric])
        long = train.select(F.inline(entries))
        med = exact_percentiles(long, "v", {"median": 0.5}, ["feature"]).collect()
        p.medians = {r["feature"]: r["median"] for r in med}
        for c in numeric:
            if p.medians.get(c) is None:
                raise ValueError(f"column {c!r} has no values in the training rows")
        if scale:
            filled = [F.coalesce(F.col(_quote(c)).cast("double"), F.lit(p.medians[c])) for c in numeric]
            m = train.agg(*[x for i, f in enumerate(filled) for x in
                            (F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}"))]).first()
            for i, c in enumerate(numeric):
                p.means[c] = float(m[f"m{i}"])
                s = float(m[f"s{i}"] or 0.0)
                p.stds[c] = s if s > 0 else 1.0
    if categorical:
        for c, of_level in category_counts(train, categorical).items():
            present = sorted(lv for lv in of_level if lv is not None)
            p.fills[c] = max(present, key=of_level.get, default=None) if fill_mode == "mode" else constant
            filled = {p.fills[c]} - {None} if None in of_level else set()
            p.levels[c] = sorted(filled.union(present))
    return p


def preprocessing_sql(p: Preprocessing) -> tuple[str, list[str], list[str]]:
    """SELECT statement that fills and scales; returns it with its numeric and its category columns.

    Category values get a leading '=', as the indexer takes no empty names.
    """
    numeric, categories = [], []
    for c in p.numeric:
        e = f"COALESCE(CAST({_quote(c)} AS DOUBLE), CAST({p.medians[c]!r} AS DOUBLE))"
        numeric.append(f"({e} - CAST({p.means[c]!r} AS DOUBLE)) / CAST({p.stds[c]!r} AS DOUBLE)" if p.scale else e)
    for c in p.categorical:
        if p.levels[c]:
            categories.append(f"CONCAT('=', COALESCE({_quote(c)}, {_sql_text(p.fills[c])}))")
    named = [f"{e} AS _f{i}" for i, e in enumerate(numeric)] + [f"{e} AS _c{i}" for i, e in enumerate(categories)]
    return ("SELECT *, " + ", ".join(named) + " FROM __THIS__",
            [f"_f{i}" for i in range(len(numeric))], [f"_c{i}" for i in range(len(categories))])


def preprocessing_stages(p: Preprocessing, features: str = "features") -> list:
    """Fill and scale, then one sparse indicator per training level; other levels give zeros only."""
    sql, numeric, categories = preprocessing_sql(p)
    stages, indicators = [SQLTransformer(statement=sql)], [f"{c}_indicators" for c in categories]
    if categories:
        indexes = [f"{c}_index" for c in categories]
        labels = [[f"={lv}" for lv in p.levels[c]] for c in p.categorical if p.levels[c]]
        # Unknown levels take the index after the last one, which the encoder drops.
        stages += [StringIndexerModel.from_labels(*x, handleInvalid="keep") for x in zip(labels, categories, indexes)]
        stages.append(OneHotEncoder(inputCols=indexes, outputCols=indicators, dropLast=True))
    return [*stages, VectorAssembler(inputCols=numeric + indicators, outputCol=features)]


def preprocessing_report(p: Preprocessing, spark) -> DataFrame:
    """Long form: (feature, statistic, level, value, text_value)."""
    rows = []
    for c in p.numeric:
        rows.append((c, "median", None, p.medians[c], None))
        if p.scale:
            rows.append((c, "mean", None, p.means[c], None))
            rows.append((c, "std", None, p.stds[c], None))
    for c in p.categorical:
        rows.append((c, "mode" if p.fill_mode == "mode" else "fill", None, None, p.fills[c]))
        for lv in p.levels[c]:
            rows.append((c, "level", lv, None, lv))
    return literal_frame(spark, rows, "feature string, statistic string, level string, value double, "
                                      "text_value string")


def fit_ridge(train: DataFrame, label: str, p: Preprocessing, alpha: float = 1.0) -> PipelineModel:
    """Ridge with an unpenalised intercept: minimise sum (y - b0 - x.w)^2 + alpha * |w|^2.

    MLlib's normal solver scales its penalty by the label's population
    standard deviation and divides the loss by n, so the equivalent regParam
    is alpha * std_pop(y) / n (with standardization off).
    """
    st = train.agg(F.count(F.col(label)).alias("n"), F.stddev_pop(F.col(label)).alias("s")).first()
    n, sy = int(st["n"]), float(st["s"] or 0.0)
    reg = alpha * sy / n if n and sy > 0 else 0.0
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=True,
                          solver="auto")
    return Pipeline(stages=[*preprocessing_stages(p), lr]).fit(train)


def ridge_terms(model: PipelineModel, p: Preprocessing, spark) -> DataFrame:
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + list(zip(p.terms(), [float(x) for x in lr.coefficients]))
    return literal_frame(spark, rows, "term string, coefficient double")


def fit_forest(train: DataFrame, label: str, p: Preprocessing, num_trees: int = 50, max_depth: int = 18,
               min_rows_per_leaf: int = 2, seed: int = 42) -> PipelineModel:
    """Randomised tree ensemble (bootstrap random forest over all features)."""
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                               numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=min_rows_per_leaf,
                               featureSubsetStrategy="all", bootstrap=True, seed=seed, maxBins=MAX_BINS,
                               cacheNodeIds=True)  # else the driver sends all trees out again for each level
    return Pipeline(stages=[*preprocessing_stages(p), rf]).fit(train)


def trees_at_once(train: DataFrame, p: Preprocessing, num_trees: int, max_depth: int) -> int:
    """How many trees may have NODES_AT_ONCE nodes together, at the largest that ``train`` lets them grow."""
    features = F.struct(*[F.col(_quote(c)) for c in (*p.numeric, *p.categorical)])
    n, distinct = train.agg(F.count(F.lit(1)), F.approx_count_distinct(features)).first()
    cells = MAX_BINS ** len(p.numeric) * math.prod(len(p.levels[c]) + 1 for c in p.categorical)
    leaves = min(n / 2, distinct * 1.1, cells, 2 ** max_depth)
    return min(num_trees, max(1, int(NODES_AT_ONCE / (2 * leaves + 1))))


def fit_and_score_forest(train: DataFrame, test: DataFrame, label: str, p: Preprocessing, path: str, num_trees: int = 50,
                         max_depth: int = 18, min_rows_per_leaf: int = 2, seed: int = 42) -> tuple[DataFrame, dict]:
    """Fit a forest, save it under ``path``, and return ``test`` with its ``prediction`` and what compare_predictions says of the saved form.

    The driver holds the trees of a model. Where all of them would be too many, the forest is fitted as several smaller ones,
    each saved, loaded, compared and scored before the next; the prediction is the mean over all trees.
    """
    at_once, scored, found = trees_at_once(train, p, num_trees, max_depth), test.withColumn("prediction", F.lit(0.0)), []
    for first in range(0, num_trees, at_once):
        trees = min(at_once, num_trees - first)
        model = fit_forest(train, label, p, trees, max_depth, min_rows_per_leaf, seed + first)
        model.write().save(f"{path}/model/trees-{first}")
        found.append(compare_predictions(model, PipelineModel.load(f"{path}/model/trees-{first}"), test))
        before = scored.withColumnRenamed("prediction", "_before")
        total = F.col("_before") + F.col("prediction") * F.lit(trees / num_trees)
        part = write_parquet(model.transform(before).select(*[F.col(_quote(c)) for c in test.columns], total.alias("prediction")),
                             f"{path}/scored/trees-{first}")
        scored = train.sparkSession.read.parquet(part)
    return scored, {"rows": found[0]["rows"], "max_abs_diff": max(x["max_abs_diff"] for x in found), "equal": all(x["equal"] for x in found)}


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> dict:
    """R^2 (against the scored rows' own mean), MAE and RMSE, in two aggregates."""
    y, yhat = F.col(label), F.col(prediction)
    m = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean")).first()
    n, mean = int(m["n"]), m["mean"]
    if n == 0:
        raise ValueError("no rows to score")
    e = scored.agg(F.sum((y - yhat) * (y - yhat)).alias("sse"), F.sum((y - F.lit(mean)) ** 2).alias("sst"),
                   F.avg(F.abs(y - yhat)).alias("mae")).first()
    sse, sst = float(e["sse"]), float(e["sst"])
    return {"r2": 1.0 - sse / sst if sst > 0 else float("nan"), "mae": float(e["mae"]),
            "rmse": math.sqrt(sse / n)}


def compare_predictions(first: PipelineModel, second: PipelineModel, rows: DataFrame, rtol: float = 1e-10) -> dict:
    """Score each row with both models: rows, largest absolute difference, and equality within rtol."""
    once = first.transform(rows).select(*[F.col(_quote(c)) for c in rows.columns], F.col("prediction").alias("_first"))
    difference = F.abs(F.col("_first") - F.col("prediction"))
    r = second.transform(once).agg(F.count(F.lit(1)).alias("n"), F.max(difference).alias("mx"),
                                   F.count_if(difference > F.lit(rtol) * F.abs("prediction")).alias("bad")).first()
    return {"rows": int(r["n"]), "max_abs_diff": float(r["mx"] or 0.0), "equal": int(r["bad"]) == 0}
