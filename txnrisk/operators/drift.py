"""How far a feature's distribution has moved between two tables."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.schemas import FEATURES

#: Equal shares that each side is cut into; the distance is off by at most one share.
SHARES = 200


def _values(df: DataFrame, side: str, names: tuple[str, ...]) -> DataFrame:
    """One row per feature and value, without null and NaN."""
    each = F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]))
    return df.select(F.lit(side).alias("side"), each).where(F.col("value").isNotNull() & ~F.isnan("value"))


def feature_drift(training: DataFrame, serving: DataFrame, names: tuple[str, ...] = FEATURES) -> DataFrame:
    """Per feature: rows and median of both sides, and the largest distance of their distribution functions.

    Both sides are cut at their quantiles, which are few numbers, and rows are
    then counted between all cuts. Nothing is sorted as a whole. Distance and
    medians are null where a side has no values.
    """
    values = _values(training, "training", names).union(_values(serving, "serving", names))
    shares = [i / SHARES for i in range(SHARES + 1)]
    sides = {
        (r.feature, r.side): r
        for r in values.groupBy("feature", "side").agg(F.count("*").alias("n"), F.percentile_approx("value", shares, 10_000).alias("cuts")).collect()
    }
    rows = []
    for name in names:
        train, serve = sides.get((name, "training")), sides.get((name, "serving"))
        median = lambda side: side and side.cuts[SHARES // 2]
        distance = _distance(values.where(F.col("feature") == name), train, serve) if train and serve else None
        rows.append((name, train.n if train else 0, serve.n if serve else 0, median(train), median(serve), distance))
    columns = "feature string, training_rows long, serving_rows long, training_median double, serving_median double, distance double"
    return training.sparkSession.createDataFrame(rows, columns)


def _distance(values: DataFrame, train, serve) -> float:
    """Largest difference, over all cuts, between the sides' shares of values below."""
    infinity = float("inf")
    cuts = sorted({*train.cuts, *serve.cuts} - {infinity, -infinity})
    placed = Bucketizer(splits=[-infinity, *cuts, infinity], inputCol="value", outputCol="place").transform(values)
    share = F.when(F.col("side") == "training", 1.0 / train.n).otherwise(-1.0 / serve.n)
    per_place = placed.groupBy("place").agg(F.sum(share).alias("step"))
    below = F.abs(F.sum("step").over(Window.orderBy("place")))  # one row per cut
    return float(per_place.select(below.alias("d")).agg(F.max("d")).first()[0])
