"""Features as they were known at a moment, and repair of what was known too early."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.labels import label_by_threshold
from txnrisk.schemas import LABEL_THRESHOLD, LATENESS, TRAINING_WINDOW
from txnrisk.session import cut_lineage

#: Time span of one user that is sorted in one task.
SPAN = "6 hours"
_FEATURES = ("window_start", "total_spend", "transaction_count", "avg_amount")


def rows_as_of(
    txns: DataFrame,
    stored: DataFrame,
    recent: DataFrame,
    threshold: float = LABEL_THRESHOLD,
    duration: str = TRAINING_WINDOW,
    delay: str = LATENESS,
) -> DataFrame:
    """Timed transactions with the latest feature row known at their time, and a rule label.

    Feature rows of ``stored`` and ``recent`` are known ``delay`` after their window's
    end; for equal windows ``stored`` counts. ``txns`` needs ``partition``,
    ``offset``, ``user_id``, ``amount`` and ``event_time``; a missing user is a user
    of its own. The label is 1 if the transaction's own window spends more than
    ``threshold``, or NaN.

    No range join is needed: features and transactions are sorted together, and the
    latest feature row is carried along. A user's time is cut into spans, each
    starting with the row known at its start, so a busy user is spread over tasks.
    """
    features = None
    for priority, rows in enumerate((recent, stored)):
        known = F.struct(F.col("window_start"), F.lit(priority).alias("priority"), *_FEATURES[1:]).alias("known")
        part = rows.select("user_id", (F.col("window_end") + F.expr(f"INTERVAL {delay}")).alias("at"), known)
        features = part if features is None else features.union(part)
    features = features.withColumn("span", F.window("at", SPAN).start)
    own = F.struct("partition", "offset", "amount", F.window("event_time", duration).start.alias("own_window")).alias("txn")
    txns = txns.select("user_id", F.col("event_time").alias("at"), own).withColumn("span", F.window("at", SPAN).start)

    # One row per user and span: the latest feature row of all earlier spans.
    spans = features.groupBy("user_id", "span").agg(F.max("known").alias("known")).unionByName(
        txns.select("user_id", "span").distinct(), allowMissingColumns=True
    )
    earlier = Window.partitionBy("user_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        spans.groupBy("user_id", "span").agg(F.max("known").alias("known"))
        .withColumn("before", F.max("known").over(earlier))
        .where(F.col("before").isNotNull())
        .select("user_id", F.col("span").alias("at"), F.col("before").alias("known"), "span")
    )
    rows = features.unionByName(carried).unionByName(txns, allowMissingColumns=True)
    # At equal times features come first: they are known from that moment on.
    sorted_ = Window.partitionBy("user_id", "span").orderBy("at", F.col("txn").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    together = Window.partitionBy("user_id", "span", "txn.own_window")
    found = rows.select(
        "user_id", "at", "txn", F.max("known").over(sorted_).alias("known"), F.sum("txn.amount").over(together).alias("own_spend")
    ).where(F.col("txn").isNotNull())
    return label_by_threshold(found, threshold, "own_spend").select(
        "txn.partition",
        "txn.offset",
        "user_id",
        "txn.amount",
        F.col("at").alias("event_time"),
        F.col("known.window_start").alias("feature_window_start"),
        *[F.col(f"known.{name}").alias(name) for name in _FEATURES[1:]],
        "label",
    )


def repaired_windows(store: DataFrame, complete: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A feature store with lost and short windows replaced, and those windows.

    A window is short if ``complete`` counts more transactions in it. The second
    table has the complete rows with ``stored_count``, 0 for a window that was lost.
    """
    held = store.select(F.col("window_start").alias("held_start"), F.col("user_id").alias("held_user"), F.col("transaction_count").alias("held_count"))
    same = (F.col("window_start") == F.col("held_start")) & F.col("user_id").eqNullSafe(F.col("held_user"))
    stored_count = F.coalesce("held_count", F.lit(0)).cast("long")
    short = cut_lineage(
        complete.join(held, same, "left").where(F.col("transaction_count") > stored_count).select(*complete.columns, stored_count.alias("stored_count"))
    )
    replaced = short.select(F.col("window_start").alias("held_start"), F.col("user_id").alias("held_user"))
    return store.join(replaced, same, "left_anti").unionByName(short.drop("stored_count")), short
