"""How far the features sent to the model services have moved since the first week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialyflow.plans import static as S


def feature_drift(features: DataFrame) -> DataFrame:
    """Per numeric feature and week: rows, share of missing values, mean, and the
    greatest distance between the week's distribution and that of the first week.

    Weeks begin on Monday. Values are compared after rounding to six decimals, NULLs
    left out; without any value in either week the distance is NULL. Rows are first
    counted per feature, week and value, so the ordered windows read as many rows as
    there are different measurements a week, however many patients share them.
    """
    names = [f.name for f in features.schema if f.dataType.typeName() in ("integer", "double")]
    rows = features.select(F.date_trunc("week", "run_date").cast("date").alias("week_start"),
                           *(F.col(c).cast("double").alias(c) for c in names))
    counts = (rows.unpivot("week_start", names, "feature", "exact")
              .groupBy("feature", "week_start", F.round("exact", 6).alias("value"))
              .agg(F.count(F.lit(1)).alias("n"), F.count("exact").alias("n_here"), F.sum("exact").alias("total")))
    feature, week = Window.partitionBy("feature"), Window.partitionBy("feature", "week_start")
    is_first = F.col("week_start") == F.min("week_start").over(feature)
    counts = counts.withColumn("n_first", F.when(is_first, F.col("n_here")).otherwise(0))
    here, first = (F.sum("n_here").over(week.orderBy("value")), F.sum("n_first").over(feature.orderBy("value")))
    first_same = F.sum("n_first").over(Window.partitionBy("feature", "value"))
    n_week, n_base = F.sum("n_here").over(week), F.sum("n_first").over(feature)

    def gap(of_week, of_first):
        return F.abs(F.try_divide(of_week, n_week) - F.try_divide(of_first, n_base))

    # The week's share only changes at its own values, and the first week's never falls,
    # so the greatest distance lies at such a value or right before it.
    gaps = counts.withColumns({"at": gap(here, first), "before": gap(here - F.col("n_here"), first - first_same)})
    n, valued = F.sum("n"), F.sum("n_here")
    return gaps.groupBy("feature", "week_start").agg(
        n.alias("n_rows"), ((n - valued) / n).alias("missing_share"),
        F.try_divide(F.sum("total"), valued).alias("mean"), F.max(F.greatest("at", "before")).alias("drift"))


def feature_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every feature of the backfill, week by week."""
    return feature_drift(S.static_features_backfill_job(spark, root))
