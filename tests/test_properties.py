"""Results do not depend on partitioning or input order, and the one-aggregate
form of the latest lab values equals the per-column window form."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from dialyflow.plans import static as S
from dialyflow.plans import telemetry as T
from dialyflow.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_latest_labs_equals_window_form(spark, odd):
    labs = Tables(spark, odd).labs
    got = _rows(S.latest_labs(labs))
    per_col = None
    for out, src in S.LAB_COLUMNS.items():
        w = Window.partitionBy("patientid").orderBy(
            F.col(src).isNull(), F.col("date").isNull().desc(), F.col("date").desc(),
            F.col("lab_id").desc())
        one = (labs.withColumn("rn", F.row_number().over(w)).where("rn = 1")
               .select("patientid", F.when(F.col(src).isNotNull(), F.col(src)).alias(out)))
        per_col = one if per_col is None else per_col.join(one, "patientid")
    assert got == _rows(per_col.select("patientid", *S.LAB_COLUMNS))


def test_partition_count_does_not_matter(spark, odd):
    t = Tables(spark, odd)
    base = _rows(T.telemetry_backfill(t.sessions, t.plans, t.readings, t.cards,
                                      t.manual_vitals, t.calibration_rules))
    shuffled = t.readings.orderBy(F.rand(7)).repartition(13)
    again = _rows(T.telemetry_backfill(t.sessions.repartition(5), t.plans.repartition(3),
                                       shuffled, t.cards, t.manual_vitals.repartition(2),
                                       t.calibration_rules))
    assert base == again and len(base) > 100


def test_features_independent_of_order(spark, odd):
    t = Tables(spark, odd)
    base = _rows(S.static_features(t.sessions, t.weights, t.plans, t.labs, t.drug_orders,
                                   t.drug_codes, t.intake))
    again = _rows(S.static_features(t.sessions.orderBy(F.rand(3)), t.weights.repartition(7),
                                    t.plans.repartition(4), t.labs.orderBy(F.rand(5)),
                                    t.drug_orders.repartition(9), t.drug_codes, t.intake))
    assert base == again and base


def test_newest_per_card_strategies_agree(spark, odd):
    t = Tables(spark, odd)
    cols = ["nfcno", "run_date", "rn", "reading_id", "patientid"]
    arrow = T.last_n_per_card(t.readings, t.cards, None, 3, True, map_side="arrow")
    jvm = T.last_n_per_card(t.readings, t.cards, None, 3, True, map_side="jvm")
    assert _rows(arrow.select(*cols)) == _rows(jvm.select(*cols))
