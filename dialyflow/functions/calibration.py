"""Vendor unit corrections for machine readings.

A rule names a vendor prefix, a telemetry field and a factor ``*k`` or ``/k``.
Rules are checked before use; only valid ones are applied, as one chain of
``when`` expressions per field in 32-bit float, so correcting a reading is a
projection inside the scan's code-generated stage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyflow.functions.expressions import vendor_match

LOG = logging.getLogger("dialyflow.calibration")

# Telemetry fields that carry 32-bit floats and may be corrected.
FLOAT_FIELDS = (
    "dry_weight", "arterial_blood_flow", "blood_temperature", "dialysate_conductivity",
    "dialysate_temperature", "dialysisate_flow_rate", "heparin_delivery_rate",
    "target_arterial_blood_flow", "target_sodium", "target_uf", "tmp", "total_uf",
    "uf_rate", "venous_pressure",
)

# Telemetry fields that carry integers; a factor on them is refused.
INTEGER_FIELDS = ("bps", "bpd", "pulse")

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


@dataclass(frozen=True)
class Rule:
    vendor_prefix: str
    field: str
    operator: str
    factor: str


def check_rules(rules: DataFrame) -> DataFrame:
    """Each rule with the first reason it cannot be used, or 'ok'."""
    factor = F.col("factor")
    op = F.substring(factor, 1, 1)
    rest = F.expr("substring(factor, 2)")
    number = F.when(rest.rlike(_NUMBER), rest.try_cast("double"))
    reason = (
        F.when(factor.isNull() | (factor == ""), F.lit("missing_factor"))
        .when(~op.isin("*", "/"), F.lit("unknown_operator"))
        .when(number.isNull(), F.lit("bad_number"))
        .when((op == "/") & (number.cast("float") == 0), F.lit("zero_divisor"))
        .when(F.col("field").isin(*INTEGER_FIELDS), F.lit("integer_field"))
        .when(~F.col("field").isin(*FLOAT_FIELDS), F.lit("unknown_field"))
        .otherwise(F.lit("ok"))
    )
    return rules.select("vendor_prefix", "field", "factor", reason.alias("reason"),
                        (reason == "ok").alias("valid"))


def valid_rules(rules: DataFrame) -> list[Rule]:
    """The valid rules, in a stable order, as plain values for building expressions.

    Rejected rules are counted in the log by their reason.
    """
    checked = check_rules(rules).distinct()
    for r in checked.where("not valid").groupBy("reason").count().orderBy("reason").collect():
        LOG.warning("%d calibration rules rejected: %s", r["count"], r["reason"])
    rows = checked.where("valid").orderBy("vendor_prefix", "field", "factor").collect()
    return [Rule(r.vendor_prefix, r.field, r.factor[0], r.factor[1:]) for r in rows]


def apply_factor(value: Column, rule: Rule) -> Column:
    k = F.lit(rule.factor).cast("float")
    out = value * k if rule.operator == "*" else value / k
    return out.cast("float")


def calibrate(df: DataFrame, rules: list[Rule], machine_col: str = "machineid",
              fields: tuple[str, ...] = FLOAT_FIELDS) -> DataFrame:
    """Apply each rule to its field on rows whose machine matches its vendor.

    Fields are expected as 32-bit floats; NULL stays NULL. Rules on fields
    that ``df`` lacks, or that are not in ``fields``, change nothing.
    """
    updates: dict[str, Column] = {}
    for rule in rules:
        if rule.field not in fields or rule.field not in df.columns:
            continue
        current = updates.get(rule.field, F.col(rule.field))
        corrected = apply_factor(current, rule)
        if dict(df.dtypes)[rule.field].startswith("decimal"):
            corrected = corrected.cast(dict(df.dtypes)[rule.field])
        updates[rule.field] = F.when(
            vendor_match(machine_col, rule.vendor_prefix), corrected).otherwise(current)
    return df.withColumns(updates) if updates else df


def matched_prefix(rules: list[Rule], field: str, machine_col: str = "machineid") -> Column:
    """The vendor prefix of the first valid rule on ``field`` matching the row, or NULL."""
    out = F.lit(None).cast("string")
    for rule in reversed([r for r in rules if r.field == field]):
        out = F.when(vendor_match(machine_col, rule.vendor_prefix),
                     F.lit(rule.vendor_prefix)).otherwise(out)
    return out


def any_vendor(rules: list[Rule], machine_col: str = "machineid") -> Column:
    """True when the machine matches the vendor of at least one valid rule."""
    out = F.lit(False)
    for prefix in sorted({r.vendor_prefix for r in rules}):
        out = out | vendor_match(machine_col, prefix)
    return out
