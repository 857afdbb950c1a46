"""Wire records: conforming rows to a record spec, encoding them as JSON and
packing them into bounded request bodies.

A spec is a list of fields ``(wire name, source column or None, type, default)``.
Conforming is one projection: cast, replace NULL by the default, add fields
that are never filled, drop everything else. Encoding is ``to_json`` with NULLs
written out, so every field is present in every record.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialyflow.functions.expressions import TARGET_ARTERIAL_BLOOD_FLOW
from dialyflow.session import checkpoint_root

DEFAULT_BATCH_SIZE = 500


@dataclass(frozen=True)
class WireField:
    name: str
    source: str | Column | None
    type: str
    default: object = None


def conform(df: DataFrame, spec: Sequence[WireField], keep: Sequence[str] = ()) -> DataFrame:
    """One column per spec field, in spec order, cast and defaulted, after the columns to ``keep``."""
    cols = []
    for f in spec:
        if f.source is None:
            value = F.lit(f.default).cast(f.type)
        else:
            src = F.col(f.source) if isinstance(f.source, str) else f.source
            value = src.cast(f.type)
            if f.default is not None:
                value = F.coalesce(value, F.lit(f.default).cast(f.type))
        cols.append(value.alias(f.name))
    return df.select(*keep, *cols)


def record_json(spec: Sequence[WireField]) -> Column:
    """The JSON object of one conformed row, NULL fields written as null."""
    return F.to_json(F.struct(*[F.col(f.name) for f in spec]),
                     {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- record specs

def _f(name, source, type_, default=None) -> WireField:
    return WireField(name, source, type_, default)


# The 27 fields of a daily feature record, in wire order.
STATIC_SPEC = (
    _f("patient_uuid", "patient_uuid", "string", ""),
    _f("Timestamp", "timestamp_text", "string"),
    _f("Bed_Name", "bed_name", "string", ""),
    _f("Gender", "gender", "int", 0),
    _f("Age", "age", "int", 0),
    _f("Height", "height", "float", 0.0),
    _f("DryWeight", "dry_weight", "float", 0.0),
    _f("WeightPostDialysis", "weight_post_dialysis", "float", 0.0),
    _f("WeightPreDialysis", "weight_pre_dialysis", "float", 0.0),
    _f("DeltaWeight", "delta_weight", "float", 0.0),
    _f("BPS", "bps", "int", 0),
    _f("BPD", "bpd", "int", 0),
    _f("HR", "hr", "int", 0),
    _f("CREAT", "creat", "float", 0.0),
    _f("NaConcentration", "na_concentration", "float", 0.0),
    _f("KConcentration", "k_concentration", "float", 0.0),
    _f("ClConcentration", "cl_concentration", "float", 0.0),
    _f("HGB", "hgb", "float", 0.0),
    _f("HBA1C", "hba1c", "float", 0.0),
    _f("X_ray_Image", "x_ray_image", "string", "N/A"),
    _f("ARBs_C09CA", "has_c09ca", "int", 0),
    _f("BetaBlocker_C07AG", "has_c07ag", "int", 0),
    _f("CalciumChannelBlocker_C08CA", "has_c08ca", "int", 0),
    _f("Diuretics_C03CA", "has_c03ca", "int", 0),
    _f("Insulin_A10AB", "has_a10ab", "int", 0),
    _f("Nitrates_C01DA", "has_c01da", "int", 0),
    _f("CA", "ca", "float", 0.0),
)

# The 31 fields of a telemetry record, in wire order. Fields with no source are
# never measured and always carry their default.
TELEMETRY_SPEC = (
    _f("patient_uuid", "patient_uuid", "string"),
    _f("Bed_Name", "bed_name", "string"),
    _f("TransferTime", "transfer_time_text", "string"),
    _f("Start_Time", "start_time_text", "string"),
    _f("End_Time", "end_time_text", "string"),
    _f("BPS", "bps", "int", 0),
    _f("BPD", "bpd", "int", 0),
    _f("Pulse", "pulse", "int", 0),
    _f("HR", "hr", "float", 0.0),
    _f("DryWeight", "dry_weight", "float", 0.0),
    _f("ArterialBloodFlow", "arterial_blood_flow", "float", 0.0),
    _f("ArterialPressure", None, "float"),
    _f("BiBagConductivity", None, "float"),
    _f("BiBagTemperature", None, "float"),
    _f("BicarbonateAdjustment", None, "float"),
    _f("BloodFlowRate", None, "float"),
    _f("BloodTemperature", "blood_temperature", "float"),
    _f("CyclicPressureHoldingTest", None, "float"),
    _f("DialysateConductivity", "dialysate_conductivity", "float"),
    _f("DialysateTemperature", "dialysate_temperature", "float"),
    _f("DialysisateFlowRate", "dialysisate_flow_rate", "float", 0.0),
    _f("HeparinAccumulatedBolusVolume", None, "float", 0.0),
    _f("HeparinAccumulatedVolume", None, "float", 0.0),
    _f("HeparinDeliveryRate", "heparin_delivery_rate", "float", 0.0),
    _f("TargetArterialBloodFlow", "target_arterial_blood_flow", "float",
       TARGET_ARTERIAL_BLOOD_FLOW),
    _f("TargetSodium", "target_sodium", "float"),
    _f("TargetUF", "target_uf", "float", 0.0),
    _f("TMP", "tmp", "float", 0.0),
    _f("TotalUF", "total_uf", "float", 0.0),
    _f("UFRate", "uf_rate", "float", 0.0),
    _f("VenousPressure", "venous_pressure", "float", 0.0),
)


# ---------------------------------------------------------------- request bodies

def _number_bodies(bodies: DataFrame) -> DataFrame:
    """Give each (partition, chunk) body a distinct int ``batch_no``.

    Chunks are numbered 0, 1, ... inside each packing partition, so a body's
    number is the count of bodies in earlier partitions plus its chunk. Only one
    row per packing partition is ranked (bounded by the partition count, not by
    the data) and that small table is broadcast back. The bodies are
    checkpointed first, so packing runs once.
    """
    checkpoint_root(bodies.sparkSession)
    bodies = bodies.checkpoint()
    per_pid = bodies.groupBy("pid").agg((F.max("chunk") + 1).alias("k"))
    earlier = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_pid.select("pid", F.coalesce(F.sum("k").over(earlier), F.lit(0))
                             .alias("offset"))
    out = bodies.join(F.broadcast(offsets), "pid")
    return out.withColumn("batch_no", (F.col("offset") + F.col("chunk") + 1).cast("int")) \
        .drop("pid", "chunk", "offset")


def pack_values(df: DataFrame, value: Column, key: str, batch_size: int = DEFAULT_BATCH_SIZE
                ) -> DataFrame:
    """Pack single values into JSON array bodies of 1 to ``batch_size`` values; NULL is written as null.

    Rows are hash-partitioned on ``key``; a body may hold some values of a key and the next one the others.
    """
    listed = F.to_json(F.array(value))
    rows = df.select(F.col(key).alias("__k"), F.substring(listed, F.lit(2), F.length(listed) - 2).alias("__v"))
    return _pack(rows, batch_size, whole_keys=False)


def pack_records(df: DataFrame, record: Column, key: str,
                 batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Pack JSON records into array bodies, never splitting one key's records.

    A body holds at most ``batch_size`` records unless one key alone has more.
    Records without a key have nothing in common, so each goes wherever there is room.
    """
    return _pack(df.select(F.col(key).alias("__k"), record.alias("__v")), batch_size, whole_keys=True)


def _pack(rows: DataFrame, batch_size: int, whole_keys: bool) -> DataFrame:
    """The only shuffle brings the rows of a key together; each partition then writes its bodies in one pass."""
    keyless = F.when(F.col("__k").isNull(), F.xxhash64("__v"))
    ordered = (rows.repartition("__k", keyless).sortWithinPartitions("__k", "__v")
               .withColumn("pid", F.spark_partition_id()))
    bodies = ordered.mapInPandas(lambda batches: _bodies(batches, batch_size, whole_keys),
                                 "pid int, chunk int, n_rows int, body string")
    return _number_bodies(bodies).select("batch_no", "n_rows", "body")


def _bodies(batches: Iterator[pd.DataFrame], batch_size: int, whole_keys: bool) -> Iterator[pd.DataFrame]:
    """The bodies of one partition sorted by key, numbered from 0.

    Holds one body and the records of one key at a time. The last key of a batch may go
    on in the next one, so its records wait until another key follows.
    """
    body: list[str] = []
    unit: list[str] = []
    pid, chunk, last = 0, 0, None

    def full(more: int) -> list[tuple[int, int, int, str]]:
        """The body as a row, if ``more`` records don't fit in."""
        nonlocal body, chunk
        if not body or len(body) + more <= batch_size:
            return []
        row = (pid, chunk, len(body), f"[{','.join(body)}]")
        body, chunk = [], chunk + 1
        return [row]

    for rows in batches:
        if rows.empty:
            continue
        pid, done = int(rows["pid"].iloc[0]), []
        keys, values = rows["__k"].to_numpy(object), rows["__v"].tolist()
        alone = pd.isna(keys) | (not whole_keys)
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | alone[1:])))
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if alone[start] or keys[start] != last:
                done += full(len(unit))
                body += unit
                unit = []
            unit += values[start:end]
            last = keys[start]
        yield pd.DataFrame(done, columns=["pid", "chunk", "n_rows", "body"])
    done = full(len(unit))
    body += unit
    yield pd.DataFrame(done + full(batch_size + 1), columns=["pid", "chunk", "n_rows", "body"])
