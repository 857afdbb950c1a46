"""Declared column types of the source tables and of the model-service reply.

Every source table is read with one of these schemas, so a file written with a
different physical type fails loudly instead of changing results silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_DEC = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SESSIONS = _struct(
    ("id", _L), ("patientid", _S), ("chartid", _S), ("bedno", _S), ("sex", _S),
    ("rcdstatus", _S), ("birthday", _D), ("hddate", _TS), ("startdt", _TS),
    ("enddt", _TS), ("systolics", _I), ("diastolics", _I), ("pulses", _I),
)

WEIGHTS = _struct(
    ("hdid", _L), ("hddate", _TS), ("dryweight", _DEC), ("preweight", _DEC),
    ("postweight", _DEC), ("clothweight", _DEC), ("wchairweight", _DEC),
    ("clothweight2", _DEC), ("wchairweight2", _DEC),
)

PLANS = _struct(
    ("hdid", _L), ("hddate", _TS), ("dryweight", _DEC), ("hdliqna", _S), ("hdliqk", _S),
)

LABS = _struct(
    ("lab_id", _L), ("patientid", _S), ("date", _TS), ("nexam18", _DEC),
    ("nexam40", _DEC), ("nexam44", _DEC), ("nexam46", _DEC), ("nexam48", _DEC),
    ("nexam50", _DEC), ("nexam66", _DEC),
)

DRUG_ORDERS = _struct(("patientid", _S), ("feecode", _S), ("onflag", _S))

DRUG_CODES = _struct(("feecode", _S), ("atc_code", _S))

INTAKE = _struct(("patientid", _S), ("sexamheight", _DEC))

CARDS = _struct(("nfcno", _S), ("patientid", _S))

READING_MEASURES = (
    "bloodflow", "bodytemperature", "liqconct", "liqtemp", "liqflow", "anticglflow",
    "ufgoal", "tmp", "ufvolumn", "ufrate", "vp",
)

READINGS = _struct(
    ("reading_id", _L), ("nfcno", _S), ("machineid", _S), ("startflag", _S),
    ("hddate", _TS), ("received_at", _TS), ("systolic", _I), ("diastolic", _I),
    ("pulse", _I), *[(m, _DEC) for m in READING_MEASURES],
)

MANUAL_VITALS = _struct(
    ("record_id", _L), ("hdid", _L), ("hddate", _TS), ("systolic", _I),
    ("diastolic", _I), ("pulse", _I),
)

CALIBRATION_RULES = _struct(("vendor_prefix", _S), ("field", _S), ("factor", _S))

MODEL_REPLIES = _struct(
    ("reply_id", _L), ("job", _S), ("run_date", _D), ("received_at", _TS),
    ("http_status", _I), ("body", _S),
)

CARD_REGISTRATIONS = _struct(
    ("registration_id", _L), ("nfcno", _S), ("patientid", _S), ("valid_from", _D), ("valid_to", _D),
)

TABLES: dict[str, T.StructType] = {
    "sessions": SESSIONS,
    "weights": WEIGHTS,
    "plans": PLANS,
    "labs": LABS,
    "drug_orders": DRUG_ORDERS,
    "drug_codes": DRUG_CODES,
    "intake": INTAKE,
    "cards": CARDS,
    "readings": READINGS,
    "manual_vitals": MANUAL_VITALS,
    "calibration_rules": CALIBRATION_RULES,
    "model_replies": MODEL_REPLIES,
    "card_registrations": CARD_REGISTRATIONS,
}

# The prediction service's reply, read with every leaf as text so that a value of the
# wrong JSON type is visible (a typed parse would turn it into NULL without a trace).
_LEAVES = T.MapType(_S, T.VariantType())
REPLY = T.ArrayType(
    T.MapType(
        _S,
        _struct(("prediction", _struct(
            ("model", _LEAVES), ("predict", _LEAVES),
            ("probability", _LEAVES), ("threshold", _LEAVES),
        ))),
    )
)

PREDICTIONS = _struct(
    ("patientuuid", _S), ("patientid", _S), ("category", _S), ("result", _S),
    ("probability", _S), ("threshold", _S), ("predictiondate", _TS),
)
