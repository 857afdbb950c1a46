"""Free-text numbers and score text against plain-Python readings of the rules."""

import re
import struct
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialyflow.functions import expressions as X
from dialyflow.operators import predictions as P

ALPHABET = "0123456789..--:/ aNmEqL１３８→"
DIGITS = "0123456789."


def sodium(text):
    """The rule in plain Python, as a decimal(18,6): six places, twelve digits
    before the point, NULL beyond that."""
    if text is None:
        return None
    kept = "".join(c for c in text if c in "0123456789.")
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", kept):
        return None
    value = Decimal(kept).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return value if value < Decimal(10) ** 12 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12),
                          st.text(alphabet=DIGITS, min_size=1, max_size=20)),
                min_size=50, max_size=200))
def test_number_in_text_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", X.number_in_text("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        want = sodium(t)
        assert (got[i] is None and want is None) or got[i] == want, (t, got[i], want)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, width=32),
                min_size=20, max_size=100))
def test_score_text_round_trips_float32(spark, values):
    df = spark.createDataFrame([(i, repr(v)) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", P.score_text(F.col("t")).alias("s")).collect()}
    for i, v in enumerate(values):
        f = struct.unpack("f", struct.pack("f", v))[0]
        assert float(got[i]) == f
        if f == int(f):
            assert got[i] == str(int(f))
