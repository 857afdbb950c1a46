"""Whitened vectors against numpy over all rows."""

import math

import numpy as np
import pytest

from dialyflow.llm import tables, whitening

VECTORS = "vec_id long, embedding array<float>, x string, key int"


def frame(spark, rows):
    """Vectors with two more columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "own", 1) for row in rows], VECTORS)


def vectors(size=6):
    chance = np.random.default_rng(3)
    mixing = chance.normal(size=(size, size))
    rows = [(k, (chance.normal(size=size) @ mixing).tolist()) for k in range(300)]
    rows += [(1000 + k, rows[5][1]) for k in range(150)]
    return rows + [rows[7]]


ODD = [(2000, None), (2001, [float("nan")] * 6), (2002, [1.0] * 5 + [None]), (2003, [float("-inf")] + [0.0] * 5),
       (2004, []), (2005, [None] * 6)]


@pytest.mark.parametrize("repeated", [True, False])
def test_whitening_equals_numpy(spark, repeated):
    rows = vectors()
    got = whitening.whiten(whitening.stepped(frame(spark, rows + ODD)), most=4, repeated=repeated).toPandas()
    x = np.array([[math.floor(64 * np.float32(c)) + 1_000_000 for c in v] for _, v in rows])
    fit = x if repeated else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    matrix = centred.T @ centred / n
    values, components = np.linalg.eigh(matrix)
    assert len(got) == 4 * len(rows) and set(got["n"]) == {n}
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9
    deviation = {i: sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, sums)) for (i, _), row in zip(rows, x)}
    assert dict(zip(got["vec_id"], got["deviation"])) == deviation
    for component in range(1, 5):
        own = got[got["component"] == component]
        expected = {i: w for (i, _), w in
                    zip(rows, (x - sums / n) @ components[:, -component] / math.sqrt(values[-component]))}
        sign = np.sign(own["whitened"].iloc[0] * expected[own["vec_id"].iloc[0]])
        assert np.allclose(own["whitened"] * sign, own["vec_id"].map(expected))
        assert np.allclose(own["explained"], values[-component] / np.trace(matrix))


def test_vectors_without_variance(spark):
    assert whitening.whiten(whitening.stepped(frame(spark, []))).count() == 0
    assert whitening.whiten(whitening.stepped(frame(spark, ODD + [(1, [0.5, 1.0]), (2, [0.5, 1.0])]))).count() == 0
    flat = [(k, [float(k), 2.0 * k, 0.0]) for k in range(5)] + [(9, [1.0])]
    got = whitening.whiten(whitening.stepped(frame(spark, flat))).collect()
    assert len(got) == 5 and {r["component"] for r in got} == {1}


def test_groups_join_whatever_their_size(spark):
    rows = spark.range(5000).selectExpr("id", "CASE WHEN id < 3000 THEN 0 ELSE id END AS key")
    groups = rows.groupBy("key").count().withColumnRenamed("count", "size")
    got = tables.join_groups(rows, groups, "key", 5000)
    assert got.count() == 5000 and got.where("size = 3000").count() == 3000
