"""Correlograms, value counts and bootstrap bands, compared with plain Python on series that the tests make up."""
from datetime import date, timedelta

import numpy as np
import pytest

from tsfleet.operators import correlation

START = date(2015, 1, 1)


def frame(spark, series):
    rows = [(a, START + timedelta(days=i), None if v is None else float(v)) for a, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "area string, day date, y double")


def test_correlogram_solves_the_yule_walker_equations(spark):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=120)
    walk = [0.0]
    for e in noise:
        walk.append(0.7 * walk[-1] + e)
    series = {"walk": walk, "short": [1, 2, 4], "one": [5], "constant": [0.1] * 12, "gaps": [1, None, 3, 2, None, 5, 1]}
    found = {}
    for r in correlation.correlogram(frame(spark, series), ["area"], "day", "y").collect():
        found.setdefault(r["area"], {})[r["lag"]] = (r["acf"], r["pacf"], r["band"])
    assert set(found) == set(series)
    for area, values in series.items():
        y = np.array([v for v in values if v is not None], float)
        n = len(y)
        assert sorted(found[area]) == list(range(min(n - 1, int(10 * np.log10(n))) + 1))
        e = y - y.mean()
        c = np.array([(e[k:] * e[: n - k]).sum() / n for k in range(n)])
        for lag, (acf, pacf, band) in found[area].items():
            assert band == pytest.approx(1.96 / np.sqrt(n))
            if area in ("constant", "one"):
                assert acf is None and pacf is None
                continue
            assert acf == pytest.approx(c[lag] / c[0], abs=1e-9)
            if lag == 0:
                assert pacf is None
            else:
                matrix = np.array([[c[abs(i - j)] for j in range(lag)] for i in range(lag)])
                assert pacf == pytest.approx(np.linalg.solve(matrix, c[1 : lag + 1])[-1], abs=1e-7)
