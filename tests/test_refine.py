"""Latent-class refinement of memberships against a direct numpy EM on a small count matrix."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from boxpulse import schema as S
from boxpulse.plans.refine import refine_memberships

from tests.helpers import flat_frame

K = 2


def _stored(spark):
    q = spark.createDataFrame([("a", 1, Decimal("0.7")), ("a", 2, Decimal("0.3")), ("b", 1, Decimal("0.2")),
                               ("b", 2, Decimal("0.8")), ("c", 1, Decimal("0.6")), ("c", 2, Decimal("0.4"))],
                              S.DEVICE_MEMBERSHIP_SCHEMA)
    j_rows = [(1, "msgType", "S", "0.6"), (2, "msgType", "S", "0.4"), (1, "msgType", "Z", "0.3"), (2, "msgType", "Z", "0.7"),
              (1, "streamType", "live", "0.5"), (2, "streamType", "live", "0.5"), (1, "streamType", "vod", "0.9"),
              (2, "streamType", "vod", "0.1")]
    j = spark.createDataFrame([(c, n, v, Decimal(p)) for c, n, v, p in j_rows], S.ATTRIBUTE_MEMBERSHIP_SCHEMA)
    return q, j


REPORTS = [("a", "S", "live")] * 5 + [("a", "Z", "vod")] + [("b", "Z", "vod")] * 4 + [("b", "S", "live")] + \
          [("c", "S", "vod")] * 2 + [("c", "Z", "live")] * 2


def _numpy_em(iterations):
    macs, values = ["a", "b", "c"], [("msgType", "S"), ("msgType", "Z"), ("streamType", "live"), ("streamType", "vod")]
    n = np.zeros((3, 4))
    for mac, msg, stream in REPORTS:
        n[macs.index(mac), values.index(("msgType", msg))] += 1
        n[macs.index(mac), values.index(("streamType", stream))] += 1
    q = np.array([[0.7, 0.3], [0.2, 0.8], [0.6, 0.4]])
    j = np.array([[0.6, 0.4], [0.3, 0.7], [0.5, 0.5], [0.9, 0.1]])
    column = np.array([0, 0, 1, 1])

    def profiles(s):
        b = np.zeros_like(s)
        for col in (0, 1):
            b[column == col] = s[column == col] / s[column == col].sum(axis=0)
        return b

    b = profiles(j * n.sum(axis=0)[:, None])
    fits = []
    for _ in range(iterations):
        prod = q[:, None, :] * b[None, :, :]
        total = prod.sum(axis=2)
        fits.append(float((n * np.log(total)).sum()))
        r = n[:, :, None] * prod / total[:, :, None]
        q = r.sum(axis=1) / n.sum(axis=1)[:, None]
        s = r.sum(axis=0)
        j = s / n.sum(axis=0)[:, None]
        b = profiles(s)
    return dict(zip(macs, q)), dict(zip(values, j)), fits


def test_refinement_matches_direct_em(spark):
    flat = flat_frame(spark, [{"mac": m, "msgType": a, "streamType": b} for m, a, b in REPORTS])
    q_table, j_table = _stored(spark)
    fitted = refine_memberships(spark, flat, q_table, j_table, k=K, iterations=4, seed=1, tolerance=0.0)
    q_exp, j_exp, fits_exp = _numpy_em(4)
    assert fitted.fits == pytest.approx(fits_exp, rel=1e-9)
    assert all(b >= a - 1e-9 for a, b in zip(fitted.fits, fitted.fits[1:]))
    for r in fitted.q.collect():
        np.testing.assert_allclose(r["w"], q_exp[r["mac"]], rtol=1e-9)
        assert sum(r["w"]) == pytest.approx(1.0)
    for r in fitted.j.collect():
        np.testing.assert_allclose(r["w"], j_exp[(r["columnName"], r["value"])], rtol=1e-9)


def test_refinement_starts_new_keys_from_random_weights(spark):
    flat = flat_frame(spark, [{"mac": "new", "msgType": "S", "streamType": "live"}, {"mac": "a", "msgType": "Q", "streamType": "vod"}])
    q_table, j_table = _stored(spark)
    fitted = refine_memberships(spark, flat, q_table, j_table, k=K, iterations=2, seed=1)
    assert {r["mac"] for r in fitted.q.collect()} == {"new", "a"}
    assert ("msgType", "Q") in {(r["columnName"], r["value"]) for r in fitted.j.collect()}
