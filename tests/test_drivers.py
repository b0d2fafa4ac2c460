"""Backward elimination compared with fitting each model anew."""

import numpy as np
import pytest

from cardlens.operators.regression import backward_elimination, f_p_value
from cardlens.plans.drivers import subject_rate_drivers
from tests.conftest import sf_dir


def test_steps_equal_refitting():
    random = np.random.default_rng(4)
    n = 400
    group = random.integers(0, 4, n)
    columns = [np.ones(n), *[(group == g).astype(float) for g in (1, 2, 3)], random.normal(size=n), random.normal(size=n), np.zeros(n)]
    columns += [columns[4] * 2 - 1, random.normal(size=n)]
    names = [("i", "i"), ("g", "g1"), ("g", "g2"), ("g", "g3"), ("a", "a"), ("b", "b"), ("z", "z"), ("copy", "copy"), ("c", "c")]
    x = np.array(columns).T
    y = 2 + 0.5 * x[:, 4] + 0.05 * x[:, 1] + random.normal(size=n)
    whole = np.column_stack([x, y])
    got = {t.name: t for t in backward_elimination(whole.T @ whole, n, names)}
    assert got["z"].coef is got["copy"].coef is None and got["a"].dropped is None and got["i"].dropped is None

    squares = lambda keep: np.linalg.lstsq(x[:, keep], y, rcond=None)[1][0]
    keep, step = [0, 1, 2, 3, 4, 5, 8], 0
    while True:
        left, free, tests = squares(keep), n - len(keep), {}
        for factor in {names[k][0] for k in keep} - {"i"}:
            rest = [k for k in keep if names[k][0] != factor]
            tests[factor] = f_p_value((squares(rest) - left) / (len(keep) - len(rest)) / (left / free), len(keep) - len(rest), free)
        fit = np.linalg.lstsq(x[:, keep], y, rcond=None)[0]
        errors = np.sqrt(np.diag(np.linalg.inv(x[:, keep].T @ x[:, keep])) * left / free)
        worst = max(tests, key=tests.get)
        going = worst if tests[worst] > 0.05 else None
        step += going is not None
        for k, coef, error in zip(keep, fit, errors):
            if going is None or names[k][0] == going:
                term = got[names[k][1]]
                assert (term.coef, term.std_err) == pytest.approx((coef, error)) and term.dropped == (step if going else None)
        if going is None:
            break
        keep = [k for k in keep if names[k][0] != going]
    assert step >= 2


def test_f_distribution():
    # Upper 5 % points from printed tables.
    assert f_p_value(4.9646, 1, 10) == pytest.approx(0.05, abs=1e-4)
    assert f_p_value(2.8661, 4, 20) == pytest.approx(0.05, abs=1e-4)


def test_drivers_of_real_subjects(spark):
    rows = subject_rate_drivers(spark, sf_dir()).collect()
    assert {r.model for r in rows} == {"open", "click"} and len({(r.model, r.term) for r in rows}) == len(rows)
    for model in ("open", "click"):
        steps = sorted({r.dropped for r in rows if r.model == model and r.dropped})
        assert steps == list(range(1, len(steps) + 1))
        assert all(r.p_value <= 0.05 for r in rows if r.model == model and r.term in ("has_emoji", "words") and r.coef is not None and not r.dropped)
