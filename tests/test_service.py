"""Service desk jobs against hand calculation, reference SQL and textbook formulas."""

import math

import numpy as np

from cardlens.functions.dist import t_quantile
from cardlens.plans import service as job
from tests.conftest import sf_dir
from tests.oracle import assert_same, rows_of_sql

BASE = sf_dir("0.01")


def test_bot_message_types_match_sql(spark):
    assert assert_same(job.bot_message_types(spark, BASE), BASE, job.BOT_MESSAGE_TYPES_SQL, ["queue", "type"]) > 4


def test_parts_in_any_order(spark):
    # Made-up bot texts.
    texts = spark.createDataFrame([("Tela? VOLTA!",), ("só a tela",), ("Não entendi",)], "t string")
    got = texts.select(job.holds_any(texts.t, ["volta+tela", "NÃO entendi"]).alias("x")).collect()
    assert [r.x for r in got] == [True, False, True]


def test_fewest_agents():
    def level(n, load, minutes):  # Erlang's C from its sums
        top = load**n / math.factorial(n) * n / (n - load)
        waits = top / (sum(load**k / math.factorial(k) for k in range(n)) + top)
        return 1 - waits * math.exp(-(n - load) * 30 / minutes)

    for load, minutes in ((0.01, 5), (0.95, 40), (3.7, 200), (12.0, 90)):
        n, got, busy = job.agents_needed(load, minutes, 30, 0.6, 0.9)
        assert math.isclose(got, level(n, load, minutes)) and got >= 0.6 and busy == load / n <= 0.9
        assert n - 1 <= load or level(n - 1, load, minutes) < 0.6 or load / (n - 1) > 0.9


def test_queue_staffing(spark):
    rows = job.queue_staffing(spark, BASE).collect()
    sql = """
    WITH days AS (SELECT unnest(range(min(opened_at)::DATE, max(opened_at)::DATE + 1, INTERVAL 1 DAY)) d FROM contacts),
    n AS (SELECT isodow(d) w, count(*) n FROM days GROUP BY 1)
    SELECT queue, isodow(opened_at) weekday, hour(opened_at) AS hour, count(*) contacts, count(*) / any_value(n.n) per_hour
    FROM contacts JOIN n ON n.w = isodow(opened_at)
    WHERE channel = 'chat' AND queue IS NOT NULL AND bot_resolved = 0 GROUP BY 1, 2, 3"""
    want = {(r["queue"], r["weekday"], r["hour"]): (r["contacts"], r["per_hour"]) for r in rows_of_sql(BASE, sql)}
    assert {(r.queue, r.weekday, r.hour): (r.contacts, r.contacts_per_hour) for r in rows} == want
    assert all(r.positions >= r.raw_positions / 0.72 - 1e-9 for r in rows if r.raw_positions)
    assert all((r.raw_positions is None) == (not r.handle_minutes) for r in rows)


def test_least_squares_drops_dependent_terms():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 40))
    x = np.column_stack([np.ones(40), a, 2 * a - 1, b])
    y = 3 + 2 * a - b + rng.normal(size=40) * 0.1
    got = job.least_squares(x, y)
    assert got[2] == (None,) * 6
    z = x[:, [0, 1, 3]]
    coef = np.linalg.solve(z.T @ z, z.T @ y)
    errors = np.sqrt(np.sum((y - z @ coef) ** 2) / 37 * np.diag(np.linalg.inv(z.T @ z)))
    np.testing.assert_allclose([got[j][:2] for j in (0, 1, 3)], np.column_stack([coef, errors]))
    assert job.least_squares(z[:3], y[:3])[0][1] is None
    assert abs(t_quantile(0.975, 10) - 2.228138852) < 1e-8


def test_channel_volume_regression(spark):
    rows = job.channel_volume_regression(spark, BASE).collect()
    terms = [r.term for r in rows if r.channel == "chat"]
    assert terms[:2] == ["(Intercept)", "year_2019"] and terms[-6:] == ["ln_social", "sundays", "carnival", "holidays", "restrictions", "price_index"]
    assert len(rows) == 4 * len(terms) == 4 * 25
    assert all(r.ci_low < r.coef < r.ci_high and 0 <= r.p_value <= 1 for r in rows if r.std_err)
