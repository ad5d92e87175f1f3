"""The replay of model upkeep on made-up loans whose behaviour changes."""

import datetime as dt
import os

import numpy as np

from yardstick.plans import upkeep


def made_up_loans(spark, quarters=4, per_quarter=400):
    """Loans whose score decides on default; from the third quarter on, incomes double and the score means the opposite."""
    draw = np.random.default_rng(3)
    rows = []
    for n in range(quarters * per_quarter):
        quarter = n // per_quarter
        fico, changed = float(draw.normal(700, 40)), quarter >= 2
        risk = 1 / (1 + np.exp((fico - 700) / 15 * (-1 if changed else 1)))
        rows.append((n, dt.date(2020 + quarter // 4, 1 + 3 * (quarter % 4), 1), int(draw.random() < risk), 1000 + n % 7, 36, 10.0 + n % 5, 50.0,
                     n % 3, n % 3, None, float(draw.normal(50000, 9000)) * (2 if changed else 1), 15.0 + n % 11, fico, None))
    types = "id bigint, issue_month date, defaulted int, loan_amnt bigint, term_months int, int_rate double, installment double, " \
            "grade_enc int, sub_grade_enc int, emp_years int, annual_inc double, dti double, fico_score double, revol_util double"
    return spark.createDataFrame(rows, types)


def test_drift_leads_to_retraining_and_only_better_models_serve(spark, tmp_path):
    loans = upkeep.loans_in_order(made_up_loans(spark)).cache()
    rows = upkeep.replay_upkeep(loans, str(tmp_path / "all")).orderBy("quarter_start").collect()
    assert [r.loans for r in rows] == [400] * 4
    first, second, third, _ = rows
    assert first.retrained and first.promoted and first.live_auc is None and first.new_auc > 0.7
    assert second.live_auc > 0.7 and not second.input_drift
    assert third.input_drift and third.concept_drift and third.retrained and third.live_auc < 0.4
    in_use = None
    for r in rows:
        assert r.concept_drift == (in_use is not None and in_use - r.live_auc > 0.03)
        assert r.retrained == (in_use is None or r.input_drift or r.concept_drift) == (r.new_auc is not None)
        assert r.promoted == (r.new_auc is not None and (in_use is None or r.new_auc - in_use >= 0.005))
        in_use = r.new_auc if r.promoted else in_use
    assert sorted(os.listdir(tmp_path / "all")) == [str(r.quarter_start) for r in rows if r.promoted]
    # Later loans change nothing about earlier quarters, however many are looked at together.
    early = upkeep.replay_upkeep(loans.where("quarter_start < '2020-07-01'"), str(tmp_path / "early"), ahead=1).orderBy("quarter_start").collect()
    for a, b in zip(early, rows[:2], strict=True):
        assert all(np.isclose(x, y) if isinstance(x, float) else x == y for x, y in zip(a, b))


def test_loans_of_one_outcome_teach_no_model(spark, tmp_path):
    loans = upkeep.loans_in_order(made_up_loans(spark, 1, 30).where("defaulted = 0"))
    row = upkeep.replay_upkeep(loans, str(tmp_path)).first()
    assert row.retrained and row.new_auc is None and not row.promoted
    assert upkeep.replay_upkeep(loans.where("false"), str(tmp_path)).count() == 0
