import numpy as np
import pytest

from fieldbook.plans.input_search import fit_all, fourth_down_input_search, search_inputs


def made_up(spark, n=900):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(n, 3)) * [1, 5, 1] + [0, 20, 0]
    y = (rng.random(n) < 1 / (1 + np.exp(-1.5 * x[:, 0]))).astype(float)
    rows = [(2021 + i % 5, float(y[i]), *map(float, x[i]), 4.0) for i in range(n)]
    return spark.createDataFrame(rows, "season int, label double, a double, b double, c double, same double")


def test_models_of_all_combinations_have_no_slope_left(spark):
    rows = made_up(spark)
    used = np.array([[True, False, False], [True, False, True], [False, False, True]])
    weights = fit_all(rows, ["a", "b", "c"], used)
    assert (weights[:, 1:][~used] == 0).all()
    pdf = rows.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[["a", "b", "c"]]])
    for w, chosen in zip(weights, used):
        slopes = x.T @ (1 / (1 + np.exp(-x @ w)) - pdf["label"]) + np.r_[0, w[1:]]
        assert np.abs(slopes[np.r_[True, chosen]]).max() < 1e-6


def test_search_finds_the_input_that_matters(spark):
    found = search_inputs(made_up(spark), ["a", "b", "c", "same"]).collect()
    assert len(found) == 15 and sum(r.best for r in found) == 1
    best = next(r for r in found if r.best)
    assert "a" in best.inputs.split(",") and "same" not in best.inputs and best.test_auc > 0.75
    assert all(r.test_auc is None for r in found if not r.best)
    by_name = {r.inputs: r for r in found}
    assert by_name["same"].auc == 0.5 and by_name["a,same"].log_loss == pytest.approx(by_name["a"].log_loss)


def test_search_without_both_labels_has_no_measures(spark):
    found = search_inputs(made_up(spark).where("label = 1"), ["a", "b"]).collect()
    assert len(found) == 3 and all(r.auc is None and r.log_loss is None and r.best is False for r in found)


def test_all_combinations_of_the_real_inputs(spark, sf001):
    found = fourth_down_input_search(spark, sf001).collect()
    assert len({r.inputs for r in found}) == 127 and sum(r.best for r in found) == 1
    assert min(r.log_loss for r in found) == pytest.approx(next(r.log_loss for r in found if r.best), abs=1e-6)
