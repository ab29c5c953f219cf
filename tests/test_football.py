import pytest

from fieldbook.plans import football as fb
from tests.compare import assert_matches_sql

CASES = [
    (fb.fourth_down_decision_counts, fb.FOURTH_DOWN_DECISION_COUNTS_SQL),
    (fb.fourth_down_attempt_results, fb.FOURTH_DOWN_ATTEMPT_RESULTS_SQL),
    (fb.fourth_down_conversion_rate, fb.FOURTH_DOWN_CONVERSION_RATE_SQL),
    (fb.team_game_fourth_down_form, fb.TEAM_GAME_FOURTH_DOWN_FORM_SQL),
    (fb.fourth_down_matchup_strength, fb.FOURTH_DOWN_MATCHUP_STRENGTH_SQL),
    (fb.fourth_down_season_strength, fb.FOURTH_DOWN_SEASON_STRENGTH_SQL),
    (fb.season_holdout_split, fb.SEASON_HOLDOUT_SPLIT_SQL),
    (fb.td_prob_score_metrics, fb.TD_PROB_SCORE_METRICS_SQL),
    (fb.td_prob_confusion, fb.TD_PROB_CONFUSION_SQL),
    (fb.td_prob_classification_report, fb.TD_PROB_CLASSIFICATION_REPORT_SQL),
    (fb.td_prob_calibration, fb.TD_PROB_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    assert assert_matches_sql(job(spark, base), sql, base, rel=1e-7, abs_=1e-9) > 0
