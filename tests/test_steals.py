import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldbook.plans import steals as st
from fieldbook.sources.publish import current_path
from tests.compare import assert_matches_sql, duck

CASES = [
    (st.steal_attempt_linkage, st.STEAL_ATTEMPT_LINKAGE_SQL),
    (st.pitcher_pitch_class_profiles, st.PITCHER_PITCH_CLASS_PROFILES_SQL),
    (st.catcher_throw_profiles, st.CATCHER_THROW_PROFILES_SQL),
    (st.runner_lead_profiles, st.RUNNER_LEAD_PROFILES_SQL),
    (st.profile_csv_export, st.PROFILE_CSV_EXPORT_SQL),
    (st.matchup_profile_expansion, st.MATCHUP_PROFILE_EXPANSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), sql, base, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("job,sql", CASES[3:], ids=[c[0].__name__ for c in CASES[3:]])
def test_matches_reference_sql_with_qualified_runners(spark, sf01, job, sql):
    assert assert_matches_sql(job(spark, sf01), sql, sf01, rel=1e-9, abs_=1e-9) > 0


def test_linkage_reports_step_counts(spark, sf001, tmp_path):
    linked, counts = st.write_linked_attempts(spark, sf001, str(tmp_path / "attempts"))
    n = linked.count()
    assert counts["attempts_linked"] == n > 0
    assert counts["throws_unique_key"] <= counts["throws_tracked"]
    assert counts["leads_unique_key"] <= counts["leads_sb_cs_measured"]
    assert n <= min(counts["throws_joined_leads"], counts["pitches_unique_key"])


def test_training_matrix_layout(spark, sf001):
    names = st.feature_names()
    assert len(names) == 16
    assert names[:2] == ["p_throws_L", "p_throws_R"] and names[-2:] == ["target_base_2B", "target_base_3B"]
    rows = st.steal_training_matrix(spark, sf001).collect()
    assert rows and all(len(r.features) == 16 for r in rows)
    for r in rows:
        f = r.features
        assert f[0] + f[1] == 1.0 and f[14] + f[15] == 1.0
        assert sum(f[5:9]) == 1.0
        assert r.stole in (0.0, 1.0)


def test_null_category_gives_null_indicators(spark):
    df = spark.createDataFrame([("L",), (None,), ("X",)], "p_throws string")
    got = [tuple(r) for r in df.select(st.indicator("p_throws", "L"), st.indicator("p_throws", "R")).collect()]
    assert got == [(1.0, 0.0), (None, None), (0.0, 0.0)]


def test_csv_export_round_trip(spark, odd_dir, tmp_path):
    root = str(tmp_path / "csv")
    first = {r.profile: r.n_rows for r in st.export_profiles(spark, odd_dir, root).collect()}
    again = {r.profile: r.n_rows for r in st.export_profiles(spark, odd_dir, root).collect()}
    assert first == again
    folder = Path(current_path(spark, f"{root}/pitcher"))
    lines = []
    for part in sorted(folder.glob("part-*.csv")):
        with open(part, encoding="utf-8", newline="") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == ["player_name", "pitch_class", "n_pitches", "avg_speed", "avg_extension",
                           "avg_flight_time", "p_throws"]
        lines.extend(rows[1:])
    assert len(lines) == first["pitcher"]
    back = spark.read.option("header", True).option("nullValue", "NA").csv(str(folder))
    want = st.pitcher_pitch_class_profiles(spark, odd_dir)
    assert back.select("player_name", "pitch_class").exceptAll(want.select("player_name", "pitch_class")).count() == 0
    assert any(any(ord(ch) > 127 for ch in row[0]) for row in lines)


def test_holdout_calibration_beats_training_mean(spark, sf01):
    from fieldbook.plans import steal_model as sm

    rows = sm.steal_model_holdout_calibration(spark, sf01).collect()
    assert rows and len({r.brier for r in rows}) == 1 and len({r.best_round for r in rows}) == 1
    n = sum(r.n for r in rows)
    mean_y = sum(r.mean_outcome * r.n for r in rows) / n
    baseline = mean_y * (1 - mean_y)  # Brier of a constant score at (about) the base rate
    assert rows[0].brier < baseline + 0.02
    assert 1 <= rows[0].best_round <= sm.ROUNDS


def test_best_round_patience():
    from fieldbook.plans.steal_model import best_round

    assert best_round([5, 4, 3, 3.5, 3.2, 3.1], patience=2) == 3
    assert best_round([5, 4, 3, 2, 1], patience=2) == 5
    assert best_round([1, 2, 3, 4], patience=2) == 1


def test_doubling_trace_equals_one_full_trace(spark, sf001):
    from fieldbook.plans import steal_model as sm
    from fieldbook.plans import steals as st

    linked = st.linked_attempts(spark, sf001)

    def table(first_budget):
        out = sm.holdout_calibration(linked, rounds=40, patience=4, first_budget=first_budget).collect()
        return sorted(((r.bin or ""), r.n, round(r.mean_pred, 9), round(r.brier, 9), r.best_round) for r in out)

    assert table(3) == table(40)


def test_ranked_runners_are_the_likeliest_of_all(spark, sf01):
    from fieldbook.plans import steal_model as sm

    ranked = {}
    for r in sm.steal_target_ranking(spark, sf01).collect():
        ranked.setdefault((r.pitcher, r.catcher), []).append((r.rank, r.runner, r.p_steal))
    runners = [r[0] for r in st.runner_lead_profiles(spark, sf01).select("runner_full_name").distinct().collect()]
    assert ranked and runners
    pitcher, catcher = min(ranked)
    requests = spark.createDataFrame(
        [(i, pitcher, catcher, runner, "2B") for i, runner in enumerate(runners)],
        "request_id long, pitcher string, catcher string, runner string, target_base string",
    )
    p = st.profiles(spark, sf01)
    rows = st.expand_matchups(requests, p["pitcher"], p["catcher"], p["runner"])
    asked = {r.request_id: r.overall_p for r in sm.matchup_probabilities(sm.steal_pipeline(spark, sf01), rows).collect()}
    want = sorted((-round(asked[i], 6), runner) for i, runner in enumerate(runners))[:10]
    got = [(-p, runner) for _, runner, p in sorted(ranked[pitcher, catcher])]
    assert [r for _, r in got] == [r for _, r in want] and [p for p, _ in got] == pytest.approx([p for p, _ in want])
    assert all([rank for rank, *_ in sorted(rows)] == list(range(1, min(10, len(runners)) + 1)) for rows in ranked.values())


def test_steal_targets_do_not_depend_on_blocks(spark, sf01):
    from fieldbook.plans import steal_model as sm

    model, measures = sm.steal_pipeline(spark, sf01), st.profiles(spark, sf01)
    pairs = sm.batteries(*(st.read_table(spark, sf01, name) for name in ("steal_pitches", "throw_tracks")))
    want = sorted(sm.steal_target_ranking(spark, sf01).collect())
    assert sorted(sm.rank_targets(model, pairs, measures, block_batteries=30, block_runners=20).collect()) == want
    few = pairs.where(F.col("pitcher") == want[0].pitcher)  # leaves most blocks empty
    assert sorted(sm.rank_targets(model, few, measures).collect()) == [r for r in want if r.pitcher == want[0].pitcher]


def test_saved_models_train_on_few_partitions(spark, monkeypatch):
    from pyspark.ml.feature import SQLTransformer

    from fieldbook.operators import models

    seen, fit = [], models.fit_stages
    monkeypatch.setattr(models, "fit_stages", lambda stages, rows: seen.append((rows.rdd.getNumPartitions(), rows.count())) or fit(stages, rows))
    rows = spark.range(1000).repartition(12)
    models.saved_pipeline(spark, "few-partitions", "test", lambda: rows, lambda: [SQLTransformer(statement="SELECT * FROM __THIS__")])
    assert seen == [(1, 1000)]
