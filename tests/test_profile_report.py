import re
from pathlib import Path

import numpy as np
import pytest
from fieldbook.plans import profile_report as pr
from fieldbook.sources.tables import read_table
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_report_matches_sql(spark, request, folder):
    """Equal texts, but for means halfway between two roundings, which may go either way."""
    base = request.getfixturevalue(folder)
    found = {tuple(r)[:3]: r.card for r in pr.profile_report(spark, base).collect()}
    want = {r[:3]: r[3] for r in duck(base).sql(pr.PROFILE_REPORT_SQL).fetchall()}
    assert found.keys() == want.keys() and len(want) > 0
    apart = [(a, want[k]) for k, a in found.items() if a != want[k]]
    assert len(apart) <= len(want) / 10
    for a, b in apart:
        numbers = [[float(x) for x in re.findall(r"-?[\d.]+", text)] for text in (a, b)]
        assert np.allclose(*numbers, atol=0.1001) and re.sub(r"[-\d.]", "", a) == re.sub(r"[-\d.]", "", b)


def test_names_survive_both_charsets(spark, tmp_path):
    # Made-up names with accents, quotes, separators, blanks, and a letter that Windows-1252 lacks.
    names = ["Núñez, José", 'Al "Slim" Ray', " Padded ", "O’Neil – Žan Šimon", "a\\b", "back\\", '"', ",", "Łukasz", None]
    rows = [(n, "Fast", 1, 94.04, None, None, "R") for n in names]
    pitchers = spark.createDataFrame(rows, "player_name string, pitch_class string, n_pitches long, avg_speed double, a double, b double, p_throws string")
    rows = [(n, "2B", 3, -0.01, 10.0, float("nan")) for n in names]
    runners = spark.createDataFrame(rows, "runner_full_name string, target_base string, n long, avg_lead_gained double, avg_first_move double, avg_at_release double")
    catchers = spark.createDataFrame([("Ña", "2B", 78.25, 1.999, 100.0)], "catcher_full_name string, base string, avg_throw_speed double, avg_exchange double, avg_accuracy double")
    back = pr.exported(spark, {"pitcher": pitchers, "catcher": catchers, "runner": runners}, str(tmp_path))
    found = {}
    for r in pr.cards(back).collect():
        found.setdefault(r.kind, {})[r.player] = r.card
    assert found["pitcher"] == {n: "100% usage | 94" for n in names}
    assert found["runner"] == {n if n != "Łukasz" else "?ukasz": "0 | 10 | NA" for n in names}
    assert found["catcher"]["Ña"] in ("78.2 | 2 | 100", "78.3 | 2 | 100")
    written = b"".join(p.read_bytes() for p in Path(tmp_path, "runner").glob("v*/*.csv"))
    assert "O’Neil – Žan Šimon".encode("cp1252") in written
