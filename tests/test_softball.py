import pytest

from fieldbook.functions.names import spelling_key


def test_spellings_of_one_player_count_together(spark):
    # Made-up names; the third spelling writes its accent as a mark of its own.
    names = ["Zoë  Núñez", "ZOE NUNEZ", "Zoë Nuñez", "zoe nunez ", "Zoe Nunes"]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "name string").select(spelling_key("name")).collect()]
    assert keys[:4] == ["ZOENUNEZ"] * 4 and keys[4] != keys[0]
