"""The player registry keeps its first rows, refuses NULLs and doesn't change when a load is repeated."""

import datetime as dt

import pytest

from keystone.plans.registry import PLAYER_FIELDS, load_season
from keystone.sources.typed import Field, TypedTable

LINES = "player_id long, player_name string, team_id long, season int, game_id long"


def rows_of(registry, spark):
    return sorted(tuple(r) for r in registry.read(spark).collect())


def test_loads_add_new_players_only(spark, tmp_path):
    lines = spark.createDataFrame([  # made-up box-score lines
        (1, "Ana", 10, 2003, 5), (1, "Ana B.", 11, 2003, 4), (1, "Ana B.", 9, 2003, 4), (2, "Bo", 10, 2003, 4), (2, "Bo", 10, 2003, 4),
        (1, "Ana C.", 12, 2004, 9), (3, "Cy", 12, 2004, 8), (4, "Di", 12, 2005, 20)], LINES)
    registry = TypedTable(str(tmp_path / "players"), PLAYER_FIELDS, ["player_id"])
    registry.create(spark)
    assert rows_of(registry, spark) == []
    for season in (2003, 2004, 2005):
        load_season(registry, lines, season)
    start = {s: dt.date(s + 1, 7, 1) for s in (2003, 2004, 2005)}
    expected = [(1, "Ana B.", 9, 2003, start[2003], None, True), (2, "Bo", 10, 2003, start[2003], None, True),
                (3, "Cy", 12, 2004, start[2004], None, True), (4, "Di", 12, 2005, start[2005], None, True)]
    assert rows_of(registry, spark) == expected
    registry.create(spark)
    for season in (2004, 2003, 2005):
        load_season(registry, lines, season)
        assert rows_of(registry, spark) == expected
    late = lines.union(spark.createDataFrame([(4, "Di, earlier", 1, 2003, 1), (5, "Ed", 1, 2003, 1)], LINES))
    load_season(registry, late, 2003)  # lines that came late: rows of later seasons still win
    assert rows_of(registry, spark) == sorted([*expected, (5, "Ed", 1, 2003, start[2003], None, True)])


@pytest.mark.parametrize("bad", [(None, "Ana", 1, 2003, 1), (9, None, 1, 2003, 1)])
def test_a_null_in_a_required_column_stops_the_load(spark, tmp_path, bad):
    registry = TypedTable(str(tmp_path / "players"), PLAYER_FIELDS, ["player_id"])
    registry.create(spark)
    load_season(registry, spark.createDataFrame([(1, "Ana", 10, 2003, 5)], LINES), 2003)
    before = rows_of(registry, spark)
    with pytest.raises(Exception, match="is required"):
        load_season(registry, spark.createDataFrame([bad, (8, "Flo", 1, 2004, 1)], LINES.replace("2003", "2004")).selectExpr("player_id", "player_name", "team_id", "2004 season", "game_id"), 2004)
    assert rows_of(registry, spark) == before


def test_types_defaults_and_unknown_columns(spark, tmp_path):
    films = "ARRAY<STRUCT<film: STRING, year: INT>>"
    table = TypedTable(str(tmp_path / "t"), [Field("id", "INT", required=True), Field("films", films), Field("grade", "STRING", default="new")], ["id"])
    table.create(spark)
    table.insert_absent(spark.createDataFrame([("7",)], "id string"), 1)
    assert rows_of(table, spark) == [(7, None, "new")] and table.read(spark).dtypes[1][1] == "array<struct<film:string,year:int>>"
    with pytest.raises(ValueError):
        table.insert_absent(spark.createDataFrame([(1, 2)], "id int, other int"), 2)
