"""The player registry: one row for each player ever seen, filled season by season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.operators.dedup import pick_one
from keystone.plans.resumable import STATE_VERSION, input_version
from keystone.session import work_path
from keystone.sources.tables import read_table
from keystone.sources.typed import Field, TypedTable

PLAYER_FIELDS = (
    Field("player_id", "BIGINT", required=True),
    Field("player_name", "STRING", required=True),
    Field("team_id", "BIGINT"),
    Field("season", "INT"),
    Field("start_date", "DATE", required=True),
    Field("end_date", "DATE"),
    Field("is_current", "BOOLEAN", default=True, required=True),
)


def load_season(registry: TypedTable, lines: DataFrame, season: int) -> None:
    """Add the players of one season that the registry lacks, as their first game of it shows them.

    The load runs on 1 July after the season, which is the new rows' start date.
    """
    of_season = lines.where(F.col("season") == season)
    first = pick_one(of_season, ["player_id"], ["game_id", "team_id"], columns=["player_id", "player_name", "team_id", "season"])
    registry.insert_absent(first, season, {"start_date": dt.date(season + 1, 7, 1)})


def player_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every season of the box scores in turn and return the registry after the last one."""
    lines = read_table(spark, data_dir, "game_details")
    registry = TypedTable(work_path(spark, data_dir, "player_registry", STATE_VERSION, input_version(spark, f"{data_dir}/game_details.parquet")), PLAYER_FIELDS, ["player_id"])
    registry.create(spark)
    for row in lines.select("season").distinct().orderBy("season").collect():
        load_season(registry, lines, row.season)
    return registry.read(spark)


PLAYER_REGISTRY_LOAD_SQL = """
SELECT player_id, player_name, team_id, season, make_date(season + 1, 7, 1) AS start_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
FROM game_details QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season, game_id, team_id, player_name) = 1
"""
