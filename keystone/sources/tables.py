"""Declared schemas of the raw tables and the readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keystone.session import ensure_utc

# Documented column names and types of the twelve raw tables.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "web_events": [
        ("event_id", "BIGINT"),
        ("user_id", "BIGINT"),
        ("device_id", "BIGINT"),
        ("ip", "STRING"),
        ("host", "STRING"),
        ("url", "STRING"),
        ("referrer", "STRING"),
        ("event_type", "STRING"),
        ("event_time", "TIMESTAMP"),
        ("received_at", "TIMESTAMP"),
    ],
    "devices": [
        ("device_id", "BIGINT"),
        ("browser_type", "STRING"),
        ("browser_version_major", "INT"),
        ("os_type", "STRING"),
        ("device_type", "STRING"),
    ],
    "game_details": [
        ("game_id", "BIGINT"),
        ("team_id", "BIGINT"),
        ("team_abbreviation", "STRING"),
        ("team_city", "STRING"),
        ("player_id", "BIGINT"),
        ("player_name", "STRING"),
        ("season", "INT"),
        ("game_date", "DATE"),
        ("win_loss", "STRING"),
        ("start_position", "STRING"),
        ("comment", "STRING"),
        ("min", "STRING"),
        ("pts", "INT"),
        ("reb", "INT"),
        ("ast", "INT"),
    ],
    "teams": [
        ("team_id", "BIGINT"),
        ("abbreviation", "STRING"),
        ("nickname", "STRING"),
        ("city", "STRING"),
        ("arena", "STRING"),
        ("yearfounded", "BIGINT"),
    ],
    "players_scd": [
        ("player_name", "STRING"),
        ("scoring_class", "STRING"),
        ("is_active", "BOOLEAN"),
        ("start_season", "INT"),
        ("end_season", "INT"),
    ],
    "actor_films": [
        ("actor", "STRING"),
        ("actorid", "STRING"),
        ("film", "STRING"),
        ("year", "INT"),
        ("votes", "INT"),
        ("rating", "FLOAT"),
        ("filmid", "STRING"),
    ],
    "matches": [
        ("match_id", "STRING"),
        ("mapid", "STRING"),
        ("is_team_game", "BOOLEAN"),
        ("playlist_id", "STRING"),
        ("completion_date", "TIMESTAMP"),
    ],
    "match_details": [
        ("match_id", "STRING"),
        ("player_gamertag", "STRING"),
        ("spartan_rank", "INT"),
        ("player_total_kills", "INT"),
        ("player_total_deaths", "INT"),
        ("player_total_assists", "INT"),
        ("did_win", "INT"),
    ],
    "medals_matches_players": [
        ("match_id", "STRING"),
        ("player_gamertag", "STRING"),
        ("medal_id", "BIGINT"),
        ("count", "INT"),
    ],
    "medals": [
        ("medal_id", "BIGINT"),
        ("name", "STRING"),
        ("classification", "STRING"),
        ("difficulty", "INT"),
        ("description", "STRING"),
    ],
    "subscriptions": [
        ("account_id", "BIGINT"),
        ("month", "DATE"),
        ("plan", "STRING"),
        ("seats", "INT"),
        ("revenue", "DECIMAL(18,2)"),
    ],
    "expenses": [
        ("expense_id", "BIGINT"),
        ("booked_on", "DATE"),
        ("team", "STRING"),
        ("category", "STRING"),
        ("amount", "DECIMAL(18,2)"),
        ("description", "STRING"),
    ],
}

# The same schemas as DDL strings.
TABLE_SCHEMAS: dict[str, str] = {
    t: ", ".join(f"{c} {ty}" for c, ty in cols) for t, cols in TABLE_COLUMNS.items()
}

# Natural keys of the raw tables; repeated keys are redelivered or copied rows.
NATURAL_KEYS: dict[str, list[str]] = {
    "web_events": ["event_id"],
    "devices": ["device_id"],
    "game_details": ["game_id", "team_id", "player_id"],
    "teams": ["team_id"],
    "actor_films": ["actorid", "filmid"],
    "matches": ["match_id"],
    "match_details": ["match_id", "player_gamertag"],
    "medals_matches_players": ["match_id", "player_gamertag", "medal_id"],
    "medals": ["medal_id"],
    "subscriptions": ["account_id", "month"],
    "expenses": ["expense_id"],
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one raw table from ``data_dir``; with ``declared`` the documented schema is applied."""
    ensure_utc(spark)
    reader = spark.read
    if declared and name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with whatever schema its files carry (for checks of the schema itself)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read CSV files with a header; types are inferred only when no schema is given."""
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)
