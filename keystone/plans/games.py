"""Box-score analytics over ``game_details``: deduplication, grouping sets, top scorers,
rolling wins, scoring streaks, minutes played, player status labels and graph vertices/edges.

``game_details`` holds one line per (game, team, player); about 1.5% of lines are exact
copies, so every job first keeps one line per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.columns import (CLOCK_PATTERN_STRICT, clock_minutes,
                                        is_well_formed_clock)
from keystone.operators.dedup import drop_copies, pick_one
from keystone.operators.graph import to_edges, to_vertices
from keystone.operators.grouping import grouping_totals
from keystone.operators.ranking import top_k
from keystone.operators.windows import longest_streak, rolling_count, streaks
from keystone.session import work_path
from keystone.sources.sinks import publish
from keystone.sources.tables import NATURAL_KEYS, read_table

GAME_KEY = NATURAL_KEYS["game_details"]


def box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """game_details with one line per (game, team, player); copies are identical, any serves."""
    return drop_copies(read_table(spark, data_dir, "game_details"), GAME_KEY)


def dedup_box_scores(game_details: DataFrame) -> DataFrame:
    return drop_copies(game_details, GAME_KEY)


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated fact table and return it as stored (all 15 source columns)."""
    raw = read_table(spark, data_dir, "game_details")
    return publish(spark, dedup_box_scores(raw), work_path(spark, data_dir, "game_details_dedup"),
                   columns=raw.columns)


GAME_DETAILS_DEDUP_SQL = "SELECT DISTINCT * FROM game_details"

# ---------------------------------------------------------------- grouping sets and totals

def _points():
    return F.sum("pts").cast("bigint").alias("total_points")


def _point_sets(spark: SparkSession, data_dir: str, a: str, b: str) -> DataFrame:
    scores = box_scores(spark, data_dir)
    out = grouping_totals(scores, [[a], [b], [a, b]], [a, b], [_points()])
    return out.select(a, b, F.col("grouping_id").cast("bigint"), "total_points")


def points_player_team_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points by player, by team and by (player, team); grouping_id tells the sets apart."""
    return _point_sets(spark, data_dir, "player_id", "team_id")


def points_player_season_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points by player, by season and by (player, season)."""
    return _point_sets(spark, data_dir, "player_id", "season")


def points_name_id_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points by player name, by player id and by (name, id)."""
    return _point_sets(spark, data_dir, "player_name", "player_id")


def points_team_set_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team totals from a grouping-sets list naming the team set twice: each total appears twice."""
    scores = box_scores(spark, data_dir)
    out = grouping_totals(scores, [["team_id"], ["team_id"]], ["team_id"], [_points()], grouping_id=None)
    return out.select("team_id", "total_points")


def team_points_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total points per team over all games."""
    return box_scores(spark, data_dir).groupBy("team_id").agg(_points())


def _sets_sql(a: str, b: str) -> str:
    return f"""
SELECT {a}, {b}, GROUPING({a}, {b})::BIGINT AS grouping_id, SUM(pts)::BIGINT AS total_points
FROM (SELECT DISTINCT * FROM game_details)
GROUP BY GROUPING SETS (({a}), ({b}), ({a}, {b}))
"""


POINTS_PLAYER_TEAM_SETS_SQL = _sets_sql("player_id", "team_id")
POINTS_PLAYER_SEASON_SETS_SQL = _sets_sql("player_id", "season")
POINTS_NAME_ID_SETS_SQL = _sets_sql("player_name", "player_id")
POINTS_TEAM_SET_REPEATED_SQL = """
SELECT team_id, SUM(pts)::BIGINT AS total_points FROM (SELECT DISTINCT * FROM game_details) GROUP BY team_id
UNION ALL
SELECT team_id, SUM(pts)::BIGINT AS total_points FROM (SELECT DISTINCT * FROM game_details) GROUP BY team_id
"""
TEAM_POINTS_TOTAL_SQL = """
SELECT team_id, SUM(pts)::BIGINT AS total_points FROM (SELECT DISTINCT * FROM game_details) GROUP BY team_id
"""

# ---------------------------------------------------------------- top scorers and wins


def _top_pair(spark: SparkSession, data_dir: str, a: str, b: str) -> DataFrame:
    # Copies are identical rows, so the filter can run before deduplication and shrink the shuffle.
    scored = read_table(spark, data_dir, "game_details").where(F.col("pts").isNotNull())
    totals = dedup_box_scores(scored).groupBy(a, b).agg(_points())
    return top_k(totals, [F.col("total_points").desc(), F.col(a).asc(), F.col(b).asc()], 1, rank=None)


def top_scorer_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (player, team) pair with the most points; ties by smaller player, then team."""
    return _top_pair(spark, data_dir, "player_id", "team_id")


def top_scorer_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (player, season) pair with the most points; ties by smaller player, then season."""
    return _top_pair(spark, data_dir, "player_id", "season")


def team_games(game_details: DataFrame) -> DataFrame:
    """One row per (team, game) with ``won``; all lines of a team in a game agree on the result."""
    return (game_details.groupBy("team_id", "game_id")
            .agg(F.max(F.col("win_loss") == "W").alias("won")))


def top_team_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team with the most games won (each game once per team); ties by smaller team."""
    games = team_games(read_table(spark, data_dir, "game_details"))
    wins = games.where("won").groupBy("team_id").agg(F.count(F.lit(1)).alias("total_wins"))
    return top_k(wins, [F.col("total_wins").desc(), F.col("team_id").asc()], 1, rank=None)


def _top_pair_sql(a: str, b: str) -> str:
    return f"""
SELECT {a}, {b}, SUM(pts)::BIGINT AS total_points FROM (SELECT DISTINCT * FROM game_details)
WHERE pts IS NOT NULL GROUP BY {a}, {b} ORDER BY total_points DESC, {a}, {b} LIMIT 1
"""


TOP_SCORER_TEAM_SQL = _top_pair_sql("player_id", "team_id")
TOP_SCORER_SEASON_SQL = _top_pair_sql("player_id", "season")
TOP_TEAM_WINS_SQL = """
SELECT team_id, COUNT(DISTINCT game_id)::BIGINT AS total_wins FROM game_details
WHERE win_loss = 'W' GROUP BY team_id ORDER BY total_wins DESC, team_id LIMIT 1
"""

# ---------------------------------------------------------------- rolling windows


def rolling_90_game_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team game: wins among that game and the team's 89 games before it (games, not lines)."""
    games = team_games(read_table(spark, data_dir, "game_details"))
    out = rolling_count(games, ["team_id"], ["game_id"], F.col("won"), 90, "wins_in_90_games")
    return out.select("team_id", "game_id", "wins_in_90_games")


def best_90_game_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (team, game) ending the best 90-game stretch; ties by smaller team, then game."""
    rolled = rolling_90_game_wins(spark, data_dir)
    order = [F.col("wins_in_90_games").desc(), F.col("team_id").asc(), F.col("game_id").asc()]
    return top_k(rolled, order, 1, rank=None)


def rolling_high_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, over distinct (game, min) rows ordered by game then min text: entries above
    90 minutes among the current row and the 89 before it."""
    gd = read_table(spark, data_dir, "game_details")
    rows = (gd.where(F.col("min").rlike(CLOCK_PATTERN_STRICT))
            .select("team_id", "game_id", "min").distinct())
    out = rolling_count(rows, ["team_id"], ["game_id", "min"],
                        clock_minutes("min", CLOCK_PATTERN_STRICT) > 90, 90,
                        "high_performance_games_in_90")
    return out.select("team_id", "game_id", "min", "high_performance_games_in_90")


ROLLING_90_GAME_WINS_SQL = """
WITH g AS (SELECT team_id, game_id, MAX(CASE WHEN win_loss = 'W' THEN 1 ELSE 0 END) AS w
           FROM game_details GROUP BY team_id, game_id)
SELECT team_id, game_id, SUM(w) OVER (PARTITION BY team_id ORDER BY game_id
       ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)::BIGINT AS wins_in_90_games FROM g
"""
BEST_90_GAME_STRETCH_SQL = f"""
SELECT * FROM ({ROLLING_90_GAME_WINS_SQL}) ORDER BY wins_in_90_games DESC, team_id, game_id LIMIT 1
"""
ROLLING_HIGH_MINUTES_SQL = """
WITH d AS (SELECT DISTINCT team_id, game_id, min FROM game_details
           WHERE regexp_full_match(min, '[0-9]{2}:[0-9]{2}'))
SELECT team_id, game_id, min,
       SUM(CASE WHEN CAST(split_part(min, ':', 1) AS DOUBLE) + CAST(split_part(min, ':', 2) AS DOUBLE) / 60 > 90
           THEN 1 ELSE 0 END) OVER (PARTITION BY team_id ORDER BY game_id, min
           ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)::BIGINT AS high_performance_games_in_90
FROM d
"""

# ---------------------------------------------------------------- scoring streaks


def player_games(game_details: DataFrame) -> DataFrame:
    """One row per (player, game): the line with the smaller team_id when a player has two."""
    return pick_one(dedup_box_scores(game_details), ["player_id", "game_id"], ["team_id"],
                    columns=["player_id", "game_id", "team_id", "pts"])


def scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player's runs of consecutive games with more than 10 points."""
    games = player_games(read_table(spark, data_dir, "game_details"))
    out = streaks(games, ["player_id"], ["game_id"], F.col("pts") > 10)
    return out.select("player_id", "game_id", "pts", "streak_number", "streak_length")


def longest_scoring_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's longest run of consecutive games above 10 points; 0 when none."""
    games = player_games(read_table(spark, data_dir, "game_details"))
    return longest_streak(games, ["player_id"], ["game_id"], F.col("pts") > 10)


_PLAYER_GAMES_SQL = """
SELECT player_id, game_id, arg_min_null(pts, team_id) AS pts
FROM (SELECT DISTINCT * FROM game_details) GROUP BY player_id, game_id
"""
SCORING_STREAKS_SQL = f"""
WITH g AS ({_PLAYER_GAMES_SQL}),
f AS (SELECT *, COALESCE(pts > 10, FALSE) AS hit,
             ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY game_id) AS rn FROM g),
h AS (SELECT *, rn - ROW_NUMBER() OVER (PARTITION BY player_id, hit ORDER BY game_id) AS island FROM f),
runs AS (SELECT player_id, island, COUNT(*) AS len, MIN(game_id) AS first_game FROM h WHERE hit
         GROUP BY player_id, island),
numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY first_game) AS num FROM runs)
SELECT h.player_id, h.game_id, h.pts, CAST(n.num AS INTEGER) AS streak_number,
       CAST(n.len AS INTEGER) AS streak_length
FROM h LEFT JOIN numbered n ON h.hit AND n.player_id = h.player_id AND n.island = h.island
"""
LONGEST_SCORING_STREAK_SQL = f"""
SELECT player_id, CAST(COALESCE(MAX(streak_length), 0) AS INTEGER) AS longest_streak
FROM ({SCORING_STREAKS_SQL}) GROUP BY player_id
"""

# ---------------------------------------------------------------- minutes played


def longest_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text maximum of ``min`` and the longest real duration (ties by smaller text)."""
    gd = read_table(spark, data_dir, "game_details").select("min")
    dur = clock_minutes("min")
    best = F.min(F.when(dur.isNotNull(), F.struct((-dur).alias("neg"), F.col("min").alias("text"))))
    agg = gd.agg(F.max("min").alias("max_min_text"), best.alias("_best"))
    return agg.select("max_min_text", F.col("_best.text").alias("longest_min"),
                      (-F.col("_best.neg")).alias("longest_minutes"))


def minutes_played_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal minutes per box-score line, and whether its text is well formed."""
    scores = box_scores(spark, data_dir)
    return scores.select("game_id", "team_id", "player_id", "min",
                         clock_minutes("min").alias("minutes"),
                         is_well_formed_clock("min").alias("well_formed"))


_DURATION_SQL = """CASE WHEN regexp_full_match(min, '[0-9]{1,2}:[0-9]{2}')
  THEN CAST(split_part(min, ':', 1) AS DOUBLE) + CAST(split_part(min, ':', 2) AS DOUBLE) / 60 END"""
LONGEST_MINUTES_SQL = f"""
WITH d AS (SELECT min, {_DURATION_SQL} AS dur FROM game_details)
SELECT (SELECT MAX(min) FROM d) AS max_min_text,
       (SELECT min FROM d WHERE dur IS NOT NULL ORDER BY dur DESC, min LIMIT 1) AS longest_min,
       (SELECT MAX(dur) FROM d) AS longest_minutes
"""
MINUTES_PLAYED_DECIMAL_SQL = f"""
SELECT game_id, team_id, player_id, min, {_DURATION_SQL} AS minutes,
       COALESCE(regexp_full_match(min, '[0-9]{{2}}:[0-9]{{2}}'), FALSE) AS well_formed
FROM (SELECT DISTINCT * FROM game_details)
"""

# ---------------------------------------------------------------- player status


def _players_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_table(spark, data_dir, "game_details").select("player_name").distinct()
    scd = read_table(spark, data_dir, "players_scd").select("player_name", "start_season", "end_season")
    return names.join(scd, "player_name", "left")


def player_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each history row from its start and end season (first rule set)."""
    s, e = F.col("start_season"), F.col("end_season")
    status = (F.when(s.isNotNull() & e.isNull(), "New")
              .when(s.isNull() & e.isNotNull(), "Stayed Retired")
              .when(s.isNotNull() & e.isNotNull() & (s > e), "Returned from Retirement")
              .when(s.isNotNull() & e.isNotNull(), "Retired")
              .otherwise("Continued Playing"))
    rows = _players_with_history(spark, data_dir)
    return rows.select("player_name", "start_season", "end_season", status.alias("player_status"))


def player_status_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each history row from its start and end season (second rule set)."""
    s, e = F.col("start_season"), F.col("end_season")
    status = (F.when(s.isNotNull() & e.isNull(), "New")
              .when(s.isNull() & e.isNotNull(), "Retired")
              .when(s.isNotNull() & e.isNotNull(), "Returned from Retirement")
              .otherwise("Stayed Retired"))
    rows = _players_with_history(spark, data_dir)
    return rows.select("player_name", "start_season", "end_season", status.alias("player_status"))


_STATUS_BASE_SQL = """
SELECT n.player_name, s.start_season, s.end_season FROM (SELECT DISTINCT player_name FROM game_details) n
LEFT JOIN players_scd s ON s.player_name = n.player_name
"""
PLAYER_STATUS_SQL = f"""
SELECT *, CASE WHEN start_season IS NOT NULL AND end_season IS NULL THEN 'New'
  WHEN start_season IS NULL AND end_season IS NOT NULL THEN 'Stayed Retired'
  WHEN start_season > end_season THEN 'Returned from Retirement'
  WHEN start_season IS NOT NULL AND end_season IS NOT NULL THEN 'Retired'
  ELSE 'Continued Playing' END AS player_status FROM ({_STATUS_BASE_SQL})
"""
PLAYER_STATUS_VARIANT_SQL = f"""
SELECT *, CASE WHEN start_season IS NOT NULL AND end_season IS NULL THEN 'New'
  WHEN start_season IS NULL AND end_season IS NOT NULL THEN 'Retired'
  WHEN start_season IS NOT NULL AND end_season IS NOT NULL THEN 'Returned from Retirement'
  ELSE 'Stayed Retired' END AS player_status FROM ({_STATUS_BASE_SQL})
"""

# ---------------------------------------------------------------- graph


def team_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'team' vertex per team_id from the row with the greatest nickname, then arena;
    the vertex table is overwritten and returned as stored."""
    teams = read_table(spark, data_dir, "teams")
    one = pick_one(teams, ["team_id"], ["nickname", "arena"], take="max")
    vertices = to_vertices(one, "team_id", "team", {
        "abbreviation": "abbreviation", "nickname": "nickname", "city": "city",
        "arena": "arena", "year_founded": "yearfounded"})
    return publish(spark, vertices, work_path(spark, data_dir, "team_vertices"))


def player_game_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """'plays_in' edges from each player to each game, with points, team, start position and
    minutes; the line with the smaller team_id when a player has two in one game."""
    scores = box_scores(spark, data_dir)
    one = pick_one(scores, ["player_id", "game_id"], ["team_id"],
                   columns=["player_id", "game_id", "team_id", "pts", "start_position", "min"])
    return to_edges(one, "player_id", "player", "game_id", "game", "plays_in", {
        "pts": "pts", "team_id": "team_id", "start_position": "start_position", "min": "min"})


TEAM_VERTICES_SQL = """
SELECT team_id AS identifier, 'team' AS type,
  MAP {'abbreviation': abbreviation, 'nickname': nickname, 'city': city, 'arena': arena,
       'year_founded': CAST(yearfounded AS VARCHAR)} AS properties
FROM teams QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY nickname DESC, arena DESC,
                                      abbreviation DESC, city DESC, yearfounded DESC) = 1
"""
PLAYER_GAME_EDGES_SQL = """
SELECT player_id AS subject_identifier, 'player' AS subject_type, game_id AS object_identifier, 'game' AS object_type,
  'plays_in' AS edge_type,
  MAP {'pts': CAST(pts AS VARCHAR), 'team_id': CAST(team_id AS VARCHAR), 'start_position': start_position,
       'min': min} AS properties
FROM (SELECT DISTINCT * FROM game_details)
QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY team_id) = 1
"""


def player_pair_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's weighted degree in the teammate and opponent graph, without building pairs.

    For every game a player has a line in, teammates are the other players with a line for the
    same team and opponents the players of the other teams; summing over games gives, per
    player and edge type, the total games shared over all partners (the sum of the pair
    edges' game counts). Lines are counted from per-(game, team) and per-game aggregates joined
    back, so the work stays linear in the number of lines even for a very large game.
    """
    lines = player_games(read_table(spark, data_dir, "game_details")).select("player_id", "game_id", "team_id")
    per_team = lines.groupBy("game_id", "team_id").agg(F.count(F.lit(1)).alias("_team_lines"))
    per_game = lines.groupBy("game_id").agg(F.count(F.lit(1)).alias("_game_lines"))
    joined = lines.join(per_team, ["game_id", "team_id"]).join(per_game, "game_id")
    degrees = joined.groupBy("player_id").agg(
        F.sum(F.col("_team_lines") - 1).cast("bigint").alias("shares_team"),
        F.sum(F.col("_game_lines") - F.col("_team_lines")).cast("bigint").alias("plays_against"),
        F.count(F.lit(1)).alias("games"))
    return degrees.select("player_id", "games", "shares_team", "plays_against")


PLAYER_PAIR_DEGREES_SQL = """
WITH l AS (SELECT player_id, game_id, MIN(team_id) AS team_id FROM (SELECT DISTINCT * FROM game_details)
           GROUP BY player_id, game_id),
p AS (SELECT a.player_id AS s, b.player_id AS o, a.team_id = b.team_id AS same
      FROM l a JOIN l b ON a.game_id = b.game_id AND a.player_id <> b.player_id)
SELECT l.player_id, COUNT(*) AS games,
       (SELECT COUNT(*) FROM p WHERE p.s = l.player_id AND p.same) AS shares_team,
       (SELECT COUNT(*) FROM p WHERE p.s = l.player_id AND NOT p.same) AS plays_against
FROM l GROUP BY l.player_id
"""
