"""Multiplayer match analytics: bucketed match tables and co-bucketed joins, enriched medal
awards, leaderboards and Parquet layouts sorted for compression.

``matches`` has one row per match; ``match_details`` one per (match, player) and
``medals_matches_players`` one per (match, player, medal), both with copies. ``medals`` is a
fixed 150-row dimension, so it is broadcast by hint; every other join is left to the
planner (adaptive execution broadcasts at run time only what proves small).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.columns import utc_day
from keystone.operators.dedup import drop_copies
from keystone.operators.ranking import rank_rows, top_k
from keystone.plans.resumable import input_version
from keystone.session import reliable_checkpoint, shared_dir, work_path
from keystone.sources.sinks import write_bucketed, write_sorted
from keystone.sources.tables import NATURAL_KEYS, read_table

BUCKETS = 16
BUCKET_KEY = "match_id"
BUCKETED_TABLES = {
    "bucketed_matches": "matches",
    "bucketed_match_details": "match_details",
    "bucketed_medals_matches_players": "medals_matches_players",
}


def _database(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """A catalog database for one input folder, as its files are now, and the shared folder holding its tables.

    Tables are external (their files live at an explicit path), so a later session with an
    empty catalog can overwrite them in place.
    """
    sources = [f"{data_dir}/{source}.parquet" for source in BUCKETED_TABLES.values()]
    tag = f"{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:10]}_{input_version(spark, *sources)}"
    name = f"keystone_{tag}"
    location = f"{shared_dir(spark)}/keystone/{tag}/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name, location


def load_bucketed_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write the three match tables, read with their declared schemas, hashed into 16 buckets
    on match_id; matches is also partitioned by UTC day of completion. Reruns overwrite.
    Returns {table name: qualified catalog name}."""
    db, location = _database(spark, data_dir)
    written = {}
    for table, source in BUCKETED_TABLES.items():
        df = read_table(spark, data_dir, source, declared=True)
        partition_by = []
        if source == "matches":
            df, partition_by = df.withColumn("completion_day", utc_day("completion_date")), ["completion_day"]
        qualified = f"{db}.{table}"
        write_bucketed(df, qualified, BUCKET_KEY, BUCKETS, path=f"{location}/{table}", partition_by=partition_by)
        written[table] = qualified
    return written


def bucketed_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The bucketed tables of ``data_dir``, loading them first if this session has none."""
    db, _ = _database(spark, data_dir)
    names = {t: f"{db}.{t}" for t in BUCKETED_TABLES}
    if all(spark.catalog.tableExists(q) for q in names.values()):
        return names
    return load_bucketed_tables(spark, data_dir)


def match_tables_bucketed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tables into 16-bucket tables; one row per table with the rows and match
    ids written, counted in the stored tables."""
    counts = None
    for table, stored in load_bucketed_tables(spark, data_dir).items():
        one = spark.table(stored).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(BUCKET_KEY).alias("match_ids"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def bucketed_match_join_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches completed on the first completion day joined to their player details, reading
    both sides from the co-bucketed tables: the join needs no shuffle, and only that day's
    partition of matches is read."""
    names = bucketed_tables(spark, data_dir)
    matches = spark.table(names["bucketed_matches"])
    day = matches.agg(F.min("completion_day")).first()[0]
    m = matches.where(F.col("completion_day") == F.lit(day))
    d = spark.table(names["bucketed_match_details"])
    return m.join(d, BUCKET_KEY).select(
        "match_id", "mapid", "playlist_id", "is_team_game", "completion_date",
        "player_gamertag", "player_total_kills", "player_total_deaths")


MATCH_TABLES_BUCKETED_LOAD_SQL = """
SELECT 'bucketed_matches' AS table_name, COUNT(*) AS row_count, COUNT(DISTINCT match_id) AS match_ids FROM matches
UNION ALL SELECT 'bucketed_match_details', COUNT(*), COUNT(DISTINCT match_id) FROM match_details
UNION ALL SELECT 'bucketed_medals_matches_players', COUNT(*), COUNT(DISTINCT match_id) FROM medals_matches_players
"""
BUCKETED_MATCH_JOIN_DAY_SQL = """
SELECT m.match_id, m.mapid, m.playlist_id, m.is_team_game, m.completion_date, d.player_gamertag,
       d.player_total_kills, d.player_total_deaths
FROM matches m JOIN match_details d ON d.match_id = m.match_id
WHERE CAST(m.completion_date AS DATE) = (SELECT CAST(MIN(completion_date) AS DATE) FROM matches)
"""

# ---------------------------------------------------------------- enriched awards


def enrich_awards(awards: DataFrame, matches: DataFrame, medals: DataFrame) -> DataFrame:
    """Awards with their match's map, playlist and time and the medal's name and class;
    awards of unknown matches or medals drop out."""
    m = matches.select("match_id", "mapid", "playlist_id", "completion_date")
    md = F.broadcast(medals.select("medal_id", F.col("name").alias("medal_name"), "classification"))
    return awards.join(md, "medal_id").join(m, "match_id").select(
        "match_id", "player_gamertag", "medal_id", "count", "mapid", "playlist_id", "completion_date",
        "medal_name", "classification")


def match_medal_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every medal award (repeats kept) enriched with match and medal attributes."""
    return enrich_awards(read_table(spark, data_dir, "medals_matches_players"),
                         read_table(spark, data_dir, "matches"), read_table(spark, data_dir, "medals"))


MATCH_MEDAL_AWARDS_SQL = """
SELECT a.match_id, a.player_gamertag, a.medal_id, a.count, m.mapid, m.playlist_id, m.completion_date,
       md.name AS medal_name, md.classification
FROM medals_matches_players a JOIN matches m ON m.match_id = a.match_id JOIN medals md ON md.medal_id = a.medal_id
"""

# ---------------------------------------------------------------- leaderboards


def top_players_avg_kills(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` players with the highest mean kills per match (ties by gamertag)."""
    details = drop_copies(read_table(spark, data_dir, "match_details"), NATURAL_KEYS["match_details"])
    per_player = (details.where(F.col("player_total_kills").isNotNull()).groupBy("player_gamertag")
                  .agg(F.avg("player_total_kills").alias("avg_kills"), F.count(F.lit(1)).alias("matches")))
    best = top_k(per_player, [F.col("avg_kills").desc(), F.col("player_gamertag").asc()], k)
    return best.select("rank", "player_gamertag", "avg_kills", "matches")


def _top_count(spark: SparkSession, data_dir: str, column: str, k: int) -> DataFrame:
    matches = read_table(spark, data_dir, "matches").where(F.col(column).isNotNull())
    counts = matches.groupBy(column).agg(F.count_distinct("match_id").alias("matches"))
    best = top_k(counts, [F.col("matches").desc(), F.col(column).asc()], k)
    return best.select("rank", column, "matches")


def top_playlists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` playlists with the most matches (ties by playlist id)."""
    return _top_count(spark, data_dir, "playlist_id", k)


def top_maps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` maps with the most matches (ties by map id); matches without a map excluded."""
    return _top_count(spark, data_dir, "mapid", k)


def medal_class_by_map(spark: SparkSession, data_dir: str, classification: str = "KillingSpree") -> DataFrame:
    """All maps ranked by awards of medals of one class (awards, then medals earned)."""
    awards = drop_copies(read_table(spark, data_dir, "medals_matches_players"),
                         NATURAL_KEYS["medals_matches_players"])
    medals = read_table(spark, data_dir, "medals").where(F.col("classification") == classification)
    enriched = enrich_awards(awards, read_table(spark, data_dir, "matches"), medals)
    per_map = (enriched.where(F.col("mapid").isNotNull()).groupBy("mapid")
               .agg(F.count(F.lit(1)).alias("awards"), F.sum("count").cast("bigint").alias("medals_earned")))
    ranked = rank_rows(per_map, [F.col("awards").desc(), F.col("mapid").asc()])
    return ranked.select("rank", "mapid", "awards", "medals_earned")


TOP_PLAYERS_AVG_KILLS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_kills DESC, player_gamertag) AS INTEGER) AS rank, * FROM (
  SELECT player_gamertag, AVG(player_total_kills) AS avg_kills, COUNT(*) AS matches
  FROM (SELECT DISTINCT * FROM match_details) WHERE player_total_kills IS NOT NULL GROUP BY 1)
ORDER BY avg_kills DESC, player_gamertag LIMIT 10
"""
TOP_PLAYLISTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY matches DESC, playlist_id) AS INTEGER) AS rank, * FROM (
  SELECT playlist_id, COUNT(DISTINCT match_id) AS matches FROM matches GROUP BY 1)
ORDER BY matches DESC, playlist_id LIMIT 10
"""
TOP_MAPS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY matches DESC, mapid) AS INTEGER) AS rank, * FROM (
  SELECT mapid, COUNT(DISTINCT match_id) AS matches FROM matches WHERE mapid IS NOT NULL GROUP BY 1)
ORDER BY matches DESC, mapid LIMIT 10
"""
MEDAL_CLASS_BY_MAP_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY awards DESC, mapid) AS INTEGER) AS rank, * FROM (
  SELECT m.mapid, COUNT(*) AS awards, SUM(a.count)::BIGINT AS medals_earned
  FROM (SELECT DISTINCT * FROM medals_matches_players) a JOIN medals md ON md.medal_id = a.medal_id
  JOIN matches m ON m.match_id = a.match_id
  WHERE md.classification = 'KillingSpree' AND m.mapid IS NOT NULL GROUP BY 1)
"""

# ---------------------------------------------------------------- sorted layouts

# Sort orders compared for file size: layout name -> columns sorted within each file.
LAYOUTS = {
    "playlist": ["playlist_id"],
    "map": ["mapid"],
    "date_match": ["completion_date", "match_id"],
    "player": ["player_gamertag"],
}


def files_size(spark: SparkSession, path: str) -> int:
    """Total bytes of the Parquet data files under ``path``, from file-system metadata."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True)
        total = 0
        while files.hasNext():
            status = files.next()
            if status.getPath().getName().endswith(".parquet"):
                total += status.getLen()
        return int(total)
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "true").load(path))
    return int(listing.agg(F.sum("length")).first()[0] or 0)


def sorted_match_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched awards four times, each sorted within files by its own columns;
    one row per copy with the rows and bytes written."""
    # Computed once and checkpointed to the shared folder; the four writes read the checkpoint.
    awards = reliable_checkpoint(match_medal_awards(spark, data_dir))
    out = None
    for layout, columns in LAYOUTS.items():
        path = work_path(spark, data_dir, "sorted_match_layouts", layout)
        write_sorted(awards, path, columns)
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layout).alias("layout"), "row_count", F.lit(files_size(spark, path)).cast("bigint").alias("bytes"))
        out = one if out is None else out.unionByName(one)
    return out
