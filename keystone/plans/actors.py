"""The actor dimension: a cumulative table of each actor's distinct films with a quality class
and an activity flag, grown year by year, and its type-2 history.

``actor_films`` has one row per (actor, film) with copies. Ratings are floats with one decimal;
they are read as decimal(4,1), so a mean of exactly 7.0 is not "above 7".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.operators.dedup import drop_copies
from keystone.operators.dimensions import classify_mean, insert_if_absent, sort_records, update_from
from keystone.operators.scd import changed, runs_from_snapshots, scd2_merge
from keystone.plans.resumable import input_version, run_steps
from keystone.session import work_path
from keystone.sources.sinks import publish
from keystone.sources.tables import NATURAL_KEYS, read_table

FIRST_YEAR = 1990
LAST_YEAR = 2022
# Mean-rating classes, checked in order: the first bound the mean exceeds wins.
QUALITY_CLASSES = [("star", 8.0), ("good", 7.0), ("average", 6.0)]
DEFAULT_CLASS = "bad"
RECORD_ORDER = ["filmid", "film"]
DIMENSION_COLUMNS = ["actorid", "actor", "films", "year", "quality_class", "is_active"]
HISTORY_COLUMNS = ["actorid", "actor", "quality_class", "is_active", "start_date", "end_date", "is_current"]


def films_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (actorid, filmid); repeated rows are copies."""
    return drop_copies(read_table(spark, data_dir, "actor_films"), NATURAL_KEYS["actor_films"])


def film_record(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ["film", "votes", "rating", "filmid"]])


def quality_class(films: str | Column) -> Column:
    arr = F.col(films) if isinstance(films, str) else films
    return classify_mean(F.transform(arr, lambda f: f["rating"]), QUALITY_CLASSES, DEFAULT_CLASS)


def actor_dimension(films: DataFrame, as_of_year: int) -> DataFrame:
    """One row per actor with a film up to ``as_of_year``: distinct film records sorted by
    (filmid, film), latest film year, quality class and whether they filmed in that year."""
    upto = films.where(F.col("year") <= as_of_year)
    per_actor = upto.groupBy("actorid").agg(
        F.min("actor").alias("actor"), F.collect_set(film_record()).alias("_films"),
        F.max("year").alias("year"), F.max(F.col("year") == as_of_year).alias("is_active"))
    return per_actor.select(
        "actorid", "actor", sort_records("_films", RECORD_ORDER).alias("films"), "year",
        quality_class("_films").alias("quality_class"), "is_active")


def actor_cumulative_dimension(spark: SparkSession, data_dir: str, as_of_year: int = LAST_YEAR) -> DataFrame:
    """Build the actor dimension as of ``as_of_year`` and store it as the actor table."""
    dim = actor_dimension(films_once(spark, data_dir), as_of_year)
    return publish(spark, dim, work_path(spark, data_dir, "actor", f"as_of={as_of_year}"), columns=DIMENSION_COLUMNS)


# ---------------------------------------------------------------- yearly cumulation


def cumulate_years(previous: DataFrame | None, films: DataFrame, first: int, last: int) -> DataFrame:
    """Dimension rows for every year in [first, last] from the rows of ``first - 1``.

    Equal to stepping one year at a time: the films of year Y are last year's films plus the
    year's distinct records; year is the latest film year; is_active means a film in Y.
    """
    recs = films.where((F.col("year") >= first) & (F.col("year") <= last))
    fresh = recs.groupBy("actorid").agg(
        F.collect_set(F.struct("year", "actor", film_record().alias("rec"))).alias("_new"))
    if previous is not None:
        prev = previous.select("actorid", F.col("actor").alias("_p_actor"), F.col("films").alias("_p_films"),
                               F.col("year").alias("_p_year"))
        j = prev.join(fresh, "actorid", "full")
    else:
        j = fresh.select("actorid", F.lit(None).cast("string").alias("_p_actor"),
                         F.lit(None).cast("array<struct<film:string,votes:int,rating:float,filmid:string>>")
                         .alias("_p_films"), F.lit(None).cast("int").alias("_p_year"), "_new")
    empty_new = F.array().cast("array<struct<year:int,actor:string,rec:struct<film:string,votes:int,rating:float,filmid:string>>>")
    new = F.coalesce(F.col("_new"), empty_new)
    start = F.when(F.col("_p_films").isNotNull(), F.lit(first)).otherwise(
        F.array_min(F.transform(new, lambda r: r["year"])))
    rows = j.withColumn("_new", new).withColumn("as_of_year", F.explode(F.sequence(start, F.lit(last))))
    seen = F.filter(F.col("_new"), lambda r: r["year"] <= F.col("as_of_year"))
    empty_films = F.array().cast("array<struct<film:string,votes:int,rating:float,filmid:string>>")
    films_y = F.array_union(F.coalesce(F.col("_p_films"), empty_films), F.transform(seen, lambda r: r["rec"]))
    rows = rows.withColumn("_films", films_y).withColumn("_seen", seen)
    actor = F.least(F.col("_p_actor"), F.array_min(F.transform(F.col("_seen"), lambda r: r["actor"])))
    year = F.greatest(F.col("_p_year"), F.array_max(F.transform(F.col("_seen"), lambda r: r["year"])))
    active = F.exists(F.col("_seen"), lambda r: r["year"] == F.col("as_of_year"))
    return rows.select(
        F.col("as_of_year").cast("int"), "actorid", actor.alias("actor"),
        sort_records("_films", RECORD_ORDER).alias("films"), year.cast("int").alias("year"),
        quality_class("_films").alias("quality_class"), active.alias("is_active"))


def actor_yearly_cumulation(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR,
                            chunk_years: int = 17) -> DataFrame:
    """Grow the dimension one year at a time from ``first`` to ``last``, one stored partition
    per year; after a stop the run resumes after the last complete chunk of years."""
    films = films_once(spark, data_dir)
    path = work_path(spark, data_dir, "actor_yearly", input_version(spark, f"{data_dir}/actor_films.parquet"), f"{first}_{last}")

    def compute(previous, a, b):
        return cumulate_years(previous, films, a, b)

    stored = run_steps(spark, path, list(range(first, last + 1)), chunk_years, "as_of_year", compute, step_type="int")
    return stored.select(F.col("as_of_year").cast("int"), *DIMENSION_COLUMNS)


# ---------------------------------------------------------------- type-2 history


def yearly_snapshots(films: DataFrame, first: int, last: int) -> DataFrame:
    """(actorid, actor, year, quality_class, is_active) for every year from the actor's first
    film (not before ``first``) through ``last``, from per-(actor, year) rating sums: each
    actor carries one small array of its film years, so no join or per-actor window is needed."""
    per_year = films.where(F.col("year") <= last).groupBy("actorid", "year").agg(
        F.sum(F.col("rating").cast("decimal(4,1)")).cast("decimal(38,1)").alias("s"),
        F.count("rating").alias("n"), F.min("actor").alias("name"))
    per_actor = per_year.groupBy("actorid").agg(
        F.collect_list(F.struct("year", "s", "n", "name")).alias("_y"), F.min("year").alias("_first"))
    start = F.greatest(F.col("_first"), F.lit(first))
    rows = per_actor.select("actorid", "_y", F.explode(F.sequence(start, F.lit(last))).alias("snapshot_year"))
    upto = F.filter("_y", lambda r: r["year"] <= F.col("snapshot_year"))
    total = F.aggregate(upto, F.lit(0).cast("decimal(38,1)"),
                        lambda acc, r: (acc + F.coalesce(r["s"], F.lit(0).cast("decimal(38,1)"))).cast("decimal(38,1)"))
    n = F.aggregate(upto, F.lit(0).cast("bigint"), lambda acc, r: acc + r["n"])
    cls = None
    for label, bound in QUALITY_CLASSES:
        cond = (n > 0) & (total > F.lit(bound).cast("decimal(38,1)") * n)
        cls = F.when(cond, F.lit(label)) if cls is None else cls.when(cond, F.lit(label))
    cls = cls.otherwise(F.lit(DEFAULT_CLASS))
    return rows.select(
        "actorid", F.array_min(F.transform("_y", lambda r: r["name"])).alias("actor"),
        F.col("snapshot_year"), cls.alias("quality_class"),
        F.exists("_y", lambda r: r["year"] == F.col("snapshot_year")).alias("is_active"))


def history_from_snapshots(snapshots: DataFrame, last: int) -> DataFrame:
    """Type-2 rows: one per maximal run of years with equal (quality_class, is_active)."""
    names = snapshots.groupBy("actorid").agg(F.min("actor").alias("actor"))
    runs = runs_from_snapshots(snapshots, "actorid", "snapshot_year", ["quality_class", "is_active"], last)
    end = F.when(F.col("_open"), F.lit(None).cast("date")).otherwise(F.make_date(F.col("_last"), F.lit(12), F.lit(31)))
    return runs.join(names, "actorid").select(
        "actorid", "actor", "quality_class", "is_active", F.make_date(F.col("_first"), F.lit(1), F.lit(1)).alias("start_date"),
        end.alias("end_date"), F.col("_open").alias("is_current"))


def actor_history_backfill(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                           last: int = LAST_YEAR) -> DataFrame:
    """Type-2 history of quality class and activity from yearly snapshots, stored as the
    actors_history_scd table."""
    hist = history_from_snapshots(yearly_snapshots(films_once(spark, data_dir), first, last), last)
    return publish(spark, hist, work_path(spark, data_dir, "actors_history_scd", f"through={last}"),
                   columns=HISTORY_COLUMNS)


def actor_history_increment(spark: SparkSession, data_dir: str, year: int = LAST_YEAR,
                            first: int = FIRST_YEAR) -> DataFrame:
    """Merge the ``year`` snapshot into the history built through ``year - 1`` as of 1 January
    of ``year``; the result is stored as the next snapshot of actors_history_scd."""
    films = films_once(spark, data_dir)
    history = history_from_snapshots(yearly_snapshots(films, first, year - 1), year - 1)
    snapshot = (yearly_snapshots(films, first, year).where(F.col("snapshot_year") == year)
                .select("actorid", "actor", "quality_class", "is_active"))
    merged = scd2_merge(history, snapshot, "actorid", ["quality_class", "is_active"], dt.date(year, 1, 1),
                        carry=["actor"])
    # The snapshot covers every actor seen so far; its name (the smallest one) labels all versions.
    names = snapshot.select("actorid", F.col("actor").alias("_name"))
    merged = merged.join(names, "actorid", "left").withColumn("actor", F.coalesce("_name", "actor")).drop("_name")
    return publish(spark, merged, work_path(spark, data_dir, "actors_history_scd", f"as_of={year}-01-01"),
                   columns=HISTORY_COLUMNS)


# ---------------------------------------------------------------- inserts and updates


def actor_insert_if_absent(spark: SparkSession, data_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Add the ``year`` rows of actors missing from the ``year - 1`` dimension; existing rows
    win. Stored as the next version of the actor table."""
    films = films_once(spark, data_dir)
    out = insert_if_absent(actor_dimension(films, year - 1), actor_dimension(films, year), ["actorid"])
    return publish(spark, out, work_path(spark, data_dir, "actor", f"inserted={year}"), columns=DIMENSION_COLUMNS)


def actor_update_changed(spark: SparkSession, data_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Update matched actors of the ``year - 1`` dimension from the ``year`` values, store the
    whole updated table, and return the changed actors with old and new class and activity."""
    films = films_once(spark, data_dir)
    target, source = actor_dimension(films, year - 1), actor_dimension(films, year)
    tracked = ["films", "year", "quality_class", "is_active"]
    updated = update_from(target, source, ["actorid"], tracked)
    publish(spark, updated, work_path(spark, data_dir, "actor", f"updated={year}"), columns=DIMENSION_COLUMNS)
    t = target.select("actorid", *[F.col(c).alias(f"old_{c}") for c in tracked])
    j = t.join(source, "actorid")
    diff = changed([F.col(f"old_{c}") for c in tracked], [F.col(c) for c in tracked])
    return j.where(diff).select("actorid", "old_quality_class", "quality_class", "old_is_active", "is_active", "year")


def _dimension_sql(year: int, select_year: str = "") -> str:
    return f"""
SELECT {select_year} r.actorid, MIN(r.actor) AS actor,
  list({{'film': r.film, 'votes': r.votes, 'rating': r.rating, 'filmid': r.filmid}} ORDER BY r.filmid, r.film) AS films,
  MAX(r.year) AS year,
  CASE WHEN COUNT(r.rating) = 0 THEN 'bad'
       WHEN SUM(r.rating::DECIMAL(4,1)) > 8 * COUNT(r.rating) THEN 'star'
       WHEN SUM(r.rating::DECIMAL(4,1)) > 7 * COUNT(r.rating) THEN 'good'
       WHEN SUM(r.rating::DECIMAL(4,1)) > 6 * COUNT(r.rating) THEN 'average' ELSE 'bad' END AS quality_class,
  BOOL_OR(r.year = {year}) AS is_active
FROM (SELECT DISTINCT * FROM actor_films) r WHERE r.year <= {year} GROUP BY r.actorid
"""


ACTOR_CUMULATIVE_DIMENSION_SQL = _dimension_sql(2022)
ACTOR_YEARLY_CUMULATION_SQL = """
WITH yrs AS (SELECT CAST(range AS INTEGER) AS y FROM range(1990, 2023))
SELECT yrs.y AS as_of_year, r.actorid, MIN(r.actor) AS actor,
  list({'film': r.film, 'votes': r.votes, 'rating': r.rating, 'filmid': r.filmid} ORDER BY r.filmid, r.film) AS films,
  MAX(r.year) AS year,
  CASE WHEN COUNT(r.rating) = 0 THEN 'bad'
       WHEN SUM(r.rating::DECIMAL(4,1)) > 8 * COUNT(r.rating) THEN 'star'
       WHEN SUM(r.rating::DECIMAL(4,1)) > 7 * COUNT(r.rating) THEN 'good'
       WHEN SUM(r.rating::DECIMAL(4,1)) > 6 * COUNT(r.rating) THEN 'average' ELSE 'bad' END AS quality_class,
  BOOL_OR(r.year = yrs.y) AS is_active
FROM yrs JOIN (SELECT DISTINCT * FROM actor_films) r ON r.year <= yrs.y GROUP BY yrs.y, r.actorid
"""
ACTOR_HISTORY_BACKFILL_SQL = """
WITH r AS (SELECT DISTINCT * FROM actor_films WHERE year <= 2022),
y AS (SELECT actorid, year, SUM(rating::DECIMAL(4,1)) AS s, COUNT(rating) AS n FROM r GROUP BY 1, 2),
a AS (SELECT actorid, MIN(year) AS first, MIN(actor) AS actor FROM r GROUP BY 1),
snap AS (SELECT a.actorid, a.actor, g.yr, y.s, y.n FROM a, (SELECT range AS yr FROM range(1990, 2023)) g
         LEFT JOIN y ON y.actorid = a.actorid AND y.year = g.yr WHERE g.yr >= a.first),
cum AS (SELECT *, SUM(COALESCE(n, 0)) OVER w AS tn, SUM(COALESCE(s, 0)) OVER w AS ts, n IS NOT NULL AS active
        FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY yr)),
cls AS (SELECT *, CASE WHEN tn = 0 THEN 'bad' WHEN ts > 8 * tn THEN 'star' WHEN ts > 7 * tn THEN 'good'
                       WHEN ts > 6 * tn THEN 'average' ELSE 'bad' END AS qc FROM cum),
chg AS (SELECT *, CASE WHEN LAG(qc) OVER w IS DISTINCT FROM qc OR LAG(active) OVER w IS DISTINCT FROM active
                  THEN 1 ELSE 0 END AS nr FROM cls WINDOW w AS (PARTITION BY actorid ORDER BY yr)),
grp AS (SELECT *, SUM(nr) OVER (PARTITION BY actorid ORDER BY yr) AS run FROM chg)
SELECT actorid, actor, qc AS quality_class, active AS is_active, make_date(CAST(MIN(yr) AS INTEGER), 1, 1) AS start_date,
  CASE WHEN MAX(yr) = 2022 THEN NULL ELSE make_date(CAST(MAX(yr) AS INTEGER), 12, 31) END AS end_date,
  MAX(yr) = 2022 AS is_current
FROM grp GROUP BY actorid, actor, run, qc, active
"""
ACTOR_HISTORY_INCREMENT_SQL = ACTOR_HISTORY_BACKFILL_SQL
ACTOR_INSERT_IF_ABSENT_SQL = f"""
WITH t AS ({_dimension_sql(2021)}), s AS ({_dimension_sql(2022)})
SELECT * FROM t UNION ALL SELECT * FROM s WHERE actorid NOT IN (SELECT actorid FROM t)
"""
ACTOR_UPDATE_CHANGED_SQL = f"""
WITH t AS ({_dimension_sql(2021)}), s AS ({_dimension_sql(2022)})
SELECT s.actorid, t.quality_class AS old_quality_class, s.quality_class, t.is_active AS old_is_active, s.is_active, s.year
FROM t JOIN s USING (actorid)
WHERE t.films IS DISTINCT FROM s.films OR t.year IS DISTINCT FROM s.year
   OR t.quality_class IS DISTINCT FROM s.quality_class OR t.is_active IS DISTINCT FROM s.is_active
"""
