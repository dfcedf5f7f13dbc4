"""Readers and writers round-trip their rows."""

import pytest
from pyspark.sql import functions as F

from keystone.sources.sinks import insert_overwrite, jdbc_upsert, write_bucketed, write_sorted
from keystone.sources.tables import read_csv, read_table


def test_csv_round_trip_with_declared_and_inferred_schema(spark, sf0001, tmp_path):
    medals = read_table(spark, sf0001, "medals")
    path = str(tmp_path / "medals_csv")
    medals.write.option("header", True).option("ignoreTrailingWhiteSpace", False) \
        .option("ignoreLeadingWhiteSpace", False).csv(path)
    declared = read_csv(spark, path, "medal_id BIGINT, name STRING, classification STRING, difficulty INT, description STRING")
    assert sorted(map(tuple, declared.collect()), key=str) == sorted(map(tuple, medals.collect()), key=str)
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["difficulty"] == "int"


def test_bucketed_and_sorted_writes_keep_rows(spark, sf0001, tmp_path):
    details = read_table(spark, sf0001, "match_details")
    write_bucketed(details, "bucketed_io_check", "match_id", 4, path=str(tmp_path / "b"))
    assert spark.table("bucketed_io_check").exceptAll(details).count() == 0
    assert details.exceptAll(spark.table("bucketed_io_check")).count() == 0
    write_sorted(details, str(tmp_path / "s"), ["player_gamertag"])
    back = spark.read.parquet(str(tmp_path / "s"))
    assert back.exceptAll(details).count() == 0 and details.exceptAll(back).count() == 0


def test_insert_overwrite_replaces_rows(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "k int, v string").write.option("path", str(tmp_path / "t")) \
        .saveAsTable("overwrite_io_check")
    insert_overwrite(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), "overwrite_io_check")
    assert sorted(map(tuple, spark.table("overwrite_io_check").collect())) == [(2, "b"), (3, "c")]
    assert spark.table("overwrite_io_check").where(F.col("k") == 1).count() == 0


def test_run_job_transforms_into_target(spark, tmp_path):
    spark.createDataFrame([(1, 5), (1, 6), (2, 1)], "team bigint, pts int").write \
        .option("path", str(tmp_path / "src")).saveAsTable("job_source_check")
    spark.createDataFrame([], "team bigint, total bigint").write.option("path", str(tmp_path / "dst")) \
        .saveAsTable("job_target_check")
    from keystone.sources.sinks import run_job
    run_job(spark, "job_source_check", lambda df: df.groupBy("team").agg(F.sum("pts").alias("total")),
            "job_target_check")
    assert sorted(map(tuple, spark.table("job_target_check").collect())) == [(1, 11), (2, 1)]


def test_command_line_lists_and_runs_jobs(spark, sf0001, tmp_path, capsys):
    from keystone.cli import jobs, main
    assert {"engagement_time", "top_maps", "unit_profit"} <= set(jobs())
    main(["run", "top_maps", "--data", sf0001, "--out", str(tmp_path / "top_maps")])
    assert spark.read.parquet(str(tmp_path / "top_maps")).count() > 0


def test_bucketed_match_tables_read_back_as_their_sources(spark, sf0001):
    from keystone.plans import matches
    names = matches.load_bucketed_tables(spark, sf0001)
    for table, source in matches.BUCKETED_TABLES.items():
        raw = read_table(spark, sf0001, source)
        stored = spark.table(names[table]).select(*raw.columns)
        assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0, table


def test_insert_overwrite_refuses_other_columns(spark):
    spark.range(2).write.mode("overwrite").saveAsTable("one_column")
    with pytest.raises(ValueError):
        insert_overwrite(spark.range(3).selectExpr("id", "id + 1 AS more"), "one_column")
    assert spark.table("one_column").count() == 2
    spark.sql("DROP TABLE one_column")


def test_upsert_passes_on_connection_errors(spark):
    with pytest.raises(Exception, match="driver"):
        jdbc_upsert(spark.range(1), "jdbc:nosuchdatabase://host/db", "t", ["id"])
