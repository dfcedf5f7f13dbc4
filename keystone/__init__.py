"""keystone: warehouse modelling and product analytics as Spark DataFrame jobs.

Subpackages:
    sources    -- declared table schemas, readers and writers (bucketed, sorted, partitioned, JDBC)
    functions  -- column expressions shared by the jobs (UTC days, clock minutes, property maps, hashing)
    operators  -- generic DataFrame -> DataFrame operators (dedup, grouping sets, rolling windows,
                  streaks, top-k, sessionization, date lists, SCD2, cumulative dimensions, metrics)
    plans      -- the named jobs: each takes (spark, data_dir) and returns a DataFrame
    streaming  -- Structured Streaming versions of the click-stream jobs
"""

__version__ = "0.1.0"
