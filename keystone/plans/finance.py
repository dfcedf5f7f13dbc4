"""Subscription growth, unit economics and expense reporting.

``subscriptions`` is a monthly billing snapshot (one row per account and month, with copies);
``expenses`` holds one row per expense_id (with copies, refunds negative, some NULL amounts).
Money stays decimal end to end, so profit is exact to the cent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.columns import month_start, safe_ratio
from keystone.operators.dedup import drop_copies
from keystone.sources.tables import NATURAL_KEYS, read_table

# Plan tiers in ascending order; an upgrade moves to a later tier.
PLAN_ORDER = ["free", "basic", "business", "enterprise"]
MONEY = "decimal(38,2)"


def subscriptions_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_copies(read_table(spark, data_dir, "subscriptions"), NATURAL_KEYS["subscriptions"])


def expenses_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per expense_id with a non-NULL amount."""
    ex = drop_copies(read_table(spark, data_dir, "expenses"), NATURAL_KEYS["expenses"])
    return ex.where(F.col("amount").isNotNull())


def month_spine(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month start from ``first`` to ``last`` (a calendar, a few dozen rows)."""
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(months).alias("month"))


def plan_rank(plan: str | Column) -> Column:
    ranks = F.create_map(*[x for i, p in enumerate(PLAN_ORDER) for x in (F.lit(p), F.lit(i))])
    return F.try_element_at(ranks, F.col(plan) if isinstance(plan, str) else plan)


# ---------------------------------------------------------------- account movements


def account_movements(subs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per account and month M in [first, last] where it is present in M or M-1: its status
    and the change in seats and revenue from M-1 (absent or NULL counts as 0)."""
    firsts = subs.groupBy("account_id").agg(F.min("month").alias("first_month"))
    cur = subs.select("account_id", "month", "plan", "seats", "revenue").join(firsts, "account_id")
    prev = subs.select("account_id", F.add_months("month", 1).alias("month"), F.col("plan").alias("p_plan"),
                       F.col("seats").alias("p_seats"), F.col("revenue").alias("p_revenue"))
    both = cur.join(prev, ["account_id", "month"], "full").where(
        (F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last)))
    in_cur, in_prev = F.col("plan").isNotNull(), F.col("p_plan").isNotNull()
    rank, p_rank = plan_rank("plan"), plan_rank("p_plan")
    same = F.col("plan") == F.col("p_plan")
    up = F.coalesce((rank > p_rank) | (same & (F.col("seats") > F.col("p_seats"))), F.lit(False))
    down = F.coalesce((rank < p_rank) | (same & (F.col("seats") < F.col("p_seats"))), F.lit(False))
    status = (F.when(in_cur & ~in_prev, F.when(F.col("month") == F.col("first_month"), "new").otherwise("reactivated"))
              .when(~in_cur, "cancelled").when(up, "upgraded").when(down, "downgraded").otherwise("renewed"))
    zero = F.lit(0).cast(MONEY)
    return both.select(
        "account_id", "month", status.alias("status"),
        (F.coalesce("seats", F.lit(0)) - F.coalesce("p_seats", F.lit(0))).cast("bigint").alias("seat_change"),
        (F.coalesce(F.col("revenue").cast(MONEY), zero) - F.coalesce(F.col("p_revenue").cast(MONEY), zero))
        .cast(MONEY).alias("revenue_change"))


def subscription_growth(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2021, 1, 1),
                        last: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """New, reactivated, upgraded, downgraded, renewed and cancelled accounts per month."""
    moves = account_movements(subscriptions_once(spark, data_dir), first, last)
    return moves.groupBy("month", "status").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("seat_change").cast("bigint").alias("seat_change"),
        F.sum("revenue_change").cast(MONEY).alias("revenue_change"))


SUBSCRIPTION_GROWTH_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscriptions),
f AS (SELECT account_id, MIN(month) AS fm FROM s GROUP BY 1),
r AS (SELECT * FROM (VALUES ('free', 0), ('basic', 1), ('business', 2), ('enterprise', 3)) v(plan, rk)),
c AS (SELECT s.*, f.fm, r.rk FROM s JOIN f USING (account_id) LEFT JOIN r USING (plan)),
p AS (SELECT account_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, plan AS p_plan, seats AS p_seats,
             revenue AS p_revenue, r.rk AS p_rk FROM s LEFT JOIN r USING (plan)),
j AS (SELECT COALESCE(c.account_id, p.account_id) AS account_id, COALESCE(c.month, p.month) AS month, c.*, p.*
      FROM c FULL JOIN p ON c.account_id = p.account_id AND c.month = p.month),
m AS (SELECT month,
  CASE WHEN plan IS NOT NULL AND p_plan IS NULL THEN CASE WHEN month = fm THEN 'new' ELSE 'reactivated' END
       WHEN plan IS NULL THEN 'cancelled'
       WHEN COALESCE(rk > p_rk OR (plan = p_plan AND seats > p_seats), FALSE) THEN 'upgraded'
       WHEN COALESCE(rk < p_rk OR (plan = p_plan AND seats < p_seats), FALSE) THEN 'downgraded'
       ELSE 'renewed' END AS status,
  COALESCE(seats, 0) - COALESCE(p_seats, 0) AS sc, COALESCE(revenue, 0) - COALESCE(p_revenue, 0) AS rc
  FROM j WHERE month BETWEEN DATE '2021-01-01' AND DATE '2023-12-01')
SELECT month, status, COUNT(*) AS accounts, SUM(sc)::BIGINT AS seat_change, SUM(rc)::DECIMAL(38,2) AS revenue_change
FROM m GROUP BY 1, 2
"""

def plan_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, seats and billed revenue per plan and month, to read movements against the mix."""
    subs = subscriptions_once(spark, data_dir)
    return subs.groupBy("month", "plan").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))


PLAN_MIX_MONTHLY_SQL = """
SELECT month, plan, COUNT(*) AS accounts, COALESCE(SUM(seats), 0)::BIGINT AS seats,
       COALESCE(SUM(revenue), 0)::DECIMAL(38,2) AS revenue
FROM (SELECT DISTINCT * FROM subscriptions) GROUP BY 1, 2
"""

def net_revenue_retention(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2021, 2, 1),
                          last: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Per month M: accounts that paid in M-1 and their revenue then, how many of them still
    pay in M and what they bring in M (upgrades, downgrades and cancellations included),
    and net revenue retention = revenue in M / revenue in M-1 of that starting base."""
    subs = subscriptions_once(spark, data_dir)
    base = subs.select("account_id", F.add_months("month", 1).alias("month"),
                       F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("start_revenue"))
    now = subs.select("account_id", "month", F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue_now"),
                      F.when(F.col("revenue") > 0, 1).alias("_kept"))
    joined = base.where((F.col("start_revenue") > 0) & (F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last))) \
        .join(now, ["account_id", "month"], "left")
    out = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("start_accounts"), F.sum("start_revenue").cast(MONEY).alias("start_revenue"),
        F.count("_kept").alias("retained_accounts"),
        F.coalesce(F.sum("revenue_now"), F.lit(0)).cast(MONEY).alias("retained_revenue"))
    return out.withColumn("net_revenue_retention", safe_ratio("retained_revenue", F.nullif(F.col("start_revenue"), F.lit(0))))


NET_REVENUE_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscriptions),
b AS (SELECT account_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, COALESCE(revenue, 0) AS sr FROM s),
j AS (SELECT b.month, b.sr, COALESCE(n.revenue > 0, FALSE) AS kept, COALESCE(n.revenue, 0) AS rn
      FROM b LEFT JOIN s n ON n.account_id = b.account_id AND n.month = b.month
      WHERE b.sr > 0 AND b.month BETWEEN DATE '2021-02-01' AND DATE '2023-12-01')
SELECT month, COUNT(*) AS start_accounts, SUM(sr)::DECIMAL(38,2) AS start_revenue,
       COUNT(*) FILTER (WHERE kept) AS retained_accounts, SUM(rn)::DECIMAL(38,2) AS retained_revenue,
       CASE WHEN SUM(sr) <> 0 THEN CAST(SUM(rn) AS DOUBLE) / CAST(SUM(sr) AS DOUBLE) END AS net_revenue_retention
FROM j GROUP BY month
"""

# ---------------------------------------------------------------- unit economics


def monthly_money(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Per month in [first, last]: revenue, expenses, profit and paying subscribers (zero-filled)."""
    subs = subscriptions_once(spark, data_dir)
    revenue = subs.groupBy("month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count_distinct(F.when(F.col("revenue") > 0, F.col("account_id"))).alias("subscribers"))
    spend = (expenses_once(spark, data_dir).groupBy(month_start("booked_on").alias("month"))
             .agg(F.sum("amount").cast(MONEY).alias("expenses")))
    out = month_spine(spark, first, last).join(revenue, "month", "left").join(spend, "month", "left")
    zero = F.lit(0).cast(MONEY)
    rev, exp = F.coalesce("revenue", zero), F.coalesce("expenses", zero)
    return out.select("month", rev.cast(MONEY).alias("revenue"), exp.cast(MONEY).alias("expenses"),
                      (rev - exp).cast(MONEY).alias("profit"),
                      F.coalesce("subscribers", F.lit(0)).cast("bigint").alias("subscribers"))


def unit_profit(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2021, 1, 1),
                last: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Monthly revenue minus expenses, with profit and cost per paying subscriber."""
    m = monthly_money(spark, data_dir, first, last)
    return m.select("*", safe_ratio("profit", "subscribers").alias("profit_per_subscriber"),
                    safe_ratio("expenses", "subscribers").alias("cost_per_subscriber"))


def expenses_by_team_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly expenses per team and normalized category (trimmed, lower case, NULL as
    'uncategorized')."""
    ex = expenses_once(spark, data_dir)
    category = F.coalesce(F.lower(F.regexp_replace("category", r"^\s+|\s+$", "")), F.lit("uncategorized"))
    return ex.groupBy(month_start("booked_on").alias("month"), "team", category.alias("category")).agg(
        F.sum("amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("entries"))


def reconcile_expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, team) totals where the stored rows disagree with one row per expense_id."""
    raw = read_table(spark, data_dir, "expenses").where(F.col("amount").isNotNull())
    key = [month_start("booked_on").alias("month"), "team"]
    stored = raw.groupBy(*key).agg(F.sum("amount").cast(MONEY).alias("stored_total"))
    ledger = expenses_once(spark, data_dir).groupBy(*key).agg(F.sum("amount").cast(MONEY).alias("ledger_total"))
    both = stored.join(ledger, ["month", "team"], "full")
    zero = F.lit(0).cast(MONEY)
    s, l = F.coalesce("stored_total", zero), F.coalesce("ledger_total", zero)
    return both.where(s != l).select("month", "team", s.cast(MONEY).alias("stored_total"),
                                     l.cast(MONEY).alias("ledger_total"), (s - l).cast(MONEY).alias("difference"))


def _require_rows(df: DataFrame, name: str) -> None:
    if df.isEmpty():
        raise ValueError(f"input table {name} is empty")


def executive_monthly_summary(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2023, 1, 1),
                              last: dt.date = dt.date(2023, 6, 1)) -> DataFrame:
    """One line per month: revenue, expenses, profit, paying accounts, active users, new
    accounts and revenue per active user; missing or empty inputs fail the run."""
    for name in ["subscriptions", "expenses", "web_events"]:
        _require_rows(read_table(spark, data_dir, name), name)
    money = monthly_money(spark, data_dir, first, last)
    ev = read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    active = ev.groupBy(month_start("event_time").alias("month")).agg(F.count_distinct("user_id").alias("active_users"))
    moves = account_movements(subscriptions_once(spark, data_dir), first, last)
    new = moves.where(F.col("status") == "new").groupBy("month").agg(F.count(F.lit(1)).alias("new_accounts"))
    out = money.join(active, "month", "left").join(new, "month", "left")
    users = F.coalesce("active_users", F.lit(0)).cast("bigint")
    return out.select("month", "revenue", "expenses", "profit", "subscribers", users.alias("active_users"),
                      F.coalesce("new_accounts", F.lit(0)).cast("bigint").alias("new_accounts"),
                      safe_ratio("revenue", users).alias("revenue_per_active_user"))


_MONTHS_SQL = """(SELECT CAST(s AS DATE) AS month FROM generate_series(TIMESTAMP '{a}', TIMESTAMP '{b}', INTERVAL 1 MONTH) t(s))"""
_MONEY_SQL = """
WITH sp AS {spine},
s AS (SELECT DISTINCT * FROM subscriptions),
e AS (SELECT DISTINCT * FROM expenses WHERE amount IS NOT NULL),
r AS (SELECT month, SUM(revenue) AS revenue, COUNT(DISTINCT CASE WHEN revenue > 0 THEN account_id END) AS subs FROM s GROUP BY 1),
x AS (SELECT CAST(date_trunc('month', booked_on) AS DATE) AS month, SUM(amount) AS expenses FROM e GROUP BY 1),
mm AS (SELECT sp.month, COALESCE(r.revenue, 0)::DECIMAL(38,2) AS revenue, COALESCE(x.expenses, 0)::DECIMAL(38,2) AS expenses,
         (COALESCE(r.revenue, 0) - COALESCE(x.expenses, 0))::DECIMAL(38,2) AS profit, COALESCE(r.subs, 0) AS subscribers
       FROM sp LEFT JOIN r USING (month) LEFT JOIN x USING (month))
"""
UNIT_PROFIT_SQL = _MONEY_SQL.format(spine=_MONTHS_SQL.format(a="2021-01-01", b="2023-12-01")) + """
SELECT *, CASE WHEN subscribers > 0 THEN CAST(profit AS DOUBLE) / subscribers END AS profit_per_subscriber,
       CASE WHEN subscribers > 0 THEN CAST(expenses AS DOUBLE) / subscribers END AS cost_per_subscriber FROM mm
"""
EXPENSES_BY_TEAM_MONTH_SQL = """
SELECT CAST(date_trunc('month', booked_on) AS DATE) AS month, team,
       COALESCE(lower(trim(category, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), 'uncategorized') AS category, SUM(amount)::DECIMAL(38,2) AS amount,
       COUNT(*) AS entries
FROM (SELECT DISTINCT * FROM expenses WHERE amount IS NOT NULL) GROUP BY 1, 2, 3
"""
RECONCILE_EXPENSE_TOTALS_SQL = """
WITH a AS (SELECT CAST(date_trunc('month', booked_on) AS DATE) AS month, team, SUM(amount) AS st FROM expenses
           WHERE amount IS NOT NULL GROUP BY 1, 2),
b AS (SELECT CAST(date_trunc('month', booked_on) AS DATE) AS month, team, SUM(amount) AS lt
      FROM (SELECT DISTINCT * FROM expenses) WHERE amount IS NOT NULL GROUP BY 1, 2)
SELECT month, team, st::DECIMAL(38,2) AS stored_total, lt::DECIMAL(38,2) AS ledger_total,
       (st - lt)::DECIMAL(38,2) AS difference FROM a JOIN b USING (month, team) WHERE st <> lt
"""
EXECUTIVE_MONTHLY_SUMMARY_SQL = _MONEY_SQL.format(spine=_MONTHS_SQL.format(a="2023-01-01", b="2023-06-01")) + f"""
, au AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, COUNT(DISTINCT user_id) AS au
         FROM web_events WHERE user_id IS NOT NULL GROUP BY 1),
na AS (SELECT month, accounts AS na FROM ({SUBSCRIPTION_GROWTH_SQL}) WHERE status = 'new')
SELECT mm.month, revenue, expenses, profit, subscribers, COALESCE(au.au, 0) AS active_users,
       COALESCE(na.na, 0) AS new_accounts,
       CASE WHEN COALESCE(au.au, 0) > 0 THEN CAST(revenue AS DOUBLE) / au.au END AS revenue_per_active_user
FROM mm LEFT JOIN au USING (month) LEFT JOIN na USING (month)
"""
