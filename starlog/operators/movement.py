"""What moves the log from month to month and year to year: accounts and titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlog.functions.calendar import SECONDS_PER_DAY, day_number, period_start, to_ts
from starlog.functions.rounding import rnd
from starlog.operators.dimension import ITEM
from starlog.operators.quality import on_scale


def _month_start(month: Column) -> Column:
    """The first instant of a month given as months since year 0."""
    first = F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))
    return to_ts(F.unix_date(first).cast("long") * SECONDS_PER_DAY)


def account_flow(ratings: DataFrame, epoch: str = "rated_epoch") -> DataFrame:
    """Per calendar month: accounts that came, stayed, returned and fell silent, and their
    ratings.

    An account is new in its first month, kept if it was active the month before, and
    returned otherwise; it is lost in the month after one it was active in. Months without
    rows are listed with zeros. The log is counted once per account and month; everything
    after that is per account, whose months are few.
    """
    date = F.date_from_unix_date(day_number(epoch))
    active = ratings.groupBy("user_id", (F.year(date) * 12 + F.month(date) - 1).alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    own = Window.partitionBy("user_id").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    kind = F.when(before.isNull(), "new").when(before == F.col("month") - 1, "kept").otherwise("returned")
    moves = active.select("month", "n", kind.alias("kind"), (after == F.col("month") + 1).alias("stays"))
    gone = moves.where("NOT coalesce(stays, false)").select(
        (F.col("month") + 1).alias("month"), F.lit(0).alias("n"), F.lit("lost").alias("kind")
    )
    counts = moves.drop("stays").unionByName(gone).groupBy("month", "kind").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("ratings")
    )
    span = active.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.sequence("first", "last")).alias("month"))

    def total(column: str, kind: str) -> Column:
        value = F.sum(F.when(F.col("kind") == kind, F.col(column)))
        return F.coalesce(value, F.lit(0)).cast("long").alias(f"{kind}_{column}")

    return (
        months.join(counts, "month", "left")
        .groupBy("month")
        .agg(
            *(total("users", kind) for kind in ("new", "kept", "returned", "lost")),
            *(total("ratings", kind) for kind in ("new", "kept", "returned")),
        )
        .select(_month_start(F.col("month")).alias("mo"), "*")
        .drop("month")
    )


def rating_trend_drivers(ratings: DataFrame, epoch: str = "rated_epoch") -> DataFrame:
    """Per year: how far its mean rating moved since the year before, and why.

    Titles rated in both years move the mean when they are judged differently (judged) or
    when attention shifts among them (attention); the rest comes from titles that only one
    of the years has (entered, departed). The four parts add up to the change; they are
    NULL if no title was rated in both years.

    The log is reduced to titles and years first. With n ratings and mean r of a title,
    each part follows from a few sums over the shared titles, so one join is enough.
    """
    facts = on_scale(ratings).groupBy(ITEM, period_start(epoch, "year").alias("yr")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    years = (
        facts.groupBy("yr")
        .agg((F.sum("total") / F.sum("n")).alias("mean"))
        .select(
            "yr",
            "mean",
            *(F.lag(c).over(Window.orderBy("yr")).alias(f"prev_{c}") for c in ("yr", "mean")),
        )
        .where("prev_yr IS NOT NULL")
    )
    now = facts.join(years.select("yr", "prev_yr"), "yr")
    then = facts.select(
        ITEM, F.col("yr").alias("prev_yr"), F.col("n").alias("prev_n"), F.col("total").alias("prev_total")
    )
    n, total, prev_n, prev_total = (F.col(c) for c in ("n", "total", "prev_n", "prev_total"))
    shared = now.join(then, [ITEM, "prev_yr"]).groupBy("yr").agg(
        (F.sum(total) / F.sum(n)).alias("s"),
        (F.sum(prev_total) / F.sum(prev_n)).alias("prev_s"),
        # This year's judgement at last year's attention, and the reverse.
        (F.sum(prev_n * total / n) / F.sum(prev_n)).alias("new_taste"),
        (F.sum(n * prev_total / prev_n) / F.sum(n)).alias("new_focus"),
    )
    moved, crossed = F.col("s") - F.col("prev_s"), F.col("new_taste") - F.col("new_focus")
    return years.join(shared, "yr", "left").select(
        "yr",
        "prev_yr",
        rnd("mean", 9).alias("avg_rating"),
        rnd(F.col("mean") - F.col("prev_mean"), 9).alias("change"),
        rnd((moved + crossed) / 2, 9).alias("judged"),
        rnd((moved - crossed) / 2, 9).alias("attention"),
        rnd(F.col("mean") - F.col("s"), 9).alias("entered"),
        rnd(F.col("prev_s") - F.col("prev_mean"), 9).alias("departed"),
    )


# Reference SQL (DuckDB).

ACCOUNT_FLOW_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_epoch * 1000000)) AS mo FROM ratings),
     r AS (SELECT user_id, date_trunc('month', make_timestamp(rated_epoch * 1000000)) AS mo FROM ratings),
     f AS (SELECT user_id, min(mo) AS born FROM a GROUP BY 1),
     c AS (SELECT unnest(generate_series((SELECT min(mo) FROM a), (SELECT max(mo) FROM a), INTERVAL 1 MONTH)) AS mo),
     k AS (SELECT a.mo, a.user_id, CASE WHEN f.born = a.mo THEN 'new' WHEN p.user_id IS NOT NULL THEN 'kept'
                                        ELSE 'returned' END AS kind
           FROM a JOIN f USING (user_id) LEFT JOIN a p ON p.user_id = a.user_id AND p.mo = a.mo - INTERVAL 1 MONTH)
SELECT c.mo,
       (SELECT count(*) FROM k WHERE k.mo = c.mo AND kind = 'new') AS new_users,
       (SELECT count(*) FROM k WHERE k.mo = c.mo AND kind = 'kept') AS kept_users,
       (SELECT count(*) FROM k WHERE k.mo = c.mo AND kind = 'returned') AS returned_users,
       (SELECT count(*) FROM a p WHERE p.mo = c.mo - INTERVAL 1 MONTH
          AND NOT EXISTS (SELECT 1 FROM a q WHERE q.mo = c.mo AND q.user_id = p.user_id)) AS lost_users,
       (SELECT count(*) FROM r JOIN k USING (user_id, mo) WHERE mo = c.mo AND kind = 'new') AS new_ratings,
       (SELECT count(*) FROM r JOIN k USING (user_id, mo) WHERE mo = c.mo AND kind = 'kept') AS kept_ratings,
       (SELECT count(*) FROM r JOIN k USING (user_id, mo) WHERE mo = c.mo AND kind = 'returned') AS returned_ratings
FROM c
"""

RATING_TREND_DRIVERS_SQL = """
WITH u AS (SELECT movie_id, rating, date_trunc('year', make_timestamp(rated_epoch * 1000000)) AS yr FROM ratings
           WHERE rating * 2 = floor(rating * 2) AND rating BETWEEN 0.5 AND 5),
     t AS (SELECT yr, movie_id, count(*) AS n, avg(rating) AS r FROM u GROUP BY 1, 2),
     y AS (SELECT yr, avg(rating) AS m, lag(yr) OVER (ORDER BY yr) AS prev_yr,
                  lag(avg(rating)) OVER (ORDER BY yr) AS prev_m FROM u GROUP BY 1),
     s AS (SELECT y.yr, b.n / sum(b.n) OVER w AS wb, a.n / sum(a.n) OVER w AS wa, a.r AS ra, b.r AS rb
           FROM y JOIN t a ON a.yr = y.yr JOIN t b ON b.yr = y.prev_yr AND b.movie_id = a.movie_id
           WINDOW w AS (PARTITION BY y.yr)),
     p AS (SELECT yr, sum((wa + wb) / 2 * (ra - rb)) AS judged, sum((ra + rb) / 2 * (wa - wb)) AS attention,
                  sum(wa * ra) AS sa, sum(wb * rb) AS sb FROM s GROUP BY 1)
SELECT y.yr, y.prev_yr, round(m, 9) AS avg_rating, round(m - prev_m, 9) AS change, round(judged, 9) AS judged,
       round(attention, 9) AS attention, round(m - sa, 9) AS entered, round(sb - prev_m, 9) AS departed
FROM y LEFT JOIN p ON p.yr = y.yr WHERE y.prev_yr IS NOT NULL
"""
