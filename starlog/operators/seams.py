"""Seams and eras: holes, batch artifacts and changes of rating scale.

Per-user questions reduce the log to one row per user (earliest and latest
event) in one partially aggregated pass. Era comparisons compute conditional
counts in one scan. Windows run only on aggregated rows (one per value, per
day or per month), never on the raw log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlog.functions.buckets import activity_bucket
from starlog.functions.calendar import SECONDS_PER_DAY, day_number, epoch_of, period_start_epoch, to_ts
from starlog.functions.eras import DEFAULT_ERAS, IMPORTED, NATIVE, SEAM_AFTER, SEAM_BEFORE, Era, era_of
from starlog.functions.rounding import rnd

EPOCH = "rated_epoch"


def _count(weight):
    return F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))


def _count_if(cond, weight):
    if weight is None:
        return F.count(F.when(cond, F.lit(1)))
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0))


def _member(era: Era, epoch: str, era_col: str | None):
    """Row belongs to ``era``: by its time, or by a precomputed era name."""
    return era.predicate(epoch) if era_col is None else (F.col(era_col) == F.lit(era.name))


def _share(n, total):
    return F.try_divide(F.col(n).cast("double") * F.lit(100.0), F.col(total))


def seam_edges(
    ratings: DataFrame,
    before=SEAM_BEFORE,
    after=SEAM_AFTER,
    epoch: str = EPOCH,
    days: DataFrame | None = None,
) -> DataFrame:
    """Latest time before ``after`` and earliest time from ``before`` on.

    ``days`` (see day_spans) stands in for the log when both bounds are UTC
    midnights, since then no day holds times on both sides of a bound.
    """
    lo, hi = epoch_of(before), epoch_of(after)
    if days is not None and lo % SECONDS_PER_DAY == 0 and hi % SECONDS_PER_DAY == 0:
        return days.agg(
            to_ts(F.max(F.when(F.col("_hi") < F.lit(hi), F.col("_hi")))).alias("last_before"),
            to_ts(F.min(F.when(F.col("_lo") >= F.lit(lo), F.col("_lo")))).alias("first_after"),
        )
    e = F.col(epoch)
    return ratings.agg(
        to_ts(F.max(F.when(e < F.lit(hi), e))).alias("last_before"),
        to_ts(F.min(F.when(e >= F.lit(lo), e))).alias("first_after"),
    )


def _rating_text():
    """The distinct non-NULL ratings in full, sorted as text."""
    plain = F.col("rating").try_cast("decimal(38, 18)").cast("string")
    trimmed = F.regexp_replace(plain, r"(\.[0-9]+?)0+$", "$1")
    return F.array_sort(F.collect_set(F.coalesce(trimmed, F.col("rating").cast("string"))))


def era_profile(
    ratings: DataFrame,
    era: Era = IMPORTED,
    epoch: str = EPOCH,
    counts: DataFrame | None = None,
    spans: DataFrame | None = None,
) -> DataFrame:
    """One row: the era's rows, users and its distinct ratings as sorted text.

    The ratings are written unrounded, in plain notation with at least one
    decimal ('3.0', '3.25'), sorted as text and joined with commas; NULL when
    the era has no valued row.

    For an era open on one side, ``counts`` (rating, era, n per value and
    era, the era named as in ``counts``) and ``spans`` (user_id, _first, _last; see user_spans) stand in for
    the log: a user has a row in an era without a start exactly when their
    first row lies in it, and in one without an end when their last does.
    """
    one_sided = (era.start is None) != (era.end is None)
    if counts is not None and spans is not None and one_sided:
        mine = counts.where(F.col("era") == F.lit(era.name))
        edge = "_first" if era.start is None else "_last"
        users = spans.where(era.predicate(edge)).agg(F.count("user_id")).scalar()
        summary = mine.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
            _rating_text().alias("_values"),
        ).select("n", users.alias("users"), "_values")
    else:
        rows = ratings.where(era.predicate(epoch))
        summary = rows.agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("user_id").alias("users"),
            _rating_text().alias("_values"),
        )
    return summary.select(
        "n",
        "users",
        F.when(F.size("_values") > 0, F.array_join("_values", ",")).alias("rating_values"),
    )


def user_spans(ratings: DataFrame, epoch: str = EPOCH) -> DataFrame:
    """Per user: first and last event epoch."""
    return ratings.groupBy("user_id").agg(
        F.min(epoch).alias("_first"), F.max(epoch).alias("_last")
    )


def _spanning(ratings, before, after, epoch, spans=None):
    spans = user_spans(ratings, epoch) if spans is None else spans
    return spans.where(
        (F.col("_first") < F.lit(epoch_of(before))) & (F.col("_last") >= F.lit(epoch_of(after)))
    )


def spanning_users(
    ratings: DataFrame, before=SEAM_BEFORE, after=SEAM_AFTER, epoch: str = EPOCH, spans=None
) -> DataFrame:
    """One row: users whose first event is before ``before`` and last on or after ``after``.

    ``spans`` (user_id, _first, _last) supplies per-user first and last
    epochs already computed (see user_spans).
    """
    return _spanning(ratings, before, after, epoch, spans).agg(
        F.count(F.lit(1)).alias("spanning_users")
    )


def cohort_last_day(
    ratings: DataFrame, before=SEAM_BEFORE, after=SEAM_AFTER, k: int = 10, epoch: str = EPOCH, spans=None
) -> DataFrame:
    """The k UTC days on which most spanning users made their last rating."""
    return (
        _spanning(ratings, before, after, epoch, spans)
        .groupBy(period_start_epoch("_last", "day").alias("_d"))
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy(F.col("users").desc(), F.col("_d").asc())
        .limit(k)
        .select(to_ts("_d").alias("last_day"), "users")
    )


def cohort_end_share(
    ratings: DataFrame,
    before=SEAM_BEFORE,
    after=SEAM_AFTER,
    window=("1998-06-04 00:00:00", "1998-06-05 00:00:00"),
    epoch: str = EPOCH,
    spans=None,
) -> DataFrame:
    """Share of spanning users whose last rating lies in [window start, window end)."""
    lo, hi = (F.lit(epoch_of(w)) for w in window)
    inside = (F.col("_last") >= lo) & (F.col("_last") < hi)
    return (
        _spanning(ratings, before, after, epoch, spans)
        .agg(
            F.count(F.lit(1)).alias("cohort_users"),
            F.count(F.when(inside, F.lit(1))).alias("ended_in_window"),
        )
        .select("cohort_users", "ended_in_window", rnd(_share("ended_in_window", "cohort_users"), 1).alias("pct"))
    )


def _in_any(eras: Sequence[Era], epoch: str, era_col: str | None = None):
    cond = F.lit(False)
    for era in eras:
        cond = cond | _member(era, epoch, era_col)
    return cond


def _era_name(eras: Sequence[Era], epoch: str, era_col: str | None):
    return era_of(epoch, eras) if era_col is None else F.col(era_col)


def era_distribution(
    ratings: DataFrame,
    eras: Sequence[Era] = (IMPORTED, NATIVE),
    epoch: str = EPOCH,
    era_col: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per era and rating value: n and pct (1 place) of the era's valued rows.

    ``era_col`` names a column already holding each row's era and ``weight``
    a count column, for input that is already counted per era and value.
    """
    hist = (
        ratings.where(F.col("rating").isNotNull() & _in_any(eras, epoch, era_col))
        .groupBy(_era_name(eras, epoch, era_col).alias("era"), "rating")
        .agg(_count(weight).cast("long").alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("era"))
    return hist.select("era", "rating", "n", rnd(F.col("n") * F.lit(100.0) / total, 1).alias("pct"))


def _two_era_counts(ratings, era_a, era_b, epoch, era_col=None, weight=None):
    a, b = _member(era_a, epoch, era_col), _member(era_b, epoch, era_col)
    return (
        ratings.where(F.col("rating").isNotNull() & (a | b))
        .groupBy("rating")
        .agg(_count_if(a, weight).alias("na"), _count_if(b, weight).alias("nb"))
    )


def era_fingerprint(
    ratings: DataFrame,
    era_a: Era = IMPORTED,
    era_b: Era = NATIVE,
    epoch: str = EPOCH,
    era_col: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Two eras' shares of each rating value side by side, and their difference."""
    counts = _two_era_counts(ratings, era_a, era_b, epoch, era_col, weight)
    everything = Window.partitionBy()
    pa = F.coalesce(F.try_divide(F.col("na") * F.lit(100.0), F.sum("na").over(everything)), F.lit(0.0))
    pb = F.coalesce(F.try_divide(F.col("nb") * F.lit(100.0), F.sum("nb").over(everything)), F.lit(0.0))
    return counts.select("rating", pa.alias("_pa"), pb.alias("_pb")).select(
        "rating",
        rnd("_pa", 1).alias("pct_a"),
        rnd("_pb", 1).alias("pct_b"),
        rnd(F.col("_pa") - F.col("_pb"), 1).alias("diff_pts"),
    )


def cutover_shift(
    ratings: DataFrame, cutover="2014-11-01 00:00:00", start=None, end=None, epoch: str = EPOCH
) -> DataFrame:
    """Total variation distance between the value shares before and after a date."""
    before = Era("before", start, cutover)
    after = Era("after", cutover, end)
    counts = _two_era_counts(ratings, before, after, epoch)
    everything = Window.partitionBy()
    with_tot = counts.select(
        "na", "nb",
        F.sum("na").over(everything).alias("ta"),
        F.sum("nb").over(everything).alias("tb"),
    )
    return with_tot.agg(
        F.coalesce(F.sum("na"), F.lit(0)).cast("long").alias("n_before"),
        F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias("n_after"),
        (
            F.sum(F.abs(F.try_divide(F.col("na").cast("double"), F.col("ta"))
                        - F.try_divide(F.col("nb").cast("double"), F.col("tb"))))
            / F.lit(2.0)
        ).alias("_d"),
    ).select(
        "n_before",
        "n_after",
        F.when((F.col("n_before") > 0) & (F.col("n_after") > 0), F.col("_d")).alias("distance"),
    )


def timestamp_bursts(ratings: DataFrame, min_n: int = 3, epoch: str = EPOCH) -> DataFrame:
    """(user, second) pairs shared by at least min_n rows: user_id, rated_at, n."""
    return (
        ratings.groupBy("user_id", epoch)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.lit(min_n))
        .select("user_id", to_ts(epoch).alias("rated_at"), "n")
    )


def first_off_grid(ratings: DataFrame, epoch: str = EPOCH) -> DataFrame:
    """One row: the earliest time of a non-NULL, non-whole rating."""
    v = F.col("rating")
    return ratings.agg(
        to_ts(F.min(F.when(v.isNotNull() & (v != F.floor(v)), F.col(epoch)))).alias(
            "first_half_star"
        )
    )


def boundary_mass(
    ratings: DataFrame,
    eras: Sequence[Era] = DEFAULT_ERAS,
    epoch: str = EPOCH,
    era_col: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per era: the lowest and highest observed rating and the rows on each."""
    hist = (
        ratings.where(F.col("rating").isNotNull() & _in_any(eras, epoch, era_col))
        .groupBy(_era_name(eras, epoch, era_col).alias("era"), "rating")
        .agg(_count(weight).cast("long").alias("n"))
    )
    return hist.groupBy("era").agg(
        F.min("rating").alias("min_rating"),
        F.min_by("n", "rating").alias("n_at_min"),
        F.max("rating").alias("max_rating"),
        F.max_by("n", "rating").alias("n_at_max"),
    )


def day_spans(ratings: DataFrame, epoch: str = EPOCH) -> DataFrame:
    """Per observed UTC day: _day (day number), n rows, _lo and _hi (first and last epoch)."""
    e = F.col(epoch)
    return ratings.groupBy(day_number(epoch).alias("_day")).agg(
        F.count(F.lit(1)).alias("n"), F.min(e).alias("_lo"), F.max(e).alias("_hi")
    )


def consecutive_gaps(
    ratings: DataFrame, min_seconds: int = 0, epoch: str = EPOCH, days: DataFrame | None = None
) -> DataFrame:
    """Gaps between consecutive distinct event times: last_before, first_after, gap_seconds.

    Across days, the previous observed day's latest time and each day's
    earliest time are paired with a lag over the per-day rows (one row per
    observed day). Within a day, distinct seconds are paired by a window
    partitioned by day, so no task holds more than one day's distinct
    seconds. Gaps of a day or more can only cross days, so the within-day
    part is skipped when ``min_seconds`` is at least a day, and then ``days``
    (see day_spans) may stand in for the log.
    """
    e = F.col(epoch)
    if days is None or min_seconds < SECONDS_PER_DAY:
        days = day_spans(ratings, epoch)
    across = days.select(
        F.lag("_hi").over(Window.orderBy("_day")).alias("last_before"),
        F.col("_lo").alias("first_after"),
    ).where(F.col("last_before").isNotNull())
    gaps = across
    if min_seconds < SECONDS_PER_DAY:
        seconds = ratings.select(day_number(epoch).alias("_day"), e.alias("_t")).distinct()
        within = seconds.select(
            F.lag("_t").over(Window.partitionBy("_day").orderBy("_t")).alias("last_before"),
            F.col("_t").alias("first_after"),
        ).where(F.col("last_before").isNotNull())
        gaps = gaps.unionByName(within)
    gap = (F.col("first_after") - F.col("last_before")).cast("long")
    return gaps.select("last_before", "first_after", gap.alias("gap_seconds")).where(
        F.col("gap_seconds") >= F.lit(min_seconds)
    )


def time_gaps(
    ratings: DataFrame, min_days: float = 30, epoch: str = EPOCH, days: DataFrame | None = None
) -> DataFrame:
    """Holes of at least min_days between consecutive distinct event times."""
    gaps = consecutive_gaps(ratings, int(round(min_days * SECONDS_PER_DAY)), epoch, days)
    return gaps.select(
        to_ts("last_before").alias("last_before"),
        to_ts("first_after").alias("first_after"),
        "gap_seconds",
    )


def monthly_volume(ratings: DataFrame, epoch: str = EPOCH, weight: str | None = None) -> DataFrame:
    """Rows per observed UTC month: _p (epoch seconds of the start), n."""
    return ratings.groupBy(period_start_epoch(epoch, "month").alias("_p")).agg(
        _count(weight).cast("long").alias("n")
    )


def missing_periods(ratings: DataFrame, epoch: str = EPOCH, weight: str | None = None) -> DataFrame:
    """UTC months without rows between the first and the last observed month."""
    observed = monthly_volume(ratings, epoch, weight).select(
        F.date_from_unix_date((F.col("_p") / SECONDS_PER_DAY).cast("int")).alias("_m")
    )
    span = observed.agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    months = span.select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m")
    )
    return months.join(observed, "_m", "left_anti").select(
        F.timestamp_seconds(F.unix_date("_m").cast("long") * SECONDS_PER_DAY).alias("period")
    )


def volume_walls(
    ratings: DataFrame, factor: float = 5, epoch: str = EPOCH, weight: str | None = None
) -> DataFrame:
    """Adjacent observed months whose volume changes by at least ``factor``."""
    vol = monthly_volume(ratings, epoch, weight)
    w = Window.orderBy("_p")
    paired = vol.select(
        "_p", "n", F.lag("_p").over(w).alias("_pp"), F.lag("n").over(w).alias("prev_n")
    ).where(F.col("prev_n").isNotNull())
    f = F.lit(float(factor))
    return paired.where(
        (F.col("n") >= f * F.col("prev_n")) | (F.col("n") * f <= F.col("prev_n"))
    ).select(
        to_ts("_p").alias("period"),
        "n",
        to_ts("_pp").alias("prev_period"),
        "prev_n",
        (F.col("n") / F.col("prev_n")).alias("ratio"),
    )


def event_times(ratings: DataFrame, epoch: str = EPOCH) -> DataFrame:
    """Per distinct event time whether a non-whole rating was made then: the epoch column,
    fractional."""
    v = F.col("rating")
    return ratings.groupBy(epoch).agg(
        F.max(F.coalesce(v != F.floor(v), F.lit(False))).alias("fractional")
    )


def derived_eras(
    ratings: DataFrame, epoch: str = EPOCH, times: DataFrame | None = None
) -> DataFrame:
    """Eras found from the data: before the longest hole, whole stars, half stars.

    The hole is the longest gap between consecutive distinct times (earliest on
    ties); the switch is the first non-whole rating. One row per non-empty era
    with its time range, rows, users and distinct values. Both are found among
    ``times`` (see event_times); stored beforehand, it saves further scans of the log.
    """
    times = event_times(ratings, epoch) if times is None else times
    hole = consecutive_gaps(times, 0, epoch).agg(
        F.max_by(
            F.struct("last_before", "first_after"),
            F.struct(F.col("gap_seconds"), -F.col("last_before")),
        ).alias("h")
    )
    switch = times.where("fractional").agg(F.min(epoch).alias("_switch"))
    h = hole.select("h").scalar()
    last_before, first_after = h.getField("last_before"), h.getField("first_after")
    first_switch = switch.select("_switch").scalar()
    e = F.col(epoch)
    era = (
        F.when(e <= last_before, F.lit("early"))
        .when((e >= first_after) & (first_switch.isNull() | (e < first_switch)), F.lit("whole_star"))
        .when(e >= first_switch, F.lit("half_star"))
    )
    tagged = ratings.select(era.alias("era"), e.alias("_e"), "user_id", "rating")
    return (
        tagged.where(F.col("era").isNotNull())
        .groupBy("era")
        .agg(
            to_ts(F.min("_e")).alias("starts_at"),
            to_ts(F.max("_e")).alias("ends_at"),
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct("rating").alias("distinct_values"),
        )
    )


def half_star_uptake(
    ratings: DataFrame, switch="2003-02-18 00:00:00", epoch: str = EPOCH
) -> DataFrame:
    """Per UTC month from ``switch`` on, how many raters use the finer scale.

    Per month: raters (users with a valued rating), half_star_raters (users
    with at least one non-whole rating), their share in percent (1 place), and
    the share of valued rows that are non-whole. Counted per (month, user)
    first, so no distinct aggregate is needed.
    """
    v = F.col("rating")
    frac = v.isNotNull() & (v != F.floor(v))
    per_user = (
        ratings.where(v.isNotNull() & (F.col(epoch) >= F.lit(epoch_of(switch))))
        .groupBy(period_start_epoch(epoch, "month").alias("_m"), "user_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(frac, F.lit(1))).alias("_f"))
    )
    per_month = per_user.groupBy("_m").agg(
        F.count(F.lit(1)).alias("raters"),
        F.count(F.when(F.col("_f") > 0, F.lit(1))).alias("half_star_raters"),
        F.sum("_n").alias("_rows"),
        F.sum("_f").alias("_frac_rows"),
    )
    return per_month.select(
        to_ts("_m").alias("mo"),
        "raters",
        "half_star_raters",
        rnd(_share("half_star_raters", "raters"), 1).alias("rater_pct"),
        rnd(_share("_frac_rows", "_rows"), 1).alias("row_pct"),
    )


def era_user_overlap(
    ratings: DataFrame, eras: Sequence[Era] = DEFAULT_ERAS, epoch: str = EPOCH
) -> DataFrame:
    """How much of each era comes from raters active in more than one era.

    Per era: raters, multi_era_raters (also rating in another era), rows,
    multi_era_rows and their share of the era's rows in percent (1 place).
    Era comparisons that mix different people differ for that reason alone.
    """
    per_user = ratings.where(_in_any(eras, epoch)).groupBy("user_id").agg(
        *[F.count(F.when(era.predicate(epoch), F.lit(1))).alias(f"_n{i}") for i, era in enumerate(eras)]
    )
    active = sum((F.col(f"_n{i}") > 0).cast("int") for i in range(len(eras)))
    per_user_era = per_user.select(
        F.explode(
            F.array(*[F.struct(F.lit(era.name).alias("era"), F.col(f"_n{i}").alias("n")) for i, era in enumerate(eras)])
        ).alias("e"),
        (active > 1).alias("_multi"),
    ).where(F.col("e.n") > 0)
    per_era = per_user_era.groupBy(F.col("e.era").alias("era")).agg(
        F.count(F.lit(1)).alias("raters"),
        F.count(F.when(F.col("_multi"), F.lit(1))).alias("multi_era_raters"),
        F.sum("e.n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_multi"), F.col("e.n"))), F.lit(0)).alias("multi_era_rows"),
    )
    return per_era.select(
        "era", "raters", "multi_era_raters", "rows", "multi_era_rows",
        rnd(_share("multi_era_rows", "rows"), 1).alias("multi_era_row_pct"),
    )


# Bands of time from a (user, title) pair's first to its last rating: lower
# edges in days, and the labels, which sort in band order.
REGAP_EDGES_DAYS = (1, 7, 30, 365)
REGAP_LABELS = ("a: under 1 day", "b: 1-6 days", "c: 7-29 days", "d: 30-364 days", "e: 365+ days")


def rerating_drift(
    ratings: DataFrame,
    eras: Sequence[Era] = DEFAULT_ERAS,
    epoch: str = EPOCH,
    edges_days=REGAP_EDGES_DAYS,
    labels=REGAP_LABELS,
) -> DataFrame:
    """How ratings change when a user rates the same title again.

    Pairs of (user_id, movie_id) holding at least two valued rows with
    different values, counted per era of the pair's first rating (NULL when
    it lies in no era), change (last value minus first, in stars) and
    gap_band (time from the first to the last rating): era, change, gap_band,
    pairs. Rows without a value or a time do not count. First and last are
    the earliest and latest rows; at a tie in time the lower value comes
    first. Each pair reduces to min/max aggregates, which Spark combines
    map-side, so a pair holding very many rows costs no more than one.
    """
    row = F.struct(F.col(epoch).alias("t"), F.col("rating").alias("v"))
    pairs = (
        ratings.where(F.col("rating").isNotNull() & F.col(epoch).isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(
            F.min(row).alias("_first"),
            F.max(row).alias("_last"),
            F.min("rating").alias("_lo"),
            F.max("rating").alias("_hi"),
        )
        .where(F.col("_lo") != F.col("_hi"))
    )
    gap = F.col("_last.t") - F.col("_first.t")
    edges = tuple(int(d * SECONDS_PER_DAY) for d in edges_days)
    return pairs.groupBy(
        era_of(F.col("_first.t"), eras).alias("era"),
        (F.col("_last.v") - F.col("_first.v")).alias("change"),
        activity_bucket(gap, edges, labels).alias("gap_band"),
    ).agg(F.count(F.lit(1)).alias("pairs"))


# Reference SQL (DuckDB) stating each seam query's result over tables
# registered under their export names; the tests compare the operators with it.
# Eras: imported before 1997-08-01; native from 1997-09-01 to 2003-02-18
# 00:00:00, both inclusive; half-star after 2003-02-18 00:00:00.

_TS = "make_timestamp(rated_epoch * 1000000)"
_ERA_SQL = f"""CASE WHEN {_TS} < TIMESTAMP '1997-08-01 00:00:00' THEN 'imported'
     WHEN {_TS} >= TIMESTAMP '1997-09-01 00:00:00' AND {_TS} <= TIMESTAMP '2003-02-18 00:00:00' THEN 'native'
     WHEN {_TS} > TIMESTAMP '2003-02-18 00:00:00' THEN 'half_star' END"""
_SPANS_SQL = f"""
  SELECT user_id, min({_TS}) AS first_at, max({_TS}) AS last_at FROM ratings GROUP BY user_id
  HAVING min({_TS}) < TIMESTAMP '1997-08-01 00:00:00' AND max({_TS}) >= TIMESTAMP '1997-09-01 00:00:00'"""

SEAM_EDGES_SQL = f"""
SELECT max(CASE WHEN {_TS} < TIMESTAMP '1997-09-01 00:00:00' THEN {_TS} END) AS last_before,
       min(CASE WHEN {_TS} >= TIMESTAMP '1997-08-01 00:00:00' THEN {_TS} END) AS first_after
FROM ratings
"""

ERA_PROFILE_SQL = f"""
SELECT count(*) AS n, count(DISTINCT user_id) AS users,
       string_agg(DISTINCT CAST(rating AS VARCHAR), ',' ORDER BY CAST(rating AS VARCHAR)) AS rating_values
FROM ratings WHERE {_TS} < TIMESTAMP '1997-08-01 00:00:00'
"""

SPANNING_USERS_SQL = f"SELECT count(*) AS spanning_users FROM ({_SPANS_SQL})"

COHORT_LAST_DAY_SQL = f"""
SELECT date_trunc('day', last_at) AS last_day, count(*) AS users
FROM ({_SPANS_SQL}) GROUP BY 1 ORDER BY users DESC, last_day ASC LIMIT 10
"""

COHORT_END_SHARE_SQL = f"""
SELECT count(*) AS cohort_users,
       count(*) FILTER (WHERE last_at >= TIMESTAMP '1998-06-04 00:00:00'
                          AND last_at < TIMESTAMP '1998-06-05 00:00:00') AS ended_in_window,
       round(100.0 * count(*) FILTER (WHERE last_at >= TIMESTAMP '1998-06-04 00:00:00'
                                        AND last_at < TIMESTAMP '1998-06-05 00:00:00')
             / nullif(count(*), 0), 1) AS pct
FROM ({_SPANS_SQL})
"""

ERA_DISTRIBUTION_SQL = f"""
WITH h AS (
  SELECT {_ERA_SQL} AS era, rating, count(*) AS n FROM ratings
  WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT era, rating, n, round(100.0 * n / sum(n) OVER (PARTITION BY era), 1) AS pct
FROM h WHERE era IN ('imported', 'native')
"""

ERA_FINGERPRINT_SQL = f"""
WITH e AS (SELECT {_ERA_SQL} AS era, rating FROM ratings WHERE rating IS NOT NULL),
     t AS (SELECT count(*) FILTER (WHERE era = 'imported') AS ta,
                  count(*) FILTER (WHERE era = 'native') AS tb FROM e),
     c AS (SELECT rating, count(*) FILTER (WHERE era = 'imported') AS na,
                  count(*) FILTER (WHERE era = 'native') AS nb
           FROM e WHERE era IN ('imported', 'native') GROUP BY rating)
SELECT rating,
       round(coalesce(100.0 * na / nullif(ta, 0), 0), 1) AS pct_a,
       round(coalesce(100.0 * nb / nullif(tb, 0), 0), 1) AS pct_b,
       round(coalesce(100.0 * na / nullif(ta, 0), 0) - coalesce(100.0 * nb / nullif(tb, 0), 0), 1) AS diff_pts
FROM c, t
"""

CUTOVER_SHIFT_SQL = f"""
WITH v AS (SELECT rating, {_TS} < TIMESTAMP '2014-11-01 00:00:00' AS before FROM ratings WHERE rating IS NOT NULL),
     t AS (SELECT count(*) FILTER (WHERE before) AS nb, count(*) FILTER (WHERE NOT before) AS na FROM v),
     c AS (SELECT rating, count(*) FILTER (WHERE before) AS cb, count(*) FILTER (WHERE NOT before) AS ca
           FROM v GROUP BY rating)
SELECT t.nb AS n_before, t.na AS n_after,
       CASE WHEN t.nb > 0 AND t.na > 0 THEN
         (SELECT sum(abs(cb / t.nb - ca / t.na)) / 2 FROM c) END AS distance
FROM t
"""

TIMESTAMP_BURSTS_SQL = f"""
SELECT user_id, {_TS} AS rated_at, count(*) AS n FROM ratings
GROUP BY user_id, rated_epoch HAVING count(*) >= 3
"""

FIRST_OFF_GRID_SQL = f"""
SELECT min({_TS}) FILTER (WHERE rating IS NOT NULL AND rating <> floor(rating)) AS first_half_star
FROM ratings
"""

BOUNDARY_MASS_SQL = f"""
WITH h AS (SELECT {_ERA_SQL} AS era, rating, count(*) AS n FROM ratings
           WHERE rating IS NOT NULL GROUP BY 1, 2)
SELECT era, min(rating) AS min_rating, arg_min(n, rating) AS n_at_min,
       max(rating) AS max_rating, arg_max(n, rating) AS n_at_max
FROM h WHERE era IS NOT NULL GROUP BY era
"""

_GAPS_SQL = """
  SELECT lag(t) OVER (ORDER BY t) AS last_before, t AS first_after, t - lag(t) OVER (ORDER BY t) AS gap_seconds
  FROM (SELECT DISTINCT rated_epoch AS t FROM ratings)"""

TIME_GAPS_SQL = f"""
SELECT make_timestamp(last_before * 1000000) AS last_before,
       make_timestamp(first_after * 1000000) AS first_after, gap_seconds
FROM ({_GAPS_SQL}) WHERE gap_seconds >= 30 * 86400
"""

MISSING_PERIODS_SQL = f"""
WITH m AS (SELECT DISTINCT date_trunc('month', {_TS}) AS mo FROM ratings),
     s AS (SELECT unnest(generate_series(min(mo), max(mo), INTERVAL 1 MONTH)) AS period FROM m)
SELECT period FROM s WHERE period NOT IN (SELECT mo FROM m)
"""

VOLUME_WALLS_SQL = f"""
WITH v AS (SELECT date_trunc('month', {_TS}) AS period, count(*) AS n FROM ratings GROUP BY 1),
     p AS (SELECT period, n, lag(period) OVER (ORDER BY period) AS prev_period,
                  lag(n) OVER (ORDER BY period) AS prev_n FROM v)
SELECT period, n, prev_period, prev_n, n / prev_n AS ratio FROM p
WHERE prev_n IS NOT NULL AND (n >= 5 * prev_n OR n * 5 <= prev_n)
"""

DERIVED_ERAS_SQL = f"""
WITH hole AS (SELECT last_before, first_after FROM ({_GAPS_SQL}) WHERE gap_seconds IS NOT NULL
              ORDER BY gap_seconds DESC, last_before ASC LIMIT 1),
     sw AS (SELECT min(rated_epoch) FILTER (WHERE rating IS NOT NULL AND rating <> floor(rating)) AS s FROM ratings),
     e AS (SELECT CASE WHEN r.rated_epoch <= hole.last_before THEN 'early'
                       WHEN r.rated_epoch >= hole.first_after AND (sw.s IS NULL OR r.rated_epoch < sw.s) THEN 'whole_star'
                       WHEN r.rated_epoch >= sw.s THEN 'half_star' END AS era, r.*
           FROM ratings r, hole, sw)
SELECT era, make_timestamp(min(rated_epoch) * 1000000) AS starts_at,
       make_timestamp(max(rated_epoch) * 1000000) AS ends_at, count(*) AS n,
       count(DISTINCT user_id) AS users, count(DISTINCT rating) AS distinct_values
FROM e WHERE era IS NOT NULL GROUP BY era
"""

HALF_STAR_UPTAKE_SQL = f"""
WITH u AS (
  SELECT date_trunc('month', {_TS}) AS mo, user_id, count(*) AS n,
         count(*) FILTER (WHERE rating <> floor(rating)) AS f
  FROM ratings WHERE rating IS NOT NULL AND {_TS} >= TIMESTAMP '2003-02-18 00:00:00'
  GROUP BY 1, 2)
SELECT mo, count(*) AS raters, count(*) FILTER (WHERE f > 0) AS half_star_raters,
       round(100.0 * count(*) FILTER (WHERE f > 0) / count(*), 1) AS rater_pct,
       round(100.0 * sum(f) / sum(n), 1) AS row_pct
FROM u GROUP BY mo
"""

ERA_USER_OVERLAP_SQL = f"""
WITH e AS (SELECT user_id, {_ERA_SQL} AS era FROM ratings),
     ue AS (SELECT user_id, era, count(*) AS n FROM e WHERE era IS NOT NULL GROUP BY 1, 2),
     m AS (SELECT user_id, count(*) > 1 AS multi FROM ue GROUP BY user_id)
SELECT era, count(*) AS raters, count(*) FILTER (WHERE multi) AS multi_era_raters,
       sum(n) AS rows, coalesce(sum(n) FILTER (WHERE multi), 0) AS multi_era_rows,
       round(100.0 * coalesce(sum(n) FILTER (WHERE multi), 0) / sum(n), 1) AS multi_era_row_pct
FROM ue JOIN m USING (user_id) GROUP BY era
"""

RERATING_DRIFT_SQL = f"""
WITH v AS (SELECT user_id, movie_id, rating, rated_epoch,
                  row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch, rating) AS up,
                  row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC, rating DESC) AS down
           FROM ratings WHERE rating IS NOT NULL AND rated_epoch IS NOT NULL),
     p AS (SELECT max(rated_epoch) FILTER (WHERE up = 1) AS rated_epoch,
                  max(rating) FILTER (WHERE up = 1) AS v0,
                  max(rated_epoch) FILTER (WHERE down = 1) AS t1,
                  max(rating) FILTER (WHERE down = 1) AS v1
           FROM v GROUP BY user_id, movie_id HAVING min(rating) <> max(rating))
SELECT {_ERA_SQL} AS era, v1 - v0 AS change,
       CASE WHEN t1 - rated_epoch < 86400 THEN 'a: under 1 day'
            WHEN t1 - rated_epoch < 7 * 86400 THEN 'b: 1-6 days'
            WHEN t1 - rated_epoch < 30 * 86400 THEN 'c: 7-29 days'
            WHEN t1 - rated_epoch < 365 * 86400 THEN 'd: 30-364 days'
            ELSE 'e: 365+ days' END AS gap_band,
       count(*) AS pairs
FROM p GROUP BY ALL
"""
