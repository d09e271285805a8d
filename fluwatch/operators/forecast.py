"""Four-week-ahead forecasts of weekly weighted ILI.

ILI is strongly seasonal.  A week's forecast starts from the state's own mean for that
time of the year in earlier years.  To it is added a share of how far the state was from
its seasonal mean four weeks before.  The share is a regression over all states, fitted
anew for each week on what was known four weeks before it.  Without earlier years, the
state's last known value stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

AHEAD_DAYS = 28
YEAR_DAYS = 364  # whole weeks
# The weeks beside the same week of an earlier year count a little.
NEIGHBOURS = {-7: 0.1, 0: 1.0, 7: 0.1}


def seasonal_means(history: DataFrame, last_day: Column) -> DataFrame:
    """(state, week_ending, seasonal) up to ``last_day``, each from weeks about a year or more before."""
    known = history.filter("wili_pct IS NOT NULL")
    years = F.expr(f"sequence(1, greatest(1, cast(datediff(last_day, week_ending) / {YEAR_DAYS} + 1 AS INT)))")
    near = F.explode(F.array(*[F.struct(F.lit(d).alias("days"), F.lit(w).alias("weight")) for d, w in NEIGHBOURS.items()]))
    spread = known.withColumn("last_day", last_day).withColumn("years", F.explode(years)).withColumn("near", near)
    week = F.expr(f"date_add(week_ending, years * {YEAR_DAYS} + near.days)")
    return (
        spread.select("state", week.alias("week_ending"), "wili_pct", "near.weight", "last_day").filter("week_ending <= last_day")
        .groupBy("state", "week_ending").agg((F.sum(F.col("wili_pct") * F.col("weight")) / F.sum("weight")).alias("seasonal"))
    )


def forecast_wili(curated: DataFrame, weeks_ahead: int = AHEAD_DAYS // 7) -> DataFrame:
    """(state, week_ending, wili_pct, forecast_wili_pct) of the last 52 weeks and the next ``weeks_ahead``.

    A past week's forecast uses only weeks that end ``AHEAD_DAYS`` or more before it.
    """
    history = curated.select("state", "week_ending", "wili_pct")
    last = history.agg(F.max("week_ending")).first()[0]
    if last is None:
        return history.withColumn("forecast_wili_pct", F.lit(None).cast("double"))
    future = history.select("state").distinct().select(
        "state", F.explode(F.expr(f"transform(sequence(1, {weeks_ahead}), k -> date_add(DATE'{last}', 7 * k))")).alias("week_ending"),
        F.lit(None).cast("double").alias("wili_pct"))
    weeks = history.unionByName(future)
    seasonal = seasonal_means(history, F.date_add(F.lit(last), 7 * weeks_ahead))

    by_state = Window.partitionBy("state").orderBy("day")
    day = F.datediff("week_ending", F.lit("1970-01-01"))
    rows = weeks.join(seasonal, ["state", "week_ending"], "left").withColumn("day", day).withColumn("off", F.col("wili_pct") - F.col("seasonal"))
    rows = rows.withColumns({
        "off_before": F.max("off").over(by_state.rangeBetween(-AHEAD_DAYS, -AHEAD_DAYS)),
        "last_known": F.last("wili_pct", ignorenulls=True).over(by_state.rangeBetween(Window.unboundedPreceding, -AHEAD_DAYS)),
    })
    # One row a week, so the running sums are over a short table.
    known = Window.partitionBy(F.lit(0)).orderBy("day").rangeBetween(Window.unboundedPreceding, -AHEAD_DAYS)
    sums = rows.groupBy("day").agg(
        F.sum(F.col("off") * F.col("off_before")).alias("both"), F.sum(F.when(F.col("off").isNotNull(), F.pow("off_before", F.lit(2)))).alias("square"))
    shares = sums.select("day", F.try_divide(F.sum("both").over(known), F.sum("square").over(known)).alias("share"))

    moved = F.col("seasonal") + F.coalesce(F.col("share") * F.col("off_before"), F.lit(0.0))
    value = F.coalesce(moved, F.col("last_known"))
    forecast = F.when(value.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), value)))
    return rows.join(shares, "day").filter(F.col("week_ending") > F.date_sub(F.lit(last), YEAR_DAYS)).select(
        "state", "week_ending", "wili_pct", forecast.alias("forecast_wili_pct"))
