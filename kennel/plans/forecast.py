"""Monthly revenue forecast: linear trend times a calendar-month seasonal index.

Everything runs on the month rows of the time mart, which number a few
hundred at most whatever the data size; the fit is a handful of global
aggregates used as scalar subqueries, and the future months are generated
with ``sequence``.  Every month is kept and weighs as much as it has sales, so
that stray dates far outside the main span hardly bend the trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HORIZON = 12
# The coming months begin after the month by which this share of all sales was made.
DEFAULT_SALES_MADE = 0.99


def monthly_revenue_forecast(
    marts_time: DataFrame, horizon: int = DEFAULT_HORIZON, sales_made: float = DEFAULT_SALES_MADE
) -> DataFrame:
    """All dated months with their fitted values, and ``horizon`` coming months.

    Columns: year, month, month_name, is_forecast, monthly_revenue (NULL for
    forecast months), trend_revenue, seasonal_index, forecast_revenue.  A coming
    month that has sales already keeps its own row.
    """
    history = marts_time.where(F.col("year").isNotNull()).select(
        "year", "month", F.coalesce("monthly_revenue", F.lit(0.0)).alias("revenue"), "monthly_revenue", "order_count",
        (F.col("year") * 12 + F.col("month") - 1).alias("t"),
    )

    def mean(value: F.Column) -> F.Column:
        return F.try_divide(F.sum(value * F.col("order_count")), F.sum("order_count"))

    t, revenue = F.col("t").cast("double"), F.col("revenue")
    fit = history.agg(
        F.try_divide(mean(t * revenue) - mean(t) * mean(revenue), mean(t * t) - mean(t) * mean(t)).alias("slope"),
        mean(t).alias("t_mean"),
        mean(revenue).alias("r_mean"),
        F.percentile("t", F.lit(sales_made), F.col("order_count")).cast("int").alias("t_last"),
    )
    slope = F.coalesce(fit.select("slope").scalar(), F.lit(0.0))
    intercept = fit.select("r_mean").scalar() - slope * fit.select("t_mean").scalar()

    def trend(t: F.Column) -> F.Column:
        return intercept + slope * t

    seasonal = (
        history.select("month", "order_count", F.try_divide("revenue", trend(F.col("t"))).alias("ratio"))
        .groupBy("month")
        .agg(mean(F.col("ratio")).alias("seasonal_index"))
    )
    future = fit.select(
        F.explode(F.sequence(F.col("t_last") + 1, F.col("t_last") + horizon)).alias("t")
    ).select("t", (F.floor(F.col("t") / 12)).cast("int").alias("year"), (F.col("t") % 12 + 1).cast("int").alias("month"))
    future = future.join(history.select("t"), "t", "left_anti")
    rows = history.select("year", "month", "t", "monthly_revenue", F.lit(False).alias("is_forecast")).unionByName(
        future.select("year", "month", "t", F.lit(None).cast("double").alias("monthly_revenue"), F.lit(True).alias("is_forecast"))
    )
    index = F.coalesce(F.col("seasonal_index"), F.lit(1.0))
    return rows.join(seasonal, "month", "left").select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        "is_forecast",
        "monthly_revenue",
        trend(F.col("t")).alias("trend_revenue"),
        index.alias("seasonal_index"),
        (trend(F.col("t")) * index).alias("forecast_revenue"),
    ).orderBy("year", "month")
