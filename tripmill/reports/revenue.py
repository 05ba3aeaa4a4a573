"""Monthly fleet revenue, and month-over-month growth of the mean total amount by charge component."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import rounded_sql
from tripmill.functions.reshape import labeled_struct_array
from tripmill.functions.times import add_one_month, pickup_month
from tripmill.operators.curation import CURATION_SQL, filter_valid_trips
from tripmill.schema import CHARGE_COLUMNS
from tripmill.sources.datasets import read_trips

REVENUE_COMPONENTS = ("total_amount", *CHARGE_COLUMNS)


def compute_fleet_revenue(valid_trips: DataFrame) -> DataFrame:
    """Compute gross revenue, refunds and net revenue per month, along with the average monthly net revenue."""
    total_amount = F.col("total_amount")

    def rounded_sum(amount: Column) -> Column:
        return F.round(F.coalesce(F.sum(amount), F.lit(0.0)), 2)

    monthly_revenue = valid_trips.groupBy(pickup_month()).agg(
        F.count("*").alias("total_trips"),
        rounded_sum(F.when(total_amount > 0, total_amount)).alias("gross_amount"),
        rounded_sum(F.when(total_amount < 0, total_amount)).alias("adjustments"),
        rounded_sum(total_amount).alias("net_amount"),
    )
    return monthly_revenue.withColumn(
        "avg_monthly_net", F.avg("net_amount").over(Window.partitionBy())
    )


def compute_component_growth(valid_trips: DataFrame) -> DataFrame:
    """Compare the mean total amount and the mean of each charge per billed trip with the previous calendar month."""
    agg_exprs = {
        name: {"avg_amount": F.avg(F.coalesce(name, F.lit(0.0)))}
        for name in REVENUE_COMPONENTS
    }
    monthly_means = (
        valid_trips.where(F.isnotnull("total_amount"))
        .groupBy(pickup_month())
        .agg(labeled_struct_array("component", agg_exprs).alias("means"))
        .select("pickup_month", F.inline("means"))
    )
    component_window = Window.partitionBy("component").orderBy("pickup_month")
    is_consecutive_month = F.lag(add_one_month("pickup_month")).over(
        component_window
    ) == F.col("pickup_month")
    with_previous = monthly_means.withColumn(
        "previous_avg_amount",
        F.when(is_consecutive_month, F.lag("avg_amount").over(component_window)),
    )
    return with_previous.withColumn(
        "growth_factor", F.try_divide("avg_amount", "previous_avg_amount")
    )


def monthly_fleet_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide revenue per month, along with the monthly average."""
    return compute_fleet_revenue(filter_valid_trips(read_trips(spark, data_dir)))


def monthly_amount_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month growth of the mean total amount and of each charge component."""
    return compute_component_growth(filter_valid_trips(read_trips(spark, data_dir)))


FLEET_REVENUE_SQL = f"""
WITH {CURATION_SQL},
months AS (
    SELECT pickup_month, count(*) AS total_trips,
        {rounded_sql("sum(if(total_amount > 0, total_amount, 0))")} AS gross_amount,
        {rounded_sql("sum(if(total_amount < 0, total_amount, 0))")} AS adjustments,
        {rounded_sql("sum(coalesce(total_amount, 0))")} AS net_amount
    FROM kept GROUP BY pickup_month
)
SELECT *, avg(net_amount) OVER () AS avg_monthly_net FROM months
"""

COMPONENT_GROWTH_SQL = f"""
WITH {CURATION_SQL},
cells AS (
    SELECT pickup_month, unnest({list(REVENUE_COMPONENTS)}) AS component, unnest([{", ".join(REVENUE_COMPONENTS)}]) AS amount
    FROM kept WHERE total_amount IS NOT NULL
),
means AS (SELECT pickup_month, component, avg(coalesce(amount, 0)) AS avg_amount FROM cells GROUP BY ALL)
SELECT later.*, earlier.avg_amount AS previous_avg_amount,
    later.avg_amount / nullif(earlier.avg_amount, 0) AS growth_factor
FROM means AS later LEFT JOIN means AS earlier
    ON later.component = earlier.component AND later.pickup_month = earlier.pickup_month + INTERVAL 1 MONTH
"""
