"""How many orders each customer will place in the coming quarter.

A customer orders at a steady rate, and the rates of all customers follow a gamma
distribution. The best estimate of a rate then lies between the customer's own count and the
mean of all. A few accounts order far more than that distribution allows; they keep their
own rate. A customer who has been silent for long, measured by that rate, may have left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.dates import key_to_date
from souk.session import checkpoint_root

YEAR = 365
WINDOW = 2 * YEAR      # days whose orders count for the rate
USUAL = 0.99           # share of customers that the gamma distribution describes
REGULAR_ORDERS = 8     # orders a year from which a silent year means that a customer has left


def forecast_orders(fact: DataFrame, dim_date: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per customer with an order before `start`: the expected number of orders from start to
    end, both included (prevision), and the number placed (reel), which the forecast doesn't use.

    `fact` has one row per order, as the cleaning leaves it.
    """
    days = (end - start).days + 1
    dated = fact.join(dim_date.select("id_temps"), "id_temps").select("id_client", F.datediff(F.lit(start), key_to_date("id_temps")).alias("ago"))

    def orders(low: int, high: int):
        return F.count_if(F.col("ago").between(low, high))

    checkpoint_root(fact.sparkSession)
    per = dated.groupBy("id_client").agg(
        orders(1, WINDOW).alias("n"), orders(1, YEAR).alias("last_year"), orders(YEAR + 1, WINDOW).alias("year_before"),
        orders(YEAR - days + 1, YEAR).alias("same_quarter"), F.min(F.when(F.col("ago") > 0, F.col("ago"))).alias("silent"),
        orders(1 - days, 0).alias("reel")).where("silent IS NOT NULL").checkpoint()  # the statistics and the forecast read it
    limit = per.agg(F.coalesce(F.percentile_approx("n", USUAL), F.lit(0))).first()[0]
    regular = F.col("year_before") >= REGULAR_ORDERS
    s = per.agg(F.avg(F.when(F.col("n") <= limit, F.col("n"))).alias("mean"), F.var_samp(F.when(F.col("n") <= limit, F.col("n"))).alias("variance"),
                F.sum("last_year").alias("last_year"), F.sum("year_before").alias("year_before"), F.sum("same_quarter").alias("same_quarter"),
                F.avg(F.when(regular, (F.col("last_year") == 0).cast("double"))).alias("left")).first()
    mean, spread = s.mean or 0.0, max((s.variance or 0.0) - (s.mean or 0.0), 1e-9)
    weight = mean / spread                                                     # of the mean of all, in windows observed
    growth = s.last_year / s.year_before if s.last_year and s.year_before else 1.0
    season = s.same_quarter * YEAR / (s.last_year * days) if s.same_quarter else 1.0
    leaving = max(s.left or 0.0, 1e-6) / YEAR                                  # chance a day
    rate = F.when(F.col("n") <= limit, (F.lit(mean * weight) + F.col("n")) / (1 + weight)).otherwise(F.col("n")) / WINDOW
    # Chance of being there still after `silent` days without an order (Schmittlein, Morrison and Colombo 1987).
    both = rate + leaving
    still = 1 / (1 + leaving / both * (F.exp(F.least(both * (F.col("silent") - 1), F.lit(50.0))) - 1))
    return per.select("id_client", (rate * still * days * season * growth).alias("prevision"), F.col("reel").cast("bigint").alias("reel"))
