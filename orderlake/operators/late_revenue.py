"""What recent days will have earned once their late orders are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SUM_TYPE
from ..session import materialize


def expected_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per order date so far, and expected in the end: (order_date, known_revenue, expected_revenue).

    A fact's age is the number of days from its order date to its load. How much revenue grows from one age to
    the next is taken over all order dates that have reached it since loads began, and a day is expected to grow by all
    ages ahead of it. Facts without an order date, load time or amount don't count, nor do days after the last load.

    Facts fold to one row per order date and age. Each then adds to a range of ages, which takes two rows, a start
    and an end, and one running sum over ages; so what follows is as small as the calendar, whatever the fact's size.
    """
    loaded = F.to_date("ingested_at")
    dated = fact.where("order_date is not null and ingested_at is not null and final_amount is not null")
    cells = materialize(dated.groupBy("order_date", loaded.alias("loaded")).agg(F.sum("final_amount").alias("revenue")), "revenue-by-age")
    # One row.
    span = F.broadcast(cells.agg(F.min("loaded").alias("first_load"), F.max("loaded").alias("last_load")))
    aged = cells.crossJoin(span).where("order_date <= last_load").withColumns({
        "age": F.greatest(F.date_diff("loaded", "order_date"), F.lit(0)), "reached": F.date_diff("last_load", "order_date")})

    # Of a day that has reached age r, ages 0 to r - 1 say how revenue grew from there to the next age.
    seen = aged.where("order_date >= first_load")
    now, later = F.col("age"), F.greatest(F.col("age") - 1, F.lit(0))
    zero, amount = F.lit(0).cast(SUM_TYPE), F.col("revenue").cast(SUM_TYPE)
    steps = seen.select("reached", F.explode(F.array(
        F.struct(now.alias("from_age"), amount.alias("before"), zero.alias("after")),
        F.struct(later.alias("from_age"), zero.alias("before"), amount.alias("after")))).alias("s")).where("s.from_age < reached")
    edges = steps.select(F.explode(F.array(
        F.struct(F.col("s.from_age").alias("age"), F.col("s.before").alias("before"), F.col("s.after").alias("after")),
        F.struct(F.col("reached").alias("age"), (-F.col("s.before")).alias("before"), (-F.col("s.after")).alias("after")))).alias("e")).groupBy("e.age").agg(
        F.sum("e.before").alias("before"), F.sum("e.after").alias("after"))
    so_far = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    next_age = F.lead("age").over(Window.orderBy("age"))
    growth = (edges.select("age", next_age.alias("until"), F.sum("before").over(so_far).alias("before"), F.sum("after").over(so_far).alias("after"))
              .where("before <> 0 and until is not null")
              .select("age", "until", (F.col("after").cast("double") / F.col("before").cast("double")).alias("each")))
    factors = F.broadcast(growth.agg(F.collect_list(F.struct("age", "until", "each")).alias("factors")))

    days = aged.groupBy("order_date", "reached").agg(F.sum("revenue").cast(SUM_TYPE).alias("known_revenue"))
    ahead = F.aggregate("factors", F.lit(1.0), lambda total, f: total * F.pow(f.each, F.greatest(f.until - F.greatest(f.age, F.col("reached")), F.lit(0))))
    return days.crossJoin(factors).select("order_date", "known_revenue", (F.col("known_revenue").cast("double") * ahead).alias("expected_revenue"))
