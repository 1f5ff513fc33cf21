"""Predictive models over the order fact: return risk and a daily revenue forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["category", "brand", "membership_tier", "gender", "payment_method", "order_status"]
NUMERIC = ["quantity", "unit_price", "discount_pct", "delivery_days", "age", "final_amount"]


def return_features(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order, product and customer attributes per fact, with the return label (null when unknown)."""
    joined = (fact.join(products.select("product_id", "category", "brand"), "product_id", "left")
              .join(customers.select("customer_id", "membership_tier", "gender", "age"), "customer_id", "left"))
    cols = [F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL]
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC]
    label = F.col("is_returned").cast("double").alias("label")
    return joined.select("order_id", *cols, *nums, label)


def train_return_model(features: DataFrame, test_share: float = 0.2):
    """Fit a logistic regression on labelled orders (held-out split by order id hash).

    Returns (model, test_auc, split_column) where the split is deterministic per order.
    """
    split = F.when(F.pmod(F.xxhash64("order_id"), F.lit(100)) < int(test_share * 100), "test").otherwise("train")
    labelled = features.where(F.col("label").isNotNull()).withColumn("split", split)
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features"),
              LogisticRegression(maxIter=50, regParam=0.01)]
    model = Pipeline(stages=stages).fit(labelled.where(F.col("split") == "train"))
    test = model.transform(labelled.where(F.col("split") == "test"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)
    return model, auc, split


def score_returns(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Train on labelled orders and score every order: probability of being returned.

    Columns: order_id, split ('train', 'test', or 'new' for orders without a label), is_returned,
    return_probability, and the held-out ROC AUC of the model.
    """
    features = return_features(fact, products, customers)
    model, auc, split = train_return_model(features)
    scored = model.transform(features.withColumn("split", F.when(F.col("label").isNull(), "new").otherwise(split)))
    prob = vector_to_array("probability")[1]
    return scored.select("order_id", "split", F.col("label").cast("boolean").alias("is_returned"),
                         prob.alias("return_probability"), F.lit(auc).alias("test_auc"))


def revenue_forecast(fact: DataFrame, products: DataFrame, horizon: int = 30) -> DataFrame:
    """Next ``horizon`` days of revenue per category: linear trend plus a weekday effect.

    Per category, daily revenue from its first to the overall last order date (days without
    sales count as zero) is fitted by least squares with closed-form sums, then each weekday's
    mean residual is added. Everything is grouped aggregation; no series leaves the executors.
    """
    daily = (fact.where(F.col("order_date").isNotNull()).select("product_id", "order_date", "final_amount")
             .join(products.select("product_id", "category"), "product_id")
             .groupBy("category", "order_date").agg(F.sum("final_amount").cast("double").alias("y")))
    last = daily.agg(F.max("order_date").alias("_last"))
    spans = (daily.groupBy("category").agg(F.min("order_date").alias("_first")).withColumn("_k", F.lit(1))
             .join(F.broadcast(last.withColumn("_k", F.lit(1))), "_k").drop("_k"))
    days = spans.select("category", "_first", "_last",
                        F.explode(F.sequence("_first", "_last")).alias("order_date"))
    d = daily.select(F.col("category").alias("_c"), F.col("order_date").alias("_d"), "y")
    series = (days.join(d, days["category"].eqNullSafe(d["_c"]) & (days["order_date"] == d["_d"]), "left")
              .select("category", "order_date", "_first", "_last", F.coalesce("y", F.lit(0.0)).alias("y"),
                      F.datediff("order_date", "_first").cast("double").alias("t")))
    fit = series.groupBy("category", "_first", "_last").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    coef = fit.select(F.col("category").alias("_c"), "a", "b")
    resid = (series.join(coef, series["category"].eqNullSafe(coef["_c"]))
             .groupBy("category", F.dayofweek("order_date").alias("dow"))
             .agg(F.avg(F.col("y") - (F.col("a") + F.col("b") * F.col("t"))).alias("effect")))
    future = fit.select("category", "a", "b", "_first", "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    future = future.withColumn("forecast_date", F.date_add("_last", F.col("h")))
    out = (future.join(resid, (future["category"].eqNullSafe(resid["category"]))
                       & (F.dayofweek(future["forecast_date"]) == resid["dow"]), "left")
           .select(future["category"], "forecast_date",
                   (F.col("a") + F.col("b") * F.datediff("forecast_date", "_first").cast("double")
                    + F.coalesce("effect", F.lit(0.0))).alias("forecast_revenue")))
    return out.withColumn("forecast_revenue", F.greatest(F.col("forecast_revenue"), F.lit(0.0)))
