"""Predictive models trained with Spark ML on the cleaned trips and the warehouse.

Both models train on a deterministic split (a hash of each row's key columns picks about
one row in five for testing), so reruns and recomputed partitions see the same split.
Each returns one row of held-out metrics next to a trivial baseline, so a user can see
whether the model learned anything.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST_SHARE_BUCKETS = 5


def _split(df: DataFrame, key_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(TEST_SHARE_BUCKETS))
    tagged = df.withColumn("_bucket", bucket)
    return tagged.filter(F.col("_bucket") != 0).drop("_bucket"), tagged.filter(F.col("_bucket") == 0).drop("_bucket")


TIP_FEATURES = ["fare", "distance", "duration", "pickup_hour", "pickup_weekday"]


def tip_training_rows(trips: DataFrame) -> DataFrame:
    """Card trips with a known tip: fare, distance, duration and pickup time as features."""
    return (trips.filter((F.col("payment_type") == "CRD") & F.col("tip_amount").isNotNull()
                         & F.col("trip_time_in_secs").isNotNull())
            .select(F.col("fare_amount").cast("double").alias("fare"),
                    F.col("trip_distance").cast("double").alias("distance"),
                    F.col("trip_time_in_secs").cast("double").alias("duration"),
                    F.hour("pickup_datetime").cast("double").alias("pickup_hour"),
                    F.dayofweek("pickup_datetime").cast("double").alias("pickup_weekday"),
                    F.col("tip_amount").cast("double").alias("label"),
                    "hack_license", "pickup_datetime", "medallion"))


def tip_amount_model(trips: DataFrame, max_iter: int = 20):
    """Gradient-boosted trees predicting the tip of a card trip; returns the fitted model
    and a one-row metrics DataFrame (held-out RMSE and R2, and the RMSE of predicting the
    training mean)."""
    rows = tip_training_rows(trips).persist()
    train, test = _split(rows, ["hack_license", "medallion", "pickup_datetime", "fare", "distance", "duration"])
    assembler = VectorAssembler(inputCols=TIP_FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, GBTRegressor(maxIter=max_iter, maxDepth=5, seed=7)]).fit(train)
    predicted = model.transform(test)
    rmse = RegressionEvaluator(metricName="rmse").evaluate(predicted)
    r2 = RegressionEvaluator(metricName="r2").evaluate(predicted)
    mean = train.agg(F.avg("label")).first()[0]
    baseline = RegressionEvaluator(metricName="rmse").evaluate(test.withColumn("prediction", F.lit(mean)))
    spark = trips.sparkSession
    metrics = spark.createDataFrame(
        [("gbt_tip_amount", train.count(), test.count(), float(rmse), float(r2), float(baseline))],
        "model string, train_rows long, test_rows long, rmse double, r2 double, baseline_rmse double")
    rows.unpersist()
    return model, metrics


LATE_CATEGORIES = ["o_orderpriority", "l_shipmode", "l_shipinstruct", "p_container"]
LATE_NUMBERS = ["l_quantity", "l_discount", "o_totalprice", "p_size", "p_retailprice", "s_acctbal",
                "commit_lead_days", "ship_lag_days", "ship_month"]


def late_training_rows(t) -> DataFrame:
    """One row per line joined to its order, part and supplier, labelled 1 when received
    after its commit date. Features use only what is known when the line ships."""
    lines = t["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_discount",
                                 "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipmode", "l_shipinstruct")
    orders = t["orders"].select("o_orderkey", "o_orderdate", "o_orderpriority", "o_totalprice")
    # Of an order with several rows, the first by date, priority and price.
    orders = (orders.groupBy("o_orderkey").agg(F.min(F.struct("o_orderdate", "o_orderpriority", "o_totalprice")).alias("o"))
              .select("o_orderkey", "o.*"))
    parts = t["part"].select("p_partkey", "p_size", "p_retailprice", "p_container")
    suppliers = t["supplier"].select("s_suppkey", "s_acctbal")
    joined = (lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
              .join(parts, F.col("l_partkey") == F.col("p_partkey"))
              .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey")))
    return (joined
            .select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey",
                    *[F.col(c) for c in LATE_CATEGORIES],
                    F.col("l_quantity").cast("double").alias("l_quantity"),
                    F.col("l_discount").cast("double").alias("l_discount"),
                    F.col("o_totalprice").cast("double").alias("o_totalprice"),
                    F.col("p_size").cast("double").alias("p_size"),
                    F.col("p_retailprice").cast("double").alias("p_retailprice"),
                    F.col("s_acctbal").cast("double").alias("s_acctbal"),
                    F.datediff("l_commitdate", "l_shipdate").cast("double").alias("commit_lead_days"),
                    F.datediff("l_shipdate", "o_orderdate").cast("double").alias("ship_lag_days"),
                    F.month("l_shipdate").cast("double").alias("ship_month"),
                    (F.col("l_receiptdate") > F.col("l_commitdate")).cast("double").alias("label")))


def late_delivery_model(t, max_iter: int = 50):
    """Logistic regression predicting a late receipt; returns the fitted model and a
    one-row metrics DataFrame (held-out area under ROC, accuracy, and the accuracy of always
    predicting the majority class)."""
    rows = late_training_rows(t).persist()
    train, test = _split(rows, ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"])
    indexer = StringIndexer(inputCols=LATE_CATEGORIES, outputCols=[f"{c}_idx" for c in LATE_CATEGORIES],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in LATE_CATEGORIES],
                            outputCols=[f"{c}_vec" for c in LATE_CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in LATE_CATEGORIES] + LATE_NUMBERS, outputCol="features")
    lr = LogisticRegression(maxIter=max_iter, regParam=0.01, standardization=True)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    predicted = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(predicted)
    stats = predicted.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                          F.avg("label").alias("late_share"), F.count(F.lit(1)).alias("n")).first()
    majority = max(stats.late_share, 1 - stats.late_share)
    spark = rows.sparkSession
    metrics = spark.createDataFrame(
        [("logistic_late_delivery", train.count(), int(stats.n), float(auc), float(stats.accuracy), float(majority))],
        "model string, train_rows long, test_rows long, auc double, accuracy double, majority_accuracy double")
    rows.unpersist()
    return model, metrics
