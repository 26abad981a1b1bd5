"""Next-bar models trained on the feature table with Spark MLlib.

Training uses bars before a time cut and scoring the bars at or after it,
so no bar is scored by a model that saw it. The cut is a quantile of bar
start times (computed with a mergeable sketch), and the inputs are scale-free
transforms of the feature columns: returns, volatilities, moving averages
relative to the close and log volumes. MLlib fits both models with
distributed tree aggregation; nothing is collected but model coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_INPUTS = [
    "return_1", "rolling_vol_5", "rolling_vol_20", "log_volume_5", "log_num_trades",
    "ma_5_gap", "ma_20_gap", "has_vol_20", "has_ma_20",
]
TRAIN_FRACTION = 0.8


def model_inputs(features: DataFrame) -> DataFrame:
    """Add the model's input columns; NULL 20-bar columns become 0 with a presence flag."""
    close = F.col("close_price")
    return features.select(
        "*",
        F.log1p(F.greatest(F.col("rolling_volume_5"), F.lit(0.0))).alias("log_volume_5"),
        F.log1p(F.greatest(F.col("num_trades").cast("double"), F.lit(0.0))).alias("log_num_trades"),
        F.coalesce(F.try_divide(F.col("ma_5"), close) - 1, F.lit(0.0)).alias("ma_5_gap"),
        F.coalesce(F.try_divide(F.col("ma_20"), close) - 1, F.lit(0.0)).alias("ma_20_gap"),
        F.col("rolling_vol_20").isNotNull().cast("double").alias("has_vol_20"),
        F.col("ma_20").isNotNull().cast("double").alias("has_ma_20"),
    ).fillna(0.0, subset=["rolling_vol_20"])


def time_cut(features: DataFrame, train_fraction: float = TRAIN_FRACTION):
    """Bar start time below which rows are used for training."""
    row = features.agg(F.percentile_approx(F.unix_micros("bar_start_time"), train_fraction, 10_000).alias("c")).first()
    return row["c"] if row is not None else None


def split_by_time(features: DataFrame, train_fraction: float = TRAIN_FRACTION) -> tuple[DataFrame, DataFrame]:
    """(train, test): rows before and at-or-after the time cut. A symbol's last row before the cut
    is in neither, since its target comes from the bar after it, which may be scored."""
    cut = time_cut(features, train_fraction)
    t = F.unix_micros("bar_start_time")
    if cut is None:
        return features.limit(0), features.limit(0)
    before = features.where(t < F.lit(cut))
    last = before.groupBy("symbol").agg(F.max("bar_start_time").alias("_last"))
    train = before.join(last, "symbol").where(F.col("bar_start_time") < F.col("_last")).select(*features.columns)
    return train, features.where(t >= F.lit(cut))


def _assembler_stages():
    assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="model_features", withMean=True, withStd=True)
    return [assembler, scaler]


def fit_direction_model(train: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Logistic regression of ``target_direction_1_ahead`` on the model inputs."""
    lr = LogisticRegression(featuresCol="model_features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    data = model_inputs(train).withColumn("label", F.col("target_direction_1_ahead").cast("double"))
    return Pipeline(stages=[*_assembler_stages(), lr]).fit(data)


def score_direction(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of an up bar next, the predicted label, and the actual label."""
    scored = model.transform(model_inputs(rows))
    return scored.select(
        "symbol", "bar_start_time", "day",
        vector_to_array("probability")[1].alias("prob_up"),
        F.col("prediction").cast("long").alias("predicted_direction"),
        F.col("target_direction_1_ahead").alias("actual_direction"),
    )


def fit_return_model(train: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Linear regression of ``target_return_1_ahead`` on the model inputs.

    Huber loss keeps the rare huge returns of bad prints from dominating the fit.
    """
    lr = LinearRegression(featuresCol="model_features", labelCol="target_return_1_ahead",
                          regParam=reg_param, maxIter=max_iter, elasticNetParam=0.0, loss="huber")
    return Pipeline(stages=[*_assembler_stages(), lr]).fit(model_inputs(train))


def score_return(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted and actual next-bar return."""
    scored = model.transform(model_inputs(rows))
    return scored.select(
        "symbol", "bar_start_time", "day",
        F.col("prediction").alias("predicted_return"),
        F.col("target_return_1_ahead").alias("actual_return"),
    )


def _training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick feature table, checkpointed once: the cut, the fit and the scoring all read it."""
    from quantlake.plans.queries import features_from_ticks
    from quantlake.sources.lake import scratch_root

    scratch_root(spark)
    return features_from_ticks(spark, data_dir).checkpoint(eager=True)


def next_bar_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the direction classifier on early bars of the tick feature table; score later bars."""
    train, test = split_by_time(_training_table(spark, data_dir))
    return score_direction(fit_direction_model(train), test)


def next_bar_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the return regression on early bars of the tick feature table; score later bars."""
    train, test = split_by_time(_training_table(spark, data_dir))
    return score_return(fit_return_model(train), test)
