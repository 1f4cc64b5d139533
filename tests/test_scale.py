"""Steps whose memory, disk or number of passes must not grow faster than their input."""

import datetime as dt

from pyspark.sql import functions as F
from isobar.operators import imputation
from tests.test_plans import  text


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_weather_code_model_reads_stored_counts(spark, tmp_path):
    # Made-up readings.
    rows = spark.range(200).select(
        "id", (F.col("id") % 7).alias("SignificantWeatherCode"), F.lit("good").alias("VisibilityDescription"), F.lit(1.5).alias("ScreenTemperature"),
        F.lit(1000).alias("Pressure"), F.lit(3).alias("WindSpeed"))
    rows.write.parquet(str(tmp_path / "readings"))
    scored = imputation.holdout_accuracy(spark.read.parquet(str(tmp_path / "readings")))
    assert scored.inputFiles() == [] and scored.first().held_out > 0
