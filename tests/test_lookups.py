"""The reminder threshold is read once per settings table and again when
the table's files change."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.sources.lookups import reminder_days


def test_threshold_is_read_again_after_a_rewrite(spark, tmp_path, small_folder):
    path = str(tmp_path / "reminder_config.parquet")
    settings = spark.read.parquet(f"{small_folder}/reminder_config.parquet")
    kind = dict(settings.dtypes)["reminder_time"]
    # Thresholds of 7 and then 9 days are made up for the test.
    settings.withColumn("reminder_time", F.lit(7).cast(kind)).write.parquet(path)
    assert reminder_days(spark.read.parquet(path)) == 7
    assert reminder_days(spark.read.parquet(path)) == 7
    settings.withColumn("reminder_time", F.lit(9).cast(kind)).write.mode("overwrite").parquet(path)
    assert reminder_days(spark.read.parquet(path)) == 9
