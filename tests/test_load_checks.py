"""The load watermark and the table checks, on hand-worked rows."""

from pyspark.sql import functions as F

from velopanel.plans import operations, pipeline


def test_only_rows_after_the_watermark_are_new(spark):
    def rows(*times):
        return spark.createDataFrame([(t,) for t in times], "last_updated long")

    incoming = rows(5, 7, 7, 8, None)
    assert sorted(r[0] for r in pipeline.watermark_new_rows(incoming, rows(3, 5, None)).collect()) == [7, 7, 8]
    assert pipeline.watermark_new_rows(incoming, rows(8)).collect() == []
    assert sorted(r[0] for r in pipeline.watermark_new_rows(incoming, rows(None)).collect()) == [5, 7, 7, 8]


def test_table_checks_count_each_violation(spark):
    times = [("a", 1), ("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", None), ("c", None)]
    silver = spark.createDataFrame(times, "station_id string, seconds long")
    silver = silver.select("station_id", F.timestamp_seconds("seconds").alias("status_timestamp"))
    keys = "station_id string, date_key int, hour_key int"
    dates = spark.createDataFrame([(20240101,), (None,)], "date_key int")
    hours = spark.createDataFrame([(1,), (2,)], "hour_key int")
    availability = spark.createDataFrame(
        [("a", 20240101, 1, 5), ("a", 20240102, 1, 5), ("b", 20240102, 3, 5), ("b", None, None, None), ("b", None, None, None)],
        f"{keys}, seconds long").withColumn("status_timestamp", F.timestamp_seconds("seconds"))
    targets = spark.createDataFrame([("a", 20240101, 4), ("b", 20240101, 2)], keys)
    mart = spark.createDataFrame([("a", 20240101, 1), ("a", 20240101, 1), ("b", 20240101, 1)], keys)
    found = operations.table_checks(silver, dates, hours, availability, targets, mart).collect()
    assert {r.check_name: r.violations for r in found} == {
        "silver_grain": 2, "silver_null_time": 2, "availability_grain": 1, "availability_orphan_date": 4, "availability_orphan_hour": 3,
        "target_orphan_date": 0, "target_orphan_hour": 1, "training_mart_grain": 1,
    }
    assert len(found) == 8
    none = [t.limit(0) for t in (silver, dates, hours, availability, targets, mart)]
    assert [r.violations for r in operations.table_checks(*none).collect()] == [0] * 8
