"""Reported times of feeds in their various spellings."""

from pyspark.sql import functions as F

from velopanel.functions.feeds import iso_text_seconds


def test_iso_texts_are_read_in_utc_in_any_session(spark):
    texts = {"2025-04-29": 1745884800, "2025-04-29T10:15:02Z": 1745921702, "2025-04-29T10:15:02": 1745921702,
             "2025-04-29T12:15:02+02:00": 1745921702, "soon": None}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", iso_text_seconds(F.col("t")).alias("s"))
        assert {r.t: r.s for r in rows.collect()} == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
