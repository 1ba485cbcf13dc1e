"""velopanel: bike-share station feed analytics on Spark.

The package turns polled station-status feeds into bronze, silver and gold
tables, estimates departures and arrivals from consecutive snapshots, and
serves point-in-time correct features, in batch or with Structured Streaming.

Layout:
    functions/  column expressions (calendar, keys, feed parsing, paths)
    sources/    table scans, payload parsing, archive writer and replay, fetching
    operators/  reusable DataFrame operators (ordered neighbours, as-of join,
                latest-per-key, merges, versioning)
    plans/      the models and jobs built from those pieces
    streaming/  Structured Streaming jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
