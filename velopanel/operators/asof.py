"""Point-in-time (as-of) join without a range join.

For each left row at time ``t`` and for each feature view, find the view's
latest row of the same key with time in ``[t - ttl, t]``. Instead of a range
join (which would match every feature row inside the TTL), the left rows and
all views are unioned and sorted once per key and UTC day; each view's latest
row is carried forward as one struct, so a matched row's own NULL values are
never filled from older rows. The same pass gives each view's final row per
(key, day); a window over those few rows per key carries the latest across
days, so a hot key is never gathered into one task and each view is read once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velopanel.operators.sequence import LAST_CHUNK
from velopanel.session import shared_dir

DAY = 86400


@dataclass(frozen=True)
class FeatureView:
    """Rows of one feature view: a key, an event time, values and tie-breakers.

    Several rows at the same time resolve to the last one ordered by
    ``tie_break`` ascending, NULLs last.
    """

    name: str
    df: DataFrame
    values: list[str]
    ts: str = "event_timestamp"
    tie_break: list[str] = field(default_factory=list)


def _feature_struct(view: FeatureView) -> Column:
    return F.struct(F.col(view.ts).alias("__ts"), *[F.col(v) for v in view.values])


def point_in_time(
    left: DataFrame,
    views: list[FeatureView],
    key: str = "station_id",
    ts: str = "event_timestamp",
    ttl_seconds: int | None = 30 * DAY,
) -> DataFrame:
    """Left as-of join of ``left`` with every view; unmatched rows get NULLs.

    Runs one job to materialize the sorted pass below the shared folder.

    Returns the columns of ``left`` followed by each view's value columns.
    """
    left_cols = left.columns
    ties = max((len(v.tie_break) for v in views), default=0)
    tie_names = [f"__tie{i}" for i in range(ties)]

    def chunk_of(t: Column) -> Column:
        return F.coalesce(F.floor(F.unix_seconds(t) / DAY), F.lit(LAST_CHUNK))

    blank_feats = {f"__f_{v.name}": F.lit(None).cast(_feature_schema(v)) for v in views}
    lhs = left.select(
        F.col(key).alias("__key"), F.col(ts).alias("__t"), F.lit(1).alias("__side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("__left"),
        *[e.alias(n) for n, e in blank_feats.items()],
        *[F.lit(None).alias(t) for t in tie_names],
    )
    parts = [lhs]
    for v in views:
        # A NULL key matches nothing, as in an equi-join.
        rows = v.df.filter(F.col(v.ts).isNotNull() & F.col(key).isNotNull())
        feats = {n: (e if n != f"__f_{v.name}" else _feature_struct(v)) for n, e in blank_feats.items()}
        tie_cols = [F.col(c) for c in v.tie_break] + [F.lit(None)] * (ties - len(v.tie_break))
        parts.append(rows.select(
            F.col(key).alias("__key"), F.col(v.ts).alias("__t"), F.lit(0).alias("__side"),
            F.lit(None).cast(lhs.schema["__left"].dataType).alias("__left"),
            *[e.alias(n) for n, e in feats.items()],
            *[c.alias(t) for c, t in zip(tie_cols, tie_names)],
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    union = union.withColumn("__chunk", chunk_of(F.col("__t")))

    order = [F.col("__t").asc_nulls_last(), F.col("__side").asc()] + [F.col(t).asc_nulls_last() for t in tie_names]
    w = Window.partitionBy("__key", "__chunk").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One sorted pass per key and day yields the running latest row of each
    # view. Those of the day's last row are the day's final ones, so the
    # summary reuses this shuffle and sort.
    win = union.select(
        "__key", "__chunk", "__t", "__side", "__left",
        *[F.last(F.col(n), ignorenulls=True).over(running).alias(n) for n in blank_feats],
        F.lead(F.lit(False), 1, True).over(w).alias("__final"),
    )
    # Entity rows plus one row per key and day: no larger than the left side
    # plus the key-days. Materialized in the shared folder so the views are
    # computed once for both uses below.
    shared_dir(left.sparkSession)
    kept = win.filter((F.col("__side") == 1) | F.col("__final")).checkpoint()
    carried = kept.filter(F.col("__side") == 1).select("__key", "__chunk", "__t", "__left", *blank_feats)

    # Latest row of each view before each key's day, carried across days;
    # days that hold only entity rows are present too.
    ends = kept.filter("__final").select("__key", "__chunk", *blank_feats)
    wc = Window.partitionBy("__key").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = ends.select(
        "__key", "__chunk", *[F.last(F.col(f"__f_{v.name}"), ignorenulls=True).over(wc).alias(f"__b_{v.name}") for v in views]
    )
    joined = carried.join(summary, ["__key", "__chunk"], "left")

    out = [F.col(f"__left.{c}").alias(c) for c in left_cols]
    for v in views:
        feat = F.coalesce(F.col(f"__f_{v.name}"), F.col(f"__b_{v.name}"))
        ok = F.col("__t").isNotNull() & feat.isNotNull()
        if ttl_seconds is not None:
            ok = ok & (F.unix_micros(feat["__ts"]) >= F.unix_micros(F.col("__t")) - F.lit(ttl_seconds * 1_000_000))
        out += [F.when(ok, feat[c]).alias(c) for c in v.values]
    return joined.select(*out)


def _feature_schema(view: FeatureView):
    return view.df.select(_feature_struct(view).alias("s")).schema["s"].dataType
