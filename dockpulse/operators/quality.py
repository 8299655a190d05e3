"""Data-quality checks on readings and on operator-submitted edits, and the
append of accepted edits to the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.operators.readings import readings
from dockpulse.operators.sequence import chunk_width, with_running
from dockpulse.schemas import STATION_COLUMNS, VIEW_COLUMNS

RESUBMIT_SECONDS = 10


def level_anomalies(snap: DataFrame) -> DataFrame:
    """Readings whose dock counts are impossible or inconsistent, with every
    broken rule in a fixed order."""
    cols = ["seq", "key", "id", "dock_bikes", "free_bases", "reservations_count", "total_bases"]
    b, f, r, t = (F.col(c) for c in ("dock_bikes", "free_bases", "reservations_count",
                                     "total_bases"))
    rules = [
        ("negative_bikes", b < 0),
        ("over_capacity", b > t),
        ("no_capacity", t == 0),
        ("negative_free", f < 0),
        ("count_mismatch", (b.cast("bigint") + f + r) > t),
    ]
    flagged = snap.where(F.greatest(*[F.coalesce(c, F.lit(False)) for _, c in rules]))
    flagged = readings(flagged, cols)
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())
    return flagged.select(*cols, reasons.alias("reasons"))


def _distinct_edits(edits: DataFrame) -> DataFrame:
    return edits.distinct()


def _fields_null(station: str = "station"):
    return F.greatest(*[F.col(f"{station}.{c}").isNull() for c in STATION_COLUMNS])


def edit_validation(edits: DataFrame, snap: DataFrame,
                    resubmit_seconds: int = RESUBMIT_SECONDS) -> DataFrame:
    """Rejected or suspicious edits with reasons: null_station, null_field,
    unknown_id, zero_capacity, resubmitted (same station and submitter as an
    earlier edit within resubmit_seconds)."""
    e = _distinct_edits(edits)
    known = snap.select(F.col("key").alias("_id")).unionByName(
        snap.select(F.col("id").alias("_id"))).where(F.col("_id").isNotNull()).distinct()
    e = e.join(known, e["station.id"] == known["_id"], "left")
    # Edits without a station have no earlier copy; each stands alone.
    alone = F.when(F.col("station").isNull(), F.col("edit_id"))
    w = Window.partitionBy("station", "submitted_by", alone).orderBy("submitted_at", "edit_id")
    prev_at = F.lag("submitted_at").over(w)
    e = e.withColumn("_prev_at", prev_at)
    within = (F.unix_micros("submitted_at") - F.unix_micros("_prev_at")) <= F.lit(
        resubmit_seconds * 1_000_000)
    station_null = F.col("station").isNull()
    checks = [
        ("null_station", station_null),
        ("null_field", ~station_null & _fields_null()),
        ("unknown_id", ~station_null & F.col("station.id").isNotNull() & F.col("_id").isNull()),
        ("zero_capacity", ~station_null & (F.col("station.total_bases") == 0)),
        ("resubmitted", ~station_null & F.col("_prev_at").isNotNull() & within),
    ]
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                 for n, c in checks]), lambda x: x.isNotNull())
    out = e.select("edit_id", "submitted_by", reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)


def split_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid edits, invalid edits with their reason), each edit once. An edit is
    valid if it has a station with all 13 fields."""
    e = _distinct_edits(edits)
    valid = F.col("station").isNotNull() & ~_fields_null()
    reason = F.when(F.col("station").isNull(), "null_station").otherwise("null_field")
    return e.where(valid), e.where(~valid).select("edit_id", reason.alias("reason"))


def edit_append(edits: DataFrame, snap: DataFrame, width: int | None = None) -> tuple[DataFrame,
                                                                                   DataFrame]:
    """(rows to append with their edit_id, invalid edits).

    Valid edits (station and all 13 fields present) are numbered 1, 2, ... by
    (submitted_at, edit_id) and get seq = M + rank, M being the greatest seq
    already in the history, so each lands after everything there. The rank
    is a running count over submission time, cut into time ranges sized
    from the data (width, default: measured), not a single-task window; M
    is a one-row aggregate.
    """
    valid, invalid = split_edits(edits)
    valid = valid.select("edit_id", "submitted_at", "station", F.unix_micros("submitted_at").alias("_t"))
    if width is None:
        width = chunk_width(valid, "_t")
    ranked = with_running(valid, [], ["_t", "edit_id"], {"_rank": ("sum", F.lit(1))},
                          width=width, chunk_col="_t")
    # M is one number; a one-row aggregate job fetches it.
    top = snap.agg(F.max("seq")).first()[0] or 0
    out = ranked.select((F.lit(int(top)).cast("bigint") + F.col("_rank")).alias("seq"),
                      F.col("station.id").alias("key"),
                      F.col("submitted_at").alias("event_time"),
                      *[F.col(f"station.{c}").alias(c) for c in STATION_COLUMNS], "edit_id")
    return out.select("seq", *[c for c in VIEW_COLUMNS if c != "seq"], "edit_id"), invalid
