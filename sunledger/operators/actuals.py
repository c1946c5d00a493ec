"""Observed generation: national actuals table and the regular site x time cube.

National actuals are one row per 30-minute period labelled by its end, the
latest revision of each period winning.  The site cube puts every site on
the same inclusive 30-minute grid by a backward as-of fill.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.functions.time import add_minutes, time_span
from sunledger.operators.revisions import latest_revision

MEASURES = ("generation_mw", "capacity_mwp", "installedcapacity_mwp")
PERIOD_MINUTES = 30


def latest_national(readings: DataFrame) -> DataFrame:
    """National readings reduced to the latest revision per ``datetime_gmt``.

    Columns: datetime_gmt, generation_mw, capacity_mwp, installedcapacity_mwp.
    One row per period end, so the result is bounded by the time span and
    joins against it are planned as broadcasts when it is small enough.
    """
    latest = latest_revision(
        readings.select("datetime_gmt", "updated_gmt", *MEASURES),
        keys=["datetime_gmt"],
        value_columns=list(MEASURES),
    )
    return latest.select("datetime_gmt", *MEASURES)


def national_actuals(readings: DataFrame, period_minutes: int = PERIOD_MINUTES) -> DataFrame:
    """The national actuals table: start, end and the three measures per period.

    ``end_datetime_utc`` is the reading's ``datetime_gmt``; the start is one
    period earlier.  Periods absent from the readings stay absent and a null
    generation stays null.
    """
    latest = latest_national(readings)
    return latest.select(
        add_minutes("datetime_gmt", -period_minutes).alias("start_datetime_utc"),
        F.col("datetime_gmt").alias("end_datetime_utc"),
        *MEASURES,
    )


def _slots(first: Column, end: Column, per_chunk: int) -> Column:
    """Slot indices ``first .. end - 1`` as an array of chunks of at most ``per_chunk`` (no huge arrays)."""
    chunk = F.sequence(F.floor(first / per_chunk), F.floor((end - 1) / per_chunk))
    return F.transform(
        chunk,
        lambda c: F.sequence(F.greatest(first, c * per_chunk), F.least(end - 1, c * per_chunk + per_chunk - 1)),
    )


def align_sites_to_grid(
    readings: DataFrame,
    sites: Sequence[int] = tuple(range(318)),
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    step_minutes: int = PERIOD_MINUTES,
    fill_value: float = 0.0,
) -> DataFrame:
    """Align each site's readings to the inclusive grid ``start..end`` by ``step``.

    Rules, per site, after keeping the latest revision per (site, time):

    * no reading at ``start`` but one at ``start + step``: that reading also
      stands at ``start``;
    * neither: the whole site is ``fill_value``;
    * otherwise each slot takes the whole latest reading at or before it
      (a null generation inside that reading stays null).

    Plan: the readings are reduced to the latest revision (one aggregation,
    combined map-side); which sites have a first or second slot comes from a
    narrow scan filtered to those two instants.  One window per site over the
    *readings only* (at most one per slot after de-duplication) finds where
    each reading stops standing; every reading then generates the grid slots
    it covers, day-sized chunk by chunk, and sites without a first slot
    generate fill slots.  The grid cells themselves are produced where they
    are written and never shuffled.  ``start``/``end`` default to the
    earliest and latest reading time.
    """
    spark: SparkSession = readings.sparkSession
    if start is None or end is None:
        lo, hi = time_span(readings, "datetime_gmt")
        start = start or lo
        end = end or hi
    if start is None:
        start = end = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    start, end = (t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc) for t in (start, end))
    sites = [int(s) for s in sites]
    step_us = step_minutes * 60_000_000
    n_slots = int((end - start) // dt.timedelta(minutes=step_minutes)) + 1
    per_day = max(1, (24 * 60) // step_minutes)
    start_lit = F.lit(start).cast("timestamp")
    second_lit = F.lit(start + dt.timedelta(minutes=step_minutes)).cast("timestamp")
    in_scope = readings.filter(F.col("gsp_id").isin(sites))

    # Sites with a reading in the first or second slot; all others are fill only.
    first_slots = (
        in_scope.filter(F.col("datetime_gmt").isin(start_lit, second_lit))
        .groupBy("gsp_id")
        .agg(F.bool_or(F.col("datetime_gmt") == start_lit).alias("has_first"))
    )
    obs = latest_revision(
        in_scope.filter(F.col("datetime_gmt").between(start_lit, F.lit(end).cast("timestamp"))),
        keys=["gsp_id", "datetime_gmt"],
        value_columns=list(MEASURES),
    ).join(first_slots, "gsp_id")
    payload = F.struct(*[F.col(c) for c in MEASURES])
    as_read = F.struct(F.col("datetime_gmt").alias("t"), payload.alias("reading"))
    copied = F.struct(start_lit.alias("t"), payload.alias("reading"))
    stands = F.when(
        ~F.col("has_first") & (F.col("datetime_gmt") == second_lit), F.array(as_read, copied)
    ).otherwise(F.array(as_read))
    obs = obs.select("gsp_id", F.explode(stands).alias("o")).select(
        "gsp_id", F.col("o.t").alias("t"), F.col("o.reading").alias("reading")
    )

    # Slot index of a time: the first grid slot at or after it.
    def slot_at_or_after(ts: Column) -> Column:
        return F.ceil((F.unix_micros(ts) - F.unix_micros(start_lit)) / F.lit(step_us)).cast("long")

    nxt = F.lead("t").over(Window.partitionBy("gsp_id").orderBy("t"))
    covered = obs.select(
        "gsp_id",
        "reading",
        slot_at_or_after(F.col("t")).alias("_first"),
        F.coalesce(slot_at_or_after(nxt), F.lit(n_slots).cast("long")).alias("_end"),
    ).filter(F.col("_first") < F.col("_end"))
    live = covered.select("gsp_id", "reading", F.explode(_slots(F.col("_first"), F.col("_end"), per_day)).alias("_c"))
    live = live.select("gsp_id", "reading", F.explode("_c").alias("_slot"))

    # Sites without a first or second slot (or without readings): fill only.
    site_list = spark.createDataFrame([(s_,) for s_ in sites], "gsp_id int")
    dead = site_list.join(first_slots, "gsp_id", "left_anti")
    none = F.lit(None).cast(obs.schema["reading"].dataType)
    all_slots = _slots(F.lit(0).cast("long"), F.lit(n_slots).cast("long"), per_day)
    filler = dead.select("gsp_id", none.alias("reading"), F.explode(all_slots).alias("_c"))
    filler = filler.select("gsp_id", "reading", F.explode("_c").alias("_slot"))

    cells = live.unionByName(filler)
    fill = F.lit(float(fill_value)).cast("double")
    return cells.select(
        F.col("gsp_id").cast("int").alias("gsp_id"),
        F.timestamp_micros(F.unix_micros(start_lit) + F.col("_slot") * F.lit(step_us)).alias("datetime_gmt"),
        *[F.when(F.col("reading").isNull(), fill).otherwise(F.col(f"reading.{c}")).alias(c) for c in MEASURES],
    )


def merge_readings(
    current: DataFrame, arriving: DataFrame, keys: Sequence[str] = ("gsp_id", "datetime_gmt")
) -> DataFrame:
    """Merge newly fetched readings into a readings table; the latest ``updated_gmt`` wins per key.

    Both sides carry ``updated_gmt`` and the three measures.  A revision
    older than the stored one changes nothing, and merging the same batch
    twice gives the same table, so a failed merge can simply be rerun.
    """
    cols = [*keys, "updated_gmt", *MEASURES]
    return latest_revision(
        current.select(*cols).unionByName(arriving.select(*cols)), keys=list(keys), value_columns=list(MEASURES)
    )


def reading_changes(current: DataFrame, arriving: DataFrame, merged: DataFrame) -> DataFrame:
    """What merging did to each period of ``arriving``: 'added', 'revised' or 'unchanged', with both values.

    A period is revised when any of the three measures differs; null equals null.
    """
    old = current.select("datetime_gmt", F.struct(*MEASURES).alias("old"))
    new = merged.select("datetime_gmt", F.struct(*MEASURES).alias("new"))
    both = arriving.select("datetime_gmt").distinct().join(new, "datetime_gmt").join(old, "datetime_gmt", "left")
    change = F.when(F.col("old").isNull(), "added").when(F.col("old") != F.col("new"), "revised").otherwise("unchanged")
    return both.select(
        F.col("datetime_gmt").alias("end_datetime_utc"),
        change.alias("change"),
        F.col("old.generation_mw").alias("old_generation_mw"),
        F.col("new.generation_mw").alias("new_generation_mw"),
    )
