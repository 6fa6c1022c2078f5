"""Validation, quarantine, quality reporting and sampling of point readings.

Readings may be delivered more than once (exact copies of the whole row) and
may carry null, NaN or infinite coordinates.  Everything downstream clusters
the *usable* readings: finite coordinates, once per ``obs_id``.

Scale notes: the filter runs before the de-duplication so unusable rows never
reach the shuffle; de-duplication is an aggregate whose partial (map-side)
phase collapses repeats before the exchange, so one heavily repeated reading
or one dominant station does not overload a task.  Deliveries of one
``obs_id`` are exact copies of the whole row, so the full readings are
de-duplicated with ``distinct()``: a hash aggregate on the row, where keeping
one row per ``obs_id`` with its other columns would need a sort-based
aggregate (their string and timestamp values cannot sit in a hash buffer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.cleaning import coordinate_problem, normalise_name, usable_point
from orrery.session import work_dir
from orrery.sources.sinks import write_table
from orrery.sources.tables import read_table

READING_COLUMNS = ["obs_id", "source", "x", "y", "event_time", "ingest_time"]


def valid_readings(observations: DataFrame) -> DataFrame:
    """Usable readings, once per obs_id, station name trimmed and lower-cased.

    Relies on deliveries of one ``obs_id`` being identical rows.
    """
    return (
        observations.where(usable_point(F.col("x"), F.col("y")))
        .select(*READING_COLUMNS)
        .distinct()
        .withColumn("source", normalise_name(F.col("source")))
    )


def usable_points(observations: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(obs_id, x, y, *extra)`` of usable readings, once per obs_id (copies are identical rows)."""
    return (
        observations.where(usable_point(F.col("x"), F.col("y")))
        .select("obs_id", "x", "y", *extra)
        .distinct()
    )


def rejected_readings(observations: DataFrame) -> DataFrame:
    """Readings that cannot be clustered, once per obs_id, with the reason."""
    problem = coordinate_problem(F.col("x"), F.col("y"))
    return (
        observations.where(~usable_point(F.col("x"), F.col("y")))
        .select("obs_id", "source", "x", "y")
        .distinct()
        .withColumn("problem", problem)
    )


def quality_report(observations: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per-station deliveries, distinct readings, repeats, unusable and late readings.

    Two aggregation levels: per (station, obs_id) first, which folds the repeats
    of one reading, then per station.  Both get map-side partial aggregation.
    """
    late = (F.col("ingest_time").cast("double") - F.col("event_time").cast("double")) > late_after_seconds
    per_reading = (
        observations.select(
            normalise_name(F.col("source")).alias("source"), "obs_id", "event_time",
            (~usable_point(F.col("x"), F.col("y"))).cast("int").alias("bad"),
            late.cast("int").alias("late"))
        .groupBy("source", "obs_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("bad").alias("bad"), F.max("late").alias("late"),
             F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    )
    return per_reading.groupBy("source").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("readings"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        F.sum("bad").cast("bigint").alias("unusable"),
        F.sum("late").cast("bigint").alias("late"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def sample_readings(readings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample, decided per obs_id by a hash.

    The keep/drop decision depends only on (obs_id, seed), never on partitioning
    or row order, so the same seed and input always give the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    u = F.pmod(F.xxhash64(F.col("obs_id"), F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return readings.where(u < F.lit(fraction))


# ---------------------------------------------------------------- named queries

def valid_observations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Usable readings once each, written as a table beside the quarantine of all others.

    The tables are ``valid`` and ``rejects`` in ``out_dir``; a reading is in exactly one of them.
    """
    out = out_dir or work_dir(spark, "observations")
    readings = read_table(spark, folder, "observations")
    write_table(valid_readings(readings), f"{out}/valid")
    write_table(rejected_readings(readings), f"{out}/rejects")
    return spark.read.parquet(f"{out}/valid")


def observation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of readings with a null, NaN or infinite coordinate."""
    return rejected_readings(read_table(spark, folder, "observations"))


def observation_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality per station: repeats, unusable coordinates, late arrivals (> 1 hour)."""
    return quality_report(read_table(spark, folder, "observations"))


def sample_observations(spark: SparkSession, folder: str, fraction: float = 0.01,
                        seed: int = 42) -> DataFrame:
    """A seeded one-percent sample of usable readings for quick trial clustering."""
    return sample_readings(valid_readings(read_table(spark, folder, "observations")), fraction, seed)


VALID_OBSERVATIONS_SQL = r"""
SELECT obs_id, lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source, x, y, event_time, ingest_time
FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingest_time) AS rn
      FROM observations WHERE isfinite(x) AND isfinite(y))
WHERE rn = 1
"""

OBSERVATION_REJECTS_SQL = r"""
SELECT obs_id, source, x, y,
       CASE WHEN x IS NULL OR y IS NULL THEN 'null'
            WHEN isnan(x) OR isnan(y) THEN 'nan'
            ELSE 'infinite' END AS problem
FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY ingest_time) AS rn
      FROM observations WHERE x IS NULL OR y IS NULL OR NOT isfinite(x) OR NOT isfinite(y))
WHERE rn = 1
"""

OBSERVATION_QUALITY_REPORT_SQL = r"""
WITH r AS (
  SELECT lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source, obs_id, event_time,
         CASE WHEN x IS NULL OR y IS NULL OR NOT isfinite(x) OR NOT isfinite(y) THEN 1 ELSE 0 END AS bad,
         CASE WHEN epoch(ingest_time) - epoch(event_time) > 3600 THEN 1 ELSE 0 END AS late
  FROM observations)
SELECT source, count(*) AS rows, count(DISTINCT obs_id) AS readings,
       count(*) - count(DISTINCT obs_id) AS repeats,
       count(DISTINCT CASE WHEN bad = 1 THEN obs_id END) AS unusable,
       count(DISTINCT CASE WHEN late = 1 THEN obs_id END) AS late,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM r GROUP BY source
"""
