"""What happened around an incident: which processes filled a host's memory, which
programs came back after a reboot, and which crash again and again.

The first two match events of a host with its process readings by time. Matches run on
pieces of time (a host's hour or day), so that no task gets a host's whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.values import epoch_seconds, seconds_between
from telemetra.operators.joins import broadcast_if_small
from telemetra.operators.ordered import label_runs, running_max, with_next, with_previous
from telemetra.operators.rows import join_null_safe
from telemetra.plans.hosts import counter_resets, memory_pressure_episodes
from telemetra.session import written_once
from telemetra.sources.tables import read_table

HOUR_SECONDS, DAY_SECONDS = 3600, 86400
LEAD = dt.timedelta(hours=1)


def in_windows(points: DataFrame, windows: DataFrame, piece_seconds: int) -> DataFrame:
    """Each point with every window of its instance that holds its ``ts``.

    ``windows`` has instance, ``from_ts`` and ``to_ts`` (both inclusive). Windows
    are cut into pieces of ``piece_seconds``, and points meet them by instance and
    piece. Few windows are broadcast; then points aren't shuffled at all.
    """
    def piece(ts):
        return F.floor(F.unix_micros(ts) / F.lit(piece_seconds * 1_000_000))

    pieces = windows.withColumn("_piece", F.explode(F.sequence(piece("from_ts"), piece("to_ts"))))
    return points.withColumn("_piece", piece("ts")).join(broadcast_if_small(pieces), ["instance", "_piece"]) \
        .where(F.col("ts").between(F.col("from_ts"), F.col("to_ts"))).drop("_piece")


def rank_memory_growth(episodes: DataFrame, processes: DataFrame, lead: dt.timedelta = LEAD) -> DataFrame:
    """For each episode, the processes whose private memory grew, by growth.

    ``episodes`` has instance, start_ts and end_ts. Growth is counted from ``lead``
    before the episode to the process's last reading in it; one created since then
    grew from nothing. A process without a reading in the episode is left out.
    """
    windows = episodes.select("instance", "start_ts", "end_ts", (F.col("start_ts") - F.lit(lead)).alias("from_ts"), F.col("end_ts").alias("to_ts"))
    readings = processes.where("create_time is not null").select("instance", "ts", "pid", "create_time", "name", "private")
    process = ["instance", "start_ts", "end_ts", "from_ts", "pid", "create_time"]
    # one partitioning by episode and process serves both steps
    near = in_windows(readings, windows, HOUR_SECONDS).repartition(*process)
    points = near.groupBy(*process, "ts").agg(F.max("private").alias("private"), F.max("name").alias("name")).where("private is not null")
    ends = points.groupBy(*process).agg(
        F.min(F.struct("ts", "private")).alias("first"),
        F.max(F.when(F.col("ts") >= F.col("start_ts"), F.struct("ts", "private", "name"))).alias("last")).where("last is not null")
    created_since = F.col("create_time") > epoch_seconds("from_ts")
    grown = ends.select(*process, F.col("last.name").alias("name"), F.when(created_since, 0).otherwise(F.col("first.private")).cast("long").alias("first_private"),
                        F.col("last.private").alias("last_private")).withColumn("growth", F.col("last_private") - F.col("first_private")).where("growth > 0")
    rank = F.rank().over(Window.partitionBy("instance", "start_ts").orderBy(F.desc("growth")))
    return grown.select("instance", "start_ts", "end_ts", rank.cast("long").alias("rank"), "pid", "create_time", "name", "first_private", "last_private", "growth")


def memory_pressure_culprits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stretch in which a host ran short of memory, its processes by how
    much private memory they gained since an hour before."""
    return rank_memory_growth(memory_pressure_episodes(spark, tables_dir), read_table(spark, tables_dir, "process_readings"))


def match_programs_across(reboots: DataFrame, processes: DataFrame) -> DataFrame:
    """Which programs ran before each reboot, and when they came back.

    ``reboots`` has instance, ``ts`` (first reading after the reboot) and ``prev_ts``
    (last one before). A program counts as running if the last process readings up to
    ``prev_ts`` name it, unless these are from before the reboot that came earlier. It
    came back if it is named again before the next reboot; else ``back_ts`` is null.
    """
    events = with_previous(reboots.select("instance", "ts", F.col("prev_ts").alias("cut_ts")), ["instance"])
    # which boot each cycle of process readings belongs to
    cycles = processes.select("instance", "ts").distinct()
    marks = cycles.withColumn("boot", F.lit(None).cast("timestamp")).withColumn("cycle", F.lit(True)).unionByName(
        events.select("instance", "ts", F.col("ts").alias("boot"), F.lit(False).alias("cycle")))
    booted = running_max(marks.groupBy("instance", "ts").agg(F.max("boot").alias("boot"), F.max("cycle").alias("cycle")),
                         ["instance"], "boot", "boot_ts").where("cycle").select("instance", "ts", "boot_ts")
    ended = events.select("instance", F.col("prev_ts").alias("boot_ts"), F.col("ts").alias("reboot_ts"), "cut_ts")
    last = join_null_safe(booted, ended, ["instance", "boot_ts"]).where("ts <= cut_ts").groupBy("instance", "reboot_ts").agg(F.max("ts").alias("ts"))
    named = processes.where("name is not null").select("instance", "ts", "name", "pid", "create_time")
    running = named.join(broadcast_if_small(last), ["instance", "ts"]).groupBy("instance", "reboot_ts", "name", F.col("ts").alias("last_ts")).agg(
        F.count_distinct(F.struct("pid", "create_time")).alias("processes"))
    # a boot's readings end with its last cycle, so its window is finite
    windows = booted.where("boot_ts is not null").groupBy("instance", F.col("boot_ts").alias("reboot_ts")).agg(
        F.min("ts").alias("from_ts"), F.max("ts").alias("to_ts"))
    back = in_windows(named.select("instance", "ts", "name"), windows, DAY_SECONDS).groupBy("instance", "reboot_ts", "name").agg(F.min("ts").alias("back_ts"))
    return running.join(back, ["instance", "reboot_ts", "name"], "left").select("instance", "reboot_ts", "name", "last_ts", "processes", "back_ts")


def program_recovery_after_reboots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every host reboot, which programs came back, when, and which never did."""
    return match_programs_across(counter_resets(spark, tables_dir), read_table(spark, tables_dir, "process_readings"))


YOUNG_SECONDS, LOOP_GAP_SECONDS, WATCHED_SECONDS, LOOP_STARTS = 600, 600, 60, 3


def find_crash_loops(processes: DataFrame) -> DataFrame:
    """Stretches in which processes of one name started and soon died on a host.

    A process died young if it was last seen within ten minutes of its creation while
    the host's readings went on. A loop has three of them at least, each created at
    most ten minutes after the one before; those that lived longer don't break it."""
    named = processes.where("name is not null and create_time is not null")
    last = named.groupBy("instance", "pid", "create_time").agg(F.max(F.struct("ts", "name")).alias("last")).select(
        "instance", "create_time", "last.*")
    cycles = with_next(processes.select("instance", "ts").distinct(), ["instance"])
    life = epoch_seconds("ts") - F.col("create_time")
    young = last.join(cycles, ["instance", "ts"]).where((life <= YOUNG_SECONDS) & (seconds_between("next_ts", "ts") <= WATCHED_SECONDS))
    # processes created at the same time are one step of a loop
    starts = written_once(young, "young_deaths").groupBy("instance", "name", "create_time").agg(F.count("*").alias("n"), F.sum(life).alias("life")).withColumn(
        "created", F.timestamp_micros(F.round(F.col("create_time") * 1e6).cast("long")))
    steps = with_previous(starts, ["instance", "name"], ["create_time"], ts="created")
    first = F.col("prev_create_time").isNull() | (F.col("create_time") - F.col("prev_create_time") > LOOP_GAP_SECONDS)
    loops = label_runs(steps.withColumn("first", first), ["instance", "name"], F.col("first"), ts="created").groupBy("instance", "name", "run_start").agg(
        F.min("create_time").alias("first_start"), F.max("create_time").alias("last_start"), F.sum("n").alias("starts"), F.sum("life").alias("life"))
    return loops.where(F.col("starts") >= LOOP_STARTS).select(
        "instance", "name", "first_start", "last_start", "starts", (F.col("life") / F.col("starts")).alias("mean_life_seconds"))


def crash_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programs stuck in a crash loop: process after process starts and soon dies."""
    return find_crash_loops(read_table(spark, tables_dir, "process_readings"))


CRASH_LOOPS_SQL = """
WITH p AS (SELECT instance, pid, create_time, max({'ts': ts, 'name': name}) AS l FROM process_readings
           WHERE name IS NOT NULL AND create_time IS NOT NULL GROUP BY ALL),
y AS (SELECT instance, l.name AS name, create_time, epoch_ms(l.ts) / 1000.0 - create_time AS life FROM p
      WHERE epoch_ms(l.ts) / 1000.0 - create_time <= 600 AND EXISTS (
        SELECT 1 FROM process_readings r WHERE r.instance = p.instance AND r.ts > p.l.ts AND r.ts <= p.l.ts + INTERVAL 60 SECOND)),
g AS (SELECT *, create_time - lag(create_time) OVER w AS gap FROM y WINDOW w AS (PARTITION BY instance, name ORDER BY create_time)),
r AS (SELECT *, sum(CASE WHEN gap <= 600 THEN 0 ELSE 1 END) OVER (PARTITION BY instance, name ORDER BY create_time ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT instance, name, min(create_time) AS first_start, max(create_time) AS last_start, count(*) AS starts, avg(life) AS mean_life_seconds
FROM r GROUP BY instance, name, run HAVING count(*) >= 3
"""

MEMORY_PRESSURE_CULPRITS_SQL = """
WITH r AS (SELECT instance, ts, used_memory_percent AS m FROM host_readings
           QUALIFY row_number() OVER (PARTITION BY instance, ts ORDER BY seq DESC, bytes_sent DESC, used_memory_percent DESC) = 1),
s AS (SELECT *, m >= 90 AND NOT isnan(m) AS high, lag(ts) OVER w AS pts, lag(m >= 90 AND NOT isnan(m)) OVER w AS phigh
      FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts)),
g AS (SELECT *, sum(CASE WHEN phigh AND ts <= pts + INTERVAL 60 SECOND THEN 0 ELSE 1 END) OVER (PARTITION BY instance ORDER BY ts) AS run
      FROM s WHERE high),
e AS (SELECT instance, min(ts) AS start_ts, max(ts) AS end_ts FROM g GROUP BY instance, run HAVING count(*) >= 4),
p AS (SELECT instance, pid, create_time, ts, max(private) AS private, max(name) AS name FROM process_readings
      WHERE create_time IS NOT NULL GROUP BY ALL HAVING max(private) IS NOT NULL),
j AS (SELECT e.*, p.* EXCLUDE (instance) FROM e JOIN p ON p.instance = e.instance AND p.ts BETWEEN start_ts - INTERVAL 1 HOUR AND end_ts),
a AS (SELECT instance, start_ts, end_ts, pid, create_time, arg_max_null(name, ts) AS name,
             CASE WHEN create_time > epoch_ms(start_ts - INTERVAL 1 HOUR) / 1000.0 THEN 0 ELSE arg_min(private, ts) END AS first_private,
             arg_max(private, ts) AS last_private
      FROM j GROUP BY instance, start_ts, end_ts, pid, create_time HAVING max(ts) >= start_ts)
SELECT instance, start_ts, end_ts, rank() OVER (PARTITION BY instance, start_ts ORDER BY last_private - first_private DESC) AS rank,
       pid, create_time, name, first_private, last_private, last_private - first_private AS growth
FROM a WHERE last_private > first_private
"""

PROGRAM_RECOVERY_AFTER_REBOOTS_SQL = """
WITH r AS (SELECT instance, ts, bytes_sent, bytes_recv FROM host_readings
           QUALIFY row_number() OVER (PARTITION BY instance, ts ORDER BY seq DESC, bytes_sent DESC, bytes_recv DESC) = 1),
s AS (SELECT *, lag(ts) OVER w AS cut_ts, lag(bytes_sent) OVER w AS ps, lag(bytes_recv) OVER w AS pr
      FROM r WINDOW w AS (PARTITION BY instance ORDER BY ts)),
b AS (SELECT instance, ts AS reboot_ts, cut_ts, lag(ts) OVER w AS before_ts, lead(ts) OVER w AS after_ts
      FROM s WHERE bytes_sent < ps OR bytes_recv < pr WINDOW w AS (PARTITION BY instance ORDER BY ts)),
l AS (SELECT b.*, (SELECT max(ts) FROM process_readings p WHERE p.instance = b.instance AND p.ts <= b.cut_ts) AS last_ts FROM b),
n AS (SELECT l.instance, reboot_ts, after_ts, name, last_ts, count(DISTINCT {'a': pid, 'b': create_time}) AS processes
      FROM l JOIN process_readings p ON p.instance = l.instance AND p.ts = last_ts
      WHERE name IS NOT NULL AND (before_ts IS NULL OR last_ts >= before_ts) GROUP BY ALL),
k AS (SELECT n.instance, reboot_ts, n.name, min(p.ts) AS back_ts FROM n
      JOIN process_readings p ON p.instance = n.instance AND p.name = n.name AND p.ts >= reboot_ts AND (after_ts IS NULL OR p.ts < after_ts)
      GROUP BY ALL)
SELECT n.instance, reboot_ts, n.name, last_ts, processes, back_ts FROM n LEFT JOIN k USING (instance, reboot_ts, name)
"""
