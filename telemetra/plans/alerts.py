"""Alert rules, staleness and availability over stored history, on the scraper's grid
of ticks.

A sample holds from its time until the next sample of its series, or until it is
too old. Rules are judged once for each such span of ticks; single ticks are never
generated, so a month of silence or of firing costs as much as a minute.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.values import utc_instant
from telemetra.operators.ordered import label_runs, with_next, with_previous
from telemetra.operators.rows import latest_by, with_label_key
from telemetra.operators.series import SERIES_COLS, SERIES_KEY
from telemetra.plans.history import LOOKBACK, newest_ts, samples_of
from telemetra.session import written_once
from telemetra.sources.tables import read_table

STEP = dt.timedelta(seconds=15)
CONDITIONS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le, "==": operator.eq, "!=": operator.ne}


@dataclass(frozen=True)
class AlertRule:
    """Fires once ``metric <condition> threshold`` has held for ``hold``.

    Without ``resource_type``, every series of the metric is watched."""

    alert: str
    metric: str
    resource_type: str | None
    condition: str
    threshold: float
    hold: dt.timedelta

    def watches(self) -> Column:
        same = F.col("metric") == self.metric
        return same if self.resource_type is None else same & F.col("resource_type").eqNullSafe(self.resource_type)

    def holds(self) -> Column:
        return ~F.isnan("value") & CONDITIONS[self.condition](F.col("value"), F.lit(self.threshold))


DEFAULT_RULES = [
    AlertRule("memory_high", "SYSTEM_percent", "used_memory_percent", ">=", 90, dt.timedelta(minutes=1)),
    AlertRule("process_large", "ProcessesMemory_private", None, ">", 2e8, dt.timedelta(minutes=5)),
    AlertRule("target_down", "up", None, "==", 0, dt.timedelta(minutes=1)),
]


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _time(tick: Column, step: dt.timedelta) -> Column:
    return F.timestamp_micros(tick * _micros(step))


def tick_spans(samples: DataFrame, keys: Sequence[str], until: dt.datetime, lookback: dt.timedelta = LOOKBACK, step: dt.timedelta = STEP) -> DataFrame:
    """The ticks that see each sample, as numbers ``first`` to ``last`` of steps
    since the epoch: from the sample on, before the next sample of its ``keys``, less
    than ``lookback`` later and up to ``until``. Samples that no tick sees are left out.

    Of samples sharing keys and ts, the highest seq counts, then the greatest value.
    """
    one = latest_by(samples, [*keys, "ts"], ["seq", "value"], payload=["seq", "value"])
    spans = with_next(one.select(*keys, "ts", "value"), keys)
    ts, size = F.unix_micros("ts"), _micros(step)
    end = F.least(ts + (_micros(lookback) - 1), F.unix_micros("next_ts") - 1, F.unix_micros(F.lit(until)))
    return spans.select(*keys, "ts", "value", F.ceil(ts / size).alias("first"), F.floor(end / size).alias("last")).where("first <= last")


def find_alerts(samples: DataFrame, rules: Sequence[AlertRule], until: dt.datetime, lookback: dt.timedelta = LOOKBACK, step: dt.timedelta = STEP) -> DataFrame:
    """When each rule would have fired for each series, had it been evaluated on
    every tick up to ``until``.

    One row for each unbroken stretch of ticks on which a rule holds for at least its
    hold time: its first tick, the tick on which it fired, and the tick on which it
    was over (null if it still held at the last one).
    """
    watched = F.lit(False)
    for rule in rules:
        watched = watched | rule.watches()
    size = _micros(step)
    hits = F.array_compact(F.array(*[F.when(r.watches() & r.holds(), F.struct(
        F.lit(r.alert).alias("alert"), F.lit(-(-_micros(r.hold) // size)).cast("long").alias("hold"))) for r in rules]))
    keys = ["alert", "hold", *SERIES_KEY]
    holding = tick_spans(with_label_key(samples.where(watched)), SERIES_KEY, until, lookback, step).select(*SERIES_KEY, "ts", "first", "last", F.inline(hits))
    # few spans hold; stored, they spare the steps below the samples
    after = with_previous(written_once(holding, "holding_spans"), keys, ["last"])
    starts = F.col("prev_last").isNull() | (F.col("first") > F.col("prev_last") + 1)
    runs = label_runs(after.withColumn("starts", starts), keys, F.col("starts")).groupBy(*keys, "run_start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    ended = F.when(_time(F.col("last") + 1, step) <= F.lit(until), _time(F.col("last") + 1, step))
    return runs.where(F.col("last") - F.col("first") >= F.col("hold")).select(
        "alert", *SERIES_COLS, F.map_from_entries("label_key").alias("labels"), _time(F.col("first"), step).alias("start_ts"),
        _time(F.col("first") + F.col("hold"), step).alias("fired_ts"), ended.alias("end_ts"))


def backtest_alert_rules(spark: SparkSession, tables_dir: str, rules: Sequence[AlertRule] = tuple(DEFAULT_RULES)) -> DataFrame:
    """When threshold alert rules would have fired over the stored history, before
    anyone enables them."""
    samples = samples_of(spark, tables_dir)
    return find_alerts(samples, rules, newest_ts(samples) or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))


def staleness_markers(samples: DataFrame, until: dt.datetime, lookback: dt.timedelta = LOOKBACK, step: dt.timedelta = STEP) -> DataFrame:
    """The ticks on which series go stale: the first one over ``lookback`` later
    than a sample, if the series has sent nothing by then.

    ``last_ts`` is that sample's time and ``next_ts`` the series' next one, null if it
    never came back. Ticks after ``until`` don't count.
    """
    times = with_label_key(samples).select(*SERIES_KEY, "ts").distinct()
    size = _micros(step)
    tick = F.timestamp_micros((F.floor((F.unix_micros("ts") + _micros(lookback)) / size) + 1) * size)
    stale = with_next(times, SERIES_KEY).withColumn("tick", tick).where((F.col("tick") <= F.lit(until)) & (F.col("next_ts").isNull() | (F.col("next_ts") > F.col("tick"))))
    return stale.select(*SERIES_COLS, F.map_from_entries("label_key").alias("labels"), "tick", F.col("ts").alias("last_ts"), "next_ts")


def scrape_staleness_markers(spark: SparkSession, tables_dir: str, lookback: dt.timedelta = LOOKBACK) -> DataFrame:
    """Per stored series, the ticks on which it goes stale because its samples stopped."""
    samples = samples_of(spark, tables_dir)
    return staleness_markers(samples, newest_ts(samples) or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), lookback)


DAY_MICROS = 86_400_000_000


def daily_availability(up: DataFrame, targets: DataFrame, lookback: dt.timedelta = LOOKBACK, step: dt.timedelta = STEP) -> DataFrame:
    """How many ticks of each UTC day every target was up (its latest ``up`` sample is
    1), down (0) or neither known, from the first ``up`` sample of any target to the last.

    ``targets`` has job and instance; targets that only ``up`` knows count too."""
    size = _micros(step)
    first_us, last_us = up.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    first, last = (-(-first_us // size), last_us // size) if last_us is not None else (1, 0)
    per_day = DAY_MICROS // size
    listed = targets.select("job", "instance").union(up.select("job", "instance")).distinct()
    if first > last:
        days = listed.where("false").withColumn("_day", F.lit(0).cast("long"))
    else:
        days = listed.withColumn("_day", F.explode(F.sequence(F.lit(first // per_day), F.lit(last // per_day))))
    spans = tick_spans(up, ["job", "instance"], utc_instant(last_us or 0), lookback, step).where(F.col("value").isin(0.0, 1.0))
    cut = spans.withColumn("_day", F.explode(F.sequence(F.floor(F.col("first") / per_day), F.floor(F.col("last") / per_day))))
    ticks = F.least("last", (F.col("_day") + 1) * per_day - 1) - F.greatest("first", F.col("_day") * per_day) + 1
    known = cut.groupBy("job", "instance", "_day").agg(
        F.sum(F.when(F.col("value") == 1, ticks).otherwise(0)).alias("up_ticks"), F.sum(F.when(F.col("value") == 0, ticks).otherwise(0)).alias("down_ticks"))
    whole = F.least(F.lit(last), (F.col("_day") + 1) * per_day - 1) - F.greatest(F.lit(first), F.col("_day") * per_day) + 1
    out = days.join(known, ["job", "instance", "_day"], "left").fillna(0, ["up_ticks", "down_ticks"])
    return out.select("job", "instance", F.date_add(F.lit(dt.date(1970, 1, 1)), F.col("_day").cast("int")).alias("day"), "up_ticks", "down_ticks",
                      (whole - F.col("up_ticks") - F.col("down_ticks")).alias("unknown_ticks"),
                      F.try_divide("up_ticks", F.col("up_ticks") + F.col("down_ticks")).alias("availability"))


def target_availability_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every scrape target and UTC day, how long it was up, down or not scraped."""
    up = samples_of(spark, tables_dir).where(F.col("metric") == "up")
    return daily_availability(up, read_table(spark, tables_dir, "scrape_targets"))


BACKTEST_ALERT_RULES_SQL = """
WITH rules(alert, metric, resource_type, hold) AS (VALUES
  ('memory_high', 'SYSTEM_percent', 'used_memory_percent', 60), ('process_large', 'ProcessesMemory_private', NULL, 300), ('target_down', 'up', NULL, 60)),
s AS (SELECT metric, resource_type, job, instance, list_sort(map_entries(labels)) AS lk, ts, value FROM metric_samples
      WHERE metric IN (SELECT metric FROM rules)
      QUALIFY row_number() OVER (PARTITION BY metric, resource_type, job, instance, lk, ts ORDER BY seq DESC, value DESC) = 1),
newest AS (SELECT max(ts) AS m FROM metric_samples),
ticks AS (SELECT metric, resource_type, job, instance, lk, unnest(range(ceil(epoch_ms(ts) / 15000)::BIGINT, floor(epoch_ms(ts) / 15000)::BIGINT + 21)) AS k, ts, value FROM s),
seen AS (SELECT metric, resource_type, job, instance, lk, k, arg_max(value, ts) AS value FROM ticks, newest
         WHERE k * 15000 < epoch_ms(ts) + 300000 AND k * 15000 <= epoch_ms(m) GROUP BY ALL),
held AS (SELECT alert, hold, seen.* FROM seen JOIN rules r ON r.metric = seen.metric AND (r.resource_type IS NULL OR r.resource_type = seen.resource_type)
         WHERE NOT isnan(value) AND CASE alert WHEN 'memory_high' THEN value >= 90 WHEN 'process_large' THEN value > 2e8 ELSE value = 0 END),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY alert, metric, resource_type, job, instance, lk ORDER BY k) AS run FROM held)
SELECT alert, metric, resource_type, job, instance, map_from_entries(lk) AS labels, make_timestamp(min(k) * 15000000) AS start_ts,
       make_timestamp((min(k) + hold // 15) * 15000000) AS fired_ts,
       CASE WHEN (max(k) + 1) * 15000 <= (SELECT epoch_ms(m) FROM newest) THEN make_timestamp((max(k) + 1) * 15000000) END AS end_ts
FROM runs GROUP BY alert, hold, metric, resource_type, job, instance, lk, run HAVING (max(k) - min(k)) * 15 >= hold
"""

SCRAPE_STALENESS_MARKERS_SQL = """
WITH t AS (SELECT DISTINCT metric, resource_type, job, instance, list_sort(map_entries(labels)) AS lk, ts FROM metric_samples),
n AS (SELECT *, make_timestamp((epoch_ms(ts + INTERVAL 5 MINUTE) // 15000 + 1) * 15000000) AS tick,
             lead(ts) OVER (PARTITION BY metric, resource_type, job, instance, lk ORDER BY ts) AS next_ts FROM t)
SELECT metric, resource_type, job, instance, map_from_entries(lk) AS labels, tick, ts AS last_ts, next_ts
FROM n WHERE (next_ts IS NULL OR next_ts > tick) AND tick <= (SELECT max(ts) FROM metric_samples)
"""

TARGET_AVAILABILITY_DAILY_SQL = """
WITH up AS (SELECT job, instance, ts, value FROM metric_samples WHERE metric = 'up'
            QUALIFY row_number() OVER (PARTITION BY job, instance, ts ORDER BY seq DESC, value DESC) = 1),
b AS (SELECT ceil(epoch_ms(min(ts)) / 15000)::BIGINT AS f, epoch_ms(max(ts)) // 15000 AS l FROM up),
k AS (SELECT unnest(range(f, l + 1)) AS k FROM b),
t AS (SELECT DISTINCT job, instance FROM scrape_targets UNION SELECT DISTINCT job, instance FROM up),
g AS (SELECT job, instance, k, make_timestamp(k * 15000000) AS tick FROM t, k),
s AS (SELECT g.*, CASE WHEN up.ts > tick - INTERVAL 5 MINUTE THEN value END AS value
      FROM g ASOF LEFT JOIN up ON up.job = g.job AND up.instance = g.instance AND g.tick >= up.ts)
SELECT job, instance, tick::DATE AS day, count(*) FILTER (value = 1) AS up_ticks, count(*) FILTER (value = 0) AS down_ticks,
       count(*) - count(*) FILTER (value IN (0, 1)) AS unknown_ticks,
       count(*) FILTER (value = 1) / nullif(count(*) FILTER (value IN (0, 1)), 0) AS availability
FROM s GROUP BY ALL
"""
