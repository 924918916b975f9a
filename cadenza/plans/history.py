"""Listener history: the name, gender and level a listener had at any time.

The users tables hold one state per listener, so earlier plays seem to come from today's level. The
history keeps a row for each period in which nothing changed, and plays find the row of their time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions import time as tf
from cadenza.operators.filters import listener_plays
from cadenza.operators.runs import run_starts
from cadenza.plans.dimensions import user_id
from cadenza.sources import tables

DAY_MILLIS = 86_400_000


def build_listener_history(events: DataFrame) -> DataFrame:
    """One row per listener and period: valid_from is its first play, valid_to the next period's.

    Where plays of one millisecond disagree, the greatest (level, last name, first name, gender)
    counts. Repeated lines and resent files change nothing, and neither does the order of the rows.
    """
    state = F.struct("level", F.col("lastName").alias("last_name"),
                     F.col("firstName").alias("first_name"), "gender")
    states = (listener_plays(events).select(user_id().alias("user_id"), "ts", state.alias("state"))
              .groupBy("user_id", "ts").agg(F.max("state").alias("state")))
    starts = run_starts(states, "user_id", "ts", "state", F.expr(f"ts div {DAY_MILLIS}"))
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return (starts.withColumn("valid_from", tf.epoch_millis("ts")).withColumn("valid_to", following)
            .select("user_id", "state.first_name", "state.last_name", "state.gender", "state.level",
                    "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def with_state_then(events: DataFrame, history: DataFrame) -> DataFrame:
    """Listener plays with the history row valid at their time; each play finds exactly one."""
    played = listener_plays(events).select("*", user_id().alias("_listener"),
                                           tf.epoch_millis("ts").alias("start_time"))
    valid = ((F.col("_listener") == F.col("_past.user_id"))
             & (F.col("start_time") >= F.col("_past.valid_from"))
             & (F.col("_past.valid_to").isNull() | (F.col("start_time") < F.col("_past.valid_to"))))
    values = [F.col(f"_past.{c}").alias(f"{c}_then")
              for c in ("first_name", "last_name", "gender", "level")]
    return played.join(history.alias("_past"), valid).select(
        *[played[c] for c in events.columns], "start_time", *values)


# ---------------------------------------------------------------- over a folder of raw tables

def listener_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every listener's periods of equal name, gender and level."""
    return build_listener_history(tables.play_log(spark, folder))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

LISTENER_HISTORY_SQL = """
WITH states AS (
  SELECT CAST(userId AS INT) AS user_id, ts, level, lastName, firstName, gender
  FROM play_log WHERE page = 'NextSong' AND userId <> ''
  QUALIFY row_number() OVER (
    PARTITION BY CAST(userId AS INT), ts
    ORDER BY level DESC NULLS LAST, lastName DESC NULLS LAST, firstName DESC NULLS LAST,
             gender DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY user_id ORDER BY ts)
  QUALIFY lag(ts) OVER w IS NULL OR level IS DISTINCT FROM lag(level) OVER w
    OR lastName IS DISTINCT FROM lag(lastName) OVER w
    OR firstName IS DISTINCT FROM lag(firstName) OVER w
    OR gender IS DISTINCT FROM lag(gender) OVER w)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level,
       make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL AS is_current
FROM starts
"""
