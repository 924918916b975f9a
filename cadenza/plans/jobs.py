"""Whole load jobs: raw files in, stored tables out, one function per load profile.

* :func:`build_star_rowwise` resets the star, loads songs and artists, then users, time and
  one fact row per play with a serial key in arrival order.
* :func:`build_star_warehouse` stages events and songs, then fills the distinct matched fact
  (bucketed by listener) and the dimensions, each sorted by its key.
* :func:`build_star_lake` reads JSON with inferred types and writes partitioned Parquet.
* :func:`build_star_staged` stages, appends the hashed-key fact, replaces the dimensions and
  runs the configured quality rules, failing on the first broken one.
* :func:`build_serving_tables` merges CSV exports, writes the quoted extract and the three
  query-shaped tables, and answers one question per table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import time as tf
from cadenza.operators.conform import conform
from cadenza.operators.dedup import distinct_rows, first_record_per_file, last_per_key
from cadenza.operators.filters import has_artist, plays
from cadenza.operators.matching import catalogue, keyed_catalogue, match_first
from cadenza.operators.merge import insert_ignore
from cadenza.operators.sequence import dense_sequence
from cadenza.plans import dimensions as dims
from cadenza.plans import facts
from cadenza.plans import quality
from cadenza.plans import serving
from cadenza.plans import staging
from cadenza.session import unique_name, work_folder
from cadenza.sinks import files as fsink
from cadenza.sinks.small_folders import read_small_folders
from cadenza.sinks.tables import (create_namespace, load_append, load_replace,
                                  namespace_location, reset_tables, write_clustered)
from cadenza.sources import files as fsrc
from cadenza.specs import (LOG_SCHEMA, ROWWISE_STAR, STAGED_STAR, STAGING_EVENTS,
                           STAGING_SONGS, WAREHOUSE_LAYOUT, WAREHOUSE_STAGING_EVENTS,
                           WAREHOUSE_STAGING_SONGS, WAREHOUSE_STAR)

STAR_TABLES = ("songplays", "users", "songs", "artists", "time")


def new_namespace(spark: SparkSession, label: str) -> str:
    """A fresh namespace whose tables live in a new folder under the shared root."""
    name = unique_name(label)
    create_namespace(spark, name, work_folder(spark, name))
    return name


def namespace_folder(spark: SparkSession, namespace: str, name: str) -> str:
    """A new folder for one run's intermediate data inside the namespace's own folder."""
    return f"{namespace_location(spark, namespace).rstrip('/')}/_{name}-{uuid.uuid4().hex[:12]}"


def read_log_files(spark: SparkSession, log_root: str) -> DataFrame:
    """Every JSON log file under ``log_root`` with the log schema and its relative path."""
    records = fsrc.json_records(fsrc.text_lines(spark, log_root, recursive=True, strict=True), LOG_SCHEMA)
    return records.select(fsrc.relative_path(log_root, "_file").alias("log_file"), *LOG_SCHEMA.fieldNames())


# ---------------------------------------------------------------- row-wise

def build_star_rowwise(spark: SparkSession, song_root: str, log_root: str,
                       arrivals: DataFrame, namespace: str, reset: bool = True) -> DataFrame:
    """Load the five row-wise star tables of ``namespace`` from raw files.

    Songs and artists (first record seen per key) are written before the fact; users take
    name and gender from the first play and level from the last; time holds one row per
    distinct millisecond; the fact numbers plays in arrival order. Required columns are
    enforced: a NULL there fails the load.

    With ``reset`` (the default) the tables are dropped and recreated first, so a rerun gives
    the same tables. Without it the load merges into what is stored: new songs, artists and
    times are inserted (a stored key wins), users are upserted (first name kept, latest level
    taken) and the fact is appended with keys continuing after the stored maximum, so loading
    the same files again leaves the dimensions unchanged and doubles the fact.
    """
    reset_tables(spark, namespace, ROWWISE_STAR, drop=reset)
    t = {n: f"{namespace}.{n}" for n in STAR_TABLES}
    # Each raw input is parsed once and kept as Parquet beside the tables; the dimensions and
    # the fact then read that copy instead of parsing the JSON again.
    records = _with_record_numbers(spark, song_root,
                                   namespace_folder(spark, namespace, "raw_songs"))
    events = fsink.written_once(read_log_files(spark, log_root),
                                namespace_folder(spark, namespace, "raw_events"))
    first = F.lit(0)
    firsts = fsink.written_once(first_record_per_file(records),
                                namespace_folder(spark, namespace, "first_records"))
    songs = dims.build_songs_first_seen(records, firsts)
    artists = dims.build_artists_first_seen(records, firsts)
    users = dims.build_users_upserted(events, arrivals)
    times = dims.build_time_unique(events)
    start = 1
    if not reset:
        songs = insert_ignore(spark.table(t["songs"]), songs.withColumn("_o", first),
                              ["song_id"], F.col("_o"))
        artists = insert_ignore(spark.table(t["artists"]), artists.withColumn("_o", first),
                                ["artist_id"], F.col("_o"))
        users = dims.merge_users(spark.table(t["users"]), events, arrivals)
        times = insert_ignore(spark.table(t["time"]), times.withColumn("_o", first),
                              ["start_time"], F.col("_o"))
        start = (spark.table(t["songplays"]).agg(F.max("songplay_id")).first()[0] or 0) + 1
    load_replace(spark, songs, t["songs"], ROWWISE_STAR["songs"])
    load_replace(spark, artists, t["artists"], ROWWISE_STAR["artists"])
    load_replace(spark, users, t["users"], ROWWISE_STAR["users"])
    load_replace(spark, times, t["time"], ROWWISE_STAR["time"])
    # Plays are matched with all stored songs, so a later load finds those of earlier ones.
    known = catalogue(spark.table(t["songs"]), spark.table(t["artists"]))
    fact = facts.number_matched_plays(match_first(plays(events), known), arrivals, start)
    load_append(spark, fact, t["songplays"], ROWWISE_STAR["songplays"])
    return spark.table(t["songplays"])


def _with_record_numbers(spark: SparkSession, song_root: str, path: str) -> DataFrame:
    """Song records with their position inside their file (0 for the first line), parsed once
    and kept as Parquet under ``path``."""
    lines = fsrc.text_lines(spark, song_root, recursive=True, strict=True)
    scanned = fsink.written_once(fsrc.json_records(lines, fsrc.SONG_SCHEMA).select(
        "*", fsrc.relative_path(song_root, "_file").alias("file_path"), fsrc.read_order()[2]), path)
    numbered = fsrc.line_positions(scanned, "record_no")
    return numbered.select(*fsrc.SONG_SCHEMA.fieldNames(), "file_path",
                           F.col("record_no").cast("int").alias("record_no"))


# ---------------------------------------------------------------- warehouse

def build_star_warehouse(spark: SparkSession, song_root: str, log_root: str,
                         namespace: str, buckets: int = 32) -> DataFrame:
    """Stage both inputs, then fill the warehouse star from the staging tables.

    Staged events keep numbers as text; staged songs hold whole-second durations. The fact
    pairs plays with songs on title, artist name and whole seconds, keeps distinct values and
    numbers them from 0; it is bucketed by user_id and sorted by its key. NOT NULL columns are
    enforced on load.
    """
    reset_tables(spark, namespace, {"staging_events": WAREHOUSE_STAGING_EVENTS,
                                    "staging_songs": WAREHOUSE_STAGING_SONGS})
    events = staging.stage_log_by_paths(spark, log_root, f"{namespace}.staging_events")
    songs = staging.stage_song_files(spark, song_root, f"{namespace}.staging_songs",
                                     WAREHOUSE_STAGING_SONGS)
    p = plays(events)
    recs = songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    matched = p.join(recs, (F.col("song") == F.col("title"))
                     & (F.col("artist") == F.col("artist_name"))
                     & (F.col("length").cast("decimal(18,0)") == F.col("duration")))
    values = matched.select(
        tf.epoch_seconds("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent")).distinct()
    fact = dense_sequence(values, [F.col(c).asc_nulls_first() for c in facts.FACT_VALUES],
                          start=0, name="songplay_id").select("songplay_id", *facts.FACT_VALUES)
    users = last_per_key(
        p.where(F.col("userId").isNotNull()).select(
            F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"), "gender", "level",
            F.struct("ts", "event_id").alias("_o")),
        ["user_id"], F.col("_o"), columns=["first_name", "last_name", "gender", "level"])
    tables_out = {
        "songplays": fact,
        "users": users,
        "songs": songs.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration").distinct(),
        "artists": distinct_rows(songs.where(F.col("artist_id").isNotNull()).select(
            "artist_id", F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"))),
    }
    tables_out["time"] = fact.select(
        "start_time", *tf.calendar_parts("start_time"),
        tf.weekday_sunday0("start_time").alias("weekday"))
    for name, rows in tables_out.items():
        spec = WAREHOUSE_STAR[name]
        distribution, sort = WAREHOUSE_LAYOUT[name]
        write_clustered(conform(rows, spec, by_position=True), f"{namespace}.{name}",
                        distribution, sort, buckets)
    return spark.table(f"{namespace}.songplays")


# ---------------------------------------------------------------- lake

@dataclass(frozen=True)
class LakeLayout:
    """Where the lake job writes each dataset, under one output root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def build_star_lake(spark: SparkSession, song_root: str, log_root: str,
                    output_root: str, repeat_shared_times: bool = False) -> DataFrame:
    """Read song and log JSON with inferred types and write the lake's Parquet datasets:
    songs by year and artist_id, artists and users unpartitioned, time and songplays by year
    and month; every write replaces the dataset. Returns songplays read back by its root.
    ``repeat_shared_times`` repeats fact rows (see build_songplays_lake). Each raw input is
    parsed once and kept as Parquet in a work folder. Without it, time has one row per start time."""
    out = LakeLayout(output_root)
    parsed = work_folder(spark, "lake_input")
    song_data = fsink.written_once(fsrc.with_expected_columns(
        fsrc.read_json_tree_inferred(spark, song_root, "song_data", 3),
        fsrc.SONG_SCHEMA).select(*fsrc.SONG_SCHEMA.fieldNames()), f"{parsed}/songs")
    log_data = fsink.written_once(fsrc.with_expected_columns(fsrc.read_json_inferred(
        spark, f"{log_root.rstrip('/')}/log_data/*/*/*.json"),
        LOG_SCHEMA).select(*LOG_SCHEMA.fieldNames()), f"{parsed}/events")
    song_rows = dims.build_songs_distinct(song_data)
    artist_rows = dims.build_artists_distinct(song_data)
    fsink.write_partitioned(song_rows, out.path("songs"), ["year", "artist_id"], spread="hash")
    fsink.write_parquet(artist_rows, out.path("artists"))
    fsink.write_parquet(dims.build_users_distinct(log_data), out.path("users"))
    time_rows = dims.build_time_per_play(log_data)
    if not repeat_shared_times:
        time_rows = time_rows.distinct()
    fsink.write_partitioned(time_rows, out.path("time"), ["year", "month"])
    songs = read_small_folders(spark, out.path("songs"), song_rows.schema, ["year", "artist_id"])
    artists = fsrc.read_parquet(spark, out.path("artists"), schema=artist_rows.schema)
    fact = facts.build_songplays_lake(log_data, songs, artists, time_rows,
                                      repeat_shared_times)
    fsink.write_partitioned(fact, out.path("songplays"), ["year", "month"], spread="in_place")
    return fsrc.read_parquet(spark, out.path("songplays"), schema=fact.schema)


# ---------------------------------------------------------------- staged (hourly)

def build_star_staged(spark: SparkSession, song_root: str, log_root: str, rules: DataFrame,
                      namespace: str, file_format: str = "json",
                      create: bool = True, run_date: str | None = None,
                      json_paths: list[str] | None = None, delimiter: str = ",",
                      skip: int = 1, require_rows: bool = False) -> DataFrame:
    """One hourly run: stage events and songs, append the hashed-key fact, replace users,
    songs, artists and time, then run every quality rule in check order and fail on the
    first that does not pass. With ``run_date`` only that day's log files are staged. The
    format and its options are those of :func:`cadenza.plans.staging.log_batch`. An unknown
    format, or a folder without files to load, fails before any table changes. With
    ``require_rows`` a run that leaves a star table empty fails as well."""
    events = staging.log_batch(spark, log_root, file_format, run_date, json_paths, delimiter, skip)
    songs = fsrc.stage_json_auto(spark, song_root, STAGING_SONGS, recursive=True)
    for batch, root in ((events, log_root), (songs, song_root)):
        if batch.isEmpty() and not batch.inputFiles():
            raise FileNotFoundError(f"no files to load under {root}")
    if create:
        reset_tables(spark, namespace, {"staging_events": STAGING_EVENTS,
                                        "staging_songs": STAGING_SONGS, **STAGED_STAR},
                     drop=False)
    t = {n: f"{namespace}.{n}" for n in ("staging_events", "staging_songs", *STAR_TABLES)}
    load_replace(spark, events, t["staging_events"], STAGING_EVENTS)
    load_replace(spark, songs, t["staging_songs"], STAGING_SONGS)
    events, songs = spark.table(t["staging_events"]), spark.table(t["staging_songs"])
    load_append(spark, facts.build_songplays_from_staging(events, keyed_catalogue(songs)),
                t["songplays"], STAGED_STAR["songplays"])
    p = plays(events)
    load_replace(spark, distinct_rows(p.select(
        F.col("userid").alias("user_id"), F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"), "gender", "level")), t["users"])
    load_replace(spark, distinct_rows(songs.select(
        "song_id", "title", "artist_id", "year", "duration")), t["songs"])
    load_replace(spark, distinct_rows(songs.select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"), F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"))), t["artists"])
    # The stored fact also holds the plays of earlier runs, and time has a row for each of them.
    load_replace(spark, dims.build_time_from_fact(spark.table(t["songplays"])), t["time"])
    stored = {n: spark.table(t[n]) for n in STAR_TABLES}
    if require_rows:
        quality.enforce(quality.check_not_empty(stored), order="table_name")
    quality.register_star(spark, stored)
    try:
        quality.enforce(quality.run_scalar_checks(spark, quality.rules_from_table(rules)))
    finally:
        for name in stored:
            spark.catalog.dropTempView(name)
    return spark.table(t["songplays"])


# ---------------------------------------------------------------- serving

def build_serving_tables(spark: SparkSession, csv_root: str, output_root: str,
                         buckets: int = 64) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge every CSV export under ``csv_root``, write the quoted 11-column extract, build
    the three serving tables (a repeated key overwrites) and answer one lookup per table,
    for the key of the first record. Returns the extract read back and the three answers."""
    scanned = fsink.written_once(fsrc.read_event_csv(spark, csv_root, with_order=True),
                                 f"{output_root.rstrip('/')}/_records-{uuid.uuid4().hex[:12]}")
    records = fsrc.line_positions(scanned, "line_no")
    extract = serving.build_event_extract(
        has_artist(records).withColumnRenamed("_file", "file_name"), keep_order=True)
    extract_path = f"{output_root.rstrip('/')}/event_extract"
    fsink.write_csv_quoted(extract.select(*serving.EXTRACT_COLUMNS), extract_path)
    readback = read_extract_csv(spark, extract_path)
    store = serving.ServingStore(spark, f"{output_root.rstrip('/')}/tables", buckets)
    store.write_all(extract)
    first = extract.agg(F.min(F.struct("file_name", "line_no", "session_id", "item_in_session",
                                       "user_id", "song")).alias("r")).first()["r"]
    answers = {}
    if first is not None:
        answers = {"song_plays": store.song_at(first["session_id"], first["item_in_session"]),
                   "plays_per_user": store.session_plays(first["user_id"], first["session_id"]),
                   "users_per_song": store.listeners_of(first["song"])}
    return readback, answers


EXTRACT_TYPES = ("artist string, first_name string, gender string, item_in_session int, "
                 "last_name string, length double, level string, location string, "
                 "session_id int, song string, user_id int")


def read_extract_csv(spark: SparkSession, path: str, typed: bool = True,
                     multiline: bool = False) -> DataFrame:
    """The quoted extract CSV read back, typed or as text fields; ``multiline`` keeps line
    breaks inside quoted fields (each file is then read by one task)."""
    schema = EXTRACT_TYPES if typed else ", ".join(
        f"{c} string" for c in serving.EXTRACT_COLUMNS)
    return (spark.read.schema(schema).options(**fsink.QUOTED_CSV)
            .option("multiLine", str(multiline).lower()).csv(path))
