"""Serving tables: one denormalised, key-sliced table per question asked of the event log.

The CSV event export is cut to the eleven columns the questions need (records that name an
artist, whatever their page). Each serving table keeps one row per key, the values of the key's
last record in file order, as a keyed store overwrites on a repeated key. Tables are written
with :mod:`cadenza.sinks.keyed` so that answering a question reads one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.dedup import last_per_key
from cadenza.operators.filters import has_artist
from cadenza.operators.merge import upsert_rows
from cadenza.session import work_folder
from cadenza.sinks.keyed import lookup_keyed, read_keyed, write_keyed
from cadenza.sources import tables
from cadenza.sources.csv_text import parse_lines
from cadenza.specs import CSV_FIELDS, SERVING_LAYOUT, SERVING_TABLES

EXTRACT_COLUMNS = ["artist", "first_name", "gender", "item_in_session", "last_name", "length",
                   "level", "location", "session_id", "song", "user_id"]
FILE_ORDER = ["file_name", "line_no"]


def build_event_extract(records: DataFrame, keep_order: bool = False) -> DataFrame:
    """The eleven serving columns for records that name an artist; numbers as written become
    int (length double), empty ids NULL."""
    named = has_artist(records)
    cols = [F.col("artist"), F.col("firstName").alias("first_name"), F.col("gender"),
            F.col("itemInSession").cast("int").alias("item_in_session"),
            F.col("lastName").alias("last_name"), F.col("length").cast("double").alias("length"),
            F.col("level"), F.col("location"), F.col("sessionId").cast("int").alias("session_id"),
            F.col("song"), F.col("userId").cast("int").alias("user_id")]
    order = [F.col(c) for c in FILE_ORDER] if keep_order else []
    return named.select(*order, *cols)


def _file_order():
    return F.struct(*[F.col(c) for c in FILE_ORDER])


def build_song_plays(extract: DataFrame) -> DataFrame:
    """song_plays: one row per (session_id, item_in_session) from its last record."""
    rows = extract.select("session_id", "item_in_session", "artist",
                          F.col("song").alias("song_title"),
                          F.col("length").cast("float").alias("song_length"),
                          _file_order().alias("_order"))
    return last_per_key(rows, ["session_id", "item_in_session"], F.col("_order"),
                        columns=SERVING_TABLES["song_plays"].columns)


def build_plays_per_user(extract: DataFrame) -> DataFrame:
    """plays_per_user: one row per (user_id, session_id, item_in_session), last record wins."""
    rows = extract.select("user_id", "session_id", "item_in_session", "artist",
                          F.col("song").alias("song_title"), "first_name", "last_name",
                          _file_order().alias("_order"))
    return last_per_key(rows, ["user_id", "session_id", "item_in_session"], F.col("_order"),
                        columns=SERVING_TABLES["plays_per_user"].columns)


def build_users_per_song(extract: DataFrame) -> DataFrame:
    """users_per_song: one row per (song_title, user_id), last record wins."""
    rows = extract.select(F.col("song").alias("song_title"), "user_id", "first_name",
                          "last_name", _file_order().alias("_order"))
    return last_per_key(rows, ["song_title", "user_id"], F.col("_order"),
                        columns=SERVING_TABLES["users_per_song"].columns)


def upsert_song_plays(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Write records into song_plays, a repeated key replacing the stored row."""
    batch = extract.select("session_id", "item_in_session", "artist",
                           F.col("song").alias("song_title"),
                           F.col("length").cast("float").alias("song_length"),
                           *FILE_ORDER)
    return upsert_rows(stored, batch, ["session_id", "item_in_session"], _file_order())


class ServingStore:
    """The three serving tables stored under one folder, with their lookups."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(self, table: str, rows: DataFrame) -> None:
        key, clustering = SERVING_LAYOUT[table]
        write_keyed(rows.select(*SERVING_TABLES[table].columns), self.path(table), key,
                    clustering, self.buckets)

    def read(self, table: str) -> DataFrame:
        spec = SERVING_TABLES[table]
        return read_keyed(self.spark, self.path(table), spec.schema).select(*spec.columns)

    def write_all(self, extract: DataFrame) -> None:
        self.write("song_plays", build_song_plays(extract))
        self.write("plays_per_user", build_plays_per_user(extract))
        self.write("users_per_song", build_users_per_song(extract))

    def song_at(self, session_id: int, item_in_session: int) -> DataFrame:
        """Which artist, title and length were heard at this session and item position?"""
        return lookup_keyed(self.spark, self.path("song_plays"),
                            {"session_id": session_id, "item_in_session": item_in_session},
                            self.buckets, schema=SERVING_TABLES["song_plays"].schema
                            ).select(*SERVING_TABLES["song_plays"].columns)

    def session_plays(self, user_id: int, session_id: int) -> DataFrame:
        """What did this listener play in this session, in order, under which name?"""
        rows = lookup_keyed(self.spark, self.path("plays_per_user"),
                            {"user_id": user_id, "session_id": session_id}, self.buckets,
                            clustering=["item_in_session"],
                            schema=SERVING_TABLES["plays_per_user"].schema)
        return rows.select("item_in_session", "artist", "song_title", "first_name", "last_name")

    def listeners_of(self, song_title: str) -> DataFrame:
        """Who listened to this title? One row per listener, by user_id."""
        rows = lookup_keyed(self.spark, self.path("users_per_song"),
                            {"song_title": song_title}, self.buckets, clustering=["user_id"],
                            schema=SERVING_TABLES["users_per_song"].schema)
        return rows.select("user_id", "first_name", "last_name")


# ---------------------------------------------------------------- over a folder of raw tables

def _records(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(tables.csv_lines(spark, folder))


def _extract(spark: SparkSession, folder: str) -> DataFrame:
    return build_event_extract(_records(spark, folder), keep_order=True)


def _first_record(extract: DataFrame, columns: list[str]):
    """Lookup parameters taken from the data: the key of the first record in file order
    (None when there is no record; the lookup then finds nothing)."""
    row = extract.agg(F.min(F.struct(*FILE_ORDER, *columns)).alias("r")).first()["r"]
    return [row[c] if row is not None else None for c in columns]


def artist_present_filter(spark: SparkSession, folder: str) -> DataFrame:
    """CSV event records that name an artist, all 17 fields as text."""
    return has_artist(_records(spark, folder)).select(*CSV_FIELDS)


def event_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven serving columns of CSV records that name an artist."""
    return _extract(spark, folder).select(*EXTRACT_COLUMNS)


def serving_rows_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """song_plays built by writing every record in file order into an empty keyed table."""
    empty = spark.createDataFrame([], SERVING_TABLES["song_plays"].schema)
    return upsert_song_plays(empty, _extract(spark, folder))


def play_by_session_item(spark: SparkSession, folder: str) -> DataFrame:
    """Store song_plays, then look up the first record's session and item."""
    extract = _extract(spark, folder)
    store = ServingStore(spark, work_folder(spark, "serving"))
    store.write("song_plays", build_song_plays(extract))
    session_id, item = _first_record(extract, ["session_id", "item_in_session"])
    return store.song_at(session_id, item)


def plays_by_user_session(spark: SparkSession, folder: str) -> DataFrame:
    """Store plays_per_user, then list the first record's listener and session."""
    extract = _extract(spark, folder)
    store = ServingStore(spark, work_folder(spark, "serving"))
    store.write("plays_per_user", build_plays_per_user(extract))
    user_id, session_id = _first_record(extract, ["user_id", "session_id"])
    return store.session_plays(user_id, session_id)


def listeners_by_song(spark: SparkSession, folder: str) -> DataFrame:
    """Store users_per_song, then list the listeners of the first record's title."""
    extract = _extract(spark, folder)
    store = ServingStore(spark, work_folder(spark, "serving"))
    store.write("users_per_song", build_users_per_song(extract))
    (title,) = _first_record(extract, ["song"])
    return store.listeners_of(title)


def keyed_lookup_write(spark: SparkSession, folder: str) -> DataFrame:
    """plays_per_user stored by key slice and read back whole."""
    extract = _extract(spark, folder)
    store = ServingStore(spark, work_folder(spark, "serving"))
    store.write("plays_per_user", build_plays_per_user(extract))
    return store.read("plays_per_user")
