"""Schemas of the raw inputs and of the tables each load profile stores.

A ``TableSpec`` carries what Spark's Parquet tables cannot enforce themselves: the key and
the required columns. Loads and audits check them against the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_SIMPLE_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
                 "smallint": T.ShortType(), "double": T.DoubleType(), "float": T.FloatType(),
                 "timestamp": T.TimestampType(), "boolean": T.BooleanType()}


def column_type(name: str) -> T.DataType:
    """The Spark type of a column type name such as ``int`` or ``decimal(18,0)``."""
    if name.startswith("decimal(") and name.endswith(")"):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def ddl_schema(columns: str) -> T.StructType:
    """``"a int, b string"`` (column name and type, comma separated) as a StructType."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.strip().split(" ")
        fields.append(T.StructField(name.strip("`"), column_type(type_name)))
    return T.StructType(fields)


# Raw listening log, one row per JSON line, fields in the order the player writes them.
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
]

LOG_SCHEMA = ddl_schema(
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId int, song string, status int, ts bigint, "
    "userAgent string, userId string"
)

# Song catalogue record, one JSON object per line of a song file.
SONG_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
]

SONG_SCHEMA = ddl_schema(
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration double, year int"
)

# The event CSV export: the log fields without userAgent, in header order.
CSV_FIELDS = [f for f in LOG_FIELDS if f != "userAgent"]
CSV_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CSV_FIELDS])


@dataclass(frozen=True)
class TableSpec:
    """A stored table: column names and types in order, its key and its required columns."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return ddl_schema(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Staging table of the staged (hourly) profile: lower-case names, whole-number decimals.
STAGING_EVENTS = TableSpec(
    "staging_events",
    "artist string, auth string, firstname string, gender string, iteminsession int, "
    "lastname string, length decimal(18,0), level string, location string, method string, "
    "page string, registration decimal(18,0), sessionid int, song string, status int, "
    "ts bigint, useragent string, userid int",
)

# The same without userAgent: what the CSV export can fill.
STAGING_CSV_EVENTS = TableSpec(
    "staging_csv_events",
    "artist string, auth string, firstname string, gender string, iteminsession int, "
    "lastname string, length decimal(18,0), level string, location string, method string, "
    "page string, registration decimal(18,0), sessionid int, song string, status int, "
    "ts bigint, userid int",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    "num_songs int, artist_id string, artist_name string, artist_latitude decimal(18,0), "
    "artist_longitude decimal(18,0), artist_location string, song_id string, title string, "
    "duration decimal(18,0), year int",
)

# Staging tables of the warehouse profile: events keep numbers as text, songs keep text
# coordinates and a whole-second duration.
WAREHOUSE_STAGING_EVENTS = TableSpec(
    "staging_events",
    "event_id bigint, artist string, auth string, firstName string, gender string, "
    "itemInSession int, lastName string, length string, level string, location string, "
    "method string, page string, registration string, sessionId int, song string, "
    "status string, ts bigint, userAgent string, userId int",
    key=("event_id",),
)

WAREHOUSE_STAGING_SONGS = TableSpec(
    "staging_songs",
    "num_songs int, artist_id string, artist_latitude string, artist_longitude string, "
    "artist_location string, artist_name string, song_id string, title string, "
    "duration decimal(10,0), year int",
)

# Star tables, row-wise profile.
ROWWISE_STAR = {
    "songplays": TableSpec(
        "songplays",
        "songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
        "artist_id string, session_id int, location string, user_agent string",
        key=("songplay_id",), required=("songplay_id", "start_time", "user_id"),
    ),
    "users": TableSpec(
        "users",
        "user_id int, first_name string, last_name string, gender string, level string",
        key=("user_id",), required=("user_id",),
    ),
    "songs": TableSpec(
        "songs",
        "song_id string, title string, artist_id string, year int, duration decimal(18,5)",
        key=("song_id",), required=("song_id", "title", "duration"),
    ),
    "artists": TableSpec(
        "artists",
        "artist_id string, name string, location string, latitude double, longitude double",
        key=("artist_id",), required=("artist_id", "name"),
    ),
    "time": TableSpec(
        "time",
        "start_time timestamp, hour int, day int, week int, month int, year int, weekday int",
        key=("start_time",), required=("start_time",),
    ),
}

# Star tables, staged (hourly) profile: MD5 fact key, text month and weekday.
STAGED_STAR = {
    "songplays": TableSpec(
        "songplays",
        "songplay_id string, start_time timestamp, user_id int, level string, "
        "song_id string, artist_id string, session_id int, location string, user_agent string",
        key=("songplay_id",), required=("songplay_id", "start_time", "user_id"),
        max_lengths={"songplay_id": 32},
    ),
    "users": TableSpec(
        "users",
        "user_id int, first_name string, last_name string, gender string, level string",
        key=("user_id",), required=("user_id",),
    ),
    "songs": TableSpec(
        "songs",
        "song_id string, title string, artist_id string, year int, duration decimal(18,0)",
        key=("song_id",), required=("song_id",),
    ),
    "artists": TableSpec(
        "artists",
        "artist_id string, name string, location string, latitude decimal(18,0), "
        "longitude decimal(18,0)",
        key=("artist_id",), required=("artist_id",),
    ),
    "time": TableSpec(
        "time",
        "start_time timestamp, hour int, day int, week int, month string, year int, "
        "weekday string",
        key=("start_time",), required=("start_time",),
    ),
}

# Star tables, warehouse profile: whole-number decimals, fact distributed by listener.
WAREHOUSE_STAR = {
    "songplays": TableSpec(
        "songplays",
        "songplay_id bigint, start_time timestamp, user_id int, level string, "
        "song_id string, artist_id string, session_id int, location string, user_agent string",
        key=("songplay_id",), required=("songplay_id", "start_time", "user_id"),
    ),
    "users": TableSpec(
        "users",
        "user_id int, first_name string, last_name string, gender string, level string",
        key=("user_id",), required=("user_id",),
    ),
    "songs": TableSpec(
        "songs",
        "song_id string, title string, artist_id string, year int, duration decimal(10,0)",
        key=("song_id",), required=("song_id", "title"),
    ),
    "artists": TableSpec(
        "artists",
        "artist_id string, name string, location string, latitude decimal(10,0), "
        "longitude decimal(10,0)",
        key=("artist_id",), required=("artist_id", "name"),
    ),
    "time": TableSpec(
        "time",
        "start_time timestamp, hour int, day int, week int, month int, year int, weekday int",
        key=("start_time",), required=("start_time",),
    ),
}

# Layout of the warehouse star: (distribution column or None, sort columns). The fact and
# users share the listener bucketing, so joining them needs no shuffle.
WAREHOUSE_LAYOUT = {
    "songplays": ("user_id", ("songplay_id",)),
    "users": ("user_id", ("user_id",)),
    "songs": (None, ("song_id",)),
    "artists": (None, ("artist_id",)),
    "time": (None, ("start_time",)),
}

# Query-shaped serving tables: (partition key, clustering columns, other columns).
SERVING_TABLES = {
    "song_plays": TableSpec(
        "song_plays",
        "session_id int, item_in_session int, artist string, song_title string, "
        "song_length float",
        key=("session_id", "item_in_session"),
    ),
    "plays_per_user": TableSpec(
        "plays_per_user",
        "user_id int, session_id int, item_in_session int, artist string, "
        "song_title string, first_name string, last_name string",
        key=("user_id", "session_id", "item_in_session"),
    ),
    "users_per_song": TableSpec(
        "users_per_song",
        "song_title string, user_id int, first_name string, last_name string",
        key=("song_title", "user_id"),
    ),
}

SERVING_LAYOUT = {
    "song_plays": (("session_id", "item_in_session"), ()),
    "plays_per_user": (("user_id", "session_id"), ("item_in_session",)),
    "users_per_song": (("song_title",), ("user_id",)),
}
