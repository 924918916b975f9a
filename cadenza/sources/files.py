"""Readers for the raw files the load jobs receive.

* song files: JSON records, one file per track, several folder levels deep;
* log files: JSON lines, one file per day and shard under ``log_data/YYYY/MM``;
* event CSV files: the log exported as CSV with one header line per file.

Typed JSON reads silently turn values of an unexpected shape or a key of another case into
NULL, so the staging readers read every value as text under its key, match keys to columns
without regard to case and convert with ANSI casts, which fail loudly on bad input.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.conform import conform
from cadenza.session import configure, local_path, pack_small_files, work_folder
from cadenza.sources.csv_text import CSV_OPTIONS
from cadenza.sources.small_files import small_files
from cadenza.specs import CSV_TEXT_SCHEMA, LOG_FIELDS, SONG_FIELDS, SONG_SCHEMA, TableSpec

# Order of rows as read: file, byte offset of the split, position inside the task. Captured
# on the scan itself, before any shuffle, it restores each file's line order.
READ_ORDER = ["_file", "_split", "_line"]


def read_order() -> list[Column]:
    return [F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_line")]


def line_positions(scanned: DataFrame, name: str = "position") -> DataFrame:
    """Number the rows of each file 0, 1, 2, ... in file order, from the read order columns.

    Rows of one split are consecutive in their task, so a row's position is its offset inside
    its split plus the row counts of the file's earlier splits. Only a table with one row per
    split is ordered per file; no file is gathered into one task however large it is.
    """
    splits = scanned.groupBy("_file", "_split").agg(F.min("_line").alias("_start"),
                                                    F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_split", "_start",
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return (scanned.join(splits, ["_file", "_split"])
            .withColumn(name, F.col("_before") + F.col("_line") - F.col("_start"))
            .drop("_start", "_before"))


# Files up to this size are read whole. Spark's line readers take several milliseconds to open a file,
# ten times as long as reading a small one; they are left to larger files, which they split.
WHOLE_FILE_BYTES = 64 << 10


def text_lines(spark: SparkSession, path: str | Sequence[str], recursive: bool = False,
               pattern: str | None = "*.json", strict: bool = False) -> DataFrame:
    """The lines of text files as ``value``, with the first two read order columns.

    Works for few large files as for millions of small ones. ``strict`` fails on bytes that are no
    UTF-8 text."""
    configure(spark)
    pack_small_files(spark)
    size = F.col("_metadata.file_size")

    def scan(source: str) -> DataFrame:
        reader = spark.read.format(source).option("recursiveFileLookup", str(recursive).lower())
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        return reader.load(path if isinstance(path, str) else list(path))

    def checked(text: Column) -> Column:
        return F.validate_utf8(text) if strict else text

    def whole(files: DataFrame, *order: Column) -> DataFrame:
        text = F.ltrim(checked(F.col("content").cast("string")), F.lit("\ufeff"))
        return files.select(F.explode(F.split(text, "\r\n?|\n")).alias("value"), *order)

    folder = local_path(spark, path) if recursive and pattern and isinstance(path, str) else None
    many = (small_files(spark, folder, pattern, WHOLE_FILE_BYTES)
            if folder and os.path.isdir(folder) else None)
    if many:
        lines, larger = whole(many[0], F.col("_file"), F.lit(0).cast("bigint").alias("_split")), many[1] > 0
    else:
        files = scan("binaryFile")
        lines = whole(files.where(size <= WHOLE_FILE_BYTES), *read_order()[:2])
        # The condition on the size is applied to the listed files, so this opens only larger ones.
        larger = not files.where(size > WHOLE_FILE_BYTES).select("length").isEmpty()
    if larger:
        lines = lines.unionByName(scan("text").where(size > WHOLE_FILE_BYTES).select(
            checked(F.col("value")).alias("value"), *read_order()[:2]))
    return lines.where(F.trim("value") != "")


def json_records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """JSON lines parsed with a fixed ``schema``, which takes the place of ``value``. A damaged line or
    misfit value fails the read."""
    record = F.from_json("value", T.ArrayType(schema), {"mode": "FAILFAST"})
    return lines.select(F.inline(record), *[c for c in lines.columns if c != "value"])


def relative_path(root: str, file: str = "_metadata.file_path") -> Column:
    """The scanned file's path relative to ``root`` (NULL for a file outside it)."""
    prefix = root.split("://", 1)[-1].removeprefix("file:").rstrip("/") + "/"
    # Spark gives the path as a URI, with spaces and other characters encoded but "+" as it is.
    path = F.url_decode(F.replace(F.col(file), F.lit("+"), F.lit("%2B")))
    at = F.instr(path, F.lit(prefix))
    return F.when(at > 0, F.substring(path, at + len(prefix), 1 << 30))


def json_fields(line: str) -> Column:
    """The line's keys and the text of their values; a line that is no JSON object fails the load."""
    return F.from_json(F.col(line), "map<string,string>", {"mode": "FAILFAST"})


def read_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` song file at any depth under ``root``, with the fixed ten-field schema
    and the file's path relative to ``root``. A damaged line or misfit value fails the read."""
    records = json_records(text_lines(spark, root, recursive=True, strict=True), SONG_SCHEMA)
    return records.select(*SONG_SCHEMA.fieldNames(), relative_path(root, "_file").alias("file_path"))


def read_json_inferred(spark: SparkSession, pattern: str) -> DataFrame:
    """JSON lines at a fixed depth (a glob such as ``log_data/*/*/*.json``), schema inferred
    from the data: whole numbers as bigint, fractions as double, the rest text."""
    configure(spark)
    return spark.read.json(pattern)


def with_expected_columns(df: DataFrame, schema) -> DataFrame:
    """Add, as NULL of the expected type, any column of ``schema`` that an inferred read did
    not find (a key no record carries); columns that were found keep their inferred type."""
    present = set(df.columns)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields
               if f.name not in present]
    return df.select("*", *missing) if missing else df


def read_json_tree_inferred(spark: SparkSession, root: str, folder: str,
                            levels: int) -> DataFrame:
    """JSON files exactly ``levels`` folders below ``root/folder`` (as the glob
    ``folder/*/*/*/*.json`` for three levels), schema inferred.

    The tree is listed recursively, which Spark parallelises, and files at other depths are
    filtered out by path; expanding the glob instead walks every folder one by one. The lines are
    gathered in few large files first, since inferring a schema reads them once more."""
    lines = text_lines(spark, f"{root.rstrip('/')}/{folder}", recursive=True)
    depth = rf"^{folder}/([^/]+/){{{levels}}}[^/]+\.json$"
    gathered = f"{work_folder(spark, 'json_lines')}/lines"
    lines.where(relative_path(root, "_file").rlike(depth)).select("value").write.text(gathered)
    return spark.read.json(gathered)


# Keys as the player and the catalogue write them, by their lower-case form.
USUAL_KEYS = {key.lower(): key for key in (*LOG_FIELDS, *SONG_FIELDS)}


def text_record(keys: Sequence[str]) -> Column:
    """The text of these keys' values in the line ``value``; a line that is no JSON object fails the load."""
    fields = T.StructType([T.StructField(key, T.StringType()) for key in dict.fromkeys(keys)])
    return F.when(F.ltrim("value").startswith("{"), F.from_json("value", fields, {"mode": "FAILFAST"})
                  ).otherwise(F.raise_error(F.lit("malformed record: a line is no JSON object")))


def json_text_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The text of each JSON line's values, every column fed by the key of its name in any case; the usual
    spelling counts first.

    Most lines have all keys in their usual spelling and need one parse for these alone. Only where one is
    missing are the line's other keys looked at."""
    usual = {c: USUAL_KEYS.get(c.lower(), c) for c in columns}
    spelled = F.array(*map(F.lit, usual.values()))
    missing = reduce(or_, [F.col("_usual").getField(key).isNull() for key in usual.values()])
    others = F.when(missing, F.array_except(F.json_object_keys("value"), spelled))

    def respells(key):
        return F.lower(key).isin([c.lower() for c in columns]) & ~F.array_contains(spelled, key)

    respelled = F.map_filter(json_fields("value"), lambda key, value: respells(key))
    lowered = F.transform_keys(respelled, lambda key, value: F.lower(key))
    parsed = lines.select("value", text_record(list(usual.values())).alias("_usual")).select(
        "_usual", F.when(F.exists(others, respells), lowered).alias("_other"))
    return parsed.select(*[F.coalesce(F.col("_usual").getField(key), F.col("_other").getItem(c.lower())).alias(c)
                           for c, key in usual.items()])


def stage_json_auto(spark: SparkSession, path: str | Sequence[str], spec: TableSpec,
                    recursive: bool = False) -> DataFrame:
    """JSON lines converted to ``spec``: each key feeds the column of the same name in any
    case, a missing key gives NULL, extra keys are ignored, values convert with ANSI casts."""
    configure(spark)
    return conform(json_text_fields(text_lines(spark, path, recursive), spec.columns), spec, enforce=False)


def stage_json_paths(spark: SparkSession, path: str | Sequence[str], json_paths: Sequence[str],
                     spec: TableSpec, key: str | None = None) -> DataFrame:
    """JSON lines converted to ``spec`` by position: the i-th JSON path fills the i-th column
    (after a generated ``key`` column, if the table has one). A missing path gives NULL."""
    configure(spark)
    targets = [c for c in spec.columns if c != key]
    if len(targets) != len(json_paths):
        raise ValueError(f"{len(json_paths)} paths for {len(targets)} columns")
    lines = text_lines(spark, path, pattern=None)
    # Paths to plain keys are read from one parse of the line, which also finds damaged lines.
    plain = {p: p[2:] for p in json_paths if re.fullmatch(r"\$\.\w+", p)}
    texts = lines.select("value", text_record(list(plain.values())).alias("_f")).select(
        *[(F.col("_f").getField(plain[p]) if p in plain else F.get_json_object("value", p)).alias(c)
          for p, c in zip(json_paths, targets)])
    if key:
        texts = texts.select(F.monotonically_increasing_id().alias(key), *targets)
    return conform(texts, spec, enforce=False)


def read_event_csv(spark: SparkSession, path: str, with_order: bool = False,
                   multiline: bool = False) -> DataFrame:
    """All event CSV files under ``path`` as 17 text fields, each file's header skipped and
    repeated records kept. With ``with_order`` the read order columns are added.

    ``multiline`` keeps line breaks inside quoted fields, at the price of reading each file in
    one task; leave it off for exports whose fields never hold a line break."""
    configure(spark)
    df = (spark.read.schema(CSV_TEXT_SCHEMA).options(**CSV_OPTIONS).option("header", "true")
          .option("multiLine", str(multiline).lower())
          .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(path))
    fields = CSV_TEXT_SCHEMA.fieldNames()
    if with_order:
        return df.select(*fields, *read_order())
    return df.select(*fields)


def stage_delimited(spark: SparkSession, path: str, spec: TableSpec, delimiter: str = ",",
                    skip: int = 1) -> DataFrame:
    """Delimited event files converted to ``spec`` after skipping ``skip`` lines per file.
    Numbers written in scientific notation load as their value; columns of ``spec`` that the
    files do not have are NULL."""
    configure(spark)
    reader = (spark.read.schema(CSV_TEXT_SCHEMA).options(**CSV_OPTIONS).option("sep", delimiter)
              .option("recursiveFileLookup", "true"))
    if skip <= 1:
        texts = reader.option("header", "true" if skip == 1 else "false").csv(path)
    else:
        raw = reader.option("header", "false").csv(path)
        numbered = line_positions(raw.select("*", *read_order()))
        texts = numbered.where(F.col("position") >= skip).select(*CSV_TEXT_SCHEMA.fieldNames())
    present = {c.lower() for c in texts.columns}
    absent = [F.lit(None).cast("string").alias(c) for c in spec.columns if c.lower() not in present]
    return conform(texts.select("*", *absent), spec, enforce=False, exponent_text=True)


FORMATS = ("json", "jsonpaths", "csv")


def stage_templated(spark: SparkSession, base: str, template: str, context: dict,
                    spec: TableSpec, file_format: str = "json",
                    json_paths: Sequence[str] | None = None, delimiter: str = ",",
                    skip: int = 1) -> DataFrame:
    """Fill run variables (such as the run date) into a path template and stage only the
    files whose names start with it. An unknown format is refused before anything is read."""
    if file_format not in FORMATS:
        raise ValueError(f"unknown file format {file_format!r}; expected one of {FORMATS}")
    pattern = f"{base.rstrip('/')}/{template.format(**context)}*"
    if file_format == "json":
        return stage_json_auto(spark, pattern, spec)
    if file_format == "jsonpaths":
        return stage_json_paths(spark, pattern, json_paths or [], spec)
    return stage_delimited(spark, pattern, spec, delimiter, skip)


def date_context(run_date: str) -> dict:
    """Template variables of a run date ``YYYY-MM-DD``: year, month and date."""
    year, month, _ = run_date.split("-")
    return {"year": year, "month": month, "date": run_date}


def read_parquet(spark: SparkSession, path: str, base_path: str | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """A written dataset by its root (partition columns restored from folder names) or by a
    leaf glob, which keeps partition columns only when ``base_path`` is given. A dataset
    without rows can only be read with its ``schema``."""
    configure(spark)
    reader = spark.read.schema(schema) if schema else spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)
