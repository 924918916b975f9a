"""Incremental fact load: each newly landed log file's plays are matched and appended once.

The log inbox is a Structured Streaming file source. Its checkpoint records which file names
were read, so a file that lands again under the same name is skipped, a restart resumes where
the last committed batch ended, and the Parquet sink's own commit log hides any partial batch
from readers. Files are taken oldest first by modification time (their landing time), and each
batch is joined to the static catalogue as in the staged profile's fact.

The job keeps no state beyond its file log: plays are not rematched when the catalogue changes
later, and a late file is simply appended when it lands. Files must land whole: write them
elsewhere and move them into the inbox, so a batch never reads a file that is still growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.operators.conform import conform
from cadenza.operators.matching import MATCH_KEY, keyed_catalogue
from cadenza.plans.facts import build_songplays_from_staging
from cadenza.session import configure
from cadenza.sources.files import json_fields
from cadenza.specs import STAGING_EVENTS

# Files older than the newest by this age would be skipped. A hundred years lets in any time since 1970.
SEEN_FILES_AGE = "36500d"


def landed_events(spark: SparkSession, inbox: str,
                  files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """A stream of the log lines of files landing under ``inbox/log_data/YYYY/MM``, staged as
    the hourly load stages them: keys matched to columns in any case, values converted with
    casts that fail the batch on a value that does not fit. A damaged line fails the batch too, and
    its file is read again by the next run; blank lines are skipped. A batch can be bounded by files or by
    bytes; by bytes, many small files take no more batches than few large ones."""
    configure(spark)
    reader = (spark.readStream.option("maxFileAge", SEEN_FILES_AGE)
              .option("latestFirst", "false"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    lines = reader.text(f"{inbox.rstrip('/')}/log_data/*/*/*.json")
    fields = F.transform_keys(json_fields("value"), lambda k, v: F.lower(k))
    texts = lines.where(F.trim("value") != "").select(fields.alias("_f")).select(
        *[F.col("_f").getItem(c).alias(c) for c in STAGING_EVENTS.columns])
    return conform(texts, STAGING_EVENTS, enforce=False)


def store_catalogue(records: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Store the catalogue's match key and ids as a table bucketed by the key, for the
    incremental load to join against without shuffling the catalogue on every batch.
    Rewrite it when the catalogue changes (plays already loaded are not rematched)."""
    (keyed_catalogue(records).write.mode("overwrite").bucketBy(buckets, *MATCH_KEY)
     .format("parquet").saveAsTable(table))
    return records.sparkSession.table(table)


def start_incremental_load(spark: SparkSession, inbox: str, records: DataFrame, output: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           available_now: bool = True, keyed: bool = False,
                           bytes_per_batch: int | None = None) -> StreamingQuery:
    """Start the load: append fact rows for newly landed files to ``output`` (a folder the
    stream owns). With ``available_now`` it processes what has landed and stops. ``records``
    is the raw catalogue, or with ``keyed`` a catalogue table stored by
    :func:`store_catalogue`."""
    catalogue = records if keyed else keyed_catalogue(records)
    fact = build_songplays_from_staging(landed_events(spark, inbox, files_per_batch, bytes_per_batch),
                                        catalogue)
    writer = (fact.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 hour")
    return writer.start(output)


def run_incremental_load(spark: SparkSession, inbox: str, records: DataFrame, output: str,
                         checkpoint: str, files_per_batch: int | None = None,
                         keyed: bool = False, bytes_per_batch: int | None = None) -> None:
    """Process every file that has landed and not been read yet, then return."""
    query = start_incremental_load(spark, inbox, records, output, checkpoint, files_per_batch,
                                   keyed=keyed, bytes_per_batch=bytes_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def loaded_fact(spark: SparkSession, output: str) -> DataFrame:
    """The fact rows committed so far (the sink's commit log excludes partial batches)."""
    return spark.read.parquet(output)
