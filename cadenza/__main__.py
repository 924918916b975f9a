"""Command line: run one whole load job.

    python -m cadenza star --profile staged --songs s3://in/songs --logs s3://in/logs \\
        --rules s3://cfg/quality_checks.parquet --namespace star
    python -m cadenza star --profile lake --songs ... --logs ... --output s3://lake
    python -m cadenza serving --csv s3://in/event_data --output s3://serving
    python -m cadenza incremental --inbox s3://inbox --catalogue s3://raw/song_records \\
        --output s3://facts/songplays --checkpoint s3://chk/songplays
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cadenza.plans import jobs
from cadenza.session import configure
from cadenza.sinks.tables import create_namespace
from cadenza.streaming.incremental import run_incremental_load, store_catalogue


def parse(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="cadenza")
    sub = p.add_subparsers(dest="command", required=True)
    star = sub.add_parser("star", help="build a star schema from song and log files")
    star.add_argument("--profile", required=True,
                      choices=["rowwise", "warehouse", "lake", "staged"])
    star.add_argument("--songs", required=True, help="folder of song JSON files")
    star.add_argument("--logs", required=True, help="folder of JSON-lines log files")
    star.add_argument("--arrivals", help="Parquet landing manifest (row-wise profile)")
    star.add_argument("--rules", help="Parquet quality rules (staged profile)")
    star.add_argument("--namespace", help="catalog namespace for the tables")
    star.add_argument("--location", help="folder of the namespace, when it is created")
    star.add_argument("--output", help="output folder (lake profile)")
    star.add_argument("--run-date", help="stage only this day's log files (staged profile)")
    star.add_argument("--format", default="json", choices=["json", "jsonpaths", "csv"],
                      help="format of the log files (staged profile)")
    star.add_argument("--delimiter", default=",", help="field delimiter of CSV log files")
    star.add_argument("--skip", type=int, default=1, help="header lines of each CSV log file")
    star.add_argument("--repeat-shared-times", action="store_true",
                      help="repeat each fact row per play sharing its start time (lake profile)")
    star.add_argument("--no-reset", action="store_true",
                      help="merge into the stored tables instead of recreating them (row-wise)")
    serving = sub.add_parser("serving", help="build the serving tables from CSV exports")
    serving.add_argument("--csv", required=True)
    serving.add_argument("--output", required=True)
    serving.add_argument("--buckets", type=int, default=64)
    inc = sub.add_parser("incremental", help="append facts for newly landed log files")
    inc.add_argument("--inbox", required=True)
    inc.add_argument("--catalogue", required=True, help="Parquet song records")
    inc.add_argument("--output", required=True)
    inc.add_argument("--checkpoint", required=True)
    inc.add_argument("--files-per-batch", type=int)
    inc.add_argument("--catalogue-table", help="store the catalogue bucketed under this name "
                     "and join against it")
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse(argv)
    spark = configure(SparkSession.builder.appName(f"cadenza-{args.command}").getOrCreate())
    if args.command == "serving":
        jobs.build_serving_tables(spark, args.csv, args.output, args.buckets)
    elif args.command == "incremental":
        records = spark.read.parquet(args.catalogue)
        if args.catalogue_table:
            records = store_catalogue(records, args.catalogue_table)
        run_incremental_load(spark, args.inbox, records, args.output, args.checkpoint,
                             args.files_per_batch, keyed=bool(args.catalogue_table))
    elif args.profile == "lake":
        jobs.build_star_lake(spark, args.songs, args.logs, args.output,
                             args.repeat_shared_times)
    else:
        namespace = args.namespace or "star"
        if args.location:
            create_namespace(spark, namespace, args.location)
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        if args.profile == "rowwise":
            jobs.build_star_rowwise(spark, args.songs, args.logs,
                                    spark.read.parquet(args.arrivals), namespace,
                                    reset=not args.no_reset)
        elif args.profile == "warehouse":
            jobs.build_star_warehouse(spark, args.songs, args.logs, namespace)
        else:
            jobs.build_star_staged(spark, args.songs, args.logs, spark.read.parquet(args.rules),
                                   namespace, args.format, run_date=args.run_date,
                                   delimiter=args.delimiter, skip=args.skip)


if __name__ == "__main__":
    main()
