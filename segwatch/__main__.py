"""Command line: run a batch job, export violations, or start the live service.

    python -m segwatch list
    python -m segwatch run assess_pairs --tables /data/archive --out /data/results/pairs
    python -m segwatch export-violations --tables /data/archive --out /data/exports
    python -m segwatch serve --servers broker:9092 --checkpoint /shared/checkpoints
    python -m segwatch serve --source-folder /landing/radar --output /data/live --checkpoint /shared/checkpoints
    python -m segwatch dashboard --servers broker:9092 --folder /data/dashboard --checkpoint /shared/checkpoints/dashboard
    python -m segwatch ingest --servers broker:9092 --table /data/detections --quarantine /data/quarantine --checkpoint /shared/checkpoints
"""

from __future__ import annotations

import argparse

from segwatch.plans.catalog import JOBS
from segwatch.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="segwatch")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding radar_messages, result_messages, fine_bands")
    run.add_argument("--out", help="write the result here as Parquet; print the first rows when omitted")
    export = sub.add_parser("export-violations", help="write all archived violations as CSV")
    export.add_argument("--tables", required=True)
    export.add_argument("--out", required=True)
    serve = sub.add_parser("serve", help="run the pair, violation and window-count streams")
    serve.add_argument("--servers", help="Kafka bootstrap servers")
    serve.add_argument("--source-folder", help="read detection messages landed as Parquet files instead of Kafka")
    serve.add_argument("--output", help="write results to folders here instead of Kafka topics")
    serve.add_argument("--checkpoint", required=True, help="shared checkpoint root")
    serve.add_argument("--starting-offsets", default="latest")
    serve.add_argument("--available-now", action="store_true", help="drain what is available, then stop")
    ingest = sub.add_parser("ingest", help="append decoded detections and rejected messages from the live topic")
    ingest.add_argument("--servers", help="Kafka bootstrap servers")
    ingest.add_argument("--source-folder", help="read detection messages landed as Parquet files instead of Kafka")
    ingest.add_argument("--table", required=True, help="detections table folder")
    ingest.add_argument("--quarantine", required=True, help="quarantine table folder")
    ingest.add_argument("--checkpoint", required=True, help="shared checkpoint root")
    ingest.add_argument("--starting-offsets", default="earliest")
    ingest.add_argument("--available-now", action="store_true")
    dash = sub.add_parser("dashboard", help="keep the dashboard figures current from the result topics")
    dash.add_argument("--servers", help="Kafka bootstrap servers")
    dash.add_argument("--source-folder")
    dash.add_argument("--folder", required=True, help="where state and snapshots are written")
    dash.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return

    spark = build_session(args.master)
    if args.command == "run":
        df = JOBS[args.job](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    elif args.command == "export-violations":
        from segwatch.plans.dashboard import export_violations_csv, violation_export_rows

        print(export_violations_csv(violation_export_rows(spark, args.tables), args.out))
    elif args.command == "serve":
        from segwatch.sources.topics import file_stream, kafka_stream
        from segwatch.streaming.service import ServiceLayout, run_service

        if args.servers and not args.source_folder:

            def source():
                return kafka_stream(spark, args.servers, "radar_events", args.starting_offsets)

        else:

            def source():
                return file_stream(spark, args.source_folder)

        layout = ServiceLayout(checkpoint_root=args.checkpoint, output_root=args.output, servers=None if args.output else args.servers)
        run_service(spark, source, layout, available_now=args.available_now)
    elif args.command == "ingest":
        from segwatch.sources.topics import file_stream, kafka_stream
        from segwatch.streaming.ingest import start_detection_ingest, start_quarantine
        from segwatch.streaming.service import wait_for_first

        def source():
            if args.servers and not args.source_folder:
                return kafka_stream(spark, args.servers, "radar_events", args.starting_offsets)
            return file_stream(spark, args.source_folder)

        root = args.checkpoint.rstrip("/")
        queries = [
            start_detection_ingest(source(), args.table, f"{root}/detection_ingest", available_now=args.available_now),
            start_quarantine(source(), args.quarantine, f"{root}/quarantine", available_now=args.available_now),
        ]
        if args.available_now:
            for q in queries:
                q.awaitTermination()
        else:
            wait_for_first(queries)
    elif args.command == "dashboard":
        from segwatch.sources.topics import file_stream, kafka_stream
        from segwatch.streaming.dashboard import start_dashboard_feed

        if args.servers:
            messages = kafka_stream(spark, args.servers, ["all_vehicles", "violations", "traffic_stats"], "earliest")
        else:
            messages = file_stream(spark, args.source_folder)
        start_dashboard_feed(messages, args.folder, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
