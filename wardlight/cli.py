"""Command-line interface: ``wardlight <command>`` or ``python -m wardlight <command>``."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from wardlight import jobs
from wardlight.functions.diagnosis import DiagnosisGroups
from wardlight.learning.candidates import CANDIDATES
from wardlight.learning.retraining import Retraining
from wardlight.loop import Loop
from wardlight.operators.quality import MAX_MISSING_SHARE
from wardlight.operators.selection import MetricTolerances
from wardlight.plans.catalogue import QUERIES, is_stateful
from wardlight.session import build_session
from wardlight.sources.csv_files import write_csv
from wardlight.sources.tables import SCHEMAS, read_files
from wardlight.streaming.replay import RunLimits
from wardlight.streaming.runner import StreamRun

_TOPIC_HELP = "a folder, or kafka://servers/topic"
_SCORED_HELP = "the scored table: a folder or a jdbc: URL"
_DATA_HELP = "the folder of the input tables"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV files into a history or feed table and quarantine malformed lines."""
    print(jobs.load_csv(spark, args.source, args.output, labelled=not args.unlabelled))


def _load_delivery(spark: SparkSession, args: Namespace) -> None:
    """Append a delivery of CSV files to the raw history, mapping each file's columns by header name."""
    jobs.load_delivery(spark, args.source, args.output, args.delivery_no)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the feed as JSON messages, resuming from the saved offset."""
    limits = RunLimits(args.rows_per_run, args.runs, args.time_limit, args.pause)
    jobs.publish_feed(
        spark,
        args.source,
        args.destination,
        args.state,
        limits,
        _load_connection_config(args),
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the message stream and append the results to the scored table."""
    run = StreamRun(args.progress, args.time_limit, args.poll)
    jobs.score_stream(
        spark,
        args.source,
        args.model,
        args.scored,
        run,
        _load_diagnosis_groups(spark, args),
        _load_connection_config(args),
    )


def _score_records(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's binary records, deduplicating by key and storing each record's partition and offset."""
    locations = (args.source, args.model, args.scored)
    run = StreamRun(args.progress, args.time_limit, args.poll)
    jobs.score_records(
        spark,
        *locations,
        run,
        args.batch_records,
        _load_diagnosis_groups(spark, args),
        _load_connection_config(args),
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the scored table's small batches into large files and list the superseded directories."""
    for directory in jobs.compact_scored(spark, args.scored):
        print(directory)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge scored rows into the cumulative history, optionally initialising it from a cumulative CSV."""
    locations = (args.history, args.scored, args.output)
    jobs.merge_history(
        spark,
        *locations,
        _load_diagnosis_groups(spark, args),
        _load_connection_config(args),
        args.cumulative_csv,
    )


def _import_scored(spark: SparkSession, args: Namespace) -> None:
    """Read a snapshot of a scored table, merge it into the history and refresh the dashboard."""
    jobs.import_scored(
        spark,
        args.scored,
        args.history,
        args.output,
        _load_diagnosis_groups(spark, args),
        _load_connection_config(args),
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save models on the raw history, excluding columns with too many missing values."""
    candidates = [CANDIDATES[name] for name in args.models]
    jobs.train_on_populated_columns(
        spark,
        args.history,
        args.output,
        candidates,
        args.missing_limit,
        _load_diagnosis_groups(spark, args),
    )


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Merge scored rows into the history, train the candidate models and select the best."""
    locations = (args.history, args.scored, args.output)
    jobs.retrain_models(
        spark,
        *locations,
        _load_diagnosis_groups(spark, args),
        _build_retraining_config(args),
        args.deploy,
        _load_connection_config(args),
    ).show()


def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Run or resume one cycle: publish, score, merge and retrain."""
    loop = Loop(
        spark,
        args.data,
        args.work,
        _build_retraining_config(args),
        args.deploy,
        args.topic,
        args.scored,
        _load_connection_config(args),
    )
    loop.run_cycle(args.rows).show(vertical=True)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh all panels of the ward dashboard."""
    jobs.refresh_dashboard(
        spark, args.scored, args.output, _load_connection_config(args), args.ignore_case
    )


def _gauges(spark: SparkSession, args: Namespace) -> None:
    """Stream the metrics files and export the model gauges as a table and in Prometheus text format."""
    jobs.export_metrics(
        spark,
        args.source,
        args.output,
        StreamRun(args.progress, args.time_limit, args.poll),
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and show or write its result."""
    query = QUERIES[args.name]
    if args.work and not is_stateful(query):
        raise SystemExit(
            f"{args.name} keeps nothing between runs, so it takes no --work"
        )
    result_df = (
        query(spark, args.data, work_dir=args.work)
        if args.work
        else query(spark, args.data)
    )
    if args.output is None:
        result_df.show(args.show, truncate=60)
    elif args.format == "csv":
        write_csv(result_df, args.output)
    else:
        result_df.write.save(args.output, format=args.format)


def _load_connection_config(args: Namespace) -> jobs.ConnectionConfig:
    return (
        jobs.ConnectionConfig(**json.loads(Path(args.access).read_text()))
        if args.access
        else jobs.ConnectionConfig()
    )


def _load_diagnosis_groups(spark: SparkSession, args: Namespace) -> DiagnosisGroups:
    if args.ranges is None:
        return DiagnosisGroups()
    return DiagnosisGroups.from_table(
        read_files(spark, args.ranges, SCHEMAS["diagnosis_ranges"])
    )


def _build_retraining_config(args: Namespace) -> Retraining:
    candidates = [
        candidate for name, candidate in CANDIDATES.items() if name in args.models
    ]
    tolerances = MetricTolerances(
        args.recall_margin, args.auc_margin, args.accuracy_margin
    )
    return Retraining(candidates, tolerances, args.hold_out_first)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardlight", description="Readmission scoring and retraining on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser, **required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    conn_parser, ranges_parser, stream_parser, training_parser = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    conn_parser.add_argument(
        "--access", help="a JSON file with settings and credentials for Kafka and JDBC"
    )
    ranges_parser.add_argument(
        "--ranges", help="a table of diagnosis ranges, in place of the ICD-9 chapters"
    )
    stream_parser.add_argument(
        "--progress", required=True, help="the folder that keeps the stream's progress"
    )
    stream_parser.add_argument(
        "--time-limit", type=float, help="stop after so many seconds"
    )
    stream_parser.add_argument(
        "--poll",
        type=float,
        help="keep running, and look for more at this interval in seconds",
    )
    training_parser.add_argument(
        "--models", nargs="+", choices=CANDIDATES, default=list(CANDIDATES)
    )
    for metric, tolerance in vars(MetricTolerances()).items():
        training_parser.add_argument(
            f"--{metric}-margin",
            type=float,
            default=tolerance,
            help="default: %(default)s",
        )
    training_parser.add_argument(
        "--hold-out-first", action="store_true", help="evaluate on real encounters only"
    )
    training_parser.add_argument(
        "--deploy", action="store_true", help="have the winner score from now on"
    )

    load_cmd = add_command(
        "load-csv",
        _load_csv,
        source="CSV files",
        output="the folder for records and quarantine",
    )
    load_cmd.add_argument(
        "--unlabelled", action="store_true", help="the files lack the column readmitted"
    )

    delivery_cmd = add_command(
        "load-delivery",
        _load_delivery,
        source="CSV files with headers",
        output="the raw history",
    )
    delivery_cmd.add_argument("--delivery-no", type=int, required=True)

    publish_cmd = add_command(
        "publish",
        _publish,
        conn_parser,
        source="the feed",
        destination=_TOPIC_HELP,
        state="a folder",
    )
    publish_cmd.add_argument("--rows-per-run", type=int, required=True)
    publish_cmd.add_argument("--runs", type=int, help="stop after so many runs")
    publish_cmd.add_argument(
        "--time-limit", type=float, help="start no run after so many seconds"
    )
    publish_cmd.add_argument(
        "--pause", type=float, default=0, help="seconds to wait after each run"
    )

    model_help = "the folder of the delivered forest, or the output of retrain --deploy"
    add_command(
        "score",
        _score,
        stream_parser,
        ranges_parser,
        conn_parser,
        source=_TOPIC_HELP,
        model=model_help,
        scored=_SCORED_HELP,
    )
    source_help = "kafka://servers/topic, or a Parquet archive of its records"
    parents = (stream_parser, ranges_parser, conn_parser)
    records_cmd = add_command(
        "score-records",
        _score_records,
        *parents,
        source=source_help,
        model=model_help,
        scored=_SCORED_HELP,
    )
    records_cmd.add_argument(
        "--batch-records", type=int, help="take at most so many records in a batch"
    )
    add_command("compact", _compact, scored="the folder of the scored table")

    output_help = "the folder for the cumulative history, models, run log and metrics"
    location_options = {
        "history": "the raw history",
        "scored": _SCORED_HELP,
        "output": output_help,
    }
    merge_cmd = add_command(
        "merge", _merge, ranges_parser, conn_parser, **location_options
    )
    merge_cmd.add_argument(
        "--cumulative-csv",
        help="a prepared history to start from, if none is stored yet",
    )
    add_command(
        "import-scored", _import_scored, ranges_parser, conn_parser, **location_options
    )
    add_command(
        "retrain",
        _retrain,
        training_parser,
        ranges_parser,
        conn_parser,
        **location_options,
    )

    train_cmd = add_command(
        "train",
        _train,
        ranges_parser,
        history="the raw history",
        output="the folder for the models",
    )
    train_cmd.add_argument(
        "--models", nargs="+", choices=CANDIDATES, default=list(CANDIDATES)
    )
    train_cmd.add_argument(
        "--missing-limit",
        type=float,
        default=MAX_MISSING_SHARE,
        help="default: %(default)s",
    )

    cycle_cmd = add_command(
        "cycle",
        _cycle,
        training_parser,
        conn_parser,
        data=_DATA_HELP,
        work="the folder that keeps the loop's state",
    )
    cycle_cmd.add_argument(
        "--rows", type=int, required=True, help="publish at most so many feed rows"
    )
    cycle_cmd.add_argument("--topic", help=f"{_TOPIC_HELP}; by default under --work")
    cycle_cmd.add_argument("--scored", help=f"{_SCORED_HELP}; by default under --work")

    dashboard_cmd = add_command(
        "dashboard",
        _dashboard,
        conn_parser,
        scored=_SCORED_HELP,
        output="the folder for the panels",
    )
    dashboard_cmd.add_argument(
        "--ignore-case",
        action="store_true",
        help="compare texts without case and accents",
    )
    add_command(
        "gauges",
        _gauges,
        stream_parser,
        source="the table of metrics files",
        output="the folder for the gauges",
    )

    query_cmd = add_command("query", _query, data=_DATA_HELP)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command list"
    )
    query_cmd.add_argument(
        "--work", help="the folder in which the query keeps its tables and progress"
    )
    query_cmd.add_argument("--output", help="write the result to this new folder")
    query_cmd.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    query_cmd.add_argument(
        "--show", type=int, default=20, help="without --output, show so many rows"
    )

    subparsers.add_parser("list", help="Name the ready-made queries.")
    return parser
