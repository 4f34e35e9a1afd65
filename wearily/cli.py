"""Score wearable data for fatigue on Spark."""

import argparse
import inspect
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wearily.catalog import DEFAULT_OPTIONS, FeatureOptions
from wearily.functions.dates import received_between
from wearily.jobs.erasure import erase_inactive_wearers
from wearily.jobs.files import replay_folder, score_folder
from wearily.jobs.messages import score_and_report_features, score_to_tables
from wearily.models.artifacts import ModelFiles, load_model_files
from wearily.models.registry import load_model
from wearily.models.spec import Model
from wearily.operators.daily import History
from wearily.operators.scoring import current_scores
from wearily.plans.index import all_queries
from wearily.session import build_session
from wearily.sources.folders import Folder
from wearily.sources.merged import list_compacted_folders
from wearily.sources.stored import StoredTable, list_replaced_folders, save_table
from wearily.sources.tables import Feeds
from wearily.sources.topics import MESSAGE_SCHEMA, Handover, Topic, open_topic
from wearily.streaming import service
from wearily.streaming.landing import LandedFeeds
from wearily.streaming.runner import drain

Arguments = argparse.Namespace


def serve(spark: SparkSession, args: Arguments) -> None:
    """Answer every message of an input topic on an output topic."""
    model = _model(spark, args)
    options = _options(args)
    offered = Handover(args.partitions, dict(args.position)) if args.position else None
    handover = service.get_initial_handover(spark, args.state, offered)
    messages = _open_topic_from_args(args, args.input_topic).subscribe(
        spark, args.batch_limit, handover
    )
    replies = _open_topic_from_args(args, args.output_topic)
    _run_stream(
        service.build_scoring_service(messages, model, replies, args.state, options),
        args,
    )


def archive(spark: SparkSession, args: Arguments) -> None:
    """Keep every message of a topic in FOLDER/messages, by day of arrival."""
    messages = _open_topic_from_args(args, args.topic).subscribe(
        spark, args.batch_limit
    )
    _run_stream(service.archive(messages, args.folder), args)


def land_feeds(spark: SparkSession, args: Arguments) -> None:
    """Land the new messages of a topic, and write the four feed tables to FOLDER."""
    landed = LandedFeeds(spark, args.folder)
    drain(landed.follow(_open_topic_from_args(args, args.topic).subscribe(spark)))
    landed.publish()


def score_files(spark: SparkSession, args: Arguments) -> None:
    """Score a folder of message files and write one reply per file."""
    score_folder(spark, args.folder, args.output, _model(spark, args), _options(args))


def score_messages(spark: SparkSession, args: Arguments) -> None:
    """Score a table of stored messages, or a period of an archive, into a table of results."""
    model = _model(spark, args)
    options = _options(args)
    if args.archive:
        messages = service.read_archive(spark, args.messages, args.since, args.until)
    else:
        messages = _read_stored_messages(spark, args).where(
            received_between(args.since, args.until)
        )
    score_to_tables(messages, [model], args.output, options, args.replies)


def score_listed(spark: SparkSession, args: Arguments) -> None:
    """Score stored messages on whatever a feature list names, and report what none of them has."""
    models = [_model(spark, args, any_field=True)]
    score_and_report_features(
        _read_stored_messages(spark, args), models, args.output, _options(args)
    )


def score_feeds(spark: SparkSession, args: Arguments) -> None:
    """Store the current score of every wearer in the landed feed tables."""
    model = _model(spark, args)
    history = History.of(
        Feeds.read(spark, args.data_dir), model.features, _options(args)
    )
    save_table(current_scores(history, model), args.output)


def replay(spark: SparkSession, args: Arguments) -> None:
    """Publish the well-formed JSON files of a folder to a topic."""
    topic = _open_topic_from_args(args, args.topic)
    replay_folder(
        spark, args.folder, topic, args.output, args.delivery or uuid.uuid4().hex
    )


def erase(spark: SparkSession, args: Arguments) -> None:
    """Copy the tables of personal data without the wearers who have left; see OUTPUT/report."""
    report = erase_inactive_wearers(spark, args.data_dir, args.output, args.cutoff)
    save_table(report, f"{args.output}/report")


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder and store its result as a table."""
    run = all_queries()[args.name]
    choices = {"model_name": args.model_name, "output": args.state}
    given = {name: value for name, value in choices.items() if value}
    if unknown := given.keys() - inspect.signature(run).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' and no '.join(sorted(unknown))}")
    save_table(run(spark, args.data_dir, **given), args.output)


def show(spark: SparkSession, args: Arguments) -> None:
    """Print the first rows of a stored table."""
    StoredTable(spark, args.table).read().show(args.rows)


def outdated(spark: SparkSession, args: Arguments) -> None:
    """Print the old versions in a result's folder that nothing uses any more, one path a line."""
    folder = Folder(spark, args.folder)
    for path in list_replaced_folders(folder) + list_compacted_folders(folder):
        print(path)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="wearily", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, **paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for path, meaning in paths.items():
            sub.add_argument(path, help=meaning)
        return sub

    sub = command(
        serve, input_topic="topic of the messages", output_topic="topic of the replies"
    )
    sub.add_argument(
        "--state", required=True, help="folder for position, results and quarantine"
    )
    sub.add_argument(
        "--partitions", type=int, default=1, help="partitions of the input topic"
    )
    sub.add_argument(
        "--position",
        nargs=2,
        type=int,
        action="append",
        metavar=("PARTITION", "LAST"),
        help="where a previous consumer finished a partition; counts only at the first start",
    )
    _add_stream_arguments(sub)
    _add_scoring_arguments(sub)

    sub = command(
        archive, topic="topic of the messages", folder="folder of the archive"
    )
    _add_stream_arguments(sub)

    sub = command(
        land_feeds, topic="topic of the messages", folder="folder for tables and state"
    )
    _add_topic_arguments(sub)

    sub = command(
        score_files, folder="folder of message files", output="folder for the results"
    )
    _add_scoring_arguments(sub)

    sub = command(
        score_messages, messages="Parquet table", output="folder for the results"
    )
    sub.add_argument(
        "--archive", action="store_true", help="MESSAGES is an archive's folder"
    )
    sub.add_argument("--since", help="first day of arrival, as yyyy-MM-dd")
    sub.add_argument("--until", help="first day of arrival that is left out")
    sub.add_argument(
        "--replies", action="store_true", help="also store one reply per message"
    )
    _add_scoring_arguments(sub)

    sub = command(
        score_listed, messages="Parquet table", output="folder for the results"
    )
    _add_scoring_arguments(sub)

    sub = command(
        score_feeds, data_dir="folder of the four feed tables", output="result table"
    )
    _add_scoring_arguments(sub)

    sub = command(
        replay,
        folder="folder of message files",
        topic="target",
        output="folder for the report",
    )
    _add_topic_arguments(sub)
    sub.add_argument(
        "--delivery", help="name of this replay, which a folder topic takes only once"
    )

    sub = command(
        erase,
        data_dir="folder of the stored tables",
        output="new folder for the copies",
    )
    sub.add_argument(
        "--cutoff", required=True, help="erase who has sent nothing since this day"
    )

    sub = command(query)
    sub.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    sub.add_argument("data_dir", help="folder of the input tables")
    sub.add_argument("output", help="result table")
    sub.add_argument("--model-name", help="another model than the query's own")
    sub.add_argument(
        "--state", help="folder for what the query stores; a stream resumes from it"
    )

    sub = command(show, table="path of a stored table")
    sub.add_argument("--rows", type=int, default=20)

    command(
        outdated,
        folder="path of a table, or the folder that holds the reply files' folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--broker", help="host:port of a Kafka broker; else topics are folders"
    )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="an option of Spark's Kafka connector, as in: startingOffsets latest",
    )


def _open_topic_from_args(args: Arguments, name: str) -> Topic:
    return open_topic(args.broker, name, dict(args.kafka_option))


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    _add_topic_arguments(parser)
    parser.add_argument(
        "--batch-limit", type=int, help="most records or files in a batch"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once no message is left"
    )


def _run_stream(writer: DataStreamWriter, args: Arguments) -> None:
    if args.drain:
        drain(writer)
    else:
        writer.start().awaitTermination()


def _add_scoring_arguments(parser: argparse.ArgumentParser) -> None:
    tables = parser.add_argument_group("a model from the model tables")
    tables.add_argument("--models", help="folder of the model tables")
    tables.add_argument("--model-name", default="neural")

    files = parser.add_argument_group("or a model from files")
    files.add_argument("--scaler", help="fitted scaler")
    files.add_argument("--model", help="fitted model")
    files.add_argument("--features", help="headerless CSV file that lists the features")
    files.add_argument(
        "--parameters", help="JSON file with window_size and max_data_staleness"
    )
    files.add_argument(
        "--float32", action="store_true", help="score in single precision"
    )

    options = parser.add_argument_group("daily features")
    options.add_argument(
        "--age-year", type=int, help="year for ages, if not the current one"
    )
    options.add_argument(
        "--plain-gender", action="store_true", help="code the word FEMALE as 0"
    )
    options.add_argument(
        "--totals", choices=("first", "sum"), default=DEFAULT_OPTIONS.totals_rule
    )
    options.add_argument(
        "--sleep-schema", help="the measures of a sleep log, as Spark DDL"
    )
    options.add_argument(
        "--value-key",
        nargs=2,
        action="append",
        default=[],
        metavar=("METRIC", "KEY"),
        help="declare a further series, as in: distance value.km",
    )


def _read_stored_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        args.messages, recursiveFileLookup=True
    )


def _model(spark: SparkSession, args: Arguments, any_field: bool = False) -> Model:
    paths = (args.scaler, args.model, args.features, args.parameters)
    if args.models and not any(paths) and not args.float32:
        return load_model(spark, args.models, args.model_name)
    if all(paths) and not args.models:
        return load_model_files(spark, ModelFiles(*paths), args.float32, any_field)
    raise SystemExit(
        "give either --models, or --scaler, --model, --features, --parameters and perhaps --float32"
    )


def _options(args: Arguments) -> FeatureOptions:
    declared = args.sleep_schema and StructType.fromDDL(args.sleep_schema)
    return FeatureOptions(
        age_year=args.age_year,
        plain_gender=args.plain_gender,
        totals_rule=args.totals,
        sleep_schema=declared or DEFAULT_OPTIONS.sleep_schema,
        value_keys=tuple(map(tuple, args.value_key)),
    )
