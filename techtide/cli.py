"""Measure technology trends in software-repository activity."""

import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from techtide import schemas, settings
from techtide.jobs.backfill import backfill_mentions
from techtide.jobs.collect import collect_events, validate_and_route_messages
from techtide.jobs.dashboard import refresh_dashboard, view_dashboard
from techtide.jobs.end_to_end import run_all_stages
from techtide.jobs.event_table import EventTable
from techtide.jobs.export import export_metrics
from techtide.jobs.history import MentionHistory
from techtide.jobs.offline import replay_files
from techtide.operators.ingest import explode_page_events
from techtide.operators.learning.relevance import RelevanceModel
from techtide.operators.mentions import find_mentions, matched_events, searched_events
from techtide.operators.messages import decode
from techtide.operators.rankings import apply_selections
from techtide.operators.scores import compute_scores
from techtide.operators.windows import Windowing
from techtide.plans.catalog import all_queries
from techtide.serving.key_value import open_key_value_store, read_metrics
from techtide.serving.store import ServingStore
from techtide.session import get_or_create_session
from techtide.sources.json_files import read_feed_archive, read_page_files
from techtide.sources.tables import keyword_list
from techtide.sources.topics import open_topic
from techtide.streaming.closed_windows import ClosedWindows
from techtide.streaming.collector import Collector
from techtide.streaming.csv_fallback import CsvFallback
from techtide.streaming.distinct_events import DistinctEvents
from techtide.streaming.first_use import FirstUseAlerts
from techtide.streaming.job import StreamJob
from techtide.streaming.late_mentions import QuarantinedCounts
from techtide.streaming.leaderboard import Leaderboard
from techtide.streaming.mention_job import MentionJob
from techtide.streaming.progress import logged_progress
from techtide.streaming.repositories import (
    RepoSessions,
    StarsAfterPush,
    TrendingRepositories,
)

Command = Callable[[SparkSession, Namespace], None]

_UNITS = {
    "second": settings.SECOND,
    "minute": settings.MINUTE,
    "hour": settings.HOUR,
    "day": settings.DAY,
}

# Streaming view name -> (job class, function that transforms events into the job's input).
_WINDOW_VIEWS = {
    "csv": (CsvFallback, find_mentions),
    "closed-windows": (ClosedWindows, find_mentions),
    "leaderboard": (Leaderboard, find_mentions),
    "distinct-events": (DistinctEvents, matched_events),
}
_REPOSITORY_VIEWS = {
    "first-use": (FirstUseAlerts, find_mentions),
    "sessions": (RepoSessions, find_mentions),
    "trending": (TrendingRepositories, find_mentions),
    "stars": (StarsAfterPush, searched_events),
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``2 minutes`` or ``1h``."""
    if match := re.fullmatch(r"(\d+) ?([a-z]+)", text):
        for name, unit in _UNITS.items():
            if match[2] in (name[0], name, f"{name}s"):
                return int(match[1]) * unit
    raise ArgumentTypeError(f"{text!r} is not a duration such as '30s' or '2 minutes'")


def _parse_optional_duration(text: str) -> timedelta | None:
    return None if text == "none" else duration(text)


def _keywords(spark: SparkSession, options: Namespace) -> Sequence[str]:
    if options.vocabulary is None:
        return settings.DEFAULT_KEYWORDS
    return keyword_list(
        spark.read.schema(schemas.VOCABULARY).parquet(options.vocabulary)
    )


def _windowing(options: Namespace) -> Windowing:
    return Windowing(options.window, options.slide, options.lateness)


def _read_polled_events(
    spark: SparkSession, options: Namespace, streaming: bool = False
) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    if options.pages:
        return explode_page_events(
            reader.schema(schemas.FEED_PAGE).parquet(options.pages)
        )
    if options.page_files:
        return explode_page_events(
            read_page_files(spark, options.page_files, streaming=streaming)
        )
    if options.polled:
        return reader.schema(schemas.POLLED_EVENT).parquet(options.polled)
    return read_feed_archive(spark, options.json_lines, streaming=streaming)


def _read_stored_mentions(spark: SparkSession, options: Namespace) -> DataFrame:
    events = spark.read.schema(schemas.EVENT).parquet(options.events)
    return find_mentions(events, _keywords(spark, options))


def _run_streaming_job(job: StreamJob, stream: DataFrame, options: Namespace) -> None:
    trigger = None if options.once else options.trigger
    with logged_progress(job.spark, trigger):
        job.start(
            stream, trigger=trigger, checkpoint=options.checkpoint
        ).awaitTermination()


def _collect(spark: SparkSession, options: Namespace) -> None:
    """Publish feed events that are not already in the topic."""
    collect_events(
        _read_polled_events(spark, options), open_topic(options.topic), options.ids
    )


def _collect_stream(spark: SparkSession, options: Namespace) -> None:
    """Continuously deduplicate and publish incoming feed events."""
    job = Collector(
        spark, options.output, memory=options.memory, topic=open_topic(options.topic)
    )
    _run_streaming_job(
        job, _read_polled_events(spark, options, streaming=True), options
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Count the topic's mentions per window and continuously update the serving metrics."""
    mirror = options.mirror and open_key_value_store(spark, options.mirror)
    store = ServingStore(spark, options.store)
    keywords = _keywords(spark, options)
    windowing = _windowing(options)
    job = MentionJob(store, keywords, windowing, mirror, additive=options.additive)
    _run_streaming_job(job, open_topic(options.topic).subscribe(spark), options)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Maintain an additional streaming view of the topic."""
    if options.view in _WINDOW_VIEWS:
        job_class, prepare_input = _WINDOW_VIEWS[options.view]
        job = job_class(spark, options.output, _windowing(options))
    else:
        job_class, prepare_input = _REPOSITORY_VIEWS[options.view]
        job = job_class(spark, options.output)
    events = decode(open_topic(options.topic).subscribe(spark))
    _run_streaming_job(job, prepare_input(events, _keywords(spark, options)), options)
    job.read().show(truncate=False)


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Count the topic's mentions per minute and quarantine late arrivals."""
    job = QuarantinedCounts(
        spark, options.output, _keywords(spark, options), options.lateness
    )
    _run_streaming_job(job, open_topic(options.topic).subscribe(spark), options)


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Merge quarantined mentions into the counts. The quarantine stream must be stopped."""
    QuarantinedCounts(spark, options.output).repair()


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show dashboard panels from a serving store or Redis, optionally writing report tables."""
    sizes = options.ranking_size, options.timeline_size
    if options.report:
        report = refresh_dashboard(spark, options.store, options.report, *sizes)
    else:
        report = view_dashboard(open_key_value_store(spark, options.store), *sizes)
    selected = apply_selections(report.keywords, {"shown": options.select}).drop(
        "selection"
    )
    newest_first = report.timeline.orderBy("place", ascending=False)
    for table in report._replace(keywords=selected, timeline=newest_first):
        table.show(options.ranking_size, truncate=60)


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Build the stored mentions and scores, or restate them after a vocabulary change."""
    events = spark.read.schema(schemas.EVENT).parquet(options.events)
    vocabulary = spark.read.schema(schemas.VOCABULARY).parquet(options.vocabulary)
    changes = MentionHistory(spark, options.history).restate(events, vocabulary)
    changes.where(changes.metric == settings.TOTAL_METRIC).show(truncate=False)


def _run_all(spark: SparkSession, options: Namespace) -> None:
    """Run the collector, streaming job and dashboard on landed feed pages."""
    report = run_all_stages(
        spark, options.pages, options.work, _keywords(spark, options)
    )
    report.headline.show(truncate=False, vertical=True)


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Count mentions per window from saved JSON array files."""
    windowing = Windowing(options.window, options.slide)
    replay_files(
        spark, options.files, options.output, _keywords(spark, options), windowing
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill daily partitions of the mention table from archived feed events."""
    polled_events = _read_polled_events(spark, options)
    keywords = _keywords(spark, options)
    backfill_mentions(
        polled_events, keywords, options.table, options.first_day, options.last_day
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    """Recompute metrics from stored events and overwrite them in a key-value store."""
    export_metrics(
        _read_stored_mentions(spark, options), open_key_value_store(spark, options.to)
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the metrics in a key-value store with those from a serving store."""
    open_key_value_store(spark, options.to).replace(read_metrics(spark, options.store))


def _merge_scores(spark: SparkSession, options: Namespace) -> None:
    """Idempotently merge mention scores from a batch of events into a serving store."""
    scores = compute_scores(_read_stored_mentions(spark, options))
    ServingStore(spark, options.store).merge_scores(scores, options.delivery)


def _seed_store(spark: SparkSession, options: Namespace) -> None:
    """Seed a serving store with the scores and timeline from an older store, Redis or a dump."""
    ServingStore(spark, options.store).start_from(read_metrics(spark, options.source))


def _merge_events(spark: SparkSession, options: Namespace) -> None:
    """Upsert the topic's messages into an event table keyed by event id."""
    table = EventTable(spark, options.table)
    if options.start_from:
        table.start_from(spark.read.schema(schemas.EVENT).parquet(options.start_from))
    table.merge(open_topic(options.topic).read(spark))


def _check_topic(spark: SparkSession, options: Namespace) -> None:
    """Validate the topic's messages and route them to the events or quarantine table."""
    decoded = validate_and_route_messages(
        open_topic(options.topic).read(spark), options.output
    )
    decoded.groupBy("status").count().show()


def _train_relevance(spark: SparkSession, options: Namespace) -> None:
    """Train an AI-relevance classifier on human-reviewed events and save the model."""
    reviews = spark.read.schema(schemas.TABLES["reviewed_events"]).parquet(
        options.reviews
    )
    RelevanceModel.fit(reviews).save(options.model)


def _score_relevance(spark: SparkSession, options: Namespace) -> None:
    """Write stored events with the AI-relevance probability predicted by a saved model."""
    events = spark.read.schema(schemas.EVENT).parquet(options.events)
    RelevanceModel.load(options.model).score(events).write.parquet(options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a data directory."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _build_option_groups() -> dict[str, ArgumentParser]:
    """Build parent parsers for the options shared across subcommands."""
    names = ("feed", "words", "windows", "lateness", "timing")
    groups = {name: ArgumentParser(add_help=False) for name in names}
    feed = groups["feed"].add_mutually_exclusive_group(required=True)
    feed.add_argument("--pages", help="Parquet table of landed feed pages")
    feed.add_argument(
        "--page-files", help="folder with one response of the feed per file"
    )
    feed.add_argument("--polled", help="Parquet table of nested events as polled")
    feed.add_argument("--json-lines", help="archive with one nested event per line")
    groups["words"].add_argument(
        "--vocabulary", help="Parquet table of keywords to track"
    )
    groups["windows"].add_argument("--window", type=duration, default=settings.WINDOW)
    groups["windows"].add_argument(
        "--slide", type=duration, help="by default the window's length"
    )
    groups["lateness"].add_argument(
        "--lateness",
        type=_parse_optional_duration,
        default=settings.LATENESS,
        help="a duration, or 'none'",
    )
    groups["timing"].add_argument("--trigger", type=duration, default=settings.TRIGGER)
    groups["timing"].add_argument(
        "--once", action="store_true", help="stop when caught up"
    )
    groups["timing"].add_argument(
        "--checkpoint", help="by default inside the output folder"
    )
    return groups


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="techtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    groups = _build_option_groups()

    def add_command(
        name: str, handler: Command, required: str, shared: str = ""
    ) -> ArgumentParser:
        parents = [groups[group] for group in shared.split()]
        command = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        command.set_defaults(run=handler)
        for option in required.split():
            command.add_argument(option, required=True)
        return command

    command = add_command("collect", _collect, "--topic", "feed")
    command.add_argument(
        "--ids", required=True, help="folder for the ids published so far"
    )
    command = add_command(
        "collect-stream", _collect_stream, "--topic --output", "feed timing"
    )
    command.add_argument(
        "--memory",
        type=_parse_optional_duration,
        default=settings.DEDUP_TTL,
        help="or 'none'",
    )
    command = add_command(
        "stream", _stream, "--topic --store", "words windows lateness timing"
    )
    command.add_argument(
        "--mirror", help="key-value store to update: redis://... or a folder"
    )
    command.add_argument(
        "--additive",
        action="store_true",
        help="add up running counts, as legacy stores do",
    )
    command = add_command(
        "watch", _watch, "--topic --output", "words windows lateness timing"
    )
    command.add_argument("view", choices=[*_WINDOW_VIEWS, *_REPOSITORY_VIEWS])
    command = add_command("quarantine", _quarantine, "--topic --output", "words timing")
    command.add_argument("--lateness", type=duration, default=settings.LATENESS)
    add_command("repair", _repair, "--output")
    command = add_command("dashboard", _dashboard, "--store")
    command.add_argument("--report", help="folder to write the panels to")
    command.add_argument("--ranking-size", type=int, default=settings.RANKING_SIZE)
    command.add_argument("--timeline-size", type=int, default=settings.TIMELINE_SIZE)
    command.add_argument(
        "--select", nargs="+", default=(), help="show only these leading keywords"
    )
    add_command("run-all", _run_all, "--pages --work", "words")
    add_command("replay", _replay, "--files --output", "words windows")
    command = add_command("backfill", _backfill, "--table", "feed words")
    command.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    command.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    add_command("restate", _restate, "--events --vocabulary --history")
    add_command("export", _export, "--events --to", "words")
    add_command("publish", _publish, "--store --to")
    add_command("merge-scores", _merge_scores, "--events --store --delivery", "words")
    add_command("seed-store", _seed_store, "--source --store")
    command = add_command("merge-events", _merge_events, "--topic --table")
    command.add_argument(
        "--start-from", help="Parquet table of events that fills a new table"
    )
    add_command("check-topic", _check_topic, "--topic --output")
    add_command("train-relevance", _train_relevance, "--reviews --model")
    add_command("score-relevance", _score_relevance, "--events --model --output")
    command = add_command("query", _query, "--data")
    command.add_argument(
        "name", choices=list(all_queries()), metavar="name", help="%(choices)s"
    )
    command.add_argument("--output", help="write the result to this new Parquet table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("techtide").setLevel(logging.INFO)
    options.run(get_or_create_session(), options)
