"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railgauge.functions.clock import TRAIN_CLOCK_OFFSET_HOURS
from railgauge.jobs import backup, database, full_run, loads, maintenance, recovery
from railgauge.jobs.hourly import FactTables, export_hourly
from railgauge.models.complaints import ComplaintClassifier, tokenize_masked_posts
from railgauge.models.late_trains import (
    LateTrainModel,
    compute_journey_rain,
    label_train_days,
)
from railgauge.models.next_hour import (
    NextHourModel,
    build_forecast_samples,
    build_train_hour_states,
)
from railgauge.operators.boards import regional_stations
from railgauge.operators.integration import integrated_hourly
from railgauge.operators.punctuality import Timetable, compute_daily_punctuality
from railgauge.operators.statuses import TRACKED_TERMS
from railgauge.plans.catalog import get_all_queries
from railgauge.session import build_session, cleaning_up, materialize
from railgauge.sources import archive, csv_files, documents
from railgauge.sources.archive import Archive
from railgauge.sources.external import DatabaseTable, read_table
from railgauge.sources.table import TARGET_FILE_BYTES
from railgauge.sources.warehouse import LOADED_TABLES, Warehouse
from railgauge.streaming import hourly, monitors, service
from railgauge.streaming.loads import ingest_posts, ingest_rain, ingest_trains

_CLI_OPTIONS: dict[str, dict[str, Any]] = {
    "--source": {
        "required": True,
        "help": "the archive: registries, histories and landed inputs",
    },
    "--warehouse": {
        "required": True,
        "help": "the folder of the tables that the jobs write",
    },
    "--url": {"required": True, "help": "the JDBC address of the database"},
    "--split-by": {"help": "a number or time column by which to read in parallel"},
    "--export": {
        "required": True,
        "help": "the folder of the CSV export, which is overwritten",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, some rows are shown"
    },
    "--every": {
        "help": "keep running at this interval, like '10 minutes', instead of draining"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files to take at once; by default all",
    },
    "--terms": {
        "nargs": "+",
        "default": TRACKED_TERMS,
        "help": "collect posts with these words",
    },
    "--lines": {
        "help": "a folder of landing text files to read instead of the archived lines"
    },
    "--downloads": {
        "help": "a folder of landing CSV files to read instead of the archived feed"
    },
    "--files": {
        "nargs": "+",
        "help": "CSV downloads to read instead of the archived feed",
    },
    "--poll": {
        "type": datetime.fromisoformat,
        "help": "load only the poll that started then",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "the first day to work on; by default all",
    },
    "--file-mb": {
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
        "help": "the file size to aim for",
    },
    "--index": {
        "action": "store_true",
        "help": "add an unnamed column that numbers the rows",
    },
    "--shift": {
        "type": int,
        "default": TRAIN_CLOCK_OFFSET_HOURS,
        "help": "hours to add to train times",
    },
    "--rain-grain": {
        "choices": ("hour", "reading"),
        "default": "hour",
        "help": "what to average",
    },
    "--post-documents": {"help": "JSON documents to read instead of the stored posts"},
    "--documents": {
        "required": True,
        "help": "the post documents, one JSON object per line",
    },
    "--timetable": {
        "nargs": 3,
        "type": int,
        "default": Timetable(),
        "metavar": ("WEEKDAY", "SATURDAY", "SUNDAY"),
        "help": "the numbers of scheduled trains",
    },
    "--keep-clean-days": {
        "action": "store_true",
        "help": "also report days with no late train",
    },
    "--backups": {
        "required": True,
        "help": "the folder that holds one subfolder per backup",
    },
    "--backup": {
        "help": "the name of the backup to restore; by default the latest finished one"
    },
    "--target": {"required": True, "help": "the archive to write the tables to"},
    "--model-dir": {"required": True, "help": "the folder of the saved model"},
}

# Only for streams that process rows independently: a poll or download must stay in one micro-batch.
_STREAMING_OPTIONS = ("--every", "--files-per-batch")

CommandHandler = Callable[["Run"], None]

_COMMANDS: dict[str, tuple[CommandHandler, Sequence[str], Sequence[str]]] = {}


class Run(argparse.Namespace):
    """Parsed options for one invocation, with lazy access to the Spark session and tables."""

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, created on first use."""
        return build_session(self.master)

    @cached_property
    def inputs(self) -> Archive:
        """The archive at ``--source``."""
        return Archive(self.spark, self.source)

    @cached_property
    def store(self) -> Warehouse:
        """The warehouse at ``--warehouse``, layered over the archive's history tables."""
        return Warehouse(self.spark, self.warehouse, self.inputs)

    @cached_property
    def facts(self) -> FactTables:
        """The fact tables: archived history, plus subsequent loads if a warehouse is given."""
        return (
            FactTables.in_warehouse(self.store)
            if self.warehouse
            else FactTables.in_archive(self.inputs)
        )

    @cached_property
    def stations(self) -> DataFrame:
        """The stations whose boards are loaded."""
        return regional_stations(self.inputs.stations, self.inputs.polling_list)

    @cached_property
    def feed(self) -> DataFrame:
        """The weather downloads from ``--files``, defaulting to the archived feed."""
        if self.files:
            return csv_files.read_sensor_csv(self.spark, *self.files)
        return self.inputs.sensor_feed

    @cached_property
    def recent_observations(self) -> DataFrame:
        """The observations on or after ``--since``."""
        return self.facts.observations.filter(self.is_recent("data_rilevazione"))

    def stream(self, table_name: str) -> DataFrame:
        """Read an archive table as a stream."""
        return self.inputs.stream(table_name, self.files_per_batch)

    def is_recent(self, time_col: str) -> Column:
        """Return a predicate matching rows on or after ``--since``, or all rows if it is unset."""
        return F.col(time_col) >= self.since if self.since else F.lit(True)

    def deliver(self, df: DataFrame) -> None:
        """Write the DataFrame to ``--output`` as Parquet if set, otherwise show its first rows."""
        if self.output:
            df.write.parquet(self.output)
        else:
            df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="railgauge", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options, choices) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help=", ".join(choices)
            )
        for option in options:
            flag = option.strip("[]")
            settings = (
                _CLI_OPTIONS[flag]
                if flag == option
                else {**_CLI_OPTIONS[flag], "required": False}
            )
            subparser.add_argument(flag, **settings)
    run = parser.parse_args(argv, Run())
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("railgauge").setLevel(logging.INFO)
    with cleaning_up():
        run.action(run)


def _register_command(
    name: str, *options: str, choices: Sequence[str] = ()
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a command. Wrap a required option in square brackets to make it optional."""

    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, options, choices)
        return handler

    return register


def _register_write_command(
    name: str, *options: str, choices: Sequence[str] = ()
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a command that writes to a warehouse."""
    return _register_command(name, "--source", "--warehouse", *options, choices=choices)


def _register_read_command(
    name: str, *options: str, choices: Sequence[str] = ()
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a command that only reads the stored tables."""
    return _register_command(
        name, "--source", "[--warehouse]", *options, choices=choices
    )


@_register_command(
    "import-table", "--url", "--split-by", "--target", choices=list(archive.SCHEMAS)
)
def _import_table(run: Run) -> None:
    """Copy a table from a relational database into an archive."""
    table = DatabaseTable(run.url, run.name, run.split_by)
    df = read_table(run.spark, table, archive.SCHEMAS[run.name])
    df.write.parquet(Archive(run.spark, run.target).path(run.name))


@_register_command("import-posts", "--documents", "--target")
def _import_posts(run: Run) -> None:
    """Copy posts from a document store dump into an archive."""
    posts = documents.read_posts(run.spark, run.documents)
    posts.write.parquet(Archive(run.spark, run.target).path(archive.POSTS))


@_register_write_command("run-all", "--export")
def _run_all(run: Run) -> None:
    """Load posts, trains and rain, then export the hourly table."""
    full_run.load_all_and_export(run.inputs, run.store, run.export)


@_register_write_command("collect-posts", "--terms", "--lines", *_STREAMING_OPTIONS)
def _collect_posts(run: Run) -> None:
    """Stream raw status lines into the posts table."""
    if run.lines:
        lines = documents.stream_status_files(run.spark, run.lines, run.files_per_batch)
    else:
        lines = run.stream(archive.STATUS_LINES)
    ingest_posts(lines, run.store, run.terms, run.every).awaitTermination()


@_register_write_command("collect-trains", "--every")
def _collect_trains(run: Run) -> None:
    """Stream newly landed polls into the observations table."""
    responses = run.inputs.stream(archive.RESPONSES)
    ingest_trains(responses, run.stations, run.store, run.every).awaitTermination()


@_register_write_command("collect-rain", "--downloads", "--every")
def _collect_rain(run: Run) -> None:
    """Stream newly landed weather downloads into the readings table."""
    if run.downloads:
        feed = csv_files.stream_sensor_csv(run.spark, run.downloads)
    else:
        feed = run.inputs.stream(archive.SENSOR_FEED)
    ingest_rain(feed, run.inputs.sensors, run.store, run.every).awaitTermination()


@_register_write_command("load-trains", "--poll")
def _load_trains(run: Run) -> None:
    """Load one poll, or the backlog of polls, into the observations table."""
    responses = run.inputs.responses
    if run.poll:
        poll_ts = run.poll.replace(tzinfo=run.poll.tzinfo or timezone.utc)
        responses = responses.filter(F.col("poll_ts") == poll_ts)
    loads.load_trains(responses, run.stations, run.store)


@_register_write_command("load-rain", "--files")
def _load_rain(run: Run) -> None:
    """Load rain readings newer than the high-water mark."""
    loads.load_rain(run.feed, run.inputs.sensors, run.store)


@_register_write_command("load-database", "--url", "--files")
def _load_database(run: Run) -> None:
    """Load new polls and rain into a relational database, and rejected rows into the warehouse."""
    target_db = database.Database(run.spark, run.url)
    database.load_into_database(
        run.inputs.responses, run.feed, target_db, run.store, run.inputs.readings
    )


@_register_read_command(
    "export-hourly",
    "--export",
    "--index",
    "--shift",
    "--rain-grain",
    "--post-documents",
)
def _export_hourly(run: Run) -> None:
    """Join delays, complaints and rain per hour, and overwrite the CSV export."""
    facts = run.facts
    if run.post_documents:
        facts = facts._replace(
            posts=documents.read_posts(run.spark, run.post_documents)
        )
    hourly_df = integrated_hourly(*facts, run.inputs.sensors, run.shift, run.rain_grain)
    export_hourly(hourly_df, run.export, run.index)


@_register_write_command("refresh-hourly", "--every")
def _refresh_hourly(run: Run) -> None:
    """Refresh the stored hourly table with newly loaded data."""
    hourly.start_hourly_refresh(
        run.inputs.sensors, run.store, run.every
    ).awaitTermination()


@_register_read_command("daily-report", "--timetable", "--keep-clean-days", "--output")
def _daily_report(run: Run) -> None:
    """Report each day's on-time, late and cancelled trains."""
    timetable = Timetable(*run.timetable)
    report = compute_daily_punctuality(
        run.facts.observations, timetable, run.keep_clean_days
    )
    run.deliver(report.orderBy("data"))


@_register_write_command("merge-readings", "--files")
def _merge_readings(run: Run) -> None:
    """Upsert late-arriving and revised rain readings skipped by the high-water mark."""
    maintenance.merge_late_readings(run.feed, run.inputs.sensors, run.store)


@_register_write_command("refresh-delays", "--since")
def _refresh_delays(run: Run) -> None:
    """Merge observations and detail responses into the table of current delays."""
    maintenance.refresh_train_states(
        run.recent_observations, run.inputs.responses, run.store
    )


@_register_write_command("compact", "--since")
def _compact_observations(run: Run) -> None:
    """Deduplicate observations to one row per train and poll, and store the result."""
    maintenance.compact_observations(run.recent_observations, run.store)


@_register_write_command("sketch-trains", "--since")
def _build_train_sketches(run: Run) -> None:
    """Store a daily sketch of the distinct trains that ran."""
    maintenance.store_train_sketches(run.recent_observations, run.store)


@_register_write_command("reflag")
def _recompute_complaint_flags(run: Run) -> None:
    """Recompute the stored complaint flags, matching stems only at the start of a word."""
    maintenance.reflag_complaints(run.store)


_LOADED_TABLES_BY_NAME = {layout.name: layout for layout in LOADED_TABLES}


@_register_write_command(
    "merge-files", "--file-mb", choices=["all", *_LOADED_TABLES_BY_NAME]
)
def _merge_files(run: Run) -> None:
    """Compact the small files left by loads in a table's closed daily partitions."""
    if run.name == "all":
        maintenance.merge_small_files(run.store, run.file_mb << 20)
    else:
        run.store.table(_LOADED_TABLES_BY_NAME[run.name]).merge_files(run.file_mb << 20)


_MONITORS = {
    "hourly-delay": monitors.follow_hourly_delay,
    "late-trains": monitors.follow_late_trains,
    "complaint-bursts": monitors.follow_complaint_bursts,
    "confirmed-complaints": monitors.follow_confirmed_complaints,
}
_GAUGE_MONITORS = {
    "rain-spells": monitors.follow_rain_spells,
    "silent-sensors": monitors.follow_silent_sensors,
}


@_register_write_command("watch", "--every", choices=[*_MONITORS, *_GAUGE_MONITORS])
def _watch(run: Run) -> None:
    """Run a streaming monitor that updates a live table from new and corrected data."""
    start_monitor = _MONITORS.get(run.name) or partial(
        _GAUGE_MONITORS[run.name], run.inputs.sensors
    )
    start_monitor(run.store, run.every).awaitTermination()


@_register_write_command("watch-hourly", *_STREAMING_OPTIONS)
def _watch_hourly(run: Run) -> None:
    """Update a live hourly table as files land in the archive's three history tables."""
    streams = [run.stream(table) for table in archive.HISTORY_TABLES]
    query = hourly.track_integrated_hourly(
        *streams, run.inputs.sensors, run.store, run.every
    )
    query.awaitTermination()


@_register_write_command("watch-complaints", "--terms", *_STREAMING_OPTIONS)
def _watch_complaints(run: Run) -> None:
    """Update hourly complaint counts directly from the stream of raw status lines."""
    lines = run.stream(archive.STATUS_LINES)
    hourly.track_hourly_complaints(
        lines, run.store, run.terms, run.every
    ).awaitTermination()


@_register_write_command("watch-service", *_STREAMING_OPTIONS)
def _watch_service(run: Run) -> None:
    """Track hourly counts of blocked and failed requests to the rail service."""
    responses = run.stream(archive.RESPONSES)
    service.watch_service_health(
        responses, run.store, every=run.every
    ).awaitTermination()


_MODELS = ("late-trains", "next-hour", "complaints")


@_register_read_command("fit", "--model-dir", choices=_MODELS)
def _fit(run: Run) -> None:
    """Fit a model on the stored tables and save it."""
    observations, posts, readings = run.facts
    if run.name == "late-trains":
        rain = compute_journey_rain(readings, run.inputs.sensors)
        model = LateTrainModel.fit(materialize(label_train_days(observations)), rain)
    elif run.name == "next-hour":
        model = NextHourModel.fit(build_forecast_samples(observations))
    else:
        model = ComplaintClassifier.fit(materialize(tokenize_masked_posts(posts)))
    model.save(run.model_dir)


@_register_read_command("score", "--model-dir", "--since", "--output", choices=_MODELS)
def _score(run: Run) -> None:
    """Score recent train-days, train-hours or posts with a saved model."""
    if run.name == "late-trains":
        train_days = label_train_days(run.recent_observations).select("data", "numero")
        rain = compute_journey_rain(
            run.facts.readings.filter(run.is_recent("data_ora")), run.inputs.sensors
        )
        run.deliver(
            LateTrainModel.load(run.spark, run.model_dir).score(train_days, rain)
        )
    elif run.name == "next-hour":
        states = build_train_hour_states(run.recent_observations)
        run.deliver(NextHourModel.load(run.spark, run.model_dir).score(states))
    else:
        posts = tokenize_masked_posts(
            run.facts.posts.filter(run.is_recent("created_at"))
        )
        run.deliver(
            ComplaintClassifier.load(run.spark, run.model_dir)
            .score(posts)
            .drop("words")
        )


@_register_read_command("backup", "--backups")
def _backup(run: Run) -> None:
    """Create a timestamped, compressed backup of the archive tables, or the warehouse if given."""
    if run.warehouse:
        print(recovery.back_up_store(run.inputs, run.store, run.backups))
    else:
        tables = {
            name: run.inputs.read(name)
            for name in archive.REFERENCE_TABLES + archive.HISTORY_TABLES
        }
        print(backup.create_backup(run.spark, tables, run.backups))


@_register_command("restore-store", "--backups", "--backup", "--warehouse")
def _restore_store(run: Run) -> None:
    """Restore a warehouse backup into an empty directory so that loads can resume there."""
    backup_path = backup.find_backup(run.spark, run.backups, run.backup)
    recovery.restore_store(run.spark, backup_path, run.warehouse)


@_register_command("restore", "--backups", "--backup", "--target")
def _restore(run: Run) -> None:
    """Restore a backup into a directory that can be used as an archive."""
    backup_path = backup.find_backup(run.spark, run.backups, run.backup)
    backup.describe_tables(backup.restore(run.spark, backup_path, run.target)).show()


@_register_command("query", "--source", "--output", choices=list(get_all_queries()))
def _query(run: Run) -> None:
    """Run a named query on an archive."""
    run.deliver(get_all_queries()[run.name](run.spark, run.source))


@_register_command("list")
def _list_queries(_run: Run) -> None:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name:36} {inspect.getdoc(query)}")
