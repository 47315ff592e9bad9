"""Load, check and query a sales warehouse that a TOML file describes."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from salesmart.config import Config, ConfigError
from salesmart.datasets import DATASETS
from salesmart.models.catalog import FULL_DATA_MODELS, DATE_SPLIT_MODELS
from salesmart.models.store import ModelStore
from salesmart.plans import delivery, job
from salesmart.plans.cleaning import RULES
from salesmart.plans.database_star import DatabaseStar
from salesmart.plans.incremental import IncrementalLoad
from salesmart.plans.star_schema import GOLD_TABLES
from salesmart.plans.undeclared import InferredDataset
from salesmart.quality.coverage import compute_table_coverage
from salesmart.reports.catalog import BRONZE_REPORTS, SILVER_REPORTS, STAR_REPORTS
from salesmart.session import build_session
from salesmart.sources.storage import join_uri
from salesmart.streaming.catalog import Streams


class Commands:
    """One method per command. A check that fails ends the process with a non-zero status."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.config = Config.read(options.config)
        self.job = self.config.job(options.run_date)
        self.spark = build_session(self.config.spark_settings())
        self.lake = self.job.lake(self.spark)

    def run(self) -> None:
        """Take the CSV sources through bronze and silver to the star schema."""
        written = job.run(self.spark, self.job, self.options.stages or job.STAGES)
        print(json.dumps(written, indent=2))

    def land(self) -> None:
        """Keep any further CSV dataset in bronze, with every column that its files bring."""
        name = self.options.name
        if any(dataset.name == name for dataset in DATASETS):
            raise SystemExit(
                f"{name} has a declared schema; ingest it with the run command"
            )
        dataset = InferredDataset(self.lake.bronze, name)
        self._emit(dataset.ingest(self.options.uri, self.options.run_date))

    def increment(self) -> None:
        """Load only the bronze days that the warehouse has not seen."""
        days = IncrementalLoad(self.lake).run(self.options.through)
        print(json.dumps({"loaded_days": [day.isoformat() for day in days]}, indent=2))

    def repair(self) -> None:
        """Correct silver and the fact for loaded bronze days that were replaced or withdrawn."""
        days = IncrementalLoad(self.lake).repair()
        print(
            json.dumps({"repaired_days": [day.isoformat() for day in days]}, indent=2)
        )

    def compact(self) -> None:
        """Merge the rows and corrections that increments have added into whole months."""
        print(json.dumps({"compacted_months": self.lake.warehouse.compact()}, indent=2))

    def stream(self) -> None:
        """Let a streaming job take in the export files that have arrived since its last run."""
        streams = Streams(
            self.lake, self.config.location("inbox"), self.config.location("streams")
        )
        self._emit(getattr(streams, self.options.name)())

    def audit(self) -> None:
        """Count the gold tables and check all their constraints."""
        compute_table_coverage(self.lake.star()).show()
        if broken := self.lake.warehouse.audit().collect():
            raise SystemExit("\n".join(json.dumps(row.asDict()) for row in broken))

    def report(self) -> None:
        """Run a named report or check on the stored tables."""
        name = self.options.name
        months = self.options.months
        if name in STAR_REPORTS:
            self._emit(STAR_REPORTS[name](self.lake.star(months)))
        elif months:
            raise SystemExit(
                f"{name} does not read the fact, which alone is stored by month"
            )
        elif name in SILVER_REPORTS:
            self._emit(SILVER_REPORTS[name](self.lake.silver))
        else:
            bronze = self.lake.bronze
            self._emit(
                BRONZE_REPORTS[name](
                    bronze.read if self.options.all_days else bronze.latest
                )
            )

    def sql(self) -> None:
        """Run a Spark SQL query on the five gold tables."""
        self.lake.warehouse.create_views()
        self._emit(self.spark.sql(self.options.query))

    def train(self) -> None:
        """Train a model, store it with the measures of its quality, and show its results."""
        name = self.options.name
        test_from = self.options.test_from
        store = ModelStore(self.spark, self.config.location("models"), name)
        if name in FULL_DATA_MODELS:
            self._emit(FULL_DATA_MODELS[name](self.lake, store))
        elif test_from:
            self._emit(DATE_SPLIT_MODELS[name](self.lake, store, test_from))
        else:
            raise SystemExit(
                f"{name} needs --test-from, the first day that it may not learn from"
            )

    def export(self) -> None:
        """Bring the database up to date with the star schema and check what arrived."""
        warehouse = self.lake.warehouse
        database = self.config.database()
        if self.options.full:
            delivery.export_star(warehouse, database)
            differing = delivery.differing_tables(warehouse, database)
        else:
            delivery.export_changes(warehouse, database)
            differing = delivery.miscounted_tables(warehouse, database)
        if differing:
            raise SystemExit(
                f"The database differs from the warehouse in {', '.join(differing)}"
            )

    def sync(self) -> None:
        """Load silver into a database that has keys of its own, sending only what differs."""
        database = self.config.database()
        quarantine = join_uri(self.lake.warehouse.uri, "database_quarantine")
        DatabaseStar(self.spark, database, quarantine).load(self.lake.silver)
        counts = {
            gold.name: database.count(self.spark, gold.name) for gold in GOLD_TABLES
        }
        print(json.dumps(counts, indent=2))

    def unused(self) -> None:
        """List the folders of replaced table versions and of stopped writes."""
        silver = self.lake.silver
        warehouse = self.lake.warehouse
        for table in (*map(silver.stored, RULES), *map(warehouse.table, GOLD_TABLES)):
            for folder in table.unused_folders():
                print(folder)

    def _emit(self, result: DataFrame) -> None:
        if self.options.out:
            result.write.parquet(self.options.out)
        else:
            result.show(self.options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    parser.add_argument("config", help="the warehouse's TOML file")
    parser.set_defaults(run_date=date.today())
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            method.__name__, help=method.__doc__, parents=shared
        )
        added.set_defaults(command=method)
        return added

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=50, help="rows to print without --out"
    )

    run = command(Commands.run)
    run.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    run.add_argument(
        "--stages", nargs="+", choices=job.STAGES, help="run only these stages"
    )
    land = command(Commands.land, output)
    land.add_argument("name", help="the bronze table")
    land.add_argument(
        "uri", help="a CSV file, a folder of them, or a Parquet table of files"
    )
    land.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    increment = command(Commands.increment)
    increment.add_argument("--through", type=date.fromisoformat, default=date.max)
    command(Commands.repair)
    command(Commands.compact)
    command(Commands.stream, output).add_argument("name", choices=Streams.JOBS)
    command(Commands.audit)
    report = command(Commands.report, output)
    report.add_argument(
        "name", choices=sorted(STAR_REPORTS | SILVER_REPORTS | BRONZE_REPORTS)
    )
    report.add_argument(
        "--months", nargs="+", help="read only these months, such as 2024-01"
    )
    report.add_argument(
        "--all-days", action="store_true", help="check every day of bronze"
    )
    command(Commands.sql, output).add_argument("query")
    train = command(Commands.train, output)
    train.add_argument("name", choices=sorted(DATE_SPLIT_MODELS | FULL_DATA_MODELS))
    train.add_argument(
        "--test-from", type=date.fromisoformat, help="hold out this day and later"
    )
    export = command(Commands.export)
    export.add_argument(
        "--full", action="store_true", help="resend and read back every row"
    )
    command(Commands.sync)
    command(Commands.unused)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    try:
        options.command(Commands(options))
    except (ConfigError, FileNotFoundError) as problem:
        parser.error(str(problem))
