"""Configure, run and verify warehouse loads."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from claimdock.entities import DEFAULT_SOURCE_SYSTEM, ENTITIES, Entity
from claimdock.functions.delimited import STANDARD_CSV, Dialect
from claimdock.layouts import parse_layouts
from claimdock.plans import phases
from claimdock.plans.layers import Layers
from claimdock.plans.rekey import rekey
from claimdock.plans.warehouse import DEFAULT_SCHEMA, Warehouse
from claimdock.queries.catalog import QUERIES
from claimdock.reports.integrity import count_rows_by_layer
from claimdock.reports.operations import get_latest_runs
from claimdock.runs import FAILED, SUCCEEDED, Run
from claimdock.session import session_builder
from claimdock.sources.inbox import Inbox

Command = Callable[[SparkSession, Namespace], bool | None]
Step = Callable[[Layers, Run], phases.Counts]


def configure(spark: SparkSession, args: Namespace) -> None:
    """Let a group load a file into a target, or change how it does."""
    Warehouse(spark, args.warehouse).configure(
        args.group,
        args.layouts[args.entity],
        args.folder,
        args.file,
        schema=args.schema,
        table=args.table,
        load_order=args.order,
        is_active=not args.inactive,
    )


def run(spark: SparkSession, args: Namespace) -> bool:
    """Load the active entities of each group under an audited run."""
    warehouse = Warehouse(spark, args.warehouse, args.layouts)
    loader = warehouse.loader(_create_inbox(spark, args), args.source_system)
    outcomes = loader.run_concurrently(args.groups)
    for outcome in outcomes:
        record = outcome.record
        print(
            f"run {record.run_id} of {record.group_name}: {record.status} {record.error_message}"
        )
        for entry, result in outcome.loads:
            print(f"  {entry.source_table_name}: {result.counts}")
    return all(outcome.record.status == SUCCEEDED for outcome in outcomes)


def land(spark: SparkSession, args: Namespace) -> bool:
    """Land one file as a target's source layer and go no further, as an audited run."""

    def landing(layers: Layers, run: Run) -> phases.Counts:
        records = _create_inbox(spark, args).read_file(
            args.folder, args.file, layers.entity
        )
        return phases.land(layers, records, run)

    return _run_audited_step(spark, args, "landing", landing)


def phase(spark: SparkSession, args: Namespace) -> bool:
    """Repeat one phase of a target from its stored layers, as an audited run."""
    steps = {
        "extract": partial(
            phases.extract, source_system=args.source_system, since=args.since
        ),
        "stage": phases.stage,
        "load": phases.load,
    }
    return _run_audited_step(spark, args, args.phase, steps[args.phase])


def migrate(spark: SparkSession, args: Namespace) -> bool:
    """Move a target's warehouse and quarantine to one source system, as an audited run."""

    def migration(layers: Layers, run: Run) -> phases.Counts:
        tables = rekey(layers, run, args.source_system)
        return {
            f"{name}_changed": rows.filter("changed").count()
            for name, rows in tables.items()
        }

    return _run_audited_step(spark, args, "migration", migration)


def counts(spark: SparkSession, args: Namespace) -> None:
    """Count the rows in each layer of a target."""
    tables = _layers(spark, args).tables()
    count_rows_by_layer({name: table.read() for name, table in tables.items()}).show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a target's warehouse in one piece, and list the folders that are no longer used."""
    layers = _layers(spark, args)
    with layers.exclusive():
        layers.dw.compact(args.buckets)
        for table in layers.tables().values():
            for folder in table.unused_folders():
                print(folder)


def runs(spark: SparkSession, args: Namespace) -> None:
    """Show the newest runs."""
    log = Warehouse(spark, args.warehouse).log.read()
    get_latest_runs(log, args.count).show(args.count, truncate=False)


def close(spark: SparkSession, args: Namespace) -> None:
    """Close a run whose application died."""
    log = Warehouse(spark, args.warehouse).log
    log.end(args.run_id, args.status, error_message=args.message)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of exported tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _layers(spark: SparkSession, args: Namespace) -> Layers:
    entity = args.layouts[args.entity]
    return Warehouse(spark, args.warehouse).layers(entity, args.schema, args.table)


def _create_inbox(spark: SparkSession, args: Namespace) -> Inbox:
    dialect = Dialect(args.separator, args.quote, args.encoding, args.quoted_header)
    return Inbox(spark, args.inbox, dialect)


def _run_audited_step(
    spark: SparkSession, args: Namespace, name: str, step: Step
) -> bool:
    layers = _layers(spark, args)
    with Warehouse(spark, args.warehouse).log.audited(
        name
    ) as record, layers.exclusive():
        result = phases.run_phases({name: partial(step, layers, record.run)})
        record.add(args.entity, result)
    print(
        f"run {record.run_id}: {record.status} {record.error_message or result.counts}"
    )
    return record.status == SUCCEEDED


def _layout_file(path: str) -> dict[str, Entity]:
    try:
        return parse_layouts(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(error) from error


def _build_parser() -> ArgumentParser:
    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse.add_argument(
        "--layouts",
        type=_layout_file,
        default=ENTITIES,
        help="a TOML file of further entities",
    )
    target = ArgumentParser(add_help=False)
    target.add_argument(
        "--entity", default="Claim", help=f"{', '.join(ENTITIES)} or your own"
    )
    target.add_argument("--schema", default=DEFAULT_SCHEMA)
    target.add_argument("--table", help="by default the entity's name")
    provenance = ArgumentParser(add_help=False)
    provenance.add_argument("--source-system", default=DEFAULT_SOURCE_SYSTEM)
    inbox = ArgumentParser(add_help=False)
    inbox.add_argument(
        "--inbox", required=True, help="the folder under which files arrive"
    )
    inbox.add_argument("--separator", default=STANDARD_CSV.separator)
    inbox.add_argument("--quote", default=STANDARD_CSV.quote)
    inbox.add_argument("--encoding", default=STANDARD_CSV.encoding)
    inbox.add_argument("--quoted-header", action="store_true")

    parser = ArgumentParser(prog="claimdock", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        text = inspect.getdoc(command)
        added = commands.add_parser(
            command.__name__, help=text, description=text, parents=shared
        )
        added.set_defaults(command=command)
        return added

    options = add(configure, warehouse, target)
    options.add_argument("group")
    options.add_argument("folder", help="relative to the inbox")
    options.add_argument("file")
    options.add_argument("--order", type=int, default=1)
    options.add_argument("--inactive", action="store_true")

    add(run, warehouse, provenance, inbox).add_argument(
        "groups", nargs="+", metavar="group"
    )

    options = add(land, warehouse, target, inbox)
    options.add_argument("folder", help="relative to the inbox")
    options.add_argument("file")

    options = add(phase, warehouse, target, provenance)
    options.add_argument("phase", choices=("extract", "stage", "load"))
    options.add_argument(
        "--since", type=datetime.fromisoformat, help="extract's cut-off, in UTC"
    )

    add(migrate, warehouse, target, provenance)
    add(counts, warehouse, target)
    add(runs, warehouse).add_argument("--count", type=int, default=5)

    options = add(compact, warehouse, target)
    options.add_argument(
        "--buckets", type=int, help="into how many buckets; by default as before"
    )

    options = add(close, warehouse)
    options.add_argument("run_id", type=int)
    options.add_argument("--status", default=FAILED)
    options.add_argument("--message")

    options = add(query)
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    options.add_argument(
        "--data", required=True, help="the folder with the exported tables"
    )
    options.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if a run failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "entity" in args and args.entity not in args.layouts:
        parser.error(f"--entity must be one of {', '.join(args.layouts)}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimdock").setLevel(logging.INFO)
    succeeded = args.command(spark or session_builder().getOrCreate(), args)
    return 1 if succeeded is False else 0
