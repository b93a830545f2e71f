"""Command line entry points for the warehouse jobs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from embank.operators.conversion import declared_types
from embank.operators.model import ClassModel
from embank.operators.records import assign_tenants
from embank.operators.views import Lookups
from embank.plans.consolidation import consolidate_layers
from embank.plans.load import (
    load_source,
    read_registry,
    build_single_pair_registry,
    store_typed_tables,
)
from embank.plans.merge import merge_changes
from embank.plans.publish import publish_views, stored_tenants
from embank.plans.refresh import Locations, refresh_all
from embank.plans.run import TENANTS_PER_WAVE, Run, batch_tenants
from embank.plans.view_refresh import refresh_views
from embank.session import build_session
from embank.sources.exports import read_documents, read_model_files
from embank.sources.geojson import FeatureExport
from embank.sources.scratch import scratch_scope
from embank.sources.tables import read_table
from embank.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--run-id": {
        "help": "name of the run in the logs; repeat it to resume an interrupted refresh"
    },
    "--registry": {
        "help": "Parquet table of (source_db, tenant); by default the pairs that load has registered"
    },
    "--exports": {
        "required": True,
        "help": "folder with JSON Lines exports in subfolders source_db=<name>",
    },
    "--keyed": {
        "action": "store_true",
        "help": "export lines hold doc_id and doc rather than the bare document",
    },
    "--model": {"required": True, "help": "folder or glob of the Ecore XML files"},
    "--lookup-mapping": {
        "required": True,
        "help": "Parquet table of (cls, attribute, tableref)",
    },
    "--lookup-codes": {
        "required": True,
        "help": "Parquet table of (tableref, code, abrege, libelle)",
    },
    "--changes": {
        "required": True,
        "help": "Parquet table of (seq, source_db, doc_id, deleted, changed_at, doc)",
    },
    "--source": {"required": True, "help": "the source to load"},
    "--tenant": {"required": True, "help": "the tenant to load it into"},
    "--tenants": {"nargs": "+", "help": "only these tenants"},
    "--tenants-per-wave": {
        "type": int,
        "help": f"complete this many tenants at a time ({TENANTS_PER_WAVE})",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an invalid value instead of leaving it out",
    },
    "--only-changed": {
        "action": "store_true",
        "help": "compute and write only what depends on edited records",
    },
    "--target": {
        "required": True,
        "help": "folder of the warehouse that gets the combined layers",
    },
    "--region": {"required": True, "help": "the tenant that holds them there"},
    "--output": {"required": True, "help": "folder for the feature files"},
}


def _load_model(spark: SparkSession, args: argparse.Namespace) -> ClassModel:
    return ClassModel(read_model_files(spark, args.model))


def _refresh(spark: SparkSession, args: argparse.Namespace, run: Run) -> None:
    """Reload and republish every registered tenant."""
    paths = Locations(
        args.registry,
        args.exports,
        args.model,
        args.lookup_mapping,
        args.lookup_codes,
        args.warehouse,
    )
    refresh_all(spark, paths, run, args.keyed, args.strict, args.tenants_per_wave)


def _load(spark: SparkSession, args: argparse.Namespace, run: Run) -> None:
    """Load one source into one tenant and register the pair."""
    documents = read_documents(
        spark,
        args.exports,
        build_single_pair_registry(spark, args.source, args.tenant),
        args.keyed,
    )
    schemas = _load_model(spark, args).schemas()
    load_source(
        Warehouse(spark, args.warehouse),
        documents,
        args.source,
        args.tenant,
        schemas,
        run,
    )


def _merge(spark: SparkSession, args: argparse.Namespace, run: Run) -> None:
    """Apply a change feed to the stored class tables."""
    changes = read_table(spark, "doc_changes", args.changes)
    warehouse = Warehouse(spark, args.warehouse)
    merge_changes(
        warehouse,
        changes,
        read_registry(warehouse, args.registry),
        _load_model(spark, args).schemas(),
        run,
    )


def _publish(spark: SparkSession, args: argparse.Namespace, run: Run) -> None:
    """Rebuild the views from the stored class tables."""
    lookups = Lookups(
        read_table(spark, "lookup_mapping", args.lookup_mapping),
        read_table(spark, "lookup_codes", args.lookup_codes),
    )
    publish = refresh_views if args.only_changed else publish_views
    publish(Warehouse(spark, args.warehouse), lookups, run, args.tenants, args.strict)


def _convert(spark: SparkSession, args: argparse.Namespace, run: Run) -> None:
    """Write typed copies of the stored class tables."""
    warehouse = Warehouse(spark, args.warehouse)
    types = declared_types(_load_model(spark, args))
    for batch in batch_tenants(args.tenants or stored_tenants(warehouse)):
        tables = warehouse.tables.catalog(batch)
        with scratch_scope():
            store_typed_tables(warehouse, warehouse.records(tables), tables, types, run)


def _export(spark: SparkSession, args: argparse.Namespace, _: Run) -> None:
    """Write the published layers as line-delimited GeoJSON."""
    warehouse = Warehouse(spark, args.warehouse)
    export = FeatureExport(spark, args.output)
    for batch in batch_tenants(args.tenants or stored_tenants(warehouse)):
        with scratch_scope():
            export.replace(
                warehouse.layers.rows(warehouse.layers.catalog(batch)), batch
            )


def _consolidate(spark: SparkSession, args: argparse.Namespace, run: Run) -> None:
    """Combine all tenants' layers into region-wide ones."""
    warehouse = Warehouse(spark, args.warehouse)
    target = Warehouse(spark, args.target)
    registry = read_registry(warehouse, args.registry)
    documents = assign_tenants(
        read_documents(spark, args.exports, registry, args.keyed), registry
    )
    consolidate_layers(
        warehouse,
        documents,
        _load_model(spark, args).schemas(),
        target,
        args.region,
        run,
    )


_COMMANDS = {
    "refresh": (
        _refresh,
        "--registry --exports --keyed --model --lookup-mapping --lookup-codes --strict --tenants-per-wave",
    ),
    "load": (_load, "--exports --keyed --model --source --tenant"),
    "merge": (_merge, "--registry --model --changes"),
    "publish": (
        _publish,
        "--lookup-mapping --lookup-codes --tenants --strict --only-changed",
    ),
    "convert": (_convert, "--model --tenants"),
    "export": (_export, "--output --tenants"),
    "consolidate": (
        _consolidate,
        "--registry --exports --keyed --model --target --region",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="embank", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--warehouse", *options.split(), "--run-id"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("embank").setLevel(logging.INFO)
    run = Run(args.run_id) if args.run_id else Run()
    logger.info("Starting run %s", run.id)
    args.job(build_session(), args, run)
