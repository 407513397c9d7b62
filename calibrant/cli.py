"""Run the jobs and reports from a shell or a scheduler. A failed job exits with a non-zero status."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calibrant.adapters.clients import ChatCompletionsClient
from calibrant.adapters.decoders import decode_plain_pdf, pypdf_decoder
from calibrant.functions.times import utc_now
from calibrant.jobs import (
    build,
    documents,
    extraction,
    intake,
    loading,
    merging,
    publishing,
    reissues,
    reviews,
    trials,
)
from calibrant.operators.decoding import Decoder
from calibrant.plans.compliance import queries as compliance_queries
from calibrant.plans.documents import queries as document_queries
from calibrant.plans.documents.prompts import (
    BATCH_LIMIT,
    DEFAULT_MODEL,
    STAND_IN,
    Extractor,
)
from calibrant.plans.evaluation import queries as evaluation_queries
from calibrant.plans.history import queries as history_queries
from calibrant.plans.learning import queries as learning_queries
from calibrant.plans.models import queries as model_queries
from calibrant.plans.models.settings import update_settings
from calibrant.plans.process import queries as process_queries
from calibrant.plans.quality import queries as quality_queries
from calibrant.plans.quality.logs import ID_UNIQUE
from calibrant.session import get_session
from calibrant.sources.database import Database, read_jdbc_snapshot
from calibrant.sources.files import stream_files
from calibrant.sources.schemas import LABELS, LOG_SCHEMAS, STATE_CHANGES
from calibrant.sources.warehouse import Warehouse, open_workspace
from calibrant.streaming import queries as stream_queries
from calibrant.streaming.documents import stream_documents

Options = argparse.Namespace
CommandResult = DataFrame | str


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


STREAMS = discover_queries(stream_queries)
REPORTS = discover_queries(
    model_queries,
    document_queries,
    quality_queries,
    compliance_queries,
    history_queries,
    process_queries,
    evaluation_queries,
    learning_queries,
)


class FailedCheck(Exception):
    """Raised when a data quality check fails, as opposed to the job itself."""


def _build_decoder(options: Options) -> Decoder:
    return decode_plain_pdf if options.decoder == "plain" else pypdf_decoder()


def _build_extractor(options: Options) -> Extractor:
    if options.stand_in:
        return STAND_IN
    client = ChatCompletionsClient(options.model_url, options.key_variable)
    return Extractor(client, options.model, tasks=options.model_tasks)


def load_seeds(target: Warehouse, options: Options) -> CommandResult:
    """Overwrite the labels, limits and uncertainty floors from CSV files."""
    return f"Loaded {', '.join(loading.load_seeds(options.folder, target))}"


def sync_documents(target: Warehouse, options: Options) -> CommandResult:
    """Ingest new certificate files and store their text."""
    return f"Took {documents.sync_documents(options.folder, target, _build_decoder(options))} new files"


def watch_documents(target: Warehouse, options: Options) -> CommandResult:
    """Read the folder as a stream, store each new file's text and stop when caught up."""
    stream_documents(
        stream_files(target.spark, options.folder), target, _build_decoder(options)
    )
    return "Caught up"


def sync_tables(target: Warehouse, options: Options) -> CommandResult:
    """Snapshot the operational tables, then rebuild the models."""
    lines = (
        Path(options.jdbc_properties).read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    reader = partial(
        read_jdbc_snapshot,
        target.spark,
        Database(options.jdbc_url, properties, options.connections),
    )
    update_settings(target, options.id_format, options.procedure_version)
    return loading.sync_tables(
        reader,
        target,
        _build_extractor(options),
        options.now,
        options.limit,
        options.tables,
    )


def build_models(target: Warehouse, options: Options) -> CommandResult:
    """Extract one batch of documents and rebuild the models."""
    update_settings(target, options.id_format, options.procedure_version)
    build.build_models(target, _build_extractor(options), options.limit, options.now)
    return build.describe_models(target)


def publish(target: Warehouse, options: Options) -> CommandResult:
    """Rebuild the materialized models, register all tables and views in Spark's catalog, and document their columns."""
    return publishing.publish_warehouse(
        open_workspace(target.spark, options.export or target.root, target.root)
    )


def register_names(target: Warehouse, options: Options) -> CommandResult:
    """Register a built warehouse's tables and views in Spark's catalog without rebuilding them."""
    build.register_names(target)
    return f"Registered {len(build.PUBLISHED)} tables and views"


def drain_backlog(target: Warehouse, options: Options) -> CommandResult:
    """Extract all pending documents in equal-sized batches, committing each before starting the next."""
    runs = extraction.drain_backlog(
        target, _build_extractor(options), now=options.now, runs=options.runs
    )
    return f"Finished after {len(runs)} runs"


def retry_failures(target: Warehouse, options: Options) -> CommandResult:
    """Retry extraction for documents whose model response has an error status."""
    return f"Retried {extraction.retry_failures(target, _build_extractor(options), options.now).count()} documents"


def reread_truncated(target: Warehouse, options: Options) -> CommandResult:
    """Re-extract truncated documents by sending them to the model in chunks."""
    return f"Reread {extraction.reread_truncated(target, _build_extractor(options), options.now).count()} documents"


def run_trial(target: Warehouse, options: Options) -> CommandResult:
    """Evaluate candidate models on the labelled files and compare their results."""
    trials.run_trial(
        target,
        [replace(_build_extractor(options), model=name) for name in options.candidates],
    )
    return evaluation_queries.compare_models(target.spark, target.root)


def audit_new_files(target: Warehouse, options: Options) -> CommandResult:
    """Ingest, extract and audit new certificate files."""
    results = intake.audit_new_files(
        options.folder,
        target,
        _build_decoder(options),
        _build_extractor(options),
        options.now,
    )
    return results.per_file()


def reaudit_replaced_files(target: Warehouse, options: Options) -> CommandResult:
    """Ingest certificates reissued under an existing filename and report how their findings changed."""
    return reissues.reaudit_replaced_files(
        options.folder,
        target,
        _build_decoder(options),
        _build_extractor(options),
        options.now,
    )


def apply_reviews(target: Warehouse, options: Options) -> CommandResult:
    """Override extracted values with the labels, release rejected files and audit the result."""
    return reviews.apply_manual_reviews(target, target[LABELS])


def merge_loads(target: Warehouse, options: Options) -> CommandResult:
    """Merge each log's new loads into its current-state table."""
    for name in LOG_SCHEMAS:
        merging.merge_new_loads(target, name)
    return f"Merged {', '.join(LOG_SCHEMAS)}"


def refresh_milestones(target: Warehouse, options: Options) -> CommandResult:
    """Apply the state log's new loads to the live milestones table."""
    milestones = merging.live_milestones(target)
    milestones.catch_up(target.log(STATE_CHANGES))
    return milestones.table.read()


def register_findings(target: Warehouse, options: Options) -> CommandResult:
    """Run the audit and mark each failure in the findings register as new, open or resolved."""
    findings = compliance_queries.audit_findings(target.spark, target.root)
    return merging.register_findings(
        findings, target, run=f"{options.now or utc_now():%Y-%m-%d}"
    )


def check(target: Warehouse, options: Options) -> CommandResult:
    """Fail if a log is stale, has a null id or has duplicate ids within a load."""
    id_checks = quality_queries.check_sources(
        target.spark, target.root, target.root
    ).filter(F.col("check_name") != ID_UNIQUE)
    freshness = quality_queries.check_freshness(
        target.spark, target.root, [options.now or utc_now()]
    )
    results = id_checks.unionByName(
        freshness.withColumn("check_name", F.lit("freshness")), allowMissingColumns=True
    )
    issues = results.filter(F.col("status") != "pass").collect()
    summary = "\n".join(
        f"{issue.status}: {issue.check_name} of {issue.table_name}" for issue in issues
    )
    if any(issue.status != "warn" for issue in issues):
        raise FailedCheck(summary)
    return summary or "All checks passed"


def report(target: Warehouse, options: Options) -> CommandResult:
    """Run a report by name, on the warehouse or on an export."""
    query = REPORTS[options.name]
    parameters = inspect.signature(query).parameters
    available_kwargs = {
        "target": target.root,
        "folder": options.folder,
        "clocks": [options.now or utc_now()],
    }
    kwargs = {
        name: value for name, value in available_kwargs.items() if name in parameters
    }
    if "decoder" in parameters:
        kwargs["decoder"] = _build_decoder(options)
    return query(target.spark, options.export or target.root, **kwargs)


def sql(target: Warehouse, options: Options) -> CommandResult:
    """Run Spark SQL over the built models."""
    build.publish_models(target)
    return target.spark.sql(options.statement)


def stream(target: Warehouse, options: Options) -> CommandResult:
    """Stream the Parquet files added to an export since the last run into the warehouse."""
    return STREAMS[options.name](target.spark, options.folder, target.root)


def make_parser() -> argparse.ArgumentParser:
    (
        common,
        folder,
        decoder,
        model,
        batch,
        backlog,
        trial,
        rules,
        database,
        report_args,
        stream_args,
        statement,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(12))
    common.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    common.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the run's clock (default: the time in UTC)",
    )
    common.add_argument(
        "--output", help="write the resulting rows to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print when there is no --output"
    )
    folder.add_argument("folder", help="folder to read from")
    decoder.add_argument("--decoder", choices=["pypdf", "plain"], default="pypdf")
    client = model.add_mutually_exclusive_group(required=True)
    client.add_argument("--model-url", help="address of a /chat/completions endpoint")
    client.add_argument(
        "--stand-in",
        action="store_true",
        help="copy labelled lines instead of asking a model",
    )
    model.add_argument("--model", default=DEFAULT_MODEL)
    model.add_argument(
        "--key-variable",
        help="environment variable with the access key, set on the executors",
    )
    model.add_argument(
        "--model-tasks",
        type=int,
        help="tasks that call the model (default: one per core)",
    )
    batch.add_argument(
        "--limit", type=int, default=BATCH_LIMIT, help="documents per extraction run"
    )
    backlog.add_argument(
        "--runs", type=int, default=4, help="how many runs share the backlog"
    )
    trial.add_argument("candidates", nargs="+", help="names of the models to try")
    rules.add_argument(
        "--id-format",
        help="pattern of a valid number, whose group 1 is the order; is remembered",
    )
    rules.add_argument(
        "--procedure-version",
        help="version of the room limits to audit against; is remembered",
    )
    database.add_argument("--jdbc-url", required=True)
    database.add_argument(
        "--jdbc-properties", help="file of key=value lines, such as user and password"
    )
    database.add_argument(
        "--connections", type=int, default=Database.max_connections, help="per table"
    )
    database.add_argument(
        "--tables",
        nargs="+",
        default=list(LOG_SCHEMAS),
        help="default: those the models need",
    )
    report_args.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
    )
    report_args.add_argument(
        "--export",
        help="read this folder of NAME.parquet tables instead of the warehouse",
    )
    report_args.add_argument(
        "--folder",
        help="the file server's folder, for the reports that compare with it",
    )
    stream_args.add_argument(
        "name", choices=sorted(STREAMS), metavar="NAME", help="one of: %(choices)s"
    )
    statement.add_argument("statement")
    export_args = argparse.ArgumentParser(add_help=False)
    export_args.add_argument(
        "--export",
        help="first copy the tables that the warehouse lacks from this folder",
    )

    commands = {
        load_seeds: [folder],
        sync_documents: [folder, decoder],
        watch_documents: [folder, decoder],
        sync_tables: [database, model, batch, rules],
        build_models: [model, batch, rules],
        publish: [export_args],
        register_names: [],
        drain_backlog: [model, backlog],
        retry_failures: [model],
        reread_truncated: [model],
        run_trial: [model, trial],
        audit_new_files: [folder, decoder, model],
        reaudit_replaced_files: [folder, decoder, model],
        apply_reviews: [],
        merge_loads: [],
        refresh_milestones: [],
        register_findings: [],
        check: [],
        report: [report_args, decoder],
        sql: [statement],
        stream: [stream_args, folder],
    }
    parser = argparse.ArgumentParser(prog="calibrant", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, parents in commands.items():
        name = handler.__name__.replace("_", "-")
        subcommands.add_parser(
            name, parents=[common, *parents], help=handler.__doc__
        ).set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = make_parser().parse_args(argv)
    try:
        result = options.run(
            Warehouse(spark or get_session(), options.warehouse), options
        )
    except FailedCheck as error:
        print(error)
        return 1
    if isinstance(result, str):
        print(result)
    elif options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)
    return 0
