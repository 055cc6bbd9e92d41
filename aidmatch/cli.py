"""Ingest a catalog, index it and match profiles against it, or run any job by name."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aidmatch import plans, streaming
from aidmatch.models.encoders import Encoder, HashingEncoder, onnx_sentence_encoder
from aidmatch.models.language import gguf_model
from aidmatch.models.rule_based import CriteriaChecker
from aidmatch.plans.end_to_end import Service
from aidmatch.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name: the functions that take a session and a folder of tables."""
    modules = (
        importlib.import_module(found.name)
        for package in (plans, streaming)
        for found in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_service(options: argparse.Namespace) -> Service:
    return Service(build_session(), options.table, options.storage)


def _build_encoder(options: argparse.Namespace) -> Encoder:
    folder = options.sentence_model
    return onnx_sentence_encoder(folder) if folder else HashingEncoder()


def _ingest(options: argparse.Namespace) -> None:
    """Replace the curated table with the CSV files of a folder."""
    _build_service(options).ingest(
        options.input, dict(options.column_type), options.infer_types
    )


def _index(options: argparse.Namespace) -> None:
    """Embed the curated table and store the index."""
    _build_service(options).index(_build_encoder(options))


def _match(options: argparse.Namespace) -> None:
    """Print the report for one text, or store the reports for a table of profiles."""
    service = _build_service(options)
    encoder = _build_encoder(options)
    model = (
        gguf_model(options.language_model)
        if options.language_model
        else CriteriaChecker()
    )
    if options.profiles:
        service.match(service.spark.read.parquet(options.profiles), encoder, model)
        return
    request = service.spark.range(1).withColumn("profile", lit(options.text))
    print(service.matcher(encoder, model).reports(request, "id").first().report)


def _list(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of tables."""
    job = discover_jobs()[options.job]
    stores = "output" in inspect.signature(job).parameters
    rows = job(
        build_session(), options.data, **({"output": options.output} if stores else {})
    )
    if options.output:
        rows.write.mode("overwrite").parquet(f"{options.output}/result")
    else:
        rows.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aidmatch", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    ingest, index, match, _, run = map(command, (_ingest, _index, _match, _list, _run))
    for stage in (ingest, index, match):
        stage.add_argument(
            "--storage", required=True, help="folder for all that is stored"
        )
        stage.add_argument(
            "--table", default="aidmatch.catalog", help="name of the curated table"
        )
    for stage in (index, match):
        stage.add_argument(
            "--sentence-model", help="folder with model.onnx and tokenizer.json"
        )
    ingest.add_argument("--input", required=True, help="a CSV file or a folder of them")
    ingest.add_argument(
        "--infer-types", action="store_true", help="type the further columns"
    )
    ingest.add_argument(
        "--column-type",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL_TYPE"),
    )
    match.add_argument(
        "--language-model", help="GGUF file of an instruction-tuned model"
    )
    requests = match.add_mutually_exclusive_group(required=True)
    requests.add_argument("--text", help="one person's situation")
    requests.add_argument(
        "--profiles", help="Parquet table with profile_id and profile"
    )
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--output", help="folder for the result; without it, a few rows are shown"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command line."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("aidmatch").setLevel(logging.INFO)
    options.action(options)
