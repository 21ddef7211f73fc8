"""The command line: train on CSV files, score with a saved model, or run a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topicloom.config import RunConfig
from topicloom.jobs.scoring import score_documents, write_partitioned_by_topic
from topicloom.jobs.topic_run import TopicRun
from topicloom.plans.layout import ensure_scan_parallelism
from topicloom.queries import (
    dumps,
    maintenance,
    runs,
    scoring,
    streams,
    terms,
    text,
    topics,
    training,
)
from topicloom.session import build_session
from topicloom.sources.csv_corpus import read_csv_corpus
from topicloom.sources.csv_types import infer_schema
from topicloom.sources.files import Folder
from topicloom.sources.model_store import load_model
from topicloom.sources.stop_words import (
    load_bundled_stop_lists,
    load_tokenizer,
    read_stop_list_files,
)

QUERY_MODULES = (
    runs,
    dumps,
    text,
    terms,
    training,
    topics,
    scoring,
    maintenance,
    streams,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate so the process exits with a non-zero status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    arguments.command(arguments)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _train(arguments: argparse.Namespace) -> None:
    settings = (
        json.loads(arguments.config.read_text("utf-8")) if arguments.config else {}
    )
    config = RunConfig.from_dict(settings)
    spark = build_session()
    stop_lists = (
        read_stop_list_files(spark, arguments.stop_words, config.stop_languages)
        if arguments.stop_words
        else load_bundled_stop_lists(spark, config.stop_languages)
    )
    run = TopicRun.from_csv(
        Folder(spark, arguments.input),
        load_tokenizer(stop_lists, config),
        arguments.output,
        _resolve_input_schema(spark, arguments),
        multi_line=not arguments.single_line,
        resume=arguments.resume,
    )
    print(json.dumps(run.complete(), indent=2))


def _score(arguments: argparse.Namespace) -> None:
    spark = build_session()
    bundle = load_model(spark, arguments.model)
    schema = _resolve_input_schema(spark, arguments)
    documents = read_csv_corpus(
        spark, arguments.input, schema, not arguments.single_line
    )
    write_partitioned_by_topic(
        score_documents(ensure_scan_parallelism(documents), bundle),
        f"{arguments.output}/assignments",
    )


def _resolve_input_schema(
    spark: SparkSession, arguments: argparse.Namespace
) -> StructType | None:
    if not arguments.infer_types:
        return None
    multi_line = not arguments.single_line
    return infer_schema(
        read_csv_corpus(spark, arguments.input, None, multi_line, False)
    )


def _query(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    options = {"output": arguments.output} if arguments.output else {}
    if options and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.name} writes nothing of its own, so it takes no --output"
        )
    result = query(build_session(), arguments.tables, **options)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    for name, function in discover_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    csv_parser = argparse.ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "input", help="CSV file or folder with a header and a 'text' column"
    )
    csv_parser.add_argument(
        "output", help="folder for the results; earlier ones are replaced"
    )
    csv_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no record spans lines, so files can be split",
    )
    csv_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="type the other columns, in one more pass",
    )

    train = commands.add_parser(
        "train", parents=[csv_parser], help="run the whole topic job"
    )
    train.add_argument("--config", type=Path, help="JSON file of RunConfig settings")
    train.add_argument(
        "--stop-words", help="folder of lists named like id.txt or indonesian"
    )
    train.add_argument(
        "--resume", action="store_true", help="reuse the finished stages in output"
    )
    train.set_defaults(command=_train)

    score = commands.add_parser(
        "score", parents=[csv_parser], help="apply a saved model"
    )
    score.add_argument("--model", required=True, help="the 'model' folder of a run")
    score.set_defaults(command=_score)

    query = commands.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("tables", help="folder of the encyclopedia's Parquet tables")
    query.add_argument(
        "--output", help="this job's own folder for files and state between runs"
    )
    query.add_argument(
        "--result", help="new folder for the returned rows; without it, show some"
    )
    query.set_defaults(command=_query)

    commands.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list
    )
    return parser
