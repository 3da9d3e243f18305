"""CLI for running a single job or a full migration, snapshotting a table or watching a folder."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from rowferry import plans, streaming
from rowferry.operators.loading import LoadStopped
from rowferry.plans.faults import with_loaded_counts
from rowferry.plans.migration import LOADS, migrate
from rowferry.session import build_session
from rowferry.sinks.endpoint import Endpoint, LoginRefused
from rowferry.sinks.ledger import read_faults, read_stored_results
from rowferry.sources.csv_files import watch_folder
from rowferry.sources.database import Database, snapshot_table
from rowferry.sources.rules import DEFAULT_NULL_TOKENS
from rowferry.streaming.file_streams import load_arriving_files

# A JDBC URL can contain a password, so read it from the environment instead of a CLI argument.
_JDBC_URL_ENV_VAR = "ROWFERRY_JDBC_URL"


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover functions in the job packages that require only ``spark`` and ``data_dir``."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                if inspect.isfunction(member) and _get_required_params(member) == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = member
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a load stopped or authentication failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    try:
        options.command(options)
    except (LoadStopped, LoginRefused) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowferry", description="Migrate CRM records on Spark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe the jobs").set_defaults(command=_list)

    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("data_dir", help="the folder of source tables")
    run.add_argument("settings", nargs="*", type=_setting, metavar="NAME=VALUE")
    run.add_argument(
        "--result", help="write the result here as Parquet, instead of showing it"
    )
    run.set_defaults(command=_run)

    migration = commands.add_parser("migrate", help="run or restart a migration")
    migration.add_argument(
        "config", type=Path, help="a JSON file, as the README describes"
    )
    migration.set_defaults(command=_migrate)

    faults = commands.add_parser(
        "faults", help="show the failed calls in an output folder"
    )
    faults.add_argument("out_dir")
    faults.add_argument(
        "--result", help="write them all here as Parquet, with their whole texts"
    )
    faults.set_defaults(command=_faults)

    watch = commands.add_parser(
        "watch", help="load the files that arrive in a folder, once each"
    )
    watch.add_argument(
        "config", type=Path, help="a JSON file with an endpoint and an out_dir"
    )
    watch.add_argument("folder", help="has a subfolder for each entity")
    watch.add_argument(
        "--once", action="store_true", help="end when no new file is left"
    )
    watch.set_defaults(command=_watch)

    snapshot = commands.add_parser(
        "snapshot", help=f"copy a table out of ${_JDBC_URL_ENV_VAR}"
    )
    snapshot.add_argument("table")
    snapshot.add_argument("key", help="a column of GUIDs")
    snapshot.add_argument("path", help="the new Parquet folder")
    snapshot.add_argument(
        "--slices", type=int, default=16, help="connections to read over"
    )
    snapshot.set_defaults(command=_snapshot)
    return parser


def _list(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    result_df = jobs()[options.job](
        build_session(), options.data_dir, **dict(options.settings)
    )
    _write_or_show(result_df, options.result)


def _faults(options: argparse.Namespace) -> None:
    spark, out_dir = build_session(), options.out_dir
    faults_df = with_loaded_counts(
        read_faults(spark, out_dir), read_stored_results(spark, out_dir)
    )
    call_cols = ["load", "run_no", "batch_id", "first_row", "call_rows", "attempt"]
    _write_or_show(
        faults_df.select(*call_cols, "n_loaded", "fault").orderBy(*call_cols),
        options.result,
        width=100,
    )


def _write_or_show(df: DataFrame, path: str | None, width: int = 20) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=width)


def _migrate(options: argparse.Namespace) -> None:
    config, endpoint = _read_config(options.config)
    loads = config.get("loads", dict.fromkeys(LOADS, {}))
    folders = config.get("data_dir"), config["out_dir"]
    migrate(build_session(), *folders, endpoint, list(loads), loads).show(
        truncate=False
    )


def _watch(options: argparse.Namespace) -> None:
    config, endpoint = _read_config(options.config)
    paths = watch_folder(build_session(), options.folder)
    encoding = config.get("encoding", "utf-8")
    null_tokens = config.get("null_tokens", DEFAULT_NULL_TOKENS)
    writer = load_arriving_files(
        paths, endpoint, null_tokens, config["out_dir"], encoding=encoding
    )
    trigger = {"availableNow": True} if options.once else {"processingTime": "1 minute"}
    writer.trigger(**trigger).start().awaitTermination()


def _snapshot(options: argparse.Namespace) -> None:
    if _JDBC_URL_ENV_VAR not in os.environ:
        raise LoginRefused(f"the environment variable {_JDBC_URL_ENV_VAR} is not set")
    source_args = Database(os.environ[_JDBC_URL_ENV_VAR]), options.table, options.key
    snapshot_df = snapshot_table(
        build_session(), *source_args, options.path, options.slices
    )
    print(f"{snapshot_df.count()} rows copied")


def _read_config(path: Path) -> tuple[dict, Endpoint]:
    config = json.loads(path.read_text(encoding="utf-8"))
    kwargs = dict(config["endpoint"])
    factory = pkgutil.resolve_name(
        kwargs.pop("class", "rowferry.sinks.xml_rpc:XmlRpcEndpoint")
    )
    return config, factory(**kwargs)


def _setting(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_required_params(func: Callable) -> list[str]:
    parameters = inspect.signature(func).parameters.values()
    return [
        p.name
        for p in parameters
        if p.default is p.empty and p.kind is not p.VAR_KEYWORD
    ]
