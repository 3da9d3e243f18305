"""Run a corpus job in checkpointed stages so that it can be stopped, modified and resumed."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.columns import column
from rowferry.llm.rows import pack, row_hash
from rowferry.storage import (
    exists,
    full_uri,
    read_marker,
    scratch_tables,
    store,
    write_note,
)

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """One step of a job. A plain ``(name, function)`` tuple is also accepted.

    Attributes:
        apply: Transform taking the session, the previous stage's output and the data directory.
        tables: Additional tables that the stage reads from the data directory.
        settings: Any other configuration that affects the output. Compared by ``repr``.
        write: Writes the output as Parquet to a new path.
        folder: Name of the output folder. Defaults to the stage name.
    """

    name: str
    apply: Callable[[SparkSession, DataFrame, str], DataFrame]
    tables: Sequence[str] = ()
    settings: object = None
    write: Callable[[DataFrame, str], object] = store
    folder: str | None = None


def fingerprint(df: DataFrame) -> str:
    """Fingerprint the schema, row count and summed row hashes, ignoring order and file layout."""
    n_rows, checksum = (
        pack(df).agg(F.count("*"), F.sum(row_hash().cast("decimal(38,0)"))).first()
    )
    return f"{n_rows} rows of {df.schema.simpleString()}, summing to {checksum or 0}"


def run_stages(
    docs: DataFrame,
    stages: Sequence[Stage | tuple],
    data_dir: str,
    out_dir: str,
    *,
    recompute: bool = False,
) -> DataFrame:
    """Run each stage on the stored output of the previous one and return the final output.

    Each stage writes to its own folder in ``out_dir``. Its scratch tables are then released, and
    ``<name>.json`` records the folder, the row count and a fingerprint of all inputs. Later runs
    skip stages whose record is still valid. Output from a failed attempt is left untouched, and
    retries write to ``<folder>-2`` and so on.

    A change to the documents, a stage's tables or settings, or the stage order raises
    ``ValueError``. With ``recompute``, the first affected stage and all downstream stages are
    instead rerun into new folders and recorded in ``<name>-2.json`` and so on.
    """
    spark = docs.sparkSession
    upstream = {"data_dir": full_uri(spark, data_dir), "documents": fingerprint(docs)}
    for stage in (Stage(*spec) for spec in stages):
        inputs = {**upstream, "settings": repr(stage.settings)}
        for table in stage.tables:
            inputs[table] = fingerprint(
                spark.read.parquet(f"{data_dir}/{table}.parquet")
            )
        record = _find_cached_record(
            spark, f"{out_dir}/{stage.name}", inputs, recompute
        )
        if record is None:
            folder = _find_unused_name(spark, out_dir, stage.folder or stage.name)
            with scratch_tables(spark):
                result = stage.apply(spark, docs, data_dir)
                stage.write(result, f"{out_dir}/{folder}")
            record = {
                "inputs": inputs,
                "folder": folder,
                "schema": result.schema.jsonValue(),
            }
            record |= {
                "rows": _read_stage_output(spark, out_dir, record).count(),
                "id": uuid.uuid4().hex,
            }
            write_note(
                spark,
                f"{out_dir}/{_find_unused_name(spark, out_dir, stage.name, '.json')}",
                record,
            )
        log.info(
            "%s: %d rows in %s/%s",
            stage.name,
            record["rows"],
            out_dir,
            record["folder"],
        )
        docs = _read_stage_output(spark, out_dir, record)
        upstream = {"previous stage": record["id"]}
    return docs


def _find_cached_record(
    spark: SparkSession, stem: str, inputs: dict, recompute: bool
) -> dict | None:
    """Return the record of a previous run of the stage with identical inputs, if any."""
    records = list(
        takewhile(
            bool,
            (read_marker(spark, path) for path in _iter_numbered_names(stem, ".json")),
        )
    )
    cached_record = next(
        (record for record in records if record.get("inputs") == inputs), None
    )
    if records and cached_record is None and not recompute:
        differences = inputs.items() ^ records[-1].get("inputs", {}).items()
        changed_inputs = sorted({name for name, _ in differences})
        message = f"{', '.join(changed_inputs)} changed since {stem} was made"
        raise ValueError(f"{message}; ask to recompute, or use a new folder")
    return cached_record


def _read_stage_output(spark: SparkSession, out_dir: str, record: dict) -> DataFrame:
    schema = StructType.fromJson(record["schema"])
    output_df = spark.read.schema(schema).parquet(f"{out_dir}/{record['folder']}")
    return output_df.select(*map(column, schema.names))


def _find_unused_name(
    spark: SparkSession, parent: str, stem: str, suffix: str = ""
) -> str:
    return next(
        name
        for name in _iter_numbered_names(stem, suffix)
        if not exists(spark, f"{parent}/{name}")
    )


def _iter_numbered_names(stem: str, suffix: str) -> Iterator[str]:
    return (
        f"{stem}-{number}{suffix}" if number > 1 else stem + suffix
        for number in count(1)
    )
