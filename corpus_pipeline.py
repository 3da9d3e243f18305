"""Pipeline that turns raw documents into shuffled training shards.

Filters out toxic documents, near-duplicates and benchmark-contaminated documents, then resamples
the rest to the source weights and assigns them to shards. Each stage is checkpointed to Parquet
before the next one reads it, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, preserves extra columns of any name
and type, and accepts empty input.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from rowferry.llm.decontamination import drop_contaminated
from rowferry.llm.jobs import N_SHARDS, SOURCE_WEIGHTS, read_table, train_toxicity_model
from rowferry.llm.mixing import cyclic_weights, mix_sources
from rowferry.llm.near_duplicates import drop_near_duplicates
from rowferry.llm.odd_sketches import Likeness
from rowferry.llm.sharding import assign_shards, write_shards
from rowferry.llm.stages import Stage, run_stages
from rowferry.llm.toxicity import drop_toxic
from rowferry.session import build_session
from rowferry.storage import resolve_output_folder

NEAR_DUPLICATE_CONFIG = Likeness(shingle_words=5, percent=80)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and drop those it flags.

    Null texts are scored as empty strings, and duplicate rows are kept or dropped together. Rows
    that score exactly at the threshold are dropped.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping exactly one row with the lowest id in each group.

    Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document zero to three times.

    Documents with no words are dropped, and a null source is treated as its own source. Rows that
    tie in the sampling order are selected until their source's budget is used up.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Each copy of a document gets its own position. Ties between rows with equal or null ids are
    broken by row content.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]

# Per-stage dependencies (other than the input documents) and write options.
_STAGE_OPTIONS = {
    "toxicity": {"tables": ["labels"]},
    "near_duplicates": {"settings": NEAR_DUPLICATE_CONFIG},
    "decontamination": {"tables": ["benchmark"]},
    "mixing": {"settings": SOURCE_WEIGHTS},
    "sharding": {"settings": N_SHARDS, "write": write_shards, "folder": "shards"},
}


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    recompute: bool = False,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to ``out_dir``.

    Stages already completed in ``out_dir`` are skipped. If their inputs have changed, the run
    fails unless ``recompute`` is set, in which case it resumes from the first affected stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_folder(spark, out_dir, "corpus")
    stages = [
        Stage(name, transform, **_STAGE_OPTIONS.get(name, {}))
        for name, transform in STAGES
    ]
    return run_stages(docs, stages, sf_dir, output_dir, recompute=recompute)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and log each stage's output path. The last stage is written by shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out_dir", help="a new folder, or that of an earlier run")
    parser.add_argument(
        "--recompute", action="store_true", help="redo stages with changed inputs"
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    run(build_session(), options.data_dir, options.out_dir, options.recompute)


if __name__ == "__main__":
    main()
