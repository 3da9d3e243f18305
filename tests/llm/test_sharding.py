import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowferry.llm.jobs import shard_manifest
from rowferry.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_rows


def mix_bits(value: int) -> int:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value %= 1 << 64
        value = (value ^ value >> shift) * factor % (1 << 64)
    return value ^ value >> 31


def reference_shuffle_position(index: int, size: int, seed: int = 0) -> int:
    """Return one row's shuffled position using a cycle-walking Feistel network on Python integers."""
    modulus = next(1 << bits for bits in range(1, 33) if 4**bits >= size)
    left, right = divmod(index, modulus)
    for round_number in range(1, 9):
        round_key = mix_bits(mix_bits(seed) + round_number * 0x9E3779B97F4A7C15)
        left, right = right, left ^ mix_bits(right + round_key) % modulus
    position = right * modulus + left
    return (
        position
        if position < size
        else reference_shuffle_position(position, size, seed)
    )


def test_manifest_matches_reference_and_stores_no_text(spark, generated_dir):
    docs = (
        pq.read_table(f"{generated_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected = []
    for index, doc in enumerate(docs):
        data, (slot, shard) = doc["text"].encode(), divmod(
            reference_shuffle_position(index, len(docs)), 24
        )
        expected.append(
            (doc["doc_id"], len(data) + 8, zlib.crc32(data), "rows", shard, slot, None)
        )
    manifest_df = shard_manifest(spark, generated_dir)
    assert sorted(collect_rows(manifest_df)) == expected
    assert (
        "string"
        not in spark.read.parquet(*manifest_df.inputFiles()).schema.simpleString()
    )


def test_empty_input_returns_no_shard_assignments(spark):
    assert assign_shards(documents(spark, []), 24).isEmpty()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices) == list(permutation.backward(positions))


def test_shuffle_is_uncorrelated_and_depends_on_seed():
    indices = np.arange(20_000)
    shuffled_a, shuffled_b = (
        FeistelPermutation(10**13, seed).forward(indices) for seed in (0, 1)
    )
    for first, second in (
        (indices, shuffled_a),
        (shuffled_a, shuffled_b),
        (shuffled_a[1:], shuffled_a[:-1]),
    ):
        assert abs(np.corrcoef(first, second)[0, 1]) < 0.03
    with pytest.raises(ValueError, match="below 5"):
        FeistelPermutation(5).forward([5])


def test_row_index_is_recoverable_from_shard_and_slot(strict_spark, out):
    sharded_df = assign_shards(
        documents(strict_spark, ["text"] * 103).repartition(5), 4, seed=7
    )
    ids, _, shards, slots = map(np.array, zip(*collect_rows(sharded_df)))
    assert list(FeistelPermutation(103, seed=7).backward(slots * 4 + shards)) == list(
        ids
    )

    write_shards(sharded_df, out)
    for shard, size in enumerate([26, 26, 26, 25]):
        files = sorted(Path(out, f"shard={shard}").glob("part-*"))
        written_slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert written_slots == list(range(size))


def test_shard_assignment_of_edge_case_rows_is_independent_of_partitioning(
    spark, strict_spark
):
    rows = [(doc_id, text) for doc_id in (None, 1, 1, 2) for text in EDGE_CASE_TEXTS]
    results = []
    for session, input_rows in ((spark, rows), (strict_spark, rows[::-1])):
        docs = with_conflicting_columns(
            session.createDataFrame(input_rows, "doc_id bigint, text string")
        )
        results.append(
            collect_rows(
                assign_shards(docs, 24).select("shard", "slot", "doc_id", "text")
            )
        )
    assert sorted(results[0]) == sorted(results[1])
    assert Counter(row[2:] for row in results[0]) == Counter(rows)
    assert {shard + 24 * slot for shard, slot, *_ in results[0]} == set(
        range(len(rows))
    )
