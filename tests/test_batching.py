"""Tests for batch and wave invariants that must hold for any input and configuration."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.operators.batching import FileBatches, FixedBatches, GroupedBatches
from rowferry.operators.numbering import NumberedTable
from rowferry.sources.extract import Extract
from tests.support import collect_rows


@settings(database=None, deadline=None)
@given(
    n_rows=st.integers(0, 300),
    batch_size=st.integers(1, 40),
    start=st.integers(0, 320),
    stop=st.none() | st.integers(0, 320),
    wave_rows=st.integers(1, 100),
)
def test_fixed_waves_cover_selected_rows_exactly_once(
    n_rows, batch_size, start, stop, wave_rows
):
    waves = FixedBatches(batch_size, start, stop).waves(None, n_rows, wave_rows)
    selected_rows = list(range(n_rows)[start:stop])
    assert [
        row for wave in waves for row in range(wave.start, wave.stop)
    ] == selected_rows
    assert all((wave.start - start) % batch_size == 0 for wave in waves)
    assert sum(wave.n_batches for wave in waves) == len(selected_rows[::batch_size])


@pytest.mark.parametrize(
    "batching",
    [
        FixedBatches(7, start=3, sort_by="Key"),
        FixedBatches(7, marker_column="Key", marker="hot"),
        GroupedBatches("Key", 3),
        FileBatches(),
        FileBatches(7),
    ],
    ids=repr,
)
def test_batches_are_contiguous_within_one_wave_and_independent_of_spark_config(
    spark, strict_spark, tmp_path, batching
):
    rng = Random(3)
    keys = [None, "", *map(str, range(30)), *["hot"] * 16]
    records = [(n % 5, n * 99, [rng.choice(keys)]) for n in range(400)]
    schema = "file_id bigint, record_no bigint, cells array<string>"

    assignments = []
    for name, session in (("few", spark), ("many", strict_spark)):
        df = session.createDataFrame(records, schema)
        extract = Extract(df, ["file_id", "record_no"], ["Key"])
        table = NumberedTable.write(batching.arrange(extract), str(tmp_path / name))
        numbered_df = table.read(session)
        assigned_df = numbered_df.select(
            "row_no", batching.batch_id(), "file_id", "record_no"
        )
        assignments.append(sorted(collect_rows(assigned_df)))
    assert assignments[0] == assignments[1]

    batches = defaultdict(list)
    for row_no, batch_id, *_ in assignments[0]:
        if batch_id is not None:
            batches[batch_id].append(row_no)
    assert all(b == a + 1 for batch in batches.values() for a, b in pairwise(batch))
    waves = batching.waves(numbered_df, table.n_rows, 50)
    assert sum(wave.n_batches for wave in waves) == len(batches) > 1
    for wave in waves:
        wave_batches = [
            batch for batch in batches.values() if wave.start <= batch[0] < wave.stop
        ]
        assert sum(wave_batches, []) == list(range(wave.start, wave.stop))
