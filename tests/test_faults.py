"""Test that errors are stored in full with cell values masked. All records and passwords are fake."""

import json
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry import cli
from rowferry.operators.batching import FixedBatches
from rowferry.operators.loading import LoadConfig, LoadStopped, run_load
from rowferry.plans.faults import build_fault_log, log_load_faults
from rowferry.plans.migration import migrate
from rowferry.sinks import redaction
from rowferry.sinks.endpoint import CallFailedError
from rowferry.sinks.ledger import read_faults, read_ledger, read_stored_results
from rowferry.sinks.redaction import MaskingPolicy
from rowferry.sinks.scripted import ScriptedEndpoint
from rowferry.sources.csv_files import parse_csv
from rowferry.sources.extract import Extract
from tests.support import RecordingEndpoint, collect_rows

LOAD = LoadConfig("things", "thing", batching=FixedBatches(10)).with_settings(
    retry_wait=0
)
EXACT_MASKING = MaskingPolicy(exact_only=True)

# Only one of the two layouts has a password column.
FILES = [
    "Name,Portal Password\nAnn Other,swordfish",
    "Email,Name\nbob@example.org,Bob Else",
]
CELLS = ["Ann Other", "swordfish", "bob@example.org", "Bob Else"]


def reference_mask(text: str, cells: list[str]) -> str:
    covered = [False] * len(text)
    for cell in cells:
        for start in range(len(text)):
            if len(cell) >= 4 and text.startswith(cell, start):
                covered[start : start + len(cell)] = [True] * len(cell)
    runs = groupby(zip(covered, text), key=lambda pair: pair[0])
    return "".join(
        "***" if masked else "".join(char for _, char in run) for masked, run in runs
    )


def extract_from_csv(spark, *csv_texts: str) -> Extract:
    files_df = spark.createDataFrame(
        enumerate(csv_texts), "file_id bigint, csv_text string"
    )
    return Extract.from_records(parse_csv(files_df))


def make_echoing_endpoint(should_fail) -> ScriptedEndpoint:
    """Build an endpoint that fails calls matching ``should_fail`` and rejects all other records.

    Both kinds of error message include every cell value.
    """

    def check(call):
        if should_fail(call):
            raise CallFailedError(
                f"no: {'|'.join(c for r in call.records for c in r.values())}"
            )

    return ScriptedEndpoint(
        lambda cells: {"error": f"taken: {'/'.join(cells.values())}"}, [check]
    )


def read_stored_text(out: str) -> str:
    files = [
        file
        for table in ("ledger", "faults")
        for file in Path(out, table).rglob("part-*")
    ]
    return repr([pq.read_table(file).to_pylist() for file in files])


@settings(deadline=None, max_examples=300)
@given(
    data=st.data(),
    cells=st.lists(st.text("ab*\x00é\U0001f600", max_size=6), max_size=6),
)
def test_exact_masking_matches_reference_implementation(data, cells):
    text = "".join(data.draw(st.lists(st.sampled_from([*cells, "a", "b", "|"]))))
    assert EXACT_MASKING.apply(text, [dict(enumerate(cells))]) == reference_mask(
        text, cells
    )


@settings(deadline=None, max_examples=300)
@given(
    data=st.data(), endings=st.lists(st.text("ab", max_size=5), min_size=1, max_size=12)
)
def test_exact_masking_distinguishes_cells_with_common_prefix(data, endings):
    cells = ["a" * 47 + ending for ending in endings]
    text = "".join(
        data.draw(st.lists(st.sampled_from([*cells, "a" * 47, "a", "b", "|"])))
    )
    assert EXACT_MASKING.apply(text, [dict(enumerate(cells))]) == reference_mask(
        text, cells
    )


@pytest.mark.parametrize(
    "cells",
    [
        [
            f"https://crm.example.org/portal/clients/documents/view?id={n:05}"
            for n in range(5000)
        ],
        ["-" * 50_000] * 2,
    ],
    ids=["one beginning", "one character"],
)
def test_masking_comparison_cost_is_linear_in_text_length(cells):
    compared_lengths = []

    class SpyStr(str):
        def startswith(self, value, start):
            compared_lengths.append(len(value))
            return super().startswith(value, start)

    text = SpyStr("|".join(cells))
    records = [{"Note": cell} for cell in cells]
    assert MaskingPolicy().apply(text, records) == "|".join(["***"] * len(cells))
    assert sum(compared_lengths) <= 3 * len(text)


def test_masks_overlapping_adjacent_and_long_cells_across_passes(monkeypatch):
    monkeypatch.setattr(redaction, "_VALUES_PER_PASS", 2)
    prefix = "x" * 60
    cells = ["abcd", "cdef", "ghij", "abc", f"{prefix}1", f"{prefix}2", "z" * 2_000_000]
    text = f"<abcdefghij> abc {prefix}2 {prefix}3 {cells[-1]}!"
    assert (
        EXACT_MASKING.apply(text, [{"a": cell} for cell in cells])
        == f"<***> abc *** {prefix}3 ***!"
    )


@pytest.mark.parametrize(
    ("record", "text", "expected"),
    [
        (
            {"Email": "ann@example.org"},
            "duplicate e-mail ann@example.org",
            "duplicate e-mail ***",
        ),
        (
            {"Name": " Ann Other\t"},
            "Key (name)=(Ann Other) exists",
            "Key (name)=(***) exists",
        ),
        ({"Name": 'Zoë "Z"\n& Co'}, r'{"Name": "Zoë \"Z\"\n& Co"}', '{"Name": "***"}'),
        ({"City": "Zürich"}, json.dumps(["Zürich"]), '["***"]'),
        (
            {"Name": "B&B <1>"},
            "<string>B&amp;B &lt;1&gt;</string>",
            "<string>***</string>",
        ),
        (
            {"Rooms": "12", "Fax": False},
            "line 12: '12' is False",
            "line 12: '***' is False",
        ),
        ({"Wifi Password": "4x!"}, "too short: 4x!", "too short: ***"),
        ({"Note": "    "}, "Traceback:\n    raise", "Traceback:\n    raise"),
        ({"Missed Items": "missing"}, "missing key", "missing key"),
    ],
)
def test_masks_trimmed_escaped_and_quoted_cells(record, text, expected):
    assert MaskingPolicy().apply(text, [record]) == expected


@pytest.mark.parametrize(
    "files", [FILES, FILES[::-1]], ids=["secret first", "secret last"]
)
@pytest.mark.parametrize(
    ("options", "errors", "calls"),
    [
        ({"on_failure": "record"}, "no: ***|***|***|***", [(1, 2)]),
        ({"on_failure": "split"}, "taken: ***/***", [(1, 2)]),
        ({"max_attempts": 3}, "taken: ***/***", [(1, 2), (2, 2)]),
    ],
    ids=["record", "split", "retry"],
)
def test_failed_mixed_layout_batch_leaks_no_cell_values(
    spark, out, files, options, errors, calls
):
    endpoint = make_echoing_endpoint(
        lambda call: len(call.records) > 1 and call.attempt < 3
    )
    result = run_load(
        extract_from_csv(spark, *files), LOAD.with_settings(**options), endpoint, out
    )
    assert collect_rows(result.records.select("error")) == [(errors,)] * 2
    assert sorted(collect_rows(result.faults.select("attempt", "call_rows"))) == calls
    assert not [cell for cell in CELLS if cell in read_stored_text(out)]


@pytest.mark.parametrize(
    "name",
    ["load_companies", "load_opportunities", "load_site_surveys", "load_lead_services"],
)
def test_file_loads_apply_failure_policy_across_layouts(spark, tmp_path, out, name):
    csv_dir = tmp_path / "files"
    csv_dir.mkdir()
    for index, text in enumerate(
        ["Name\nCy Third\nDi Fourth", *FILES, "Name\nEd Fifth"]
    ):
        (csv_dir / f"{index}.csv").write_text(text)

    def run_migration(endpoint):
        settings = {name: {"csv_path": str(csv_dir), "batch_size": 2}}
        return migrate(
            spark, None, out, RecordingEndpoint(tmp_path, endpoint), [name], settings
        ).first()

    failing_endpoint = ScriptedEndpoint(
        checks=make_echoing_endpoint(lambda call: call.batch_id == 1).checks
    )
    if name == "load_companies":
        summary = run_migration(failing_endpoint)
        n_created = 3
        batch_ids = [0, 1, 2]
    else:
        with pytest.raises(
            LoadStopped, match=r"batch 1 \(row 2\): no: [*|]+; resume from row 2"
        ):
            run_migration(failing_endpoint)
        summary = run_migration(ScriptedEndpoint())
        n_created = 5
        batch_ids = [0, 1, 1, 2]
    assert (summary.n_created, summary.n_failed) == (n_created, 5 - n_created)
    assert [
        call["batch_id"] for call in RecordingEndpoint(tmp_path).calls()
    ] == batch_ids
    assert read_ledger(spark, out).filter("error = 'no: ***|***|***|***'").count() == 2


def test_long_fault_is_stored_once_without_truncation(strict_spark, out):
    frames = "".join(f"  File models, line {n}, in create\n" for n in range(20_000))

    def raise_long_fault(call):
        raise CallFailedError(
            f"{frames}{call.records[0]['Portal Password']}\n{frames}\ud83d"
        )

    config = LOAD.with_settings(on_failure="record")
    result = run_load(
        extract_from_csv(strict_spark, *FILES),
        config,
        ScriptedEndpoint(checks=[raise_long_fault]),
        out,
    )
    expected_fault = f"{frames}***\n{frames}?"
    [(fault_id, fault)] = collect_rows(
        read_faults(strict_spark, out).select("fault_id", "fault")
    )
    assert fault == expected_fault
    stored_df = read_stored_results(strict_spark, out).select("fault_id", "error")
    assert collect_rows(stored_df) == [(fault_id, None)] * 2
    assert collect_rows(result.outcomes.select("error")) == [(expected_fault,)] * 2
    expected_log = [
        (0, 0, 0, "call failed", expected_fault),
        (1, 0, 0, "call failed", None),
    ]
    assert sorted(collect_rows(build_fault_log(result))) == expected_log


def test_split_batch_faults_report_loaded_record_counts(spark, tmp_path, out):
    failing_endpoint = make_echoing_endpoint(
        lambda call: {"n": "poison"} in list(call.records)
    )
    config = LOAD.with_settings(on_failure="split")
    extract = extract_from_csv(spark, "n\na\nb\npoison\nd\ne")
    run_load(extract, config, ScriptedEndpoint(checks=failing_endpoint.checks), out)
    assert cli.main(["faults", out, "--result", f"{tmp_path}/traced"]) == 0
    faults_df = spark.read.parquet(f"{tmp_path}/traced").select(
        "call_rows", "n_loaded", "fault"
    )
    expected = [(1, 0, "no: ***"), (3, 2, "no: a|b|***"), (5, 4, "no: a|b|***|d|e")]
    assert sorted(collect_rows(faults_df)) == expected


def test_fault_log_job_sends_records_once_with_per_file_headers(
    spark, generated_dir, tmp_path, out
):
    endpoint = RecordingEndpoint(
        tmp_path, make_echoing_endpoint(lambda call: call.batch_id == 1)
    )
    first_log = sorted(
        collect_rows(log_load_faults(spark, generated_dir, out, endpoint))
    )
    assert (
        sorted(collect_rows(log_load_faults(spark, generated_dir, out, endpoint)))
        == first_log
    )
    calls = endpoint.calls()
    assert sum(len(call["records"]) for call in calls) == len(first_log)
    assert any(len({tuple(record) for record in call["records"]}) > 1 for call in calls)
    stored_text = read_stored_text(out)
    keys = {record["CRM Client Id"] for call in calls for record in call["records"]}
    assert not [key for key in keys if len(key) > 30 and key in stored_text]
