"""Tests for a load's endpoint calls and failure recovery. All records are synthetic."""

import os
import time
from dataclasses import dataclass
from pathlib import Path

import pytest

from rowferry import storage
from rowferry.functions.text import strip
from rowferry.operators import loading
from rowferry.operators.batching import FileBatches, FixedBatches, GroupedBatches
from rowferry.operators.loading import (
    LoadConfig,
    LoadStopped,
    WriteBackConfig,
    resume_load,
    run_load,
)
from rowferry.sinks.endpoint import LoginRefused, Send
from rowferry.sinks.ledger import read_ledger
from rowferry.sinks.scripted import (
    ScriptedEndpoint,
    refuse_control_characters,
    require,
    simulate_timeout,
)
from rowferry.sources.csv_files import parse_csv
from rowferry.sources.extract import Extract
from tests.support import RecordingEndpoint, read_csv_output, collect_rows

LOAD = LoadConfig("things", "thing", batching=FixedBatches(10)).with_settings(
    retry_wait=0
)


@dataclass(frozen=True)
class FunctionEndpoint:
    """An endpoint that delegates every call to the given function."""

    send: Send

    def connect(self) -> Send:
        return self.send


def make_sequential_extract(spark, count: int) -> Extract:
    """Build an extract with a single column, ``n``, numbered from 0."""
    return Extract.from_table(spark.range(count).repartition(4).toDF("n"), ["n"])


def extract_from_csv(spark, *csv_texts: str) -> Extract:
    files_df = spark.createDataFrame(
        enumerate(csv_texts), "file_id bigint, csv_text string"
    )
    return Extract.from_records(parse_csv(files_df)).with_nulls([""])


def results(outcome, *columns: str) -> list[tuple]:
    return collect_rows(outcome.records.orderBy(*outcome.order).select(*columns))


def numbers(start: int, stop: int) -> list[str]:
    return [str(n) for n in range(start, stop)]


def peak_concurrency(calls: list[dict]) -> int:
    return max(
        sum(c["started"] <= call["started"] < c["ended"] for c in calls)
        for call in calls
    )


def test_batches_are_sent_serially_in_order_across_waves(strict_spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    config = LOAD.with_settings(rows_per_task=30, start=3)
    outcome = run_load(make_sequential_extract(strict_spark, 75), config, endpoint, out)
    assert endpoint.batches("n") == [
        numbers(n, min(n + 10, 75)) for n in range(3, 75, 10)
    ]
    assert peak_concurrency(endpoint.calls()) == 1
    assert len(outcome.ledger.inputFiles()) == 3
    report = outcome.report
    assert (report.n_read, report.n_results, report.n_batches) == (75, 72, 8)


def test_later_waves_are_prefetched_and_unpersisted_on_failure(
    spark, tmp_path, out, monkeypatch
):
    was_cached = []
    append_results = loading.append_results

    def append_results_spy(sent_df, out_dir):
        plan = sent_df._jdf.queryExecution().optimizedPlan().toString()
        was_cached.append("InMemoryRelation" in plan)
        append_results(sent_df, out_dir)

    monkeypatch.setattr(loading, "append_results", append_results_spy)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    endpoint = RecordingEndpoint(
        tmp_path, ScriptedEndpoint(checks=[simulate_timeout(lambda c: c.batch_id == 4)])
    )
    with pytest.raises(LoadStopped, match="resume from row 40"):
        run_load(
            make_sequential_extract(spark, 120),
            LOAD.with_settings(rows_per_task=20),
            endpoint,
            out,
        )
    assert was_cached == [False, True, True]
    assert endpoint.batches("n") == [numbers(n, n + 10) for n in range(0, 50, 10)]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_slow_endpoint_results_are_written_incrementally(spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    outcome = run_load(
        make_sequential_extract(spark, 35),
        LOAD.with_settings(seconds_per_task=0),
        endpoint,
        out,
    )
    assert endpoint.batches("n") == [
        numbers(n, min(n + 10, 35)) for n in range(0, 35, 10)
    ]
    assert len(outcome.ledger.inputFiles()) == 4
    assert results(outcome, "batch_pos") == [(n % 10,) for n in range(35)]


def test_other_tasks_start_at_most_one_call_each_after_failure(spark, tmp_path, out):
    failing_endpoint = ScriptedEndpoint(
        checks=[simulate_timeout(lambda call: call.batch_id == 0)]
    )
    endpoint = RecordingEndpoint(tmp_path, failing_endpoint, seconds_per_call=0.1)
    with pytest.raises(LoadStopped):
        run_load(
            make_sequential_extract(spark, 3000),
            LOAD.with_settings(max_in_flight=5),
            endpoint,
            f"{out} é",
        )
    [failed_call] = [call for call in endpoint.calls() if call["batch_id"] == 0]
    task_ids = [
        call["batch_id"] % 5
        for call in endpoint.calls()
        if call["started"] > failed_call["ended"]
    ]
    assert len(task_ids) == len(set(task_ids))
    assert len(endpoint.calls()) < 200


def test_resume_row_does_not_skip_rows_pending_in_slow_task(spark, out):
    def delay_even_batches(call):
        time.sleep(0 if call.batch_id % 2 else 2)

    endpoint = ScriptedEndpoint(
        checks=[delay_even_batches, simulate_timeout(lambda c: c.batch_id == 19)]
    )
    with pytest.raises(LoadStopped, match="resume from row") as exc_info:
        run_load(
            make_sequential_extract(spark, 300),
            LOAD.with_settings(max_in_flight=2),
            endpoint,
            out,
        )
    settled_rows = {
        row.row_no for row in read_ledger(spark, out).filter("settled").collect()
    }
    assert (
        exc_info.value.resume_row
        == min(set(range(300)) - settled_rows)
        < exc_info.value.row_no
        == 190
    )


def test_tasks_stop_at_time_limit_when_storage_is_inaccessible(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(storage, "full_uri", lambda spark, path: f"elsewhere://{path}")
    endpoint = RecordingEndpoint(
        tmp_path, ScriptedEndpoint(checks=[simulate_timeout(lambda c: c.batch_id == 2)])
    )
    config = LOAD.with_settings(max_in_flight=2, seconds_per_task=0)
    with pytest.raises(LoadStopped):
        run_load(make_sequential_extract(spark, 200), config, endpoint, out)
    assert sorted(call["batch_id"] for call in endpoint.calls()) == [0, 1, 2, 3]


def test_parallel_load_maps_results_to_correct_records(spark, tmp_path, out):
    endpoint = RecordingEndpoint(
        tmp_path, ScriptedEndpoint(lambda record: {"status": record["n"]}), 0.05
    )
    outcome = run_load(
        make_sequential_extract(spark, 300),
        LOAD.with_settings(max_in_flight=3),
        endpoint,
        out,
    )
    assert results(outcome, "status", "batch_id", "batch_pos") == [
        (str(n), n // 10, n % 10) for n in range(300)
    ]
    assert peak_concurrency(endpoint.calls()) <= 3
    assert len(outcome.ledger.inputFiles()) == 3


def test_reading_or_rerunning_completed_load_sends_nothing(spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    first_run = run_load(make_sequential_extract(spark, 20), LOAD, endpoint, out)
    second_run = run_load(make_sequential_extract(spark, 20), LOAD, endpoint, out)
    assert (
        results(first_run, "status")
        == results(second_run, "status")
        == [("created",)] * 20
    )
    assert len(endpoint.calls()) == 2


def test_trial_load_sends_only_rows_in_range(spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    outcome = run_load(
        make_sequential_extract(spark, 50),
        LOAD.with_settings(start=15, stop=27),
        endpoint,
        out,
    )
    assert endpoint.batches("n") == [numbers(15, 25), numbers(25, 27)]
    assert results(outcome, "n", "row_no") == [(n, n) for n in range(15, 27)]


def test_trial_range_applies_after_marker_filter_and_sort(strict_spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    extract = extract_from_csv(strict_spark, "n,m\nd,x\n,x\na,\nc,x\nb,x")
    config = LOAD.with_settings(
        start=1, stop=9, sort_by="n", marker_column="m", marker="x"
    )
    run_load(extract, config, endpoint, out)
    assert endpoint.batches("n") == [["c", "d", ""]]


def test_retries_back_off_reuse_idempotency_key_and_stop_at_max_attempts(
    spark, tmp_path, out
):
    flaky_endpoint = ScriptedEndpoint(
        checks=[simulate_timeout(lambda call: call.attempt <= 3 - call.batch_id)]
    )
    endpoint = RecordingEndpoint(tmp_path, flaky_endpoint)
    config = LOAD.with_settings(
        batch_size=2, max_attempts=3, retry_wait=0.1, on_failure="record"
    )
    outcome = run_load(make_sequential_extract(spark, 4), config, endpoint, out)
    expected = [(None, "timed out", 3)] * 2 + [("created", None, 3)] * 2
    assert results(outcome, "status", "error", "attempts") == expected
    first, second, third, fourth, *_ = endpoint.calls()
    assert second["started"] - first["ended"] >= 0.1e9
    assert first["key"] == second["key"] == third["key"] != fourth["key"]


@pytest.mark.parametrize("replies", [[{}], [{}] * 3, None, "ok"])
def test_call_fails_without_exactly_one_reply_per_record(spark, out, replies):
    config = LOAD.with_settings(on_failure="record")
    outcome = run_load(
        make_sequential_extract(spark, 2),
        config,
        FunctionEndpoint(lambda call: replies),
        out,
    )
    assert results(outcome, "status", "error") == [(None, "reply length mismatch")] * 2


def test_empty_and_malformed_replies_have_null_status(spark, out):
    replies = [None, {}, True, {"status": False, "error": 404}]
    outcome = run_load(
        make_sequential_extract(spark, 4),
        LOAD,
        FunctionEndpoint(lambda call: replies),
        out,
    )
    assert results(outcome, "status", "error") == [(None, None)] * 3 + [(None, "404")]


@pytest.mark.parametrize(("lanes", "failing"), [(1, 3), (1, 4), (2, 3)])
def test_restart_sends_only_failed_and_pending_batches(
    spark, tmp_path, out, lanes, failing
):
    config = LOAD.with_settings(max_in_flight=lanes, rows_per_task=30)
    failing_endpoint = ScriptedEndpoint(
        checks=[simulate_timeout(lambda call: call.batch_id == failing)]
    )
    with pytest.raises(LoadStopped, match=f"batch {failing} .*timed out") as exc_info:
        run_load(
            make_sequential_extract(spark, 80),
            config,
            RecordingEndpoint(tmp_path, failing_endpoint),
            out,
        )
    assert exc_info.value.row_no == failing * 10
    endpoint = RecordingEndpoint(tmp_path)
    assert failing + lanes not in [call["batch_id"] for call in endpoint.calls()]

    outcome = run_load(make_sequential_extract(spark, 80), config, endpoint, out)

    assert sorted(call["batch_id"] for call in endpoint.calls()) == sorted(
        [*range(8), failing]
    )
    assert results(outcome, "n", "status") == [(n, "created") for n in range(80)]
    assert outcome.ledger.count() == 90


@pytest.mark.parametrize(
    "change",
    [{"start": 1}, {"source": "other"}, {"cleaning": [strip]}, {"headers": {"n": "N"}}],
)
def test_restart_rejects_config_changes_that_affect_payloads(spark, out, change):
    with pytest.raises(LoadStopped):
        run_load(
            make_sequential_extract(spark, 5),
            LOAD,
            FunctionEndpoint(lambda call: None),
            out,
        )
    with pytest.raises(ValueError, match="new folder"):
        run_load(
            make_sequential_extract(spark, 5),
            LOAD.with_settings(**change),
            ScriptedEndpoint(),
            out,
        )


def test_production_load_cannot_reuse_dry_run_output(spark, out):
    run_load(make_sequential_extract(spark, 5), LOAD, ScriptedEndpoint(), out)
    with pytest.raises(ValueError, match="a rehearsal"):
        run_load(
            make_sequential_extract(spark, 5),
            LOAD,
            ScriptedEndpoint(target="production"),
            out,
        )


def test_crashed_run_resumes_without_source(spark, tmp_path, out):
    def crash_worker(call):
        if call.batch_id == 4:
            os._exit(1)

    config = LOAD.with_settings(rows_per_task=30)
    assert resume_load(spark, config, RecordingEndpoint(tmp_path), out) is None
    with pytest.raises(Exception, match="Python worker exited"):
        run_load(
            make_sequential_extract(spark, 60),
            config,
            RecordingEndpoint(tmp_path, ScriptedEndpoint(checks=[crash_worker])),
            out,
        )
    endpoint = RecordingEndpoint(tmp_path)
    n_previous_calls = len(endpoint.calls())

    outcome = resume_load(spark, config, endpoint, out)

    assert [call["batch_id"] for call in endpoint.calls()[n_previous_calls:]] == [
        3,
        4,
        5,
    ]
    assert results(outcome, "run_no") == [(1,)] * 30 + [(2,)] * 30


def test_resume_ignores_uncommitted_results_from_crashed_run(spark, out):
    failing_endpoint = ScriptedEndpoint(
        checks=[simulate_timeout(lambda call: call.batch_id == 3)]
    )
    with pytest.raises(LoadStopped):
        run_load(make_sequential_extract(spark, 50), LOAD, failing_endpoint, out)
    # Simulate a crash between committing the faults and committing the results.
    staging_dir = Path(out, "scratch-0", "results", "table=ledger")
    staging_dir.mkdir(parents=True)
    Path(out, "ledger", "entity=thing").rename(staging_dir / "entity=thing")

    outcome = resume_load(
        spark, LOAD.with_settings(seconds_per_task=0), ScriptedEndpoint(), out
    )

    assert results(outcome, "n", "status", "run_no") == [
        (n, "created", 2) for n in range(50)
    ]
    assert collect_rows(outcome.faults.select("run_no", "fault")) == [(1, "timed out")]
    assert list(Path(out).glob("scratch-*")) == [Path(out, "scratch-0")]


def test_task_retry_resends_only_its_wave_with_same_idempotency_keys(
    spark, tmp_path, out
):
    def crash_worker_once(call):
        if call.batch_id == 4 and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)

    endpoint = RecordingEndpoint(tmp_path, ScriptedEndpoint(checks=[crash_worker_once]))
    outcome = run_load(
        make_sequential_extract(spark, 60),
        LOAD.with_settings(rows_per_task=30),
        endpoint,
        out,
    )
    assert [call["batch_id"] for call in endpoint.calls()] == [0, 1, 2, 3, 4, 3, 4, 5]
    assert len({call["key"] for call in endpoint.calls()}) == 6
    assert sorted(collect_rows(outcome.ledger.select("row_no"))) == [
        (n,) for n in range(60)
    ]


def test_authentication_failure_aborts_before_writing_output(spark, out):
    class UnauthorizedEndpoint:
        def connect(self):
            raise LoginRefused

    with pytest.raises(LoginRefused):
        run_load(make_sequential_extract(spark, 5), LOAD, UnauthorizedEndpoint(), out)
    assert not Path(out).exists()


@pytest.mark.parametrize("on_failure", ["record", "split"])
def test_executor_authentication_failure_leaves_all_rows_pending(
    spark, tmp_path, out, on_failure
):
    driver_pid = os.getpid()

    class DriverOnlyEndpoint:
        def connect(self):
            if os.getpid() != driver_pid:
                raise LoginRefused("no password here")

    config = LOAD.with_settings(on_failure=on_failure, max_in_flight=3, max_attempts=3)
    with pytest.raises(LoadStopped, match="no password here; resume from row 0"):
        run_load(make_sequential_extract(spark, 50), config, DriverOnlyEndpoint(), out)
    assert read_ledger(spark, out).filter("settled OR attempts > 0").isEmpty()
    outcome = resume_load(spark, config, RecordingEndpoint(tmp_path), out)
    assert results(outcome, "status") == [("created",)] * 50


def test_grouped_batches_keep_groups_intact_in_first_seen_order(
    strict_spark, tmp_path, out
):
    extract = extract_from_csv(
        strict_spark, "n,Key\n0,B\n1,A\n2, B\n3,", "Key,n\nC,4\nA,5", "n\n6"
    )
    endpoint = RecordingEndpoint(tmp_path)
    config = LOAD.with_settings(batching=GroupedBatches("Key", 2))
    outcome = run_load(extract, config, endpoint, out)
    assert endpoint.batches("n") == [["0", "2", "1", "5"], ["3", "6", "4"]]
    assert (outcome.report.n_groups, outcome.report.n_batches) == (4, 2)


def test_missing_group_column_sends_all_records_in_one_call(
    strict_spark, tmp_path, out
):
    endpoint = RecordingEndpoint(
        tmp_path, ScriptedEndpoint(lambda record: {"status": record["n"]})
    )
    config = LOAD.with_settings(batching=GroupedBatches("Key"), rows_per_task=100)
    outcome = run_load(
        make_sequential_extract(strict_spark, 25_000), config, endpoint, out
    )
    assert endpoint.batches("n") == [numbers(0, 25_000)]
    assert results(outcome, "batch_pos", "status") == [
        (n, str(n)) for n in range(25_000)
    ]


def test_file_over_row_limit_is_not_sent(spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    config = LOAD.with_settings(
        batching=FileBatches(), max_call_rows=2, on_failure="record"
    )
    outcome = run_load(
        extract_from_csv(spark, "n\n1\n2\n3", "n\n4\n5"), config, endpoint, out
    )
    assert endpoint.batches("n") == [["4", "5"]]
    assert results(outcome, "error", "attempts")[2:4] == [
        ("over 2 rows in one call", 0),
        (None, 1),
    ]


def test_quarantined_records_do_not_count_toward_file_batch_size(spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    config = LOAD.with_settings(batching=FileBatches(2), rows_per_task=2)
    run_load(
        extract_from_csv(spark, "n\n1\ntoo,long\n2\n3", "n\n4"), config, endpoint, out
    )
    assert endpoint.batches("n") == [["1", "2"], ["3"], ["4"]]
    quarantine_df = spark.read.parquet(f"{out}/loads/things/quarantine-1")
    assert collect_rows(quarantine_df.select("file_id", "record_no", "cells")) == [
        (0, 1, ["too", "long"])
    ]


def test_missing_sort_column_fails_before_sending(spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    with pytest.raises(ValueError, match="no column 'Role'"):
        run_load(
            make_sequential_extract(spark, 5),
            LOAD.with_settings(sort_by="Role"),
            endpoint,
            out,
        )
    assert not endpoint.calls()


def test_null_as_false_sends_boolean_false(spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    config = LOAD.with_settings(cleaning=[strip], null_as_false=True)
    run_load(extract_from_csv(spark, "z,b,c,a\n, ,false, 1"), config, endpoint, out)
    [record] = endpoint.calls()[0]["records"]
    assert list(record.items()) == [("z", False), ("b", ""), ("c", "false"), ("a", "1")]


def test_bisecting_failed_batch_isolates_poison_record(spark, tmp_path, out):
    endpoint = RecordingEndpoint(
        tmp_path, ScriptedEndpoint(checks=[refuse_control_characters])
    )
    config = LOAD.with_settings(cleaning=[], on_failure="split")
    run_load(extract_from_csv(spark, "n\na\nb\n\x01\nd\ne"), config, endpoint, out)
    assert list(map("".join, endpoint.batches("n"))) == [
        "ab\x01de",
        "ab\x01",
        "de",
        "ab",
        "\x01",
    ]
    rejected_df = spark.read.parquet(f"{out}/loads/things/refused-1")
    assert collect_rows(rejected_df.select("cells", "error")) == [
        (["\x01"], "bad character")
    ]


@pytest.mark.parametrize(
    ("write_back", "expected"),
    [
        (WriteBackConfig(), ["", "created", ""]),
        (
            WriteBackConfig(show_errors=True, keep_unsent=True),
            ["old", "created", "Error: no name"],
        ),
    ],
)
def test_write_back_updates_correct_rows_with_start_offset(
    spark, out, write_back, expected
):
    extract = extract_from_csv(spark, "Import Status,Name\nold,a\nold,b\nold,")
    config = LOAD.with_settings(start=1, write_back=write_back)
    outcome = run_load(
        extract, config, ScriptedEndpoint(require("Name", "no name")), out
    )
    header, *records = read_csv_output(outcome.report.annotated_path)
    assert header == ["Import Status", "Name"]
    assert records == [list(record) for record in zip(expected, ["a", "b", ""])]


def test_ledger_is_partitioned_by_entity_and_excludes_cell_values(spark, out):
    run_load(
        extract_from_csv(spark, "Passphrase\nswordfish"), LOAD, ScriptedEndpoint(), out
    )
    assert "entity=thing" in read_ledger(spark, out).inputFiles()[0]
    assert "swordfish" not in repr(spark.read.parquet(f"{out}/ledger").collect())


def test_secrets_echoed_in_endpoint_errors_are_redacted(spark, out):
    def echo_request(call):
        if call.batch_id == 0:
            return [
                {"error": f"too weak: {record['API Key']}"} for record in call.records
            ]
        raise ValueError(f"cannot import {list(call.records)}")

    extract = extract_from_csv(spark, "Name,API Key\nAnn Other,swordfish\nAn\tInn,ab")
    with pytest.raises(LoadStopped) as exc_info:
        run_load(
            extract,
            LOAD.with_settings(batch_size=1),
            FunctionEndpoint(echo_request),
            out,
        )
    redacted_error = "cannot import [{'Name': '***', 'API Key': '***'}]"
    assert redacted_error in str(exc_info.value)
    errors = collect_rows(read_ledger(spark, out).select("error"))
    assert sorted(errors) == [(redacted_error,), ("too weak: ***",)]


@pytest.mark.parametrize(
    "setting", [{"size": 5}, {"batch_size": 0}, {"on_failure": "ignore"}]
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        LOAD.with_settings(**setting)
