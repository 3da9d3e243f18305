"""Tests for streaming jobs across micro-batches and restarts. All data is synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry import storage
from rowferry.sinks.ledger import get_latest_results, read_ledger
from rowferry.sinks.scripted import ScriptedEndpoint, simulate_timeout
from rowferry.sinks.versioned_table import VersionedTable
from rowferry.sources.csv_files import watch_folder
from rowferry.streaming import call_streams, file_streams, lead_streams, line_streams
from tests.support import RecordingEndpoint, collect_rows


def run_available_batches(writer) -> None:
    """Run a streaming query from its checkpoint until all available input is processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


class StreamInputFolder:
    """A Parquet streaming source backed by a folder that tests write input files to."""

    def __init__(self, spark, folder, schema):
        self._folder, self._schema = folder, schema
        reader = spark.readStream.schema(
            from_arrow_schema(schema, prefer_timestamp_ntz=True)
        )
        self.stream = reader.parquet(str(folder))

    def put(self, columns: str, *rows: tuple) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(columns.split(), r)) for r in rows], self._schema
        )
        pq.write_table(
            table, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )


@pytest.fixture
def inbox(strict_spark, schemas, tmp_path_factory):
    return lambda table_name: StreamInputFolder(
        strict_spark, tmp_path_factory.mktemp(table_name), schemas[table_name]
    )


def test_file_is_loaded_once_despite_failure_and_redelivery(
    spark, inbox, tmp_path, out
):
    files = inbox("extract_file")
    columns = "file_id entity file_name csv_text"
    load_config = file_streams.FILE_LOAD.with_settings(batch_size=1)

    def run_load(scripted_endpoint=ScriptedEndpoint()):
        endpoint = RecordingEndpoint(tmp_path, scripted_endpoint)
        run_available_batches(
            file_streams.load_new_files(files.stream, endpoint, [""], out, load_config)
        )

    files.put(columns, (1, "leads", "a.csv", "n\n1\n2\n3"))
    with pytest.raises(StreamingQueryException, match="timed out"):
        run_load(
            ScriptedEndpoint(
                checks=[simulate_timeout(lambda call: call.records[0]["n"] == "2")]
            )
        )
    files.put(
        columns,
        (2, "leads", "a.csv", "n\n1\n2\n3"),
        (3, "companies", "a.csv", "n\n4\n5,6"),
    )
    run_load()
    run_load()

    assert RecordingEndpoint(tmp_path).batches("n") == [
        ["1"],
        ["2"],
        ["2"],
        ["3"],
        ["4"],
    ]
    sent_df = file_streams.sent_records_table(spark, out).read()
    assert sorted(collect_rows(sent_df.select("cells", "status"))) == [
        ([n], "created") for n in "1234"
    ]
    entity_counts_df = (
        get_latest_results(read_ledger(spark, out)).groupBy("entity").count()
    )
    assert dict(collect_rows(entity_counts_df)) == {"leads": 3, "companies": 1}
    assert spark.read.parquet(f"{out}/loads/*/quarantine-*").first().cells == ["5", "6"]


def test_landing_files_are_loaded_by_entity_folder(strict_spark, tmp_path, out):
    endpoint = RecordingEndpoint(tmp_path)
    landing_dir = tmp_path / "landing"
    for entity, csv_text in (("leads", "\ufeffn\r\n1\r\n2"), ("companies", "n\n3")):
        (landing_dir / entity).mkdir(parents=True)
        (landing_dir / entity / "export [1] 5%.csv").write_bytes(csv_text.encode())
        files_df = watch_folder(strict_spark, str(landing_dir))
        run_available_batches(
            file_streams.load_arriving_files(files_df, endpoint, [""], out)
        )
    assert endpoint.batches("n") == [["1", "2"], ["3"]]
    assert [call["entity"] for call in endpoint.calls()] == ["leads", "companies"]


def test_late_arriving_export_does_not_overwrite_newer_record(spark, inbox, out):
    leads = inbox("lead_client")
    columns = "file_pos exported_at crm_client_id"
    for row in [(1, datetime(2025, 10, 2), "a"), (2, datetime(2025, 9, 1), "a")]:
        leads.put(columns, row, (row[0] + 10, row[1], "NULL"))
        run_available_batches(
            lead_streams.keep_leads_current(leads.stream, ["NULL"], out)
        )
    [lead] = lead_streams.lead_target_table(spark, out).read().collect()
    assert (lead.file_pos, lead.n_rows_seen, lead.first_exported_at) == (
        1,
        2,
        datetime(2025, 9, 1),
    )
    quarantine_df = VersionedTable(spark, f"{out}/quarantine").read()
    assert sorted(collect_rows(quarantine_df.select("file_pos"))) == [(11,), (12,)]


@pytest.mark.parametrize("purge_every", [1, 50])
def test_note_is_released_once_and_only_after_its_lead_arrives(
    spark, inbox, out, purge_every
):
    notes = inbox("lead_history")
    leads = inbox("lead_client")
    resolved_table = lead_streams.settled_notes_table(spark, out)

    def run_and_collect_changes() -> list[tuple]:
        run_available_batches(
            lead_streams.hold_orphan_notes(
                notes.stream, leads.stream, [""], out, purge_every
            )
        )
        changes_df = resolved_table.changes(resolved_table.latest_version())
        return sorted(collect_rows(changes_df.select("file_pos", "note_state")))

    notes.put("file_pos crm_lead_id", (1, "a"), (2, "b"), (3, ""))
    assert run_and_collect_changes() == [(3, "rejected")]
    leads.put("crm_client_id", ("a",), ("a",), ("B",))
    assert run_and_collect_changes() == [(1, "released")]
    leads.put("crm_client_id", ("a",))
    notes.put("file_pos crm_lead_id", (4, "a"))
    assert run_and_collect_changes() == [(4, "released")]
    assert collect_rows(
        lead_streams.read_pending_notes(spark, out).select("file_pos")
    ) == [(2,)]
    leads.put("crm_client_id", ("b",))
    assert run_and_collect_changes() == [(2, "released")]


def test_state_rows_read_per_micro_batch_stay_bounded(spark, inbox, out, monkeypatch):
    notes = inbox("lead_history")
    leads = inbox("lead_client")
    calls = inbox("call_log")
    original_read, rows_read = VersionedTable.read, []

    def counting_read(table, version=None):
        df = original_read(table, version)
        rows_read[-1] += df.count()
        return df

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "read", counting_read)
        for n in range(7):
            rows_read.append(0)
            notes.put("file_pos crm_lead_id", (n, f"lead {n + 1}"))
            leads.put("crm_client_id", (f"lead {n}",))
            attempts = (2 * n, n, None, 1, "x"), (2 * n + 1, n + 1, "timed out", 1, "x")
            calls.put("call_id batch_no fault run_id entity", *attempts)
            run_available_batches(
                lead_streams.hold_orphan_notes(
                    notes.stream, leads.stream, [""], f"{out}/a", 2
                )
            )
            run_available_batches(call_streams.track_runs(calls.stream, f"{out}/b"))
    assert rows_read[5:] == rows_read[3:5]
    assert lead_streams.settled_notes_table(spark, f"{out}/a").read().count() == 6


def test_run_state_transitions_from_stopped_to_gaps_to_clean(spark, inbox, out):
    calls = inbox("call_log")

    def ingest_and_get_state(*rows: tuple) -> tuple:
        calls.put(
            "call_id batch_no first_pos fault run_id entity",
            *((*r, 1, "x") for r in rows),
        )
        run_available_batches(call_streams.track_runs(calls.stream, out))
        [run] = call_streams.run_table(spark, out).read().collect()
        return run.run_state, run.resume_pos, run.n_calls

    assert ingest_and_get_state((1, 0, 10, None), (2, 1, 20, "timed out")) == (
        "stopped",
        20,
        2,
    )
    assert ingest_and_get_state((2, 1, 20, "timed out"), (4, 2, 30, None)) == (
        "gaps",
        20,
        3,
    )
    assert ingest_and_get_state((3, 1, 20, None)) == ("clean", None, 4)


def test_changes_include_only_proposals_with_new_lines(spark, inbox, out):
    lines = inbox("proposal_line")
    table = line_streams.proposal_table(spark, out)
    for rows in ([(5, "a", "x"), (6, "b", "y")], [(1, " a", None)]):
        lines.put("file_pos crm_proposal_id catalog_code", *rows)
        run_available_batches(line_streams.track_proposals(lines.stream, out))
    assert collect_rows(table.changes(1)) == [("a", 2, 1, 5, "", "x")]
    assert table.read().count() == 2


@pytest.mark.parametrize("failing_table", ["open_batches", "runs"])
def test_partially_committed_micro_batch_is_counted_once(
    spark, inbox, out, monkeypatch, failing_table
):
    calls = inbox("call_log")
    original_write = storage.write_note
    calls.put(
        "call_id batch_no first_pos run_id entity",
        (1, 0, 10, 1, "x"),
        (2, 1, 20, 1, "x"),
    )

    def write_and_fail(session, path, marker):
        original_write(session, path, marker)
        if f"/{failing_table}/" in path:
            raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "write_note", write_and_fail)
        run_available_batches(call_streams.track_runs(calls.stream, out))
    calls.put(
        "call_id batch_no first_pos run_id entity",
        (2, 1, 20, 1, "x"),
        (3, 1, 20, 1, "x"),
    )
    run_available_batches(call_streams.track_runs(calls.stream, out))

    [run] = call_streams.run_table(spark, out).read().collect()
    assert (run.n_calls, run.n_batches) == (3, 2)


def test_replay_runs_three_micro_batches_and_is_idempotent(spark, generated_dir, out):
    for _ in range(2):
        proposals_df = line_streams.stream_proposal_groups(spark, generated_dir, out)
        assert sum(proposal.n_lines for proposal in proposals_df.collect()) == 8000
        assert line_streams.proposal_table(spark, out).latest_version() == 2
