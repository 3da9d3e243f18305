"""Test that table and CSV loads both send records keyed by the target's display headers."""

import pytest

from rowferry.operators.loading import LoadStopped
from rowferry.plans import headed_loads
from rowferry.plans.migration import MigrationStep, migrate
from rowferry.sinks.csv_files import write_csv
from rowferry.sinks.scripted import (
    FieldCheckingEndpoint,
    ScriptedEndpoint,
    simulate_timeout,
)
from rowferry.sources.crm import CrmSource
from tests.support import RecordingEndpoint, read_csv_output


def records_by_batch(endpoint: RecordingEndpoint) -> dict[int, list[dict]]:
    return {call["batch_id"]: call["records"] for call in endpoint.calls()}


@pytest.mark.parametrize("name", ["load_lead_clients", "load_sale_order_lines"])
def test_table_and_csv_sources_send_identical_records(
    spark, generated_dir, tmp_path_factory, name
):
    step = MigrationStep.of(CrmSource(spark, generated_dir), name)
    work_dir = tmp_path_factory.mktemp("load")
    extract = step.extract().with_headers(step.load.headers)
    write_csv(extract.to_table(), f"{work_dir}/csv")
    validating_endpoint = FieldCheckingEndpoint({step.load.entity: extract.layout})
    sent = []
    for source_options in (
        {},
        {"csv_path": f"{work_dir}/csv", "headers": step.load.headers},
    ):
        endpoint = RecordingEndpoint(
            tmp_path_factory.mktemp("calls"), validating_endpoint
        )
        out = f"{work_dir}/{len(sent)}"
        summary = migrate(
            spark, generated_dir, out, endpoint, [name], {name: source_options}
        ).first()
        assert summary.n_created > 0.9 * summary.n_records
        sent.append(records_by_batch(endpoint))
    assert sent[0] == sent[1]
    assert list(sent[0][0][0])[0] in ("CRM Client Id", "CRM Line ID")


@pytest.mark.parametrize(
    ("job", "name", "width"),
    [
        (headed_loads.migrate_prospects, "load_lead_clients", 35),
        (headed_loads.migrate_prospect_contacts, "load_lead_persons", 19),
    ],
    ids=["leads", "contacts"],
)
def test_full_extract_load_resumes_after_failure_and_matches_csv_load(
    spark, generated_dir, tmp_path_factory, out, job, name, width
):
    direct_endpoint, csv_endpoint = (
        RecordingEndpoint(tmp_path_factory.mktemp("calls")) for _ in range(2)
    )
    failing_endpoint = ScriptedEndpoint(
        checks=[simulate_timeout(lambda call: call.batch_id == 1)]
    )
    with pytest.raises(LoadStopped):
        job(
            spark,
            generated_dir,
            out,
            RecordingEndpoint(direct_endpoint.folder, failing_endpoint),
        )
    n_sent = (
        job(spark, generated_dir, out, direct_endpoint)
        .filter("status = 'created'")
        .count()
    )

    header, *records = read_csv_output(f"{out}/extract-1")
    assert (len(header), len(records)) == (width, n_sent)
    settings = {name: {"csv_path": f"{out}/extract-1"}}
    migrate(spark, generated_dir, f"{out}/again", csv_endpoint, [name], settings)
    assert records_by_batch(csv_endpoint) == records_by_batch(direct_endpoint)


def test_missing_header_mapping_fails_before_sending(
    spark, generated_dir, tmp_path, out
):
    endpoint = RecordingEndpoint(tmp_path)
    partial_headers = {"note": "Note"}
    with pytest.raises(ValueError, match="no header is given for crm_history_id"):
        layouts = {"lead_history": partial_headers}
        headed_loads.migrate_tables_by_header(
            spark, generated_dir, out, endpoint, layouts
        )
    with pytest.raises(ValueError, match="no header is given for crm_history_id"):
        settings = {"load_lead_history": {"headers": partial_headers}}
        migrate(spark, generated_dir, out, endpoint, list(settings), settings)
    assert not endpoint.calls()


def test_totals_query_plan_has_no_join(spark, empty_dir):
    totals_df = headed_loads.migrate_tables_by_header(spark, empty_dir)
    assert "Join" not in totals_df._jdf.queryExecution().optimizedPlan().toString()
