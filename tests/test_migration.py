"""Tests for the migration entry point, the CLI and the XML-RPC endpoint."""

import json
import re
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace
from xmlrpc import client

import pytest

from rowferry import cli
from rowferry.operators.loading import LoadStopped
from rowferry.plans import rehearsals
from rowferry.plans.exports import export_properties
from rowferry.plans.migration import LOADS, migrate
from rowferry.sinks.endpoint import Call, CallFailedError, LoginRefused
from rowferry.sinks.ledger import read_ledger
from rowferry.sinks.scripted import ScriptedEndpoint, simulate_timeout
from rowferry.sinks.xml_rpc import IMPORT_METHODS, XmlRpcEndpoint
from tests.support import RecordingEndpoint, collect_rows

# Dummy password for tests. The URL and username below are also fake.
PASSWORD = "not-a-real-password"


def test_loads_run_in_dependency_order_and_resume_after_failure(
    spark, generated_dir, tmp_path, out
):
    names = ["load_sale_orders", "load_lead_persons", "load_lead_clients"]
    timeout_check = simulate_timeout(
        lambda call: call.entity == "lead_persons" and call.batch_id == 5
    )
    with pytest.raises(LoadStopped):
        failing_endpoint = RecordingEndpoint(
            tmp_path, ScriptedEndpoint(checks=[timeout_check])
        )
        migrate(spark, generated_dir, out, failing_endpoint, names)

    endpoint = RecordingEndpoint(tmp_path)
    summary_df = migrate(spark, generated_dir, out, endpoint, names)

    entities = [call["entity"] for call in endpoint.calls()]
    assert entities == ["leads"] * 12 + ["lead_persons"] * 13 + ["sale_orders"] * 12
    assert collect_rows(summary_df) == [
        (1, "load_lead_clients", 1, 1200, 12, 1200, 0),
        (2, "load_lead_persons", 2, 1200, 12, 1200, 0),
        (3, "load_sale_orders", 2, 1200, 12, 1200, 0),
    ]


@pytest.mark.parametrize(
    ("names", "settings"),
    [
        (["load_companies", "load_unicorns"], {}),
        (["load_companies", "load_addresses"], {"load_addresses": {"colour": "red"}}),
    ],
)
def test_unknown_loads_and_settings_are_rejected_before_sending(
    spark, generated_dir, tmp_path, out, names, settings
):
    endpoint = RecordingEndpoint(tmp_path)
    with pytest.raises(ValueError):
        migrate(spark, generated_dir, out, endpoint, names, settings)
    assert not endpoint.calls()


def test_migration_runs_from_csv_without_data_dir(spark, tmp_path, out):
    contacts_path = tmp_path / "contacts.csv"
    endpoint = RecordingEndpoint(tmp_path)
    contacts_path.write_text(
        "Name,Primary Contact Relationship\na,NULL\nb,Primary\nN/A,Billing\n"
    )
    with pytest.raises(ValueError, match="csv_path or a data_dir"):
        migrate(spark, None, out, endpoint, ["load_lead_persons"])
    settings = {"load_lead_persons": {"csv_path": str(contacts_path)}}
    migrate(spark, None, out, endpoint, list(settings), settings)
    assert endpoint.batches("Name") == [["", "b", "a"]]
    settings["load_lead_persons"]["csv_path"] = str(tmp_path / "newer.csv")
    with pytest.raises(ValueError, match="contacts.csv.*new folder"):
        migrate(spark, None, out, endpoint, list(settings), settings)


def test_property_load_sends_same_records_from_csv_and_tables(
    spark, generated_dir, tmp_path_factory, out
):
    export_properties(spark, generated_dir, out)
    payloads = []
    for source_settings in ({}, {"csv_path": out}):
        endpoint = RecordingEndpoint(tmp_path_factory.mktemp("calls"))
        rehearsals.load_properties(
            spark, generated_dir, endpoint=endpoint, **source_settings
        )
        payloads.append(
            {call["batch_id"]: call["records"] for call in endpoint.calls()}
        )
    assert payloads[0] == payloads[1]
    headers = list(payloads[0][0][0])
    assert (len(headers), headers[0]) == (82, "CRM Client Id")
    assert {"Notes", "Notes.1", "TV Models", "TV Models.1"} < set(headers)


def test_order_line_load_uses_csv_headers(spark, generated_dir, tmp_path):
    lines_path = tmp_path / "lines.csv"
    lines_path.write_text("CRM Proposal ID,Note\nB, NULL\n,x\nB,NULL\n")
    loaded_df = rehearsals.load_sale_order_lines(
        spark, generated_dir, csv_path=str(lines_path)
    )
    assert sorted(
        collect_rows(loaded_df.select("batch_pos", "record_no", "cells", "error"))
    ) == [
        (0, 0, ["B", "NULL"], None),
        (1, 2, ["B", "NULL"], None),
        (2, 1, ["", "x"], "missing proposal"),
    ]


def test_cli_lists_and_runs_jobs(spark, generated_dir, out, capsys):
    assert cli.main(["list"]) == 0
    assert "stream_run_state" in capsys.readouterr().out
    args = [
        "run",
        "approx_heavy_parents",
        generated_dir,
        "min_share=0.09",
        "--result",
        out,
    ]
    assert cli.main(args) == 0
    assert collect_rows(spark.read.parquet(out).select("table_name")) == [
        ("proposal_line",)
    ]


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^### (\w+)$", job_docs, re.MULTILINE)) == cli.jobs().keys()


def test_cli_runs_migration_from_config_file(
    spark, generated_dir, tmp_path, out, capsys
):
    config = {
        "data_dir": generated_dir,
        "out_dir": out,
        "loads": {"load_addresses": {"stop": 77}},
    }
    config_path = tmp_path / "migration.json"
    no_password_endpoint = {
        "url": "https://erp.example",
        "database": "d",
        "user": "u",
        "password_variable": "-",
    }
    config_path.write_text(json.dumps({**config, "endpoint": no_password_endpoint}))
    assert cli.main(["migrate", str(config_path)]) == 1
    scripted_endpoint = {"class": "rowferry.sinks.scripted:ScriptedEndpoint"}
    config_path.write_text(json.dumps({**config, "endpoint": scripted_endpoint}))
    assert cli.main(["migrate", str(config_path)]) == 0
    assert "|77 " in capsys.readouterr().out


def test_cli_watch_loads_only_new_files(spark, tmp_path, out):
    scripted_endpoint = {"class": "rowferry.sinks.scripted:ScriptedEndpoint"}
    config_path = tmp_path / "watch.json"
    landing_dir = tmp_path / "landing"
    config_path.write_text(json.dumps({"out_dir": out, "endpoint": scripted_endpoint}))
    (landing_dir / "leads").mkdir(parents=True)
    (landing_dir / "leads" / "a.csv").write_text("CRM Client Id\n1\n2\n")
    for _ in range(2):
        assert cli.main(["watch", str(config_path), str(landing_dir), "--once"]) == 0
    assert (
        collect_rows(read_ledger(spark, out).select("entity", "status"))
        == [("leads", "created")] * 2
    )


class LoopbackTransport(client.Transport):
    """A transport that parses request XML as a server would and responds in-process."""

    def request(self, host, handler, request_body, verbose=False):
        payload = (
            request_body if isinstance(request_body, bytes) else b"".join(request_body)
        )
        assert len(payload) == len(request_body)
        params, method = client.loads(payload)
        if (handler, method) == ("/xmlrpc/2/common", "authenticate"):
            return (params[2] == PASSWORD and 7,)
        _, user_id, password, model, action, [records] = params
        if not records:
            raise client.Fault(1, f"nothing to import for {password}")
        return (
            [{"status": f"{user_id} {model} {action} {r['Name']}"} for r in records],
        )


@dataclass(frozen=True)
class LoopbackEndpoint(XmlRpcEndpoint):
    def transport(self):
        return LoopbackTransport()


@pytest.fixture
def erp(monkeypatch):
    monkeypatch.setenv("ROWFERRY_PASSWORD", PASSWORD)
    return LoopbackEndpoint("https://erp.example/", "staging", "importer")


def test_each_entity_is_routed_to_its_import_method(erp):
    assert {load.entity for load in LOADS.values()} == IMPORT_METHODS.keys()
    replies = erp.connect()(
        Call("companies", 0, 1, "key", ({"Name": "A"}, {"Name": False}))
    )
    assert [reply["status"] for reply in replies] == [
        "7 res.partner import_bulk_companies A",
        "7 res.partner import_bulk_companies False",
    ]


def test_large_request_is_written_to_socket_in_chunks(erp, monkeypatch):
    records = [{"Name": f"<é{n}>", "Fax": None} for n in range(5000)]
    writes = []
    send = erp.connect()

    def send_to_fake_socket(transport, host, handler, body):
        transport.make_connection(host).sock = SimpleNamespace(sendall=writes.append)
        transport.send_request(host, handler, body, False)
        return ([],)

    monkeypatch.setattr(LoopbackTransport, "request", send_to_fake_socket)
    send(Call("companies", 0, 1, "key", records))
    headers, body = b"".join(writes).split(b"\r\n\r\n", 1)
    assert f"Content-Length: {len(body)}" in headers.decode()
    assert client.loads(body)[0][-1] == [records]
    assert max(map(len, writes)) < len(body) / 40


def test_password_is_redacted_from_errors(erp):
    with pytest.raises(CallFailedError) as exc_info:
        erp.connect()(Call("companies", 0, 1, "key", []))
    assert PASSWORD not in f"{exc_info.value} {erp}"


def test_wrong_password_raises_authentication_error(erp, monkeypatch):
    monkeypatch.setenv("ROWFERRY_PASSWORD", "wrong")
    with pytest.raises(LoginRefused):
        erp.connect()


def test_connections_use_configured_timeout():
    transport = XmlRpcEndpoint(
        "https://erp.example", "staging", "importer", timeout=9
    ).transport()
    assert transport.make_connection("erp.example").timeout == 9
