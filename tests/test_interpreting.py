"""Tests for free-text parsing, column matching and import rules. All rows are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal
from ipaddress import ip_interface

import pyarrow.parquet as pq
import pytest

from rowferry.operators.importing import ImportRule, validate_records, import_records
from rowferry.plans.exports import company_rows, property_extract
from rowferry.plans.layout_changes import match_renamed_columns
from rowferry.plans.network_notes import (
    parse_network_records,
    parse_network_notes,
    parse_network_sheets,
)
from rowferry.plans.target_tables import apply_target_import_rules
from rowferry.sources.crm import CrmSource
from rowferry.sources.csv_files import parse_csv
from rowferry.sources.extract import Extract
from tests.support import assert_scalable_plan, collect_rows


def test_parses_network_fields_into_devices_addresses_and_providers(spark):
    fields = [
        "switch: roof\r\nand attic\r\nmodem: rack B: top; spare router\nhub\nsee binder;",
        "WAN 192.0.2.8/29 gw 192.0.2.9.\n192.0.2.256\nDHCP;192.0.2.1/33;subnet:255.255.255.248\r"
        "Mask: 255.0.255.0; 2001:DB8::a:1f/64;DNS:2001:db8::1;2001:db8::1::2",
        "Example Telecom (fibre), ask for Sam\naccount: 42;ISP : Other Net;Support: 555-0100\n"
        "call before noon;ISP:",
    ]
    clients_df = spark.createDataFrame(
        [("a", *fields), ("b", " ", "N/A", None)],
        "client_id string, device_locations string, ip_info string, isp_info string",
    )
    records_df = parse_network_records(clients_df).orderBy(
        "source_column", "entry_no", "item_no"
    )
    assert [tuple(filter(None, row[4:-2])) for row in collect_rows(records_df)] == [
        ("device", "switch", "roof and attic"),
        ("device", "modem", "rack B: top"),
        ("device", "spare router"),
        ("device", "hub"),
        ("unparsed",),
        ("address", "192.0.2.8", 29),
        ("address", "192.0.2.9"),
        *[("unparsed",)] * 3,
        ("netmask", "255.255.255.248", 29),
        ("unparsed",),
        ("address", "2001:db8::a:1f", 64),
        ("address", "2001:db8::1"),
        ("unparsed",),
        ("provider", "Example Telecom"),
        ("account", "42"),
        ("provider", "Other Net"),
        ("support_phone", "555-0100"),
        *[("unparsed",)] * 2,
    ]


def test_sheet_address_detection_matches_python_ipaddress(spark, generated_dir):
    def is_valid_ip(text: str) -> bool:
        try:
            return bool(ip_interface(text.strip()))
        except ValueError:
            return False

    entries_df = parse_network_sheets(spark, generated_dir).filter(
        "source_column = 'ip_info'"
    )
    kinds = {
        (
            is_valid_ip(row.entry.split(":", 1)[1] if row.label else row.entry),
            row.record_kind,
        )
        for row in entries_df.filter("entry NOT LIKE '%255.%'").collect()
    }
    assert kinds == {(True, "address"), (False, "unparsed")}


def test_every_populated_network_field_yields_parsed_record(spark, generated_dir):
    fields = ("device_locations", "ip_info", "isp_info")
    clients_df = (
        CrmSource(spark, generated_dir).table("crm_client").select("client_id", *fields)
    )
    populated_fields = {
        (client.client_id, field)
        for client in clients_df.collect()
        for field in fields
        if client[field] not in (None, "", " ", "N/A")
    }
    records_df = parse_network_notes(spark, generated_dir).filter(
        "record_kind <> 'unparsed'"
    )
    assert (
        set(collect_rows(records_df.select("client_id", "source_column")))
        == populated_fields
    )


def test_matches_lead_columns_to_file_headers(spark, generated_dir):
    result_df = match_renamed_columns(spark, generated_dir)
    assert_scalable_plan(result_df)
    matches = result_df.filter("new_layout = 'lead_client'").collect()
    header_overrides = {
        "lead_status": "Status",
        "state_code": "State",
        "sub_brand": "Sub-brand",
        "found_by": "Lead Generator",
        "found_by_id": "Lead Generator.1",
    }

    def is_correct_match(match) -> bool:
        expected = header_overrides.get(
            match.new_column, match.new_column.replace("_", " ")
        )
        return (match.old_column or "").lower() == expected.lower()

    assert len(matches) == 33
    assert sum(map(is_correct_match, matches)) >= 31
    contacts_df = result_df.filter("new_layout = 'lead_person'").select(
        "entity", "verdict"
    )
    assert set(collect_rows(contacts_df)) == {
        ("lead_persons", "alike"),
        ("lead_persons", "unrelated"),
    }


def test_classifies_columns_as_same_renamed_reworked_or_new(spark, make_tables):
    kinds = ["Inn", "Motel", "Spa", "Marina"]
    old_csv = "Id,Town,Kind\n" + "\n".join(
        f"{n},town {n},{kinds[n % 4]}" for n in range(40)
    )
    new_csv = "Id,Kind,New Kind,City,Mail\n" + "\n".join(
        f"{n},{kinds[n % 4]},{kinds[n % 3]},TOWN {n},{n}@x.example" for n in range(40)
    )
    files = [
        {"file_id": n, "entity": "sites", "exported_at": n, "csv_text": text}
        for n, text in enumerate([old_csv, new_csv])
    ]
    data_dir = make_tables(extract_file=files)
    matches_df = match_renamed_columns(spark, data_dir).filter("entity = 'sites'")
    assert sorted(
        collect_rows(matches_df.select("new_column", "verdict", "old_column"))
    ) == [
        ("City", "renamed", "Town"),
        ("Id", "same", "Id"),
        ("Kind", "same", "Kind"),
        ("Mail", "new", None),
        ("New Kind", "reworked", "Kind"),
    ]


def check_csv_records(spark, rule: ImportRule, *csv_texts: str):
    files_df = spark.createDataFrame(
        enumerate(csv_texts), "file_id bigint, csv_text string"
    )
    return validate_records(
        Extract.from_records(parse_csv(files_df)), rule, ["", "NULL"]
    )


def test_import_upserts_applies_defaults_and_quarantines_invalid_records(spark, out):
    owners = [
        check_csv_records(spark, ImportRule(1, "owners", ["Key"]), "Key\nP\np"),
        check_csv_records(spark, ImportRule(3, "late owners", ["Key"]), "Key\nlate"),
    ]
    parents = {"owners": import_records(owners, {}, f"{out}/owners")}
    rule = ImportRule(
        2,
        "hotels",
        ["Key"],
        ["Name"],
        {"Rooms": "1"},
        "Owner",
        ["owners"],
        {"Rooms": "integer"},
    )
    expected_by_line = {
        "a,Inn,p,5": (["A"], "created", False, ["a", "Inn", "p", "5"]),
        " a ,Inn,, NULL ": (["A"], "updated", True, ["a", "Inn", None, "1"]),
        "a,Inn,stranger,many": (["A"], "bad value", False, None),
        "b,,p,many": (["B"], "missing field", False, None),
        "b,Inn,late,2": (["B"], "parent not found", False, None),
        ",,p,3": ([None], "missing key", False, None),
        "é,Inn,p,120.0": (["é"], "created", True, ["é", "Inn", "p", "120"]),
    }
    files = (
        "\n".join(["Key,Name,Owner,Rooms", *expected_by_line]),
        "Name,Key\ntoo,long,really\nHut,d",
    )
    hotels = import_records(
        [check_csv_records(spark, rule, *files)], parents, f"{out}/hotels"
    )

    results = [row[2:] for row in sorted(collect_rows(hotels.results))]
    assert results == [
        *expected_by_line.values(),
        (["D"], "created", True, ["Hut", "d"]),
    ]
    stored_rows = sorted(
        collect_rows(hotels.table.select("Key", "parent_key", "Rooms"))
    )
    assert stored_rows == [("a", None, 1), ("d", None, 1), ("é", "P", 120)]
    quarantine_df = spark.read.parquet(f"{out}/hotels/quarantine")
    assert quarantine_df.count() == 5
    invalid_row = (
        quarantine_df.filter("reason = 'bad value'")
        .select("source", "position", "cells")
        .first()
    )
    assert invalid_row == (
        "hotels",
        '{"file_id":0,"record_no":2}',
        ["a", "Inn", "stranger", "many"],
    )


def test_import_casts_fields_and_never_updates_keyless_records(spark, out):
    types = {"Cost": "decimal", "Paid?": "boolean", "Due": "date"}
    text = (
        "Cost,Paid?,Due,Note,Note\n"
        + "-1.5,tRUE,2/29/2024,x,y\n" * 2
        + "0.12345,,,,\n,yes,,,"
    )
    fees = import_records(
        [check_csv_records(spark, ImportRule(1, "fees", field_types=types), text)],
        {},
        out,
    )
    outcomes = [row[3] for row in sorted(collect_rows(fees.results))]
    assert outcomes == ["created"] * 2 + ["bad value"] * 2
    assert fees.table.dtypes[2::4] == [("Cost", "decimal(19,4)"), ("Note.1", "string")]
    expected_row = ([], None, Decimal("-1.5"), True, date(2024, 2, 29), "x", "y")
    assert collect_rows(fees.table) == [expected_row, expected_row]
    with pytest.raises(ValueError, match="no field type money"):
        ImportRule(1, "fees", field_types={"Cost": "money"})


def shuffled_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_import_shuffles_keys_but_not_cell_values(strict_spark, out):
    owners = [
        check_csv_records(strict_spark, ImportRule(1, "owners", ["Key"]), "Key\n0\n1")
    ]
    parents = {"owners": import_records(owners, {}, f"{out}/owners")}
    note_expr = "array_join(transform(sequence(1, 64), n -> sha2(concat(id, ' ', n), 256)), '') Note"
    source_df = strict_spark.range(1000).selectExpr(
        "-id pos", "id % 600 Key", "id % 3 Owner", note_expr
    )
    rule = ImportRule(
        2, "notes", ["Key"], parent_header="Owner", parent_entities=["owners"]
    )

    bytes_before = shuffled_bytes(strict_spark)
    notes = validate_records(Extract.from_table(source_df, ["pos"]), rule, [""])
    results = sorted(
        collect_rows(import_records([notes], parents, f"{out}/notes").results)
    )
    assert shuffled_bytes(strict_spark) - bytes_before < 1000 * 64 * 64 / 10

    def build_expected_row(n: int) -> tuple:
        upsert_result = ("created" if n >= 400 else "updated", n < 600)
        return (
            999 - n,
            [str(n % 600)],
            *(("parent not found", False) if n % 3 == 2 else upsert_result),
        )

    assert [row[1:5] for row in results] == [
        build_expected_row(n) for n in reversed(range(1000))
    ]


def test_orphan_record_is_quarantined_with_raw_values(spark, out):
    owners = [check_csv_records(spark, ImportRule(1, "owners", ["Key"]), "Key\np")]
    parents = {"owners": import_records(owners, {}, f"{out}/owners")}
    defaults = {"Town": "here", "Kind": "inn"}
    types = {"Rooms": "integer"}
    rule = ImportRule(2, "hotels", ["Key"], [], defaults, "Owner", ["owners"], types)
    hotels = check_csv_records(
        spark, rule, "Key,Owner,Rooms,Name,Town\n a ,stranger,12.0,NULL"
    )
    import_records([hotels], parents, f"{out}/hotels")
    orphan = (
        spark.read.parquet(f"{out}/hotels/quarantine").select("reason", "cells").first()
    )
    assert orphan == ("parent not found", [" a ", "stranger", "12.0", "NULL", None])


@pytest.mark.parametrize("tables", ["generated_dir", "awkward_dir", "empty_dir"])
def test_target_and_quarantine_account_for_all_records_and_columns(
    request, spark, out, tables
):
    data_dir = request.getfixturevalue(tables)
    crm = CrmSource(spark, data_dir)
    result_df = apply_target_import_rules(spark, data_dir, out)
    result_counts = Counter(
        collect_rows(
            result_df.select("entity", result_df.cells.isNotNull(), "is_current")
        )
    )
    rules = crm.table("import_rule").collect()
    targets = {
        r.entity: pq.read_table(f"{out}/{r.entity}/table").to_pydict() for r in rules
    }
    source_counts = Counter(
        dict(collect_rows(crm.file_records().groupBy("entity").count()))
    )
    source_counts["export_companies"] = company_rows(crm).count()
    source_counts["export_properties"] = property_extract(crm).rows.count()

    input_counts = Counter()
    for rule in rules:
        name, table = rule.source_name, targets[rule.entity]
        is_table = rule.source_kind == "table"
        input_counts[rule.entity] += (
            crm.table(name).count() if is_table else source_counts[name]
        )
        keys = [tuple(key) for key in table["record_key"] if key]
        assert len(set(keys)) == len(keys)
        parent_keys = {
            key
            for parent in rule.parent_entities
            for [key] in targets[parent]["record_key"]
        }
        assert set(table["parent_key"]) <= {None, *parent_keys}
    assert len(targets) == 12
    for entity, table in targets.items():
        n_current = result_counts[entity, True, True]
        n_replaced = result_counts[entity, True, False]
        n_quarantined = pq.read_table(f"{out}/{entity}/quarantine").num_rows
        assert (
            len(table["record_key"])
            == n_current
            == input_counts[entity] - n_replaced - n_quarantined
        )
    for entity, n_columns in {
        "properties": 82,
        "lead_clients": 33,
        "lead_persons": 19,
    }.items():
        assert len(targets[entity].keys() - {"record_key", "parent_key"}) >= n_columns
    assert "Note" in targets["sale_order_lines"]
