"""Small source tables filled with edge cases that still satisfy their key constraints.

All data is synthetic, including the deliberately corrupted text. Each join key is skewed, with one
value accounting for about a third of the rows.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pyarrow as pa

TABLE_NAMES = (
    """crm_client crm_address crm_person crm_type migration_rule lead_client lead_person
    lead_history proposal proposal_line extract_file call_log""".split()
)

MISSING_VALUES = [None, "", "NULL", "N/A"]
TEXTS = [
    *MISSING_VALUES,
    *(
        " ",
        "NULL ",
        "\xa0",
        "\u2003x\t",
        "\u200b",
        "plain",
        "Zo\xeb",
        "\U0001f4de",
        "\uffff",
    ),
    *('19" rack', '"', "a,b", "one\r\ntwo", "end\r", "\n", "back\\", "#hash", "\x7f"),
    *("01234", "120.0", "120.0\n", "1.23456E+09", "true"),
]
CONTROL_CHAR_TEXTS = ["a\x00b", "\x1f", "NU\x0bLL"]
NUMBERS = [
    *MISSING_VALUES,
    *"0 7 007 -3 120.0 120.00 1.5 2.25 1.234 1e3 .5 9999999999".split(),
]
NUMBERS += [" 4 ", "5\n"]
DATES = [
    *MISSING_VALUES,
    *"2/29/2024 2/29/2023 02-03-2020 2-3-2020 2021-12-31 13/1/2020 0/5/2020 1/1/1600".split(),
    *("12/31/1599", "1/1/20", "1/1/2020 ", "1/1/2020\n", "2020-1-5", "soon"),
]
TYPES = [
    None,
    "",
    "Hotel",
    "hotel ",
    " Hotel",
    "Agent",
    "INDIVIDUAL ",
    "Individual",
    "Other",
]
TYPES += ["managing company ", "Managing Company", "Kiosk", "Inn"]
COUNTRIES = [None, "", " ", "USA", "usa ", " US", "U.S.A.", "Untied States"]
COUNTRIES += ["Brazil", "NLD", "NL D"]
ROLES = [
    *MISSING_VALUES,
    " ",
    "Primary",
    "primary",
    "Billing,Primary",
    "\U0001f4de",
    "\uffff",
]
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 9, 30, 23, 59, 59, 999_999),
    datetime(2025, 10, 1),
    datetime(2025, 11, 2, 1, 15),
]
VALUES_BY_TYPE = {
    pa.int32(): [None, None, 0, 0, 0, 0, 1, 2],
    pa.int64(): [None, *range(len(TYPES) + 1)],
    pa.bool_(): [None, True, False],
    pa.float64(): [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -0.0,
        1e7,
        1.5e-4,
        0.1 + 0.2,
    ],
    pa.decimal128(19, 4): [None, Decimal("0"), Decimal("1.1"), Decimal("-0.0001")],
    pa.date32(): [None, date(1969, 12, 31)],
    pa.timestamp("us"): [None, *TIMESTAMPS],
}
RULES = {
    "null_token": [("", None), ("NULL", None), ("N/A", None), ("NULL", None)],
    "override_id": [("c3 ", None), ("C4", None)],
    "exclude_id": [("c5", None), ("C4", None)],
    "company_type": [("Agent", None), ("Other", None), ("Managing Company", None)],
    "venue_type": [("Hotel", None), ("HOTEL", None), ("Inn", None), ("Agent", None)],
    "type_map": [("Other", "NULL"), ("hotel ", "Inn"), ("Hotel", "Spa"), ("Inn", None)],
    "country_map": [
        ("USA", "United States"),
        ("Brazil ", "Brazil"),
        ("NLD", None),
        ("usa", "X"),
    ],
    "export_header": [("tv_notes", "Notes"), ("cast_notes", "Notes"), ("fax", None)],
}
LAYOUTS = {
    "companies": [
        "CRM Client Id,Company Name,Missed Items,Import Status",
        "CRM Client Id,Notes",
    ],
    "opportunities": ["CRM Opportunity ID,Import Status,Stage", "CRM Opportunity ID"],
    "site_surveys": [
        "CRM Survey ID,Notes,Notes,Notes.1,Notes",
        "CRM Survey ID,, notes,",
    ],
    "lead_services": ["CRM Lead ID,Service", "Service,CRM Lead ID,Comment"],
    "order_lines": [
        "CRM Proposal ID,Quantity,Note,Quantity",
        "Section,Unit Price,note",
    ],
    "leads": [
        "CRM Client Id,A,B,b",
        "B,CRM Client Id,Import Status",
        "A,C",
        "CRM Client Id,A,A",
    ],
}


def generate_edge_case_rows(
    schemas: dict[str, pa.Schema], seed: int = 7
) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)

    def make_id_pool(prefix: str, count: int) -> list[str | None]:
        """Return mostly valid ids, plus a hot key and some missing, malformed and unknown ids."""
        invalid_ids = [
            f"{prefix.lower()}1",
            f" {prefix}2\xa0",
            f"{prefix}-none",
            " ",
            *MISSING_VALUES,
        ]
        return (
            [f"{prefix}{n}" for n in range(count)]
            + [f"{prefix}0"] * (count // 2 + 4)
            + invalid_ids
        )

    def make_rows(table_name: str, keys: list, **pools: list) -> list[dict]:
        key_field, *value_fields = schemas[table_name]
        choices = {
            f.name: pools.get(f.name) or VALUES_BY_TYPE.get(f.type, TEXTS)
            for f in value_fields
        }
        rows = [
            {key_field.name: k, **{n: rng.choice(c) for n, c in choices.items()}}
            for k in keys
        ]
        return rng.sample(rows, len(rows))

    def make_positions(count: int) -> list[int]:
        return [-5, 0, 2**62, *rng.sample(range(1, 2**23), count - 3)]

    def make_keys(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{n}" for n in range(count)] + [
            "",
            "NULL",
            "\uffff",
            "\U0001f4de",
        ]

    mostly_valid_texts = TEXTS * 16 + CONTROL_CHAR_TEXTS + ['long "note"\r\n' * 4000]
    similar_names = ["Harbour View Hotel", "harbor-view hotel", "Harbour Vue Hotel"]
    similar_names += ["Short 12", "Shorter12"]
    rows = {
        "crm_client": make_rows(
            "crm_client",
            make_keys("C", 900),
            client_name=TEXTS * 4 + similar_names,
            management_company_id=make_id_pool("C", 900),
            address_id=make_id_pool("A", 200),
            account_manager_id=make_id_pool("P", 20),
            is_prospect=[None, 0, 0, 1, 2],
        ),
        "crm_address": make_rows(
            "crm_address",
            make_keys("A", 2100),
            client_id=make_id_pool("C", 50),
            country=COUNTRIES,
            city=TEXTS + CONTROL_CHAR_TEXTS,
        ),
        "crm_person": make_rows(
            "crm_person",
            make_keys("P", 3100),
            client_id=make_id_pool("C", 200),
            last_name=TEXTS + CONTROL_CHAR_TEXTS,
        ),
        "lead_client": make_rows(
            "lead_client",
            make_positions(410),
            exported_at=TIMESTAMPS,
            crm_client_id=make_id_pool("L", 150),
            company_name=TEXTS + similar_names,
            company_vs_property=[None, "", "Property", "Company", "Unknown"],
            email=[f"{n}@x.example" for n in range(200)]
            + [" 1@X.example", "none@x.example"] * 30,
            phone_number=[f"+1 (555) 010-{n:04}" for n in range(300)] + TEXTS * 10,
            number_of_rooms=NUMBERS,
            estimated_opening_date=DATES,
            created_date=DATES,
            call_back_date=DATES,
        ),
        "lead_person": make_rows(
            "lead_person",
            make_positions(300),
            crm_lead_id=make_id_pool("L", 20),
            crm_person_id=make_id_pool("Q", 60),
            primary_contact_relationship=ROLES,
        ),
        "lead_history": make_rows(
            "lead_history",
            make_positions(301),
            crm_lead_id=make_id_pool("L", 170),
            note=mostly_valid_texts + CONTROL_CHAR_TEXTS * 9,
        ),
        "proposal": make_rows(
            "proposal",
            make_positions(520),
            crm_proposal_id=make_id_pool("O", 600),
            crm_client_id=make_id_pool("C", 30),
            total_amount=NUMBERS,
            notes=mostly_valid_texts,
        ),
        "proposal_line": make_rows(
            "proposal_line",
            make_positions(3300),
            crm_line_id=make_id_pool("N", 2000),
            crm_proposal_id=make_id_pool("O", 700),
            quantity=NUMBERS + ["0", "1"] * 30,
            unit_price=["7", "1.5", "-3"],
        ),
        "crm_type": [
            {
                "lookup_name": lookup,
                "type_id": n,
                "type_name": name,
                "old_type_id": n % 4 or None,
            }
            for lookup in (
                "property_type",
                "client_status",
                "brand",
                "pms",
                "lead_source",
            )
            for n, name in enumerate(TYPES)
        ],
        "migration_rule": [
            {
                "rule_id": 10 * s + n,
                "rule_set": name,
                "from_value": old,
                "to_value": new,
            }
            for s, (name, entries) in enumerate(RULES.items())
            for n, (old, new) in reversed(list(enumerate(entries)))
        ],
        "extract_file": _generate_file_rows(
            rng, make_id_pool("L", 20), mostly_valid_texts + ["Missing"] * 400
        ),
    }
    return {**rows, "call_log": _generate_call_rows(rng, rows)}


def _generate_file_rows(rng: Random, ids: list, texts: list) -> list[dict]:
    contents = []
    for entity, layouts in LAYOUTS.items():
        contents += [(entity, text) for text in ("", "\ufeff", "\r\n\n", layouts[0])]
        for header, n_rows in zip(layouts * 2, (230, 3, 12, 1, 40, 5, 20, 2)):
            line_end = rng.choice(["\n", "\r\n"])
            lines = [rng.choice(["", "\ufeff", "\ufeff" + line_end]) + header]
            for _ in range(n_rows):
                pools = [
                    ids if "CRM" in name else texts for name in header.split(",")
                ] + [texts]
                n_fields = len(pools) + rng.choice([-2, 0] + [-1] * 10)
                line = io.StringIO()
                csv.writer(line).writerow(
                    rng.choice(pool) or "" for pool in pools[:n_fields]
                )
                lines.append(line.getvalue().removesuffix("\r\n"))
            contents.append((entity, line_end.join(lines) + rng.choice(["", line_end])))
    files = [
        (entity, f"{n % 3}.csv", text) for n, (entity, text) in enumerate(contents)
    ]
    return [
        {
            "file_id": 3 * n - 9,
            "entity": entity,
            "file_name": name,
            "exported_at": rng.choice(TIMESTAMPS),
            "csv_text": text,
        }
        for n, (entity, name, text) in enumerate(files + files[4::7])
    ]


def _generate_call_rows(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    statuses = [None, None, "", " ", "created", "created", " updated\n", "skipped"]
    replies = [None] + [
        {"status": s, "error": e} for s in statuses for e in (None, "", "no", "No")
    ]
    calls = []
    for call_id in range(70):
        entity = rng.choice(
            ["lead_client", "lead_history", "proposal"] * 4 + ["lead_person"]
        )
        rows_sent = rng.choice([-1, 0, 1, 7, 7, 30, 30, 140])
        n_replies = max(rows_sent + rng.choice([-1, 1] + [0] * 8), 0)
        calls.append(
            {
                "call_id": call_id,
                "run_id": rng.randrange(5),
                "entity": entity,
                "batch_no": rng.randrange(3),
                "attempt": rng.randrange(1, 3),
                "first_pos": rng.choice(tables[entity])["file_pos"]
                + (call_id % 20 == 19),
                "rows_sent": 2**31 - 1 if call_id == 3 else rows_sent,
                "sent_at": rng.choice(TIMESTAMPS),
                "duration_ms": rng.choice([None, None, 5, 9]),
                "fault": rng.choice([None] * 5 + ["", "timed out"]),
                "replies": rng.choices(replies, k=n_replies) if call_id % 9 else None,
            }
        )
    return calls + calls[::6]
