"""The copyright holders here are made up for the tests."""

import re
import textwrap
from hashlib import sha256
from importlib.metadata import files
from pathlib import Path

import pytest

from rowferry.llm import licenses
from rowferry.llm.license_texts import known_licenses
from rowferry.llm.license_wording import SPELLINGS
from rowferry.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import collect_rows

NO_FINDINGS = (False, [], None)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License files installed on Debian-based systems, mapped to their IDs and terms.
SYSTEM_FOLDER = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    "Apache-2.0": ("Apache-2.0", "permissive"),
    "Artistic": ("Artistic-1.0-Perl", "permissive"),
    "BSD": ("BSD-3-Clause", "permissive"),
    "CC0-1.0": ("CC0-1.0", "permissive"),
    **{
        name: (name, "copyleft")
        for name in "GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
    **{
        name: (f"{name}.0", "copyleft")
        for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()
    },
}


def plain_digest(text: str) -> str:
    """Normalize text word by word and return its SHA-256. Assumes no copyright statements."""
    tokens, after_punctuation = [], True
    for word in text.lower().split():
        for variant, canonical in SPELLINGS.items():
            word = word.replace(variant, canonical)
        token = "".join(filter(str.isalnum, word))
        if after_punctuation and re.fullmatch(r"\W*(\d\d?|[a-h]|[ivx]{1,4})[.)]", word):
            after_punctuation = False
            continue
        tokens.append(token)
        after_punctuation = word[-1] in ".:;" or (after_punctuation and not token)
    return sha256("".join(tokens).encode()).hexdigest()


def collect_license_findings(spark, texts) -> list[tuple]:
    return [
        row[1:]
        for row in sorted(collect_rows(scan_licenses(documents(spark, list(texts)))))
    ]


def one_line(text: str) -> str:
    return " ".join(text.split())


def wording(license_id: str) -> str:
    return next(
        text for known_id, _, text in known_licenses() if known_id == license_id
    )


@pytest.mark.parametrize("limit", [100_000, 0], ids=["broadcast", "shuffled"])
def test_matching_ignores_formatting_and_spelling_but_not_wording(
    strict_spark, monkeypatch, limit
):
    monkeypatch.setattr(licenses, "_MAX_BROADCAST_WORDINGS", limit)
    mit, bsd = wording("MIT"), wording("BSD-3-Clause")
    commented = textwrap.indent(textwrap.fill(mit.upper(), 33), " * ").replace(
        "\n", "\r\n"
    )
    bulleted = (
        bsd.replace("1.", "*").replace("2.", "*").replace("HOLDER OR", "OWNER OR")
    )
    with_holder = bsd.replace("the copyright holder", "Acme, Inc.").replace(
        "THE COPYRIGHT", "ACME"
    )
    spaced = with_holder.replace(".\n", ".\n\n")
    bsd_match = (True, ["BSD-3-Clause"], "permissive")
    bsd_4_clause = wording("BSD-4-Clause").replace(
        "the copyright holder", "Acme University"
    )
    cases = {
        f"MIT Licence\n\n// Copyright (c) 2031 Nobody\n{commented}": (
            True,
            ["MIT"],
            "permissive",
        ),
        f"© Acme & Co\nAll rights reserved.\n\n{bulleted}": (
            True,
            ["BSD-3-Clause"],
            "permissive",
        ),
        f"import os\n\n{commented}\r\n\r\nprint()": (False, ["MIT"], "permissive"),
        "Text.\nreleased under the mit licence\nLicensed under CC BY-NC 4.0.\nMore.": (
            False,
            ["CC-BY-NC-4.0", "MIT"],
            "restricted",
        ),
        "# SPDX-License-Identifier: GPL-3.0-or-later": (
            True,
            ["GPL-3.0-or-later"],
            "copyleft",
        ),
        mit.replace("free of charge", "for a fee"): NO_FINDINGS,
        "This is not released under the MIT License.": NO_FINDINGS,
        f"MIT License Copyright 2031 A. Nobody {one_line(mit)}": (
            True,
            ["MIT"],
            "permissive",
        ),
        "© 2031 Acme Inc. Licensed under CC BY-NC 4.0.": (
            True,
            ["CC-BY-NC-4.0"],
            "restricted",
        ),
        f"Copyright (c) 2031 Acme\n\nAll rights reserved.\n\n{with_holder}": bsd_match,
        f"# Copyright The Acme Authors\n# All rights reserved.\n{with_holder}": bsd_match,
        f"x = 1\n# (c) 2031 Acme. All rights reserved.\n{spaced}\nx = 2": (
            False,
            *bsd_match[1:],
        ),
        "News.\nCopyright 2031 Acme. All rights reserved.": (
            False,
            [ALL_RIGHTS_RESERVED],
            "restricted",
        ),
        f"{mit}\n\nPhoto by Acme.\nAll rights reserved.": (
            False,
            [ALL_RIGHTS_RESERVED, "MIT"],
            "restricted",
        ),
        bsd_4_clause: (True, ["BSD-4-Clause"], "permissive"),
        f"Not for commercial use.\n{mit}": (False, ["MIT"], "permissive"),
        "Everyone is permitted to copy and distribute verbatim copies"
        + "a𐐀" * 20_000: NO_FINDINGS,
        **dict.fromkeys(EDGE_CASE_TEXTS, NO_FINDINGS),
    }
    findings_df = scan_licenses(documents(strict_spark, list(cases)))
    assert not uses_python_workers(findings_df)
    assert [row[2:] for row in sorted(collect_rows(findings_df))] == list(
        cases.values()
    )


def test_custom_catalog_handles_duplicate_rows_and_empty_input(spark):
    entries = [
        ("House", "restricted", "House rules apply."),
        ("Blank", "permissive", "..."),
    ]
    entries += [("Same wording", "permissive", "© 2031 Acme. House rules apply!")]
    catalog_df = spark.createDataFrame(
        entries, "license_id string, terms string, text string"
    )
    rows = [
        (1, "HOUSE-RULES apply"),
        (1, "HOUSE-RULES apply"),
        (None, ""),
        (None, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    findings_df = scan_licenses(docs, catalog_df).select("licenses", "doc_id")
    assert sorted(collect_rows(findings_df)) == [
        ([], None),
        ([], None),
        (["House"], 1),
        (["House"], 1),
    ]
    assert scan_licenses(docs.limit(0), catalog_df).isEmpty()


@pytest.mark.skipif(
    not (SYSTEM_FOLDER / "CC0-1.0").exists(), reason="no system licence texts"
)
def test_system_licenses_fully_match_with_or_without_appendix_and_line_breaks(spark):
    texts = [(SYSTEM_FOLDER / name).read_text() for name in SYSTEM_LICENSES]
    without_appendix = [
        re.split("END OF TERMS|ADDENDUM:|EXHIBIT A|Exhibit A - ", text)[0]
        for text in texts
    ]
    expected = [
        (True, [license_id], terms) for license_id, terms in SYSTEM_LICENSES.values()
    ]
    gpl = (SYSTEM_FOLDER / "GPL-3").read_text()
    modified = [
        gpl.replace("60 days", "6 days"),
        f"{texts[0]}\nYou may not sell the software.",
    ]

    findings = collect_license_findings(
        spark, [*texts, *without_appendix, *map(one_line, texts), *modified, gpl]
    )
    assert [row[1:] for row in findings[:-3]] == expected * 3
    assert "GPL-3.0" not in findings[-3][2]
    assert findings[-2][1:] == (False, ["Apache-2.0"], "permissive")
    assert findings[-1][0] == plain_digest(
        gpl[gpl.index("Everyone is") : gpl.index("END OF TERMS")]
    )


def test_bundled_licenses_are_detected_and_prose_digests_match_reference(spark):
    bundle = next(
        file for file in files("pyarrow") if file.name == "LICENSE.txt"
    ).read_text()
    prose = [
        "Two things: 1. a known error; (b) R&D, whilst it lasts.",
        *filter(None, EDGE_CASE_TEXTS),
    ]
    (_, is_license, license_ids, _), *prose_findings = collect_license_findings(
        spark, [bundle, *prose]
    )
    assert not is_license and {
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "MIT",
    } <= set(license_ids)
    assert [digest for digest, *_ in prose_findings] == list(map(plain_digest, prose))
