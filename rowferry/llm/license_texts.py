"""Built-in catalogue data: licence texts, headers, notices, and their start and end phrases."""

from __future__ import annotations

from itertools import product

RIGHTS_RESERVED = "All rights reserved"

# (start phrase, maximum characters between start and end, *alternative end phrases)
Passage = tuple[str, int, *tuple[str, ...]]

# Body boundaries for each licence family. These only extract candidates; matching is by digest.
BODY_PASSAGES: list[Passage] = [
    ("Permission is hereby granted, free of charge", 1500, "dealings in the Software"),
    ("Permission to use, copy, modify", 1000, "performance of this software"),
    (
        "Redistribution and use in source and binary forms",
        2000,
        "possibility of such damage",
    ),
    (
        "This software is provided 'as-is', without",
        1000,
        "from any source distribution",
    ),
    ("This is free and unencumbered software", 1500, "dealings in the Software"),
    (
        "The intent of this document is to state",
        6000,
        "fitness for a particular purpose",
    ),
    ("The laws of most jurisdictions", 6000, "this CC0 or use of the Work"),
    (
        "License shall mean the terms and conditions",
        9000,
        "such warranty or additional liability",
    ),
    ("Commercial Use means distribution", 20_000, "in the file described in Exhibit A"),
    (
        "Contributor means each individual or legal",
        13_000,
        "of this License must be attached",
    ),
    (
        "Everyone is permitted to copy and distribute verbatim copies",
        30_000,
        "other party has been advised of the possibility of such damages",
        "in return for a fee",
        "choose that version for the Library",
        "ever published (not as a draft) by the Free Software Foundation",
        "provided the MMC is eligible for relicensing",
    ),
]

# Boilerplate around a licence body that adds no terms: addresses, disclaimers and appendices.
BOILERPLATE_PASSAGES: list[Passage] = [
    ("Franklin St", 40, "USA"),
    ("Temple Place", 40, "USA"),
    ("Mass Ave", 40, "USA"),
    ("http://", 10, "fsf.org", "gnu.org/licenses", "apache.org/licenses"),
    ("Creative Commons Corporation is not a law firm", 500, "works provided hereunder"),
    ("For more information, please", 50, "unlicense.org", "publicdomain/zero"),
    (
        "Appendix: How to apply the Apache License",
        1200,
        "limitations under the License",
    ),
    ("Licensed under the Apache License", 500, "limitations under the License"),
    (
        "How to apply these terms",
        3000,
        "instead of this License",
        "there is to it",
        "lgpl.html",
    ),
    ("Addendum: How to use this License", 1500, "permit their use in free software"),
    (
        "Exhibit A - Source Code Form License Notice",
        1000,
        "defined by the Mozilla Public License",
    ),
    ("Exhibit A - Mozilla Public License", 2000, "Source Code for Your Modifications"),
]

TITLE_WORDS = [
    *"Apache Artistic Boost BSD CC0 Expat GNU ISC MIT Mozilla Unlicense zlib".split(),
    *"Affero Clause Code Commons Creative Documentation Free General Legal Lesser Library".split(),
    *"License Modified New Public Revised Simplified Software The Universal Version Zero".split(),
    *"January February June August November 17th Appendix Definitions Preamble End".split(),
    *("End of terms and conditions", "Statement of Purpose", "SPDX-License-Identifier"),
    "Terms and conditions for use, reproduction, and distribution",
]

# Published texts of short licences, and the standard headers of longer ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_ISC = f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice
appear in all copies.{_ISC_DISCLAIMER}"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by
the copyright holder."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_URL_AND_DISCLAIMER = """http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""


def _format_gnu_grants(kind: str, version: str) -> list[str]:
    work_types = ("program", "library", "file")
    return [
        _GNU_GRANT.format(work=work, kind=kind, version=version) for work in work_types
    ]


_TEXTS = {
    "0BSD": [f"{_ISC_GRANT}.{_ISC_DISCLAIMER}"],
    "AGPL-3.0-or-later": _format_gnu_grants("Affero General", "3"),
    "Apache-2.0": [_APACHE_GRANT, f"{_APACHE_GRANT}\n{_APACHE_URL_AND_DISCLAIMER}"],
    "BSD-2-Clause": [f"{_BSD_CONDITIONS}\n{_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS}\n{_BSD_NO_ENDORSEMENT}\n{_BSD_DISCLAIMER}"],
    "BSD-4-Clause": [
        f"{_BSD_CONDITIONS}\n{_BSD_ADVERTISING}\n{_BSD_NO_ENDORSEMENT}\n{_BSD_DISCLAIMER}"
    ],
    "GPL-2.0-or-later": _format_gnu_grants("General", "2"),
    "GPL-3.0-or-later": _format_gnu_grants("General", "3"),
    "ISC": [_ISC, _ISC.replace("and/or", "and")],
    "LGPL-2.1-or-later": _format_gnu_grants("Lesser General", "2.1"),
    "LGPL-3.0-or-later": _format_gnu_grants("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": [RIGHTS_RESERVED],
    "MIT": [
        _MIT,
        _MIT.replace("notice shall", "notice (including the next paragraph) shall"),
    ],
    "MPL-2.0": [_MOZILLA_HEADER],
    "Zlib": [_ZLIB],
}

# Digests of longer licences, precomputed from their published texts with ``build_catalogue``.
_DIGESTS = {
    "Apache-2.0": "bddb254ef7adc3779b84339bdedc0db360ce8dceca50539b9f1a460baae02e1a",
    "Artistic-1.0-Perl": "4db720e94d70722b9afc23b240ac5e8ba96a7f96e32ec886b347a34ee5b9c645",
    "BSL-1.0": "142fdde1ccecdef1679187e535d95087f327ac49deb7d78b7c0103387a55dcd5",
    "CC0-1.0": "6b42246c6cdcaa29b5efc335ab8a07c7e8766ed17bb5f01a69c0b7dbc54adf12",
    "GFDL-1.2": "325551516aa0cb328577f174c616e202820521ea1035961c45ea059e09dfa917",
    "GFDL-1.3": "6a113e5225aef746e93073bd4e929f844c1171685917a93361b2cd0e8f274f80",
    "GPL-1.0": "a63141a14e5775b3fb0e6d3a4af1c21a349e8e21e634ab0d966e78fbe3f9c473",
    "GPL-2.0": "5ed634f76f61c8e1faafa53a89bcc2b56c5651f5798c7957eb83914d4c13d2db",
    "GPL-3.0": "4f1c015a4a2ad5f2dd014536a737790972ec18df1e231eae3694c16736db1ec3",
    "LGPL-2.0": "5d92fba1c8edb7404d0b5c683b410f4866411ecabdd4ab4ec2eb3c0c3d0f7ca0",
    "LGPL-2.1": "a65b974bcc57e2eb91217538109cbc830c7a84208e8e72b7011b14ad99aa4dba",
    "LGPL-3.0": "81e34eff7144699711a27abaafe9a3faf7488b0ed87f3c30cbfc344d019d6d65",
    "MPL-1.1": "3040eba9bdb67ef9208716b3bbe7a6765d7f2ea1c5937bb599f64ccd5c280208",
    "MPL-2.0": "5f38465dc0919ae030a96a08fb24a830fdf101a3b2e90aa230a13ea9649a1389",
    "Unlicense": "347e8bb3b488ccbc4e890d68c22af58044d89415fe1a8525acfa6e2b288904bc",
}

# SPDX id -> (terms category, common name).
_LICENSES = {
    "0BSD": ("permissive", "Zero-Clause BSD"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3"),
    "AGPL-3.0-or-later": (
        "copyleft",
        "GNU Affero General Public License, version 3 or later",
    ),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0"),
    "Artistic-1.0-Perl": ("permissive", "Artistic License"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD"),
    "BSD-4-Clause": ("permissive", "4-Clause BSD"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": ("permissive", "CC0 1.0 Universal"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "GPL-1.0": ("copyleft", "GNU General Public License, version 1"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2"),
    "GPL-2.0-or-later": ("copyleft", "GNU General Public License, version 2 or later"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3"),
    "GPL-3.0-or-later": ("copyleft", "GNU General Public License, version 3 or later"),
    "ISC": ("permissive", "ISC"),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-2.1-or-later": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1 or later",
    ),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "LGPL-3.0-or-later": (
        "copyleft",
        "GNU Lesser General Public License, version 3 or later",
    ),
    "LicenseRef-All-Rights-Reserved": ("restricted", "proprietary"),
    "MIT": ("permissive", "MIT"),
    "MPL-1.1": ("copyleft", "Mozilla Public License, version 1.1"),
    "MPL-2.0": ("copyleft", "Mozilla Public License, version 2.0"),
    "Unlicense": ("permissive", "Unlicense"),
    "Zlib": ("permissive", "zlib"),
}

# Notices are the Cartesian product of subject, verb, article, licence id or name, and suffix.
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "a", "the", "the terms of the")
_SUFFIXES = ("", "license")

NOTICE_PREFIXES = (
    *filter(None, _SUBJECTS),
    *_VERBS,
    "This program",
    "This Source",
    "SPDX",
)


def known_digests() -> list[tuple[str, str, str]]:
    """Return ``(license_id, terms, digest)`` rows for licences with a precomputed body digest."""
    return [
        (spdx_id, _LICENSES[spdx_id][0], digest) for spdx_id, digest in _DIGESTS.items()
    ]


def known_licenses() -> list[tuple[str, str, str]]:
    """Return a ``(license_id, terms, text)`` row for each licence text, SPDX tag and notice."""
    rows = []
    for license_id, (terms, name) in _LICENSES.items():
        bodies = _TEXTS.get(license_id, [])
        titled_bodies = [f"{license_id} License\n{body}" for body in bodies]
        notices = product(
            _SUBJECTS, _VERBS, _ARTICLES, sorted({license_id, name}), _SUFFIXES
        )
        spdx_tag = f"SPDX-License-Identifier: {license_id}"
        rows += [
            (license_id, terms, text) for text in [*bodies, *titled_bodies, spdx_tag]
        ]
        rows += [(license_id, terms, " ".join(words)) for words in notices]
    return rows
