"""Reducing a text to the wording by which licences are compared, with built-in functions only.

This follows the spirit of the SPDX matching guidelines. Case, spacing, punctuation, list markers,
copyright statements and equivalent spellings make no difference anywhere. Around and within the
body of a licence, neither do its title, its appendix or the name of its holder.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.license_texts import (
    BODY_PASSAGES,
    NOTICE_PREFIXES,
    RIGHTS_RESERVED,
    BOILERPLATE_PASSAGES,
    TITLE_WORDS,
    Passage,
)

# Spellings that mean the same in a licence.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "favour": "favor",
    "https": "http",
    "licence": "license",
    "organisation": "organization",
    "owner": "holder",
    "programme": "program",
    "version": "v",
    "whilst": "while",
}


def _canonicalize_phrase(phrase: str) -> str:
    """A fixed phrase as it reads in canonical wording."""
    spelt = reduce(
        lambda text, pair: text.replace(*pair), SPELLINGS.items(), phrase.lower()
    )
    return re.sub(r"\W", "", spelt)


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    return "|".join(sorted(map(_canonicalize_phrase, phrases), key=len, reverse=True))


def _build_passage_pattern(passages: Iterable[Passage]) -> str:
    """Each passage runs to its last closing within reach, unless its opening comes again first."""
    patterns = []
    for opening, reach, *closings in passages:
        # Over characters of two lengths, Java would repeat a group by recursion.
        letter = rf"(?!{_canonicalize_phrase(opening)})[^|\x{{10000}}-\x{{10FFFF}}]"
        patterns.append(
            f"{_canonicalize_phrase(opening)}(?:{letter}){{0,{reach}}}(?:{_build_phrase_pattern(closings)})"
        )
    return "|".join(patterns)


# A copyright statement ends with its sentence or line, or where a grant or a reservation begins. A
# full stop after an initial, or within "Inc. and ...", ends nothing. The sign is left in its place.
_LICENSE_PREFIXES = [
    *NOTICE_PREFIXES,
    *(" ".join(opening.split()[:2]) for opening, *_ in BODY_PASSAGES),
]
_COPYRIGHT_MARKER = (
    r"(?:portions\h+)?copyright:?\h*(?:\(c\)|©|\d{4}|[\[<{])|\(c\)\h*\d{4}|©"
)
_FULL_STOP = r"(?<![\h.]\p{L}|\h[dj]r)\.(?=\h++(?!and\b|or\b|[(<\d]))"
_NEXT_SECTION = (
    rf"(?=\n|\b(?:{'|'.join([*_LICENSE_PREFIXES, RIGHTS_RESERVED]).lower()}))"
)
_COPYRIGHT_STATEMENT = (
    rf"(?:{_COPYRIGHT_MARKER})(?:[^\n]{{0,200}}?(?:{_FULL_STOP}|{_NEXT_SECTION}))?"
)

# A marker is known by the end of the item before it, so that line breaks make no difference.
_LIST_MARKER = r"([.:;]\s[^\p{L}\p{N}.:;]*+)(?:\d{1,2}|[a-h]|[ivx]{1,4})[.)](?=\s)"
_PUNCTUATION = r"[^a-z\n©\p{L}\p{N}]+"

_CANONICAL_RIGHTS_RESERVED = _canonicalize_phrase(RIGHTS_RESERVED)
_WRAPPED_RIGHTS_RESERVED = r"\n*".join(RIGHTS_RESERVED.lower().split())
_ATTACHED_RIGHTS_RESERVED = (
    rf"((?:©|\ncopyright[^\n]{{0,200}}?)\n*+){_WRAPPED_RIGHTS_RESERVED}"
    rf"|{_WRAPPED_RIGHTS_RESERVED}(?=\n*+(?:©|{_build_phrase_pattern(_LICENSE_PREFIXES)}))"
)

_BODY = _build_passage_pattern(BODY_PASSAGES)

# What may stand around a body, whose place "|" marks. "®" stands for an attached reservation, up
# to which a copyright statement may run on over several lines.
_INLINE_COPYRIGHT = r"(?:©|copyright)[^|]{0,200}?®|copyright[^|]{0,80}\||[©®|\d]"
_BOILERPLATE = "|".join(
    [
        _build_passage_pattern(BOILERPLATE_PASSAGES),
        _INLINE_COPYRIGHT,
        _build_phrase_pattern(TITLE_WORDS),
    ]
)

# Where the short licences name their holder, and what is left of each such place.
_HOLDER_REPLACEMENTS = {
    r"(?:neither.{1,200}?may|thename.{1,150}?maynot)beusedtoendorse": "maynotbeusedtoendorse",
    r"developedby.{1,150}?maynotbeused": "developedbymaynotbeused",
    r"softwareisprovidedby.{1,150}?asis": "softwareisprovidedasis",
    r"asisand.{1,100}?disclaims?allwarranties": "asisanddisclaimsallwarranties",
    r"innoeventshall.{1,150}?beliable": "innoeventshallbeliable",
}


def with_canonical_forms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by the canonical forms under which it is looked up.

    - ``whole``: the entire text, or its body if it is one licence with its title and appendix.
    - ``parts``: the body of every licence in it, and its paragraphs and lines.
    - ``reservation``: "all rights reserved" if that went with a copyright statement or stood
      before a grant, and so is in neither of the above; else empty.
    """
    text, lines, joined, bodies = map(F.col, ("text", "lines", "joined", "bodies"))
    lowered = F.concat(F.lit(".\n"), F.lower(F.coalesce(text, F.lit(""))), F.lit("\n"))
    unlisted = F.regexp_replace(text, _LIST_MARKER, "$1")
    has_body = _contains_any(
        joined, (_canonicalize_phrase(opening) for opening, *_ in BODY_PASSAGES)
    )
    found = F.transform(
        F.regexp_extract_all(joined, F.lit(_BODY), 0), _strip_copyright_holder
    )
    steps = [
        ("text", _replace_all(lowered, {"\r\n": "\n", "\r": "\n", **SPELLINGS})),
        (
            "text",
            _guarded_regexp_replace(
                text, ["copyright", "(c)", "©"], _COPYRIGHT_STATEMENT, "©"
            ),
        ),
        ("lines", F.regexp_replace(unlisted, _PUNCTUATION, "")),
        (
            "lines",
            _guarded_regexp_replace(
                lines, ["reserved"], _ATTACHED_RIGHTS_RESERVED, "$1®"
            ),
        ),
        ("joined", _replace_all(lines, {"\n": ""})),
        ("lines", _strip_copyright_symbols(lines)),
        ("bodies", F.when(has_body, found).otherwise(F.array())),
    ]
    rest = F.regexp_replace(F.regexp_replace(joined, _BODY, "|"), _BOILERPLATE, "")
    paragraphs = F.split(_replace_all(lines, {"\n\n": " ", "\n": ""}), " ")
    worded = reduce(lambda rows, step: rows.withColumn(*step), steps, texts)
    return worded.select(
        *(name for name in texts.columns if name != "text"),
        F.when((F.size(bodies) == 1) & (rest == ""), F.get(bodies, 0))
        .otherwise(_strip_copyright_symbols(joined))
        .alias("whole"),
        F.array_distinct(F.concat(bodies, paragraphs, F.split(lines, "\n"))).alias(
            "parts"
        ),
        F.when(joined.contains("®"), _CANONICAL_RIGHTS_RESERVED)
        .otherwise("")
        .alias("reservation"),
    )


def _strip_copyright_holder(body: Column) -> Column:
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule),
        _HOLDER_REPLACEMENTS.items(),
        body,
    )


def _strip_copyright_symbols(text: Column) -> Column:
    return _replace_all(text, {"©": "", "®": ""})


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for written, meant in replacements.items():
        text = F.replace(text, F.lit(written), F.lit(meant))
    return text


def _guarded_regexp_replace(
    text: Column, signs: Iterable[str], pattern: str, replacement: str
) -> Column:
    """A regular expression, spared the many texts that have none of the signs of a match."""
    rewritten = F.regexp_replace(text, pattern, replacement)
    return F.when(_contains_any(text, signs), rewritten).otherwise(text)


def _contains_any(text: Column, phrases: Iterable[str]) -> Column:
    return reduce(lambda one, other: one | other, map(text.contains, phrases))
