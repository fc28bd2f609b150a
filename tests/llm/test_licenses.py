from __future__ import annotations

import random
import re
from re import _parser

import pyarrow as pa
import pytest

from cartferry.llm import jobs
from cartferry.llm.licenses import (
    Match,
    LicenseScanner,
    scan_licenses,
    load_default_signatures,
    resolve_overlapping_matches,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_document_rows, create_documents_df

# Synthetic license notices mapped to their expected labels. They do not describe this library's license.
LICENSE_STATEMENTS = {
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl"],
    "See the GNU Lesser General Public License for details.": ["lgpl"],
    "GNU AFFERO GENERAL\nPUBLIC LICENSE": ["agpl"],
    "This file is not licensed under the MIT license.": [],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Apache License, Version 2.0 or the MIT license. All rights reserved.": [
        "apache",
        "mit",
        "proprietary",
    ],
    "Tous droits réservés": ["proprietary"],
    "Kaffee mit Milch, a public domain name, cc by Friday, submit license forms": [],
}


def generate_matching_text(parsed_pattern: list, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regular expression."""
    text = ""
    for opcode, argument in parsed_pattern:
        if opcode is _parser.LITERAL:
            text += chr(argument)
        elif opcode is _parser.RANGE:
            text += chr(rng.randint(*argument))
        elif opcode is _parser.CATEGORY:
            text += "x"
        elif opcode is _parser.IN:
            text += generate_matching_text([rng.choice(argument)], rng)
        elif opcode is _parser.BRANCH:
            text += generate_matching_text(rng.choice(argument[1]), rng)
        else:
            min_repeats, max_repeats, subpattern = argument
            text += "".join(
                generate_matching_text(subpattern, rng)
                for _ in range(rng.randint(min_repeats, min(max_repeats, 3)))
            )
    return text


def test_every_signature_matches_without_keyword_prefilter_false_negatives():
    signatures = load_default_signatures()
    rng = random.Random(0)
    assert len(signatures) > 200
    scanner = LicenseScanner(signatures)
    for rule_id, signature in enumerate(signatures):
        texts = [
            f"x, {generate_matching_text(_parser.parse(signature.pattern), rng).replace(' ', ' - ')}!"
            for _ in range(25)
        ]
        for text, detections in zip(texts, scanner(pa.array(texts))["detections"]):
            assert rule_id in [detection[2] for detection in detections], text


def test_assigns_most_specific_license_label(spark):
    scanned_df = scan_licenses(create_documents_df(spark, LICENSE_STATEMENTS))
    assert (
        dict(collect_sorted_rows(scanned_df, "text", "licenses")) == LICENSE_STATEMENTS
    )
    assert scanned_df.filter(
        "(score > 0) != (size(licenses) > 0) or score > 1"
    ).isEmpty()


@pytest.mark.parametrize(
    ("matches", "standing"),
    [
        pytest.param(
            [(0, 5, 0), (1, 3, 1)], [(0, 5, 0)], id="contained despite priority"
        ),
        pytest.param([(0, 5, 0), (4, 6, 1)], [(4, 6, 1)], id="overlap by priority"),
        pytest.param([(0, 2, 0), (1, 6, 2)], [(1, 6, 2)], id="then by length"),
        pytest.param([(0, 2, 2), (0, 2, 0)], [(0, 2, 0)], id="then by order"),
        pytest.param([(0, 2, 0), (2, 4, 1)], [(0, 2, 0), (2, 4, 1)], id="neighbours"),
    ],
)
def test_resolves_overlapping_matches(matches, standing):
    assert resolve_overlapping_matches(
        [Match(*match) for match in matches], priorities=[1, 9, 1]
    ) == set(standing)


def plain_phrases(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_report_lists_all_literal_phrase_matches_even_if_suppressed(
    spark, make_corpus, sample_texts
):
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_STATEMENTS,
        *sample_texts,
        "MIT_license mit license mit licenseé",
        "mit",
        "license",
    ]
    report = collect_sorted_rows(
        jobs.license_report(spark, make_corpus(documents=make_document_rows(texts)))
    )
    assert [row[1:6] for row in report] == list(map(plain_phrases, texts))
    assert report[texts.index("GNU AFFERO GENERAL\nPUBLIC LICENSE")][5:] == (
        "gpl",
        "agpl,gpl",
        0.75,
        "agpl",
    )
