import re

import pytest

from colophon.llm import queries
from colophon.llm.license_templates import NOTICE_TEMPLATES, PHRASE_TEMPLATES
from colophon.llm.licenses import Template, compile_markup, scan_licenses
from colophon.llm.tables import read_table
from tests.compare import assert_rows, collect_rows
from tests.llm.samples import documents, prose, collect_dicts, with_conflicting_columns

LABEL_BY_PHRASE = {
    (b"under", b"the", b"mit", b"license"): "mit",
    (b"apache", b"license", b"version", b"2"): "apache-2",
    (b"cc", b"by", b"nc"): "cc-by-nc",
}


def expected_findings(doc_id: int, text: str) -> tuple:
    words = tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    )
    label_by_offset = {
        start: label
        for start in range(len(words))
        for phrase, label in LABEL_BY_PHRASE.items()
        if words[start : start + len(phrase)] == phrase
    }
    first = min(label_by_offset, default=None)
    last = max(label_by_offset, default=None)
    return (
        doc_id,
        len(words),
        len(label_by_offset),
        first,
        last,
        ",".join(sorted({*label_by_offset.values()})),
    )


def test_query_matches_brute_force(spark, medium_dir):
    rows = collect_rows(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    actual = collect_rows(queries.license_findings(spark, medium_dir))
    assert_rows([row[:6] for row in actual], [expected_findings(*row) for row in rows])
    assert all(
        base in labels and (score > 0) == bool(labels)
        for *_, base, labels, score in actual
    )
    assert {"gpl-3", "all-rights-reserved"} <= {labels for *_, labels, _ in actual}


def test_optional_and_replaceable_regions(spark):
    template = Template(
        "toy", "toy", "granted [very [very] freely] by {holder:1-3} for ever [more]"
    )
    cases = {
        "So: GRANTED by Ada, for ever.": [(1, 6, 4 / 8)],
        "granted very freely by A B C for ever more": [(0, 10, 7 / 8)],
        "granted very very freely by for for ever more": [(0, 9, 1.0)],
        "granted by granted by x for ever": [(0, 7, 4 / 8), (2, 7, 4 / 8)],
        "granted very by Ada for ever": [],
        "granted by for ever": [],
        "granted by A B C D for ever": [],
        "granted to Ada for ever": [],
        "granted by Ada for": [],
        "ever": [],
    }
    for row in collect_dicts(
        scan_licenses(documents(spark, enumerate(cases)).coalesce(1), [template])
    ):
        actual = [
            (match["start"], match["end"], match["score"]) for match in row["licenses"]
        ]
        assert actual == cases[row["text"]], row["text"]


def test_license_notices_and_edge_cases(spark):
    cases = [
        (None, []),
        ("", []),
        *[("cc_by_nc", ["cc-by-nc"])] * 2,
        ("under the MIT licenseé", []),
        (prose(1, 200_000) + " All rights reserved", ["all-rights-reserved"]),
        (
            "# the GNU General Public License as published by\n# the Free Software Foundation; "
            "either version 2 of the License",
            ["gpl-2"],
        ),
        (
            "This is free and unencumbered sheet music released into the public domain",
            ["unlicense"],
        ),
        (
            "This is free and unencumbered software never released into the open domain",
            [],
        ),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in cases]), "n_words"
    )
    actual = collect_dicts(
        scan_licenses(docs, PHRASE_TEMPLATES + NOTICE_TEMPLATES), clashing=True
    )
    assert_rows(
        [(row["text"], [m["label"] for m in row["licenses"]]) for row in actual], cases
    )


@pytest.mark.parametrize(
    "markup", ["", "[a] b", "{x:1-2} b", "a [b", "a ] b", "a {x} b"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        compile_markup(markup)


def test_empty_table(spark):
    assert scan_licenses(documents(spark, []), PHRASE_TEMPLATES).collect() == []
