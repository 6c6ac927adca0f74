"""Tests for licence scanning. All copyright holders and custom licences are fictional."""

import hashlib
import random
import re
import textwrap
from collections import defaultdict
from itertools import product

from bunkflow.llm.__main__ import main
from bunkflow.llm.licence_texts import get_known_texts, read_licence_texts
from bunkflow.llm.licences import (
    EQUIVALENT_SPELLINGS,
    NAME_CONTINUATIONS,
    NOTICE_TERMINATORS,
    HONORIFICS,
    document_licences,
    scan_licences,
)
from tests.comparing import to_multiset, to_records, read_source_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_prose,
    uses_python_udf,
    with_conflicting_columns,
)

LICENCE_TEXTS = dict(reversed(get_known_texts()))


def strip_copyright_notice(words: list[str]) -> list[str]:
    """Return the words of a line that follow its leading copyright notice."""
    for index in range(1, len(words)):
        word = words[index - 1]
        rest = " ".join(words[index:])
        notice_continues = re.fullmatch(
            rf"(.*\W)?(\w|{HONORIFICS})\.", word
        ) or re.match(rf"[<&(]|({NAME_CONTINUATIONS})\b", rest)
        if re.match(rf"\(?({NOTICE_TERMINATORS})\b", rest) or (
            word.endswith(".") and not notice_continues
        ):
            return words[index:]
    return []


def canonicalize(text: str) -> tuple[list[str], bool]:
    """Return the canonical lines of a text and whether any of its copyright notices reserves all rights."""
    lines = []
    rights_reserved = False
    follows_notice = False
    for line in text.lower().split("\n"):
        if notice_match := re.search(r"copyright (\(c\)|\d{4})|©", line):
            lines.append(line[: notice_match.start()])
            line = " ".join(
                strip_copyright_notice(line[notice_match.start() :].split())
            )
        if (notice_match or follows_notice) and line.startswith("all rights reserved"):
            line, rights_reserved = line.removeprefix("all rights reserved"), True
        follows_notice = notice_match and not line
        lines.append(re.sub(r"^\d\. ", "", line))
    canonical_lines = [
        "".join(c for c in line if c.isalnum() or c == "&") for line in lines
    ]
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        canonical_lines = [
            canonical_line.replace(variant, canonical)
            for canonical_line in canonical_lines
        ]
    return canonical_lines, rights_reserved


def test_copyright_notice_ends_at_sentence_boundary_and_remaining_text_is_scanned(
    spark,
):
    mit = LICENCE_TEXTS["MIT"].strip()
    reserved_id = "LicenseRef-All-Rights-Reserved"
    single_line_mit = " ".join(mit.split())
    cases = [
        (f"Copyright (c) 2020 Ann. {single_line_mit}", "MIT", ["MIT"]),
        ("Copyright 2020 Ann. All rights reserved.", reserved_id, [reserved_id]),
        (f"Copyright 2020 Ann. Not for commercial use.\n{mit}", None, []),
        (f"Copyright 2020 Ann B. Not for commercial use\n{mit}", None, []),
        (f"Copyright 2020 Acme Inc. Resale is forbidden.\n{mit}", None, []),
        (
            f"MIT License Copyright (c) 2020 Dr. J. Desk <no.one@desk.example>, Acme Inc. and Bo {single_line_mit}",
            "MIT",
            ["MIT"],
        ),
        ("A story.\n© 2020 Ann, all rights reserved\nThe end.", None, [reserved_id]),
        ("© " + "A. " * 200_000 + "Released under the MIT License.", "MIT", ["MIT"]),
        ("© Ann " * 300_000 + "\nReleased under the MIT License.", "MIT", ["MIT"]),
    ]
    scanned_df = scan_licences(
        create_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    assert sorted(to_tuples(scanned_df.drop("digest"))) == [
        (n, case[1], tuple(case[2])) for n, case in enumerate(cases)
    ]


def test_scan_matches_reference_implementation(spark, sample):
    notices = [
        "",
        "Copyright (c) 2020 Ann.",
        "© J. Desk, Acme Inc. and Bo.",
        "Seen here. Copyright 1999 Cy",
    ]
    suffixes = ["", " All rights reserved.", " Not for resale.", " Ask first."]
    bodies = ["", *(" ".join(text.split()) for _, text in get_known_texts())]
    texts = ["".join(parts) for parts in product(notices, suffixes, " \n", bodies)]
    texts += [row["text"] for row in read_source_rows(sample, "documents")]
    licence_by_text = {
        "".join(canonicalize(text)[0]): licence for licence, text in get_known_texts()
    }

    def look_up_licences(text: str) -> tuple:
        lines, rights_reserved = canonicalize(text)
        canonical_text = "".join(lines) or "allrightsreserved" * rights_reserved
        candidates = [
            canonical_text,
            *lines,
            "allrightsreserved"
            * (rights_reserved and canonical_text not in licence_by_text),
        ]
        matches = sorted(
            {
                licence_by_text[candidate]
                for candidate in candidates
                if candidate in licence_by_text
            }
        )
        return (
            hashlib.sha256(canonical_text.encode()).hexdigest(),
            licence_by_text.get(canonical_text),
            tuple(matches),
        )

    scanned_rows = sorted(
        to_tuples(scan_licences(create_df(spark, list(enumerate(texts)))))
    )
    assert [
        texts[n]
        for n, *actual in scanned_rows
        if tuple(actual) != look_up_licences(texts[n])
    ] == []


def test_matches_reformatted_licences_but_not_modified_terms(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    filler = generate_prose(random.Random(9), 40_000)
    commented_mit = textwrap.indent(textwrap.fill(mit, 50), " * ")
    reformatted_bsd = (
        bsd.replace("1. ", "(a) ")
        .replace("2. ", "- ")
        .replace("3. ", "iii) ")
        .replace('"', "”")
    )
    full_match_cases = [
        (f"The MIT Licence\r\n\r\nCopyright (c) 2031 Ada Desk\r\n{mit.upper()}", "MIT"),
        (
            f"/*\n * © Bo Guest\n * All rights reserved.\n{commented_mit}\n */".replace(
                " and ", " & "
            ),
            "MIT",
        ),
        (
            "Copyright 1999, 2004 Cy\n"
            + reformatted_bsd.replace("COPYRIGHT HOLDER", "Copyright\nOwner"),
            "BSD-3-Clause",
        ),
        ("licenced under CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ]
    embedded_cases = [
        (
            f"{filler}\n\n{commented_mit}\n\n{filler}\nSPDX-License-Identifier: ISC",
            ["ISC", "MIT"],
        ),
        ("Text.\nAll rights reserved.\nMore text.", ["LicenseRef-All-Rights-Reserved"]),
        (mit.replace("free of charge", "for a fee"), []),
        (mit + "The Software shall be used for good.", []),
        ("Not released under the MIT License.\nLicensed under CC BY-NC 3.0", []),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    cases = [(text, licence, [licence]) for text, licence in full_match_cases] + [
        (text, None, licences) for text, licences in embedded_cases
    ]
    scanned_df = scan_licences(
        with_conflicting_columns(
            create_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
        )
    )
    assert sorted(to_tuples(scanned_df.drop("digest"))) == [
        (n, case[1], tuple(case[2])) for n, case in enumerate(cases)
    ]


def test_detects_multi_paragraph_licence_embedded_in_document(spark):
    def split_paragraphs(licence: str) -> list[str]:
        return re.split(
            r"\n(?=The above|THE SOFTWARE IS|THIS SOFTWARE IS|\d\. )",
            LICENCE_TEXTS[licence],
        )

    grant, condition, disclaimer = split_paragraphs("MIT")
    filler = generate_prose(random.Random(10), 200)
    cases = [
        (split_paragraphs(licence), [licence])
        for licence in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD")
    ]
    cases += [
        (
            [
                "MIT License",
                "Copyright 2031 Ada Desk",
                *split_paragraphs("MIT"),
                *split_paragraphs("ISC"),
            ],
            ["ISC", "MIT"],
        ),
        (LICENCE_TEXTS["MIT"].split(), ["MIT"]),
        ([grant, disclaimer], []),
        ([grant, disclaimer, condition], []),
        ([grant, condition, "The Software shall be used for good.", disclaimer], []),
    ]
    docs = create_df(
        spark,
        [
            (n, "\n\n".join([filler, *paragraphs, filler]))
            for n, (paragraphs, _) in enumerate(cases)
        ],
    )
    expected = [(n, None, tuple(licences)) for n, (_, licences) in enumerate(cases)]
    assert sorted(to_tuples(scan_licences(docs).drop("digest"))) == expected
    empty_licences_df = create_df(spark, [], "licence string, text string")
    assert [
        row["licences"] for row in to_records(scan_licences(docs, empty_licences_df))
    ] == [[]] * len(cases)


def test_known_licences_have_distinct_canonical_forms(spark):
    known_texts = get_known_texts()
    scanned_df = scan_licences(
        create_df(spark, [(n, text) for n, (_, text) in enumerate(known_texts)])
    )
    assert dict(to_tuples(scanned_df.select("doc_id", "licence"))) == {
        n: licence for n, (licence, _) in enumerate(known_texts)
    }


def test_scan_handles_custom_licence_directory_and_duplicate_rows(spark, tmp_path):
    for name, text in {
        "Own-1.0+": "Share, and enjoy!",
        "Alias": "SHARE & ENJOY",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    licences_df = read_licence_texts(spark, str(tmp_path))
    docs = create_df(
        spark,
        [
            (1, "share and enjoy"),
            (1, "share and enjoy"),
            (1, "..."),
            (None, "share and\nenjoy"),
        ],
    )
    match_digest = hashlib.sha256(b"shareandenjoy").hexdigest()
    empty_digest = hashlib.sha256().hexdigest()
    matches = [
        (doc_id, match_digest, "Alias", ["Alias", "Own-1.0+"]) for doc_id in (1, None)
    ]
    assert to_multiset(scan_licences(docs, licences_df)) == to_multiset(
        [*matches, (1, empty_digest, None, [])]
    )
    assert to_tuples(scan_licences(docs.limit(0), licences_df)) == []


def test_detects_sample_notices_without_python_udf(spark, sample):
    licence_by_notice = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0-only",
    }
    licence_by_notice |= {
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    scanned_df = document_licences(spark, sample)
    mentioned = defaultdict(set)
    for row in read_source_rows(sample, "documents"):
        mentioned[row["doc_id"]] |= {
            licence
            for notice, licence in licence_by_notice.items()
            if notice in row["text"]
        }
    detected = {row["doc_id"]: set(row["licences"]) for row in to_records(scanned_df)}
    assert detected.keys() == mentioned.keys() and all(
        detected[doc_id] <= mentioned[doc_id] for doc_id in detected
    )
    assert (
        sum(map(len, detected.values())) >= 0.9 * sum(map(len, mentioned.values())) > 0
    )
    assert not uses_python_udf(scanned_df)


def test_scan_runs_from_cli(spark, tmp_path):
    create_df(spark, [(1, "Released under the MIT License.")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["document_licences", str(tmp_path), str(tmp_path / "found")])
    assert to_tuples(
        spark.read.parquet(str(tmp_path / "found")).select("doc_id", "licence")
    ) == [(1, "MIT")]
