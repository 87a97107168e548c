import textwrap

from kerbwatt.llm.license_catalogue import (
    FULL_TEXTS,
    ISC,
    MIT,
    known_licenses,
    read_licenses,
)
from kerbwatt.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_text
from tests.support import make_dataframe


def test_license_matching_ignores_formatting_and_spelling_variants(spark):
    # The copyright holders are fictional.
    british_mit = MIT.replace("sublicense", "sub-licence").replace('"', "“").upper()
    commented_bsd = textwrap.indent(FULL_TEXTS["BSD-3-Clause"], " * ", lambda _: True)
    reworded_bsd = commented_bsd.replace("1.", "(a)").replace(
        "the copyright holder", "the copyright\nowner"
    )
    rewrapped_isc = ISC.replace("above copyright", "above\ncopyright").replace(
        " AND ", " & "
    )
    two_notices = "Intro\n\nReleased under\nthe MIT License.\n\nLicensed under GPLv3"
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2031 Ex Ample\r\n\r\n{british_mit}",
            "MIT",
            ["MIT"],
        ),
        (
            f"© 1999 Nobody\nAll rights reserved.\n\n{reworded_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (rewrapped_isc, "ISC", ["ISC"]),
        (MIT.replace("free of charge", "for a fee"), None, []),
        (
            f"{generate_text(0, 200_000)}\nLicenced under CC BY-NC 4.0\nMore.",
            None,
            ["CC-BY-NC-4.0"],
        ),
        (two_notices, None, ["GPL-3.0-only", "MIT"]),
        ("This is not released under the MIT License.", None, []),
        (None, None, []),
        ("?!", None, []),
    ]
    rows = [(n, text) for n, (text, _, _) in enumerate(cases)]

    scanned_rows = scan_licenses(
        documents(spark, [*rows, rows[0], (None, ISC)])
    ).collect()

    expected = {n: case[1:] for n, case in enumerate(cases)} | {None: ("ISC", ["ISC"])}
    assert len(scanned_rows) == len(expected)
    assert {row.doc_id: (row.license, row.licenses) for row in scanned_rows} == expected


def test_custom_catalogue_handles_ties_and_nulls(spark):
    entries = [("B", "Do as you like."), ("A", "do as you LIKE")]
    entries += [("C", None), (None, "x"), ("D", "")]
    catalogue_df = make_dataframe(spark, "license string, text string", entries)
    docs_df = documents(spark, [(1, "Do as you like!"), (2, "x"), (3, "")])
    scanned_df = scan_licenses(docs_df, catalogue_df)
    actual = {row.doc_id: (row.license, row.licenses) for row in scanned_df.collect()}
    assert actual == {1: ("A", ["A", "B"]), 2: (None, []), 3: (None, [])}
    assert scan_licenses(documents(spark, []), catalogue_df).isEmpty()


def test_license_directory_extends_catalogue(spark, tmp_path):
    # Both licenses are fictional.
    texts = {
        "Long-1.0+": f"{generate_text(1, 4000)}\n\n{generate_text(2, 4000)}",
        "Short-2.1": generate_text(3, 12),
    }
    (tmp_path / "Long-1.0+.txt").write_text(texts["Long-1.0+"], encoding="utf-8")
    (tmp_path / "Short-2.1").write_text(texts["Short-2.1"], encoding="utf-8")
    catalogue_df = known_licenses(spark).union(read_licenses(spark, str(tmp_path)))
    rewrapped = [
        textwrap.fill(text, 60)
        for text in (*texts.values(), ISC, generate_text(1, 4000))
    ]

    scanned_df = scan_licenses(
        documents(spark, list(enumerate(rewrapped))), catalogue_df
    )

    assert [row.license for row in scanned_df.sort("doc_id").collect()] == [
        *texts,
        "ISC",
        None,
    ]
