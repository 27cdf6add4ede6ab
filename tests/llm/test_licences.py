import textwrap
from importlib.resources import files

from saleday.llm.licence_texts import LICENCE_TEXTS
from saleday.llm.licences import known_licences, scan_licences
from saleday.llm.queries import document_licences
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_prose, table

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_detects_licence_notices_in_sample_corpus(spark, corpus_dir, corpus):
    declared_ids = [
        {NOTICES.get(line) for line in row.text.split("\n")} - {None} for row in corpus
    ]
    assert sum(map(bool, declared_ids)) > 10
    expected = [
        (row.doc_id, ",".join(sorted(ids))) for row, ids in zip(corpus, declared_ids)
    ]
    assert_same_rows(
        document_licences(spark, corpus_dir).select("doc_id", "licence_ids"), expected
    )


def test_matching_ignores_only_cosmetic_differences(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    # The copyright holders are made up for this test.
    cases = [
        (f"The MIT Licence\r\n\r\nCopyright (c) 2021 A. Nobody\r\n\r\n{mit}", "MIT"),
        (textwrap.indent(textwrap.fill(f"{mit.upper()}", 31), " * "), "MIT"),
        (mit.replace("sublicense", "sub-licence").replace('"', "”"), "MIT"),
        (mit.replace(" and ", " & "), "MIT"),
        (f"# © Nobody Ltd.\n# All rights reserved.\n{bsd}", "BSD-3-Clause"),
        (bsd.replace("HOLDER", "OWNER"), "BSD-3-Clause"),
        (
            bsd.replace("1.", "*").replace("2.", "(b)").replace("3.", "-"),
            "BSD-3-Clause",
        ),
        (LICENCE_TEXTS["BSD-2-Clause"], "BSD-2-Clause"),
        (LICENCE_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        (mit.replace("free of charge", "for a fee"), None),
        (f"{mit}\nThe Software shall not be sold.", None),
        ("Not released under the MIT License.", None),
    ]
    docs_df = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    result_df = scan_licences(docs_df, known_licences(spark)).drop("digest")
    assert_same_rows(
        result_df, [(n, id_, [id_] if id_ else []) for n, (_, id_) in enumerate(cases)]
    )


def test_recognises_full_text_of_long_licences(spark):
    ids = "Apache-2.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-3.0 MPL-2.0".split()
    licence_dir = files("saleday.llm") / "licence_files"
    texts = {
        id_: (licence_dir / f"{id_}.txt").read_text(encoding="utf-8") for id_ in ids
    }
    apache = texts["Apache-2.0"]
    gpl = texts["GPL-3.0"]
    # The copyright holder and the altered terms are made up for this test.
    cases = [
        *texts.items(),
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2021 A. Nobody"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        (
            "GPL-3.0",
            "\n".join(" ".join(paragraph.split()) for paragraph in gpl.split("\n\n")),
        ),
        (None, apache.replace("royalty-free", "royalty-bearing")),
        (None, gpl[: len(gpl) // 2]),
    ]
    docs_df = documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    result_df = scan_licences(docs_df, known_licences(spark)).select(
        "doc_id", "licence_id"
    )
    assert_same_rows(result_df, [(n, id_) for n, (id_, _) in enumerate(cases)])


def test_scans_edge_cases_against_custom_licences_without_broadcast(
    spark, no_broadcast
):
    custom_licences = [("Own", "Do what you like!"), ("Alias", "do what you LIKE")]
    custom_licences += [("Void", "..."), (None, "one")]
    rows = [*EDGE_CASE_DOCUMENTS, *[(50, "Do what, you like")] * 2]
    rows += [(51, f"{generate_prose(1, 40)}\nDo what you like")]
    licences_df = table(
        spark, [*custom_licences, ("Null", None)], "licence_id string, text string"
    )
    result_df = scan_licences(documents(spark, rows), licences_df)
    expected = [(doc_id, None, []) for doc_id, _ in EDGE_CASE_DOCUMENTS]
    expected += [*[(50, "Alias", ["Alias", "Own"])] * 2, (51, None, ["Alias", "Own"])]
    assert_same_rows(result_df.drop("digest"), expected)
    assert scan_licences(documents(spark, []), licences_df).collect() == []
