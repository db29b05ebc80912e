from __future__ import annotations

import hashlib
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct

from platewise.llm import licenses, queries
from platewise.llm.license_texts import KNOWN_LICENSES, License
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.rows import collect_as_dict

LICENSE_TEXTS = {
    entry.spdx_id: entry.wordings[0] for entry in KNOWN_LICENSES if entry.wordings
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")

# The copyright holders are fictional.
CASES = [
    (
        f"MIT License\n\nCopyright (c) 2031 Ada Example\n{LICENSE_TEXTS['MIT']}",
        ("MIT", ["MIT"], "permissive"),
    ),
    (
        textwrap.indent(
            f"© 1999 Nobody\r\n{textwrap.fill(LICENSE_TEXTS['MIT'].upper(), 37)}", " * "
        )
        .replace("SUBLICENSE", "sub-licence")
        .replace('"', "”")
        .replace(" AND ", " & "),
        ("MIT", ["MIT"], "permissive"),
    ),
    (
        "Copyright 2001 Example Ltd.\nAll rights reserved.\n"
        + LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1. ", "* ")
        .replace("2. ", "b) ")
        .replace("HOLDER ", "OWNER "),
        ("BSD-3-Clause", ["BSD-3-Clause", ALL_RIGHTS_RESERVED], "permissive"),
    ),
    (LICENSE_TEXTS["BSD-2-Clause"], ("BSD-2-Clause", ["BSD-2-Clause"], "permissive")),
    (
        LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"),
        ("Apache-2.0", ["Apache-2.0"], "permissive"),
    ),
    (
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        (None, [], "unknown"),
    ),
    (LICENSE_TEXTS["MIT"] + "It shall be used for good.", (None, [], "unknown")),
    (
        f"{prose(1)}\n{LICENSE_TEXTS['GPL-2.0']}\n{prose(2)}",
        (None, ["GPL-2.0"], "copyleft"),
    ),
    (
        f"Released under the MIT License.\n{prose(3, 30_000)}\nLicensed under CC BY-NC 4.0.",
        (None, ["CC-BY-NC-4.0", "MIT"], "restricted"),
    ),
    (
        f"{prose(4)}\nCopyright 2020 Example. All rights reserved.",
        (None, [ALL_RIGHTS_RESERVED], "reserved"),
    ),
    ("This is not released under the MIT License.", (None, [], "unknown")),
    *((text, (None, [], "unknown")) for text in EDGE_CASE_TEXTS),
]


@pytest.mark.parametrize("large", [False, True])
def test_scan_ignores_formatting_but_not_wording_changes(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    docs = with_conflicting_columns(
        documents(spark, [text for text, _ in CASES]), "id", "digest", "license", "unit"
    )
    actual = collect_as_dict(
        licenses.scan_licenses(docs), "doc_id", "text_license", "licenses", "category"
    )
    assert actual == {doc_id: expected for doc_id, (_, expected) in enumerate(CASES)}


def test_canonical_digest_hashes_normalized_text(spark):
    docs = documents(spark, ["Copyright (c) 2020 X\n1. The Licence,\n  R&D!", None])
    actual = collect_as_dict(
        docs.withColumn("digest", licenses.canonical_digest("text")), "doc_id", "digest"
    )
    assert actual == {
        0: hashlib.sha256(b"thelicenserandd").hexdigest(),
        1: hashlib.sha256(b"").hexdigest(),
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_long_licenses_match_only_on_full_text(spark):
    texts = [
        (SYSTEM_LICENSES / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    ]
    variants = [
        textwrap.indent(text.replace("License", "LICENCE"), "# ") for text in texts
    ]
    actual = collect_as_dict(
        licenses.scan_licenses(documents(spark, [*variants, texts[1][:-200]])),
        "doc_id",
        "text_license",
    )
    assert actual == {0: "Apache-2.0", 1: "GPL-3.0", 2: "MPL-2.0", 3: None}


def test_license_digests_do_not_collide(spark):
    license_counts = (
        licenses.license_digests(spark)
        .groupBy("digest")
        .agg(count_distinct("license").alias("n"))
    )
    assert license_counts.filter("n > 1").isEmpty()


def test_custom_catalog_handles_duplicate_ids_null_ids_and_empty_input(spark):
    catalog = licenses.license_digests(
        spark, [License("Own-1.0", "restricted", ("Own Licence",))]
    )
    docs = documents(
        spark,
        ["Released under the Own License", "other", "other", "x"],
        ids=[1, 1, 1, None],
    )
    assert collect_as_dict(
        licenses.scan_licenses(docs, catalog), "doc_id", "licenses"
    ) == {1: ["Own-1.0"], None: []}
    assert licenses.scan_licenses(documents(spark, []), catalog).count() == 0


def test_query_uses_no_python_udfs(spark, tmp_path):
    notices = [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under Apache 2.0",
    ]
    result = queries.license_scan(
        spark, write_data_folder(tmp_path, documents=table(["\n".join(notices)]))
    )
    assert collect_as_dict(result, "doc_id", "licenses", "category") == {
        0: ("Apache-2.0,GPL-3.0", "copyleft")
    }
    assert not any(
        keyword in result._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
