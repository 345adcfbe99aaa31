"""Tests for license detection on a small synthetic file tree."""

import textwrap

import pytest

from tallyhouse.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallyhouse.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.compare import rows

COPYRIGHT = "Copyright (c) 2020 Nobody Real\nAll rights reserved.\n\n"


def format_license_text(name, prefix=""):
    text = COPYRIGHT + textwrap.fill(max(TEMPLATES[name], key=len), 60)
    return textwrap.indent(text, prefix, lambda line: True)


def test_detects_declared_and_inherited_licenses(table, prose):
    text_with_trailing_notice = f"{prose(5_000)}\nLicensed under CC BY-NC 4.0."
    files = [
        ("a/LICENSE", format_license_text("MIT"), ("MIT", "license_file", 0)),
        ("a/main.py", "print(1)", ("MIT", "inherited", 0)),
        ("./a//x/y/z.py", None, ("MIT", "inherited", 0)),
        (
            "a/lib/COPYING.txt",
            format_license_text("GPL-2.0"),
            ("GPL-2.0", "license_file", 3),
        ),
        ("a/lib/deep/z.c", "", ("GPL-2.0", "inherited", 3)),
        ("a/library/z.c", "We asked for permission to print.", ("MIT", "inherited", 0)),
        (
            "a/lib/own.py",
            format_license_text("BSD-3-Clause", "# ") + "\nx = 1",
            ("BSD-3-Clause", "header", 6),
        ),
        (
            "a/own.c",
            f"/*\n{format_license_text('Apache-2.0')}\n*/\nint x;",
            ("Apache-2.0", "header", 7),
        ),
        ("a/odd/LICENSE.md", "Ask us first.", (UNKNOWN_LICENSE, "license_file", 8)),
        ("a/odd/z.c", "", (UNKNOWN_LICENSE, "inherited", 8)),
        ("b/license.py", "", (None, None, None)),
        ("b/late.txt", text_with_trailing_notice, ("CC-BY-NC-4.0", "header", 11)),
        ("b/tag.rs", "// SPDX-License-Identifier: MPL-2.0", ("MPL-2.0", "header", 12)),
        (None, "All rights reserved.", (ALL_RIGHTS_RESERVED, "header", 13)),
        (None, "", (None, None, None)),
        ("c/LICENSE-B", TEMPLATES["ISC"][0], ("ISC", "license_file", 15)),
        ("c/LICENSE-A", TEMPLATES["ISC"][0], ("ISC", "license_file", 16)),
        ("c/z", "", ("ISC", "inherited", 15)),
    ]
    data = [(n, path, text) for n, (path, text, _) in enumerate(files)]
    result = scan_licenses(table("doc_id long, path string, text string", data))
    assert rows(result.select("doc_id", "license", "origin", "source_id")) == [
        (n, *expected) for n, (_, _, expected) in enumerate(files)
    ]


def test_each_template_matches_its_own_license(table):
    templates = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    data = [(n, "LICENSE", text.upper()) for n, (_, text) in enumerate(templates)]
    result = scan_licenses(
        table("doc_id long, path string, text string", [*data, (999, "x/y", "")])
    )
    *license_rows, nested_file_row = sorted(result.collect())
    assert [row.license for row in license_rows] == [name for name, _ in templates]
    assert [row.similarity for row in license_rows] == pytest.approx(
        [1] * len(license_rows)
    )
    assert nested_file_row.origin == "inherited"
