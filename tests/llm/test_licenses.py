"""Tests for the license scan, using synthetic source trees."""

from __future__ import annotations

import math
import random
import textwrap
from collections import Counter

import pytest

from fleetmill.llm.license_templates import (
    PROPRIETARY,
    STANDARD_TEXTS,
    load_full_texts,
    read_templates,
    load_standard_templates,
)
from fleetmill.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.building import session_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import SHUFFLE_JOIN_CONF, create_df_with_extra_columns

SCHEMA = "doc_id long, repo string, path string, text string"
FULL_TEXTS = load_full_texts()
MIT_FILE = f"Copyright 2020 Ana\nAll rights reserved.\n{STANDARD_TEXTS['MIT']}"
CODE = "int main() { return 0; }\n"


def make_license_header(name: str, comment_prefix: str) -> str:
    return textwrap.indent(
        f"Copyright (C) 2019 Ana Example\n{textwrap.fill(STANDARD_TEXTS[name], 60)}\n",
        comment_prefix,
    )


# Input (repo, path, text), followed by the expected (license, origin, path of the file that declares the license).
FILES = [
    ("a", "LICENSE", MIT_FILE, "MIT", "license_file", "LICENSE"),
    ("a", "main.c", CODE, "MIT", "inherited", "LICENSE"),
    ("a", "main.c", CODE, "MIT", "inherited", "LICENSE"),
    ("a", "./src//deep/er/x.c", None, "MIT", "inherited", "LICENSE"),
    ("a", "src/license.py", "check_license(user)\n", "MIT", "inherited", "LICENSE"),
    (
        "a",
        "lib/Copying.txt",
        STANDARD_TEXTS["BSD-3-Clause"],
        "BSD-3-Clause",
        "license_file",
        "lib/Copying.txt",
    ),
    ("a", "lib\\sub\\y.c", "", "BSD-3-Clause", "inherited", "lib/Copying.txt"),
    ("a", "library/z.c", CODE, "MIT", "inherited", "LICENSE"),
    ("a", "own/LICENCE", "Ask us first.", UNRECOGNIZED, "license_file", "own/LICENCE"),
    ("a", "own/w.c", CODE, UNRECOGNIZED, "inherited", "own/LICENCE"),
    ("a", None, CODE, None, None, None),
    ("b", "lib/x.c", CODE, None, None, None),
    (
        "b",
        "2.py",
        make_license_header("GPL-2.0", "# ") + CODE,
        "GPL-2.0",
        "header",
        "2.py",
    ),
    (
        "b",
        "3.py",
        make_license_header("GPL-3.0", "# ") + CODE,
        "GPL-3.0",
        "header",
        "3.py",
    ),
    (
        "b",
        "l.sql",
        make_license_header("LGPL-3.0", "-- "),
        "LGPL-3.0",
        "header",
        "l.sql",
    ),
    (
        "a",
        "A.java",
        f"/*\n{make_license_header('Apache-2.0', ' * ')} */\n{CODE}",
        "Apache-2.0",
        "header",
        "A.java",
    ),
    (
        "b",
        "tag.rs",
        "// SPDX-License-Identifier: MPL-2.0\n",
        "MPL-2.0",
        "header",
        "tag.rs",
    ),
    (
        "b",
        "long.md",
        "# note\n" * 50_000 + "x\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "header",
        "long.md",
    ),
    (
        "b",
        "closed.md",
        "Copyright (c) 2001 Someone. All rights reserved.",
        PROPRIETARY,
        "header",
        "closed.md",
    ),
    ("b", "mit.md", "Released under the MIT Licence.", "MIT", "header", "mit.md"),
    ("c", "COPYING", FULL_TEXTS["GPL-2.0"], "GPL-2.0", "license_file", "COPYING"),
    ("c", "main.c", CODE, "GPL-2.0", "inherited", "COPYING"),
    (
        "c",
        "NEWS",
        'Version 2.0\n\nKettles boil.\n__version__ = "2.0"\n',
        "GPL-2.0",
        "inherited",
        "COPYING",
    ),
    (
        "c",
        "lib/LICENSE",
        FULL_TEXTS["LGPL-2.1"],
        "LGPL-2.1",
        "license_file",
        "lib/LICENSE",
    ),
    ("c", "lib/x.c", CODE, "LGPL-2.1", "inherited", "lib/LICENSE"),
    (None, "LICENSE-A", STANDARD_TEXTS["ISC"], "ISC", "license_file", "LICENSE-A"),
    (None, "LICENSE-B", STANDARD_TEXTS["ISC"], "ISC", "license_file", "LICENSE-B"),
    (None, "x.c", CODE, "ISC", "inherited", "LICENSE-B"),
]


@pytest.mark.parametrize(
    "settings", [{}, SHUFFLE_JOIN_CONF], ids=["broadcast", "shuffled"]
)
def test_headers_take_precedence_and_nearest_license_file_is_inherited(spark, settings):
    files_df = create_df_with_extra_columns(
        spark, [(None, *file[:3]) for file in FILES], SCHEMA
    )
    with session_settings(spark, settings):
        actual = (
            scan_licenses(files_df, load_standard_templates(spark))
            .drop("doc_id", "similarity")
            .collect()
        )
    assert_same_rows(
        actual, [(repo, path, *expected) for repo, path, _, *expected in FILES]
    )


def test_similarity_matches_tf_idf_cosine(spark, tmp_path):
    templates = {
        "One-1.0": "license to copy and to copy again",
        "Two": "license to sell",
        "Three": "no warranty",
    }
    for name, text in templates.items():
        (tmp_path / f"{name}.txt").write_text(text)

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *zip(text.split(), text.split()[1:])])

    def compute_tf_idf(text: str) -> dict:
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        return {
            term: (1 + math.log(count))
            * (1 + math.log(4 / (1 + max(doc_freq[term], 1))))
            for term, count in count_terms(text).items()
        }

    notice = "a license to copy and copy"
    notice_vector = compute_tf_idf(notice)
    template_vector = compute_tf_idf(templates["One-1.0"])
    dot_product = sum(
        notice_vector[term] * template_vector.get(term, 0) for term in notice_vector
    )
    cosine = (
        dot_product
        / math.hypot(*notice_vector.values())
        / math.hypot(*template_vector.values())
    )
    result = scan_licenses(
        create_df_with_extra_columns(spark, [(1, "r", "f", notice)], SCHEMA),
        read_templates(spark, str(tmp_path)),
    ).first()
    assert (result.license, result.similarity) == ("One-1.0", pytest.approx(cosine))


def test_detects_wrapped_headers_outside_comments(spark):
    prose = "".join(
        f"Step {n} turns the crank {n + 500} times and waits for the kettle.\n"
        for n in range(200)
    )
    layouts = {
        "alone.txt": "{header}",
        "readme.md": "# Kettle\n\n{prose}\n{header}\n\n{prose}",
        "unspaced.txt": "{prose}{header}\n{prose}",
        "docstring.py": '"""{header}\n\n{prose}"""\nimport os\n',
    }
    files = [("MIT", "LICENSE", STANDARD_TEXTS["ISC"])]
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0"):
        text = STANDARD_TEXTS[name]
        in_paragraphs = "\n\n".join(
            textwrap.fill(sentence, 78) for sentence in text.split(". ")
        )
        headers = [
            textwrap.fill(text, 78),
            textwrap.fill(text, 30),
            in_paragraphs,
            in_paragraphs.replace("\n", "\r\n"),
        ]
        for i, header in enumerate(headers):
            files += [
                (name, f"{i}/{path}", layout.format(header=header, prose=prose))
                for path, layout in layouts.items()
            ]
    result_df = scan_licenses(
        create_df_with_extra_columns(spark, [(None, *file) for file in files], SCHEMA),
        load_standard_templates(spark),
    )
    assert_same_rows(
        result_df.where("path != 'LICENSE'")
        .select("repo", "path", "license", "origin")
        .collect(),
        [(name, path, name, "header") for name, path, _ in files[1:]],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_detects_every_line_that_meets_the_threshold(spark, threshold):
    template_texts = {"Beer": "buy me a beer", "Tea": "pour me tea tea tea"}
    templates = create_df_with_extra_columns(
        spark, template_texts.items(), "name string, text string"
    ).selectExpr("name as license", "text")
    rng = random.Random(1)
    fragments = [
        *template_texts.values(),
        "a beer",
        "tea",
        "me",
        "ka",
        "lo",
        "mi nu",
        "pe ra su",
    ]
    lines = [" ".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(300)]
    # License files are always scored, so they provide the expected result for the same line in any other file.
    files = [
        (i, f"{i}{path}", path, line)
        for i, line in enumerate(lines)
        for path in ("LICENSE", "x.txt")
    ]
    matches_df = scan_licenses(
        create_df_with_extra_columns(spark, files, SCHEMA), templates, threshold
    ).where("similarity is not null")
    file_matches, line_matches = (
        matches_df.where(matches_df.path == path)
        .select("doc_id", "license", "similarity")
        .collect()
        for path in ("LICENSE", "x.txt")
    )
    assert 0 < len(file_matches) < len(lines)
    assert_same_rows(line_matches, file_matches)


def test_full_license_texts_are_distinguished_and_inherited(spark):
    assert {
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    } <= FULL_TEXTS.keys()
    files = []
    for name, text in FULL_TEXTS.items():
        without_appendix = text.split("END OF TERMS AND CONDITIONS")[0]
        variants = [
            text,
            f"Kettle\nCopyright 2020 Ana\n\n{textwrap.fill(without_appendix, 60)}",
        ]
        for i, variant in enumerate(variants):
            files += [(name, f"{i}/LICENSE", variant), (name, f"{i}/src/main.c", CODE)]
    result_df = scan_licenses(
        create_df_with_extra_columns(spark, [(None, *file) for file in files], SCHEMA),
        load_standard_templates(spark),
    )
    assert_same_rows(
        result_df.select("repo", "path", "license").collect(),
        [(name, path, name) for name, path, _ in files],
    )


def test_whole_license_file_match_takes_precedence_over_line_match(spark, tmp_path):
    license_text = "you may copy this work and pass it on to anyone at all"
    cross_reference = "see the other license"
    (tmp_path / "Own.txt").write_text(license_text)
    # Repeat the line so it shares more term weight with this template than the whole file does with its own.
    (tmp_path / "Other.txt").write_text(f"{cross_reference} " * 100)
    files_df = create_df_with_extra_columns(
        spark, [(1, "r", "LICENSE", f"{license_text}\n{cross_reference}")], SCHEMA
    )
    assert (
        scan_licenses(files_df, read_templates(spark, str(tmp_path))).first().license
        == "Own"
    )


def test_empty_tables(spark):
    templates = load_standard_templates(spark)
    assert scan_licenses(
        create_df_with_extra_columns(spark, [], SCHEMA), templates
    ).isEmpty()
    assert (
        scan_licenses(
            create_df_with_extra_columns(spark, [(1, *FILES[0][:3])], SCHEMA),
            templates.limit(0),
        )
        .first()
        .license
        == UNRECOGNIZED
    )
