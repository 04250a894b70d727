"""CLI tests for the corpus jobs. All files and URLs are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from fleetmill.llm.cli import main
from tests.llm.corpora import create_df_with_extra_columns


def test_source_licenses_assigns_license_to_each_file(spark, tmp_path):
    files = [
        (1, "shop", "LICENSE", "SPDX-License-Identifier: MIT"),
        (2, "shop", "src/cart.py", "pass"),
    ]
    schema = "doc_id long, repo string, path string, text string"
    create_df_with_extra_columns(spark, files, schema).write.parquet(
        f"{tmp_path}/source_files.parquet"
    )
    main(["source_licenses", str(tmp_path), f"{tmp_path}/out"])
    result_df = spark.read.parquet(f"{tmp_path}/out").select(
        "doc_id", "license", "origin"
    )
    assert sorted(result_df.collect()) == [
        (1, "MIT", "license_file"),
        (2, "MIT", "inherited"),
    ]


def test_url_verdicts_blocks_captures_fetched_after_listing(spark, tmp_path):
    captures = [(day, "http://bad.example/", datetime(2021, 1, day)) for day in (1, 3)]
    blocklist_entries = [("bad.example", "block", "spam", datetime(2021, 1, 2))]
    for table, rows, columns in [
        ("captures", captures, ["page_id", "url", "fetched_at"]),
        (
            "block_list",
            blocklist_entries,
            ["pattern", "action", "category", "listed_at"],
        ),
    ]:
        spark.createDataFrame(rows, columns).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    main(["url_verdicts", str(tmp_path), f"{tmp_path}/out"])
    assert dict(
        spark.read.parquet(f"{tmp_path}/out").select("page_id", "keep").collect()
    ) == {1: True, 3: False}


def test_missing_table_reports_error_and_writes_no_output(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["toxicity_scores", str(tmp_path), f"{tmp_path}/out"])
    assert (
        "documents.parquet" in capsys.readouterr().err
        and not (tmp_path / "out").exists()
    )
