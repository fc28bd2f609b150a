from __future__ import annotations

from pathlib import Path

import pytest

from cartferry.llm.__main__ import main
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_document_rows


def test_runs_job_by_name_and_writes_report(spark, make_corpus, target):
    main(
        [
            "token_counts",
            "--corpus",
            make_corpus(documents=make_document_rows(["two words"])),
            "--report",
            target,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(target)) == [(0, 9, 2, False)]


def test_sharding_requires_target_and_writes_partitioned_output(
    spark, make_corpus, target
):
    argv = [
        "shard_documents",
        "--corpus",
        make_corpus(documents=make_document_rows(["text"] * 20)),
        "--shards",
        "2",
    ]
    with pytest.raises(SystemExit):
        main(argv)
    main([*argv, "--target", target])
    assert sorted(shard_dir.name for shard_dir in Path(target).glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert spark.read.parquet(target).count() == 20


def test_loads_and_validates_site_verdicts_file(spark, make_corpus, target, tmp_path):
    # Synthetic URL.
    corpus = make_corpus(pages=[(1, "http://example.net/old/1")])
    verdicts_path = tmp_path / "sites.json"
    argv = [
        "url_verdicts",
        "--corpus",
        corpus,
        "--site-verdicts",
        str(verdicts_path),
        "--report",
        target,
    ]
    verdicts_path.write_text('{"example.net/old/": "deny"}')
    with pytest.raises(SystemExit):
        main(argv)
    verdicts_path.write_text('{"example.net/old/": "block"}')
    main(argv)
    assert collect_sorted_rows(spark.read.parquet(target), "rule", "verdict") == [
        ("example.net/old/", "block")
    ]
