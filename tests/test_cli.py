from __future__ import annotations

import logging

import pytest

from cartferry.cli import main
from cartferry.jobs import JOBS
from tests.helpers import collect_sorted_rows, read_stored_rows
from tests.shops import make_valid_tables


@pytest.fixture(autouse=True)
def restore_log_level():
    yield
    logging.getLogger("cartferry").setLevel(logging.NOTSET)


def test_help_lists_every_job_with_its_description(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and job.__doc__.splitlines()[0] in stdout
        for name, job in JOBS.items()
    )


def test_load_job_writes_table_and_logs_plan(spark, make_shop, target, capsys, caplog):
    main(
        [
            "migrate_areas",
            "--source",
            make_shop(**make_valid_tables()),
            "--target",
            target,
            "--trace",
        ]
    )
    assert read_stored_rows(spark, target, "shop_areas", "area_id", "parent_id") == [
        (1, 0),
        (2, 1),
    ]
    stdout = capsys.readouterr().out
    assert "|area_name|" in stdout and "coalesce(parent_id" in stdout
    assert "plan for shop_areas" in caplog.text


def test_audit_job_writes_full_report(spark, make_shop, tmp_path):
    report_path = str(tmp_path / "report")
    main(
        [
            "rows_left_behind",
            "--source",
            make_shop(**make_valid_tables()),
            "--report",
            report_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(report_path)) == [
        ("legacy_coupons", 3, "not_issued")
    ]


def test_forwards_job_specific_options(spark, make_shop, target):
    main(
        [
            "rehearsal_subset",
            "--source",
            make_shop(**make_valid_tables()),
            "--target",
            target,
            "--one-user-in",
            "2",
        ]
    )
    assert read_stored_rows(spark, target, "legacy_users", "id") == [(2,), (4,)]


def test_audit_job_rejects_target_option(capsys):
    with pytest.raises(SystemExit):
        main(["rows_left_behind", "--source", "old", "--target", "new"])
    assert "unrecognized arguments: --target" in capsys.readouterr().err
