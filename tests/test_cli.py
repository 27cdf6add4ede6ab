"""Test running jobs from the command line."""

import csv
from pathlib import Path

import pytest

from saleday import defaults
from saleday.cli import main
from saleday.jobs import STREAM_JOBS, discover_batch_jobs
from tests.marketplace import line, variant, write_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*discover_batch_jobs(), *STREAM_JOBS} <= set(
        capsys.readouterr().out.split()
    )


def test_documentation_lists_every_job():
    doc_tokens = (Path(__file__).parent.parent / "JOBS.md").read_text().split("`")
    assert {*discover_batch_jobs(), *STREAM_JOBS} <= set(doc_tokens)


def test_report_accepts_parameters_as_cli_options(make_tables, tmp_path):
    lines = [line(item_id=1), line(item_id=2)]
    data_dir = make_tables(
        order_item_fact=lines, model_dim=[variant(n) for n in (1, 2, 3)]
    )
    options = (
        "--now 2024-11-01T12:00 --item-ids 1 3 --exclude-unsold --format csv".split()
    )
    options += ["--user-email", defaults.PLATFORM_USER]
    main(
        [
            "campaign_report",
            "--data",
            data_dir,
            "--save",
            f"{tmp_path}/report",
            *options,
        ]
    )

    files = tmp_path.glob("report/*.csv")
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["item_id"], row["total_gmv_usd"]) for row in rows] == [
        ("1", "10.0000")
    ]


@pytest.mark.parametrize(
    "job", ["campaign_report", "campaign_report_filtered", "warehouse_report_publish"]
)
def test_report_requires_user_email_and_now_options(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--data", "anywhere"])
    assert "--user-email, --now" in capsys.readouterr().err.splitlines()[-1]


def test_streaming_job_processes_landing_directory(make_tables, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    write_table(
        tmp_path / "in" / "day.parquet", "model_dim", [variant(item_name="kite")]
    )
    options = ["--landing", f"{tmp_path}/in", "--out-dir", f"{tmp_path}/out"]
    main(["stream_catalogue_upsert", "--data", make_tables(), *options])
    assert "kite" in capsys.readouterr().out
