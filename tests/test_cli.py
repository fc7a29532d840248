"""End-to-end CLI tests, from CSV ingestion to star schema validation, using synthetic sales."""

import pytest

from tillstar.cli import main
from tillstar.jobs import JOBS
from tillstar.plans.loading import REJECTED_RECORDS
from tillstar.sources.warehouse import Warehouse

SALES_CSV = """\
id,customer_email,seller_email,sale_date,sale_total_price
1,ada@home.example,sam@staff.example,1/5/2021,2.50
2,ada@home.example,sam@staff.example,2/30/2021,1
3,bo@home.example,sam@staff.example,1/5/2021,4
"""


@pytest.fixture
def tillstar(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory containing ``data``."""
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "MOCK_DATA (1).csv").write_text(SALES_CSV)
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_loads_csv_files_into_star_schema_via_topic(spark, tillstar, tmp_path, capsys):
    load_command = "load --topic ~/topic --star ~/star --checkpoint ~/progress"
    assert tillstar("init --star ~/star") == 0
    assert tillstar("publish --data ~/data --topic ~/topic") == 0
    assert tillstar(f"{load_command} --strict") == 1
    assert "offset 2 cannot be loaded: bad_date" in capsys.readouterr().err
    assert tillstar(load_command) == 0
    assert (
        tillstar("alert --topic ~/topic --star ~/star --alerts ~/a --checkpoint ~/seen")
        == 0
    )
    assert tillstar("check --star ~/star") == 0
    assert "|MOCK_DATA (1).csv|2 " in capsys.readouterr().out
    assert tillstar("run star_counts --tables ~/star --result ~/counts") == 0
    assert tuple(spark.read.parquet(str(tmp_path / "counts")).first()) == (
        2,
        1,
        1,
        1,
        1,
        1,
        2,
    )


def test_streams_watched_directory_into_live_table(spark, tillstar, tmp_path, capsys):
    assert tillstar("watch --data ~/data --topic ~/topic --checkpoint ~/watched") == 0
    assert (
        tillstar(
            "follow revenue --topic ~/topic --warehouse ~/live --checkpoint ~/read"
        )
        == 0
    )
    [daily_totals] = (
        Warehouse(spark, str(tmp_path / "live"))
        .snapshot()
        .read("daily_revenue")
        .collect()
    )
    assert (daily_totals.events, daily_totals.revenue) == (2, 6.5)
    assert tillstar("unused --warehouse ~/live") == 0
    assert capsys.readouterr().out == f"{tmp_path}/live/_commits/000000000001.json\n"


def test_rerunning_backfill_does_not_duplicate_rejected_records(
    spark, tillstar, tmp_path
):
    for _ in range(2):
        assert tillstar("backfill --data ~/data --star ~/star") == 0
        assert tillstar("compact --warehouse ~/star") == 0
    snapshot = Warehouse(spark, str(tmp_path / "star")).snapshot()
    [rejected] = (
        snapshot.read(REJECTED_RECORDS)
        .select("source_file", "row_no", "reason")
        .collect()
    )
    assert tuple(rejected) == ("MOCK_DATA (1).csv", 2, "bad_date")
    assert snapshot.read("fact_sales").count() == 2


def test_publish_fails_without_sales_files(tillstar, capsys):
    assert tillstar("publish --data ~ --topic ~/topic") == 1
    assert "no file" in capsys.readouterr().err


def test_every_job_is_listed(tillstar, capsys):
    assert tillstar("jobs") == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())
