"""Tests for the CSV folder reader, covering whole-file reads and files split across tasks."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows
from tillstar.functions.csv_text import NULL_TOKENS
from tillstar.sources.csv_folder import CsvFiles, read_csv_folder
from tillstar.sources.file_archive import restore_files

FILE_NAME = "MOCK_DATA (1).csv"


@pytest.fixture(params=["whole", "split"])
def folder_of(request, spark, configure, tmp_path):
    def create_csv_files(files: dict[str, str]) -> CsvFiles:
        for name, content in files.items():
            (tmp_path / name).write_bytes(content.encode())
        if request.param == "whole":
            return read_csv_folder(spark, str(tmp_path))
        partition_bytes = max(sum(map(len, files.values())) // 60, 7)
        configure({"spark.sql.files.maxPartitionBytes": str(partition_bytes)})
        return read_csv_folder(spark, str(tmp_path), task_bytes=8)

    return create_csv_files


def test_columns_are_matched_by_name_and_files_ordered_by_code_point(folder_of):
    files = folder_of(
        {
            "MOCK_DATA (2).csv": "id\n5",
            "MOCK_DATA (10) a+b 5%.csv": (
                '\ufeff"store_name",id,id,x\r\n\r\n" a,""b""\r\n",007,8,9\r\n'
            ),
            FILE_NAME: '\nid,store_name\n1,c:\\d 12"\n\n"NA"\n \n',
            "MOCK_DATA (3).csv": "id,store_name\n",
            "MOCK_DATA.csv": "id\n6\n",
            "mock_data (4).csv": "id\n7\n",
        }
    )
    records_df = files.in_arrival_order(files.records())
    assert_same_rows(
        records_df.select(
            "seq", "source_file", "row_no", "id", "store_name", "sale_date"
        ),
        [
            (1, FILE_NAME, 1, "1", 'c:\\d 12"', None),
            (2, FILE_NAME, 2, None, None, None),
            (3, FILE_NAME, 3, " ", None, None),
            (4, "MOCK_DATA (10) a+b 5%.csv", 1, "007", ' a,"b"\r\n', None),
            (5, "MOCK_DATA (2).csv", 1, "5", None, None),
        ],
    )
    assert dict(files.record_counts().collect())["MOCK_DATA (3).csv"] == 0


def test_random_quoting_matches_python_csv_module(folder_of):
    rng = random.Random(3)

    def generate_field() -> str:
        if rng.random() < 0.4:
            return rng.choice(["", "a", 'b"', ' "c', "NULL", 'd""e'])
        tokens = rng.choices(['""', "\n", "\r\n", ",", "é"], k=rng.randrange(9))
        return "".join(['"', *tokens, '"'])

    lines = (
        ",".join(generate_field() for _ in range(rng.randint(1, 3)))
        for _ in range(1500)
    )
    terminated_lines = (line + rng.choice(["\n", "\r\n"]) for line in lines)
    content = "".join(["id,store_name,sale_date\n", *terminated_lines])
    rows = [row for row in csv.reader(io.StringIO(content, newline="")) if row][1:]
    expected = [
        (
            row_no,
            *(
                None if value in NULL_TOKENS else value
                for value in (row + ["", ""])[:3]
            ),
        )
        for row_no, row in enumerate(rows, start=1)
    ]
    records_df = folder_of({FILE_NAME: content}).records()
    assert_same_rows(
        records_df.select("row_no", "id", "store_name", "sale_date"), expected
    )


def test_long_field_can_span_multiple_splits(folder_of):
    description = 'line "one",\n\n' * 20_000
    escaped = description.replace('"', '""')
    files = folder_of({FILE_NAME: f'id,product_description\n1,"{escaped}"\n2,short\n'})
    records_df = files.records().select("row_no", "product_description")
    assert_same_rows(records_df, [(1, description), (2, "short")])


def test_messages_include_all_header_columns_and_lineage(folder_of):
    files = folder_of({FILE_NAME: "coupon,id,_event_id,coupon,x\nNA,7.0,old,2\n"})
    [message] = files.messages().collect()
    assert message.members == {
        "coupon": None,
        "id": "7.0",
        "x": None,
        "_event_id": f"{FILE_NAME}:7",
        "_source_file": FILE_NAME,
    }


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("id,sale_date\n1,2\n1,2,\n", "record 2 has surplus cells"),
        ('id,sale_date\n1,"open\n2,3\n', "never closed"),
        ('id,sale_date\n1,"open""', "never closed"),
    ],
)
def test_malformed_files_fail_the_job(folder_of, content, complaint):
    with pytest.raises(PySparkException, match=complaint):
        folder_of({FILE_NAME: content}).records().collect()


@pytest.mark.parametrize("read", [CsvFiles.records, CsvFiles.record_counts])
def test_extra_fields_raise_even_if_no_column_is_selected(folder_of, read):
    files = folder_of({FILE_NAME: 'id,store_name\n1,"a,"",b"\n2,"c"d,\n'})
    with pytest.raises(PySparkException, match="record 2 has surplus cells"):
        read(files).count()


def test_folder_without_matching_files_raises(folder_of):
    with pytest.raises(FileNotFoundError):
        folder_of({"MOCK_DATA.csv": "id\n1\n"})


def test_restore_preserves_file_names_and_bytes(spark, tmp_path):
    files = {"a+b 50% (1).csv.gz": "\ufeffé\r\nno end", "empty": ""}
    folder = tmp_path / "in box"
    archive_df = spark.createDataFrame(
        files.items(), "file_name string, content string"
    )
    restore_files(archive_df, str(folder))
    assert {file.name: file.read_bytes().decode() for file in folder.iterdir()} == files


def test_restore_rejects_path_traversal(spark, tmp_path):
    archive_df = spark.createDataFrame(
        [("../outside", "x")], "file_name string, content string"
    )
    with pytest.raises(PySparkException, match="not a file name"):
        restore_files(archive_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside").exists()
