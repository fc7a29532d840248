"""Test batch, rate-limited and streaming publishing of CSV files to a topic."""

import csv
import io
import json
import re

import pytest
from tillstar.functions.csv_text import NULL_TOKENS
from tillstar.plans import publishing
from tillstar.streaming.csv_feed import verify_round_trip, watch_folder


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


def write_csv_file(directory, file_number: int | str, *ids) -> None:
    (directory / f"MOCK_DATA ({file_number}).csv").write_text(
        "\n".join(map(str, ["id", *ids]))
    )


def build_expected_messages(files: list[dict]) -> list[dict]:
    messages = []
    for name, content in sorted((file["file_name"], file["content"]) for file in files):
        buffer = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        rows = list(filter(None, csv.reader(buffer)))
        for row in rows[1:] if re.fullmatch(r"MOCK_DATA \(.*\.csv", name) else []:
            record = dict.fromkeys(rows[0], "") | dict(
                reversed(list(zip(rows[0], row)))
            )
            fields = {
                key: None if value in NULL_TOKENS else value
                for key, value in record.items()
            }
            row_id = fields["id"] and int(float(fields["id"]))
            messages.append(
                fields | {"_source_file": name, "_event_id": f"{name}:{row_id}"}
            )
    return messages


def test_every_record_is_published_in_order(
    spark, odd, odd_dir, warehouse, as_if_large
):
    result = publishing.publish_csv_messages(spark, odd_dir, warehouse.root.path)
    messages = build_expected_messages(odd["drop_files"])
    published = result.orderBy("seq").collect()
    assert [json.loads(row.payload) for row in published] == messages
    assert any("Ýland" in row.payload for row in published)
    for seq, (row, message) in enumerate(zip(published, messages), start=1):
        lineage = seq, message["_source_file"], message["_event_id"]
        field_counts = len(message), list(message.values()).count(None)
        assert row[:-1] == (*lineage, *field_counts, message["customer_email"], None)
    sent_counts = dict(warehouse.snapshot().read(publishing.SENT_COUNTS).collect())
    assert (
        sent_counts.pop(publishing.TOTAL) == sum(sent_counts.values()) == len(messages)
    )
    assert sent_counts["MOCK_DATA (0).csv"] == 0
