"""Tests for the star schema's relational backend, using an embedded, in-process database."""

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows
from tests.made_up import create_messages_df, sale, make_topic_rows
from tests.one_by_one import OneByOneStar, assert_same_star
from tillstar.plans.loading import load_messages
from tillstar.plans.star import set_up_star
from tillstar.sources.database import (
    STATE_TABLE,
    DatabaseTransaction,
    embedded_database,
)
from tillstar.sources.dialects import get_dialect
from tillstar.sources.tables import Tables
from tillstar.sources.warehouse import ConcurrentCommitError


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def numbers(spark, database):
    """Create tables ``a`` and ``b``, each with a unique ``id`` column and one row with id 0."""
    transaction = database.begin()
    for name in "ab":
        transaction.create(name, "id bigint", unique=["id"])
        transaction.append(name, spark.range(1))
    transaction.commit()


def test_long_strings_and_padded_keys_are_preserved(spark, database):
    first = [sale(1, product_description="é" * 40_000), sale(2, customer_email="a")]
    second = [
        sale(1, product_description="b" * 50_000, customer_email="a ", _event_id="x ")
    ]
    batches = [
        make_topic_rows([*first, sale(_event_id="x")]),
        make_topic_rows(second, first_offset=9),
    ]
    for messages in batches:
        load_messages(create_messages_df(spark, messages), database)
    assert_same_star(database, OneByOneStar().load(sum(batches, [])))


def test_failed_statement_rolls_back_transaction(spark, database, numbers):
    transaction = database.begin()
    transaction.append("a", spark.range(1, 3))
    transaction.append("b", spark.range(1))
    transaction.state["note"] = 1
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        transaction.commit()
    assert_same_rows(database.read("a"), [(0,)])
    assert database.begin().state == {}
    assert database.table_names() == {"a", "b", STATE_TABLE}


def test_concurrent_commit_is_rejected(spark, database, numbers):
    first, second = database.begin(), database.begin()
    second.append("a", spark.range(1, 2))
    first.commit()
    with pytest.raises(ConcurrentCommitError):
        second.commit()
    assert_same_rows(database.read("a"), [(0,)])


def test_standard_sql_upsert_and_lookup(spark):
    dialect = get_dialect("jdbc:postgresql:sales")
    connection = duckdb.connect()
    schema = StructType.fromDDL("id bigint, name string, created_at timestamp_ntz")
    key, columns = schema[:1], schema.fieldNames()
    statements = [
        *dialect.creation("kinds", schema, unique=["id"]),
        *dialect.creation("stage", schema),
        "INSERT INTO kinds VALUES (1, 'kept', NULL), (2, 'old', NULL)",
        "INSERT INTO stage VALUES (2, NULL, '2025-01-01'), (3, 'new', NULL)",
        *dialect.upsert("kinds", "stage", columns, key, updated=["name"]),
    ]
    for statement in statements:
        connection.execute(statement)
    matched_rows = connection.sql(
        dialect.lookup("kinds", "stage", key, columns[1:])
    ).fetchall()
    assert_same_rows(matched_rows, [(2, None, None), (3, "new", None)])
    assert_same_rows(
        connection.table("kinds").fetchall(), [(1, "kept", None), *matched_rows]
    )


def test_key_that_derby_would_truncate_is_rejected(spark, database):
    with pytest.raises(
        PySparkException, match="customer_email is longer than the 32672"
    ):
        padded_messages = make_topic_rows([sale(customer_email="a" + " " * 32_672)])
        load_messages(create_messages_df(spark, padded_messages), database)


def test_constraints_are_declared_only_for_new_star_schema(
    spark, odd_dir, database, monkeypatch
):
    declared = []
    monkeypatch.setattr(
        DatabaseTransaction, "declare", lambda _, items: declared.extend(items)
    )
    monkeypatch.setattr(DatabaseTransaction, "commit", lambda _: None)
    set_up_star(database, Tables(spark, odd_dir))
    assert not declared
    set_up_star(database)
    script = "\n".join(get_dialect("jdbc:postgresql:sales").declaring(declared))
    for clause in (
        "PRIMARY KEY",
        "FOREIGN KEY",
        "DEFAULT CURRENT_TIMESTAMP",
        "AS IDENTITY",
    ):
        assert script.count(clause) == 7
    assert (
        'fact_sales ADD FOREIGN KEY ("sale_date_id") REFERENCES dim_date ("date_id")'
        in script
    )


def test_ids_are_reserved_from_externally_advanced_sequence(
    spark, database, monkeypatch
):
    lock, query = get_dialect("jdbc:postgresql:sales").reservation(
        "dim_date", "date_id", 40, 2
    )
    assert lock.startswith("LOCK TABLE dim_date") and query.endswith(
        ", 41) + 2, false) - 3"
    )
    monkeypatch.setattr(database.dialect, "reservation", lambda *_: ["VALUES 700"])
    load_messages(
        create_messages_df(spark, make_topic_rows([sale(1), sale(2)])), database
    )
    assert_same_rows(database.read("fact_sales").select("fact_id"), [(701,), (702,)])
