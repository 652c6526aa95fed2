import re

import pytest

from sunledger.operators import lookup
from sunledger.sources.batch_table import BatchTable, WriteMode
from tests.builders import make_df
from tests.compare import plan, rows

SCHEMA = "id bigint, part int, label string"


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(
        spark, str(tmp_path / "table"), SCHEMA, key=("id",), partition_by=("part",)
    )


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().isEmpty()
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("part", "int"),
        ("label", "string"),
    ]


def test_append_upsert_and_replace(spark, table):
    table.append(
        make_df(
            spark, SCHEMA, [(1, 1, "a"), (1, 1, "b"), (2, 1, "c"), (None, 1, "no key")]
        )
    )
    table.upsert(
        make_df(spark, SCHEMA, [(1, 1, "d"), (3, 2, "e"), (None, 1, "no key")])
    )
    table.upsert(make_df(spark, SCHEMA, []))
    table.append(make_df(spark, SCHEMA, [(1, 1, "f")]))
    snapshot_df = table.read()
    assert [label for (label,) in rows(snapshot_df, "label")] == [
        "c",
        "d",
        "e",
        "f",
        "no key",
        "no key",
    ]

    table.replace(make_df(spark, SCHEMA, [(9, 9, "z")]))
    assert rows(table.read()) == [(9, 9, "z")]
    assert snapshot_df.count() == 6


def test_rows_and_journal_are_visible_only_after_commit(spark, table):
    batch = table.stage(
        make_df(spark, SCHEMA, [(1, 1, "a")]),
        journal=make_df(spark, "note string", [("seen",)]),
    )
    assert table.read().isEmpty() and table.read_journal("note string").isEmpty()
    assert rows(table.read_staged(batch)) == [(1, 1, "a")]

    table.commit(batch, WriteMode.APPEND)
    assert rows(table.read()) == [(1, 1, "a")] and rows(
        table.read_journal("note string")
    ) == [("seen",)]
    with pytest.raises(FileExistsError):
        table.commit(batch, WriteMode.APPEND)


def test_compaction_preserves_rows_journal_and_obsolete_folders(spark, table, tmp_path):
    table.upsert(
        make_df(spark, SCHEMA, [(1, 1, "a"), (2, 1, "b")]),
        journal=make_df(spark, "note string", [("seen",)]),
    )
    table.stage(make_df(spark, SCHEMA, [(2, 1, "abandoned")]))
    table.upsert(make_df(spark, SCHEMA, [(1, 1, "c")]))
    table.compact()

    assert rows(table.read()) == [(1, 1, "c"), (2, 1, "b")]
    assert rows(table.read_journal("note string")) == [("seen",)]
    obsolete = [
        tmp_path / f"table/rows/batch={batch_id}/part=1" for batch_id in (1, 2, 3, 4)
    ]
    assert table.obsolete_folders() == list(map(str, obsolete))
    assert all(folder.exists() for folder in obsolete)


def test_repeated_upserts_trigger_auto_compaction(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        SCHEMA,
        key=("id",),
        partition_by=("part",),
        compact_after=2,
    )
    records = [(0, 2, "apart"), (1, 1, "a"), (2, 1, "b"), (1, 1, "c"), (3, 1, "d")]
    for record in records:
        table.upsert(make_df(spark, SCHEMA, [record]))
    assert table.version() == 6 and table.folders(lambda _: True) == [
        "batch=1/part=2",
        "batch=7/part=1",
    ]
    assert rows(table.read()) == sorted(set(records) - {(1, 1, "a")})


@pytest.mark.parametrize("limit_bytes", [0, 2**20])
def test_upsert_rewrites_only_affected_partitions(
    spark, table, monkeypatch, as_on_a_cluster, limit_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit_bytes)
    table.append(make_df(spark, SCHEMA, [(1, 1, "a"), (2, 1, "b"), (3, 2, "c")]))
    table.upsert(make_df(spark, SCHEMA, [(1, 1, "d"), (4, 2, "e")]))
    assert [
        folder
        for folder in table.folders(lambda _: True)
        if folder.startswith("batch=1/")
    ] == ["batch=1/part=2"]
    assert rows(table.read(), "label") == [("b",), ("c",), ("d",), ("e",)]
    assert not re.search("Exchange|Join", plan(table.read()))


def test_upsert_requires_key(spark, tmp_path):
    with pytest.raises(ValueError, match="no key"):
        BatchTable(spark, str(tmp_path), SCHEMA).upsert(make_df(spark, SCHEMA, []))


def test_compaction_rejects_schema_mismatch(spark, table):
    table.append(make_df(spark, SCHEMA, [(1, 1, "a")]))
    with pytest.raises(ValueError, match="other columns"):
        BatchTable(spark, table.path, "id bigint").compact()
    assert rows(table.read()) == [(1, 1, "a")] and table.obsolete_folders() == []
