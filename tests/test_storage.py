"""Tests for declared schemas, crash-safe table storage and table update jobs."""

import random
from itertools import permutations
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from factorloom.operators.versions import DAY_KEY, latest_versions
from factorloom.sources.catalog import read_table
from factorloom.sources.files import read_json, write_json
from factorloom.sources.layers import Layer
from factorloom.sources.scratch import materialize, scratch_scope, get_scratch_root
from factorloom.sources.stored_table import LayeredTable
from tests.comparing import collect_rows

BARS_SCHEMA = "ts_code STRING, trade_date DATE, close DOUBLE, seq BIGINT"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def list_parquet_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_replace_writes_only_updated_symbols_and_preserves_others(
    spark, frame, tmp_path
):
    path = str(tmp_path / "table")
    initial_df = frame(
        BARS_SCHEMA,
        ("A", "2023-01-02", 1, 1),
        ("A", "2023-01-03", 2, 2),
        ("B", "2023-01-02", 3, 3),
    )
    LayeredTable(spark, path).replace(initial_df)

    table = LayeredTable(spark, path)
    update_df = frame(BARS_SCHEMA, *2 * [("A", "2023-01-04", 4, 4)])
    initial_files = list_parquet_files(table)
    for batch_df in (update_df, update_df, update_df.limit(0)):
        files_before = list_parquet_files(table)
        table.replace(batch_df)
        assert initial_files < list_parquet_files(table) and len(table.layers()) == 2
        assert (
            sum(
                pq.read_metadata(file).num_rows
                for file in list_parquet_files(table) - files_before
            )
            == batch_df.count()
        )
    assert collect_rows(table.read(), "ts_code", "close") == [
        ("A", 4),
        ("A", 4),
        ("B", 3),
    ]
    with pytest.raises(ValueError, match="is keyed by"):
        LayeredTable(spark, path, DAY_KEY).read()


def test_upserts_are_commutative_and_preserve_existing_files(spark, frame, tmp_path):
    initial_df = frame(
        BARS_SCHEMA, ("A", "2022-05-02", 1, 1), ("A", "2023-01-02", 2, 2)
    )
    batches = [
        frame(BARS_SCHEMA, ("A", "2023-01-02", None, 9), ("B", "2023-01-02", 3, 3)),
        frame(
            BARS_SCHEMA,
            ("A", "2023-01-02", 5, 5),
            ("B", "2023-01-02", 4, 4),
            ("B", "2023-01-02", 4, 4),
        ),
    ]
    for i, ordered_batches in enumerate(permutations(batches)):
        table = LayeredTable(spark, f"{tmp_path}/{i}", DAY_KEY)
        table.upsert(initial_df, latest_versions)
        initial_files = list_parquet_files(table)
        for batch_df in (*ordered_batches, ordered_batches[0]):
            assert table.upsert(batch_df, latest_versions).count() == 2
        assert collect_rows(table.read(), "seq", "close") == [(1, 1), (4, 4), (9, None)]
        assert initial_files < list_parquet_files(table)


def test_small_updates_are_compacted_without_rewriting_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("factorloom.sources.stored_table.MAX_LAYERS", 3)
    table = LayeredTable(spark, str(tmp_path / "table"), ["id"])
    table.replace(spark.range(10_000).selectExpr("id", "0 AS n"))
    large_files = list_parquet_files(table)
    for batch_id in range(1, 7):
        table.replace(
            spark.range(batch_id, batch_id + 2).selectExpr("id", f"{batch_id} AS n")
        )
    assert collect_rows(table.read().filter("id < 9"), "n") == [
        (n,) for n in (0, 0, 1, 2, 3, 4, 5, 6, 6)
    ]
    assert large_files < list_parquet_files(table)
    assert len(list_parquet_files(table) - large_files) <= 2


@pytest.fixture
def opened_files(monkeypatch):
    """Record the table data files scanned during the test, and limit each file to ten rows."""
    scanned_files, original_scan = [], Layer.scan

    def spy_scan(layer, *args):
        scanned_files.extend(layer.files)
        return original_scan(layer, *args)

    monkeypatch.setattr("factorloom.sources.layers.MAX_ROWS_PER_FILE", 10)
    monkeypatch.setattr(Layer, "scan", spy_scan)
    return scanned_files


def test_upsert_prunes_files_by_key_range(spark, frame, tmp_path, opened_files):
    table = LayeredTable(spark, str(tmp_path / "table"), DAY_KEY)
    table.replace(
        frame(
            BARS_SCHEMA,
            *(
                (symbol, f"2023-01-{day}", 1, 1)
                for day in range(10, 30)
                for symbol in "ABCDEé"
            ),
        )
    )
    (base_layer,) = table.layers()
    assert len(base_layer.files) == 12

    def upsert_and_get_scanned_ranges(*keys):
        opened_files.clear()
        table.upsert(
            frame(BARS_SCHEMA, *((*key, 2, 2) for key in keys)), latest_versions
        )
        return [
            (*file.ranges["ts_code"], file.ranges["trade_date"][0])
            for file in base_layer.files
            if file in opened_files
        ]

    assert upsert_and_get_scanned_ranges(("C", "2023-01-25")) == [
        ("C", "C", "2023-01-20")
    ]
    scanned_ranges = upsert_and_get_scanned_ranges(
        ("A", "2023-01-10"), ("é", "2023-01-19")
    )
    assert scanned_ranges == [("A", "A", "2023-01-10"), ("é", "é", "2023-01-10")]
    assert (
        upsert_and_get_scanned_ranges(*((symbol, "2023-01-30") for symbol in "ABCDEé"))
        == []
    )
    assert collect_rows(table.read().groupBy("seq").count()) == [(1, 117), (2, 9)]


def test_file_is_dropped_from_manifest_when_all_its_keys_are_overwritten(
    spark, tmp_path, opened_files
):
    def replace_id_range(start, stop):
        table = LayeredTable(spark, str(tmp_path / "table"), ["id"])
        table.replace(spark.range(start, stop).selectExpr("id", f"{stop} AS n"))
        return table, [
            [file.ranges["id"] for file in layer.files] for layer in table.layers()
        ]

    assert replace_id_range(0, 20)[1] == [[[0, 9], [10, 19]]]
    assert replace_id_range(0, 5)[1] == [[[0, 9], [10, 19]], [[0, 4]]]
    table, ranges = replace_id_range(0, 11)
    assert ranges == [[[10, 19]], [[0, 9], [10, 10]]]
    assert sorted(Path(path).suffix for path in table.unused_paths()) == [
        "",
        ".parquet",
    ]
    assert collect_rows(table.read().groupBy("n").count()) == [(11, 11), (20, 9)]

    table, ranges = replace_id_range(0, 20)
    assert ranges == [[[0, 9], [10, 19]]] and len(table.unused_paths()) == 3


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_random_updates_match_reference_dict(
    spark, frame, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "factorloom.operators.skew.MAX_BROADCAST_KEY_BYTES", broadcast_bytes
    )
    monkeypatch.setattr("factorloom.sources.layers.MAX_ROWS_PER_FILE", 3)
    monkeypatch.setattr("factorloom.sources.stored_table.MAX_LAYERS", 4)
    table, expected, rng = (
        LayeredTable(spark, str(tmp_path / "table")),
        {},
        random.Random(broadcast_bytes),
    )
    for batch_id, n_keys in enumerate([0, 12, 3, 5, 0, 1, 2, 7]):
        rows_by_key = {
            str(key): rng.randint(1, 5) * [(str(key), batch_id)]
            for key in rng.sample(range(14), n_keys)
        }
        table.replace(
            frame(
                "ts_code STRING, n BIGINT",
                *(row for rows in rows_by_key.values() for row in rows),
            )
        )
        expected |= rows_by_key
    assert collect_rows(table.read()) == sorted(
        row for rows in expected.values() for row in rows
    )


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = LayeredTable(spark, str(tmp_path / "table"))
    table.replace(
        spark.range(0, 8000, 1, 16).selectExpr(
            "string(IF(id % 2 = 0, 0, id)) AS ts_code"
        )
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in list_parquet_files(table))
        < 2000
    )


def test_manifest_without_file_list_supports_read_and_upsert(spark, frame, tmp_path):
    table = LayeredTable(spark, str(tmp_path / "table"))
    table.replace(
        frame(BARS_SCHEMA, ("A", "2023-01-02", 1, 1), ("B", "2023-01-02", 2, 2))
    )
    manifest = read_json(spark, f"{table.path}/_table.json")
    del manifest["layers"][0]["files"]
    write_json(spark, f"{table.path}/_table.json", manifest)
    table.upsert(frame(BARS_SCHEMA, ("A", "2023-01-03", 3, 3)), latest_versions)
    assert collect_rows(table.read(), "seq") == [(1,), (2,), (3,)]


def test_crash_before_manifest_commit_leaves_table_unchanged(
    spark, frame, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    update_df = frame(BARS_SCHEMA, ("A", "2023-01-02", 7, 3))
    LayeredTable(spark, path).replace(
        frame(BARS_SCHEMA, ("A", "2023-01-02", 1, 1), ("B", "2023-01-02", 2, 2))
    )

    def simulate_crash(*_):
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr("factorloom.sources.stored_table.write_json", simulate_crash)
        LayeredTable(spark, path).replace(update_df)
    table = LayeredTable(spark, path)
    assert collect_rows(table.read(), "ts_code", "close") == [("A", 1), ("B", 2)]
    table.replace(update_df)
    assert collect_rows(table.read(), "ts_code", "close") == [("A", 7), ("B", 2)]
    assert len(table.unused_paths()) == 1


def test_read_json_recovers_old_or_new_content_after_partial_write(spark, tmp_path):
    path = tmp_path / "state.json"
    copy_path = tmp_path / "state.json.copy"
    # Synthetic data: truncated files, as a killed job would leave them.
    for main_text, copy_text, expected in [
        (None, '{"n": ', None),
        ('{"n": 1}', '{"n": ', {"n": 1}),
        ("", '{"n": 2}', {"n": 2}),
    ]:
        copy_path.write_text(copy_text)
        if main_text is not None:
            path.write_text(main_text)
        assert read_json(spark, str(path)) == expected
    assert path.read_text() == '{"n": 2}'


def test_failed_update_leaves_table_unchanged(spark, frame, tmp_path):
    table = LayeredTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame(BARS_SCHEMA, ("A", "2023-01-02", 1, 1)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.update_columns(
            lambda df: df.selectExpr("*", "int(raise_error('stop')) AS x")
        )
    assert collect_rows(table.read()) == [("A", "2023-01-02", 1, 1)]


def test_materialized_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.is_relative_to(urlparse(get_scratch_root(spark)).path)
        assert path.exists()
    assert not path.exists()
