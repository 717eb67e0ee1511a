"""Tests for reading and writing CSV tables and importing per-symbol files."""

import csv
import os
import random
import shutil
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from factorloom.operators.prices import closing_bars
from factorloom.plans.backtests import backtest_report
from factorloom.sources import csv_records, importing
from factorloom.sources.catalog import ADJ_FACTORS, read_table
from factorloom.sources.csv_tables import scan_table_csv, write_table_csv
from factorloom.sources.importing import import_downloads
from tests.comparing import collect_column, collect_rows

BAR_TYPES = {"trade_date": "date", "close": "double", "seq": "bigint"}

# Synthetic portfolio IDs that incorrect CSV quoting, escaping or trimming would corrupt.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "back\\slash\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "dos\r\nlines",
        "lone\rreturn",
        "\n",
        "tab\t",
        "#hash",
        "null",
        "青石 é",
        None,
    ),
]


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.fixture
def split_files(monkeypatch, with_settings):
    """Return a function that makes readers split files larger than 20 bytes into blocks of the given size."""

    def enable_splitting(block_bytes):
        for module in ("by_symbol", "csv_tables"):
            monkeypatch.setattr(f"factorloom.sources.{module}.MAX_WHOLE_FILE_BYTES", 20)
        with_settings({"spark.sql.files.maxPartitionBytes": str(block_bytes)})

    return enable_splitting


@pytest.fixture(params=["read whole", "split"])
def any_file_size(request, split_files):
    if request.param == "split":
        split_files(32)


@pytest.mark.parametrize("block_bytes", [None, 150])
def test_csv_round_trip_is_lossless(spark, frame, tmp_path, split_files, block_bytes):
    if block_bytes:
        split_files(block_bytes)
    numbers = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, None]
    days = [date(2023, 1, 31), None, date(1, 1, 1)]
    df = frame(
        "id STRING, day DATE, weight DOUBLE, seq BIGINT, last STRING",
        *(
            (text, days[n % 3], numbers[n % 4], 2**62 + n, text)
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ),
    )
    for _ in range(2):
        write_table_csv(df, f"{tmp_path}/table")
    assert collect_rows(
        scan_table_csv(spark, f"{tmp_path}/table", dict(df.dtypes))
    ) == collect_rows(df)


@pytest.mark.usefixtures("any_file_size")
def test_scan_resolves_columns_by_header_name(spark, tmp_path):
    csv_dir = write_files(
        tmp_path, {"t.csv": "seq,extra,close,trade_date\r\n7,x,NaN,2023-01-31\r\n"}
    )
    for line_breaks in (True, False):
        df = scan_table_csv(spark, csv_dir, BAR_TYPES, line_breaks=line_breaks)
        assert collect_rows(df) == [("2023-01-31", None, 7)]
    with pytest.raises(ValueError, match="lacks required columns: open"):
        scan_table_csv(spark, csv_dir, {"open": "double"})


def test_scan_raises_on_malformed_date(spark, tmp_path):
    csv_dir = write_files(tmp_path, {"t.csv": "trade_date,close,seq\n2023-02-30,1,1\n"})
    with pytest.raises(PySparkException, match="Malformed date"):
        scan_table_csv(spark, csv_dir, BAR_TYPES).collect()


@pytest.mark.parametrize(("line_end", "block_bytes"), [("\n", 61), ("\r\n", 500)])
def test_parallel_scan_preserves_multiline_fields_and_row_order(
    spark, tmp_path, split_files, line_end, block_bytes
):
    # Synthetic data: fields that look like records or the header, and one that spans many blocks.
    rng = random.Random(block_bytes)
    edge_cases = [*EDGE_CASE_STRINGS[:-1], "\n1,a,b\n", "\nn,first,last\n", '"\n"\n\n']
    rows = [
        (n, *rng.choices(edge_cases if n % 50 < 20 else ["plain"], k=2))
        for n in range(150)
    ]
    rows[70] = (70, 200 * "long\n", "\n")
    with open(tmp_path / "a.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator=line_end)
        writer.writerows([("n", "first", "last"), *rows])
    csv_dir = write_files(
        tmp_path,
        {"b.csv": "n,first,last\n150,x,", "c.csv": "\nn,first,last\n\n151,first,last"},
    )

    split_files(block_bytes)
    df = scan_table_csv(
        spark,
        csv_dir,
        {"n": "int", "first": "string", "last": "string"},
        order_as="place",
    )
    actual = df.orderBy("place").collect()
    assert [row[:3] for row in actual] == [
        *rows,
        (150, "x", None),
        (151, "first", "last"),
    ]
    assert len({row.place.file_block_start for row in actual}) > 2000 / block_bytes
    line_ids = [row.place.line for row in actual]
    assert len(set(line_ids)) == len(line_ids) and line_ids[:150] == sorted(
        line_ids[:150]
    )


def test_blocks_without_multiline_fields_are_not_shuffled(
    spark, tmp_path, split_files, monkeypatch
):
    lines = [f'{n},"a, ""b"""\n' for n in range(1000)]
    lines[500] = '500,"two\nlines"\n'
    shuffled_row_counts = []
    original_rejoin = csv_records._rejoined

    def spy_rejoin(lines_df):
        shuffled_row_counts.append(lines_df.count())
        return original_rejoin(lines_df)

    split_files(1000)
    monkeypatch.setattr(csv_records, "_rejoined", spy_rejoin)
    df = scan_table_csv(
        spark,
        write_files(tmp_path, {"t.csv": "".join(["n,text\n", *lines])}),
        {"text": "string"},
    )
    assert collect_rows(df.groupBy("text").count()) == [
        ('a, "b"', 999),
        ("two\nlines", 1),
    ]
    assert (
        shuffled_row_counts[0] < 100
        and df.selectExpr("spark_partition_id()").distinct().count() > 10
    )


def test_large_file_without_multiline_fields_is_split_without_staging(
    spark, tmp_path, split_files
):
    split_files(1000)
    text = "trade_date,ts_code,weight\n" + "".join(
        f'2023-01-02,"A, ""B""",{n}\n' for n in range(500)
    )
    df = importing.read_rebalance_csv(spark, write_files(tmp_path, {"t.csv": text}))
    assert df.inputFiles() == [(tmp_path / "t.csv").as_uri()]
    assert df.selectExpr("spark_partition_id()").distinct().count() > 10
    assert collect_column(df, "weight", "seq") == list(range(500))


@pytest.mark.parametrize("neighbour", ["a line of its own", "a line\nand another"])
@pytest.mark.usefixtures("any_file_size")
def test_unescaped_quotes_are_literal_in_file_without_multiline_fields(
    spark, tmp_path, neighbour
):
    files = {
        "t.csv": 'n,text\n1,5" disk\n2,plain\n3,8" disk\n4,3" disk\n',
        "u.csv": f'n,text\n5,"{neighbour}"\n',
    }
    df = scan_table_csv(
        spark, write_files(tmp_path, files), {"n": "int", "text": "string"}
    )
    assert collect_column(df, "text", "n") == [
        '5" disk',
        "plain",
        '8" disk',
        '3" disk',
        neighbour,
    ]


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ('n,text\n1,"never closed\n2,b\n', "Broken quotes"),
        ('n,text\n1,"never closed\n' + 100 * "2,b\n", "stays open"),
        ('n,text\n1,5" disk\n2,8" disk\n3,"a\nb"\n', "Broken quotes"),
        ("n,text\n1,too,many,cells\n", "MALFORMED"),
        ("text,n\n111111,222222222\n", "header"),
    ],
    ids=["unclosed", "long unclosed", "stray", "cells", "header"],
)
@pytest.mark.parametrize(
    "neighbour", ["1,fine\n", '1,"fi\nne"\n'], ids=["plain", "with line breaks"]
)
def test_scan_raises_on_malformed_large_file(
    spark, tmp_path, split_files, monkeypatch, text, message, neighbour
):
    # Synthetic data: deliberately malformed files.
    csv_dir = write_files(
        tmp_path, {"a.csv": "n,text\n" + 10 * neighbour, "b.csv": text}
    )
    split_files(32)
    monkeypatch.setattr(csv_records, "MAX_QUOTED_BYTES", 100)
    with pytest.raises((ValueError, PySparkException, Py4JJavaError), match=message):
        scan_table_csv(spark, csv_dir, {"n": "int", "text": "string"}).collect()


def test_downloads_are_appended_exactly_once_and_in_order_after_interruption(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path / "tables")
    for day, factors in enumerate([(1, 2), (3, 3), (4,)], start=1):
        (tmp_path / str(day)).mkdir()
        lines = "".join(f"20230103,{factor}\n" for factor in factors)
        write_files(
            tmp_path / str(day), {"000001.XA.csv": f"trade_date,adj_factor\n{lines}"}
        )

    def import_and_read(day):
        import_downloads(
            spark, {ADJ_FACTORS: f"{tmp_path}/{day}"}, data_dir, datetime(2023, 5, day)
        )
        return collect_column(
            read_table(spark, data_dir, ADJ_FACTORS), "adj_factor", "seq"
        )

    def write_then_interrupt(*args, original_write_json=importing.write_json):
        original_write_json(*args)
        raise KeyboardInterrupt

    assert import_and_read(1) == [1, 2]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(importing, "write_json", write_then_interrupt)
        import_and_read(2)
    assert (
        import_and_read(3)
        == import_and_read(2)
        == import_and_read(3)
        == [1, 2, 3, 3, 4]
    )


def test_downloads_are_deduplicated_by_content_and_fetch_date_not_mtime(
    spark, tmp_path
):
    data_dir = str(tmp_path / "tables")
    for name, factor in (("first", 1), ("corrected", 2)):
        (tmp_path / name).mkdir()
        write_files(
            tmp_path / name,
            {"000001.XA.csv": f"trade_date,adj_factor\n20230103,{factor}\n"},
        )

    def import_and_read(name, day):
        import_downloads(
            spark,
            {ADJ_FACTORS: f"{tmp_path}/{name}"},
            data_dir,
            day and datetime(2023, 5, day),
        )
        return collect_column(
            read_table(spark, data_dir, ADJ_FACTORS), "adj_factor", "seq"
        )

    assert (import_and_read("first", 1), import_and_read("corrected", None)) == (
        [1],
        [1, 2],
    )
    os.utime(tmp_path / "first" / "000001.XA.csv", (0, 0))
    shutil.copytree(tmp_path / "first", tmp_path / "copied")
    assert (
        import_and_read("first", 1)
        == import_and_read("copied", None)
        == import_and_read("corrected", None)
        == [1, 2]
    )
    assert import_and_read("first", 3) == [
        1,
        2,
        1,
    ], "the vendor took the correction back"


def test_import_coalesces_small_files_and_restores_spark_conf(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    data_dir = tmp_path / "tables"
    (tmp_path / "download").mkdir()
    files = {
        f"{n:06}.XA.csv": f"trade_date,adj_factor\n09990103,{n}\n"
        for n in range(64 * n_cores)
    }
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    import_downloads(
        spark, {ADJ_FACTORS: write_files(tmp_path / "download", files)}, str(data_dir)
    )

    stored_rows = collect_rows(
        spark.read.parquet(ADJ_FACTORS.path(data_dir)),
        "ts_code",
        "trade_date",
        "adj_factor",
    )
    assert stored_rows == [
        (name.removesuffix(".csv"), "09990103", n) for n, name in enumerate(files)
    ]
    assert len(list(data_dir.glob("*/*.parquet"))) <= n_cores + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost
