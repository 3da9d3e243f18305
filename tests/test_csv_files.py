"""CSV read and write tests, checked against Python's ``csv`` module. All data is synthetic."""

import csv
import gzip
import io
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rowferry.operators.inference import cast_inferred
from rowferry.plans.extracts import read_extract_files, read_order_line_files
from rowferry.sinks.csv_files import write_csv, write_each_file, write_extract
from rowferry.sources.csv_files import parse_csv, read_csv
from rowferry.sources.extract import Extract
from tests.support import csv_files, read_csv_output, collect_rows

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    "\\",
    " ",
    "\x00",
    "a",
    "\xe9",
    "\U0001f4de",
]


def random_records(seed: int, n_records: int, n_columns: int = 3) -> list[list[str]]:
    rng = Random(seed)
    return [
        [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))
            for _ in range(n_columns)
        ]
        for _ in range(n_records)
    ]


def as_csv(records: list[list[str]]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def parse_csv_texts(spark, *texts: str):
    return parse_csv(
        spark.createDataFrame(enumerate(texts), "file_id bigint, csv_text string")
    )


def collect_cells(df) -> list[list[str]]:
    return [
        cells
        for (cells,) in collect_rows(df.orderBy("file_id", "record_no").select("cells"))
    ]


def test_arbitrary_cells_round_trip(spark):
    records = random_records(1, 500)
    assert (
        collect_cells(parse_csv_texts(spark, "\ufeffa,b,c\r\n" + as_csv(records)))
        == records
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ('\n\r\n""\n \n,\n', [[""], [" "], ["", ""]]),
        ('19" rack,x\ny,2" pipe', [['19" rack', "x"], ["y", '2" pipe']]),
        ("a\rb,c\r\n", [["a\rb", "c"]]),
        ('"a\\",b', [["a\\", "b"]]),
        ('a,"never closed\nb,c', [["a", '"never closed'], ["b", "c"]]),
    ],
)
def test_parses_edge_case_lines(spark, body, expected):
    assert collect_cells(parse_csv_texts(spark, "h\n" + body)) == expected


def test_parses_very_long_cell(spark):
    record = ['say "x",\n' * 200_000, "end"]
    assert collect_cells(parse_csv_texts(spark, as_csv([["a", "b"], record]))) == [
        record
    ]


def test_pads_short_records_and_rejects_long_records(spark):
    extract = Extract.from_records(parse_csv_texts(spark, "a,b\n1\n1,2,3\n4,5"))
    valid_rows = sorted(collect_rows(extract.rows.select("record_no", "cells")))
    assert valid_rows == [(0, ["1", None]), (2, ["4", "5"])]
    assert collect_rows(extract.rejects.select("record_no", "cells")) == [
        (1, ["1", "2", "3"])
    ]


def test_type_inference_is_opt_in(spark):
    text = "Rooms,Zip,Size,Size,Wired?,Note,Fax\n7000,01234,1e3,1,TRUE,1,\nNULL,99999,2,2,false,x,"
    df = (
        Extract.from_records(parse_csv_texts(spark, text))
        .with_nulls(["", "NULL"])
        .to_table()
    )
    assert df.columns == ["Rooms", "Zip", "Size", "Size.1", "Wired?", "Note", "Fax"]
    assert collect_rows(df)[0] == ("7000", "01234", "1e3", "1", "TRUE", "1", None)
    assert repr(collect_rows(cast_inferred(df))) == repr(
        [
            (7000, "01234", 1000.0, 1, True, "1", None),
            (None, "99999", 2.0, 2, False, "x", None),
        ]
    )


def test_reads_large_file_across_partitions(strict_spark, tmp_path):
    multiline_records = [["a note over\n" * 3000, '"\n', ""]]
    records = random_records(2, 900) + multiline_records + random_records(3, 900)
    header = '\ufeff\r\n"two\nlines",x,x\n'
    (tmp_path / "a b.csv").write_bytes(
        f'{header}19" rack,1,2\n\n{as_csv(records)}end'.encode()
    )
    (tmp_path / "small.csv").write_text("h\n1\n")
    session = strict_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")

    df = read_csv(session, str(tmp_path), whole_file_bytes=100)

    actual = sorted(collect_rows(df.select("file_id", "record_no", "headers", "cells")))
    expected = [['19" rack', "1", "2"], *records, ["end"]]
    assert actual[:-1] == [
        (0, n, ["two\nlines", "x", "x.1"], r) for n, r in enumerate(expected)
    ]
    assert actual[-1] == (1, 0, ["h"], ["1"])


def test_reads_compressed_files_with_block_boundaries_inside_quotes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowferry.sources.csv_files._LINES_PER_BLOCK", 7)
    files = [
        [*random_records(n, 600), ["over\n" * 40, '"', ""], ["\ufeff"] * 3]
        for n in range(3)
    ]
    for n, records in enumerate(files):
        text = as_csv([["a\nb", "c", "d"], *records])
        (tmp_path / f"{n}.csv.gz").write_bytes(gzip.compress(text.encode("utf-8-sig")))
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")

    records = read_csv(session, str(tmp_path))

    assert collect_cells(records) == sum(files, [])
    assert collect_rows(records.select("headers").distinct()) == [(["a\nb", "c", "d"],)]


@pytest.fixture(params=["small", "large", "compressed"])
def read_bytes(request, spark, tmp_path):
    """Return a function that reads the given bytes as a small, large or compressed CSV file."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")

    def read(content: bytes, *encoding: str) -> list[tuple]:
        is_compressed = request.param == "compressed"
        path = tmp_path / ("export.csv.gz" if is_compressed else "export.csv")
        path.write_bytes(gzip.compress(content) if is_compressed else content)
        limits = {"whole_file_bytes": 1 if request.param == "large" else 10**6}
        df = read_csv(session, str(path), *encoding, max_record_bytes=2000, **limits)
        return sorted(collect_rows(df.select("record_no", "headers", "cells")))

    return read


def test_all_read_modes_return_same_records(read_bytes):
    text = '"a\nb",c\r\nCafé,"€,\n"\n\nend'
    expected = [(0, ["a\nb", "c"], ["Café", "€,\n"]), (1, ["a\nb", "c"], ["end"])]
    assert read_bytes(text.encode("utf-8-sig")) == expected
    assert read_bytes(text.encode("cp1252"), "cp1252") == expected


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"h\nCaf\xe9\n", "the text is not valid utf-8"),
        (b'h\na\n"b\n' + b"c\n" * 3000, "a quote in record 1 is never closed"),
        (b'h\na\n"b\n' + b"c\n" * 3000 + b'd"\ne\n', "record 1 is too long"),
    ],
    ids=["bytes", "unclosed", "stray"],
)
def test_all_read_modes_reject_malformed_file_with_same_error(
    read_bytes, content, reason
):
    with pytest.raises(Exception, match=f"cannot read .*export.csv.*: {reason}"):
        read_bytes(content)


def test_directory_and_table_sources_return_same_records(spark, awkward_dir, tmp_path):
    for file in spark.read.parquet(f"{awkward_dir}/extract_file.parquet").collect():
        (tmp_path / file.entity).mkdir(exist_ok=True)
        (tmp_path / file.entity / f"f{file.file_id}.csv").write_bytes(
            file.csv_text.encode()
        )
    jobs = {
        read_extract_files: tmp_path,
        read_order_line_files: tmp_path / "order_lines",
    }
    for job, csv_dir in jobs.items():
        table_rows = collect_rows(job(spark, awkward_dir).drop("file_id"))
        csv_rows = collect_rows(
            job(spark, awkward_dir, csv_dir=str(csv_dir)).drop("file_id")
        )
        assert table_rows and sorted(csv_rows, key=repr) == sorted(table_rows, key=repr)


def test_write_preserves_values_and_order_across_files(strict_spark, out):
    records = random_records(4, 300)
    rows = [(-i, *record) for i, record in enumerate(reversed(records))]
    df = strict_spark.createDataFrame(rows, ["pos", "a.1", "b,c", " d"])
    write_extract(Extract.from_table(df, ["pos"], df.columns[1:]), out)
    assert len(csv_files(out)) > 1
    assert read_csv_output(out) == [["a.1", "b,c", " d"], *records]


def test_splits_large_extract_into_files_with_headers(spark, out):
    numbers = [[str(n)] for n in range(150_000)]
    extract = Extract.from_records(parse_csv_texts(spark, as_csv([["n"], *numbers])))
    write_csv(extract.to_table().coalesce(1), f"{out}/together")
    write_each_file(extract, f"{out}/apart")
    for subdir in ("together", "apart"):
        assert len(csv_files(f"{out}/{subdir}")) == 2
        assert read_csv_output(f"{out}/{subdir}") == [["n"], *numbers]


def test_write_preserves_empty_single_column_rows(spark, out):
    write_csv(
        spark.createDataFrame([("",), (None,), ("x",)], "a string").coalesce(1), out
    )
    assert read_csv_output(out) == [["a"], [""], [""], ["x"]]


def test_writes_merged_or_per_file_schemas(spark, out):
    extract = Extract.from_records(
        parse_csv_texts(spark, 'a,c\n1,"x,""y"""', "a,b,c\n2,,3\n4", 'a\n""')
    )
    write_extract(extract, f"{out}/together")
    write_each_file(extract, f"{out}/apart")
    assert read_csv_output(f"{out}/together") == [
        ["a", "b", "c"],
        ["1", "", 'x,"y"'],
        ["2", "", "3"],
        ["4", "", ""],
        ["", "", ""],
    ]
    assert csv_files(f"{out}/apart") == [
        [["a", "c"], ["1", 'x,"y"']],
        [["a", "b", "c"], ["2", "", "3"], ["4", "", ""]],
        [["a"], [""]],
    ]


def test_with_cell_replaces_in_place_or_appends(spark):
    extract = Extract.from_records(parse_csv_texts(spark, "a,S,b\n1,old,2", "a\n3"))
    updated_df = extract.with_cell("S", F.lit("new")).rows.orderBy("file_id")
    assert collect_rows(updated_df.select("headers", "cells")) == [
        (["a", "S", "b"], ["1", "new", "2"]),
        (["a", "S"], ["3", "new"]),
    ]


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "input.csv").write_text("a\n1\n")
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "input.csv").exists()
