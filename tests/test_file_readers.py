"""Tests for the CSV and JSON readers, with files both read whole and split across tasks."""

import hashlib
import json
import random

import pytest

from recordflow.sources import pieces
from recordflow.sources.csv_files import (
    CSV_FILE_PATTERN,
    detect_header_drift,
    read_csv_files,
)
from recordflow.sources.file_archive import unpack_files
from recordflow.sources.files import FileSet
from recordflow.sources.json_files import JSON_FILE_PATTERN, read_json_files
from tests import plain_python
from tests.support import create_df, settings, collect_tuples, write_files

# Synthetic test files, several of which are intentionally malformed.
EDGE_CASE_CSV_FILES = {
    "plain.csv": "a,b\n1,2\n1,2\n",
    "Other Order (1).CSV": '\ufeff"b",a\r\n\r\n" x ","5 Elm, ""B"""\r\nshort\r\n\n',
    "breaks.csv": 'a,b\n"one\n\ntwo\r\n""three""\n",C:\\dir\\\n"\n",\n',
    "stray.csv": 'a,b\n5" pipe,"x"y"\n""\n \n,\nlone\rreturn,end',
    "100%+[x]*.csv": "\n\na\né\n",
    "_hidden.csv": "a\nh\n",
    "export 09:30.csv": "\ufeffa,b\n" + '1,"two\nlines"\n\n' * 9 + "x" * 70,
    "reopened.csv": 'a,b\n"one\ntwo","open\n4,5\n',
    "empty.csv": "",
    "header.csv": "a,b",
    "repeated.csv": "a,A,a\n1,2,3\n",
    "overlong.csv": "a,b\n1,2\n1,2,\n",
    "unclosed.csv": 'a,b\n1,2\n3,"open\n4,5\n6,7\n',
}
EDGE_CASE_JSON_FILES = {
    "lines.jsonl": '{"a": 1}\r\n\n \t\n[1]\n{"a":\nnull\n {"A": " x ", "b": {"c": [1.50]}} ',
    "array.json": ' [\n {"a": "],\\"{", "b": [1, {"c": "\\\\"}]},\n "{}", 7 , {"a":1,"a":2}\n]\n',
    "at 9:30.json": '[{"a": "' + "x," * 40 + '"}, {"é": 1, "d": 2}]',
    "_cut.json": '[{"a": 1},',
    "single.json": '[{"a": 1, "b": 2}]',
    "none.json": " [ ] ",
    "empty.jsonl": "",
    "empty.json": "",
    "cut.json": '[{"a": 1}, {"a": 2',
    "open_string.json": '[{"a": 1}, {"a": "2}, {"a": 3}]',
    "object.json": '{"a": [1, 2], "b": 3}',
    "wrong_end.json": '[{"a": 1}, {"a": 2}}',
    "trailing.json": '[{"a": 1},]',
    "comma_after.json": '[{"a": 1}],',
    "two.json": '[{"a": 1}], [{"a": 2}]',
    "bad_element.json": '[{"a": 1}, {"a" 2}]',
}


@pytest.fixture(params=["whole", "split"])
def file_set(request, spark, tmp_path):
    """Yield a FileSet factory. Split mode treats every file as large and uses tiny input splits."""
    is_split = request.param == "split"
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "29"}

    def create_file_set(files, pattern="(?s).*"):
        folder = write_files(tmp_path / "drop [1] é", files)
        return FileSet(
            spark, folder, pattern, **({"whole_file_bytes": 0} if is_split else {})
        )

    with settings(spark, small_split_conf if is_split else {}):
        yield create_file_set


def assert_csv_matches_reference(file_set, files):
    parsed = read_csv_files(
        file_set(files | {"x.csv.bak": "a\n1", "old/x.csv": "a\n1"}, CSV_FILE_PATTERN)
    )
    expected = {
        name: plain_python.parse_csv_dicts(text) for name, text in files.items()
    }
    assert dict(collect_tuples(parsed.report, "source_file", "record_count")) == {
        name: None if records is None else len(records)
        for name, records in expected.items()
    }
    assert collect_tuples(parsed.records) == sorted(
        (
            name,
            row_number,
            plain_python.compact(record),
            plain_python.compute_fingerprint(record),
        )
        for name, records in expected.items()
        for row_number, record in enumerate(records or (), 1)
    )
    return parsed


def test_edge_case_csv_files_match_reference(file_set):
    parsed = assert_csv_matches_reference(file_set, EDGE_CASE_CSV_FILES)
    assert dict(
        collect_tuples(parsed.report.dropna(subset="problem"), "source_file", "problem")
    ) == {
        "repeated.csv": "repeated header name",
        "overlong.csv": "record longer than the header",
        "unclosed.csv": "unclosed quote",
        "reopened.csv": "unclosed quote",
    }


def test_random_csv_files_match_reference(file_set):
    rng = random.Random(7)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "\r", "x", " y", "é"]
    header = ",".join("abcdefghijkl") + "\n"
    files = {f"{n}.csv": header + "".join(rng.choices(tokens, k=90)) for n in range(60)}
    assert_csv_matches_reference(file_set, files)


def test_long_csv_field_is_not_truncated(spark, tmp_path):
    value = 'a "quote",\n' * 100_000
    folder = write_files(
        tmp_path, {"long.csv": 'a\n"' + value.replace('"', '""') + '"\n'}
    )
    [(data,)] = collect_tuples(read_csv_files(FileSet(spark, folder)).records, "data")
    assert json.loads(data) == {"a": value}


def test_edge_case_json_files_match_reference(file_set):
    parsed = read_json_files(
        file_set(EDGE_CASE_JSON_FILES | {"note.txt": "{}"}, JSON_FILE_PATTERN)
    )
    expected = {
        name: plain_python.parse_json_records(name, text)
        for name, text in EDGE_CASE_JSON_FILES.items()
    }
    expected_rows = [
        (name, row_number, record)
        for name, records in sorted(expected.items())
        for row_number, record in enumerate(records or (), 1)
    ]
    assert [
        (*row[:2], json.loads(row[2]), row[3]) for row in collect_tuples(parsed.records)
    ] == [
        (*row, plain_python.compute_fingerprint(row[2]))
        for row in expected_rows
        if isinstance(row[2], dict)
    ]
    assert collect_tuples(parsed.rejects, "source_file", "row_number", "reasons") == [
        (name, row_number, "invalid_json" if record is ... else "not_an_object")
        for name, row_number, record in expected_rows
        if not isinstance(record, dict)
    ]
    assert dict(collect_tuples(parsed.report, "source_file", "record_count")) == {
        name: (
            None
            if records is None
            else sum(isinstance(record, dict) for record in records)
        )
        for name, records in expected.items()
    }


def test_preserves_line_numbers(file_set):
    lines = [
        f"line {line_number}" if line_number % 3 else "" for line_number in range(1, 41)
    ]
    names = ["c/.hidden", "deep/er/a.txt", "e 9:30", "m.gz"]
    files = file_set(dict.fromkeys(names, "\n".join(lines) + "\n") | {"b.txt": "only"})
    assert collect_tuples(files.lines()) == [
        ("b.txt", 1, "only"),
        *(
            (name, line_number, line)
            for name in names
            for line_number, line in enumerate(lines, 1)
        ),
    ]
    if files.has_large_files():
        splits = collect_tuples(
            files.large_pieces("\n").select("name", "split").distinct()
        )
        assert all((name, 29 * 4) in splits for name in names)


def test_reads_deeply_nested_json(spark, tmp_path):
    nested_json = '{"a":' * 5000 + "[]" + "}" * 5000
    folder = write_files(
        tmp_path, {"a.json": f"[{{}}, {nested_json}]", "b.jsonl": nested_json}
    )
    for whole_file_bytes in (0, 1 << 20):
        parsed = read_json_files(
            FileSet(spark, folder, whole_file_bytes=whole_file_bytes)
        )
        assert collect_tuples(parsed.records)[1:] == [
            (*location, nested_json, hashlib.sha256(nested_json.encode()).hexdigest())
            for location in [("a.json", 2), ("b.jsonl", 1)]
        ]


def test_rejects_file_with_oversized_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_RECORD_BYTES", 100)
    contents = {
        "a.csv": 'a\n"' + "stray\n" * 50 + '"\n',
        "b.json": "[[" + "1," * 99 + "1]]",
    }
    files = FileSet(spark, write_files(tmp_path, contents), whole_file_bytes=50)
    for parsed in (
        read_csv_files(files.ending_in("v")),
        read_json_files(files.ending_in("n")),
    ):
        assert collect_tuples(parsed.report, "record_count", "problem") == [
            (None, pieces.OVERSIZED_RECORD_ERROR)
        ]
        assert parsed.records.isEmpty()


def test_contents_include_empty_and_hidden_files(spark, tmp_path):
    files = {
        "a": b"\xff\x00",
        "empty": b"",
        ".dot": b"d",
        "_in/b": b"b",
        "k=v/c": b"c",
        "9:30": b"t",
    }
    assert (
        dict(collect_tuples(FileSet(spark, write_files(tmp_path, files)).contents()))
        == files
    )


@pytest.mark.parametrize("read", [read_csv_files, read_json_files])
@pytest.mark.parametrize("subfolder", ["", "missing"])
def test_empty_or_missing_folder_returns_no_rows(spark, tmp_path, read, subfolder):
    parsed = read(FileSet(spark, str(tmp_path / subfolder)))
    assert collect_tuples(parsed.report) == collect_tuples(parsed.records) == []


def test_detects_header_drift(file_set):
    files = {
        "a.csv": '\ufeff"y",x, z,w,w,Z\n1',
        "b.csv": "",
        "c.csv": "x,y,z,x,X\n",
        "late.csv": "\r\n" * 50 + "x,y,z\n1,2,3\n",
        "long.csv": 'x,"' + "\n" * 70 + '",y,z\n1\n',
        "unclosed.csv": 'x,y,"z\n' + "1,2,3\n" * 20,
    }
    assert collect_tuples(detect_header_drift(file_set(files), ["x", "y", "z"])) == [
        ("a.csv", "", "z", " z,w,w", True, True),
        ("b.csv", "x,y,z", "", "", False, False),
        ("c.csv", "", "", "", False, True),
        ("late.csv", "", "", "", False, False),
        ("long.csv", "", "", "\n" * 70, False, False),
        ("unclosed.csv", "z", "", "", False, False),
    ]


def test_unpacking_restores_files_byte_for_byte(spark, tmp_path):
    schema = {"file_path": "string", "file_text": "string"}
    files = {"a b/c%20#?.csv.gz": "\ufeffé\r\n", "empty": ""}
    for _ in range(2):
        assert (
            unpack_files(create_df(spark, schema, files.items()), str(tmp_path / "x y"))
            == 2
        )
    with pytest.raises(Exception, match="exists with other content"):
        unpack_files(
            create_df(spark, schema, [("empty", "no longer")]), str(tmp_path / "x y")
        )
    assert {
        name: (tmp_path / "x y" / name).read_bytes().decode() for name in files
    } == files
    with pytest.raises(Exception, match="outside the folder"):
        unpack_files(
            create_df(spark, schema, [("../escape", "")]), str(tmp_path / "x y")
        )
