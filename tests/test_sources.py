from __future__ import annotations

import csv
import gzip
import itertools
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from airstrata.extract import ARCHIVE_SCHEMA
from airstrata.plans.raw import read_records
from airstrata.sources import lines, multiline
from airstrata.sources.delimited import DelimitedFormat
from airstrata.sources.folders import Folder, Journal
from airstrata.sources.scratch import Scratch, get_checkpoint_dir
from tests.samples import collect_multiset, make_df, collect_rows, session_settings


def reference_split_fields(line: str) -> list[str | None] | None:
    """Split a CSV line into fields, or return None if a quote is unclosed or misplaced."""
    fields, state = [""], "start"
    for character in line:
        if character == '"':
            if state == "bare":
                return None
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare" if state == "start" else state
    return None if state == "quoted" else [field or None for field in fields]


def read_numbered_lines(source: Folder, suffixes=()):
    return lines.number_lines(
        lines.scan_lines(source, suffixes), source, Scratch(source.spark)
    )


@pytest.mark.parametrize(
    "alphabet, longest", [('a," ', 7), (',"\\\r\0\ufeff\uffff#', 5)]
)
def test_parse_matches_reference_on_all_short_lines(spark, alphabet, longest):
    input_lines = [
        "".join(chars)
        for n in range(longest + 1)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    parsed_df = DelimitedFormat({"a": "string", "b": "string"}).parse(
        make_df(spark, "line string, line_text string", zip(input_lines, input_lines))
    )
    for line, a, b, is_bad in collect_rows(parsed_df):
        expected_fields = reference_split_fields(line)
        assert (None if is_bad else [a, b]) == (
            expected_fields if expected_fields and len(expected_fields) == 2 else None
        ), line


def test_parse_errors_identify_invalid_fields_or_malformed_lines(spark):
    # Synthetic input with deliberately corrupt lines.
    input_lines = ["1;x;2.5", 'one;x;"1,5"', "1;x", ';;""', '"1"";";x;']
    file_format = DelimitedFormat(
        {"n": "int", "text": "string", "d": "decimal(4,1)"}, ";"
    )
    errors_df = file_format.faults(
        make_df(spark, "line_no int, line_text string", enumerate(input_lines, 1))
    )
    assert set(collect_rows(errors_df)) == {
        (2, 1, "one"),
        (2, 3, "1,5"),
        (3, 0, None),
        (5, 1, '1";'),
    }


def test_lines_are_numbered_across_input_splits(spark, tmp_path):
    (tmp_path / "big.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 20_001))
    )
    source = Folder(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert lines.scan_lines(source).select("block").distinct().count() > 10
        lines_df = read_numbered_lines(source)
    assert collect_multiset(
        lines_df, "file_name", col("line_no") == col("line_text")
    ) == {("big.csv", True): 20_000}
    assert collect_rows(lines_df.filter("is_header"), "line_text") == [("1",)]


def test_file_names_are_relative_to_source_folder(spark, tmp_path):
    source = tmp_path / "in box"
    (source / "ö+1%").mkdir(parents=True)
    (source / "ö+1%" / "a b.csv").write_bytes(b"head\r\n\r\nlast")
    (source / "packed.csv.gz").write_bytes(gzip.compress(b"head\n"))
    (source / "skipped.csv.bak").write_text("head\n")
    lines_df = read_numbered_lines(Folder(spark, str(source)), [".csv", ".gz"])
    assert set(collect_rows(lines_df, "file_name", "line_no", "line_text")) == {
        ("ö+1%/a b.csv", 1, "head"),
        ("ö+1%/a b.csv", 2, ""),
        ("ö+1%/a b.csv", 3, "last"),
        ("packed.csv.gz", 1, "head"),
    }


def test_archive_round_trip_with_multiple_part_files(spark, tmp_path):
    file_name = when(col("id") < 3000, "../_big.csv").otherwise("a/b=c.csv")
    line_no = col("id") % 3000 + 1
    archive_df = spark.range(3009, -1, -1).select(
        file_name.alias("file_name"),
        line_no.alias("line_no"),
        F.hex("id").alias("line_text"),
    )
    target = Folder(spark, str(tmp_path / "files"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines.unpack_archive(archive_df, target)
    assert len(list(tmp_path.glob("files/*big*/part-*"))) > 4
    assert collect_multiset(
        read_numbered_lines(target), *archive_df.columns
    ) == collect_multiset(archive_df)


def test_archive_round_trip_preserves_long_file_names(spark, tmp_path):
    names = [
        "/".join(["feed=%:" * 5] * 9) + ".csv",
        "\U0001f6eb" * 121,
        "x" * 60,
        "x" * 61,
        "y",
    ]
    archive_df = make_df(
        spark, ARCHIVE_SCHEMA, [(name, n, "text") for name in names for n in (1, 2)]
    )
    target = Folder(spark, str(tmp_path / "files"))
    lines.unpack_archive(archive_df, target)
    assert collect_multiset(
        read_numbered_lines(target), *archive_df.columns
    ) == collect_multiset(archive_df)
    assert set(collect_rows(read_numbered_lines(target, [".csv"]), "file_name")) == {
        (names[0],)
    }


def test_multiline_records_span_split_and_chunk_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(multiline, "STRETCH_LINES", 7)
    rng = random.Random(0)
    tokens = ['"', "a", ",", "\n", "\r\n"]
    values = ["".join(rng.choices(tokens, k=n % 40 + 1)) for n in range(300)]
    with (tmp_path / "good.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("a\nheader", ""), *enumerate(values)])
    # Synthetic files with deliberately malformed quoting.
    (tmp_path / "open.csv").write_text('header\n1,fine\n2,"never\nclosed\n')
    (tmp_path / "stray.csv").write_text('header\n1,a"\n2,b"\n3,fine\n')
    file_format = DelimitedFormat({"n": "int", "text": "string"})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = read_records(
            str(tmp_path), file_format, Scratch(spark), multiline=True
        )
    records_df = records_df.filter("NOT is_header")
    valid_rows = collect_rows(records_df.filter("file_name = 'good.csv'"), "n", "text")
    assert sorted(valid_rows) == list(enumerate(values))
    malformed_rows = collect_rows(records_df.filter("is_bad"), "file_name", "line_no")
    assert sorted(malformed_rows) == [("open.csv", 3), ("stray.csv", 2)]


def test_journal_does_not_overwrite_existing_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for version in range(1, 11):
        journal.add(version, {"number": version})
        assert journal.length() == version
    with pytest.raises(FileExistsError):
        journal.add(10, {"number": "rival"})
    assert journal.latest() == {"number": 10}


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_subfolder(spark):
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert Path(scratch.uri).parent == Path(
            Folder(spark, get_checkpoint_dir(spark)).uri
        )
    assert not scratch.exists()
    assert Folder(spark, get_checkpoint_dir(spark)).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
