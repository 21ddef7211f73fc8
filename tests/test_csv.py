"""Tests for reading, writing and loading CSV dumps. The malformed records are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows
from topicloom import RunConfig
from topicloom.jobs.ingest import DumpLoader, validate_records
from topicloom.queries.dumps import csv_corpus_export
from topicloom.sources.csv_corpus import (
    DUMP_SCHEMA,
    read_csv_corpus,
    restore_dump_files,
    split_records,
    write_csv,
)
from topicloom.sources.csv_types import apply_schema, infer_schema
from topicloom.sources.tables import SCHEMAS

MALFORMED_RECORDS = [
    '1,2,,u,t,"never closed',
    '1,2,,u,t,in"side',
    '1,2,,u,"t"x,y',
    "1,2,,u,t,two\nlines",
]


def make_dump_records_df(spark, records):
    rows = [(i, "dump.csv", record) for i, record in enumerate(records)]
    return spark.createDataFrame(rows, SCHEMAS["dump_records"]).coalesce(1)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_corpus_export_round_trips(spark, request, data):
    data = request.getfixturevalue(data)
    string_columns = [
        F.nullif(name, F.lit("")) for name in ("title", "text", "lang", "category")
    ]
    expected_df = data.table("articles").select("article_id", *string_columns)
    assert_same_rows(csv_corpus_export(spark, data.folder), expected_df)


def test_special_characters_round_trip(spark, tmp_path):
    texts = [
        "\r",
        "a\rb",
        "\r\n",
        "\n\n",
        " a ",
        "\t",
        '"',
        '""',
        '"a"',
        '\\"',
        "a\\",
        "#a",
        ",",
    ]
    texts += ["\0", "a\0b", "﻿a", "null", "text", '",\n"']
    df = spark.createDataFrame(
        [(text, text) for text in texts], "title string, text string"
    )
    write_csv(df.limit(1), str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_csv_corpus(spark, str(tmp_path / "out")), df)


def test_random_records_parse_identically_from_files_and_columns(spark, tmp_path):
    rng = random.Random(5)

    def make_field():
        return "".join(rng.choices('"",,\n\r\\ \t#a\0', k=rng.randrange(6)))

    def encode_field(value):
        needs_quotes = set(value) & set('",\n\r') or rng.random() < 0.3
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    columns = ["a", "b", "text"]
    rows = [(make_field(), make_field(), make_field()) for _ in range(5_000)]
    expected = [tuple(value or None for value in row) for row in rows]
    records_df = make_dump_records_df(
        spark, [",".join(map(encode_field, row)) for row in rows]
    )
    restore_dump_files(records_df, str(tmp_path / "dump"), columns)
    csv_df = read_csv_corpus(spark, str(tmp_path / "dump"))
    assert_same_rows(csv_df, expected)
    assert_same_rows(
        apply_schema(split_records(records_df, columns), csv_df.schema), expected
    )
    write_csv(csv_df, str(tmp_path / "again"))
    assert_same_rows(read_csv_corpus(spark, str(tmp_path / "again")), expected)


@pytest.mark.parametrize("multi_line", [True, False])
def test_accepts_any_header_with_text_column(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_bytes(b'text,page.id\r\n"a, b",1\r\nc\r\n')
    df = read_csv_corpus(spark, str(tmp_path), multi_line=multi_line)
    assert_same_rows(df, [("a, b", "1"), ("c", None)])


def test_rejects_header_without_text_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,revision,updated_at,url,title,body\n1,2,,u,t,x\n"
    )
    with pytest.raises(ValueError, match="no 'text' column"):
        read_csv_corpus(spark, str(tmp_path), DUMP_SCHEMA)


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,text\n1,kota\n")
    (tmp_path / "b.csv").write_text("text,id\ndesa,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_corpus(spark, str(tmp_path)).collect()


def test_malformed_quoting_does_not_affect_adjacent_records(spark, tmp_path):
    records = [
        record
        for malformed in MALFORMED_RECORDS
        for record in (malformed, '7,8,,u,t,"good"')
    ]
    restore_dump_files(
        make_dump_records_df(spark, records), str(tmp_path / "dump"), DUMP_SCHEMA.names
    )
    df = read_csv_corpus(spark, str(tmp_path / "dump"), DUMP_SCHEMA).select(
        "id", "text"
    )
    assert_same_rows(df, [(None, None), (7, "good")] * len(MALFORMED_RECORDS))


def test_rejects_raw_file_with_unclosed_quote(spark, tmp_path):
    valid_records = [
        '1,"two\n""lines"", and\r\n\nmore",x',
        '2,in"side',
        '3,"a"b',
        '4,""',
        '"5\n","\n"',
    ] * 20
    files = {
        "sound.csv": valid_records,
        "to_the_end.csv": ['0,"never closed', *["1,plain"] * 99],
        "to_the_next_quote.csv": [
            *valid_records,
            '0,"never closed',
            "1,lost",
            '2,"quoted"',
            *valid_records,
        ],
    }
    for name, records in files.items():
        (tmp_path / name).write_text("\n".join(["id,text", *records]), newline="")
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    assert read_csv_corpus(
        small_partition_session, str(tmp_path / "sound.csv")
    ).count() == len(valid_records)
    with pytest.raises(ValueError, match="never closed") as exc_info:
        read_csv_corpus(small_partition_session, str(tmp_path))
    assert [name in str(exc_info.value) for name in files] == [False, True, True]


def test_quarantines_malformed_quoting_but_accepts_many_escaped_quotes(spark):
    escaped_record = '1,2,,u,t,"' + 'a""' * 20_000 + '"'
    status_df = validate_records(
        make_dump_records_df(spark, [*MALFORMED_RECORDS, escaped_record]), RunConfig()
    ).select("status")
    assert_same_rows(
        status_df, [("bad_quoting",)] * len(MALFORMED_RECORDS) + [("accepted",)]
    )


def test_extra_fields_are_dropped_on_read_and_flagged_by_validation(spark, tmp_path):
    records_df = make_dump_records_df(spark, ["1,2,,u,t,kota" + ",9" * 60_000])
    restore_dump_files(records_df, str(tmp_path / "dump"), DUMP_SCHEMA.names)
    csv_df = read_csv_corpus(spark, str(tmp_path / "dump"), DUMP_SCHEMA)
    assert_same_rows(csv_df, [(1, 2, None, "u", "t", "kota")])
    validated_df = validate_records(records_df, RunConfig()).select("id", "status")
    assert_same_rows(validated_df, [(1, "too_many_fields")])


def test_single_mismatched_value_widens_inferred_type(spark, tmp_path):
    timestamp = "2024-01-31T09:30:00Z"
    lines = [
        "a,b,c,d,e,text",
        *[f"1,1,{timestamp},1,{timestamp},"] * 5,
        f"-2,.5e3,{timestamp},NaN,2024-01-31",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    schema = infer_schema(read_csv_corpus(spark, str(tmp_path)))
    expected = ["bigint", "double", "timestamp", "string", "string", "string"]
    assert [
        dtype for _, dtype in read_csv_corpus(spark, str(tmp_path), schema).dtypes
    ] == expected


def test_load_preserves_edge_case_file_names(spark, tmp_path):
    file_names = ["", "é" * 300, "007", "a/b"]
    rows = [(record_id, name, None) for record_id, name in enumerate(file_names)]
    loader = DumpLoader(spark, str(tmp_path))
    loader.load(spark.createDataFrame(rows, SCHEMAS["dump_records"]), RunConfig())
    assert_same_rows(
        loader.report(), [(name, "blank", 1, i) for i, name in enumerate(file_names)]
    )


def test_reloading_files_is_idempotent(spark, odd, tmp_path):
    records_df = odd.table("dump_records")
    loader = DumpLoader(spark, str(tmp_path))
    for file_names in (["2024", "dump-0.csv"], ["2024", "a b/c=d.csv"]):
        loader.load(records_df.filter(F.col("file_name").isin(file_names)), odd.config)
    corpus_rows, quarantine_rows = (
        to_sorted_rows(loader.read(table).select("record_id", "file_name"))
        for table in ("corpus", "quarantine")
    )
    assert_same_rows(
        corpus_rows + quarantine_rows, records_df.select("record_id", "file_name")
    )
