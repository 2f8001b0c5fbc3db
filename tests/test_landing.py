"""Reading landing lines and files into envelopes, and the line reports."""

import os
import tempfile

from pyspark.sql import functions as F

from visitlens.sources.landing import (
    envelopes_from_lines,
    folder_lines,
    good_envelopes_from_lines,
    is_bad_line,
    line_status,
    object_texts,
    payload_keys,
    read_landing_lines,
    read_raw_day,
)

# Made-up lines covering every shape the extract tool can leave in a landing file.
LINES = [
    '{"_airbyte_emitted_at": "1", "_airbyte_data": {"distinct_id": "a", "device": 5, "Distinct_Id": "B", "extra": 1}}',
    '[{"_airbyte_emitted_at": "2", "_airbyte_data": {"distinct_id": "b"}}, '
    '{"_airbyte_emitted_at": "3", "_airbyte_data": {"distinct_id": "c"}}]',
    "",
    "\t",
    "garbage",
    "null",
    "]",
    '{"_airbyte_emitted_at": "4", "_airbyte_data": 42}',
    '{"_airbyte_emitted_at": "5", "_airbyte_data": "n/a"}',
    '{"_airbyte_emitted_at": "6", "_airbyte_data": {"distinct_id": "trunc", "current_url": ',
    '{"_airbyte_emitted_at": 1680327003901, "_airbyte_data": {"distinct_id": "\\u00fcber", "processed_time": 1681}}',
    '[{"_airbyte_emitted_at": "7"}, 5]',
    "[]",
]


def _frame(spark, lines=LINES, file_name="f.jsonl"):
    rows = [("2023/04/12", file_name, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "load_day string, file_name string, line_no int, line string")


def test_envelopes_follow_the_json_lines_rules(spark):
    got = envelopes_from_lines(_frame(spark), keep=("line_no",)).collect()
    by_line = {}
    for row in got:
        by_line.setdefault(row.line_no, []).append(row)
    assert set(by_line) == {0, 1, 4, 5, 6, 7, 8, 9, 10, 11}  # blanks and the empty array give nothing
    first = by_line[0][0]
    assert first._airbyte_emitted_at == "1"
    assert first._airbyte_data.distinct_id == "a" and first._airbyte_data.device == "5"
    assert [r._airbyte_data.distinct_id for r in by_line[1]] == ["b", "c"]
    for bad in (4, 5, 6, 9, 11):
        assert len(by_line[bad]) == 1
        assert by_line[bad][0]._airbyte_emitted_at is None and by_line[bad][0]._airbyte_data is None
    assert by_line[7][0]._airbyte_emitted_at == "4" and by_line[7][0]._airbyte_data is None
    assert by_line[8][0]._airbyte_data is None
    unicode_row = by_line[10][0]
    assert unicode_row._airbyte_emitted_at == "1680327003901"
    assert unicode_row._airbyte_data.distinct_id == "über" and unicode_row._airbyte_data.processed_time == "1681"


def test_good_envelopes_drop_bad_lines(spark):
    got = good_envelopes_from_lines(_frame(spark), keep=("line_no",)).select("line_no").collect()
    assert sorted(r.line_no for r in got) == [0, 1, 1, 7, 8, 10]
    bad = _frame(spark).where(is_bad_line(F.col("line"))).select("line_no").collect()
    assert sorted(r.line_no for r in bad) == [4, 5, 6, 9, 11]


def test_line_status_and_object_count(spark):
    df = _frame(spark).union(_frame(spark, ['{"a": 1}'], "_tmp.jsonl"))
    rows = df.select(
        "line_no", "file_name", line_status(F.col("line"), F.col("file_name")).alias("s"),
        F.size(object_texts(F.col("line"))).alias("n"),
    ).collect()
    status = {(r.file_name, r.line_no): (r.s, r.n) for r in rows}
    assert status[("_tmp.jsonl", 0)][0] == "skipped"
    assert status[("f.jsonl", 0)] == ("object", 1)
    assert status[("f.jsonl", 1)] == ("array", 2)
    assert status[("f.jsonl", 2)][0] == "blank" and status[("f.jsonl", 3)][0] == "blank"
    assert status[("f.jsonl", 11)] == ("array", 1)
    for bad in (4, 5, 6, 9):
        assert status[("f.jsonl", bad)][0] == "bad"


def test_payload_keys_unescaped_and_distinct(spark):
    df = spark.createDataFrame(
        [('{"_airbyte_data": {"a": 1, "\\u0041": 2, "a": 3}}',), ('{"_airbyte_data": "x"}',)], "e string"
    )
    got = [r.k for r in df.select(payload_keys(F.col("e")).alias("k")).collect()]
    assert sorted(got[0]) == ["A", "a"]
    assert got[1] is None


def test_readable_folder_skips_temporary_files(spark):
    df = _frame(spark, ['{"x": 1}']).union(_frame(spark, ['{"x": 2}'], "_tmp.jsonl")).union(
        _frame(spark, ['{"x": 3}'], ".hidden.jsonl")
    )
    assert [r.file_name for r in folder_lines(df, 20230412).collect()] == ["f.jsonl"]
    assert folder_lines(df, 20230413).count() == 0


def test_files_read_the_same_as_line_tables(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(root, "2023", "04", "12")
    os.makedirs(folder)
    with open(os.path.join(folder, "f.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    with open(os.path.join(folder, "_tmp.jsonl"), "w", encoding="utf-8") as fh:
        fh.write('{"_airbyte_emitted_at": "99"}\n')
    from_files = envelopes_from_lines(read_landing_lines(spark, root, 20230412))
    from_table = envelopes_from_lines(_frame(spark))
    assert sorted(map(repr, from_files.collect())) == sorted(map(repr, from_table.collect()))
    # Spark's own JSON reader gives the same envelope count for the folder.
    assert read_raw_day(spark, root, 20230412).count() == from_table.count()


def test_numbers_keep_their_text(spark):
    texts = ["1681304876983.0", "1e3", "-8.50", "7", "0.10E+2"]
    lines = ['{"_airbyte_emitted_at": %s, "_airbyte_data": {"processed_time": %s, "current_url": "a\\"1.5 %s"}}'
             % (x, x, "y" * 50_000) for x in texts]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [(r._airbyte_emitted_at, r._airbyte_data.processed_time, r._airbyte_data.current_url[:5])
           for r in envelopes_from_lines(df).collect()]
    assert got == [(x, x, 'a"1.5') for x in texts]
    # Spark's reader of JSON files gives the same.
    root = tempfile.mkdtemp(prefix="numbers-")
    os.makedirs(os.path.join(root, "2023", "04", "12"))
    with open(os.path.join(root, "2023", "04", "12", "a.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    assert [r._airbyte_data.processed_time for r in read_raw_day(spark, root, 20230412).collect()] == texts


def test_invalid_json_is_bad(spark):
    good = '{"_airbyte_data": {"distinct_id": "v"}}'
    bad = [good + " x", good + "}", good + "," + good, "{'_airbyte_data': {'distinct_id': 'v'}}", good[:-1],
           '{"_airbyte_data": {"distinct_id": "a\tb"}}', "[" + good, "12", '"text"']
    df = spark.createDataFrame([(x,) for x in [good, *bad]], "line string")
    got = [r.s for r in df.select(line_status(F.col("line"), F.lit("f")).alias("s")).collect()]
    assert got == ["object"] + ["bad"] * len(bad)
    assert [r._airbyte_data is not None for r in envelopes_from_lines(df).collect()] == [True] + [False] * len(bad)


def test_text_that_looks_like_an_object_is_text(spark):
    df = spark.createDataFrame([('["{\\"a\\": 1}"]',), ('{"_airbyte_data": "{\\"a\\": 1}"}',)], "line string")
    held = df.select(F.explode(object_texts(F.col("line"))).alias("e"))
    assert held.count() == 1 and held.select(payload_keys(F.col("e")).alias("k")).first().k is None


def test_objects_in_text_fields_keep_their_json_text(spark):
    deep = "[" * 11 + "1.0" + "]" * 11
    lines = [
        '{"_airbyte_emitted_at": 1.50, "_airbyte_data": {"distinct_id": {"a": 1.50, "b": [1,  2.0, "x \\\\ \\u00e9", "q\\"1.5"]},'
        ' "device_id" : [1, {"device":3e5}], "device": -0.0, "current_url": true, "referring_domain": {}}}',
        '[{"_airbyte_data": {"distinct_id":\t{"a" :\t1}}}, {"_airbyte_data": {"device": "\\"device\\": {1.0}"}}]',
        '{"_airbyte_data": {"other": {"device": {"x": 1}}, "device": "d", "current_url": %s}}' % deep,
    ]
    root = tempfile.mkdtemp(prefix="objects-")
    os.makedirs(os.path.join(root, "2023", "04", "12"))
    with open(os.path.join(root, "2023", "04", "12", "a.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))
    got = envelopes_from_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert got == read_raw_day(spark, root, 20230412).collect()
    assert got[0]._airbyte_data.distinct_id.startswith('{"a": 1.50, "b": [1,  2.0')
    assert got[3]._airbyte_data.current_url == deep


def test_keys_that_begin_with_a_brace_keep_their_name(spark):
    df = spark.createDataFrame([('{"_airbyte_data": {"{{utm}}": "{x}", " {": 1, "~{a": {"b": 1}}}',)], "line string")
    keys = df.select(F.explode(object_texts(F.col("line"))).alias("e")).select(payload_keys(F.col("e")).alias("k"))
    assert sorted(keys.first().k) == [" {", "{{utm}}", "~{a"]
