"""Partition writes, check suites, and the daily jobs on real tables in a scratch folder."""

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from visitlens.plans.jobs import (
    JobConfig,
    JobFailed,
    UnknownTaskError,
    backfill,
    daily_load,
    run_stage,
    run_task,
    standardise_job,
)
from visitlens.quality.checks import (
    CURATED_SUITE,
    STANDARDISED_SUITE,
    DataQualityError,
    enforce,
    evaluate,
    evaluate_by_day,
    gate,
)
from visitlens.schemas import CURATED_SCHEMA, STANDARDISED_COLUMNS, STANDARDISED_SCHEMA
from visitlens.sinks.tables import SchemaMismatchError, write_partitions

MODE = "spark.sql.sources.partitionOverwriteMode"


def _name():
    return "t_" + uuid.uuid4().hex[:10]


def _rows(day, n, device="iPhone"):
    return [(f"v{i}", f"d{i}", "$direct", f"u{i}", device, 1000 + i, 2000 + i, day) for i in range(n)]


def _table(spark, rows):
    return spark.createDataFrame(rows, STANDARDISED_SCHEMA)


def _by_day(spark, table):
    return {r._run_date: r.n for r in spark.read.table(table).groupBy("_run_date").agg(F.count("*").alias("n")).collect()}


def test_rewrite_replaces_only_its_day_on_a_static_session(spark):
    table = _name()
    spark.conf.set(MODE, "static")
    try:
        write_partitions(_table(spark, _rows(1, 3) + _rows(2, 4)), table, location=tempfile.mkdtemp())
        write_partitions(_table(spark, _rows(2, 2)), table)
        assert _by_day(spark, table) == {1: 3, 2: 2}
        assert spark.conf.get(MODE) == "static"
        write_partitions(_table(spark, _rows(2, 2)), table)
        assert _by_day(spark, table) == {1: 3, 2: 2}
    finally:
        spark.conf.unset(MODE)


def test_columns_are_matched_by_name(spark):
    table = _name()
    write_partitions(_table(spark, _rows(1, 2)), table, location=tempfile.mkdtemp())
    swapped = _table(spark, _rows(1, 2)).select(*reversed(STANDARDISED_COLUMNS))
    write_partitions(swapped, table)
    assert sorted(r.distinct_id for r in spark.read.table(table).collect()) == ["v0", "v1"]
    with pytest.raises(SchemaMismatchError):
        write_partitions(swapped.drop("device"), table)
    with pytest.raises(SchemaMismatchError):
        write_partitions(swapped.withColumn("extra", F.lit(1)), table)


def test_extra_partition_columns_keep_absent_sub_partitions(spark):
    table = _name()
    location = tempfile.mkdtemp()
    rows = _rows(1, 2, "iPhone") + _rows(1, 3, "Android") + _rows(1, 1, None)
    write_partitions(_table(spark, rows), table, location=location, partition_by=("_run_date", "device"))
    write_partitions(_table(spark, _rows(1, 1, "iPhone")), table)
    got = {r.device: r.n for r in spark.read.table(table).groupBy("device").agg(F.count("*").alias("n")).collect()}
    assert got == {"iPhone": 1, "Android": 3, None: 1}
    assert spark.read.table(table).columns[-2:] == ["_run_date", "device"]
    assert os.path.isdir(os.path.join(location, "_run_date=1", "device=Android"))


def test_empty_rerun_keeps_rows_and_fails(spark):
    table = _name()
    write_partitions(_table(spark, _rows(20230401, 3)), table, location=tempfile.mkdtemp())
    with pytest.raises(JobFailed, match="no rows were written"):
        run_stage(_table(spark, []), table, 20230401, STANDARDISED_SUITE)
    assert _by_day(spark, table) == {20230401: 3}


def _curated(spark, rows):
    return spark.createDataFrame(rows, CURATED_SCHEMA)


def _outcomes(report):
    return {r.check_name: (r.observed, r.outcome) for r in report.collect()}


def test_curated_suite_passes_and_fails(spark):
    good = _curated(spark, [("abc", 3, 1, 1), ("other", 0, 2, 1), (None, 1, 2, 1)])
    assert {v[1] for v in _outcomes(evaluate(good, CURATED_SUITE)).values()} == {"pass"}
    bad = _curated(spark, [("abc", 3, 1, 1), ("elsewhere", -1, 2, 1), ("other", 2, -5, 2)])
    day1 = _outcomes(evaluate(bad, CURATED_SUITE, where=F.col("_run_date") == 1))
    assert day1["curated_label_allowed"] == (1, "fail")
    assert day1["curated_count_min"] == (1, "fail")
    assert day1["curated_rank_min"] == (0, "pass")
    assert day1["curated_not_empty"] == (2, "pass")
    with pytest.raises(DataQualityError):
        enforce(evaluate(bad, CURATED_SUITE))


def test_schema_check_fails_on_wrong_or_absent_type(spark):
    wrong = _curated(spark, [("abc", 3, 1, 1)]).withColumn("rank", F.col("rank").cast("bigint"))
    assert _outcomes(evaluate(wrong, CURATED_SUITE))["curated_types"] == (1, "fail")
    absent = _curated(spark, [("abc", 3, 1, 1)]).drop("rank")
    report = _outcomes(evaluate(absent, CURATED_SUITE))
    assert report["curated_types"] == (1, "fail")
    assert report["curated_rank_min"] == (None, "error")
    with pytest.raises(DataQualityError, match="could not be evaluated"):
        enforce(evaluate(absent, CURATED_SUITE))


def test_other_days_do_not_affect_a_day(spark):
    df = _curated(spark, [("abc", 3, 1, 1), ("bogus", -1, -1, 2)])
    report = evaluate_by_day(df, CURATED_SUITE)
    per_day = {(r._run_date, r.check_name): r.outcome for r in report.collect()}
    assert {v for (d, _), v in per_day.items() if d == 1} == {"pass"}
    assert per_day[(2, "curated_label_allowed")] == "fail"
    gates = {r._run_date: (r.gate, r.failed_checks) for r in gate(report, by=["_run_date"]).collect()}
    assert gates[1] == ("pass", [])
    assert gates[2] == ("fail", ["curated_count_min", "curated_label_allowed", "curated_rank_min"])


def test_suite_scans_its_input_once(spark):
    df = _curated(spark, [("abc", 3, 1, 1)])
    plan = evaluate(df, CURATED_SUITE)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan") <= 1


def _line(visitor, page, referrer, at):
    data = {"processed_time": str(at), "distinct_id": visitor, "device_id": f"device-{visitor}", "device": "Tablet",
            "referring_domain": referrer, "current_url": f"https://market.example/{page}"}
    return json.dumps({"_airbyte_ab_id": f"{visitor}-{at}", "_airbyte_emitted_at": str(at + 5000), "_airbyte_data": data})


# Made-up landing lines for one day.  Mira comes back by a search page, so the day has two visitors
# from other sites and one from a marketplace.
RAW = [
    _line("mira", "lamps", "opensea.example", 1681290000000),
    _line("mira", "lamps/green", "search.example", 1681290600000),
    _line("tomo", "chairs", "opensea.example", 1681293600000),
    _line("zoe", "rugs", "letters.example", 1681297200000),
]


def _landing_root():
    root = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(root, "2023", "04", "12")
    os.makedirs(folder)
    with open(os.path.join(folder, "data_events.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(RAW) + "\n")
    return root


def _config(root):
    scratch = tempfile.mkdtemp()
    return JobConfig(root, _name(), _name(), os.path.join(scratch, "s"), os.path.join(scratch, "c"))


def test_jobs_run_twice_from_landing_files(spark):
    config = _config(_landing_root())
    for _ in range(2):
        std, cur = daily_load(spark, "2023-04-12", config)
        assert std.rows_written == 4 and cur.rows_written == 2 and std.gate == cur.gate == "pass"
    assert spark.read.table(config.standardised_table).count() == 4
    got = {(r.domain_of_interest, r.unique_events, r["rank"]) for r in spark.read.table(config.curated_table).collect()}
    assert got == {("other", 2, 1), ("opensea", 1, 2)}


def test_unknown_task_fails(spark):
    with pytest.raises(UnknownTaskError):
        run_task(spark, "publish", "2023-04-12", _config(_landing_root()))


def test_curation_does_not_start_after_failed_standardisation(spark):
    root = _landing_root()
    os.makedirs(os.path.join(root, "2023", "04", "13"))
    config = _config(root)
    with pytest.raises(JobFailed):
        daily_load(spark, "2023-04-13", config)
    assert not spark.catalog.tableExists(config.curated_table)
    # A folder that does not exist at all is an error of its own.
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        daily_load(spark, "2023-04-14", config)


def test_missing_folder_raises(spark):
    from visitlens.sources.landing import read_raw_day

    with pytest.raises(Exception):
        read_raw_day(spark, _landing_root(), "2023-04-13").collect()


def test_masked_load_hides_identifiers(spark):
    root = _landing_root()
    config = _config(root)
    standardise_job(spark, root, "2023-04-12", config.standardised_table, config.standardised_location, mask_salt="s")
    ids = {r.distinct_id for r in spark.read.table(config.standardised_table).collect()}
    assert len(ids) == 3 and all(len(i) == 64 for i in ids) and not ids & {"mira", "tomo", "zoe"}


def test_backfill_reports_failed_days_and_keeps_others(spark):
    rows = [("2023/04/12", "f.jsonl", 0, RAW[0]), ("2023/04/13", "f.jsonl", 0, "   ")]
    lines = spark.createDataFrame(rows, "load_day string, file_name string, line_no int, line string")
    scratch = tempfile.mkdtemp()
    config = JobConfig(lines, _name(), _name(), os.path.join(scratch, "s"), os.path.join(scratch, "c"))
    result = backfill(spark, config, raise_on_failure=False)
    assert result.days == [20230412, 20230413]
    assert set(result.failures) == {20230413}
    assert _by_day(spark, config.standardised_table) == {20230412: 1}


def test_command_line_runs_both_tasks(spark):
    from visitlens.__main__ import main

    root = _landing_root()
    scratch = tempfile.mkdtemp()
    std, cur = _name(), _name()
    common = ["--execution-date", "2023-04-12", "--landing", root, "--standardised-table", std,
              "--curated-table", cur, "--standardised-location", os.path.join(scratch, "s"),
              "--curated-location", os.path.join(scratch, "c")]
    assert main(["--task", "standardise", *common]) == 0
    assert main(["--task", "curate", *common]) == 0
    assert spark.read.table(cur).count() == 2
    with pytest.raises(UnknownTaskError):
        main(["--task", "publish", *common])


def test_custom_stage_stores_the_visitor_snapshot(spark):
    from tests.conftest import data_root
    from tests.oracle import assert_same_rows
    from visitlens.jobs import attribution, loads

    data_dir = os.path.join(data_root(), "sf0.001")
    got = loads.custom_stage_day(spark, data_dir)
    assert got.columns[-2:] == ["domain_of_interest", "_run_date"]
    want = f"""
        SELECT distinct_id, device_id, referring_domain, current_url, device, event_processed_timestamp,
               airbyte_emitted_at_timestamp, {attribution.LABEL_SQL} AS domain_of_interest, _run_date
        FROM ({attribution.DEDUP_LATEST_PER_VISITOR_SQL}) WHERE _run_date = 20230412"""
    assert_same_rows(got, data_dir, want)


def test_suite_from_spec_rows(spark):
    from visitlens.quality.checks import COLUMN_TYPE, VALID_MIN, VALID_VALUES, suite_from_frame

    schema = ("check_id long, suite string, check_name string, check_kind string, column_name string, "
              "expected_type string, valid_values array<string>, valid_min long")
    rows = [
        (5, "s", "mins", "valid_min", "n", None, None, 0),
        (2, "s", "types", "column_type", "b", "bigint", None, None),
        (1, "s", "types", "column_type", "a", "string", None, None),
        (3, "s", "types", "column_type", None, "int", None, None),
        (4, "s", "allowed", "valid_values", "a", None, ["x", "y"], None),
        (9, "other", "ignored", "row_count_positive", None, None, None, None),
    ]
    suite = suite_from_frame(spark.createDataFrame(rows, schema), "s")
    assert [c.name for c in suite] == ["types", "allowed", "mins"]
    assert suite[0].kind == COLUMN_TYPE and suite[0].types == (("a", "string"), ("b", "bigint"))
    assert suite[1].kind == VALID_VALUES and suite[1].valid_values == ("x", "y")
    assert suite[2].kind == VALID_MIN and suite[2].valid_min == 0
    bad = spark.createDataFrame([(1, "s", "odd", "median", "a", None, None, None)], schema)
    with pytest.raises(ValueError, match="unknown check kind"):
        suite_from_frame(bad, "s")


def test_large_rule_and_check_tables_apply_whole(spark):
    from visitlens.functions.referrer import classify, rules_from_frame

    rows = [(i, "big", i, "equals", f"site{i}", f"label{i}") for i in range(2500)]
    frame = spark.createDataFrame(rows, "rule_id long, rule_set string, rule_order int, match_kind string, "
                                        "pattern string, label string")
    texts = spark.createDataFrame([("site0",), ("site2499",), ("none",)], "t string")
    got = texts.select(classify(F.col("t"), rules_from_frame(frame)["big"]).alias("label")).collect()
    assert [r.label for r in got] == ["label0", "label2499", None]


def test_foreign_table_is_rewritten_by_day_too(spark):
    table = _name()
    location = tempfile.mkdtemp()
    # A table created without the dynamic option, as another tool would.
    _table(spark, _rows(1, 3) + _rows(2, 4)).write.partitionBy("_run_date").option("path", location).saveAsTable(table)
    spark.conf.set(MODE, "static")
    try:
        write_partitions(_table(spark, _rows(2, 1)), table)
        assert _by_day(spark, table) == {1: 3, 2: 1}
        assert spark.conf.get(MODE) == "static"
    finally:
        spark.conf.unset(MODE)


def test_backfill_in_groups_equals_one_pass(spark):
    from tests.conftest import data_root
    from visitlens.sources.tables import read_parquet_table

    lines = read_parquet_table(spark, os.path.join(data_root(), "sf0.001"), "raw_event_lines")
    results = []
    for per_pass in (None, 7):
        scratch = tempfile.mkdtemp()
        config = JobConfig(lines, _name(), _name(), os.path.join(scratch, "s"), os.path.join(scratch, "c"))
        result = backfill(spark, config, raise_on_failure=False, days_per_pass=per_pass)
        results.append((result.days, sorted(map(tuple, spark.read.table(config.curated_table).collect())),
                        spark.read.table(config.standardised_table).count()))
    assert results[0] == results[1]


def test_command_line_exits_non_zero_on_failure(spark):
    from visitlens.__main__ import main

    root = _landing_root()
    os.makedirs(os.path.join(root, "2023", "04", "13"))
    scratch = tempfile.mkdtemp()
    args = ["--task", "standardise", "--execution-date", "2023-04-13", "--landing", root,
            "--standardised-table", _name(), "--curated-table", _name(),
            "--standardised-location", os.path.join(scratch, "s")]
    assert main(args) == 1


def test_first_load_runs_again_over_leftover_files(spark):
    table, location = _name(), tempfile.mkdtemp()
    # What a killed write leaves behind.
    os.makedirs(os.path.join(location, "_temporary", "0"))
    os.makedirs(os.path.join(location, ".spark-staging-x", "_run_date=1"))
    assert write_partitions(_table(spark, _rows(1, 3)), table, location=location) == 3
    assert _by_day(spark, table) == {1: 3}
    with pytest.raises(ValueError, match="already holds data"):
        write_partitions(_table(spark, _rows(2, 1)), _name(), location=location)


def test_backfill_reports_days_without_rows_and_keeps_old_rows(spark):
    schema = "load_day string, file_name string, line_no int, line string"
    scratch = tempfile.mkdtemp()
    names = _name(), _name(), os.path.join(scratch, "s"), os.path.join(scratch, "c")
    first = spark.createDataFrame([("2023/04/12", "f", 0, RAW[0]), ("2023/04/13", "f", 0, RAW[1])], schema)
    assert not backfill(spark, JobConfig(first, *names)).failures
    again = spark.createDataFrame([("2023/04/12", "f", 0, RAW[2]), ("2023/04/13", "f", 0, " "),
                                   ("2023/04/14", "_f.tmp", 0, RAW[0])], schema)
    failures = backfill(spark, JobConfig(again, *names), raise_on_failure=False).failures
    assert set(failures) == {20230413, 20230414} and all("rows_written" in x for x in failures.values())
    assert _by_day(spark, names[0]) == {20230412: 1, 20230413: 1}


def test_curation_with_own_labels_and_suite(spark):
    from visitlens.functions.referrer import Rule
    from visitlens.plans.jobs import curate_job
    from visitlens.quality.checks import VALID_VALUES, Check

    config = _config(_landing_root())
    standardise_job(spark, config.landing, "2023-04-12", config.standardised_table)
    rules = (Rule("contains", "opensea", "market"), Rule("fallback", None, "web"))
    own = (Check("labels", VALID_VALUES, column="domain_of_interest", valid_values=("market", "web")),)
    assert curate_job(spark, config.standardised_table, "2023-04-12", _name(), rules=rules, suite=own).gate == "pass"
    with pytest.raises(JobFailed, match="labels"):
        curate_job(spark, config.standardised_table, "2023-04-12", _name(), suite=own)


def test_jobs_started_by_name_use_the_configured_rules_checks_and_partitions(spark, tmp_path):
    from visitlens.functions.referrer import Rule
    from visitlens.quality.checks import VALID_VALUES, Check
    from visitlens.sinks.tables import partition_columns

    line = '{"_airbyte_data": {"distinct_id": "%s", "device": "%s", "referring_domain": "%s"}}'
    rows = [("2023/04/12", "a.jsonl", line % x) for x in (("v", "iPhone", "news"), ("w", "Mac", "mail"))]
    landing = spark.createDataFrame(rows, "load_day string, file_name string, line string")
    labels = ("press", "rest")
    config = JobConfig(
        landing, _name(), _name(), str(tmp_path / "s"), str(tmp_path / "c"),
        rules=(Rule("contains", "news", "press"), Rule("fallback", None, "rest")),
        standardised_suite=(Check("devices", VALID_VALUES, column="device", valid_values=("iPhone", "Mac")),),
        curated_suite=(Check("labels", VALID_VALUES, column="domain_of_interest", valid_values=labels),),
        standardised_partitions=("_run_date", "device"), curated_partitions=("_run_date", "domain_of_interest"))
    standardised, curated = daily_load(spark, 20230412, config)
    assert [r["check_name"] for r in standardised.report + curated.report] == ["devices", "labels"]
    assert {r.domain_of_interest for r in spark.read.table(config.curated_table).collect()} == set(labels)
    assert partition_columns(spark, config.standardised_table) == ["_run_date", "device"]
