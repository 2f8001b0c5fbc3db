"""Randomised checks of the core rules against straightforward Python versions."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlens.functions.epoch import lenient_long
from visitlens.plans.curate import curate_days
from visitlens.schemas import STANDARDISED_SCHEMA
from visitlens.sources.landing import envelopes_from_lines

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def lenient_by_rule(text):
    if text is None:
        return None
    match = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?)([0-9]*)(\.[0-9]*)?[ \t\n\r\f\v]*", text)
    if not match or not (match.group(2) or match.group(3)):
        return None
    value = int(match.group(1) + (match.group(2) or "0"))
    return value if LONG_MIN <= value <= LONG_MAX else None


@SLOW
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n+-.0123456789eE/x", max_size=22),
                          st.integers(LONG_MIN - 5, LONG_MAX + 5).map(str)), min_size=1, max_size=40))
def test_lenient_cast_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", lenient_long(F.col("t")).alias("v")).collect()}
    assert [got[i] for i in range(len(texts))] == [lenient_by_rule(t) for t in texts]


LABELS = (("$direct", "direct traffic"), ("opensea", "opensea"), ("abc", "abc"))


def label_of(ref):
    if ref == "$direct":
        return "direct traffic"
    for pattern, label in LABELS[1:]:
        if ref is not None and pattern in ref:
            return label
    return "other"


def curate_by_hand(rows):
    def order(row):
        _, _, ref, _, _, ts, em, _ = row
        # Greatest times first with NULL lowest, then the smallest referrer with NULL last.
        return (ts is None, -(ts or 0), em is None, -(em or 0), ref is None, ref or "")

    best = {}
    for row in rows:
        key = (row[7], row[0])
        if key not in best or order(row) < order(best[key]):
            best[key] = row
    counts = {}
    for (day, _), row in best.items():
        counts[(day, label_of(row[2]))] = counts.get((day, label_of(row[2])), 0) + 1
    out = []
    for day in {d for d, _ in counts}:
        values = sorted({n for (d, _), n in counts.items() if d == day}, reverse=True)
        out += [(lab, n, values.index(n) + 1, d) for (d, lab), n in counts.items() if d == day]
    return sorted(out)


row_strategy = st.tuples(
    st.sampled_from([None, "a", "b", "c"]),
    st.just("dev"),
    st.sampled_from([None, "", "$direct", "$DIRECT", "opensea.io", "abc.opensea.io", "xabcx", "zz"]),
    st.just("/u"),
    st.just(None),
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from([20230401, 20230402]),
)


@SLOW
@given(st.lists(row_strategy, min_size=1, max_size=40))
def test_curation_matches_plain_python(spark, rows):
    df = spark.createDataFrame(rows, STANDARDISED_SCHEMA)
    got = sorted(tuple(r) for r in curate_days(df).collect())
    assert got == curate_by_hand(rows)


text_value = st.one_of(st.none(), st.text(alphabet="ab $éЖ\"\\/", max_size=6), st.integers(0, 10 ** 13))
payload = st.fixed_dictionaries(
    {}, optional={k: text_value for k in ("distinct_id", "device_id", "referring_domain", "current_url", "device",
                                            "processed_time", "Distinct_Id", "extra")}
)
envelope = st.fixed_dictionaries(
    {}, optional={"_airbyte_emitted_at": text_value,
                  "_airbyte_data": st.one_of(payload, st.none(), st.just("n/a"), st.integers(0, 9))}
)
line = st.one_of(
    envelope.map(lambda e: json.dumps(e, ensure_ascii=False)),
    envelope.map(lambda e: json.dumps(e, ensure_ascii=True)),
    st.lists(envelope, max_size=3).map(json.dumps),
    st.sampled_from(["", "  ", "garbage", "null", "]", "[1, 2]", '{"_airbyte_emitted_at": "1"']),
)


def envelopes_by_json_module(lines):
    out = []
    for text in lines:
        if text.strip(" \t\r\n") == "":
            continue
        try:
            value = json.loads(text)
        except ValueError:
            value = None
        if isinstance(value, dict):
            items = [value]
        elif isinstance(value, list) and all(isinstance(v, dict) for v in value):
            items = value
        else:
            out.append((None, None))
            continue
        for item in items:
            def text_of(v):
                return None if v is None else v if isinstance(v, str) else json.dumps(v)
            data = item.get("_airbyte_data")
            fields = None
            if isinstance(data, dict):
                fields = tuple(text_of(data.get(k)) for k in
                               ("distinct_id", "device_id", "referring_domain", "current_url", "device", "processed_time"))
            out.append((text_of(item.get("_airbyte_emitted_at")), fields))
    return sorted(out, key=repr)


@SLOW
@given(st.lists(line, min_size=1, max_size=12))
def test_line_parsing_matches_json_module(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = [(r._airbyte_emitted_at, None if r._airbyte_data is None else tuple(r._airbyte_data))
           for r in envelopes_from_lines(df).collect()]
    assert sorted(got, key=repr) == envelopes_by_json_module(lines)
