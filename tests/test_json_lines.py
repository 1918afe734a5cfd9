"""Strict line validation and exact decoding, checked against Python's json module."""

import json
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.functions.json_lines import json_status, member_texts
from clickflow.operators import ingest as I
from tests.helpers import lines_frame

CASES = [
    ('{"a":"x"}', "accepted"),
    ("{}", "accepted"),
    ('{"a":null,"z":1}', "accepted"),
    ('{"a":55.7500}', "accepted"),
    ('{"a":"x","a":"y"}', "accepted"),
    ('{"a":"true","b":1}', "accepted"),
    ("", "malformed"),
    ("   \t", "malformed"),
    ('{"a":"x"', "malformed"),
    ('{"a":"x",}', "malformed"),
    ("{'a':'x'}", "malformed"),
    ('{"a":"x"} junk', "malformed"),
    ('{"a":"x"}{"a":"y"}', "malformed"),
    ('{"a":"x"}] junk', "malformed"),
    ('{"a":"x"},', "malformed"),
    ('{"a":01}', "malformed"),
    ('{"a":"x"}//c', "malformed"),
    ("42", "not_object"),
    ("null", "not_object"),
    ('[{"a":"x"},{"a":"y"}]', "not_object"),
    ('"{text}"', "not_object"),
    ('{"a":NaN}', "accepted"),
    ('{"a":-Infinity}', "accepted"),
    ('  {"a":"x"} \r', "accepted"),
    ('\u2003{"a":"\\u00e4\\\\"}\x85', "accepted"),
    ('{"a":"\\x"}', "malformed"),
    ('{"a":"\\u12g4"}', "malformed"),
    ('{"a":"x\ty"}', "malformed"),
    ('{"a\tb":"x","long enough":1}', "malformed"),
    ('{"a":\\"b\\"}', "malformed"),
    ('{"a":"INF"}', "accepted"),
    ('{"a":INF}', "malformed"),
    ('{"' + "n" * 60_000 + '":1}', "accepted"),
    ('{"a":"' + "\\n" * 50_000 + '"}', "accepted"),
    ('{"a":' * 1000 + "1" + "}" * 1000, "accepted"),
    ('{"a":' + "[" * 999 + "]" * 999 + "}", "accepted"),
]


def python_status(line: str) -> str:
    try:
        value = json.loads(line.strip())
    except ValueError:
        return "malformed"
    return "accepted" if isinstance(value, dict) else "not_object"


def test_statuses_of_edge_cases(spark):
    df = spark.createDataFrame([(x,) for x, _ in CASES], "line string")
    got = [r.s for r in df.select(json_status(F.col("line")).alias("s")).collect()]
    assert got == [s for _, s in CASES]
    assert got == [python_status(x) for x, _ in CASES]


def test_long_runs_of_spaces_take_no_time(spark):
    lines = ['{"a":' + " " * 1_000_000 + "1}", " " * 300_000 + "{}" + " " * 300_000, " " * 500_000 + "x y"]
    df = spark.createDataFrame([(x,) for x in lines * 5], "line string").coalesce(1)
    started = time.monotonic()
    got = [r.s for r in df.select(json_status(F.col("line")).alias("s")).collect()]
    assert got == ["accepted", "accepted", "malformed"] * 5
    assert time.monotonic() - started < 15


def test_deeply_nested_values_decode(spark):
    texts = ["[" * n + "]" * n for n in (1, 600, 999)] + ['{"b":' * 999 + '"é"' + "}" * 999,
                                                          '{"b":[1.50,{"c":null}],"d":{}}']
    df = spark.createDataFrame([('{"a": %s}' % x,) for x in texts], "line string")
    assert [r[0].a for r in df.select(member_texts(F.col("line"), ["a"])).collect()] == texts


def test_null_line_is_malformed(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(json_status(F.col("line"))).first()[0] == "malformed"


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6)
    | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner, max_size=3),
    max_leaves=8,
)
noise = st.sampled_from(["", " ", "\t", "\r", "x", ",", "}", "]", "{", '"', "'", "//", " 1"])


@settings(max_examples=30, deadline=None)
@given(value=json_values, head=noise, tail=noise)
def test_status_agrees_with_python(spark, value, head, tail):
    line = head + json.dumps(value) + tail
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(json_status(F.col("line"))).first()[0] == python_status(line)


def test_decode_keeps_literals(spark):
    lines = [
        '{"a":55.7500,"b":1e3,"c":NaN,"d":true,"e":null,"f":{"g":[1, 2.50]},"h":"\\u00e9 x "}',
        '{"a":"x","a":"y","zz":5}',
        "{}",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    names = ["a", "b", "c", "d", "e", "f", "h"]
    got = [tuple(r) for r in df.select(member_texts(F.col("line"), names).alias("m"))
           .select("m.*").collect()]
    assert got[0] == ("55.7500", "1e3", "NaN", "true", "", '{"g":[1,2.50]}', "é x ")
    assert got[1] == ("y", "", "", "", "", "", "")
    assert got[2] == ("", "", "", "", "", "", "")


def test_device_is_mobile_forms(spark):
    # Made-up device messages for the test.
    forms = ['true', 'false', '"YES"', '" y "', '"t"', '"No"', "1", "0", '"1"', "1.0", '"maybe"', "null"]
    lines = lines_frame(spark, {"d/device_events.jsonl":
                                [f'{{"click_id":"c{i}","device_is_mobile":{v}}}' for i, v in enumerate(forms)]})
    got = {r.click_id: r.device_is_mobile for r in I.decode_lines(lines, "device_events").collect()}
    assert [got[f"c{i}"] for i in range(len(forms))] == [
        True, False, True, True, True, False, True, False, True, None, None, None]
