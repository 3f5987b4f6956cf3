"""Column expressions agree with plain Python versions of their rules on random text."""

from __future__ import annotations

from urllib.parse import quote

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from testpulse.functions import columns as C

PIECES = ["/", "a", "B", "é", "ü", " ", "+", "*", "~", "%", "_", ".", "-", "\n", "\u0002", "\u0003",
          "FAIL\u0003test://", "PASS\u0003test://", "FAIL\u0003hook://", "test://", "x", "0"]
texts = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
batches = st.lists(st.one_of(st.none(), texts), min_size=20, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def parent_py(s):
    if s is None:
        return None
    i = s.rfind("/")
    return s[:i] if 0 <= i < len(s) - 1 else s


def actions_py(s):
    if s is None:
        return None
    out = []
    for entry in s.split("\u0002"):
        if entry.startswith("FAIL\u0003test://"):
            out.append(entry.split("\u0003")[1].rsplit("/", 1)[-1])
    return out


def label_py(s):
    if s is None or s == "":
        return "-"
    if "UNSOUND" in s:
        return "UNSOUND"
    if "STABLE" in s:
        return "STABLE"
    return s.rsplit("_", 1)[-1]


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


@SETTINGS
@given(batches)
def test_parent_and_leaf(spark, values):
    assert run(spark, values, C.parent_uri("v")) == [parent_py(v) for v in values]
    assert run(spark, values, C.leaf_name("v")) == [None if v is None else v.rsplit("/", 1)[-1] for v in values]


@SETTINGS
@given(batches)
def test_failed_actions(spark, values):
    assert run(spark, values, C.failed_actions("v")) == [actions_py(v) for v in values]


@SETTINGS
@given(batches)
def test_path_encoding(spark, values):
    got = run(spark, values, C.url_path_encode("v"))
    assert got == [None if v is None else quote(v, safe="/~") for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["", "A_UNSOUND", "UNSTABLE", "X_NEW", "NEW", "A_B_C", "STABLE_"])),
                min_size=10, max_size=30))
def test_stability_label(spark, values):
    assert run(spark, values, C.stability_label("v")) == [label_py(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=20, max_size=60))
def test_percent_matches_python_round(spark, pairs):
    pairs = [(min(p, t), t) for p, t in pairs]
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r[0] for r in df.select(C.percent("p", "t")).collect()]
    assert got == [round(p / t * 100, 2) for p, t in pairs]
