"""Properties of table maintenance on generated keyed rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)
KEYS = st.sampled_from(["a", "b", "c", "d", "e"])
ROWS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.integers(-5, 5))), max_size=8)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _target(spark, rows):
    seen = {}
    for k, v in rows:
        seen.setdefault(k, v)
    return spark.createDataFrame([(k, v, T0) for k, v in seen.items()], "key string, v int, created_at timestamp_ntz")


def _batch(spark, rows):
    last = {}
    for k, v in rows:
        last[k] = v
    return spark.createDataFrame(list(last.items()), "key string, v int")


DATES = st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.booleans(), st.sampled_from(["", " ", "　"]))


@SETTINGS
@given(parts=st.lists(DATES, min_size=1, max_size=10))
def test_date_parsers_agree_with_python(spark, parts):
    from tickerbook.functions import columns as C

    def python_date(y, m, d):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    rows = []
    for y, m, d, pad, space in parts:
        mm, dd = (f"{m:02d}", f"{d:02d}") if pad else (str(m), str(d))
        rows.append((f"{space}{y}/{mm}/{dd}{space}", f"{y - 1911}年{m:02d}月{d:02d}日", python_date(y, m, d)))
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "slash string, roc string")
    got = df.select(C.slash_date("slash").alias("a"), C.roc_text_date("roc").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(want, want) for _, _, want in rows]
