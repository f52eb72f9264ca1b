"""Row-multiset comparison of Spark results with DuckDB results."""

import datetime
import decimal
import math


def normalize(value, places=6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, places)) for k, v in value.items()))
    if isinstance(value, (datetime.date, decimal.Decimal, int, str, bool)):
        return value
    if hasattr(value, "tolist"):
        return normalize(value.tolist(), places)
    return value


def rows_of(records, places=6):
    return sorted((tuple(normalize(v, places) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, duck_rows, places=6):
    got = rows_of([tuple(r) for r in spark_df.collect()], places)
    want = rows_of(duck_rows, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
