import datetime as dt
import math

from conftest import duck


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def rows(df):
    return _sorted(tuple(norm(x) for x in r) for r in df.collect())


def _sorted(items):
    items = list(items)
    try:
        return sorted(items, key=lambda r: tuple((x is None, x) for x in r))
    except TypeError:
        return sorted(items, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(root, sql):
    return _sorted(tuple(norm(x) for x in r) for r in duck(root).sql(sql).fetchall())


def _close(a, b):
    """Equal rows, but for what the order of summation changes in floating-point numbers."""
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b))


def assert_same(df, root, sql):
    assert_equal(rows(df), sql_rows(root, sql))


def assert_equal(got, want):
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if not _close(a, b)]
    assert not diff, diff[:5]
