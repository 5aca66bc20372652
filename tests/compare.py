"""Row-set comparison with float tolerance, used against reference SQL."""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (TypeError, ValueError):
            return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
