"""Row-set comparison with a relative tolerance for floating-point values."""

import math

REL = 1e-7
ABS = 1e-6


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((v is None, type(v).__name__, round(v, 4) if isinstance(v, float) else v)
                 for v in (_norm(x) for x in row) for v in [v] if True)


def close(a, b):
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=REL, abs_tol=ABS)
    return a == b


def same_rows(left, right):
    """True when both lists of rows hold the same multiset, floats compared loosely."""
    if len(left) != len(right):
        return False
    left = sorted((tuple(r) for r in left), key=_sort_key)
    right = sorted((tuple(r) for r in right), key=_sort_key)
    return all(len(x) == len(y) and all(close(p, q) for p, q in zip(x, y)) for x, y in zip(left, right))
