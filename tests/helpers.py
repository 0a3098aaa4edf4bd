import math


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def multiset(rows, digits=6):
    out = [tuple(norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda r: [(x is None, str(x)) for x in r])
