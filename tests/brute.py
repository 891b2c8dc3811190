"""Plain-Python statements of the rolling statistics, for comparison."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

NY = ZoneInfo("America/New_York")
MINUTE = dt.timedelta(minutes=1)


def summary(ticks):
    ordered = sorted(ticks, key=lambda t: (t[1], t[2]))
    prices = [t[0] for t in ticks]
    total = sum(Decimal(repr(p)) for p in prices)
    mean = float((total / len(prices)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    o, c = ordered[0][0], ordered[-1][0]
    per = (c / o - 1) * 100 if o != 0 else None
    return (o, min(prices), max(prices), c, mean, per)


def in_session(t):
    w = t.replace(tzinfo=dt.timezone.utc).astimezone(NY)
    return dt.time(9, 30) <= w.time() <= dt.time(16, 0)


def last_close_before(t):
    w = t.replace(tzinfo=dt.timezone.utc).astimezone(NY)
    cand = dt.datetime.combine(w.date(), dt.time(16, 0), tzinfo=NY)
    if cand >= w:
        cand = dt.datetime.combine(w.date() - dt.timedelta(days=1), dt.time(16, 0), tzinfo=NY)
    return cand.astimezone(dt.timezone.utc).replace(tzinfo=None)


def rolling(rows, session=False, length=20):
    """rows: (symbol, price, ts naive UTC, seq). Returns {(symbol, T): summary}."""
    out = {}
    by_sym = {}
    for s, p, ts, q in rows:
        by_sym.setdefault(s, []).append((p, ts, q))
    overall = max(r[2] for r in rows).replace(second=0, microsecond=0) + MINUTE
    for s, ticks in by_sym.items():
        first = min(t[1] for t in ticks).replace(second=0, microsecond=0) + MINUTE
        until = max(t[1] for t in ticks).replace(second=0, microsecond=0) + MINUTE
        if session:
            until = overall
        last = until + dt.timedelta(minutes=length) if not session else until
        T = first
        while T <= last:
            if not session or in_session(T):
                lower = T - dt.timedelta(minutes=length)
            else:
                lower = last_close_before(T) - dt.timedelta(minutes=length)
            sel = [t for t in ticks if lower <= t[1] < T]
            if sel:
                out[(s, T)] = summary(sel)
            T += MINUTE
    return out
