"""The core reports against a plain-Python model, on random small tables.

Rows are drawn with many NULLs, repeated rows, tied dates and odd spellings
of 'uk'.  Each report is also run with its split plans forced (a scan for
runs, one-passenger flight blocks for pairs).
"""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail import schemas
from contrail.plans import activity, reports

DAY0 = dt.date(2000, 1, 30)

leg_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 5)),
        st.one_of(st.none(), st.integers(1, 4)),
        st.sampled_from([None, "uk", "fr"]),
        st.sampled_from([None, "uk", "UK", "Uk", " uk", "ukr", "gb", "fr"]),
        st.one_of(st.none(), st.integers(0, 40).map(lambda d: DAY0 + dt.timedelta(days=d))),
    ),
    max_size=24,
).map(lambda rows: rows + rows[: len(rows) // 4])

passenger_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(["A", "B", None]), st.sampled_from(["C", None])),
    max_size=8,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _first(x):
    return (x is not None, x)


def model_flights_per_month(legs):
    months = collections.defaultdict(set)
    for _, flight, _, _, date in legs:
        months[None if date is None else date.month].add(flight)
    return sorted(((m, len(f)) for m, f in months.items()), key=lambda r: _first(r[0]))


def model_most_frequent(legs, pax, limit):
    counts = collections.Counter(p for p, *_ in legs)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))[:limit]
    out = [(p, n, f, l) for p, n in ranked for q, f, l in pax if p is not None and q == p]
    return sorted(out, key=lambda r: (-r[1], r[0]))


def model_longest_run(legs):
    by = collections.defaultdict(list)
    for p, flight, frm, to, date in legs:
        by[p].append((date, flight, to, frm))
    out = []
    for p, rows in by.items():
        rows.sort(key=lambda r: tuple(_first(x) for x in r))
        best = run = 0
        for _, _, to, _ in rows:
            run = 0 if (to is not None and to.lower() == "uk") else run + 1
            best = max(best, run)
        out.append((p, max(best, 1)))
    return sorted(out, key=repr)


def model_pairs(legs, minimum, low=None, high=None):
    counts, dates = collections.Counter(), collections.defaultdict(list)
    for a in legs:
        if low is not None and not (a[4] is not None and low < a[4] < high):
            continue
        for b in legs:
            if a[1] is not None and a[1] == b[1] and a[0] is not None and b[0] is not None and a[0] < b[0]:
                counts[(a[0], b[0])] += 1
                dates[(a[0], b[0])].append(a[4])
    if low is None:
        return sorted((p, q, n) for (p, q), n in counts.items() if n >= minimum)
    return sorted(
        (p, q, n, min(dates[(p, q)]), max(dates[(p, q)])) for (p, q), n in counts.items() if n >= minimum
    )


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


@SETTINGS
@given(legs=leg_rows)
def test_flights_per_month(spark, legs):
    got = [tuple(r) for r in reports.total_flights_per_month(_df(spark, legs, schemas.LEGS)).collect()]
    assert got == model_flights_per_month(legs)


@SETTINGS
@given(legs=leg_rows, pax=passenger_rows, limit=st.integers(1, 4))
def test_most_frequent_fliers(spark, legs, pax, limit):
    out = reports.most_frequent_fliers(_df(spark, legs, schemas.LEGS), _df(spark, pax, schemas.PASSENGERS), limit)
    got = [tuple(r) for r in out.collect()]
    expected = model_most_frequent(legs, pax, limit)
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert [r[:2] for r in got] == [r[:2] for r in expected]


@SETTINGS
@given(legs=leg_rows)
def test_longest_run(spark, legs):
    df = _df(spark, legs, schemas.LEGS)
    expected = model_longest_run(legs)
    got = reports.longest_run_outside_uk(df).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected


@SETTINGS
@given(legs=leg_rows, minimum=st.integers(1, 3))
def test_shared_flights(spark, legs, minimum):
    df = _df(spark, legs, schemas.LEGS)
    for block in (1, 2048):
        got = sorted(tuple(r) for r in reports.total_shared_flights(df, minimum, block_size=block).collect())
        assert got == model_pairs(legs, minimum)


@SETTINGS
@given(legs=leg_rows, minimum=st.integers(1, 2), low=st.integers(-2, 30), width=st.integers(-1, 15))
def test_shared_flights_in_range(spark, legs, minimum, low, width):
    lo = DAY0 + dt.timedelta(days=low)
    hi = lo + dt.timedelta(days=width)
    df = _df(spark, legs, schemas.LEGS)
    for block in (1, 2048):
        out = reports.total_shared_flights_in_range(df, lo, hi, minimum, block_size=block)
        assert sorted(tuple(r) for r in out.collect()) == model_pairs(legs, minimum, lo, hi)


def _ordered_by_passenger(legs):
    by = collections.defaultdict(list)
    for p, flight, frm, to, date in legs:
        by[p].append((date, flight, to, frm))
    for rows in by.values():
        rows.sort(key=lambda r: tuple(_first(x) for x in r))
    return by


def model_itineraries(legs):
    out = []
    for p, rows in _ordered_by_passenger(legs).items():
        for seq, (date, flight, to, frm) in enumerate(rows, start=1):
            out.append((p, seq, flight, frm, to, date))
    return sorted(out, key=repr)


def model_runs_away(legs):
    out = collections.Counter()
    seen = set()
    for p, rows in _ordered_by_passenger(legs).items():
        island = 0
        for _, _, to, _ in rows:
            home = to is not None and to.lower() == "uk"
            island += home
            seen.add((p, island))
            out[(p, island)] += 0 if home else 1
    return sorted(((p, i, out[(p, i)]) for p, i in seen), key=repr)


@SETTINGS
@given(legs=leg_rows)
def test_itineraries_and_runs(spark, legs):
    df = _df(spark, legs, schemas.LEGS)
    seqs = activity.itineraries(df).collect()
    assert sorted((tuple(r) for r in seqs), key=repr) == model_itineraries(legs)
    runs = activity.runs_away(df).collect()
    assert sorted((tuple(r) for r in runs), key=repr) == model_runs_away(legs)
