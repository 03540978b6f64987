"""The strict time parser against a plain reading of the two layouts, on many
generated near-miss strings."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trafficpulse.functions.cleaning import parse_event_time

ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})")
DAY_FIRST = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})")


def plain_parse(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    for pattern, order in ((ISO, (0, 1, 2, 3, 4, 5)), (DAY_FIRST, (2, 1, 0, 3, 4, None))):
        m = pattern.fullmatch(text)
        if not m:
            continue
        parts = [int(g) for g in m.groups()]
        year, month, day, hour, minute = (parts[i] for i in order[:5])
        second = parts[order[5]] if order[5] is not None else 0
        try:
            return dt.datetime(year, month, day, hour, minute, second)
        except ValueError:
            continue
    return None


def _num(width_choices):
    return st.integers(min_value=0, max_value=99999).flatmap(
        lambda v: st.sampled_from(width_choices).map(lambda w: str(v).zfill(w)[-w:] if w else str(v))
    )


near_iso = st.tuples(
    _num([4, 4, 4, 2, 5]), st.sampled_from(["-", "-", "/"]), _num([2, 2, 1]), st.sampled_from(["-", "-", "."]),
    _num([2, 2, 1]), st.sampled_from(["T", "T", " ", "t"]), _num([2, 2, 1]), _num([2, 2]), _num([2, 2, 1, 3]),
    st.sampled_from(["", "", "", "Z", ".123", " "]),
).map(lambda p: f"{p[0]}{p[1]}{p[2]}{p[3]}{p[4]}{p[5]}{p[6]}:{p[7]}:{p[8]}{p[9]}")

near_day_first = st.tuples(
    _num([2, 2, 1]), _num([2, 2, 1]), _num([4, 4, 2]), st.sampled_from([" ", " ", "T"]), _num([2, 2, 1]),
    _num([2, 2]), st.sampled_from(["", "", ":00", " "]),
).map(lambda p: f"{p[0]}/{p[1]}/{p[2]}{p[3]}{p[4]}:{p[5]}{p[6]}")

plausible = st.builds(
    lambda d, fmt: d.strftime(fmt),
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    st.sampled_from(["%Y-%m-%dT%H:%M:%S", "%d/%m/%Y %H:%M"]),
)

texts = st.lists(st.one_of(near_iso, near_day_first, plausible, st.text(max_size=12), st.none()),
                 min_size=1, max_size=200)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_parser_agrees_with_plain_reading(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [plain_parse(t) for t in batch]
