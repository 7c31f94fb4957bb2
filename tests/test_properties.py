"""Property checks against independent plain-Python versions, on generated inputs.

Every example is a list of values handled in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.functions.dates import EDGE_SPACE, sale_day

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

_TIME = re.compile(r"T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?")


def expected_day(text):
    """Calendar day at the start of the text, by plain string handling and datetime."""
    if text is None:
        return None
    s = text.strip(EDGE_SPACE)
    head, rest = s[:10], s[10:]
    if len(head) != 10 or head[4] != "-" or head[7] != "-":
        return None
    y, m, d = head[:4], head[5:7], head[8:10]
    if not (y.isascii() and y.isdigit() and m.isascii() and m.isdigit()
            and d.isascii() and d.isdigit()):
        return None
    if rest and not _TIME.fullmatch(rest):
        return None
    if y == "0000":
        return None
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


digits = st.integers(0, 9999).map(lambda v: f"{v:04d}")
two = st.integers(0, 39).map(lambda v: f"{v:02d}")
offset = st.sampled_from(["", "Z", "+01:00", "+02:00", "-11:00", "+0530", "+05"])
time_part = st.one_of(
    st.just(""),
    st.builds(lambda h, m, s, o: f"T{h}:{m}{s}{o}", two, two,
              st.sampled_from(["", ":00", ":00.000", ":59.123456"]), offset),
    st.text(max_size=6),
)
pad = st.text(alphabet=EDGE_SPACE, max_size=2)
written = st.one_of(
    st.builds(lambda p, y, m, d, t, q: f"{p}{y}-{m}-{d}{t}{q}", pad, digits, two, two,
              time_part, pad),
    st.text(max_size=30),
    st.none(),
)


@SETTINGS
@given(values=st.lists(written, min_size=1, max_size=200))
def test_sale_day_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(sale_day("s")).collect()]
    assert got == [expected_day(v) for v in values]


awkward_text = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=["Cs"], blacklist_characters="\x00"),
            max_size=40),
    st.sampled_from(["", " ", '"', '""', ",", "\n", "\r\n", " a ", "\\N", "\\\\N", "é", "😀", "a,\"b\"\nc"]),
)


def expected_latest(rows):
    """Per id: latest arrival, then larger price, then larger quantity (NULL lowest)."""
    def rank(r):
        return tuple((v is not None, v) for v in (r[7], r[4], r[3]))
    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return best


version = st.tuples(
    st.integers(1, 6),
    st.sampled_from([None, D("1.00"), D("2.00")]),
    st.sampled_from([None, 1, 2]),
    st.integers(0, 2),
)


@SETTINGS
@given(versions=st.lists(version, min_size=1, max_size=60))
def test_latest_version_matches_plain_python(spark, versions):
    from tallyhouse.operators.latest import latest_per_key
    from tallyhouse.schemas import VEHICLE_SALES
    base = dt.datetime(2024, 1, 1)
    # made-up sale versions: few ids, few arrival times, NULL prices and quantities
    rows = [(tid, 1, "C", qty, price, "2024-01-01", "P", base + dt.timedelta(hours=hour))
            for tid, price, qty, hour in versions]
    got = {r.transaction_id: (r.received_at, r.price, r.quantity)
           for r in latest_per_key(spark.createDataFrame(rows, VEHICLE_SALES)).collect()}
    want = {k: (r[7], r[4], r[3]) for k, r in expected_latest(rows).items()}
    assert got == want
