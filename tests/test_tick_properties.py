"""Ticks against a one-line-at-a-time simulation, for random arrivals."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetring.operators.devices import device_settings
from fleetring.operators.ingest import check_lines
from tests.builders import UPLOADS, at, tables


def simulate(arrivals, interval, cursor_slot, cursor_time):
    """The ring cursor moved one upload at a time, in arrival order."""
    head, last, out = cursor_slot - 1, cursor_time, {}
    for seq, t in sorted(arrivals, key=lambda a: (a[1], a[0])):
        if t < cursor_time:
            out[seq] = None
            continue
        step = (2 * (t - last) + interval) // (2 * interval)
        head, last = head + step, t
        out[seq] = head
    return out


arrival_lists = st.lists(st.integers(min_value=0, max_value=4000), min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    times=arrival_lists,
    interval=st.sampled_from([1, 7, 10, 60]),
    segment=st.sampled_from([1, 13, 60, 600]),
    cursor_time=st.integers(min_value=0, max_value=500),
)
def test_ticks_match_simulation(spark, times, interval, segment, cursor_time):
    arrivals = [(i + 1, t) for i, t in enumerate(times)]
    devices, config, cursors, _ = tables(spark, [(1, "SN", "d")], [(1, 1, 50, interval)], [(1, 3, 1, at(cursor_time))])
    uploads = spark.createDataFrame([(s, at(t), "{}", "d") for s, t in arrivals], UPLOADS)
    lines = check_lines(uploads, devices, device_settings(config, cursors), segment_seconds=segment)
    got = {r.seq: r.tick for r in lines.collect()}
    assert got == simulate(arrivals, interval, 3, cursor_time)
