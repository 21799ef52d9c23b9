"""Operations reports against plain-Python versions of the same rules."""

from collections import defaultdict

from starloom.plans import operations
from tests import brute


def test_level_drop_off(spark, odd):
    levels = defaultdict(set)
    for r in brute.fact_rows(odd, "level_event"):
        topic, user, name, level = r[0], r[1], r[6], r[7]
        if name in ("level_play", "level_end") and level is not None:
            levels[(topic, user)].add(level)
    want = {}
    for topic, level in {(t, x) for (t, _), found in levels.items() for x in found}:
        own = [found for (t, _), found in levels.items() if t == topic]
        reached, stopped = sum(max(f) >= level for f in own), sum(max(f) == level for f in own)
        want[(topic, level)] = (sum(level in f for f in own), reached, stopped, stopped / reached)
    assert want
    assert {(r[0], r[1]): tuple(r[2:]) for r in operations.level_drop_off(spark, odd).collect()} == want


def _gaps(events):
    times = defaultdict(lambda: defaultdict(list))
    for topic, user, number, ts in events:
        if number is not None:
            times[(topic, user)][number].append(ts)
    out = set()
    for key, found in times.items():
        numbers = sorted(found)
        for a, b in zip(numbers, numbers[1:]):
            if b - a > 1:
                before, after = ([t for t in found[n] if t is not None] for n in (a, b))
                out.add((*key, a, b, b - a - 1, max(before, default=None), min(after, default=None)))
    return out


def test_event_sequence_gaps(spark, odd):
    want = _gaps((e["topic"], e["user_property"]["user_id"], e["sequence_id"], e["_ts"]) for e in brute.events(odd))
    rows = operations.event_sequence_gaps(spark, odd).collect()
    assert want and len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_gaps_within_and_between_blocks(spark):
    block = operations.NUMBERS_PER_BLOCK
    numbers = [-(2**31), -1, 0, 1, 3, block - 1, block, block + 2, 5 * block, 2**31 - 1, None, 3]
    rows = [("t", user, n, i) for user in ("", "u") for i, n in enumerate(numbers)]
    events = spark.createDataFrame(rows, "topic string, user_id string, sequence_id int, _ts long")
    assert {tuple(r) for r in operations.sequence_gaps(events).collect()} == _gaps(rows)
