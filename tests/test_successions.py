from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from linesift.operators.successions import find_pattern_sequences
from linesift.session import create_small_df
from linesift.sources.tables import SCHEMAS
from tests.helpers import tuples
from tests.odd_tables import START_TIME


@pytest.mark.parametrize("moments_per_tile", [25, 20_000])
def test_burst_with_tied_timestamps_matches_brute_force(spark, moments_per_tile):
    rng = Random(0)
    burst = [(1, rng.randrange(3000) / 4, rng.choice("aaabbcd")) for _ in range(400)]
    edge_cases = [
        (2, 0, "x"),
        (2, 0, "x"),
        (2, 0, "a"),
        (2, 300, "y"),
        (2, 300.25, "z"),
        (2, 299, "b"),
    ]
    lines = burst + edge_cases
    delays_by_pair = defaultdict(list)
    for job_id, time, first_pattern in lines:
        successors = [
            (t - time, pattern)
            for j, t, pattern in lines
            if j == job_id and 0 < t - time <= 300
        ]
        for pattern in {pattern for _, pattern in successors} - {first_pattern}:
            delays_by_pair[first_pattern, pattern].append(
                (job_id, min(d for d, p in successors if p == pattern))
            )
    expected = []
    for pair, matches in sorted(delays_by_pair.items()):
        job_ids, delays = zip(*matches)
        rate = len(matches) / sum(pattern == pair[0] for *_, pattern in lines)
        mean_delay = pytest.approx(sum(delays) / len(matches))
        expected += (
            [(*pair, len(matches), len(set(job_ids)), rate, mean_delay)]
            if len(matches) > 1
            else []
        )

    rows = [
        (line_id, job_id, START_TIME + timedelta(seconds=t), text)
        for line_id, (job_id, t, text) in enumerate(lines)
    ]
    lines_df = create_small_df(
        spark, [*rows, *rows[:9], (999, 1, None, "a")], SCHEMAS["log_lines"]
    )
    assert (
        tuples(find_pattern_sequences(lines_df, moments_per_tile=moments_per_tile))
        == expected
    )
