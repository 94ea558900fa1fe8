"""Compare star-to-push attribution with a brute-force, all-pairs reference."""

from datetime import timedelta
from random import Random

import pytest

from techtide.operators.mentions import searched_events
from techtide.operators.stars import attribute_stars_to_pushes, stars_and_pushes
from techtide.settings import DEFAULT_KEYWORDS, PUSH, STAR
from tests.builders import START, event, make_dataframe
from tests.comparison import rows


@pytest.mark.parametrize("seconds", [0.75, 2.5, 4])
def test_attribution_is_exact_at_second_and_time_bucket_boundaries(spark, seconds):
    rng = Random(5)
    lookback = timedelta(seconds=seconds)
    activity = [
        (
            str(i),
            rng.choice(["o/x", ""]),
            rng.choice([PUSH, STAR, STAR]),
            START
            + timedelta(
                seconds=rng.randrange(400) / 4, microseconds=rng.randint(-1, 1)
            ),
        )
        for i in range(1500)
    ]
    expected = []
    for event_id, repo, event_type, event_time in activity:
        push_times = [record[3] for record in activity if record[1:3] == (repo, PUSH)]
        recent_push_times = [
            ts for ts in push_times if event_time - lookback <= ts <= event_time
        ]
        if event_type == STAR and recent_push_times:
            expected.append(
                (
                    event_id,
                    repo,
                    event_time,
                    len(recent_push_times),
                    max(recent_push_times),
                )
            )

    events = [
        event(
            event_id,
            repo=repo,
            event_type=event_type,
            created_at=event_time.isoformat(),
        )
        for event_id, repo, event_type, event_time in activity
    ]
    events_df = searched_events(make_dataframe(spark, events), DEFAULT_KEYWORDS)
    assert rows(
        attribute_stars_to_pushes(stars_and_pushes(events_df, lookback), lookback)
    ) == sorted(expected)
