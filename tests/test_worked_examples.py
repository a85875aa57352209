"""Test report and audit jobs on small inputs against hand-calculated results, not a reference implementation."""

import math
from datetime import UTC, date

import pytest

from playlake.jobs import JOBS
from tests.builders import (
    STATES,
    at,
    make_listen,
    messages,
    payload,
    song,
    write_tables,
)
from tests.compare import assert_rows_equal


def january(day: int) -> date:
    """Return the given day of January 2024. January 1 is a Monday."""
    return date(2024, 1, day)


def view(time: str, page: str | None, **overrides) -> dict:
    return make_listen(f"01-01 {time}", page=page, **overrides)


def make_listen_message(offset: int, event_time: str, broker_time: str) -> dict:
    return messages([payload("listen_events", make_listen(event_time))], offset)[0] | {
        "broker_ts": at(broker_time)
    }


REGISTRATION_FIELDS = {
    "registration": int(at("01-03 12:00").replace(tzinfo=UTC).timestamp() * 1000)
}

# Maps each job name to (input tables, expected rows).
EXAMPLES = {
    "weekly_song_chart": (
        {
            "listen_events": [
                make_listen("01-07"),
                make_listen("01-08", artist='"Ann"'),
                *[make_listen("01-14", song="Two")] * 2,
            ]
        },
        [
            (january(1), 1, "Ann", "One", 1, 1, None, 1),
            (january(8), 1, "Ann", "Two", 2, 1, None, 1),
            (january(8), 2, "Ann", "One", 1, 1, 1, 2),
        ],
    ),
    "top_artists_by_state": (
        {
            "listen_events": [
                make_listen(None),
                make_listen(None, artist="Bob"),
                *[make_listen(None, artist="Bob", state="DC")] * 2,
            ]
        },
        [
            ("AA", "Aland", 1, "Ann", 1, 0.5, 2.0),
            ("AA", "Aland", 2, "Bob", 1, 0.5, 2 / 3),
        ]
        + [("NA", "NA", 1, "Bob", 2, 1.0, 4 / 3)],
    ),
    "user_listening_profile": (
        {
            "listen_events": [
                *[make_listen("01-01", duration=90.0)] * 2,
                make_listen("01-03", artist="Abe", duration=3601.0),
            ]
        },
        [(7, 2, 2, at("01-01"), at("01-03"), 1.5, 2, "Abe", 1)],
    ),
    "rolling_active_users": (
        {
            "listen_events": [
                make_listen(f"01-{day:02}", user_id=user_id)
                for day, user_id in ((1, 7), (7, 8), (8, 8), (29, 9))
            ]
        },
        [
            (january(1), 1, 1, 1, 1.0),
            (january(7), 1, 2, 2, 0.5),
            (january(8), 1, 1, 2, 0.5),
        ]
        + [(january(29), 1, 1, 2, 0.5)],
    ),
    "cohort_retention": (
        {
            "listen_events": [
                make_listen("01-01", **REGISTRATION_FIELDS),
                make_listen("01-15"),
                make_listen(None, user_id=8, **REGISTRATION_FIELDS),
            ]
        },
        [(january(1), 0, 2, 1, 0.5), (january(1), 2, 2, 1, 0.5)],
    ),
    "listening_streaks": (
        {"listen_events": [make_listen(f"01-{day:02}") for day in (1, 3, 4, 4, 8, 9)]},
        [(7, 3, 2, january(3), january(4), 3)],
    ),
    "daily_subscriber_base": (
        {
            "listen_events": [
                *map(make_listen, ["01-01", "01-03", "01-05"]),
                make_listen("01-03", level="paid"),
            ]
        },
        [
            (january(1), 1, 0, 0, 0, 1),
            (january(3), 0, 1, 0, 1, 0),
            (january(5), 0, 0, 1, 0, 1),
        ],
    ),
    "upgrade_funnel": (
        {
            "page_view_events": [
                view("09:00", "NextSong"),
                view("10:00", "Upgrade"),
                view("10:30", "Submit Upgrade"),
            ]
            + [view("09:00", page, user_id=8) for page in ("NextSong", "Upgrade")]
        },
        [(january(1), 2, 1, 1, 0, 1.5)],
    ),
    "upgrade_last_song": (
        {
            "page_view_events": [
                make_listen(time, page="Submit Upgrade") for time in ("01-09", "01-12")
            ],
            "listen_events": [
                make_listen("01-01"),
                make_listen("01-02"),
                make_listen("01-08", song="Two"),
                make_listen("01-08"),
            ],
        },
        [
            (7, at("01-09"), at("01-08"), "Ann", "One", 3),
            (7, at("01-12"), None, None, None, 2),
        ],
    ),
    "session_summary": (
        {
            "page_view_events": [
                view("09:00", None, status=404),
                view("09:01", "Home"),
                view("09:01", "NextSong"),
            ]
            * 2
        },
        [
            (
                7,
                1,
                at("01-01 09:00"),
                at("01-01 09:01"),
                3,
                1,
                1,
                "Home",
                "NextSong",
                False,
            )
        ],
    ),
    "page_transitions": (
        {
            "page_view_events": [
                view("09:59", "Home"),
                view("10:00", "Home"),
                *[view("12:00", "Help")] * 2,
            ]
        },
        [
            (None, "Home", 1, 1, 1.0),
            ("Home", "Home", 1, 1, 0.5),
            ("Home", "Help", 1, 1, 0.5),
        ]
        + [("Help", None, 1, 1, 1.0)],
    ),
    "client_error_rates": (
        {
            "page_view_events": [
                view("09:00", "Home", status=code)
                for code in (200, 307, 404, 503, None)
            ],
            "auth_events": [
                make_listen("01-01", success=False, user_agent="Player/1 (Tab 9)")
            ],
        },
        [
            (january(1), "unknown", 4, 1, 1, 0.5, 0, 0, None),
            (january(1), "Tab", 0, 0, 0, None, 1, 1, 1.0),
        ],
    ),
    "song_skip_rates": (
        {
            "listen_events": [
                make_listen(f"01-01 {time}")
                for time in ("09:59:50", "10:00:10", "10:00:40", "11:00:00")
            ]
        },
        [("Ann", "One", 3, 1, 1 / 3, (0.1 + 0.15 + 1) / 3)],
    ),
    "peak_concurrent_plays": (
        {
            "listen_events": [
                make_listen("01-01 09:59:00.9"),
                make_listen("01-01 10:02:19", duration=9.5),
            ]
        },
        [
            (at("01-01 09:00"), 1, at("01-01 09:59"), 60),
            (at("01-01 10:00"), 2, at("01-01 10:02:19"), 150),
        ],
    ),
    "impossible_travel": (
        {
            "listen_events": [make_listen("01-01 09:00"), make_listen("01-01 12:00")],
            "auth_events": [make_listen("01-01 10:00", lat=50.0)],
        },
        [(7, 1, 6371 * math.radians(10), at("01-01 10:00"), at("01-01 10:00"))],
    ),
    "topic_offset_gaps": (
        {
            "auth_topic": [
                make_listen_message(3, "01-01", "01-01"),
                make_listen_message(4, "01-01", "01-02"),
                make_listen_message(8, "01-01", "01-03"),
            ]
        },
        [("auth_events", 0, 5, 7, 3, at("01-02"), at("01-03"))],
    ),
    "late_arrival_report": (
        {
            "listen_topic": [
                make_listen_message(offset, "01-01 23:00", broker_time)
                for offset, broker_time in enumerate(
                    ["01-01 22:00", "01-01 23:02", "01-02 00:59", "01-02 01:00"]
                )
            ]
        },
        [("listen_events", january(1), 4, 1, 2, 1, 7_200_000)],
    ),
    "listen_page_view_reconciliation": (
        {
            "listen_events": [
                make_listen("01-01 09:00"),
                make_listen("01-01 09:00"),
                make_listen("01-01 10:00"),
            ],
            "page_view_events": [
                view("09:00", "NextSong"),
                view("10:00", "Home"),
                view("11:00", "NextSong"),
            ],
        },
        [(january(1), 1, 1, 1, 1, 0)],
    ),
    "listen_match_audit": (
        {
            "listen_events": [
                make_listen("01-01"),
                make_listen("01-01", user_id=1),
                make_listen("01-01", song="Two", state="DC"),
            ]
        },
        [(january(1), 3, 0, 0, 1, 1, 0, 1, 1, 4, 5)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    assert_rows_equal(
        JOBS[name](
            spark, write_tables(tmp_path, songs=[song()], state_codes=STATES, **tables)
        ),
        expected,
    )
