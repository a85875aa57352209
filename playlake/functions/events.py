"""Domain constants and predicates for identifying members, plays and valid values."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

GUEST_ID = 0

FREE = "free"
PAID = "paid"

PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
CLOSE_ACCOUNT_PAGE = "Close Account"

MAX_SONG_SECONDS = 3600

SESSION_KEY = ("user_id", "session_id")
SONG_KEY = ("artist", "song")


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def is_member() -> Column:
    """Check whether the event belongs to a registered user. All guests share one id; a null `user_id` yields null."""
    return F.col("user_id") != GUEST_ID


def is_paid() -> Column:
    """Check whether the subscription level exactly matches `PAID`."""
    return F.col("level") == PAID


def is_play() -> Column:
    """Check whether the page view starts a song."""
    return F.col("page") == PLAY_PAGE


def is_error() -> Column:
    """Check whether the HTTP status is a client or server error."""
    return F.col("status") >= 400


def has_valid_duration() -> Column:
    """Check whether the song duration is in the valid range; players send 0, -1 or 999999 when it is unknown."""
    return (F.col("duration") > 0) & (F.col("duration") <= MAX_SONG_SECONDS)


def finite_or_null(name: str, above: float = -math.inf) -> Column:
    """Return the column's value if it is finite and greater than `above`, otherwise null."""
    value = F.col(name)
    return F.when((value > above) & (value < math.inf), value)
