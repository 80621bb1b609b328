"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label spellings accepted as true and as false, compared after trimming
# surrounding white space and ignoring case.
TRUE_SPELLINGS = ("true", "t", "yes", "y", "1")
FALSE_SPELLINGS = ("false", "f", "no", "n", "0")

# The stand-in churn score uses this age when a customer's age is unknown.
STAND_IN_MISSING_AGE = 48


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_lower(text: str | Column) -> Column:
    """Lower-cased text without surrounding Unicode white space."""
    return F.lower(F.regexp_replace(col(text), r"(?U)^\s+|\s+$", ""))


def parse_label(text: str | Column) -> Column:
    """Boolean from a raw yes/no text; unknown spellings and NULL give NULL."""
    norm = trimmed_lower(text)
    return (F.when(norm.isin(*TRUE_SPELLINGS), F.lit(True))
            .when(norm.isin(*FALSE_SPELLINGS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def out_of_state(guest_state: str | Column, resort_state: str | Column) -> Column:
    """1 when both states are known and differ exactly (case and blanks count)."""
    g, r = col(guest_state), col(resort_state)
    return F.when(g.isNotNull() & r.isNotNull() & (g != r), F.lit(1)).otherwise(F.lit(0))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days from start to end, time of day ignored."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("long")


def trip_length(start: str | Column, end: str | Column) -> Column:
    """Days on the mountain, both ends counted; NULL if either date is NULL."""
    return calendar_days(start, end) + F.lit(1)


def is_weekend(start: str | Column) -> Column:
    """1 when a trip starts on Saturday or Sunday; a NULL start gives 0."""
    return F.when(F.dayofweek(col(start)).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def round_half_up(x: str | Column, places: int) -> Column:
    """floor(x * 10^places + 0.5) / 10^places as a double."""
    scale = 10 ** places
    return (F.floor(col(x).cast("double") * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def percent(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """100 * part / whole, rounded half up; NULL when whole is 0."""
    share = F.try_divide(F.lit(100.0) * col(part).cast("double"), col(whole).cast("double"))
    return round_half_up(share, places)


def positive_flag(x: str | Column) -> Column:
    """1 when the value is greater than 0; NULL and non-positive give 0."""
    return F.when(col(x) > 0, F.lit(1)).otherwise(F.lit(0))


def key_uniform(key: str | Column, seed: int, purpose: str) -> Column:
    """A pseudo-random number in [0, 1) fixed by the key, the seed and a purpose.

    Rows sharing a key share the number, whatever the partitioning or run. The
    purpose keeps draws for different uses (splitting, sampling) independent.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), col(key))
    return (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))


def key_rank_hash(key: str | Column, seed: int, purpose: str) -> Column:
    """A 64-bit hash of the key for seeded ordering."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), col(key))


def stand_in_churn_score(age: str | Column = "age") -> Column:
    """Model-free churn score (100 - age) / 100, with a fixed age for NULL.

    Used to exercise thresholding and metrics without a fitted model.
    """
    return ((F.lit(100) - F.coalesce(col(age), F.lit(STAND_IN_MISSING_AGE))) / F.lit(100)).cast("double")


def timestamp_ntz_literal(value) -> Column:
    """A timestamp without time zone, exactly as written, whatever the session zone."""
    return F.to_timestamp_ntz(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))
