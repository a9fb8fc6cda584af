"""Cleaning functions for the contribution and master-file fields.

Each takes and returns a Column. Code lists are held as literal maps (one hash lookup per
row) rather than long CASE chains, and matching is exact: case and spaces matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorlens import codes

__all__ = [
    "col_of",
    "fill",
    "lookup",
    "keep_or",
    "decode_amendment",
    "decode_entity_type",
    "entity_type_bucket",
    "decode_state",
    "report_timing",
    "election_type",
    "election_type_bucket",
    "election_year",
    "year_in_range",
    "parse_mmddyyyy",
    "parse_yyyymmdd",
    "scrub_party",
    "party_bucket",
    "candidate_party",
    "is_number",
    "zip5",
    "utc_date",
]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill(c: Column | str, value: str) -> Column:
    """NULL becomes `value`; every other value, blanks included, stays."""
    return F.coalesce(col_of(c), F.lit(value))


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def lookup(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """The label of `c` in `mapping`, or NULL when `c` is NULL or not a key."""
    return F.try_element_at(_literal_map(mapping), col_of(c))


def keep_or(c: Column | str, kept: Sequence[str], other: str = codes.BUCKET_OTHER) -> Column:
    """`c` when it is exactly one of `kept`, else `other` (NULL included)."""
    c = col_of(c)
    return F.when(c.isin(list(kept)), c).otherwise(F.lit(other))


def decode_amendment(c: Column | str, labels: Mapping[str, str] = codes.AMENDMENT_LABELS) -> Column:
    """N, A and T to their labels; any other value, NULL included, passes through."""
    return F.coalesce(lookup(c, labels), col_of(c))


def decode_entity_type(
    c: Column | str,
    labels: Mapping[str, str] = codes.ENTITY_LABELS,
    missing: str = codes.ENTITY_MISSING,
) -> Column:
    """Decodes the entity code, then upper-cases: 'ind' misses the lookup and becomes 'IND'."""
    return F.upper(F.coalesce(lookup(c, labels), col_of(c), F.lit(missing)))


def entity_type_bucket(c: Column | str, kept: Sequence[str] = codes.ENTITY_KEPT) -> Column:
    """Decoded, upper-cased entity type kept if in `kept`, else OTHERS."""
    return keep_or(decode_entity_type(c), kept)


def decode_state(
    c: Column | str, names: Mapping[str, str] = codes.STATE_NAMES, other: str = codes.STATE_OTHER
) -> Column:
    return F.coalesce(lookup(c, names), F.lit(other))


def report_timing(c: Column | str) -> Column:
    c = col_of(c)
    return (
        F.when(c.isin(codes.PRE_ELECTION_REPORTS), F.lit(codes.PRE_ELECTION))
        .when(c.isin(codes.POST_ELECTION_REPORTS), F.lit(codes.POST_ELECTION))
        .otherwise(F.lit(codes.REPORT_OTHER))
    )


def election_type(pgi: Column | str, labels: Mapping[str, str] = codes.ELECTION_TYPE_LABELS) -> Column:
    """Election type from the first character of the primary-general indicator; 'Unknown' else."""
    return F.coalesce(lookup(F.substring(col_of(pgi), 1, 1), labels), F.lit("Unknown"))


def election_type_bucket(pgi: Column | str, kept: Sequence[str] = codes.ELECTION_TYPE_KEPT) -> Column:
    return keep_or(election_type(pgi), kept)


def election_year(pgi: Column | str, missing: str = codes.ELECTION_YEAR_MISSING) -> Column:
    """Characters 2 to 5 of the indicator as text; `missing` when NULL, empty or only spaces."""
    y = F.substring(col_of(pgi), 2, 4)
    return F.when(F.trim(y) != "", y).otherwise(F.lit(missing))


def year_in_range(year: Column | str, first: int = codes.FIRST_YEAR, last: int = codes.LAST_YEAR) -> Column:
    """True when the text reads as an integer in [first, last]; never NULL.

    Surrounding spaces are ignored. Texts that are not plain digits give false rather than an
    error, whatever the session's ANSI setting.
    """
    t = F.trim(col_of(year))
    n = F.when(t.rlike(r"^[0-9]{1,9}\z"), t.try_cast("int"))
    return F.coalesce(n.between(first, last), F.lit(False))


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def _digits_date(c: Column, year_first: bool) -> Column:
    """A date from eight digits, YYYYMMDD when `year_first` else MMDDYYYY; NULL if the digits
    do not form a real calendar date.

    The eight digits are read once as an integer and split with integer arithmetic; the month
    and day are checked against the month's length (leap years included), so the result does
    not depend on the session's datetime-parser settings. Every sub-expression is safe on any
    input (Spark may evaluate shared sub-expressions ahead of the checks): the integer read is
    a try_cast and make_date only ever sees a clamped, valid year and month.
    """
    n = c.try_cast("int")
    if year_first:
        y, m, d = (n / 10000).cast("int"), ((n / 100) % 100).cast("int"), (n % 100).cast("int")
    else:
        m, d, y = (n / 1000000).cast("int"), ((n / 10000) % 100).cast("int"), (n % 10000).cast("int")
    ok = c.rlike(r"^[0-9]{8}\z") & (y >= 1) & m.between(1, 12) & d.between(F.lit(1), _days_in_month(y, m))
    month_start = F.make_date(
        F.when(y >= 1, y).otherwise(F.lit(2000)), F.when(m.between(1, 12), m).otherwise(F.lit(1)), F.lit(1)
    )
    return F.when(ok, F.date_add(month_start, d - 1))


def parse_mmddyyyy(c: Column | str) -> Column:
    """A date from exactly eight digits MMDDYYYY forming a real calendar date, else NULL."""
    return _digits_date(col_of(c), year_first=False)


def parse_yyyymmdd(c: Column | str) -> Column:
    """A date from exactly eight digits YYYYMMDD forming a real calendar date, else NULL."""
    return _digits_date(col_of(c), year_first=True)


def scrub_party(
    c: Column | str,
    missing: str = codes.COMMITTEE_PARTY_MISSING,
    replacement: str = codes.PARTY_MARKER_REPLACEMENT,
) -> Column:
    """NULL to 'UNRECOGNIZE'; every '(I)' and '.' inside the value to 'UNDEFINED'.

    A value of exactly '.' therefore becomes 'UNDEFINED' and 'DEM.' becomes 'DEMUNDEFINED'.
    """
    c = col_of(c)
    return F.when(c.isNull(), F.lit(missing)).otherwise(
        F.regexp_replace(c, r"\(I\)|\.", F.lit(replacement))
    )


def party_bucket(c: Column | str, kept: Sequence[str] = codes.PARTY_KEPT) -> Column:
    """The scrubbed committee party if it is exactly one of the kept parties, else OTHERS."""
    return keep_or(scrub_party(c), kept)


def candidate_party(c: Column | str, missing: str = codes.CANDIDATE_PARTY_MISSING) -> Column:
    return fill(c, missing)


def is_number(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN double."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def zip5(c: Column | str, other: str | None = "OTHER") -> Column:
    """First five characters of a ZIP code when they are five digits, else `other`."""
    z = F.substring(col_of(c), 1, 5)
    return F.when(z.rlike(r"^[0-9]{5}\z"), z).otherwise(F.lit(other))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))
