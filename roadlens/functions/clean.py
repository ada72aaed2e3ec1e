"""Scalar cleaning functions for coded crash records.

Every function maps Columns to a Column built from Spark's native expressions,
so projections that use them stay inside whole-stage code generation.  All casts
are ``try_cast`` based: bad text becomes NULL whether or not ANSI mode is on, and
no function changes a session setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.functions.codebook import Codebook, decode

ColumnLike = Column | str


def _c(x: ColumnLike) -> Column:
    return F.col(x) if isinstance(x, str) else x


def try_cast(x: ColumnLike, type_name: str) -> Column:
    return _c(x).try_cast(type_name)


def expand_year(year: ColumnLike) -> Column:
    """Two-digit years (anything shorter than four characters) get '19' in front."""
    y = _c(year)
    return F.when(F.length(y) < 4, F.concat(F.lit("19"), y)).otherwise(y)


def year_anchor(year: ColumnLike) -> Column:
    """1 January of a year string; NULL when the text is not a year."""
    return _c(year).try_cast("date")


def year_number(year: ColumnLike) -> Column:
    """Integer year of a year string through its 1 January anchor ('77' gives NULL)."""
    return F.year(year_anchor(year))


def file_year(path: ColumnLike) -> Column:
    """The four-digit year in the file name at the end of a path, as an integer."""
    return F.regexp_extract(_c(path), r"([0-9]{4})[^/]*$", 1).try_cast("int")


def date_from_parts(year: ColumnLike, month: ColumnLike, day: ColumnLike, repair: bool = False) -> Column:
    """Date of year, month and day; impossible dates give NULL.

    By default NULL parts are skipped before the text is read as a date, so a NULL
    day gives the first of the month.  With ``repair`` any NULL part gives NULL.
    """
    y, m, d = _c(year), _c(month), _c(day)
    date = F.concat_ws("-", y, m, d).try_cast("date")
    if repair:
        return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), date)
    return date


def case_key(case: ColumnLike, year: ColumnLike) -> Column:
    """Case number followed by characters 3 and 4 of the year; NULL if either is NULL."""
    return F.concat(_c(case), F.substring(_c(year), 3, 2))


def clock_minutes(hour: ColumnLike, minute: ColumnLike) -> Column:
    """Minutes after midnight of a clock time; NULL unless hour is 0-23 and minute 0-59."""
    h = _c(hour).try_cast("int")
    m = _c(minute).try_cast("int")
    ok = h.between(0, 23) & m.between(0, 59)
    return F.when(ok, h * 60 + m)


def _one_or_two_digits(text: Column) -> Column:
    """True for text of one or two decimal digits (no regular expression needed)."""
    return F.length(text).between(1, 2) & text.between("0", "99") & F.substring(text, -1, 1).between("0", "9")


def clock_time(hour: ColumnLike, minute: ColumnLike, pattern: str = "hh:mm a") -> Column:
    """Clock time as 12-hour text such as '01:05 PM'; NULL outside 0-23 and 0-59.

    Only digit text of one or two characters is read as a clock part, as a time
    parser would.  ``pattern`` is 'hh:mm a' or 'hh:mm:a' (the hospital arrival
    column of the published marts uses the latter).
    """
    h_txt, m_txt = F.trim(_c(hour)), F.trim(_c(minute))
    digits = _one_or_two_digits(h_txt) & _one_or_two_digits(m_txt)
    h = h_txt.try_cast("int")
    m = m_txt.try_cast("int")
    ok = digits & h.between(0, 23) & m.between(0, 59)
    sep = ":" if pattern == "hh:mm:a" else " "
    # Looked up by number: formatting costs more than all other parts of a crash row.
    hours = F.array(*(F.lit(f"{(k + 11) % 12 + 1:02}:") for k in range(24)))
    minutes = F.array(*(F.lit(f"{k:02}{sep}") for k in range(60)))
    return F.when(ok, F.concat(F.get(hours, h), F.get(minutes, m), F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))))


def merge_era_columns(*columns: ColumnLike, repair: bool = False) -> Column:
    """Merge columns that carry the same code in different eras.

    By default the values are concatenated (all NULL gives '', two values are glued
    together).  With ``repair`` the first non-NULL value is taken.
    """
    cols = [_c(c) for c in columns]
    if repair:
        return F.coalesce(*cols)
    return F.concat_ws("", *cols)


def merge_gated_columns(year: ColumnLike, gated: list[tuple[ColumnLike, int | None, int | None]], repair: bool = False) -> Column:
    """As ``merge_era_columns`` with each column used only inside its year interval."""
    y = _c(year)
    cols = []
    for col, lo, hi in gated:
        c = _c(col)
        cond = None
        if lo is not None:
            cond = y >= lo
        if hi is not None:
            cond = (y <= hi) if cond is None else cond & (y <= hi)
        cols.append(c if cond is None else F.when(cond, c))
    return merge_era_columns(*cols, repair=repair)


def model_year(mod_year: ColumnLike, repair: bool = False) -> Column:
    """Vehicle model year: 99, 9998 and 'Unknown' give NULL; short values get '19' in front.

    With ``repair`` 9999 is also unknown and a one-digit year is padded to two digits
    first (5 gives 1905, not 195).
    """
    v = _c(mod_year)
    unknown = ["99", "9998", "Unknown"] + (["9999"] if repair else [])
    short = F.lpad(v, 2, "0") if repair else v
    return (
        F.when(v.isin(*unknown), F.lit(None).cast("string"))
        .when(F.length(v) < 4, F.concat(F.lit("19"), short))
        .otherwise(v)
    )


def fatal_flag(injury_severity: ColumnLike) -> Column:
    """1 when the injury severity code is '4' (fatal), otherwise 0, NULL included."""
    return F.when(_c(injury_severity) == "4", F.lit(1)).otherwise(F.lit(0))


def clean_age(age: ColumnLike, year: ColumnLike | None = None, repair: bool = False) -> Column:
    """Age in years: '0' gives 1, 998 and 999 give NULL.

    With ``repair`` 99 is also unknown up to 2008 (it was a sentinel then).
    """
    a = _c(age)
    out = F.when(a == "0", F.lit(1)).when(a.isin("998", "999"), F.lit(None).cast("int"))
    if repair and year is not None:
        out = F.when((a == "99") & (_c(year) <= 2008), F.lit(None).cast("int")).otherwise(out.otherwise(a.try_cast("int")))
        return out
    return out.otherwise(a.try_cast("int"))


def travel_speed(speed: ColumnLike, year: ColumnLike, book: Codebook) -> Column:
    """Travel speed text with the era-dependent sentinel codes labelled."""
    return decode(speed, year, book)


def driver_height(height: ColumnLike) -> Column:
    """Driver height in inches; 998 and 999 give NULL."""
    h = _c(height)
    return F.when(~h.isin("998", "999"), h.try_cast("int"))


def driver_weight(weight: ColumnLike, height: ColumnLike, repair: bool = False) -> Column:
    """Driver weight in pounds.

    By default NULL when the weight is 997 or the *height* is 998 or 999, as the
    published marts have it.  With ``repair`` the weight's own 997-999 are tested.
    """
    w, h = _c(weight), _c(height)
    if repair:
        bad = w.isin("997", "998", "999")
    else:
        bad = (w == "997") | h.isin("998", "999")
    return F.when(bad, F.lit(None).cast("int")).otherwise(w.try_cast("int"))


def cast_count(value: ColumnLike) -> Column:
    """Lenient text to integer: non-integer text gives NULL."""
    return _c(value).try_cast("int")


def lenient_count(value: ColumnLike) -> Column:
    """Number text to integer, a fraction cut off (``2.0`` gives 2); other text gives NULL."""
    return _c(value).try_cast("decimal(38,9)").try_cast("int")


def cast_flag(value: ColumnLike) -> Column:
    """'1' is true, '0' is false; other codes give NULL."""
    return _c(value).try_cast("boolean")


def cast_coordinate(value: ColumnLike, precision: int, scale: int, bound: float | None = None) -> Column:
    """Fixed-precision coordinate, rounded half up; overflow gives NULL.

    ``bound`` (90 for latitude, 180 for longitude) also nulls values outside
    plus or minus the bound.
    """
    d = _c(value).try_cast(f"decimal({precision},{scale})")
    if bound is None:
        return d
    return F.when(F.abs(d) <= F.lit(bound), d)


def period_year(ts: ColumnLike) -> Column:
    """Integer year of a timestamp or date."""
    return F.year(_c(ts))


def round_half_away(value: ColumnLike) -> Column:
    """Round to a whole number, halves away from zero."""
    return F.round(_c(value), 0)
