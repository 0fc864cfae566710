"""Safe parsing and clean-up of raw landing text.

Raw columns are text exactly as exported. These expressions never throw:
anything outside the accepted form becomes NULL.

* timestamps: spaces trimmed, ``yyyy-MM-dd``, optionally ``T`` or one space and
  ``HH:mm:ss`` with an optional fraction, optionally a zone suffix (``Z`` or
  ``+hh:mm`` / ``-hh:mm``) that is dropped keeping the wall time; impossible
  dates and times are NULL;
* dates: the date part of a parsed timestamp;
* whole numbers: optional sign, digits, optional ``.`` and digits, spaces around
  allowed; rounded half away from zero;
* money: the same form rounded half away from zero to cents, NULL from 10^8 up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORM = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
                  r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z")
NUMBER_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Characters after which a title-cased word starts: white space and ASCII
# punctuation other than the apostrophe (so "o'neil" stays one word).
_WORD_BREAK = r"(?<=[\s\p{Punct}&&[^']])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_timestamp_text(c: Column | str) -> Column:
    """True when the space-trimmed text has the accepted date-time form."""
    return F.trim(_col(c)).rlike(TIMESTAMP_FORM)


def parse_timestamp(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``; NULL when not in the accepted form or impossible.

    One regular-expression test validates the form; the zone suffix is then
    cut by position and the ``T`` separator replaced, which is much cheaper
    than extracting groups with further regular expressions.
    """
    text = F.trim(_col(c))
    n = F.length(text)
    zone_sign = F.substring(text, -6, 1)
    no_zone = (F.when(text.endswith("Z"), text.substr(F.lit(1), n - 1))
               .when((n > 19) & zone_sign.isin("+", "-"), text.substr(F.lit(1), n - 6))
               .otherwise(text))
    canonical = F.translate(no_zone, "T", " ")
    return F.when(text.rlike(TIMESTAMP_FORM), canonical.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """Text to ``date``: the date of :func:`parse_timestamp`."""
    return parse_timestamp(c).cast("date")


def is_numeric_text(c: Column | str) -> Column:
    """True when the space-trimmed text is a plain decimal number."""
    return F.trim(_col(c)).rlike(NUMBER_FORM)


def parse_whole_number(c: Column | str) -> Column:
    """Text to ``bigint``, fractions rounded half away from zero (``12.5`` gives 13)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_FORM),
                  text.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Text to ``decimal(10,2)`` rounded half away from zero; NULL on junk or overflow."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_FORM), text.try_cast(f"decimal({precision},{scale})"))


def blank_to_null(c: Column | str) -> Column:
    """Spaces trimmed (U+0020 only; tabs stay); an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def enum_text(c: Column | str, default: str = "unknown") -> Column:
    """Lower-cased enumeration text, NULL becoming ``default``; not trimmed."""
    return F.lower(F.coalesce(_col(c), F.lit(default)))


def title_case(c: Column | str) -> Column:
    """Trimmed title case; NULL when the value is NULL or blank.

    Every character is lower-cased, then a character is upper-cased when it
    starts the text or follows white space or ASCII punctuation other than the
    apostrophe: ``mary-jane o'NEIL j.r.`` gives ``Mary-Jane O'neil J.R.``. A letter
    whose upper case is more than one letter (``ß``) stays as it is.
    """
    text = F.lower(blank_to_null(c))
    pieces = F.split(text, _WORD_BREAK)
    first = lambda p: F.substring(p, 1, 1)
    initial = lambda p: F.when(F.length(F.upper(first(p))) == 1, F.upper(first(p))).otherwise(first(p))
    capitalised = F.transform(pieces, lambda p: F.concat(initial(p), F.substring(p, 2, 1 << 30)))
    return F.when(text.isNotNull(), F.array_join(capitalised, ""))


_EPOCH_DAY = "1970-01-01"


def _epoch_days(c: Column) -> Column:
    return F.datediff(F.to_date(c), F.lit(_EPOCH_DAY).cast("date")).cast("bigint")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970 of a ``timestamp_ntz``, from its fields.

    Built from the date, hour, minute and second fields, so no session time
    zone (and no daylight-saving gap) is involved.
    """
    c = _col(ts)
    return (_epoch_days(c) * 86400 + F.hour(c).cast("bigint") * 3600
            + F.minute(c).cast("bigint") * 60 + F.second(c).cast("bigint"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz``, from its fields (no time zone)."""
    c = _col(ts)
    fraction = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return (_epoch_days(c) * 86_400_000_000 + F.hour(c).cast("bigint") * 3_600_000_000
            + F.minute(c).cast("bigint") * 60_000_000 + fraction)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds elapsed from ``start`` to ``end`` (floor of the exact difference)."""
    diff = epoch_micros(end) - epoch_micros(start)
    return ((diff - F.pmod(diff, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` after truncating both to the second."""
    return (epoch_seconds(end) - epoch_seconds(start)).cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` truncated to the hour, independent of the session time zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def half_up_minutes(seconds: Column | str) -> Column:
    """Seconds as minutes rounded half up to two decimals, ``decimal(20,2)``."""
    exact = _col(seconds).cast("decimal(20,0)") / F.lit(60).cast("decimal(2,0)")
    return F.round(exact, 2).cast("decimal(20,2)")
