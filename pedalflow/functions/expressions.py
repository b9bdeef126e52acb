"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and are pushed down where Spark can push them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow import schemas

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wave_year(wave: ColumnOrName = "wave") -> Column:
    """Survey year: the first four characters of the wave when they are four digits."""
    head = F.substring(_col(wave), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("long"))


def wave_season(wave: ColumnOrName = "wave") -> Column:
    """First season word (spring, summer, autumn, winter) in the lower-cased wave, else NULL."""
    pattern = "|".join(schemas.SEASONS)
    return F.regexp_substr(F.lower(_col(wave)), F.lit(pattern))


def code_prefix(c: ColumnOrName) -> Column:
    """Text before the first space: '01 Central' gives '01', 'Central' stays 'Central'."""
    return F.substring_index(_col(c), " ", 1)


def decode(c: ColumnOrName, labels: Mapping[str, str], default: str = schemas.UNKNOWN) -> Column:
    """Map a code to its label, `default` for unrecognised codes and NULL for NULL."""
    c = _col(c)
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == code, label) if expr is None else expr.when(c == code, label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(default))


def round2(v: Column) -> Column:
    """Round to 2 decimals, halves away from zero, via an integer round of v * 100."""
    return F.round(v * 100.0, 0) / 100.0


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or the denominator is 0."""
    return F.when(den != 0, num / den)


def pct_change(new: Column, base: Column) -> Column:
    """(new - base) / base * 100 rounded to 2 decimals; NULL on a NULL or zero base."""
    return F.when(base != 0, round2((new - base) / base * 100.0))


def object_name(key: ColumnOrName = "key") -> Column:
    """Lake object name of a published file: last path segment, first '.csv' made '.parquet'."""
    seg = F.substring_index(_col(key), "/", -1)
    pos = F.instr(seg, ".csv")
    before = seg.substr(F.lit(1), pos - 1)
    after = seg.substr(pos + 4, F.length(seg))
    return F.when(pos > 0, F.concat(before, F.lit(".parquet"), after)).otherwise(seg)


def strip_line(line: ColumnOrName = "line") -> Column:
    """Remove a leading byte-order mark, then leading and trailing spaces and tabs."""
    c = _col(line)
    no_bom = F.when(F.startswith(c, F.lit("\ufeff")), F.substring(c, 2, 1 << 30)).otherwise(c)
    # Trimming the right end walks through the whole text, so it is left to the lines that need it.
    left = F.ltrim(no_bom, F.lit(" \t"))
    return F.when(F.endswith(c, F.lit(" ")) | F.endswith(c, F.lit("\t")), F.rtrim(left, F.lit(" \t"))).otherwise(left)


def comma_count(text: ColumnOrName) -> Column:
    """Number of commas in the text (quote-blind)."""
    t = _col(text)
    return (F.octet_length(t) - F.octet_length(F.replace(t, F.lit(","), F.lit("")))).cast("int")


def null_token(field: Column, tokens: Iterable[str] = schemas.MISSING_TOKENS) -> Column:
    """The field, or NULL when it equals one of the missing-value tokens."""
    return F.when(~field.isin(list(tokens)), field)


def parse_date(text: Column) -> Column:
    """Date from 'yyyy-MM-dd', else 'd/M/yyyy', else NULL (impossible dates are NULL)."""
    # The patterns fix the form, so a cast reads the date, which is much faster than a format.
    day, month, year = (F.substring_index(F.substring_index(text, "/", n), "/", -1) for n in (1, 2, 3))
    return (F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
            .when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.concat_ws("-", year, month, day).try_cast("date")))


_TIME_RE = r"^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"


def parse_time_s(text: Column) -> Column:
    """Seconds since midnight from 'H:mm' or 'H:mm:ss' within one day, else NULL."""
    ok = text.rlike(_TIME_RE)
    colon = F.instr(text, ":")  # the pattern fixes where the minutes and seconds are
    h = text.substr(F.lit(1), colon - 1).try_cast("int")
    m = text.substr(colon + 1, F.lit(2)).try_cast("int")
    s = F.when(text.substr(colon + 3, F.lit(1)) == ":", text.substr(colon + 4, F.lit(2)).try_cast("int")).otherwise(F.lit(0))
    valid = ok & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, F.when(valid, h * 3600 + m * 60 + s)).cast("int")


_COUNT_RE = r"^([+-]?[0-9]+)(\.0+)?$"


def count_is_valid(text: Column) -> Column:
    """True when the count text is an integer, optionally with a zero fraction such as '12.0'."""
    digits = F.regexp_extract(text, _COUNT_RE, 1)
    return text.rlike(_COUNT_RE) & digits.try_cast("long").isNotNull()


def parse_count(text: Column) -> Column:
    """The integer value of a valid count text, else NULL."""
    return F.regexp_extract(text, _COUNT_RE, 1).try_cast("long")  # a text of another form gives '', which is no number
