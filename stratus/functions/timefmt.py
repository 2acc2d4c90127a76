"""Time expressions that never depend on the session time zone.

All stored times are wall-clock values without zone (``timestamp_ntz``).
Casts between ``timestamp_ntz`` and text, subtraction of two ``timestamp_ntz``
values, ``timestampadd`` on ``timestamp_ntz`` and interval arithmetic are
zone-free, so the results are the same whatever ``spark.sql.session.timeZone``
a cluster uses. (``timestampdiff`` is not: it is avoided.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Fixed-width ISO text with six fraction digits: text order equals time order.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def ntz(value) -> Column:
    """A literal or text column as ``timestamp_ntz`` (a bare date means midnight)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_seconds(ts: Column) -> Column:
    """Cut a ``timestamp_ntz`` down to whole seconds."""
    return F.substring(ts.cast("string"), 1, 19).cast("timestamp_ntz")


def iso_micros(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` text of a ``timestamp_ntz`` (NULL stays NULL)."""
    base = F.substring(ts.cast("string"), 1, 19)
    micros = F.pmod(micros_since_epoch(ts), F.lit(1_000_000))
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.regexp_replace(base, " ", "T"),
            F.lit("."),
            F.lpad(micros.cast("string"), 6, "0"),
        ),
    )


_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"


def parse_iso(text: Column) -> Column:
    """The time that ISO text without zone names; NULL for other text and impossible dates."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def micros_since_epoch(ts: Column) -> Column:
    return micros_between(F.expr(EPOCH), ts)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``.

    Taken from the day-time interval ``end - start``, which Spark computes
    without a zone for ``timestamp_ntz``; ``timestampdiff`` would pass both
    through the session zone and lose an hour around a daylight-saving gap.
    """
    d = end - start
    whole = (
        F.extract(F.lit("DAY"), d).cast("bigint") * 86400
        + F.extract(F.lit("HOUR"), d).cast("bigint") * 3600
        + F.extract(F.lit("MINUTE"), d).cast("bigint") * 60
    )
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), d) * 1_000_000).cast("bigint")


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds (UTC) as a ``timestamp_ntz`` wall-clock value."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH))


def plus_years(ts: Column, years: int = 1) -> Column:
    """Add calendar years; 29 February plus one year is 28 February."""
    return ts + F.expr(f"INTERVAL '{int(years)}' YEAR")


def year_month(ts: Column) -> Column:
    """``year * 100 + month`` as an int."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")
