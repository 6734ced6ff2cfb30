"""Column expressions for DICOM values, names and paths.

All are built from native Spark functions, so they stay inside whole-stage code
generation. None raises on bad input: unparseable values become NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query/retrieve status codes of a matching find response: Pending (0xFF00) and
# Pending with unsupported optional keys (0xFF01).
MATCHING_STATUSES = (65280, 65281)

# SOP classes a download stores: CT Image Storage, MR Image Storage and
# Secondary Capture Image Storage.
ACCEPTED_SOP_CLASSES = (
    "1.2.840.10008.5.1.4.1.1.2",
    "1.2.840.10008.5.1.4.1.1.4",
    "1.2.840.10008.5.1.4.1.1.7",
)

# Folder name used when a series has no description.
UNKNOWN_SERIES = "Unknown_Series"

# Default text between patient ID and series count in archive names.
ARCHIVE_DELIMITER = "__seriesCount"

# \z is the very end; $ would also match before a final line break.
_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# DICOM TM: HH, HHMM or HHMMSS, the last with an optional fraction of up to 6 digits.
_TIME_TEXT = r"^([0-9]{2})(([0-9]{2})(([0-9]{2})([.][0-9]{1,6})?)?)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when a value is NULL or the empty string (spaces are not blank)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_matching(status: Column | str = "status") -> Column:
    """True for find responses that carry a match."""
    return col_of(status).isin(*MATCHING_STATUSES)


def in_cohort(patient_id: Column | str = "patient_id", allow: Iterable[str] = (),
              max_prefix: int = 5000) -> Column:
    """Study-cohort rule for patient IDs.

    In the cohort: IDs longer than 5 characters whose 5th character is '-' and whose
    first four are ASCII digits forming a number below ``max_prefix``; and any ID in
    ``allow``. Comparison is exact; NULL and '' are out.
    """
    pid = col_of(patient_id)
    prefix = F.substring(pid, 1, 4)
    rule = (
        (F.length(pid) > 5)
        & (F.substring(pid, 5, 1) == F.lit("-"))
        & prefix.rlike("^[0-9]{4}$")
        & (prefix.try_cast("int") < F.lit(max_prefix))
    )
    allowed = list(allow)
    if allowed:
        rule = rule | pid.isin(*allowed)
    return F.coalesce(rule & ~is_blank(pid), F.lit(False))


def parse_int(c: Column | str) -> Column:
    """INT from text with surrounding spaces removed; NULL unless it is one integer."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """DOUBLE from text with surrounding spaces removed; NULL unless it is one number.

    Multi-values such as ``1\\1``, ``n/a`` and '' give NULL.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def dicom_datetime(date: Column | str, time: Column | str) -> Column:
    """TIMESTAMP_NTZ from a DICOM DA and TM pair.

    Both are trimmed of surrounding spaces. A real calendar date ``YYYYMMDD`` plus a
    time ``HH``, ``HHMM`` or ``HHMMSS[.ffffff]`` gives that instant; a valid date with a
    NULL or empty time gives midnight; anything else (a time without a date, an
    impossible date or time, other layouts) gives NULL.
    """
    d = F.trim(col_of(date))
    t = F.trim(col_of(time))
    date_ok = F.coalesce(d.rlike(r"^[0-9]{8}\z"), F.lit(False))
    year = F.substring(d, 1, 4).try_cast("int")
    month = F.substring(d, 5, 2).try_cast("int")
    day = F.substring(d, 7, 2).try_cast("int")
    hour = F.regexp_extract(t, _TIME_TEXT, 1).try_cast("int")
    minute = F.coalesce(F.nullif(F.regexp_extract(t, _TIME_TEXT, 3), F.lit("")).try_cast("int"),
                        F.lit(0))
    whole = F.coalesce(F.nullif(F.regexp_extract(t, _TIME_TEXT, 5), F.lit("")), F.lit("0"))
    second = F.concat(whole, F.regexp_extract(t, _TIME_TEXT, 6)).try_cast("decimal(8,6)")
    time_ok = (F.coalesce(t.rlike(_TIME_TEXT), F.lit(False))
               & (hour < 24) & (minute < 60) & (second < 60))
    midnight = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    timed = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return (F.when(date_ok & is_blank(t), midnight)
            .when(date_ok & time_ok, timed))


def series_name(description: Column | str = "seriesdescription") -> Column:
    """Folder name of a series: its description, or ``Unknown_Series`` when NULL."""
    return F.coalesce(col_of(description), F.lit(UNKNOWN_SERIES))


def clean_description(description: Column | str) -> Column:
    """Series description for organized folders: each space becomes '_'."""
    return F.translate(col_of(description), " ", "_")


def uid_tail(uid: Column | str) -> Column:
    """The last two dot-separated parts of a UID (the whole UID if it has no dot)."""
    return F.substring_index(col_of(uid), ".", -2)


def uid_rest(uid: Column | str) -> Column:
    """UID parts from the 7th on joined by '.'; '' if fewer; unchanged with no dot."""
    u = col_of(uid)
    parts = F.split(u, "[.]")
    n = F.size(parts)
    return (F.when(~u.contains("."), u)
            .when(n < 7, F.lit(""))
            .otherwise(F.array_join(F.slice(parts, 7, n - 6), ".")))


def path_segment(c: Column | str) -> Column:
    """Make header text safe as one path segment.

    '%' becomes %25, '/' %2F and ':' %3A, and a segment made only of dots has each
    dot written %2E, so that no segment can climb out of its root.
    """
    v = col_of(c)
    encoded = F.replace(F.replace(F.replace(v, F.lit("%"), F.lit("%25")),
                                  F.lit("/"), F.lit("%2F")), F.lit(":"), F.lit("%3A"))
    return F.when(v.rlike(r"^[.]+$"), F.regexp_replace(v, "[.]", "%2E")).otherwise(encoded)


def download_path(root: str, patient_id: Column | str, description: Column | str,
                  sopinstanceuid: Column | str) -> Column:
    """``root/patient/description/<sop uid>.dcm`` with each segment made safe."""
    return F.concat(
        F.lit(root.rstrip("/") + "/"), path_segment(patient_id), F.lit("/"),
        path_segment(series_name(description)), F.lit("/"),
        path_segment(sopinstanceuid), F.lit(".dcm"))


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Path up to, not including, the last '/'."""
    p = col_of(path)
    return F.substring(p, F.lit(1), F.length(p) - F.length(file_name(p)) - F.lit(1))


def archive_name(patient_id: Column | str, count: Column | str,
                 delimiter: str = ARCHIVE_DELIMITER) -> Column:
    """``<patient><delimiter><count>.zip``."""
    return F.concat(col_of(patient_id), F.lit(delimiter), col_of(count).cast("string"),
                    F.lit(".zip"))


def parse_archive_path(path: Column | str, delimiter: str = ARCHIVE_DELIMITER) -> Column:
    """Struct ``(patient_id, count)`` parsed from an archive path, NULL if it doesn't parse.

    The name is the text after the last '/'. It parses if it ends with '.zip' and, in
    the part before '.zip', the last occurrence of ``delimiter`` is followed by decimal
    digits only: the patient is the text before that occurrence, the count the digits.
    """
    name = file_name(path)
    base = F.substring(name, F.lit(1), F.length(name) - F.lit(4))
    after = F.substring_index(base, delimiter, -1)
    patient = F.substring(base, F.lit(1), F.length(base) - F.length(after) - F.lit(len(delimiter)))
    count = after.try_cast("int")
    ok = (name.endswith(F.lit(".zip")) & base.contains(delimiter)
          & after.rlike(r"^[0-9]+\z") & count.isNotNull())
    return F.when(ok, F.struct(patient.alias("patient_id"), count.alias("count")))


def exact_percentage(done: Column | str, total: Column | str) -> Column:
    """100 * done / total, exact and rounded half up to 2 places, as DECIMAL(5,2).

    Integer arithmetic avoids both binary floating point and the intermediate
    rounding of decimal division: (20000 * done + total) div (2 * total), in hundredths.
    """
    d = col_of(done).cast("bigint")
    t = col_of(total).cast("bigint")
    hundredths = F.call_function("div", d * F.lit(20000) + t, t * F.lit(2))
    return (hundredths.cast("decimal(7,0)") / F.lit(100)).cast("decimal(5,2)")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ISO text, independent of the session zone."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def inventory_snapshot_name(now) -> str:
    """File name of an inventory snapshot taken at ``now`` (colons are not used)."""
    return f"dicom_inventory_{now:%Y-%m-%d_%H-%M-%S}.csv"
