"""Detect and parse timestamp formats other than strict ISO-8601."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionmart.functions.arrays import bind
from sessionmart.functions.columns import ColumnOrName

MONTHS = "january february march april may june july august september october november december".split()
MONTH_ABBREVIATIONS = [name[:3] for name in MONTHS]
WEEKDAY_ABBREVIATIONS = "mon tue wed thu fri sat sun".split()

# The Unix epoch unit is inferred from the digit count: (format name, min digits, max digits, units per second).
# Shorter numbers are more likely a year or a typo than a timestamp in the early 1970s.
EPOCH_UNITS = (
    ("epoch_seconds", 9, 11, 1),
    ("epoch_milliseconds", 12, 14, 10**3),
    ("epoch_microseconds", 15, 17, 10**6),
    ("epoch_nanoseconds", 18, 20, 10**9),
)

# Lowercase date patterns in priority order: slash-separated dates are parsed month-first where possible.
_NAMED_MONTH = f"(?<month>{'|'.join([*MONTHS, *MONTH_ABBREVIATIONS, 'sept'])})"
_WEEKDAY = f"(?:(?:{'|'.join(WEEKDAY_ABBREVIATIONS)}), )?"
DAY_FORMATS = {
    "year_month_day": r"(?<year>\d{4})[-/.](?<month>\d\d?)[-/.](?<day>\d\d?)",
    "compact_date": r"(?<year>\d{4})(?<month>\d\d)(?<day>\d\d)",
    "month_day_year": r"(?<month>\d\d?)/(?<day>\d\d?)/(?<year>\d{4})",
    "day_month_year": r"(?<day>\d\d?)[/.](?<month>\d\d?)[/.](?<year>\d{4})",
    "day_month_name": rf"{_WEEKDAY}(?<day>\d\d?)[- ]{_NAMED_MONTH}[- ](?<year>\d{{4}})",
    "month_name_day": rf"{_NAMED_MONTH} (?<day>\d\d?),? (?<year>\d{{4}})",
}
# Optional time suffix for any date pattern. As in the silver layer, the time zone is dropped, not applied.
_TIME_OF_DAY = (
    r"(?:[t ] *(?<hour>\d\d?):(?<minute>\d\d)(?::(?<second>[0-5]\d(?:\.\d{1,6})?)(?:(?<=\.\d{6})\d+)?)?"
    r"(?: ?(?<half>[ap])m)?(?: ?(?:z|utc|gmt|[+-]\d\d(?::?\d\d)?))?)?"
)
# All-digit values also match an epoch format, kept as a second candidate. Only 19xx/20xx years make this one likely.
_COMPACT_DATE_TIME = r"(?<year>(?:19|20)\d\d)(?<month>\d\d)(?<day>\d\d)t?(?<hour>\d\d)(?<minute>\d\d)(?<second>[0-5]\d)?(?<half>)z?"
TIMESTAMP_PATTERNS = {
    name: pattern + _TIME_OF_DAY for name, pattern in DAY_FORMATS.items()
} | {"compact_date_time": _COMPACT_DATE_TIME}
_PARTS_TEMPLATE = "${year},${month},${day},0${hour},0${minute},0${second},${half}"


def detect_timestamp(text: ColumnOrName) -> Column:
    """Return a struct of `detected_format`, `recovered_at` and `is_ambiguous` (true if valid candidates disagree).

    Unparseable values are classified as `blank`, `year_only`, `impossible_date` (e.g. February 30) or `unrecognised`.
    """
    value = F.lower(F.regexp_replace(text, r"^\s+|\s+\z", ""))
    epoch_candidates = [
        F.when(
            value.rlike(rf"^\d{{{min_digits},{max_digits}}}\z"),
            _parse_candidate_struct(
                name, _timestamp_from_epoch(value, units_per_second)
            ),
        )
        for name, min_digits, max_digits, units_per_second in EPOCH_UNITS
    ]
    formats = F.array(
        *(
            F.struct(
                F.lit(name).alias("name"), F.lit(rf"^{pattern}\z").alias("pattern")
            )
            for name, pattern in TIMESTAMP_PATTERNS.items()
        )
    )
    pattern_candidates = F.transform(
        F.filter(formats, lambda fmt: F.regexp_like(value, fmt["pattern"])),
        lambda fmt: _parse_candidate_struct(
            fmt["name"],
            _timestamp_from_parts(
                F.regexp_replace(value, fmt["pattern"], _PARTS_TEMPLATE)
            ),
        ),
    )
    failure_reason = (
        F.when(value == "", "blank")
        .when(value.rlike(r"^\d{4}\z"), "year_only")
        .otherwise("unrecognised")
    )

    def select_best_candidate(candidates: Column) -> Column:
        valid = F.filter(candidates, lambda candidate: candidate["time"].isNotNull())
        best = F.get(valid, 0)
        invalid_date_reason = F.when(F.size(candidates) > 0, "impossible_date")
        return F.struct(
            F.coalesce(best["format"], invalid_date_reason, failure_reason).alias(
                "detected_format"
            ),
            best["time"].alias("recovered_at"),
            (F.size(F.array_distinct(valid["time"])) > 1).alias("is_ambiguous"),
        )

    return bind(
        F.concat(pattern_candidates, F.array_compact(F.array(*epoch_candidates))),
        select_best_candidate,
    )


def _parse_candidate_struct(format_name: Column | str, timestamp: Column) -> Column:
    return F.struct(F.lit(format_name).alias("format"), timestamp.alias("time"))


def _timestamp_from_epoch(epoch: Column, units_per_second: int) -> Column:
    seconds = F.floor(epoch.cast("decimal(20,0)") / units_per_second, 6)
    return F.expr("TIMESTAMP_NTZ'1970-01-01'") + F.make_dt_interval(secs=seconds)


def _timestamp_from_parts(delimited_parts: Column) -> Column:
    """Build a timestamp from a string in `_PARTS_TEMPLATE` format. Return null if the date or time is invalid."""
    parts = F.split(delimited_parts, ",")
    year, day, hour, minute = (parts[position].cast("int") for position in (0, 2, 3, 4))
    month_from_name = F.find_in_set(
        F.substring(parts[1], 1, 3), F.lit(",".join(MONTH_ABBREVIATIONS))
    )
    month = F.coalesce(parts[1].try_cast("int"), month_from_name)
    hour_from_am_pm = F.when(
        hour.between(1, 12), hour % 12 + F.when(parts[6] == "p", 12).otherwise(0)
    )
    hour = F.when(parts[6] == "", hour).otherwise(hour_from_am_pm)
    return F.when(
        year > 0,
        F.try_make_timestamp_ntz(
            year, month, day, hour, minute, parts[5].cast("decimal(8,6)")
        ),
    )
