"""Extract metadata from object keys and file names.

Raw keys look like ``<database>/<feed>/ingest_ds=<yyyyMMdd>/ingest_ts=<HHmmss>/<file>``. The date and time form the
key's *ingest timestamp*. Both remain strings, so leading zeros are preserved and timestamps sort in key order.

Staged keys look like ``staging/<source>/business_date=<yyyyMMdd>/<yyyyMMdd><table>.csv``.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwharf.functions.columns import ColumnOrName, ascii_lower, matches

# A valid yyyyMMdd date: one that occurs every year, or 29 February of a leap year. A regex rejects invalid dates
# much faster than a date parser, which throws an exception for each one.
_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR = r"[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
VALID_DATE_PATTERN = rf"(?!0000)(?:[0-9]{{4}}(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})0229)"

RAW_KEY_PATTERN = (
    rf"^[^/]++/[^/]++/ingest_ds={VALID_DATE_PATTERN}/ingest_ts=[0-9]{{6}}/"
)
DATED_CSV_PATTERN = r"[0-9]{8}(?=\w+\.csv)"

_VALUE_START = len("ingest_ds=") + 1


def is_valid_date(text: ColumnOrName) -> Column:
    """Check whether the text is a valid ``yyyyMMdd`` date."""
    return matches(text, rf"^{VALID_DATE_PATTERN}\z")


def format_iso_date(day: ColumnOrName) -> Column:
    """Format the first eight characters as ``yyyy-MM-dd``, without validating them."""
    dash = F.lit("-")
    return F.concat(
        F.substring(day, 1, 4),
        dash,
        F.substring(day, 5, 2),
        dash,
        F.substring(day, 7, 2),
    )


def as_date(day: ColumnOrName) -> Column:
    """Parse ``yyyyMMdd`` as a date, returning null if it is invalid."""
    return F.when(is_valid_date(day), format_iso_date(day).try_cast("date"))


def format_compact_date(date: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return F.date_format(date, "yyyyMMdd")


def get_key_segment(key: ColumnOrName, position: int) -> Column:
    """Return the key segment at a 1-based position, or an empty string if out of range."""
    return F.split_part(key, F.lit("/"), F.lit(position))


def get_file_name(key: ColumnOrName) -> Column:
    """Return the text after a key's last ``/``."""
    return F.substring_index(key, "/", -1)


def extract_file_date(name: ColumnOrName) -> Column:
    """Extract the eight-character date prefix from a delivered file's name."""
    return F.substring(name, 1, 8)


def has_date_prefix(name: ColumnOrName) -> Column:
    """Check whether a file name starts with a valid date."""
    return matches(name, f"^{VALID_DATE_PATTERN}")


def date_in_name(name: ColumnOrName) -> Column:
    """Extract the first eight digits followed by word characters and ``.csv`` as an unvalidated ``yyyy-MM-dd``."""
    return format_iso_date(F.regexp_substr(name, F.lit(DATED_CSV_PATTERN)))


def is_well_formed(key: ColumnOrName) -> Column:
    """Check whether a key follows the raw key layout and has a valid date."""
    return matches(key, RAW_KEY_PATTERN)


def split_raw_key(key: ColumnOrName) -> Column:
    """Split a raw key into its four directory segments and the remaining path."""
    return F.split(key, "/", 5)


def parse_partition_values(segments: ColumnOrName) -> dict[str, Column]:
    """Return partition values by column name, given the ``split_raw_key`` segments of a well-formed key."""
    return {
        "database_name": F.get(segments, 0),
        "feed_name": F.get(segments, 1),
        "ingest_ds": F.substring(F.get(segments, 2), _VALUE_START, 8),
        "ingest_ts": F.substring(F.get(segments, 3), _VALUE_START, 6),
    }


def ingest_ds(key: ColumnOrName) -> Column:
    """Extract the ingest date from a well-formed raw key."""
    return F.substring(get_key_segment(key, 3), _VALUE_START, 8)


def ingest_ts(key: ColumnOrName) -> Column:
    """Extract the ingest time of day from a well-formed raw key."""
    return F.substring(get_key_segment(key, 4), _VALUE_START, 6)


def timestamp_struct(prefix: str = "ingest") -> Column:
    """Combine the columns ``<prefix>_ds`` and ``<prefix>_ts`` into a struct with the fields ``ds`` and ``ts``.

    Structs compare by date first, so ``timestamp_struct() > timestamp_struct("mark")`` means after the watermark.
    """
    return F.struct(
        F.col(f"{prefix}_ds").alias("ds"), F.col(f"{prefix}_ts").alias("ts")
    )


def build_staging_key(
    source: ColumnOrName, archive_key: ColumnOrName, member_name: ColumnOrName
) -> Column:
    """Build an archive member's staging key from its source and the archive name's date, without subdirectories."""
    return F.format_string(
        "staging/%s/business_date=%s/%s",
        source,
        extract_file_date(get_file_name(archive_key)),
        member_name,
    )


def extract_staging_source(key: ColumnOrName) -> Column:
    """Extract the source from a staging key."""
    return get_key_segment(key, 2)


def resolve_target_table(name: ColumnOrName, tables: Iterable[str]) -> Column:
    """Return the lowercase table name for a file named ``<date><table>.csv`` (case-insensitive), otherwise null.

    The full name must match, so ``vendor_items`` never resolves to ``items``.
    """
    tables_pattern = "|".join(map(re.escape, tables))
    matched_table = F.regexp_extract(
        name, rf"^{VALID_DATE_PATTERN}(?i:({tables_pattern})\.csv)\z", 1
    )
    return ascii_lower(F.nullif(matched_table, F.lit("")))
