"""Column expressions for splitting, normalizing and parsing strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.functions import ColumnOrName, as_column

# Spark has no built-in for Unicode normalization, but ships ICU for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def fields(text: ColumnOrName, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields."""
    return F.split(text, re.escape(delimiter))


def non_empty_fields_from(all_fields: Column, start: int) -> Column:
    """Return the non-empty fields from the 1-based index ``start`` onwards."""
    return F.array_remove(F.slice(all_fields, start, F.array_size(all_fields)), "")


def regex_token(
    text: ColumnOrName, pattern: str, position: Column | int = 1, occurrence: int = 1
) -> Column:
    """Return the nth match of ``pattern`` at or after a 1-based position, or null if not found."""
    matches = F.regexp_extract_all(F.substr(text, F.lit(position)), F.lit(pattern), 0)
    return F.get(matches, occurrence - 1)


def nth_position(text: ColumnOrName, delimiter: str, occurrence: int = 1) -> Column:
    """Return the 1-based position of the nth delimiter, 0 if not found, or null for null input."""
    prefix_length = F.length(F.substring_index(text, delimiter, occurrence))
    return F.when(prefix_length == F.length(text), 0).otherwise(prefix_length + 1)


def abbreviation(text: ColumnOrName, length: int) -> Column:
    """Truncate a string to its first ``length`` code points."""
    return F.substring(text, 1, length)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC. ASCII-only strings pass through unchanged."""
    text = as_column(text)
    normalized = F.reflect(F.lit(_NORMALIZER), F.lit("compose"), text, F.lit(False))
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim, lowercase and NFC-normalize text. Blank strings become null."""
    # The root collation makes case mapping independent of the system locale.
    lowercased = F.lower(F.collate(null_if_empty(F.trim(text)), "UNICODE"))
    return normalize_nfc(lowercased.cast("string collate UTF8_BINARY")).cast("string")


def strict_int(text: ColumnOrName) -> Column:
    """Parse trimmed text as an integer (optional minus, 1-9 digits). Invalid input yields null."""
    return F.regexp_substr(F.trim(text), F.lit(r"\A-?[0-9]{1,9}\z")).cast("int")


def strict_date(text: ColumnOrName) -> Column:
    """Parse trimmed text as a date in exact yyyy-MM-dd format. Invalid input yields null."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    return F.regexp_substr(F.trim(text), F.lit(pattern)).try_cast("date")


def composite_key(*parts: ColumnOrName) -> Column:
    """Build a ``|``-delimited composite key, treating null parts as empty strings."""
    return F.concat_ws(
        "|", *(F.coalesce(as_column(p).cast("string"), F.lit("")) for p in parts)
    )


def safe_partition_value(text: ColumnOrName) -> Column:
    """Build a short ASCII partition value, with a checksum to disambiguate similar inputs.

    Raw text is unsafe in partition paths: empty strings are read back as null, digits are inferred
    as numbers, long names are rejected, and some file systems are case-insensitive.
    """
    slug = abbreviation(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), 24)
    return F.concat(slug, F.lit("_x"), F.hex(F.crc32(as_column(text).cast("binary"))))
