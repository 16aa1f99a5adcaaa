"""Parse service strings into keys, numbers and codes. Invalid input yields null, never an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sha2,
    try_element_at,
    when,
)

# Station keys contain hyphens, so the key ends at the measure type, not at the first hyphen.
STATION_PATTERN = r"(?s)measures/(.+?)-(?:level|flow)"

# Integer codes for water-quality flags in the fact table.
QUALITY_CODES = {"unchecked": 0, "checked": 1}
UNKNOWN_QUALITY_CODE = -1

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def station_key(measure_id: Column) -> Column:
    """Extract the station key from a level or flow measure id; return null for any other id."""
    return nullif(regexp_extract(measure_id, STATION_PATTERN, 1), lit(""))


def parse_number(text: Column) -> Column:
    """Parse a string that contains exactly one finite JSON number.

    A plain cast would also accept ``NaN``, ``Infinity`` and Java literals such as ``1d``.
    """
    number = text.try_cast("double")
    return when(
        (F.abs(number) < float("inf")) & text.rlike(_JSON_NUMBER_PATTERN), number
    )


def clean_text(text: Column | str, default: str = "") -> Column:
    """Strip surrounding Unicode whitespace, which ``trim`` misses; null becomes ``default``."""
    return coalesce(regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""), lit(default))


def quality_code(
    quality: Column | str,
    codes: Mapping[str, int] = QUALITY_CODES,
    default: int = UNKNOWN_QUALITY_CODE,
) -> Column:
    """Map a cleaned, lowercase quality flag to its code; ``default`` marks unknown flags."""
    lookup = map_from_arrays(lit(list(codes)), lit(list(codes.values())))
    return coalesce(try_element_at(lookup, quality), lit(default))


def body_digest(body: Column | str) -> Column:
    """Return the SHA-256 digest of a response body, ignoring trailing line feeds."""
    return sha2(rtrim(body, lit("\n")), 256)
