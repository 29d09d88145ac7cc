"""Surrogate keys and audit stamps."""

from pyspark.sql import Column, functions as F

from jobmart.config import SOURCE_TAG


def surrogate_key(natural_id) -> Column:
    """Hex MD5 of the source tag followed by the natural id; NULL for a NULL id.

    There is no separator and no entity tag, so an employer and an area with the
    same id share a key, exactly as the stored tables do.
    """
    c = F.col(natural_id) if isinstance(natural_id, str) else natural_id
    return F.md5(F.concat(F.lit(SOURCE_TAG), c))


def audit_date(ts) -> Column:
    """Calendar date of a load or fetch timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def ntz(text: str) -> Column:
    """A `timestamp_ntz` literal from 'yyyy-MM-dd HH:mm:ss[.SSSSSS]' text, free of any time zone."""
    return F.lit(text).cast("timestamp_ntz")


def open_end() -> Column:
    """The valid_to_dttm of an open version."""
    return ntz("9999-12-31 00:00:00")
