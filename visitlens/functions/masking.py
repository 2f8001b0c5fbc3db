"""One-way masking of identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_sha256(value: Column, salt: str) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of ``salt`` followed by ``value``; NULL stays NULL."""
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(salt), value), 256))
