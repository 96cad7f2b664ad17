"""Text normalization expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, trim


def normalize_text(text: Column | str) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim surrounding spaces."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return trim(regexp_replace(lowercased, " +", " "))
