"""Text normalization that handles all Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed_lower(text: Column) -> Column:
    """Trim leading and trailing whitespace and convert to lowercase."""
    return F.lower(F.btrim(text, F.lit(WHITE_SPACE)))


def name_key(text: Column) -> Column:
    """Normalize a name for matching by trimming, lowercasing and collapsing whitespace to single spaces."""
    return F.regexp_replace(trimmed_lower(text), f"[{WHITE_SPACE}]+", " ")


def first_filled(*texts: Column) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*(F.when(text != "", text) for text in texts))
