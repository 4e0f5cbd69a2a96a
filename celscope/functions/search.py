"""Title search using Java regular expressions."""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, rlike

# Both enable Unicode case-insensitive matching. EXPLORER_FLAGS also makes classes like \w Unicode-aware
# and treats only a line feed as a line terminator.
PLAIN_FLAGS, EXPLORER_FLAGS = "(?iu)", "(?iUd)"


def contains_match(
    title: Column, pattern: Column | str, flags: str = EXPLORER_FLAGS
) -> Column:
    """Check whether the pattern matches anywhere in the title, ignoring case but not accents."""
    return rlike(title, concat(lit(flags), lit(pattern)))


def get_pattern_error(
    spark: SparkSession, pattern: str, flags: str = EXPLORER_FLAGS
) -> str | None:
    """Return the pattern's syntax error, or None if it is valid. Spark SQL has no error-tolerant ``rlike``."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(flags + pattern)
    except IllegalArgumentException as error:
        return str(error).partition(" near index")[0]
    return None
