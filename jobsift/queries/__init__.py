"""Built-in queries. Each takes ``(spark, data_dir)`` and runs one job on that directory's tables.

The data directory is never modified. A query that needs a store or an index writes its own in the
session's shared scratch directory, so queries are independent of each other.
"""

from datetime import datetime, timezone
from fractions import Fraction

# The run time and padding ratio are fixed so that query results are reproducible.
RUN_TIME = datetime(2024, 7, 15, tzinfo=timezone.utc)
PADDING_RATIO = Fraction(4, 3)
