"""All reports and jobs, exposed as ``(spark, data_dir) -> DataFrame`` functions.

``data_dir`` points to an export or a warehouse and is treated as read-only. The functions in ``trial_runs``
and ``streams`` run their job on a temporary warehouse built from it and return the data the job wrote.
The functions in ``streams`` require an export.
"""

from datetime import UTC, datetime

# Default reference timestamp for queries. It is fixed so that results are reproducible.
AS_OF = datetime(2026, 6, 1, 7, tzinfo=UTC)
