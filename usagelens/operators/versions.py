"""File versions: a later delivery of a file path supersedes every earlier one.

Both feeds keep the rows of every delivered file version, told apart by
``delivered_at``. The *live* rows are those of the latest version of each path;
exact repeats inside a version are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.sizing import BROADCAST_MAX_ROWS, bounded_side


def latest_versions(rows: DataFrame, path: str = "file_path",
                    version: str = "delivered_at") -> DataFrame:
    """One row per path with its latest version time; partial aggregation keeps the shuffle small."""
    return rows.groupBy(path).agg(F.max(version).alias(version))


def live_rows(rows: DataFrame, path: str = "file_path", version: str = "delivered_at",
              max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of the latest version of each file path, repeats kept.

    The version index has one row per file, far fewer than rows. It is stored once
    and broadcast when its measured size allows; the rows are then filtered by a
    semi join without being shuffled.
    """
    index = bounded_side(latest_versions(rows, path, version), max_broadcast_rows,
                         materialize=True)
    return rows.join(index, [path, version], "left_semi")
