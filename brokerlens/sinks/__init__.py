"""Writers: month-partitioned marts, the append-only outbox and keyed replacement.

Tables are plain Parquet folders partitioned by one column (``<col>=<value>``
subfolders), so a job replaces exactly one partition and readers prune the rest.
"""

from brokerlens.sinks.parquet import (
    LoadAudit,
    append_rows,
    ensure_table,
    read_partitioned,
    replace_by_key,
    replace_period,
)

__all__ = [
    "LoadAudit", "append_rows", "ensure_table", "read_partitioned", "replace_by_key",
    "replace_period",
]
