"""Sources and sinks: declared feed readers and Parquet warehouse tables."""

from martkit.sources.buckets import Buckets, buckets_of
from martkit.sources.feeds import (
    FEED_SCHEMAS,
    feed_path,
    path_exists,
    read_feed,
    read_optional_feed,
    stream_feed,
    stream_source_path,
)
from martkit.sources.tables import (
    append_table,
    backup_name,
    backup_path,
    conform,
    create_table,
    is_complete,
    log_run,
    log_runs,
    new_run_suffix,
    publish_with_backup,
    read_backup,
    read_log,
    read_table,
    reload_table,
    snapshot_table,
    table_path,
)

__all__ = [
    "Buckets",
    "FEED_SCHEMAS",
    "append_table",
    "backup_name",
    "backup_path",
    "buckets_of",
    "conform",
    "create_table",
    "feed_path",
    "is_complete",
    "log_run",
    "log_runs",
    "new_run_suffix",
    "path_exists",
    "publish_with_backup",
    "read_feed",
    "read_backup",
    "read_log",
    "read_optional_feed",
    "read_table",
    "reload_table",
    "snapshot_table",
    "stream_feed",
    "stream_source_path",
    "table_path",
]
