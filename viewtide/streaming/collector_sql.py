"""DuckDB SQL equivalent of the collector's output."""

from viewtide.plans.collection_sql import POLLS

COLLECT_SNAPSHOTS = f"SELECT * EXCLUDE (reason) FROM ({POLLS}) WHERE reason IS NULL"
