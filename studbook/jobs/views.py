"""Access to a target's tables from Spark SQL."""

from studbook.sources.warehouse import Warehouse
from studbook.streaming import files, records, responses

# Tables stored as a log of micro-batches, which must be merged on read to get the current state.
BATCH_LOGS = {
    "live_responses": responses.verdict_log,
    "live_attempts": responses.attempt_log,
    "live_fetch_health": responses.fetch_health,
    "live_breed_dimension": records.breed_dimension,
    "live_id_tallies": records.id_tallies,
    "live_quality_counters": records.quality_counters,
}


def register_views(warehouse: Warehouse) -> list[str]:
    """Register each table's current contents as a temporary view and return the view names."""
    tables = {
        name: (
            BATCH_LOGS[name](warehouse).read()
            if name in BATCH_LOGS
            else warehouse.read(name)
        )
        for name in warehouse.table_names()
    }
    if "stage_history" in tables:
        tables["current_breeds"] = warehouse.published(
            "stage_history"
        ).read_last_partition()
    if files.has_history(warehouse):
        tables["live_history"] = files.staged_history(warehouse)
        tables["live_broken_files"] = files.corrupt_files(warehouse)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
