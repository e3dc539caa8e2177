"""Streaming indicator sync that maintains a table of current values and comments."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallybridge.plans.budget.indicators import (
    STANDARD_COMBOS,
    IndicatorCombos,
    explode_indicator_values,
    map_indicators,
)
from tallybridge.plans.mappings.lookups import require_no_clash
from tallybridge.settings import SYNC_INSTANCE, SYNC_SOURCE
from tallybridge.sources.streams import (
    FILES_PER_BATCH,
    read_stream,
    create_replay_inbox,
)
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder
from tallybridge.storage.ledgers import create_empty_df
from tallybridge.storage.quarantine import quarantine_rows
from tallybridge.storage.tables import Table
from tallybridge.streaming.mappings import LiveMappings
from tallybridge.streaming.runner import run_stream

CELL_KEY = ["org_unit", "data_element", "period", "category_option"]
TEXT_KINDS = ("value", "comment")

_CELL_WRITE_TYPE = "struct<pulled_at: timestamp_ntz, row_id: bigint, text: string>"
STORE_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in CELL_KEY),
        *(f"{kind} {_CELL_WRITE_TYPE}" for kind in TEXT_KINDS),
    ]
)


def latest_writes(cells: DataFrame) -> DataFrame:
    """Return one row per cell with its most recently pulled value and comment.

    The max aggregation is order-independent and idempotent, so a batch can be written without reading the store.
    """
    return cells.groupBy(*CELL_KEY).agg(
        *(F.max(kind).alias(kind) for kind in TEXT_KINDS)
    )


def build_cell_writes(values_df: DataFrame) -> DataFrame:
    """Convert indicator values to the store schema, tagging each text with its pull time and source row ID."""
    write_struct = struct("pulled_at", "row_id", "text")
    return values_df.select(
        *CELL_KEY,
        *(when(col("kind") == kind, write_struct).alias(kind) for kind in TEXT_KINDS),
    )


def read_store(output: Folder) -> DataFrame:
    """Read each cell's current value, comment and the value's source row ID. Safe to call while the stream runs."""
    cells_df = _get_store_table(output).read(
        create_empty_df(output.spark, STORE_SCHEMA)
    )
    return cells_df.selectExpr(
        *CELL_KEY, "value.text AS value", "comment.text AS comment", "value.row_id"
    )


def run_indicator_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: timedelta | None = None,
    instance: str = SYNC_INSTANCE,
    source: str = SYNC_SOURCE,
    combos: IndicatorCombos = STANDARD_COMBOS,
) -> DataFrame:
    """Upsert indicator rows streamed from `inbox_dir` into the `indicator_values` table and return its contents.

    Mappings in `data_dir` are reloaded when they change. Skipped rows are written to `quarantine`.
    """
    output = resolve_output_folder(spark, output_dir)
    store = _get_store_table(output)
    mappings = LiveMappings(spark, data_dir, partial(require_no_clash, source=source))

    def process_batch(batch_df: DataFrame) -> None:
        mapped_df = checkpoint(
            map_indicators(batch_df, mappings.current(), instance, source)
        )
        quarantine_rows(mapped_df, output, "row_id", batch_df.columns)
        store.upsert(
            latest_writes(
                build_cell_writes(explode_indicator_values(mapped_df, combos))
            )
        )

    projections_df = read_stream(
        spark, inbox_dir, "indicator_projections", files_per_batch
    )
    run_stream(projections_df, process_batch, output / "indicator_progress", interval)
    return read_store(output)


def stream_indicator_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored indicator rows through the streaming sync."""
    inbox_dir, files_per_batch = create_replay_inbox(
        spark, data_dir, "indicator_projections"
    )
    return run_indicator_sync(
        spark, data_dir, inbox_dir=inbox_dir, files_per_batch=files_per_batch
    )


def _get_store_table(output: Folder) -> Table:
    return Table(output / "indicator_values", combine=latest_writes)
