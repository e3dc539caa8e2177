"""Hot reloading of the mapping table for streaming jobs."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallybridge.errors import ConfigurationError
from tallybridge.sources.tables import find_table, read_table
from tallybridge.storage.folders import checkpoint
from tallybridge.storage.tables import Table, list_live_versions

logger = logging.getLogger(__name__)


class LiveMappings:
    """Cache of the latest valid snapshot of the mapping table in `data_dir`.

    `check` should raise if a snapshot is invalid. The table must be valid on the initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        self._source = (spark, data_dir, "code_mappings")
        self._check = check
        self._loaded_files: list | None = None
        self._mappings: DataFrame | None = None
        self._reload()

    def current(self) -> DataFrame:
        """Return the mappings, reloading if the files changed. Fall back to the last valid snapshot on failure."""
        try:
            self._reload()
        except (PySparkException, Py4JJavaError, ConfigurationError):
            logger.warning(
                "could not reload the mappings; keeping the previous ones",
                exc_info=True,
            )
        return self._mappings

    def _reload(self) -> None:
        table = find_table(*self._source)
        files = (
            list_live_versions(table.folder)
            if isinstance(table, Table)
            else table.listing()
        )
        if files == self._loaded_files:
            return
        # Checkpoint a snapshot so the stream keeps running while the source files are being replaced.
        mappings_df = checkpoint(read_table(*self._source))
        if self._mappings is not None and mappings_df.isEmpty():
            raise ConfigurationError("the mapping table is empty")
        if self._check:
            self._check(mappings_df)
        self._loaded_files, self._mappings = files, mappings_df
