"""Versioned model registry that tracks which version is deployed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from riskloom.schemas import LONG, record
from riskloom.sources.folders import join_path, list_names, make_folder
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import create_small_table

_DEPLOYMENT_LOG_SCHEMA = record(switch_no=LONG, version=LONG)


@dataclass(frozen=True)
class ModelStore:
    """A folder of immutable model versions with a deployment log.

    Each deployment is a single, atomically committed log entry, so exactly one complete model is
    deployed even if a job fails partway. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def folder_of(self, version: int) -> str:
        """Return the folder where ``version`` is saved."""
        return join_path(self.path, f"versions/{version}")

    def new_version(self) -> int:
        """Create an empty folder for the next version and return its version number."""
        existing_names = list_names(self.spark, join_path(self.path, "versions"))
        version = 1 + max(
            (int(name) for name in existing_names if name.isdigit()), default=0
        )
        make_folder(self.spark, self.folder_of(version))
        return version

    def serve(self, version: int) -> None:
        """Deploy ``version``, which must already be fully saved."""
        switch_no = 1 + max((row.switch_no for row in self._last_switches()), default=0)
        self._log.upsert(
            create_small_table(
                self.spark, [(switch_no, version)], _DEPLOYMENT_LOG_SCHEMA
            )
        )

    def serving_folder(self) -> str | None:
        """Return the deployed version's folder, or None if there is no deployment or no store."""
        deployments = self._last_switches()
        return self.folder_of(deployments[0].version) if deployments else None

    def previous_version(self) -> int | None:
        """Return the previously deployed version, if any."""
        deployments = self._last_switches()
        return deployments[1].version if len(deployments) > 1 else None

    def switches(self) -> DataFrame:
        """Return the deployment log: each ``switch_no`` and the ``version`` it deployed."""
        return self._log.read()

    @property
    def _log(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            join_path(self.path, "switches"),
            _DEPLOYMENT_LOG_SCHEMA,
            ["switch_no"],
        )

    def _last_switches(self) -> list[Row]:
        return (
            self.switches().orderBy(desc("switch_no")).take(2)
            if self._log.exists()
            else []
        )
