"""The state table that stores the cursor of each incremental load."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.operators.versions import latest
from tiffinhouse.runtime.files import Directory, Journal
from tiffinhouse.sources.schemas import LOAD_CURSORS_SCHEMA, to_ddl


class CursorStore:
    """A JSON Lines table with one directory per workflow, so that loads can save concurrently."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Directory(spark, path)

    def get(self, workflow: str) -> dict[str, Any]:
        """Return the workflow's latest saved settings, or an empty dict before its first run."""
        journal = self._journal(workflow)
        version = journal.last_number()
        return json.loads(journal.read(version)["workflow_settings"]) if version else {}

    def save(self, workflow: str, settings: dict[str, Any]) -> None:
        journal = self._journal(workflow)
        version = journal.last_number() + 1
        settings_json = json.dumps(settings, sort_keys=True)
        journal.write(
            version,
            {
                "id": version,
                "workflow_key": workflow,
                "workflow_settings": settings_json,
            },
        )

    def as_table(self) -> DataFrame:
        """Return the latest row per workflow. `id` counts the saves of its `workflow_settings`."""
        paths = [self._folder.path_of(workflow) for workflow in self._folder.names()]
        cursors_df = self._spark.read.schema(to_ddl(LOAD_CURSORS_SCHEMA)).json(paths)
        return latest(cursors_df, ["workflow_key"], ["id"]).select(*LOAD_CURSORS_SCHEMA)

    def _journal(self, workflow: str) -> Journal:
        return Journal(self._spark, self._folder.path_of(workflow))
