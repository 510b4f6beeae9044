"""Numbered Parquet directories with atomic commits.

Each write goes to a hidden staging directory that is renamed on completion, so a failed job leaves
the previous state intact. Data is never overwritten or deleted. Concurrent writers are unsupported.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from litsieve.sources.files import resolve_hadoop_path

_METADATA_FILE = "_description.json"
# Skipped when Spark reads the enclosing directory, but still readable by its full path.
_MANIFEST_PATH = "_manifest/rows"


class FolderSeries:
    """Committed directories `<root>/<label>=<number>`, each with its schema and properties.

    If a schema is given, reads return an empty DataFrame until the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        label: str,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.label = label
        self._schema = schema
        self._filesystem, self._root = resolve_hadoop_path(spark, root)

    def numbers(self) -> list[int]:
        """Return the committed directory numbers in ascending order."""
        if not self._filesystem.exists(self._root):
            return []
        names = (
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._root)
        )
        matches = (re.fullmatch(rf"{self.label}=(\d+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)

    def path(self, number: int) -> str:
        """Return the path of the directory with the given number."""
        return f"{self.root}/{self.label}={number}"

    def write(
        self,
        df: DataFrame,
        number: int | None = None,
        *,
        partition_by: Sequence[str] = (),
        options: dict | None = None,
        properties: dict | None = None,
        notes: dict | None = None,
        manifest: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Commit `df` as directory `number` (default: the next), unless it is already committed.

        `properties` describe how the rows were produced; `notes` hold the writer's own metadata.
        `manifest` derives a small table from the written rows, which is committed with them.
        """
        committed = self.numbers()
        number = max(committed, default=-1) + 1 if number is None else number
        if number in committed:
            return number
        staging_dir = f"/_draft-{uuid.uuid4().hex}/rows"
        df.write.options(**options or {}).partitionBy(*partition_by).parquet(
            self.root + staging_dir
        )
        if manifest:
            staged_df = self.spark.read.schema(df.schema).parquet(
                self.root + staging_dir
            )
            manifest(staged_df).write.parquet(
                f"{self.root}{staging_dir}/{_MANIFEST_PATH}"
            )
        metadata = {
            "schema": df.schema.jsonValue(),
            "properties": properties or {},
            "notes": notes or {},
        }
        stream = self._filesystem.create(
            self._root.suffix(f"{staging_dir}/{_METADATA_FILE}")
        )
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        source = self._root.suffix(staging_dir)
        target = self._root.suffix(f"/{self.label}={number}")
        if self._filesystem.exists(target) or not self._filesystem.rename(
            source, target
        ):
            raise OSError(
                f"could not publish {self.path(number)}; is another job writing there?"
            )
        # Remove this write's hidden staging directory, which is now empty.
        self._filesystem.delete(source.getParent(), False)
        return number

    def read(self, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given directories (default: all) using the schema of the last one."""
        numbers = self.numbers() if numbers is None else numbers
        if not numbers and self._schema:
            return self.spark.createDataFrame([], self._schema)
        if not numbers:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        schema = StructType.fromJson(self._description(numbers[-1])["schema"])
        return self.spark.read.schema(schema).parquet(*map(self.path, numbers))

    def manifests(self, schema: StructType) -> DataFrame:
        """Read the manifests of all committed directories. At least one must exist."""
        paths = [f"{self.path(number)}/{_MANIFEST_PATH}" for number in self.numbers()]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def properties(self, number: int) -> dict:
        """Return the properties stored with a directory."""
        return self._description(number)["properties"]

    def notes(self, number: int) -> dict:
        """Return the notes stored with a directory."""
        return self._description(number).get("notes", {})

    def require(self, properties: dict) -> None:
        """Refuse to continue a series that was written with other properties."""
        for number in self.numbers()[-1:]:
            if (stored := self.properties(number)) != properties:
                raise ValueError(
                    f"{self.root} was written with {stored}, not {properties}"
                )

    def _description(self, number: int) -> dict:
        stream = self._filesystem.open(
            self._root.suffix(f"/{self.label}={number}/{_METADATA_FILE}")
        )
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
