"""Access to the source tables."""

import hashlib
import uuid
from contextlib import suppress
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from wagebasket.folders import is_file, escape_glob
from wagebasket.parallel import map_concurrently
from wagebasket.sources.schemas import SCHEMAS, SourceError, conform_to_schema

_CATALOG_PREFIX = "catalog:"
MARTS_PREFIX = "marts:"


class _EmptySourceError(SourceError):
    """A source folder is empty. Only streaming reads tolerate this, as files may arrive later."""


class Sources:
    """Reader for the source tables at `location`.

    `location` is either a folder with a Parquet file or folder `NAME.parquet` for each table, or
    `catalog:DATABASE` for the tables and views `DATABASE.NAME` in the session catalog.
    """

    def __init__(self, spark: SparkSession, location: str):
        if str(location).startswith(MARTS_PREFIX):
            raise SourceError(
                "This job needs the source tables; the stored marts are not enough"
            )
        self.spark = spark
        self._in_catalog = str(location).startswith(_CATALOG_PREFIX)
        self._root = str(location).removeprefix(_CATALOG_PREFIX)
        self._checked: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return table `name` conformed to its declared schema, or raise `SourceError`."""
        if name not in self._checked:
            read = self.spark.table if self._in_catalog else self.spark.read.parquet
            try:
                raw_df = read(self._address(name))
            except AnalysisException as error:
                is_empty = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
                error_class = _EmptySourceError if is_empty else SourceError
                raise error_class(
                    f"Source table {name} cannot be read: {error}"
                ) from error
            self._checked[name] = conform_to_schema(raw_df, name)
        return self._checked[name]

    def require(self, *names: str) -> list[DataFrame]:
        """Load and validate tables concurrently, so a job can fail on bad input before writing."""
        unvalidated = set(names) - self._checked.keys()
        map_concurrently(self.spark, self.__getitem__, sorted(unvalidated))
        return [self[name] for name in names]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read table `name` as a stream of its existing and newly arriving files."""
        if self._in_catalog:
            raise SourceError(f"Source table {name} can be streamed only from a folder")
        with suppress(_EmptySourceError):
            self.require(name)
        path = self._address(name)
        if is_file(self.spark, path):
            # A file stream requires a folder or a glob, so express a single file as a glob.
            path = self._address("{" + name + "}")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def fingerprint(self, *names: str) -> str:
        """Return a short hash of the tables' file paths, sizes and modification times.

        Changes to a view or a table without files cannot be detected this way, so its fingerprint
        is different on every call.
        """
        locations = [self._address(name) for name in names]
        if self._in_catalog:
            files_per_table = [self._files_of(table_name) for table_name in locations]
            if not all(files_per_table):
                return short_digest(uuid.uuid4())
            locations = [
                escape_glob(unquote(file))
                for files in files_per_table
                for file in files
            ]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        metadata_hash = xxhash64("path", "length", "modificationTime")
        return short_digest(
            (self._root, reader.load(locations).agg(bit_xor(metadata_hash)).first()[0])
        )

    def _files_of(self, table_name: str) -> list[str]:
        if self.spark.catalog.getTable(table_name).tableType not in (
            "MANAGED",
            "EXTERNAL",
        ):
            return []
        return self.spark.table(table_name).inputFiles()

    def _address(self, name: str) -> str:
        return (
            f"{self._root}.{name}"
            if self._in_catalog
            else f"{self._root}/{name}.parquet"
        )


def short_digest(value: object) -> str:
    """Return a 12-character hex digest of `value` for use in write labels."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:12]
