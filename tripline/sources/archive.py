"""Access to a directory of archived tables, each a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripline import schemas
from tripline.intel import Intel, load_intel
from tripline.logs import Logs
from tripline.sources import json_codec
from tripline.sources.files import HadoopFileSystem
from tripline.sources.folders import FileDataset
from tripline.sources.topics import ArchivedTopic


class Archive:
    """Reader for the typed logs, raw topics, threat intelligence and analyst labels under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._files = HadoopFileSystem(spark, self._folder)

    def path(self, table_name: str) -> str:
        """Return the path of a table, raising ``FileNotFoundError`` if it is missing."""
        file_name = f"{table_name}.parquet"
        if not self._files.exists(file_name):
            raise FileNotFoundError(f"The archive {self._folder} has no {file_name}.")
        return f"{self._folder}/{file_name}"

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame with only its declared columns."""
        schema = schemas.TABLES[name]
        return self.spark.read.schema(schema).parquet(self.path(name)).to(schema)

    def _source(self, name: str) -> FileDataset:
        return FileDataset(self.spark, self.path(name), schemas.TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a streaming DataFrame, with no ordering guarantee."""
        return self._source(name).stream()

    def spread(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Repartition a table, or ``df`` read from it, for expensive per-row work; see ``FileDataset.spread``."""
        return self._source(name).spread(self.table(name) if df is None else df)

    def logs(self) -> Logs:
        """Read the four logs as batch DataFrames."""
        return Logs.load(self.table)

    def intel(self) -> Intel:
        """Load the baseline indicator lists, with no updates applied."""
        return load_intel(self.table("threat_intel"))

    def topic(self, name: str) -> ArchivedTopic:
        """Return a source for the raw messages of one topic."""
        table_name = "chain_messages" if name == schemas.CHAIN_TOPIC else "log_messages"
        return ArchivedTopic(self.spark, self.path(table_name), name)

    def chains(self, schema: StructType = schemas.ANY_CHAIN) -> DataFrame:
        """Decode the attack-chain topic with ``schema`` and return the valid messages."""
        return json_codec.accepted(
            json_codec.decode(self.topic(schemas.CHAIN_TOPIC).read(), schema)
        )
