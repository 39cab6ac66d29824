"""Storage locations of the input tables, models and outputs of a deployment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from delayflow.models.classifier import DelayClassifier
from delayflow.models.regressor import DelayRegressor
from delayflow.models.store import Model, ModelStore
from delayflow.schemas import JSON_TABLES, TABLE_SCHEMAS
from delayflow.sources import files
from delayflow.sources.batches import BatchFolders, BatchSink
from delayflow.sources.days import DayFolders
from delayflow.sources.keyed import DatabaseKeyedTable, KeyedTable, ParquetKeyedTable
from delayflow.sources.stores import ParquetStore, Store

_REPARTITION_MIN_BYTES = 64 * 1024
_REPARTITION_MAX_BYTES_PER_CORE = 16 * 1024 * 1024


@dataclass(frozen=True)
class Workspace:
    """Named datasets under a base path, on any file system that Spark supports.

    Input tables are read from ``<input_path>/<name>.parquet`` and models from ``model_path``; both default
    to locations under the base path. ``stores`` overrides the store for individual datasets by name, for
    example to use Kafka for a topic. ``stream_options`` are passed to every streaming source, for example
    to limit the micro-batch size.
    """

    spark: SparkSession
    base_path: str
    input_path: str | None = None
    model_path: str | None = None
    stores: Mapping[str, Store] = field(default_factory=dict)
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.base_path}/{name}"

    def table_path(self, name: str) -> str:
        return f"{self.input_path or self.base_path}/{name}.parquet"

    def source(self, name: str) -> Store:
        """Return the store for an input table."""
        return self.stores.get(name) or ParquetStore(
            self.spark, self.table_path(name), TABLE_SCHEMAS[name]
        )

    def has_table(self, name: str) -> bool:
        return name in self.stores or files.exists(self.spark, self.table_path(name))

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """Read an input table as a batch DataFrame.

        A small table has fewer input partitions than there are cores. Set ``spread`` to repartition it across
        all cores before expensive per-row work. This is always enabled for tables of JSON text.
        """
        df = self.source(name).read()
        return self._spread(df, name) if spread or name in JSON_TABLES else df

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        df = self.source(name).read_stream(**self.stream_options)
        return self._spread(df, name) if name in JSON_TABLES else df

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query in which placeholders such as ``{flights}`` refer to input tables."""
        tables = {
            name: self.table(name) for name in TABLE_SCHEMAS if f"{{{name}}}" in query
        }
        return self.spark.sql(query, **tables)

    def dataset(self, name: str, schema: str | None = None) -> Store:
        """Return an output store to append to or overwrite. An output named after an input table can serve as that input."""
        return self.stores.get(name) or ParquetStore(
            self.spark, self.path(f"{name}.parquet"), schema
        )

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        own: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a table with one row per key. ``own`` lists internal columns, which are not written to a database."""
        if name not in self.stores:
            return ParquetKeyedTable(
                self.spark, self.path(name), schema, keys, precedence
            )
        table_schema = StructType.fromDDL(schema)
        ledger_schema = StructType(
            [table_schema[column] for column in (*keys, *precedence)]
        ).toDDL()
        ledger = ParquetKeyedTable(
            self.spark, self.path(f"{name}_ledger"), ledger_schema, keys, precedence
        )
        stored_columns = [column for column in table_schema.names if column not in own]
        return DatabaseKeyedTable(
            self.stores[name], keys, stored_columns, ledger if precedence else None
        )

    def batch_folders(self, name: str, schema: str) -> BatchSink:
        return self.stores.get(name) or BatchFolders(
            self.spark, self.path(name), schema
        )

    def day_folders(
        self, name: str, day_column: str, schema: str, format: str = "parquet"
    ) -> DayFolders:
        return DayFolders(self.spark, self.path(name), day_column, schema, format)

    @property
    def classifiers(self) -> ModelStore[DelayClassifier]:
        return ModelStore(self.spark, self._model_folder("classifier"), DelayClassifier)

    @property
    def regressors(self) -> ModelStore[DelayRegressor]:
        return ModelStore(self.spark, self._model_folder("regressor"), DelayRegressor)

    @property
    def encoders(self) -> ModelStore[Model]:
        return ModelStore(self.spark, self._model_folder("encoder"), Model)

    def _model_folder(self, name: str) -> str:
        return f"{self.model_path or self.path('models')}/{name}"

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        if name in self.stores:
            return df
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = files.size_in_bytes(self.spark, self.table_path(name))
        return (
            df.repartition(cores)
            if _REPARTITION_MIN_BYTES
            <= size_bytes
            < cores * _REPARTITION_MAX_BYTES_PER_CORE
            else df
        )
