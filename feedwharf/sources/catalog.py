"""Register Parquet directories as catalog tables, and read them with partition pruning."""

import json
import logging
import operator
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwharf.errors import NoNewDataError, TableReadError, TableWriteError
from feedwharf.folders import Folder
from feedwharf.functions.predicates import build_filter_condition
from feedwharf.functions.quoting import (
    quote_identifier,
    quote_identifiers,
    quote_literal,
)
from feedwharf.operators.joins import join_lookup, join_sort_merge
from feedwharf.scratch import materialize
from feedwharf.sources.parquet import (
    VERSION_SUFFIX_PATTERN,
    partition_discovery,
    small_write_tasks,
    write_partitions,
)

log = logging.getLogger(__name__)

PRODUCTION_PREFIX = "prod_"
LOCATION_PROPERTY = "feedwharf.location"

# Maximum number of partitions added per ALTER TABLE statement.
PARTITION_BATCH_SIZE = 500

RowFilter = Column | str | Mapping[str, Mapping[str, Any]] | DataFrame | None


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session's catalog."""

    spark: SparkSession
    database: str
    name: str

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    def in_production(self, prefix: str = PRODUCTION_PREFIX) -> "CatalogTable":
        """Return the corresponding table in the production database."""
        return replace(self, database=prefix + self.database)

    def register(
        self,
        path: str,
        columns: Sequence[Sequence[str]],
        partition_by: Sequence[str],
        relocate: bool = False,
        written: Sequence[Mapping[str, str]] | None = None,
    ) -> None:
        """Register a Parquet directory and its current partitions as an external table. No data is copied.

        ``columns`` are (name, type) entries. Schema changes to an existing table are logged but not applied, to avoid
        breaking consumers. If ``path`` is a new version of the table's directory, both location and schema are updated.
        Any other location change requires ``relocate`` and a table registered by this package; the old directory is
        left untouched. Pass the partitions ``written`` since the last registration to skip the directory listing.
        """
        location = Folder(self.spark, path).uri
        schema_ddl = ", ".join(
            f"{quote_identifier(name)} {type_name}" for name, type_name, *_ in columns
        )
        if not self.spark.catalog.tableExists(self._quoted):
            self._create(location, schema_ddl, partition_by)
        elif (
            old_location := self._description()
            .get("table_properties", {})
            .get(LOCATION_PROPERTY)
        ) == location:
            self._log_schema_change(schema_ddl)
            self._add_partitions(partition_by, written)
        elif old_location and (
            relocate
            or VERSION_SUFFIX_PATTERN.sub("", old_location)
            == VERSION_SUFFIX_PATTERN.sub("", location)
        ):
            # Build the new table under a temporary name, so that readers never see it with missing partitions.
            temp_table = replace(self, name=f"{self.name}_{uuid.uuid4().hex}")
            temp_table._create(location, schema_ddl, partition_by)
            self.spark.sql(f"DROP TABLE {self._quoted}")
            self.spark.sql(f"ALTER TABLE {temp_table._quoted} RENAME TO {self._quoted}")
        else:
            raise TableWriteError(f"{self} exists and does not stand for {location}")

    def publish(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        rebalance: bool = False,
        relocate: bool = False,
    ) -> None:
        """Write ``df`` as partitions at ``path`` and register them."""
        write_partitions(df, path, partition_by, rebalance=rebalance)
        self.register(path, df.dtypes, partition_by, relocate)

    def read(
        self,
        columns: Sequence[str] | None = None,
        where: RowFilter = None,
        *,
        use_prod_data: bool = False,
        allow_empty: bool = False,
    ) -> DataFrame:
        """Read ``columns`` from the rows that match ``where``.

        ``where`` is a condition, a config for ``build_filter_condition``, or a DataFrame of keys to semi join on all of
        its columns. Raises ``NoNewDataError`` if no rows match, unless ``allow_empty`` is set, and ``TableReadError``
        if the read fails.
        """
        table = self.in_production() if use_prod_data else self
        try:
            df = table._filtered(where)
            df = df if columns is None else df.select(*quote_identifiers(columns))
        except AnalysisException as error:
            raise TableReadError(
                f"Cannot read {table}: {error.getCondition()}"
            ) from error
        if not allow_empty and df.isEmpty():
            raise NoNewDataError(f"No new data in {table}")
        return df

    @property
    def _quoted(self) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(self.name)}"

    def _filtered(self, where: RowFilter) -> DataFrame:
        df = self.spark.table(self._quoted)
        if isinstance(where, DataFrame):
            return self._having_keys(df, where)
        if isinstance(where, Mapping):
            return df.filter(build_filter_condition(where))
        return df.filter(where) if isinstance(where, Column) or where else df

    def _description(self) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._quoted} AS JSON").first()[0]
        )

    def _having_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Semi join ``df`` with ``keys_df``, pruning partitions explicitly.

        Spark applies dynamic partition pruning only if the key side has a filter.
        """
        keys_df = materialize(keys_df.dropna().distinct())
        if prune_cols := [
            name
            for name in self._description().get("partition_columns", [])
            if name in keys_df.columns
        ]:
            casts = [
                F.col(quote_identifier(name))
                .try_cast(df.schema[name].dataType)
                .alias(name)
                for name in prune_cols
            ]
            existing_df, requested_df = (
                side.select(casts).distinct()
                for side in (self._partitions(prune_cols), keys_df)
            )
            df = df.filter(
                _build_partition_predicate(
                    materialize(
                        join_sort_merge(
                            existing_df, requested_df, prune_cols, "left_semi"
                        )
                    )
                )
            )
        return join_lookup(df, keys_df, keys_df.columns, "left_semi").select(
            *quote_identifiers(df.columns)
        )

    def _partitions(self, columns: Sequence[str]) -> DataFrame:
        """Return the values of the given partition columns, as strings, for each partition in the catalog."""
        encoded_spec = F.str_to_map(
            F.replace("partition", F.lit("+"), F.lit("%2B")), F.lit("/"), F.lit("=")
        )
        values = (F.url_decode(encoded_spec[name]).alias(name) for name in columns)
        return self.spark.sql(f"SHOW PARTITIONS {self._quoted}").select(*values)

    def _create(
        self, location: str, schema_ddl: str, partition_by: Sequence[str]
    ) -> None:
        partitioning = (
            f"PARTITIONED BY ({', '.join(quote_identifiers(partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._quoted} ({schema_ddl}) USING parquet {partitioning} LOCATION {quote_literal(location)} "
            f"TBLPROPERTIES ({quote_literal(LOCATION_PROPERTY)} = {quote_literal(location)})"
        )
        self._add_partitions(partition_by, None)

    def _add_partitions(
        self, partition_by: Sequence[str], written: Sequence[Mapping[str, str]] | None
    ) -> None:
        if partition_by and written is None:
            with partition_discovery(self.spark):
                self.spark.catalog.recoverPartitions(self._quoted)
            return
        clauses = [
            f"PARTITION ({', '.join(f'{quote_identifier(name)} = {quote_literal(values[name])}' for name in partition_by)})"
            for values in written or ()
        ]
        for start in range(0, len(clauses), PARTITION_BATCH_SIZE):
            partition_specs = " ".join(
                dict.fromkeys(clauses[start : start + PARTITION_BATCH_SIZE])
            )
            self.spark.sql(
                f"ALTER TABLE {self._quoted} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self._quoted)

    def _log_schema_change(self, schema_ddl: str) -> None:
        current_fields = set(self.spark.table(self._quoted).dtypes)
        new_fields = {
            (field.name, field.dataType.simpleString())
            for field in StructType.fromDDL(schema_ddl)
        }
        if current_fields != new_fields:
            removed = sorted(current_fields - new_fields)
            added = sorted(new_fields - current_fields)
            log.warning(
                "The schema of %s changed and was not applied: gone %s, new %s",
                self,
                removed,
                added,
            )


def create_database(spark: SparkSession, database: str, path: str) -> None:
    """Create a database at ``path`` if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(Folder(spark, path).uri)}"
    )


def materialize_catalog_scan(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that reads catalog tables with many partitions.

    Spark lists a catalog table's directories only when a query runs. If deferred, that costs one task per directory.
    """
    with partition_discovery(df.sparkSession), small_write_tasks(df.sparkSession):
        return materialize(df)


def _build_partition_predicate(partitions_df: DataFrame) -> Column:
    """Build a predicate that matches exactly the given partitions, which are a subset of those in the catalog."""
    columns = quote_identifiers(partitions_df.columns)
    path_expr = "concat_ws('/', {})".format(
        ", ".join(f"url_encode(CAST({column} AS string))" for column in columns)
    )
    path_literals = [
        quote_literal(path) for (path,) in partitions_df.selectExpr(path_expr).collect()
    ]
    if not path_literals:
        return F.lit(False)
    # Range filters can be pushed down to the metastore. The IN list is SQL text because isin calls the JVM per value.
    bounds = partitions_df.agg(
        *(F.array(F.min(column), F.max(column)) for column in columns)
    ).first()
    range_filters = (
        F.col(column).between(low, high) for column, (low, high) in zip(columns, bounds)
    )
    return reduce(
        operator.and_,
        range_filters,
        F.expr(f"{path_expr} IN ({', '.join(path_literals)})"),
    )
