"""Read and write access to the tables of one property administration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit

from prorrata.functions.calendar import month_index, month_start
from prorrata.operators.joins import filter_by_parent_ids
from prorrata.session import (
    configure_for_narrow_rows,
    configure_for_skew,
    configure_for_table_size,
)
from prorrata.sources import filesystem
from prorrata.sources.schemas import TABLE_SCHEMAS
from prorrata.sources.store import PartialOverwrite, Store, Tables


class Books:
    """A set of lazily loaded tables, each pinned to its file listing at first access.

    `table` returns a table as stored. The properties return the same rows with `id` renamed to its
    foreign key name, so that tables join by column name. The filter methods apply at the scan,
    and every job that accepts `Books` also accepts a filtered view.
    """

    def __init__(
        self, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def open(spark: SparkSession, folder: str) -> Books:
        """Open the tables published by imports in a folder, falling back to ``NAME.parquet``."""
        configure_for_skew(spark)
        configure_for_narrow_rows(spark)
        store = Store(spark, folder)

        def read_table(name: str) -> DataFrame:
            paths = (
                store.paths(name)
                if name in store
                else [f"{store.folder}/{name}.parquet"]
            )
            configure_for_table_size(
                spark, sum(filesystem.size(spark, path) for path in paths)
            )
            if name in store:
                return store.read(name)
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)

        return Books(spark, read_table)

    def table(self, name: str) -> DataFrame:
        """Return a table by its stored name, with its original column names."""
        if name not in self._opened:
            self._opened.setdefault(name, self._read(name))
        return self._opened[name]

    def pin(self, *names: str) -> str:
        """Open the tables eagerly and return a fingerprint of their input file paths."""
        files = sorted(file for name in names for file in self.table(name).inputFiles())
        return sha256("\n".join(files).encode()).hexdigest()

    @property
    def consortia(self) -> DataFrame:
        """The buildings."""
        return self.table("consorcio").withColumnRenamed("id", "id_consorcio")

    @property
    def people(self) -> DataFrame:
        """The owners and tenants."""
        return self.table("persona")

    @property
    def units(self) -> DataFrame:
        """The flats, shops and garages."""
        return self.table("unidad_funcional").withColumnRenamed("id", "id_uf")

    @property
    def statements(self) -> DataFrame:
        """The monthly statements, with their `month`, `first_due` and `second_due`."""
        return self.table("expensa").select(
            col("id").alias("id_expensa"),
            "id_consorcio",
            "anio",
            "mes",
            month_index(col("anio"), col("mes")).alias("month"),
            col("primer_fecha_vto").alias("first_due"),
            col("segunda_fecha_vto").alias("second_due"),
        )

    @property
    def charges(self) -> DataFrame:
        """The charges on the statements."""
        return self.table("gasto")

    @property
    def payments(self) -> DataFrame:
        """The payments."""
        return self.table("pago")

    def replacing(self, **tables: DataFrame) -> Books:
        """Return a view with the named tables replaced by the given DataFrames."""
        return Books(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def where(self, **conditions: Column) -> Books:
        """Return a view with a filter applied to each named table."""

        def read_table(name: str) -> DataFrame:
            df = self.table(name)
            return df.where(conditions[name]) if name in conditions else df

        return Books(self.spark, read_table)

    def of_consortium(self, consortium_id: int | None) -> Books:
        """Filter to one building and its units, statements, charges and payments; no-op if None."""
        if consortium_id is None:
            return self
        in_consortium = col("id_consorcio") == consortium_id
        return (
            self.where(consorcio=col("id") == consortium_id)
            .where(unidad_funcional=in_consortium, expensa=in_consortium)
            ._following("gasto", "id_expensa", lambda books: books.statements)
            ._following("pago", "id_uf", lambda books: books.units)
        )

    def of_unit(self, unit_id: int | None) -> Books:
        """Filter to one unit, its payments and its building's charges; no-op if None."""
        if unit_id is None:
            return self
        filtered = self.where(
            unidad_funcional=col("id") == unit_id, pago=col("id_uf") == unit_id
        )
        return filtered._billed_to_units()

    def of_holder(self, dni: int | None) -> Books:
        """Filter to one person's units, their payments and buildings' charges; no-op if None."""
        if dni is None:
            return self
        filtered = self.where(
            persona=col("dni") == dni, unidad_funcional=col("dni_persona") == dni
        )
        return filtered._billed_to_units()._following(
            "pago", "id_uf", lambda books: books.units
        )

    def _billed_to_units(self) -> Books:
        filtered = self._following("expensa", "id_consorcio", lambda books: books.units)
        return filtered._following(
            "gasto", "id_expensa", lambda books: books.statements
        )

    def _following(
        self, child_table: str, join_key: str, get_parents: Callable[[Books], DataFrame]
    ) -> Books:
        """Return a view that lazily filters `child_table` to rows with a matching parent."""

        def read_table(name: str) -> DataFrame:
            df = self.table(name)
            return (
                filter_by_parent_ids(df, get_parents(self), join_key)
                if name == child_table
                else df
            )

        return Books(self.spark, read_table)

    def since(self, month: int) -> Books:
        """Filter to statements and dated payments in or after the given month index."""
        year = col("anio")
        return self.where(
            expensa=(year >= month // 12) & (month_index(year, col("mes")) >= month),
            pago=col("fecha") >= month_start(month),
        )

    def through(self, month: int) -> Books:
        """Filter to statements and dated payments in or before the given month index."""
        year = col("anio")
        return self.where(
            expensa=(year <= month // 12) & (month_index(year, col("mes")) <= month),
            pago=col("fecha") <= last_day(lit(month_start(month))),
        )

    def of_period(self, year: int | None, month: int | None = None) -> Books:
        """Filter by year, calendar month or both; None matches any value."""
        if year is not None:
            first_month, last_month = (1, 12) if month is None else (month, month)
            return self.since(month_index(year, first_month)).through(
                month_index(year, last_month)
            )
        if month is not None:
            return self.where(
                expensa=col("mes") == month, pago=F.month("fecha") == month
            )
        return self

    def money_in(self) -> Books:
        """Filter to payments with a non-null date and a positive amount."""
        return self.where(pago=col("fecha").isNotNull() & (col("importe") > 0))


class Warehouse:
    """Write target for imports. Each table is read from `origin` until it is published here."""

    def __init__(self, origin: Books, folder: str) -> None:
        self.origin = origin
        self.store = Store(origin.spark, folder)

    @property
    def books(self) -> Books:
        """The current tables, including all imports published so far."""
        return Books(
            self.origin.spark,
            lambda name: (
                self.store.read(name) if name in self.store else self.origin.table(name)
            ),
        )

    def publish(
        self,
        label: str,
        replace: Tables,
        append: Tables | None = None,
        rewrite: Mapping[str, PartialOverwrite] | None = None,
    ) -> None:
        """Publish changes to tables and logs in a single commit.

        The first append to a table also copies its existing rows from `origin`. Later appends
        write only the new rows.
        """
        tables_to_append = {
            name: df if name in self.store else self.origin.table(name).unionByName(df)
            for name, df in (append or {}).items()
        }
        self.store.publish(label, replace, tables_to_append, rewrite=rewrite)

    def part_of(
        self, table: str, partition_column: str, values: Iterable[object]
    ) -> PartialOverwrite:
        """Return the existing rows and paths to overwrite when the partitions for `values` change.

        This covers those partitions plus any data that is not yet partitioned.
        """
        if table not in self.store:
            return PartialOverwrite(self.origin.table(table), split_by=partition_column)
        partition_names = {f"{partition_column}={value}" for value in values}
        folder_names = {
            path: path.rpartition("/")[2] for path in self.store.paths(table)
        }
        paths = [
            path
            for path, name in folder_names.items()
            if name in partition_names or "=" not in name
        ]
        return PartialOverwrite(
            self.store.read_paths(table, paths), paths, partition_column
        )
