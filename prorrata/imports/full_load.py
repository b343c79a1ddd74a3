"""Run all seven imports in dependency order, each reading the output of the earlier ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from prorrata.functions.money import total
from prorrata.imports.bank_payments import import_bank_payments
from prorrata.imports.consortia import import_consortia
from prorrata.imports.extraordinary_charges import import_extraordinary_charges
from prorrata.imports.holders import import_unit_holders
from prorrata.imports.monthly_charges import DUE_DAYS, import_monthly_charges
from prorrata.imports.people import import_people
from prorrata.imports.units import import_units
from prorrata.sources import delimited, files
from prorrata.sources.books import Books, Warehouse
from prorrata.sources.runs import ResumableRun
from prorrata.sources.scratch import temporary_tables

ImportFunction = Callable[[DataFrame, Warehouse], DataFrame]

# Maps each target table to its amount column and nullable foreign key, if any.
WRITTEN_TABLES = {
    "persona": (None, None),
    "consorcio": (None, None),
    "unidad_funcional": (None, "dni_persona"),
    "expensa": (None, None),
    "gasto": ("importe", None),
    "pago": ("importe", "id_uf"),
}


@dataclass(frozen=True)
class InputPaths:
    """Input path for each file kind. None selects the files staged in the `archivo_*` tables."""

    people: str | None = None
    consortia: str | None = None
    units: str | None = None
    holders: str | None = None
    monthly_charges: str | None = None
    extraordinary_charges: str | None = None
    payments: str | None = None


@dataclass(frozen=True)
class LoadOptions:
    """Layout options for the people and payment files, and due days for new statements."""

    people_separator: str = delimited.PEOPLE_LAYOUT.separator
    people_first_row: int = delimited.PEOPLE_LAYOUT.first_row
    payments_separator: str = delimited.PAYMENT_LAYOUT.separator
    payments_first_row: int = delimited.PAYMENT_LAYOUT.first_row
    first_due_day: int = DUE_DAYS[0]
    second_due_day: int = DUE_DAYS[1]


class LoadPlan:
    """Import steps for a resumable run: those listed in `order`, or all seven by default."""

    def __init__(
        self,
        warehouse: Warehouse,
        paths: InputPaths,
        year: int,
        options: LoadOptions,
        order: Iterable[str] | None = None,
    ) -> None:
        people_layout = replace(
            delimited.PEOPLE_LAYOUT,
            separator=options.people_separator,
            first_row=options.people_first_row,
        )
        payment_layout = replace(
            delimited.PAYMENT_LAYOUT,
            separator=options.payments_separator,
            first_row=options.payments_first_row,
        )
        due_days = (options.first_due_day, options.second_due_day)
        self._warehouse = warehouse
        self._settings = (paths, year, options)
        imports: dict[str, tuple[ImportFunction, files.FileKind, str | None]] = {
            "import_people": (
                partial(import_people, layout=people_layout),
                files.PEOPLE_FILES,
                paths.people,
            ),
            "import_consortia": (
                import_consortia,
                files.CONSORTIUM_FILES,
                paths.consortia,
            ),
            "import_units": (import_units, files.UNIT_FILES, paths.units),
            "import_unit_holders": (
                import_unit_holders,
                files.HOLDER_FILES,
                paths.holders,
            ),
            "import_monthly_charges": (
                partial(import_monthly_charges, year=year, due_days=due_days),
                files.MONTHLY_CHARGE_FILES,
                paths.monthly_charges,
            ),
            "import_extraordinary_charges": (
                partial(import_extraordinary_charges, year=year),
                files.EXTRAORDINARY_CHARGE_FILES,
                paths.extraordinary_charges,
            ),
            "import_bank_payments": (
                partial(import_bank_payments, layout=payment_layout),
                files.PAYMENT_FILES,
                paths.payments,
            ),
        }
        self._imports = {
            step_name: imports[step_name] for step_name in order or imports
        }

    def identity(self) -> tuple:
        """Return the settings and input file fingerprint. A run resumes only if both are unchanged."""
        origin = self._warehouse.origin
        imports = self._imports.values()
        inputs = {
            location
            for _, kind, path in imports
            for location in kind.locations(origin, path)
        }
        return (*self._settings, files.fingerprint_files(origin.spark, sorted(inputs)))

    def perform(self, run: ResumableRun) -> None:
        """Execute the import steps that the run has not yet completed."""
        for step_name, load_args in self._imports.items():
            run.step(step_name, partial(self._load, *load_args))

    @temporary_tables()
    def _load(
        self, job: ImportFunction, kind: files.FileKind, path: str | None
    ) -> None:
        job(kind.read(self._warehouse.origin, path), self._warehouse)


def full_load(
    warehouse: Warehouse,
    paths: InputPaths,
    year: int,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Run or resume the load, and return each table's initial row count and final control totals."""
    plan = LoadPlan(warehouse, paths, year, options)
    row_counts = _compute_control_totals(warehouse.books).select(
        "table_name", col("rows").alias("before")
    )
    run = ResumableRun(
        warehouse.store, "full_load", plan.identity(), {"full_load_opening": row_counts}
    )
    plan.perform(run)

    initial_counts = warehouse.store.read("full_load_opening")
    summary = initial_counts.join(
        _compute_control_totals(warehouse.books), "table_name"
    ).toDF("table_name", "rows_before", "rows_after", "amount_after", "unlinked_after")
    return run.finish(summary)


def _compute_control_totals(books: Books) -> DataFrame:
    totals = (
        books.table(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("rows"),
            (total(amount_column) if amount_column else lit(None)).alias("amount"),
            (count_if(isnull(foreign_key)) if foreign_key else lit(None)).alias(
                "unlinked"
            ),
        )
        for name, (amount_column, foreign_key) in WRITTEN_TABLES.items()
    )
    return reduce(DataFrame.unionByName, totals)
