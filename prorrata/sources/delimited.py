"""Delimited text parsing. Lines are split on every separator, and quotes are treated literally."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from prorrata.operators.layout import with_columns_once


@dataclass(frozen=True)
class FileLayout:
    """Layout of a delimited file: its string columns, separator and first data row."""

    columns: tuple[str, ...]
    separator: str
    first_row: int = 2

    def __post_init__(self) -> None:
        if not self.separator or self.first_row < 1:
            raise ValueError("a layout needs a separator and a first row of 1 or more")

    @property
    def fields(self) -> Column:
        """The `linea` column split into an array of fields."""
        return split("linea", re.escape(self.separator))

    @property
    def is_data(self) -> Column:
        """Whether a line comes after the header."""
        return col("nro_linea") >= self.first_row

    def parse(self, lines: DataFrame, trim: bool = True) -> DataFrame:
        """Parse data lines into one column per field, plus a `well_formed` flag.

        Empty fields become null, as do all fields of a line with the wrong field count.
        """
        data_lines = lines.where(self.is_data).withColumn("fields", self.fields)
        well_formed = size("fields") == len(self.columns)

        def parse_field(position: int) -> Column:
            text = get("fields", position)
            return when(well_formed, nullif(F.trim(text) if trim else text, lit("")))

        fields = {
            name: parse_field(position) for position, name in enumerate(self.columns)
        }
        return with_columns_once(data_lines, well_formed=well_formed, **fields).drop(
            "fields"
        )


PEOPLE_LAYOUT = FileLayout(
    ("nombre", "apellido", "dni", "email", "telefono", "cvu_cbu", "inquilino"), ";"
)
CONSORTIUM_LAYOUT = FileLayout(("consorcio", "domicilio", "cuit"), ";")
UNIT_LAYOUT = FileLayout(("consorcio", "nro_uf", "piso", "depto", "coeficiente"), "\t")
HOLDER_LAYOUT = FileLayout(("bank_key", "consorcio", "nro_uf", "piso", "depto"), "|")
PAYMENT_LAYOUT = FileLayout(("id", "fecha", "bank_key", "importe"), ",")

LINE_COLUMNS = ("id_linea", "archivo", "nro_linea", "linea")


def select_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have a rejection `reason`, with their raw text and source location."""
    return lines.where(col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")
