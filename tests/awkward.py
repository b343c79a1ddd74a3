"""Generate small random datasets with a high rate of edge cases.

All names, addresses, identity numbers and bank keys are synthetic, and the raw files are
deliberately malformed. Values are drawn from short lists, so ties and duplicates are common.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from prorrata.sources.schemas import CATEGORIES
from tests.tables import make_staged_lines, write_tables

LARGE_ID = 2**33
LONG_NAME = "Consorcio de Copropietarios del Edificio de la Avenida Inventada 1234"
BUILDINGS = [
    "Sol",
    "Luna ",
    "Ñandú",
    "Nandu",
    "R&<M>",
    "Gemela",
    "GEMELA",
    LONG_NAME,
    "",
    None,
]
RAW_BUILDING_NAMES = [
    *["Sol", " sol", "LUNA", "ñANDÚ", "Nandu", "r&<m>", LONG_NAME] * 3,
    *[
        "gemela",
        "Gemelas",
        "Nueva",
        "Sal",
        "ñandu",
        "Lnua",
        "x",
        "",
        " ",
        LONG_NAME[1:] + "5",
    ],
]
BANK_KEYS = [f"{990000000000000 + n // 2}{n:07d}" for n in range(24)]
RAW_BANK_KEYS = [
    *BANK_KEYS,
    *(f"{key[:15]}0000000" for key in BANK_KEYS[:8]),
    *[f" {BANK_KEYS[3]} ", "1" * 15 + "0" * 7, "9.9E+21", ""],
]
DNIS = [*range(100, 150), LARGE_ID + 1]
RAW_DNIS = [
    *map(str, range(135, 190)),
    *["0140", " 141 ", "+142", "-7", "", " ", "1.5", "12a", "１４３", "144\t"],
    *["2147483647", "2147483648"],
]
EMAILS = [
    "a@b.test",
    " A@B.test",
    "c d@e.test",
    "ñ@x.test",
    "@b.test",
    "a@b.",
    "a@.b",
    "",
    " ",
]
NAMES = [
    "Ana",
    "ana  maría",
    "Anna",
    "ANA",
    "Áña",
    "José",
    "O'Ñu & <Cía>",
    '"X"\t𝒳',
    "",
    None,
]
AMOUNTS = [
    *["100.00", "250.00", "1000.00", "333.33"] * 3,
    "0.01",
    "0",
    "-100",
    "987654.32",
    None,
]
RAW_AMOUNTS = [
    *[
        "1,234.50",
        "1.234,50",
        "1,234,50",
        "1234.50",
        "$ 1.234",
        "0,00",
        "-12,00",
        "1.234.567",
        "7",
    ],
    *["1.2", "1,2345", "mil", "", "12\n", "9" * 16, "9" * 17, None],
]
MONTHS = ["septiembre", "octubre", " Octubre ", "MAYO", "junio", "setiembre", "", None]
WORK_DESCRIPTIONS = [
    "Pintura de techo",
    " Pintura de techo ",
    "pintura de techo",
    "Pint. reja",
    "",
    None,
]


class EdgeCaseDataGenerator:
    """Generate all source tables deterministically from a single seed."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice
        self.buildings = [*range(1, len(BUILDINGS)), LARGE_ID]
        self.units = [*range(1, 45), LARGE_ID + 2]
        self.statements = list(self._statements())

    def write(self, output_dir: Path) -> str:
        """Write each table with its rows shuffled and return the output directory."""
        tables = {
            "consorcio": self._consortia(),
            "persona": self._people(),
            "unidad_funcional": self._units(),
            "expensa": self.statements,
            "gasto": self._charges(),
            "pago": self._payments(),
            "cotizacion": self._rates(),
            "archivo_personas": self._people_files(),
            "archivo_maestros": self._register_files(),
            "archivo_vinculos": self._holder_files(),
            "archivo_pagos": self._bank_files(),
            "archivo_gastos": self._charge_files(),
        }
        return write_tables(
            output_dir, **{name: self._shuffled(rows) for name, rows in tables.items()}
        )

    def _shuffled(self, rows) -> list:
        return sorted(rows, key=lambda _: self.random.random())

    def _sometimes_none(self, value: object) -> object:
        return None if self.random.random() < 0.08 else value

    def _day(self) -> date:
        start_date = self.pick(
            [date(2023, 8, 20), date(2024, 12, 20), date(2025, 5, 1)]
        )
        return start_date + timedelta(
            self.random.randrange((date(2025, 10, 20) - start_date).days)
        )

    def _consortia(self):
        for building_id, name in zip(self.buildings, BUILDINGS):
            address = self.pick(["Calle 𝒳 1", "abc", "", None])
            yield building_id, name, address, self.pick(["99-1-2", None])

    def _people(self):
        for dni in DNIS:
            phone = self.pick(["000", "000", "0-0-0", f"+{dni // 2}", "sin", None])
            email = self.pick([*EMAILS, *[f"{(dni + 1) // 2}@x.test"] * 20, None])
            bank_key = self.pick([*BANK_KEYS, f"{BANK_KEYS[5]} ", "", None])
            yield dni, self.pick(NAMES), self.pick(
                ["Paz", "Pas", None]
            ), email, phone, bank_key, dni % 2

    def _units(self):
        for unit_id in self.units:
            yield (
                unit_id,
                self.pick([1, 1, 1, 1, *self.buildings[:6], LARGE_ID, LARGE_ID + 1]),
                self.pick([*range(1, 8), None]),
                self.pick(["PB", "1", None]),
                self.pick(["A", "a ", "B", "ñ", "", None]),
                self.pick(
                    ["10", "10", "25", "33.33", "0.01", "0", "-5", "999.99", None]
                ),
                self.pick([*DNIS, *[100] * 6, 170, 171, 999, None, None]),
            )

    def _statements(self):
        ids = iter(self.random.sample(range(LARGE_ID - 500, LARGE_ID + 500), 1000))
        for building_id in [*self.buildings[:5], 8, LARGE_ID, LARGE_ID + 1]:
            for month_index in range(2023 * 12 + 8, 2025 * 12 + self.pick([8, 9, 10])):
                month_start = date(month_index // 12, month_index % 12 + 1, 1)
                for _ in range(self.pick([0, 1, 1, 1, 1, 1, 2, 3])):
                    first_due = month_start + timedelta(self.pick([9, 9, 12, -3, 40]))
                    second_due = first_due + timedelta(self.pick([10, 10, 0, -4]))
                    due_dates = map(self._sometimes_none, (first_due, second_due))
                    yield next(
                        ids
                    ), building_id, month_start.year, month_start.month, *due_dates

    def _charges(self):
        ids = iter(self.random.sample(range(LARGE_ID - 5000, LARGE_ID + 5000), 10_000))
        categories = [
            *CATEGORIES,
            *["LIMPIEZA", " limpieza "] * 4,
            "Extraordinario",
            "",
            None,
        ]
        for statement_id in [
            *(row[0] for row in self.statements),
            *range(LARGE_ID + 500, LARGE_ID + 505),
        ]:
            for _ in range(self.pick([0, 1, 2, 3, 5])):
                yield next(ids), statement_id, 0, self.pick(AMOUNTS), self.pick(
                    categories
                )
            for _ in range(self.pick([0, 0, 1, 3])):
                installment_fields = self.pick([0, 1, 2, 3, 4, None]), self.pick(
                    [3, 3, 3, None]
                )
                yield next(ids), statement_id, 1, self.pick(AMOUNTS), self.pick(
                    WORK_DESCRIPTIONS
                ), *installment_fields

    def _payments(self):
        for payment_id in self.random.sample(
            [*range(1, 900), *range(LARGE_ID, LARGE_ID + 1500)], 2000
        ):
            unit_id = self.pick(
                [*[1] * 25, *self.units[:-4], LARGE_ID + 2, LARGE_ID + 3, None, None]
            )
            payment_date = self._day()
            received_at = datetime(
                payment_date.year,
                payment_date.month,
                payment_date.day,
                self.pick([0, 23]),
            )
            received_at += timedelta(self.pick([0, 0, 1, 7, 8, 70, -2]))
            amount = self.pick([*AMOUNTS, "10.00", "25.00", "25.00"])
            yield payment_id, unit_id, self._sometimes_none(
                payment_date
            ), amount, received_at

    def _rates(self):
        for _ in range(25):
            rate_date = self._day() - timedelta(30)
            for _ in range(self.pick([1, 1, 3])):
                yield rate_date, self.pick(
                    ["8.0000", "333.3333", "0.0003", "1000", "0", "-1", None]
                )

    def _file(
        self,
        file_index: int,
        separator: str,
        *field_choices: list,
        extra: tuple = (),
        size: int = 40,
    ):
        def make_line() -> str:
            fields = [self.pick(choices) or "" for choices in field_choices]
            variants = [*[fields] * 16, fields[:-1], [*fields, ""], [], ["  "]]
            return separator.join(self.pick(variants))

        lines = [make_line() for _ in range(size)]
        return make_staged_lines(
            lines + lines[:3],
            *extra,
            file=f"f{file_index}",
            start=LARGE_ID + 1000 * file_index,
        )

    def _people_files(self):
        bank_keys = [*BANK_KEYS, f" {BANK_KEYS[0]} (caja)", " ", ""]
        emails = EMAILS + EMAILS[:4] * 4
        tenant_flags = ["1", " +01", "0", "2", "si", ""]
        field_choices = (
            NAMES,
            NAMES,
            RAW_DNIS,
            emails,
            [" 1 2 ", " ", ""],
            bank_keys,
            tenant_flags,
        )
        for file_index, (batch_id, size) in enumerate(
            [(1, 20), (1, 20), (2, 30), (5, 30), (7, 0)]
        ):
            yield from self._file(
                file_index, ";", *field_choices, extra=(batch_id,), size=size
            )

    def _register_files(self):
        detail_choices = [*["Calle 1"] * 5, " Calle 1", ""], ["99", "99 "]
        yield from self._file(
            0, ";", RAW_BUILDING_NAMES, *detail_choices, extra=("consorcios",), size=25
        )
        unit_numbers = [*map(str, range(1, 13)), "007", "+1", "1" * 10, ""]
        shares = ["5", "5,0", " 5.00", "100", "100,01", "0", "-1", "5,", "5%", ""]
        field_choices = (
            RAW_BUILDING_NAMES,
            unit_numbers,
            ["PB", "PB", ""],
            ["A", "A", "a"],
            shares,
        )
        yield from self._file(1, "\t", *field_choices, extra=("unidades",), size=150)

    def _holder_files(self):
        unit_numbers = [*map(str, range(1, 10)), " 02", "x", ""]
        return self._file(
            0,
            "|",
            RAW_BANK_KEYS,
            RAW_BUILDING_NAMES,
            unit_numbers,
            ["PB"],
            ["A"],
            size=250,
        )

    def _bank_files(self):
        ids = [
            *map(str, range(860, 940)),
            "0900",
            "9" * 18,
            "1" * 19,
            "-5",
            "REF-1",
            "",
        ]
        dates = [
            *["05/09/2025", "2025-09-30", " 01/10/2025"] * 4,
            "31/09/2025",
            "5/9/2025",
            "",
        ]
        dates += ["29/02/2024", "2025-02-29", "0000-01-01", "2025-09-05 10:00"]
        amounts = [
            *["100.00", "$ 250", "1 000.00", "-100", "0"] * 3,
            "1.5",
            "9" * 16,
            "9" * 17,
            "",
        ]
        for file_index in range(6):
            received_at = datetime(2025, self.pick([9, 10, 12]), 6)
            yield from self._file(
                file_index,
                ",",
                ids,
                dates,
                RAW_BANK_KEYS,
                amounts,
                extra=(received_at,),
            )

    def _charge_files(self):
        installment_numbers = ["1", " 2", "3", "03", "3", "0", "x", None]
        choices_by_kind = {
            "servicios": {
                key: RAW_AMOUNTS for key in [*CATEGORIES, "Limpieza", "OTRO"]
            },
            "extraordinarios": {
                "Cuota actual": installment_numbers,
                "Total cuotas": installment_numbers[2:] + ["3"] * 6,
                "Importe": RAW_AMOUNTS + RAW_AMOUNTS[:9] * 3,
                "Detalle": WORK_DESCRIPTIONS + WORK_DESCRIPTIONS[:2] * 3,
            },
        }
        for file_index in range(60):
            kind = self.pick([*choices_by_kind])
            field_choices = {
                "Nombre del consorcio": RAW_BUILDING_NAMES,
                "Mes": MONTHS,
                **choices_by_kind[kind],
            }
            records = [
                {
                    key: self.pick(field_choices[key])
                    for key in field_choices
                    if self.random.random() < 0.95
                }
                for _ in range(self.pick([0, 3, 12]))
            ]
            invalid_record = self.pick([{"_id": {"$oid": "1"}}, {}, None, 5, []])
            text = json.dumps(
                [*records[:1], invalid_record, *records],
                indent=2,
                ensure_ascii=file_index % 2,
            )
            edge_case_payloads = [
                text[:-9],
                f"{text} x",
                json.dumps(records[0] if records else None),
                "[]",
                "",
            ]
            yield LARGE_ID - 30 + file_index, kind, self.pick(
                [*[text] * 20, *edge_case_payloads]
            )
