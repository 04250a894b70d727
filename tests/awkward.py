"""Generate a small, random synthetic fleet dataset that covers the edge cases of every rule.

Timestamps are coarse-grained, so ties and exact boundary values are common. One hot key accounts for about a third
of the rows, every nullable column is sometimes null, and string values are deliberately malformed.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

HOT_KEY_CODES = ["CONTRATISTA", "contratista ", "CONTRATISTA-7"] * 4
TRUCK_CODES = [
    "TM-101",
    "tm_101",
    "101.0",
    "Mula 101 (caña)",
    "TM101",
    "Tractomula 101",
    "Tractomula 102",
    "TM\xa0102",
    "0102",
    "T-00-04",
    "t0004",
    "Camión 103",
    "camio\N{COMBINING ACUTE ACCENT}n 104",
    "12.0",
    "123-456",
    "ø",
    "# ?",
    "\N{TRACTOR}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER T}",
    "--",
    " ",
    "",
    None,
]
DATE_FORMATS = [
    "%d/%m/%Y",
    "%d.%m.%Y %H:%M",
    "%d-%m-%Y %H:%M:%S",
    "%Y-%m-%d %H:%M",
    " %Y-%m-%d\xa0",
]
BAD_DATES = [
    "sin fecha",
    "31/02/2021",
    "03/04/21",
    "44289",
    "01/01/1900",
    "7/8/2201",
    "31.12.9999",
    "1/1/2018 24:00",
    "",
    None,
]
NUMBERS = [
    "30.1",
    "10.2",
    "-40.3",
    "-30.1",
    "0",
    " 25\xa0",
    "+30.",
    ".5",
    "1e2",
    "1,5",
    "1d",
    "NaN",
    "inf",
    "1e999",
    "",
    None,
]
MONTHS = [
    "3",
    "3.0",
    "marzo",
    " SEPT ",
    "10.2017",
    "10.202",
    "enero 2018",
    "2018-2",
    "13",
    "0",
    "-1",
    "5/10/2017",
    "setiembre",
]
YEARS = ["2017", "2018.0", "202", "999", "21", "2017.5", "1e10", "n/d", None, None]
HEADERS = [
    "Tractor",
    " TRACTOMULA ",
    "Equipo",
    "EQUIPO",
    "equipo_2",
    "Fecha",
    "Fecha Inicio",
    "Fecha\xa0 Fin",
    "Posting Date",
    "Peso Bruto",
    "Peso Neto (Tn)",
    "Clase",
    "Mes / Año",
    "Month",
    "Año",
    "Mano de obra",
    "Días OM",
    "col_2",
    "%",
    "",
    None,
]
UNITS = {
    "h": ("h", 1.0),
    "min": ("h", 1 / 60),
    "día": ("h", 24.0),
    "km": ("km", 1.0),
    "m": ("km", 0.001),
}
START_DATE = datetime(2017, 9, 1)


class _RandomDataGenerator(random.Random):
    def code(self) -> str | None:
        return self.choice(HOT_KEY_CODES + TRUCK_CODES)

    def day(self) -> datetime:
        """Return a random day, biased towards month boundaries and the DST transition on 15 October 2017."""
        return START_DATE + timedelta(
            days=self.choice(
                [
                    self.randrange(500),
                    self.randrange(27, 33),
                    self.randrange(42, 47),
                    60,
                ]
            )
        )

    def date_text(self, timestamp: datetime) -> str | None:
        return (
            self.choice(BAD_DATES)
            if self.random() < 0.12
            else timestamp.strftime(self.choice(DATE_FORMATS))
        )

    def origin(self, load_no: int) -> dict:
        loaded_at = START_DATE + timedelta(days=61 * load_no, microseconds=load_no % 2)
        return {
            "origen_file": f"export{load_no}.xlsx",
            "origen_hoja": self.choice("AB"),
            "loaded_at": loaded_at,
        }

    def with_repeats(self, rows: Sequence[dict]) -> list[dict]:
        with_duplicates = [*rows, *self.choices(rows, k=len(rows) // 10)]
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "haulage_records": rng.with_repeats(
            [_random_trip(rng, index) for index in range(900)]
        ),
        "work_orders": rng.with_repeats(
            [
                _order(rng, index, load_no)
                for index in range(500)
                for load_no in rng.sample(range(8), rng.choice([1, 1, 2, 3]))
            ]
        ),
        "failure_notices": rng.with_repeats(
            [_random_notice(rng, index) for index in range(300)]
        ),
        "machine_events": rng.with_repeats(
            [_random_event(rng, index) for index in range(1200)]
        ),
        "equipment_master": [_random_registration(rng, index) for index in range(20)],
        "unit_factors": [
            {"unidad": unit, "unidad_base": base_unit, "factor": factor}
            for unit, (base_unit, factor) in UNITS.items()
        ],
        "sheet_rows": [
            row for index in range(40) for row in _random_uploaded_file(rng, index)
        ],
    }


def _order_number(index: int) -> int:
    return (index - 20) * 700


def _random_trip(rng: _RandomDataGenerator, index: int) -> dict:
    units = [*UNITS, " HRS", "KM\xa0", "DÍA", "dia", "", None]
    return {
        "tiquete": rng.choice([index, index, None]),
        "tractor": rng.code(),
        "fecha_de_movimiento": rng.date_text(
            rng.day() + timedelta(hours=rng.choice([0, 12]))
        ),
        **{
            name: rng.choice(NUMBERS)
            for name in ("peso_neto", "operacion", "distancia")
        },
        **{
            name: rng.choice(units) for name in ("unidad_operacion", "unidad_distancia")
        },
        "tipo_ruta": rng.choice(["DESTAPADA", " destapada\t", "MIXTA", None]),
        "clima": rng.choice(["Lluvia", "SECO", "", None]),
        "observaciones": rng.choice([None, "", 'dos\nlíneas, "citadas"']),
        **rng.origin(rng.randrange(8)),
    }


def _order(rng: _RandomDataGenerator, index: int, load_no: int) -> dict:
    start_time = rng.day() + timedelta(hours=rng.choice([0, 12]))
    parent_index = rng.choice(
        [
            None,
            index - 1,
            index - 1,
            index - 1,
            index + 1,
            3,
            rng.randrange(600),
            index if index % 9 == 0 else 3,
        ]
    )
    return {
        "orden": _order_number(index),
        "equipo": rng.code(),
        "clase_de_orden": rng.choice(
            ["PMM1", " pmm1\t", "PMM1", "PMM1", "PMM2", "Pmm2\xa0", "PMM10", "", None]
        ),
        "fecha_inicio": rng.date_text(start_time),
        "fecha_fin": rng.date_text(
            start_time
            + timedelta(hours=rng.choice([-1, 0, 0.5, 12, 12, 24, 24, 72, 72, 1500]))
        ),
        "mes": rng.choice([*MONTHS, None]),
        "ano": rng.choice(YEARS),
        "tipo_averia": rng.choice(["FUGA", " fuga", "Rotura", "", None]),
        "componente": rng.choice(
            ["MOTOR", "motor ", "MOTOR", "Dirección", "DIRECCION", "Cabina", " ", None]
        ),
        "centro_trabajo": rng.choice(["PATIO", "patio\t", "Móvil", "", None]),
        "costo": rng.choice(NUMBERS),
        "orden_superior": None if parent_index is None else _order_number(parent_index),
        "texto": rng.choice(["revisión de cañón", None]),
        **rng.origin(load_no),
    }


def _random_notice(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "aviso": index,
        "equipo": rng.code(),
        "fecha_aviso": rng.date_text(rng.day()),
        "prioridad": rng.choice(["ALTA", " alta ", "Baja", "", None]),
        "orden": rng.choice(
            [
                None,
                _order_number(3),
                *(_order_number(rng.randrange(560)) for _ in range(4)),
            ]
        ),
    }


def _random_event(rng: _RandomDataGenerator, index: int) -> dict:
    event_time = rng.day() + timedelta(
        minutes=30 * rng.randrange(-6, 7), microseconds=rng.choice([0, 0, 0, 1])
    )
    delay = timedelta(
        days=rng.choice([0, 0, 1, 90, 300]), microseconds=rng.choice([0, 1])
    )
    return {
        "evento_id": index,
        "tractor": rng.code(),
        "momento": rng.choice(
            [event_time] * 20
            + [None, datetime(1900, 1, 1), datetime(9999, 12, 31, 23, 30)]
        ),
        "tipo": rng.choice(
            ["PARADA_NO_PROGRAMADA"] * 4
            + ["PARADA_PROGRAMADA", "MARCHA", "MARCHA", "marcha", None]
        ),
        "received_at": rng.choice([event_time + delay] * 40 + [datetime(1960, 1, 1)]),
    }


def _random_registration(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "activo_id": index,
        "equipo": rng.choice(TRUCK_CODES),
        "modelo": rng.choice(["K440", " k440", None]),
        "fecha_alta": rng.choice(
            [
                date(2016, 2, 29),
                date(2016, 10, 1),
                date(2017, 10, 2),
                date(2030, 1, 1),
                None,
            ]
        ),
        "capacidad_t": rng.choice([34.0, None]),
    }


def _random_uploaded_file(rng: _RandomDataGenerator, index: int) -> list[dict]:
    file_fields = {
        "file_name": f"upload{index}.xlsx",
        "kind": rng.choice(["usage", "usage", "orders", "orders", "orders", "other"]),
    }

    def random_cell() -> str | None:
        return rng.choice(
            [
                rng.code(),
                rng.date_text(rng.day()),
                *map(rng.choice, (NUMBERS, MONTHS, YEARS)),
                None,
            ]
        )

    rows = []
    for sheet_no in rng.sample(range(1, 5), rng.randint(1, 3)):
        sheet_fields = {
            **file_fields,
            "sheet_no": sheet_no,
            "sheet_name": f"Hoja{sheet_no}",
        }
        if rng.random() < 0.85:
            rows.append(
                {
                    **sheet_fields,
                    "row_no": 1,
                    "cells": rng.choices(HEADERS, k=rng.randrange(10)),
                }
            )
        for row_no in rng.sample(range(2, 20), rng.randrange(8)):
            rows.append(
                {
                    **sheet_fields,
                    "row_no": row_no,
                    "cells": [random_cell() for _ in range(rng.randrange(12))],
                }
            )
    return rows
