"""Small synthetic fleet datasets covering each job's boundary conditions, with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime
from typing import NamedTuple

from tests.building import make_event, make_order, make_trip

parse_datetime = datetime.fromisoformat


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]


def month_start(year: int, month: int) -> date:
    return date(year, month, 1)


def orders(*rows: dict) -> dict[str, list[dict]]:
    return {"work_orders": list(rows)}


# Truck 101 has two failures with the same timestamp and two later ones; 102 has two with the same timestamp.
# Truck 103 has none, because a later version of order 7 corrects its order type.
FAILURE_INPUTS = orders(
    make_order(
        1,
        "101",
        " pmm1 ",
        "1/1/2021",
        "1/1/2021 6:00",
        tipo_averia="motor ",
        costo="100",
    ),
    make_order(
        2, "TM-101", "PMM1", "1/1/2021", "1/1/2021", tipo_averia="MOTOR", costo="-40"
    ),
    make_order(
        3, "101", "PMM1", "2/1/2021", "1/1/2021", tipo_averia="Motor", costo="n/d"
    ),
    make_order(4, "101", "PMM1", "4/1/2021", tipo_averia=" ", costo="0"),
    make_order(5, "102", "PMM1", "1/3/2021", tipo_averia="frenos"),
    make_order(6, "102", "PMM1", "1/3/2021", tipo_averia="frenos"),
    make_order(7, "103", "PMM1", "1/3/2021", costo="999"),
    make_order(7, "103", "PMM10", "1/3/2021", loaded_at=parse_datetime("2023-01-01")),
    make_order(8, "103", "PMM1"),
    make_order(9, "101", None, costo="15"),
    make_order(10, "--", "PMM1", "1/1/2021", costo="7"),
)

# Orders 1 to 3 are nested or adjacent intervals that together end at midnight on 1 March.
# Order 5 has zero duration, and order 6 has no end time.
DOWNTIME_INPUTS = orders(
    make_order(1, "101", "PMM1", "31/1/2021 12:00", "10/2/2021"),
    make_order(2, "101", "PMM2", "2/2/2021", "3/2/2021"),
    make_order(3, "101", "PMM1", "10/2/2021", "1/3/2021"),
    make_order(4, "102", "PMM2", "30/4/2021", "1/5/2021"),
    make_order(5, "102", "PMM1", "1/5/2021", "1/5/2021"),
    make_order(6, "102", "PMM1", "2/5/2021"),
    make_order(7, "102", "PMM3", "1/6/2021 0:00:01", "2/6/2021 12:00:01"),
)

UNIT_FACTORS = [
    {"unidad": "min", "unidad_base": "h", "factor": 1 / 60},
    {"unidad": "h", "unidad_base": "h", "factor": 1.0},
    {"unidad": "m", "unidad_base": "km", "factor": 0.001},
]

# Truck 101 is active in January and December 2020 and in January 2021.
# Its only trip in March is a credit note (negative tonnage).
MONTHLY_INPUTS = {
    "haulage_records": [
        make_trip("101", "5/1/2020", "100"),
        make_trip("101", "5/3/2020", "-5"),
        make_trip("101", "5/12/2020", "400"),
        make_trip("101", "5/1/2021", "250"),
        make_trip("102", "5/1/2021", "250"),
    ],
    "work_orders": [
        make_order(1, "101", "PMM1", "6/1/2020", "8/1/2020"),
        make_order(2, "101", "PMM1", "6/4/2020"),
        make_order(3, "101", "PMM2", "6/1/2021"),
        make_order(4, "101", "PMM1", mes="13", ano="2020"),
    ],
    "equipment_master": [
        {
            "activo_id": 1,
            "equipo": "101",
            "modelo": "old",
            "fecha_alta": date(2000, 1, 1),
        },
        {
            "activo_id": 2,
            "equipo": "TM-101",
            "modelo": "K",
            "fecha_alta": date(2020, 1, 1),
        },
        {
            "activo_id": 3,
            "equipo": "102",
            "modelo": "K",
            "fecha_alta": date(2021, 1, 2),
        },
        {"activo_id": 4, "equipo": "103"},
    ],
}

# Ten months, with the last held out as the test set.
# The nine training months have 1 t four times, 4 t once and 7 t four times.
TONNES = (1, 1, 1, 1, 4, 7, 7, 7, 7, 1000)
PANEL_INPUTS = {
    "haulage_records": [
        make_trip("101", f"5/{month}/2021", str(tonnes))
        for month, tonnes in enumerate(TONNES, start=1)
    ],
    "work_orders": [
        make_order(1, "101", "PMM1", "6/9/2021"),
        make_order(2, "101", "PMM1", "6/10/2021"),
    ],
}

RELIABILITY_CASES = {
    "mtbf": Case(
        FAILURE_INPUTS,
        [
            (
                "101",
                4,
                parse_datetime("2021-01-01"),
                parse_datetime("2021-01-04"),
                24.0,
            ),
            ("102", 2, parse_datetime("2021-03-01"), parse_datetime("2021-03-01"), 0.0),
            ("103", 0, None, None, None),
        ],
    ),
    "mttr": Case(
        FAILURE_INPUTS,
        [
            ("101", 2, 1, 1, 3.0, 6.0),
            ("102", 0, 2, 0, None, None),
            ("103", 0, 0, 0, None, None),
        ],
    ),
    "corrective_rate": Case(
        FAILURE_INPUTS,
        [
            ("101", 5, 4, 0.8, 7 / 9),
            ("102", 2, 2, 1.0, 7 / 9),
            ("103", 2, 1, 0.5, 7 / 9),
        ],
    ),
    "reliability": Case(
        FAILURE_INPUTS,
        [
            *(
                ("101", hours, 24.0, math.exp(-days))
                for hours, days in ((24, 1), (168, 7), (720, 30))
            ),
            *(
                (truck, hours, mtbf, None)
                for truck, mtbf in (("102", 0.0), ("103", None))
                for hours in (24, 168, 720)
            ),
        ],
    ),
    "cost_by_failure_type": Case(
        FAILURE_INPUTS,
        [
            ("MOTOR", 3, 2, 60.0, 30.0),
            (None, 1, 1, 0.0, 0.0),
            ("FRENOS", 2, 0, None, None),
        ],
    ),
    "downtime_episodes": Case(
        DOWNTIME_INPUTS,
        [
            (
                "101",
                parse_datetime("2021-01-31 12:00"),
                parse_datetime("2021-03-01"),
                684.0,
                3,
                2,
            ),
            (
                "102",
                parse_datetime("2021-04-30"),
                parse_datetime("2021-05-01"),
                24.0,
                1,
                0,
            ),
            (
                "102",
                parse_datetime("2021-06-01 00:00:01"),
                parse_datetime("2021-06-02 12:00:01"),
                36.0,
                1,
                0,
            ),
        ],
    ),
    "availability": Case(
        DOWNTIME_INPUTS,
        [
            ("101", month_start(2021, 1), 744.0, 12.0, 100 * 732 / 744),
            ("101", month_start(2021, 2), 672.0, 672.0, 0.0),
            ("102", month_start(2021, 4), 720.0, 24.0, 100 * 29 / 30),
            ("102", month_start(2021, 5), 744.0, 0.0, 100.0),
            ("102", month_start(2021, 6), 720.0, 36.0, 95.0),
        ],
    ),
    "haulage_during_downtime": Case(
        {
            **DOWNTIME_INPUTS,
            "haulage_records": [
                *(
                    make_trip("101", trip_date, "10")
                    for trip_date in (
                        "31/1/2021 18:00",
                        "1/2/2021",
                        "28/2/2021 23:59",
                        "1/3/2021",
                    )
                ),
                make_trip("101", "1/2/2021", "10"),
                make_trip("102", "30/4/2021", "n/d"),
                make_trip("102", "1/6/2021 9:00", "10"),
                make_trip("102", None, "10"),
            ],
        },
        [
            (
                "101",
                parse_datetime("2021-01-31 12:00"),
                parse_datetime("2021-03-01"),
                3,
                2,
                30.0,
            ),
            (
                "102",
                parse_datetime("2021-04-30"),
                parse_datetime("2021-05-01"),
                1,
                1,
                0.0,
            ),
        ],
    ),
    # The first two components reach the 80 percent Pareto threshold exactly, so the third is not among the vital few.
    "failure_pareto": Case(
        orders(
            *(
                make_order(
                    order_id,
                    "101",
                    "PMM1",
                    "1/1/2021",
                    "1/1/2021 2:00",
                    centro_trabajo="N",
                    componente=component,
                )
                for order_id, component in enumerate(
                    ["motor", "MOTOR", "motor", None, "zapata"]
                )
            ),
            make_order(9, "101", "PMM1", "1/1/2021", componente="eje"),
        ),
        [
            ("N", "MOTOR", 3, 6.0, 1, 0.6, 0.6, True),
            ("N", "ZAPATA", 1, 2.0, 2, 0.2, 0.8, True),
            ("N", None, 1, 2.0, 3, 0.2, 1.0, False),
            (None, "EJE", 1, 0.0, 1, 1.0, 1.0, True),
        ],
    ),
    # The gaps between failures are 0 hours, exactly 720 hours, 720 hours plus one second, and 24 hours.
    "repeat_failures": Case(
        orders(
            *(
                make_order(
                    order_id,
                    "101",
                    "PMM1",
                    start,
                    componente="eje",
                    centro_trabajo=f"W{order_id}",
                )
                for order_id, start in enumerate(
                    [
                        "1/1/2021",
                        "1/1/2021",
                        "31/1/2021",
                        "2/3/2021 0:00:01",
                        "3/3/2021 0:00:01",
                    ]
                )
            ),
            make_order(8, "101", "PMM1", "1/1/2021"),
            make_order(9, "101", "PMM1", "1/1/2021"),
        ),
        [
            (1, "101", "EJE", parse_datetime("2021-01-01"), 0, "W0", 0.0, 2),
            (2, "101", "EJE", parse_datetime("2021-01-31"), 1, "W1", 720.0, 3),
            (4, "101", "EJE", parse_datetime("2021-03-03 00:00:01"), 3, "W3", 24.0, 2),
        ],
    ),
    "usage_between_failures": Case(
        {
            **FAILURE_INPUTS,
            "unit_factors": UNIT_FACTORS,
            "haulage_records": [
                make_trip("101", "31/12/2020", "1000"),
                *[
                    make_trip(
                        "101", "1/1/2021", "10", operacion="90", unidad_operacion="min"
                    )
                ]
                * 2,
                make_trip(
                    "101", "2/1/2021", "n/d", distancia="500", unidad_distancia="m"
                ),
                make_trip("101", "4/1/2021", "1000"),
            ],
        },
        [
            (
                2,
                "101",
                parse_datetime("2021-01-01"),
                parse_datetime("2021-01-01"),
                0,
                0.0,
                0.0,
                0.0,
            ),
            (
                3,
                "101",
                parse_datetime("2021-01-02"),
                parse_datetime("2021-01-01"),
                2,
                20.0,
                3.0,
                0.0,
            ),
            (
                4,
                "101",
                parse_datetime("2021-01-04"),
                parse_datetime("2021-01-02"),
                1,
                0.0,
                0.0,
                0.5,
            ),
            (
                6,
                "102",
                parse_datetime("2021-03-01"),
                parse_datetime("2021-03-01"),
                0,
                0.0,
                0.0,
                0.0,
            ),
        ],
    ),
    "preventive_effectiveness": Case(
        orders(
            make_order(1, "101", "PMM2", "1/12/2020", "31/12/2020 23:00"),
            make_order(2, "101", "PMM2", "1/12/2020", "1/1/2021", centro_trabajo="n"),
            make_order(3, "101", "PMM2", "31/1/2021", "31/1/2021"),
            make_order(4, "101", "PMM2", "1/1/2021", "31/1/2021 0:01"),
            make_order(5, "101", "PMM2", "1/1/2021"),
            make_order(8, "101", "PMM1", "31/1/2021"),
            make_order(7, "101", "PMM1", "31/1/2021"),
        ),
        [
            (1, "101", None, parse_datetime("2020-12-31 23:00"), 7, 721.0, False),
            (2, "101", "N", parse_datetime("2021-01-01"), 7, 720.0, True),
            (3, "101", None, parse_datetime("2021-01-31"), 7, 0.0, True),
            (4, "101", None, parse_datetime("2021-01-31 00:01"), None, None, False),
        ],
    ),
    "unplanned_stop_hours": Case(
        {
            "machine_events": [
                *[make_event(1, "101", "2021-01-31 22:00")] * 2,
                make_event(2, "101", "2021-01-31 23:00", "PRUEBA"),
                make_event(3, "101", "2021-02-01 01:30"),
                make_event(4, "101", "2021-02-01 01:30", "MARCHA"),
                make_event(6, "101", "2021-03-01 08:00"),
                make_event(5, "101", "2021-03-01 08:00", "PARADA_PROGRAMADA"),
                make_event(7, "--", "2021-03-01 08:00"),
            ]
        },
        [
            ("101", month_start(2021, 1), 1, 0, 3.5, 3.5),
            ("101", month_start(2021, 2), 1, 0, 0.0, 0.0),
            ("101", month_start(2021, 3), 1, 1, 0.0, None),
        ],
    ),
    # One stop is exactly 72 hours before order 4, and exactly at the start of orders 1 and 2.
    "stops_before_failure": Case(
        {
            **FAILURE_INPUTS,
            "machine_events": [
                make_event(1, "101", "2020-12-31 23:59:59"),
                *[make_event(2, "101", "2021-01-01")] * 2,
            ],
        },
        [
            *(
                (
                    order_id,
                    "101",
                    parse_datetime("2021-01-01"),
                    1,
                    *[parse_datetime("2020-12-31 23:59:59")] * 2,
                )
                for order_id in (1, 2)
            ),
            (
                3,
                "101",
                parse_datetime("2021-01-02"),
                2,
                parse_datetime("2020-12-31 23:59:59"),
                parse_datetime("2021-01-01"),
            ),
            (
                4,
                "101",
                parse_datetime("2021-01-04"),
                1,
                parse_datetime("2021-01-01"),
                parse_datetime("2021-01-01"),
            ),
            *(
                (order_id, "102", parse_datetime("2021-03-01"), 0, None, None)
                for order_id in (5, 6)
            ),
        ],
    ),
    # Lifetimes of 0, 2 and 9 days end in failure. The trucks' final lifetimes are right-censored at 6 and 0 days.
    "survival_curve": Case(
        orders(
            make_order(1, "101", "PMM1", "1/1/2021", componente="eje"),
            make_order(2, "101", "PMM1", "1/1/2021 23:59", componente="eje"),
            make_order(3, "101", "PMM1", "3/1/2021 23:59", componente="eje"),
            make_order(4, "102", "PMM1", "1/1/2021", componente="eje"),
            make_order(5, "102", "PMM1", "10/1/2021", componente="eje"),
            make_order(6, "102", "PMM1", "1/1/2025"),
        ),
        [("EJE", 0, 5, 1, 4 / 5), ("EJE", 2, 3, 1, 8 / 15), ("EJE", 9, 1, 1, 0.0)],
    ),
}

DASHBOARD_CASES = {
    # January 2020 is inside the rolling 12-month window ending December 2020, and outside the one ending January 2021.
    "fleet_monthly_kpis": Case(
        MONTHLY_INPUTS,
        [
            (month_start(2020, 1), 1, 100.0, 1, 1, 1.0, 10.0, 1.0, 100.0),
            (month_start(2020, 12), 1, 400.0, 0, 0, None, 0.0, 1.0, 500.0),
            (month_start(2021, 1), 2, 500.0, 1, 0, 0.0, 0.0, 0.0, 500.0),
        ],
    ),
    "idle_spells": Case(
        MONTHLY_INPUTS,
        [("101", month_start(2020, 2), month_start(2020, 11), 10, 1, 1, 1)],
    ),
    "worst_equipment_by_year": Case(
        {
            "haulage_records": [
                make_trip(truck, f"5/{month}/2021", tonnes)
                for truck, num_months, tonnes in (
                    ("104", 6, "100"),
                    ("103", 12, "50"),
                    ("102", 5, "1"),
                    ("101", 6, "1"),
                )
                for month in range(1, num_months + 1)
            ],
            "work_orders": [
                make_order(truck, str(truck), "PMM1", "6/1/2021")
                for truck in (102, 103, 104)
            ],
        },
        [(2021, 1, "103", 12, 600.0, 1, 5 / 3), (2021, 2, "104", 6, 600.0, 1, 5 / 3)],
    ),
    "failure_rate_by_age": Case(
        MONTHLY_INPUTS,
        [
            ("K", 0, 1, 2, 500.0, 1, 2.0, 0.5),
            ("K", 1, 1, 1, 250.0, 0, 0.0, 0.0),
            ("K", None, 1, 1, 250.0, 0, 0.0, 0.0),
        ],
    ),
    "equipment_scorecard": Case(
        {
            **FAILURE_INPUTS,
            "haulage_records": [
                make_trip("101", "5/1/2021", "20"),
                make_trip("101", "5/2/2021", "5"),
                make_trip("104", "5/1/2021", "8"),
            ],
        },
        [
            ("101", 2, 2, 25.0, 4, 24.0, 3.0, 0.8, 100 * 738 / 744, 75.0, 3.0),
            ("104", 5, 1, 8.0, 0, None, None, None, 100.0, 0.0, 0.0),
        ],
    ),
    "orders_rollup": Case(
        orders(
            make_order(1, "101", "PMM1", "1/1/2021", "1/1/2021 3:00"),
            make_order(2, "101", "PMM2"),
        ),
        [
            (0, "101", 2021, 1, 1, 1, 0, 3.0),
            (1, "101", 2021, None, 1, 1, 0, 3.0),
            (2, "101", None, 1, 1, 1, 0, 3.0),
            (3, "101", None, None, 2, 1, 1, 3.0),
            (4, None, 2021, 1, 1, 1, 0, 3.0),
            (5, None, 2021, None, 1, 1, 0, 3.0),
            (6, None, None, 1, 1, 1, 0, 3.0),
            (7, None, None, None, 2, 1, 1, 3.0),
            *(
                (grouping_id, "101", None, None, 1, 0, 1, None)
                for grouping_id in (0, 1, 2)
            ),
            *(
                (grouping_id, None, None, None, 1, 0, 1, None)
                for grouping_id in (4, 5, 6)
            ),
        ],
    ),
    "orders_year_over_year": Case(
        orders(
            make_order(1, "101", "PMM2", "1/1/2017"),
            make_order(2, "101", "PMM1", "1/1/2018"),
            make_order(3, "101", "PMM1", mes="13", ano="2018"),
            make_order(4, "101", "PMM1", "31/12/2019"),
            make_order(5, "101", None, "1/1/2021"),
            make_order(6, "101", "PMM1", "1/1/1999"),
        ),
        [
            ("101", 2017, 0, 1, 0, 1, None, None, None),
            ("101", 2018, 2, 0, 0, 2, 1, 0, None),
            ("101", 2019, 1, 0, 0, 1, 2, 2, -0.5),
            ("101", 2021, 0, 0, 1, 1, None, None, None),
        ],
    ),
    "order_backlog": Case(
        orders(
            make_order(
                1, "101", None, "1/1/2021 23:00", "3/1/2021", centro_trabajo="N"
            ),
            make_order(2, "101", None, "1/1/2021", "1/1/2021 1:00", centro_trabajo="N"),
            make_order(3, "--", None, "2/1/2021", "9/1/2021"),
            make_order(4, "101", None, "3/1/2021"),
            make_order(5, "101", None, "9/1/2021", "8/1/2021", centro_trabajo="N"),
        ),
        [
            ("N", date(2021, 1, 1), 2, 1, 1),
            ("N", date(2021, 1, 2), 0, 0, 1),
            ("N", date(2021, 1, 3), 0, 1, 0),
            (None, date(2021, 1, 2), 1, 0, 1),
            (None, date(2021, 1, 3), 1, 0, 2),
        ],
    ),
    "notice_response": Case(
        {
            **orders(make_order(1, "101", "PMM1", "10/1/2021")),
            "failure_notices": [
                {
                    "aviso": notice_id,
                    "fecha_aviso": notice_date,
                    "prioridad": priority,
                    "orden": order_id,
                }
                for notice_id, notice_date, priority, order_id in (
                    (1, "10/1/2021", " alta", 1),
                    (2, "9/1/2021 22:00", "ALTA", 1),
                    (2, "9/1/2021 22:00", "ALTA", 1),
                    (3, "9/1/2021 20:00", "ALTA", 1),
                    (4, "9/1/2021 6:00", "ALTA", 1),
                    (5, "10/1/2021 0:01", "ALTA", 1),
                    (6, "1/1/2021", "ALTA", 99),
                    (7, "1/1/1900", " ", None),
                )
            ],
        },
        [
            (month_start(2021, 1), "ALTA", 6, 0, 1, 4, 6.0, 3.0),
            (None, None, 1, 1, 0, 0, None, None),
        ],
    ),
    "order_family_costs": Case(
        orders(
            make_order(1, "101", None, orden_superior=99, costo="10"),
            make_order(2, "102", None, orden_superior=1, costo="n/d"),
            make_order(3, "101", None, orden_superior=2, costo="-4"),
            make_order(4, "101", None),
            make_order(5, "101", None, orden_superior=5, costo="1"),
            make_order(6, "101", None, orden_superior=5),
        ),
        [
            (1, 1, 0, 3, 6.0),
            (2, 1, 1, 3, 6.0),
            (3, 1, 2, 3, 6.0),
            (4, 4, 0, 1, 0.0),
            (5, None, None, None, None),
            (6, None, None, None, None),
        ],
    ),
}

_SHEET_ROWS = [
    (1, 1, ["Equipo", "Año"]),
    (1, 2, ["a", "", "beyond"]),
    (1, 3, [None, "", "beyond"]),
    (2, 1, ["Nota", "AÑO "]),
    (2, 2, ["x"]),
]
_MEASUREMENT_COLUMNS = (
    "tiquete",
    "operacion",
    "unidad_operacion",
    "distancia",
    "unidad_distancia",
)
_TICKETED_TRIP = make_trip("101", "5/1/2021", "10", tiquete=1)

PREPARATION_CASES = {
    "standardize_units": Case(
        {
            "unit_factors": UNIT_FACTORS,
            "haulage_records": [
                {
                    **make_trip("101", None, None),
                    **dict(zip(_MEASUREMENT_COLUMNS, values)),
                }
                for values in (
                    (1, "90", " MIN", "-500", "m"),
                    (2, "2", "m", "2", "h"),
                    (3, "0", "h", "1,5", "m"),
                )
            ],
        },
        [
            (1, "101", None, 1.5, -0.5),
            (2, "101", None, None, None),
            (3, "101", None, 0.0, None),
        ],
    ),
    "dedupe_haulage": Case(
        {
            "haulage_records": [
                _TICKETED_TRIP,
                {**_TICKETED_TRIP, "loaded_at": parse_datetime("2023-01-01")},
                {**_TICKETED_TRIP, "observaciones": ""},
            ]
        },
        [
            (
                1,
                "101",
                "5/1/2021",
                "10",
                *[None] * 7,
                2,
                parse_datetime("2022-01-01"),
                parse_datetime("2023-01-01"),
            ),
            (
                1,
                "101",
                "5/1/2021",
                "10",
                *[None] * 6,
                "",
                1,
                parse_datetime("2022-01-01"),
                parse_datetime("2022-01-01"),
            ),
        ],
    ),
    "union_sheets": Case(
        {
            "sheet_rows": [
                {
                    "file_name": "f",
                    "kind": "usage",
                    "sheet_no": sheet_no,
                    "sheet_name": "S",
                    "row_no": row_no,
                    "cells": cells,
                }
                for sheet_no, row_no, cells in _SHEET_ROWS
            ]
        },
        [
            ("f", 1, "S", 2, 1, "equipo", "a"),
            ("f", 1, "S", 2, 2, "ano", None),
            ("f", 1, "S", 2, 3, "nota", None),
            ("f", 2, "S", 2, 1, "equipo", None),
            ("f", 2, "S", 2, 2, "ano", None),
            ("f", 2, "S", 2, 3, "nota", "x"),
        ],
    ),
    "equipment_key_audit": Case(
        {
            "haulage_records": [
                make_trip(code, None, None)
                for code in ("Tractomula 101", "Tractomula 102", "103", "T-12")
            ],
            **orders(
                make_order(1, "TM-101", None), make_order(2, "Tractomula 101", None)
            ),
        },
        [
            ("TRACTOMULA", "101", 2, "Tractomula 101", 2, 2),
            ("TRACTOMULA", "102", 1, "Tractomula 102", 2, 1),
            ("101", "101", 1, "TM-101", 1, 2),
        ],
    ),
    "source_reconciliation": Case(
        MONTHLY_INPUTS,
        [
            ("101", 4, 4, 2, 2, 2, 2, 1),
            ("102", 1, 0, 1, 3, 0, 1, 0),
            ("103", 0, 0, 1, 4, 0, 0, 0),
        ],
    ),
    "ml_table_unclean": Case(
        MONTHLY_INPUTS,
        [
            (
                1,
                "101",
                2020,
                1,
                100.0,
                1,
                1,
                1,
                0,
                2.0,
                month_start(2020, 1),
                1,
                0.0,
                0.0,
                0.0,
                0.0,
                0.0,
            ),
            (
                1,
                "101",
                2020,
                3,
                -5.0,
                1,
                0,
                0,
                0,
                None,
                month_start(2020, 3),
                0,
                100.0,
                1.0,
                1.0,
                0.0,
                2.0,
            ),
            (
                1,
                "101",
                2020,
                4,
                0.0,
                None,
                1,
                1,
                0,
                None,
                month_start(2020, 4),
                1,
                -5.0,
                0.0,
                0.0,
                0.0,
                0.0,
            ),
            (
                1,
                "101",
                2020,
                12,
                400.0,
                1,
                0,
                0,
                0,
                None,
                month_start(2020, 12),
                0,
                0.0,
                1.0,
                1.0,
                0.0,
                0.0,
            ),
            (
                1,
                "101",
                2021,
                1,
                250.0,
                1,
                1,
                0,
                1,
                None,
                month_start(2021, 1),
                0,
                400.0,
                0.0,
                0.0,
                0.0,
                0.0,
            ),
            (
                2,
                "102",
                2021,
                1,
                250.0,
                1,
                0,
                0,
                0,
                None,
                month_start(2021, 1),
                0,
                0.0,
                0.0,
                0.0,
                0.0,
                0.0,
            ),
        ],
    ),
    # In the training set, tonnage has variance 8 and lagged tonnage 662 / 81. The order lag features are constant.
    "scale_features": Case(
        PANEL_INPUTS,
        [
            *(
                (
                    "101",
                    month_start(2021, month),
                    int(month == 9),
                    "train",
                    lag_tonnes * 9 / 662**0.5,
                    *[0.0] * 4,
                    tonnes / 8**0.5,
                )
                for month, lag_tonnes, tonnes in zip(range(1, 10), (0, *TONNES), TONNES)
            ),
            (
                "101",
                month_start(2021, 10),
                1,
                "test",
                7 * 9 / 662**0.5,
                1.0,
                1.0,
                0.0,
                0.0,
                1000 / 8**0.5,
            ),
        ],
    ),
    "class_weights": Case(PANEL_INPUTS, [(0, 8, 9 / 16, True), (1, 1, 4.5, True)]),
}

CASES = {**RELIABILITY_CASES, **DASHBOARD_CASES, **PREPARATION_CASES}
