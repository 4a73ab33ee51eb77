"""Random edge-case source tables that satisfy only the invariants the jobs may rely on.

IDs and load timestamps are never null, rows with the same ID are exact duplicates, and lookup codes
are unique. Values are drawn from short lists so that ties and exact threshold values occur often.
"""

import random
from datetime import datetime, timedelta

from tests.builders import code_list, to_decimal, quote, make_revision, wage
from wagebasket import codes

_YEARS = [2007, 2009, 2010, 2011, 2012, 2013, 2014, 2015, 2016, 2017, 2018]
_EDGE_CASE_VALUES = [
    None,
    0,
    -1,
    "0.004",
    "0.005",
    "1.0000000001",
    "12.3456789012",
    2,
    50,
    987654321,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_value(typical: list, edge_cases: list, edge_case_rate: float = 0.08):
        return rng.choice(edge_cases if rng.random() < edge_case_rate else typical)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def random_load_time() -> datetime:
        return datetime(rng.choice(_YEARS), rng.choice([1, 2, 9]), 1)

    def random_quote(**fields) -> dict:
        start = sample_value(
            [datetime(rng.choice(_YEARS), rng.randint(1, 12), 1)], [None], 0.03
        )
        start = start and start - sample_value([timedelta(0)], [timedelta(hours=1)])
        return quote(
            sample_value([1, 1, 1, 1, 2, 3], [None, 4, 5, 99], 0.1),
            start,
            sample_value([7.5, 8, 10, 10, "10.01", "10.1", 12.5], _EDGE_CASE_VALUES),
            sample_value([None, None, None, "R1", "R2", "R3"], ["", "r1", " R1", "R9"]),
            date_to=start
            and sample_value([start + timedelta(6)], [None, start - timedelta(1)]),
            loaded_at=random_load_time(),
            **fields,
        )

    def random_payroll_row() -> dict:
        value_type, unit = rng.choice(list(codes.UNIT_BY_VALUE_TYPE.items()))
        return wage(
            sample_value([None, None, "A", "B", "C"], ["D", "a", "", "Z"], 0.1),
            sample_value(_YEARS, [None, 2003, 2021]),
            sample_value([1000, 1000, 1010, "1100.005", 1250], _EDGE_CASE_VALUES),
            payroll_quarter=sample_value([1, 2, 3, 4], [None, 0, 5]),
            value_type_code=sample_value([value_type], [None, 7]),
            unit_code=sample_value(
                [unit], [None, 9, codes.CURRENCY, codes.THOUSAND_PERSONS], 0.15
            ),
            calculation_code=sample_value([100, 200, 200], [None, 900]),
            loaded_at=random_load_time(),
        )

    def random_line() -> str | None:
        # Synthetic file lines, deliberately malformed for the tests.
        edge_case_dates = [
            "2019-02-29",
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "2019-1-7",
            "",
        ]
        fields = [
            sample_value(["17", " 18 "], ["", "9" * 18, "9" * 19, "-1", "١"]),
            sample_value(["2019-01-07"], edge_case_dates),
            sample_value(["2020-02-29 "], edge_case_dates),
            sample_value(["1"], ["x", "\t1", "007"]),
            sample_value(["", "R1"], ["  ", " a b ", '"R1"', "\n"]),
            sample_value(
                ["1.5", "-2,25"],
                ["1.", ".5", "1e3", "1\n", "0." + "1" * 11, "9" * 18, "1;2"],
            ),
        ]
        return sample_value(
            [";".join(fields)], [None, "", "id;date_from", " id;", "ID;", ";;;;;"]
        )

    prices = [random_quote() for _ in range(2500)]
    revised_ids = [row["id"] for row in prices[:120]] + [1, 2, 3] * 10
    revisions = [
        make_revision(
            n,
            random_quote(id=rng.choice(revised_ids)),
            rng.randint(1, 3),
            rng.random() < 0.2,
        )
        for n in range(300)
    ]
    food_names = [
        *codes.STAPLE_FOODS,
        codes.STAPLE_FOODS[0],
        None,
        "Rare",
        "Never quoted",
    ]
    countries = [
        ("Home", "CZE", "Europe"),
        ("Twice", "TWO", "Europe"),
        ("Twice", "TWO", "Europe"),
        ("Split", None, "Europe"),
        ("Split", "SPL", "Asia"),
        ("Lower", "LOW", "europe"),
        (None, "NUL", "Europe"),
    ]
    economies = [
        {
            "country": country,
            "year": sample_value([year], [None], 0.03),
            "gdp": to_decimal(
                sample_value(
                    [10**12, rng.randint(95, 105) * 10**10 + 0.005], [None, 0], 0.04
                )
            ),
            "gini": to_decimal(rng.choice([None, None, "25.125", 30])),
            "population": sample_value([1000], [None, 0, -5]),
        }
        for country in ("Home", "Twice", "Split", "Lower", "home ", None)
        for year in range(2005, 2020)
    ]
    return {
        "prices": with_duplicates(prices),
        "price_revisions": with_duplicates(revisions),
        "payroll": with_duplicates([random_payroll_row() for _ in range(1200)]),
        "price_file_lines": [
            {
                "line_id": n,
                "file_name": f"{n % 3}.csv",
                "line_no": n,
                "line_text": random_line(),
            }
            for n in range(1, 400)
        ],
        "categories": [
            {
                "code": n,
                "name": name,
                "price_value": rng.choice([None, 0.5]),
                "price_unit": "kg",
            }
            for n, name in enumerate(food_names, start=1)
        ],
        "countries": [
            dict(zip(("country", "iso3", "continent"), row)) for row in countries
        ],
        "economies": with_duplicates(economies)
        + [economies[5] | {"gdp": to_decimal(10**12 + 7)}],
        "industries": [
            {"code": code, "name": name}
            for code, name in zip(
                "ABCDE", ["Farms", "Shared", "Shared", None, "Silent"]
            )
        ],
        "price_regions": code_list("R1", "R2", "R3", "R4"),
        "payroll_value_types": code_list(codes.GROSS_WAGE, codes.HEADCOUNT),
        "payroll_units": code_list(codes.CURRENCY, codes.THOUSAND_PERSONS),
        "payroll_calculations": code_list(
            codes.PHYSICAL_PERSONS, codes.FULL_TIME_EQUIVALENT
        ),
    }
