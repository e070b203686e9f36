"""Builders for small test inputs. All names, amounts and malformed lines are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillmark.columns import MODEL_INPUTS
from tillmark.sources.schemas import TABLE_SCHEMAS

START = datetime(2023, 1, 1, tzinfo=timezone.utc)
QUARTERS = ["2022Q3", "2022Q4", "2023Q1", "2023Q2", "2024Q3", "2024Q4"]
QUARTERS_WITH_INVALID = [*QUARTERS, "", "1999/1"]
CATEGORIES = ["soda", "KIDS' CEREAL", "soda ", ""]
BRANDS = [
    "A",
    "a",
    "B",
    "C, Ltd.",
    'D "Gold"',
    "",
    "Caf\xe9",
    "Café",
    "～",
    "\U0001f34e",
]
BRANDS += ["L" * 1200, "A\0", "F", "G"]
NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]


def make_purchase_line(
    household: int | None, basket: int | None, brand: str | None, **values: object
) -> dict:
    """Build a purchase line, by default one unit of soda for 1.00 in store 1, week 1 of 2023Q1."""
    spend = values.pop("spend", 1)
    return {
        "hshd_id": household,
        "transaction_fid": basket,
        "store_id": values.pop("store", 1),
        "fis_week_id": values.pop("week", 1),
        "fis_quarter_id": values.pop("quarter", "2023Q1"),
        "category": "soda",
        "brand": brand,
        "converted_hshd_id": household,
        "net_spend_amt": None if spend is None else Decimal(str(spend)),
        "item_qty": values.pop("qty", 1),
        "transaction_ts": START,
        "loaded_ts": START,
    } | values


def feature(row_id: int, **values: object) -> dict:
    """Build a brand feature row whose defaults pass the eligibility rules."""
    return {
        **dict.fromkeys(MODEL_INPUTS, 1),
        "row_id": row_id,
        "category": "soda",
        "brand": f"b{row_id}",
        "department": "drinks",
        "numstores": 30,
        "is_private_label": 0,
        "preperiod_sales": 100.0,
        "target_sales": 100.0 + row_id,
        "target_cagr_sales": row_id / 100,
    } | values


def records(table_name: str, *values: tuple) -> list[dict]:
    """Build records by mapping each tuple to the leading columns of an input table."""
    return [dict(zip(TABLE_SCHEMAS[table_name].names, row)) for row in values]


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's declared schema; missing values become null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from records using an input table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write each input table as Parquet and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for table_name, records in tables.items():
        pq.write_table(
            make_arrow_table(table_name, records), directory / f"{table_name}.parquet"
        )
    return str(directory)


def make_soda_lines() -> list[dict]:
    """Build lines for six households with hand-checkable loyalty, repeat rates and exposure."""
    return [
        make_purchase_line(1, 101, "A", store=1, week=1, spend=10, qty=2),
        make_purchase_line(1, 102, "A", store=1, week=2, spend=5),
        make_purchase_line(1, 103, "A", store=1, week=2, spend=5),
        make_purchase_line(2, 201, "A", store=1, week=1, spend=4),
        make_purchase_line(2, 202, "B", store=2, week=2, spend=12, qty=3),
        make_purchase_line(3, 301, "A", store=2, week=1, spend=6, qty=2),
        make_purchase_line(3, 302, "B", store=2, week=2, spend=6, qty=2),
        make_purchase_line(4, 401, "B", store=2, week=2, spend=3),
        make_purchase_line(5, 501, "A", store=1, week=1, spend=8, qty=2),
        make_purchase_line(5, 502, "B", store=2, week=1, spend=4),
        make_purchase_line(5, 503, "B", store=2, week=2, spend=-4, qty=-1),
        make_purchase_line(6, 601, "Z", store=1, week=2, spend=2, category="chips"),
    ]


def make_basket_lines(*households: str, **values: object) -> list[dict]:
    """Build purchase lines from each household's baskets of one-letter brands, e.g. ``"AB C"``."""
    return [
        make_purchase_line(household, 100 * household + basket_index, brand, **values)
        for household, baskets in enumerate(households, 1)
        for basket_index, basket in enumerate(baskets.split())
        for brand in basket
    ]


def generate_cohort(size: int, seed: int) -> list[dict]:
    """Generate brand feature rows whose growth depends on prior growth and promotion share.

    Includes missing and non-finite values, ties and duplicates.
    """
    rng = random.Random(seed)
    brands = []
    for row_id in range(size):
        prior_growth = rng.gauss(0, 0.2)
        promo_share = rng.random()
        growth = round(0.5 * prior_growth - 0.1 * promo_share + rng.gauss(0, 0.03), 2)
        stores = rng.randint(20, 90)
        sales = rng.choice([1000.0, 2000.0, 4000.0])
        row = feature(
            row_id,
            category=rng.choice(CATEGORIES),
            brand=rng.choice(BRANDS) if row_id % 3 == 0 else f"b{row_id}",
            department=rng.choice(["drinks", "drinks", "pantry", "Pantry"]),
            numstores=stores,
            is_private_label=int(rng.random() < 0.1),
            preperiod_sps=sales / stores,
            preperiod_sales=sales,
            item_count=rng.randint(1, 9),
            price_index=rng.uniform(0.5, 2),
            promo_share=promo_share,
            prior_growth=prior_growth,
            target_sales=round(sales * (1 + growth) ** 3),
            target_cagr_sales=growth,
        )
        if rng.random() < 0.15:
            field = rng.choice(TABLE_SCHEMAS["brand_features"].fields[1:])
            is_double = field.dataType.typeName() == "double"
            row[field.name] = rng.choice(NULL_AND_NON_FINITE) if is_double else None
        brands.append(brands[-1] | {"row_id": row_id} if row_id % 20 == 19 else row)
    return [
        *brands,
        brands[0] | {"row_id": size, "department": "alone", "category": "rare"},
    ]


def generate_messy_lines(seed: int = 0, baskets: int = 1500) -> list[dict]:
    """Generate purchase lines with voids, duplicates, late arrivals and nulls.

    The data is skewed: one household accounts for a third of the baskets.
    """
    rng = random.Random(seed)
    lines = []
    for basket in range(baskets):
        household = 2**62 + 1 if basket % 3 == 0 else rng.randint(-5, 60)
        week = rng.randrange(2 * len(QUARTERS))
        transaction_ts = START + timedelta(
            weeks=4 * week, hours=rng.choice([-1, 0, 0, 5, 30])
        )
        basket_fields = {
            "store": rng.choice([1, 1, 2, 2**60 + 1]),
            "week": week if basket % 50 else 999,
            "quarter": (
                QUARTERS[week // 2]
                if basket % 40
                else rng.choice(QUARTERS_WITH_INVALID)
            ),
            "converted_hshd_id": household + 3 if basket % 97 == 1 else household,
            "transaction_ts": transaction_ts,
        }
        for _ in range(rng.choice([1, 1, 2, 4]) if basket != 7 else 200):
            brand = BRANDS[
                (household % 3 * 4 + int(rng.expovariate(0.5))) % len(BRANDS)
            ]
            qty = rng.choice([1, 1, 1, 1, 2, 3, 0, -1])
            sale = make_purchase_line(
                household, basket if basket % 90 else 1, brand, qty=qty, **basket_fields
            )
            sale["category"] = rng.choices(CATEGORIES, [6, 3, 1, 1])[0]
            sale["net_spend_amt"] = Decimal(rng.choice(["0", "1.25", "3.0001"])) * (
                qty or -1
            )
            sale["loaded_ts"] = transaction_ts + timedelta(
                days=rng.choice([0, 0, 0, 200])
            )
            void = sale | {"item_qty": -qty, "net_spend_amt": -sale["net_spend_amt"]}
            void["loaded_ts"] += timedelta(days=rng.choice([0, 300]))
            if rng.random() < 0.1:
                sale[rng.choice(TABLE_SCHEMAS["purchase_lines"].names[:-1])] = None
            lines += rng.choices([[sale], [sale, sale], [sale, void]], [16, 1, 2])[0]
    return sorted(lines, key=lambda sale: sale["loaded_ts"])


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, small but dense enough for every plan to return rows."""
    rng = random.Random(seed)
    features = generate_cohort(240, seed)

    def sample_score() -> float | None:
        return (
            rng.choice(NULL_AND_NON_FINITE)
            if rng.random() < 0.08
            else round(rng.gauss(0, 1), 1)
        )

    amounts = [5e6, 2e7, -1.5, *NULL_AND_NON_FINITE]
    market = [(row["brand"], "club", rng.choice(amounts)) for row in features]
    market = market[12:] + [
        ("b1", None, 1e8),
        ("b2", None, 1e8 + 0.01),
        (" B4 ", "mass", 5.0),
    ]
    feed = [
        "brand,channel,amount",
        "A,club,5",
        '"C, Ltd.",,-0.25',
        '"D ""Gold""","",""',
        "",
        ",,",
    ]
    feed += [
        '"open,club,1',
        'A"B,club,1',
        '"A"B,club,1',
        "A,club",
        "A,club,1,2",
        '"",club,1',
    ]
    feed += [
        "A,club,1e3",
        "A,club,1.",
        "A,club, 1",
        "A,club,٣",
        "A,club,1\n",
        " ,\\,007",
    ]
    feed += ['"""",club,"1.5"', '"' + 'x""' * 20_000 + '",club,2']
    return {
        "purchase_lines": generate_messy_lines(seed),
        "fiscal_weeks": records(
            "fiscal_weeks",
            *(
                (
                    week,
                    quarter,
                    int(quarter[:4]),
                    week % 4,
                    START.date() + timedelta(weeks=week),
                )
                for week, quarter in enumerate(sorted(2 * QUARTERS))
            ),
        ),
        "category_universe": records(
            "category_universe",
            *(("soda", quarter) for quarter in [*QUARTERS[1:], QUARTERS[1], "2030Q1"]),
            *(("KIDS' CEREAL", None), ("", "2023Q1"), ("unsold", "2023Q1"), (None, "")),
        ),
        "brand_universe": records(
            "brand_universe",
            *(
                (brand, category, quarter)
                for category in [*CATEGORIES, None]
                for quarter in [*QUARTERS, "", None]
                for brand in rng.choices([*BRANDS, None], k=30)
            ),
        ),
        "brand_features": features,
        "brand_history": generate_cohort(300, seed + 1),
        "market_sales": records("market_sales", *market),
        "market_feed": records(
            "market_feed", *((n, "feed.csv", n, text) for n, text in enumerate(feed, 1))
        ),
        "brand_predictions": records(
            "brand_predictions", *((n, sample_score()) for n in range(8, 250))
        ),
        "prediction_runs": records(
            "prediction_runs",
            *(
                (
                    rng.randrange(250),
                    rng.choice(["m", "M", "it's"]),
                    sample_score(),
                    scored_ts,
                    loaded_ts,
                )
                for loaded_ts in (
                    START + timedelta(hours=hours) for hours in (-1, 0, 23, 24)
                )
                for scored_ts in rng.choices([START, START - timedelta(days=1)], k=300)
            ),
        ),
        "model_terms": records(
            "model_terms",
            (1, "banded", None, 5.0, 6.0, 0.5, 9.0),
            (2, "banded", "numstores", None, 30.0, 1.0, 0.1),
            (3, "banded", "numstores", 30.0, 60.0, 2.0, 0.2),
            (4, "banded", "numstores", 30.0, 60.0, 2.0, 0.2),
            (5, "banded", "prior_growth", 0.0, None, 0.25, 3.0),
            (6, "broken", "target_sales", None, None, 1.0, 1.0),
            (7, "broken", "NUMSTORES", None, None, 1.0, 1.0),
            (8, "broken", "numstores", -math.inf, None, 1.0, 1.0),
            (9, "broken", None, None, None, 1.0, math.nan),
        ),
    }
