"""Test reports against hand-computed results on small inputs, including ties and missing data."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.comparison import rows
from tests.samples import (
    START,
    feature,
    make_purchase_line,
    records,
    make_basket_lines,
    make_soda_lines,
    write_tables,
)
from tillmark.columns import MODEL_INPUTS
from tillmark.plans.catalog import discover_plans

Q1, Q2, Q3, Q4, Q5 = QUARTERS = ("2023Q1", "2023Q2", "2023Q3", "2023Q4", "2025Q1")
CALENDAR = records(
    "fiscal_weeks",
    *((week, quarter, 2023, week) for week, quarter in enumerate(QUARTERS[:4], 1)),
    *((5, Q5, 2025, 1), (6, Q5, 2025, 2)),
)

# Maps each report name to its input tables and its expected rows in sorted order.
EXAMPLES: dict[str, tuple[dict, list[tuple]]] = {}


def register_examples(tables: dict, **expected: list[tuple]) -> None:
    EXAMPLES.update({name: (tables, result) for name, result in expected.items()})


def make_market_tables(brands: list[dict], *predictions: float) -> dict:
    scores = records("brand_predictions", *enumerate(predictions, 1))
    return {
        "brand_features": brands,
        "market_sales": brands,
        "brand_predictions": scores,
    }


def make_purchase_histories(*histories: str) -> list[dict]:
    """Build purchase lines from one history per household, such as ``"A B||A"``.

    Quarters are separated by ``|``, and each uses the ``make_basket_lines`` format.
    """
    return [
        line | {"transaction_fid": 10 * line["transaction_fid"] + week}
        for week, quarter in enumerate(QUARTERS, 1)
        for line in make_basket_lines(
            *((history + "||||").split("|")[week - 1] for history in histories),
            week=week,
            quarter=quarter,
        )
    ]


# Gain and growth both have z-scores -1.5, -0.5, 0, 0.5 and 1.5, so rows 4 and 5 are the winners.
# Rows 2 and 4 have the same prediction, and the tie is broken in favor of brand b2.
FIVE_BRANDS = [
    feature(
        row_id,
        department=department,
        preperiod_sales=pre_sales,
        target_sales=target_sales,
        target_cagr_sales=cagr,
    )
    for row_id, department, pre_sales, target_sales, cagr in [
        (1, "alone", 260, 230, -0.3),
        (2, "drinks", 200, 190, -0.1),
        (3, "drinks", 200, 200, math.nan),
        (4, "drinks", 200, 210, 0.1),
        (5, None, 140, 170, 0.3),
    ]
]
SCORING_RUNS = [
    (5, "m", 0.1, 0),
    (5, "m", 0.9, 1),
    (5, "m", 0.3, 1),
    (5, "m", math.nan, 2),
]
SCORING_RUNS += [
    (4, "m", 0.7, 0),
    (2, "m", 0.7, 0),
    (4, "flat", 1, 0),
    (5, "flat", 1, 0),
]
register_examples(
    make_market_tables(FIVE_BRANDS, 0.1, 0.7, 0.2, 0.7, 0.9)
    | {
        "prediction_runs": records(
            "prediction_runs",
            *((*run, START + timedelta(day), START) for *run, day in SCORING_RUNS),
        ),
        "purchase_lines": [
            make_purchase_line(1, 1, "b5"),
            make_purchase_line(1, 2, "b5"),
            make_purchase_line(2, 3, "b5"),
            make_purchase_line(2, 4, "b4", spend=3),
        ],
    },
    quintile_profile=[
        (1, 1, 1.5, 0.3, 30, 170),
        (3, 2, 0, 0, 0, 200),
        (4, 1, 0, 0, 0, 200),
        (5, 1, -1.5, -0.3, -30, 230),
    ],
    misclassification_profile=[
        ("FN", 1, 0.5, 0.1, 10, 210, 0.7, 200, 30),
        ("FP", 1, -0.5, -0.1, -10, 190, 0.7, 200, 30),
        ("TN", 2, -0.75, -0.15, -15, 215, 0.15, 230, 30),
        ("TP", 1, 1.5, 0.3, 30, 170, 0.9, 140, 30),
    ],
    winner_cutoff_sweep=[
        (percent, *metrics)
        for start_percent, metrics in [
            (1, (1, 1, 0.9, 1, 0.5, 2.5)),
            (21, (2, 1, 0.7, 0.5, 0.5, 1.25)),
            (41, (3, 2, 0.7, 2 / 3, 1, 5 / 3)),
            (61, (4, 2, 0.2, 0.5, 1, 1.25)),
            (81, (5, 2, 0.1, 0.4, 1, 1)),
        ]
        for percent in range(start_percent, start_percent + 20)
    ],
    winner_profile=[("Top25Pctl", 2, 2, 1, 0.2, 20, 190)],
    department_backtest=[("drinks", 3, 2, 1, 1, 1, 0, 0.5, 0.5, 1 / 3)],
    model_comparison=[
        ("flat", 2, 2, 1, None, None),
        ("m", 3, 1, 0.5, 0.75, 3 / math.sqrt(12)),
    ],
    standardized_growth=[
        (1, math.sqrt(2.5), 1.5, -1.5, -1.5),
        (2, 0, -0.5, -0.5, -0.5),
        (3, 0, 0, 0, 0),
        (4, 0, 0.5, 0.5, 0.5),
        (5, -math.sqrt(2.5), -1.5, 1.5, 1.5),
    ],
    sales_weighted_ranking=[
        (1, 0.6, 1, 1, 4),
        (2, -0.5, 4, 0, 0),
        (3, 0, 3, 0, 0),
        (4, 0.5, 2, 1, 0),
        (5, -0.6, 5, 0, -4),
    ],
    loyalty_by_growth_quintile=[
        (1, 1, 1, 0.5, 2 / 3, 0.5, 0.75),
        (2, 1, 1, 0, 1, 0.75, 0.5),
        *((quintile, 1, 0, None, None, None, None) for quintile in (3, 4, 5)),
    ],
)

register_examples(
    {
        "brand_features": [
            feature(1, preperiod_sps=math.nan, numstores=0),
            feature(2, numstores=25),
            feature(3, is_private_label=None),
            feature(4, brand=" B7"),
            feature(5, brand=None),
            *map(feature, (6, 7, 8)),
        ],
        "market_sales": records(
            "market_sales",
            *[("b6", "club", 5e7 + 1)] * 2,
            ("b7", "club", None),
            ("b8", "club", 1e8),
        ),
        "brand_predictions": records(
            "brand_predictions", (7, math.inf), (8, 0), (9, 1)
        ),
    },
    eligibility_audit=[
        *(
            (1, "no_sales"),
            (2, "few_stores"),
            (3, "private_label"),
            (4, "name_mismatch"),
        ),
        *((5, "no_market_row"), (6, "too_large"), (7, "no_prediction"), (8, "scored")),
        (9, "orphan_prediction"),
    ],
)

# The baseline is uniform over ten bins. Half the current rows are in the first bin, half are null.
SHIFT = (
    0.4 * math.log(5)
    + 9 * (0.0001 - 0.1) * math.log(0.001)
    + (0.5 - 0.0001) * math.log(5000)
)
register_examples(
    {
        "brand_history": [feature(row_id, numstores=row_id) for row_id in range(1, 11)],
        "brand_features": [feature(1, numstores=1), feature(2, numstores=None)],
    },
    feature_drift=[
        (name, SHIFT, 0, 1) if name == "numstores" else (name, 0, 0, 0)
        for name in sorted(MODEL_INPUTS)
    ],
)

register_examples(
    {
        "brand_features": [
            feature(1, numstores=29),
            feature(2, numstores=30),
            feature(3, numstores=None),
        ],
        "model_terms": records(
            "model_terms",
            (1, "banded", None, 5, 6, 0.5, 9),
            (2, "banded", "numstores", None, 30, 1, 0.1),
            *[(3, "banded", "numstores", 30, None, 2, 0.2)] * 2,
            (4, "broken", "target_sales", None, None, 1, 1),
            (5, "broken", None, None, None, 1, math.nan),
        ),
    },
    model_batch_scoring=[
        *((1, "banded", 4.4), (1, "broken", 0), (2, "banded", 16.5), (2, "broken", 0)),
        *((3, "banded", 1.5), (3, "broken", 0)),
    ],
)

register_examples(
    make_market_tables(
        [feature(row_id, brand=brand) for row_id, brand in enumerate("BAAC", 1)],
        0.5,
        0.5,
        0.5,
        9,
    )
    | {
        "purchase_lines": [
            *make_basket_lines("A A", "Z", quarter=Q2),
            make_purchase_line(3, 1, "B", store=None, quarter=Q2),
            make_purchase_line(3, 2, "C"),
        ]
    },
    growth_shortlist=[
        ("soda", 1, "A", 2, 0.5, 1, 1, 0.5),
        ("soda", 2, "B", 1, 0.5, 1, 0, None),
    ],
)

# Weeks 5 and 6 are the same fiscal weeks as 1 and 2, two years later.
register_examples(
    {
        "fiscal_weeks": CALENDAR,
        "purchase_lines": [
            *(
                make_purchase_line(1, 1, "A", spend=4),
                make_purchase_line(None, 2, "A", spend=6, store=2),
            ),
            *(
                make_purchase_line(1, 3, "A", week=5, spend=40),
                make_purchase_line(1, 4, "A", week=2, spend=100),
            ),
            make_purchase_line(1, 5, "A", week=6, spend=-1, qty=-1),
            *(
                make_purchase_line(1, 6, "B", store=None, spend=None),
                make_purchase_line(1, 7, "B", week=5),
                make_purchase_line(1, 8, "C"),
            ),
        ],
    },
    same_weeks_growth=[
        ("soda", "A", 1, 2, 10, 40, 5, 1),
        ("soda", "B", 1, 0, 0, 1, None, None),
    ],
    same_store_growth=[
        ("soda", "A", 1, 0, 1, 104, 39, 0, 6, 0.375),
        ("soda", "B", 0, 1, 0, 0, 0, 1, 0, None),
        ("soda", "C", 0, 0, 1, 0, 0, 0, 1, None),
    ],
)

register_examples(
    {
        "fiscal_weeks": CALENDAR,
        "purchase_lines": make_purchase_histories(
            "A A|A A||A|A A", "A A|B B", "A B|B B"
        ),
    },
    favorite_switching=[
        ("soda", Q2, "A", "A", 1, 1 / 3),
        ("soda", Q2, "A", "B", 2, 2 / 3),
    ],
    brand_share_projection=[
        ("soda", "A", 1 / 3, 3**-9),
        ("soda", "B", 2 / 3, 1 - 3**-9),
    ],
    yearly_repeat_buyers=[
        ("soda", "A", 2023, 8, 3, 2, 1, 2 / 3),
        ("soda", "A", 2025, 2, 1, 1, 0, 1),
        ("soda", "B", 2023, 5, 2, 2, 1, 1),
    ],
    repeat_rate_trend=[
        ("soda", "A", Q1, 2 / 3, None, None, 2 / 3, 1),
        ("soda", "A", Q2, 1, 2 / 3, None, 3 / 4, 2),
        ("soda", "A", Q4, 0, None, None, 3 / 5, 3),
        ("soda", "A", Q5, 1, 0, 2 / 3, 2 / 3, 3),
        ("soda", "B", Q1, 0, None, None, 0, 1),
        ("soda", "B", Q2, 1, 0, None, 2 / 3, 2),
    ],
    buyer_flow=[
        ("soda", "A", Q1, 3, 0, 0, 0, 0),
        ("soda", "A", Q2, 0, 1, 0, 2, 2),
        ("soda", "A", Q3, 0, 0, 0, 1, 0),
        ("soda", "A", Q4, 0, 0, 1, 0, 0),
        ("soda", "A", Q5, 0, 1, 0, 0, 0),
        ("soda", "B", Q1, 1, 0, 0, 0, 0),
        ("soda", "B", Q2, 1, 1, 0, 0, 0),
        ("soda", "B", Q3, 0, 0, 0, 2, 0),
    ],
    trial_repeat_cohorts=[
        (
            "soda",
            brand,
            trial_quarter,
            quarters_since,
            active_counts[0],
            count,
            count / active_counts[0],
        )
        for brand, trial_quarter, active_counts in [
            ("A", Q1, [3, 1, 0, 1, 1]),
            ("B", Q1, [1, 1, 0, 0, 0]),
            ("B", Q2, [1, 0, 0, 0]),
        ]
        for quarters_since, count in enumerate(active_counts)
    ],
)

register_examples(
    {"purchase_lines": make_soda_lines()},
    buyer_rollup=[
        (category, brand, quarter, households, spend, units, households / 6)
        for category, brand, households, spend, units in [
            (None, None, 6, 65, 17),
            ("chips", None, 1, 2, 1),
            ("chips", "Z", 1, 2, 1),
            ("soda", None, 5, 63, 16),
            ("soda", "A", 4, 38, 9),
            ("soda", "B", 4, 25, 7),
        ]
        for quarter in (None, Q1)
    ],
    weighted_distribution=[
        ("chips", "Z", Q1, 1, 1, 2, 1, 12 / 65),
        ("soda", "A", Q1, 2, 3, 19, 3, 44 / 65),
        ("soda", "B", Q1, 1, 2, 25, 3.5, 31 / 65),
    ],
)

register_examples(
    {
        "purchase_lines": [
            *(make_purchase_line(n, n, "A", converted_hshd_id=2) for n in (1, 3)),
            make_purchase_line(4, 4, "A"),
        ]
    },
    family_repeat_rate=[("soda", "A", Q1, 2, 1, 0, 0.5)],
)

# Of the twelve households in scope, five buy A, five B and four C. On average, 5/9 of a pair's
# buyers use separate baskets, so the expected counts are 125/108 for A and B, and 25/27 for A
# and C. The observed count is 2 for both pairs.
AB = (2 - 125 / 108) ** 2 / (125 / 108)
AC = (2 - 25 / 27) ** 2 / (25 / 27)
WITH_A, WITH_C = 4 / 675, 1156 / 540
register_examples(
    {
        "fiscal_weeks": CALENDAR,
        "category_universe": records(
            "category_universe", *[("soda", Q1)] * 2, ("tea", None)
        ),
        "brand_universe": [make_purchase_line(0, 0, brand) for brand in "ABCDD"],
        "brand_features": [
            feature(row_id, brand=brand, is_private_label=1)
            for row_id, brand in enumerate("bC")
        ],
        "purchase_lines": [
            *make_basket_lines(
                "A B", "A B", "AB", "A C", "A C", "BC", "BC", *"DDDDD", "E E", "E F"
            ),
            *make_basket_lines("BBD", "A", quarter=Q2),
        ],
    },
    slice_grid_coverage=[("soda", Q1, 1, 6, 4, 12), ("tea", Q1, 0, 0, 0, 0)],
    complement_scores=[
        ("soda", Q1, "A", "B", 1, 1.08, WITH_A, 1),
        ("soda", Q1, "B", "A", 1, 1.08, WITH_A, WITH_A / (WITH_A + WITH_C)),
        ("soda", Q1, "B", "C", 2, 2.7, WITH_C, WITH_C / (WITH_A + WITH_C)),
        ("soda", Q1, "C", "B", 2, 2.7, WITH_C, 1),
    ],
    top_substitutes=[
        ("soda", Q1, "A", 1, "C", AC, AC / (AB + AC), AC / (AB + AC)),
        ("soda", Q1, "A", 2, "B", AB, AB / (AB + AC), 1),
        ("soda", Q1, "B", 1, "A", AB, 1, 1),
        ("soda", Q1, "C", 1, "A", AC, 1, 1),
    ],
    substitution_groups=[("soda", Q1, brand, "A", 3) for brand in "ABC"],
    delisting_impact=[
        ("soda", "A", Q1, 4, 0, 4, 0, 1),
        ("soda", "B", Q1, 2, 0, 2, 0, 2),
        ("soda", "C", Q1, 2, 0, 2, 0, 3),
        ("soda", "E", Q1, 3, 2, 0, 1, 5),
        ("soda", "F", Q1, 1, 0, 0, 1, 4),
    ],
    private_label_pressure=[
        ("soda", Q1, "A", 2, 1, AC / (AB + AC)),
        ("soda", Q1, "B", 1, 0, 0),
    ],
    substitution_backtest=[
        ("soda", Q1, "A", 4, 4, 1, 0.5, 0.5, 2 / 3, 0),
        ("soda", Q1, "B", 4, 4, 0, 0, None, 1 / 2, 0),
        ("soda", Q1, "C", 4, 4, 0, 0, None, 1 / 4, 1),
    ],
)

register_examples(
    {
        "purchase_lines": make_basket_lines("AA", "A", "A", "B")
        + make_basket_lines("Z", "Z", "", "Z", category="chips")
    },
    cross_category_complements=[("chips", "Z", "soda", "A", 2, 3, 3, 8 / 9)],
)

register_examples(
    {
        "fiscal_weeks": CALENDAR[:2],
        "purchase_lines": [
            *make_purchase_histories("AAAAAAAAAA|AAAABB", "|BBBBB", "AAA", "B|BBB|A"),
            make_purchase_line(5, 1, "A", spend=-1, quarter=Q2),
        ],
    },
    source_of_volume=[
        ("soda", "A", Q2, 13, 4, 0, 2, 0, 3, 0, 4),
        ("soda", "B", Q2, 1, 10, 2, 0, 5, 0, 2, 0),
    ],
)

register_examples(
    {
        "purchase_lines": [
            *make_basket_lines("Z", "Z", category="chips"),
            *make_basket_lines("AA BB", store=2),
            *make_basket_lines("A", store=3),
            make_purchase_line(2, 1, "B", store=2, spend=None),
            make_purchase_line(2, 2, "C", store=None),
        ]
    },
    distribution_gaps=[
        (1, "soda", Q1, 1, "B", 2, 2, 2, 1),
        (1, "soda", Q1, 2, "A", 2, 1, 3, 0.5),
        (2, "chips", Q1, 1, "Z", 2, 2, 2, 1),
        (3, "chips", Q1, 1, "Z", 1, 1, 1, 1),
        (3, "soda", Q1, 1, "B", 1, 1, 2, 1),
    ],
)

# Households 4 and 6 have only one transaction each, and household 5 returns its purchase of B.
register_examples(
    {"purchase_lines": make_soda_lines()},
    brand_exclusivity=[("soda", "A", Q1, 4, 2, 0.5), ("soda", "B", Q1, 2, 0, 0)],
    favorite_share=[("soda", "A", Q1, 34, 38, 34 / 38), ("soda", "B", Q1, 18, 18, 1)],
    share_of_requirements=[
        ("soda", "A", Q1, 38 / 56, 9 / 14),
        ("soda", "B", Q1, 18 / 28, 5 / 8),
    ],
)

register_examples(
    {
        "purchase_lines": make_basket_lines("AB AB", "A B C", "C", "AX", "X"),
        "brand_universe": make_basket_lines("ABC"),
    },
    buyer_counts=[
        ("soda", Q1, "A", 3, 4),
        ("soda", Q1, "B", 2, 4),
        ("soda", Q1, "C", 2, 4),
    ],
    cross_purchase_pairs=[
        ("soda", Q1, *pair, households)
        for pair, households in {
            "AB": 2,
            "AC": 1,
            "BA": 2,
            "BC": 1,
            "CA": 1,
            "CB": 1,
        }.items()
    ],
    same_basket_pairs=[("soda", Q1, "A", "B", 1), ("soda", Q1, "B", "A", 1)],
)

# Covers a chain, a cycle, an ID that appears only as a conversion target, and an unconverted ID.
CONVERSIONS = [(5, 3), (3, 9), (7, 8), (8, 7), (None, 4), (1, None)]
register_examples(
    {
        "purchase_lines": [
            make_purchase_line(old_id, 1, "A", converted_hshd_id=new_id)
            for old_id, new_id in CONVERSIONS
        ]
    },
    household_identity_groups=[
        (1, 1, 1),
        (3, 3, 3),
        (4, 4, 1),
        (5, 3, 3),
        (7, 7, 2),
        (8, 7, 2),
        (9, 3, 3),
    ],
)


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Run the selected reports concurrently, since on small data a plan mostly waits for Spark."""
    root = tmp_path_factory.mktemp("examples")

    def run_report(name):
        return rows(
            discover_plans()[name](
                spark, write_tables(root / name, **EXAMPLES[name][0])
            )
        )

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_report, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_expected_rows(runs, name):
    actual = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in runs[name].result()
    ]
    assert actual == [pytest.approx(row, abs=1e-9) for row in EXAMPLES[name][1]]
