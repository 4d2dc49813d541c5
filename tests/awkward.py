"""A small synthetic dataset of edge cases: nulls, ties, duplicates, dirty strings and boundary values."""

import random

from holdfast.schema import CATEGORICAL_FEATURES, TABLE_SCHEMAS, TEST_METRICS
from tests.support import make_customer, day, write_table

_CATEGORY_LEVELS = {
    "gender": ["Female", "Male", "female"],
    "senior_citizen": [0, 1],
    "dependents": ["No"],
    "streaming_tv": ["Yes", "No"],
    "streaming_movies": [None],
    "internet_service": ["DSL", "Fiber optic", "Fiber optic ", "No"],
    "contract": [
        "Month-to-month",
        "\tMonth-to-month ",
        "month-to-month",
        "One year",
        "Two year",
    ],
    "payment_method": [
        "Electronic check",
        "Electronic check ",
        "Prélèvement",
        'it\'s \\ "${odd}"',
        "",
        "📞",
        "～",
    ],
}
_YES_NO_VALUES = ["Yes", "Yes", "No", "No", " yes ", "no", "No ", "No internet service"]

_TREES = [
    {1: ("leaf", -0.25, 100)},
    {
        1: ("number", "tenure", 12.0, 100),
        2: ("text", "contract", "Month-to-month", 40),
        3: ("leaf", -0.75, 60),
        4: ("number", "tenure", 1.0, 25),
        5: ("leaf", 0.125, 15),
        8: ("leaf", 1.5, 5),
        9: ("leaf", 0.5, 20),
    },
    {
        1: ("text", "payment_method", 'it\'s \\ "${odd}"', 100),
        2: ("leaf", 0.875, 10),
        3: ("number", "total_charges", 300.5, 90),
        6: ("leaf", 0.125, 30),
        7: ("number", "senior_citizen", 0.5, 60),
        14: ("leaf", -0.25, 45),
        15: ("leaf", 0.375, 15),
    },
]

_OFFERS = [
    (
        "tenth_off",
        3,
        "A tenth off",
        "percentage_of_charges",
        0.1,
        3,
        0.0,
        0.15,
        ["medium", "high"],
        0,
        72,
    ),
    ("call", 1, "Advisor's call", "fixed", 0.0, 0, 15.0, 0.2, ["high"], 6, 24),
    (
        "visit",
        0,
        "Visita técnica",
        "fixed",
        0.0,
        0,
        15.0,
        0.2,
        ["high", "medium"],
        12,
        24,
    ),
    ("router", 2, "New router", "fixed", 0.0, 0, 900.0, 0.01, ["low"], 25, 72),
    ("note", 4, "Thank-you note", "fixed", 0.0, 0, 0.0, 0.001, ["low"], 0, 24),
    ("paused", 5, "Paused", "fixed", 0.0, 0, 5.0, 0.9, [], 0, 99),
]


def write_edge_case_tables(data_dir, seed: int = 7) -> str:
    rng = random.Random(seed)
    customer_ids = [
        f"{i:05d}-{rng.choice(['ABCDE', 'abcde', 'ÄBCDE'])}" for i in range(70)
    ]
    skewed_ids = [
        *customer_ids,
        *[customer_ids[0]] * 35,
        "99999-OTHER",
        f" {customer_ids[1]}",
    ]
    tables = {
        "subscribers": [
            _generate_customer(rng, customer_id) for customer_id in customer_ids
        ],
        "weekly_feed": _with_duplicates(
            rng, _generate_feed(rng, [*skewed_ids, None, None])
        ),
        "score_log": _with_duplicates(rng, _generate_score_log(rng, skewed_ids)),
        "api_requests": _with_duplicates(
            rng, _generate_requests(rng, [*skewed_ids, None, None, ""])
        ),
        "candidate_scores": _generate_candidate_scores(rng, customer_ids),
        "benchmark_runs": _with_duplicates(rng, _generate_runs(rng)),
        "retention_policies": [
            dict(zip(TABLE_SCHEMAS["retention_policies"], offer)) for offer in _OFFERS
        ],
        "model_registry": [
            {
                "model_version": version,
                "stage": stage,
                "run_id": "lone_run",
                "registered_at": day(0),
            }
            for version, stage in ((1, "Archived"), (3, "Staging"), (4, "None"))
        ],
        "model_trees": make_tree_rows(3, _TREES) + make_tree_rows(4, _TREES[:1]),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows[::2])
        write_table(data_dir, name, rows[1::2])
    return str(data_dir)


def make_tree_rows(version: int, trees: list[dict]) -> list[dict]:
    rows = []
    for tree_no, tree in enumerate(trees):
        for node_no, (node_kind, *values, cover) in tree.items():
            fields = {
                "leaf": ["leaf_value"],
                "number": ["feature", "threshold"],
                "text": ["feature", "match_text"],
            }[node_kind]
            defaults = {
                "feature": "",
                "threshold": 0.0,
                "match_text": "",
                "leaf_value": 0.0,
            }
            node_key = {
                "model_version": version,
                "tree_no": tree_no,
                "node_no": node_no,
            }
            rows.append(
                {
                    **node_key,
                    "node_kind": node_kind,
                    "cover": cover,
                    **defaults,
                    **dict(zip(fields, values)),
                }
            )
    return rows


def _generate_customer(rng, customer_id) -> dict:
    return make_customer(
        customer_id,
        **{
            name: rng.choice([*_CATEGORY_LEVELS.get(name, _YES_NO_VALUES) * 3, None])
            for name in CATEGORICAL_FEATURES
        },
        tenure=rng.choice([None, 0, 0, 1, 6, 12, 12, 24, 24, 24, 24, 72, 90]),
        monthly_charges=rng.choice(
            [
                None,
                0.0,
                20.05,
                20.15,
                70.0,
                70.0,
                100.1,
                1001.0,
                rng.randrange(12000) / 100,
            ]
        ),
        total_charges=rng.choice(
            [
                None,
                " ",
                "NaN",
                "1e3",
                "1,204.50",
                "12.",
                "\t5",
                "7\n",
                " 300.5 ",
                "-3.10",
                "-0",
                "950",
            ]
        ),
        churn=rng.choice(["Yes", "Yes", "Yes", "No", "No", "yes", "", None]),
    )


def _with_duplicates(rng, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 3)


def _generate_feed(rng, customer_ids) -> list[dict]:
    rows = []
    for record_id in range(90):
        observed_day = rng.choice([0, 3, 6.99999, 7, 7, 15])
        timestamps = {
            "observed_at": day(observed_day),
            "received_at": day(observed_day + rng.choice([0, 0, 9])),
        }
        rows.append(
            {
                "record_id": record_id,
                **timestamps,
                **_generate_customer(rng, rng.choice(customer_ids)),
            }
        )
    return [
        *rows,
        {
            "record_id": 90,
            "observed_at": day(30),
            "received_at": day(30),
            "customer_id": customer_ids[2],
        },
    ]


def _generate_score_log(rng, customer_ids) -> list[dict]:
    return [
        {
            "score_id": score_id,
            "customer_id": rng.choice(customer_ids),
            "model_version": rng.choice([1, 2]),
            "scored_at": day(rng.choice([0, 6.99999, 7, 20])),
            "prediction": rng.choice(
                [
                    None,
                    0.0,
                    0.3,
                    0.5,
                    0.6,
                    1.0,
                    round(rng.random(), 4),
                    round(rng.random(), 4),
                ]
            ),
        }
        for score_id in range(220)
    ]


def _generate_requests(rng, customer_ids) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "customer_id": rng.choice(customer_ids),
            "endpoint": rng.choice(
                ["/predict", "/predict", "/policy", "/policy", "/Predict", None]
            ),
            "budget": rng.choice(
                [None, None, "0", " 300 ", "2500.50", "-200", "", "4,000", "1e3"]
            ),
            "requested_at": day(rng.randrange(40)),
            "logged_at": day(40),
        }
        for request_id in range(250)
    ]


def _generate_candidate_scores(rng, customer_ids) -> list[dict]:
    runs = [("dummy", 0), ("forest", 0), ("boosted", 0), ("boosted", 1)]
    rows = []
    for customer_id in customer_ids:
        base_row = {
            "customer_id": customer_id,
            "data_split": rng.choice(["oof", "test"]),
            "y_true": rng.randrange(2),
        }
        single_class_runs = (
            [("boosted", 2 + base_row["y_true"])]
            if base_row["data_split"] == "test"
            else []
        )
        for model_name, repeat_no in runs + single_class_runs:
            score = rng.choice(
                [None, 0.0, 0.05, 0.07, 0.29, 0.35, 0.5, 0.57, 0.95, 1.0, rng.random()]
            )
            rows.append(
                {
                    **base_row,
                    "model_name": model_name,
                    "repeat_no": repeat_no,
                    "y_proba": score,
                }
            )
    return rows


def _generate_runs(rng) -> list[dict]:
    rows = [
        {
            "run_id": f"{rng.getrandbits(64):016x}",
            "experiment_id": rng.choice([1, 1, 3]),
            "repeat_no": rng.randrange(8),
            "feature_set": rng.choice(["all", "mi"]),
            "model_name": rng.choice(["forest", "Boosted", "net", "Dummy_Prior"]),
            "n_features": 54,
            **{
                metric: rng.choice([None, 0.8101, 0.8102, 0.8103, 0.8105])
                for metric in TEST_METRICS
            },
        }
        for _ in range(200)
    ]
    single_run_fields = {"repeat_no": 0, "feature_set": "all", "test_roc_auc": 0.7}
    return [
        *rows,
        {
            **single_run_fields,
            "run_id": "lone_run",
            "experiment_id": 2,
            "model_name": "forest",
        },
        {
            **single_run_fields,
            "run_id": "baseline_run",
            "experiment_id": 4,
            "model_name": "dummy",
        },
    ]
