"""Generate small raw tables full of edge cases: ties, boundary values, duplicates, nulls and malformed strings.

All data is synthetic, and much of it is deliberately corrupted.
"""

import json
import random
from datetime import timedelta

from tests.support.rows import (
    parse_utc,
    make_deal_row,
    make_log_row,
    make_product_row,
    make_response_row,
)

# A small pool of timestamps makes ties common. Most fall on or near a reporting period boundary.
_TIMESTAMPS = [
    "2023-12-31T23:59:59.999999Z",
    "2024-02-01",
    "2024-02-29 12:00:00",
    "2024-12-01T05:29:59+05:30",
    "2025-03-09T10:30:00Z",
    "2025-07-01T00:00:00Z",
    " 2025-09-30T16:00:00-08:00 ",
    "2025-10-01T00:00:00.000001",
    "2025-12-15T08:00:00.5Z",
    "2026-01-01T00:00:00Z",
    "2026-01-02T00:00:00Z",
    "2026-02-15T00:00:00Z",
    "2026-03-10T23:00:00-08:00",
    "2026-04-01T00:00:00Z",
    "2026-04-24T00:00:00Z",
    "2026-04-29T12:00:00Z",
]
# Sentinel values other systems use for 'unknown' and 'never', plus a date skipped by the Gregorian cutover.
_EXTREME_TIMESTAMPS = [
    "0001-01-01T00:00:00Z",
    "1899-12-30 00:00:00",
    "1970-01-01",
    "9999-12-31T23:59:59Z",
    "1582-10-10",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "10:00",
    "2024",
    "2025-02-30",
    "1700000000000",
    "2025-01-01T25:00:00",
    "2025-01-01\n",
]
_AMOUNTS = """
    0 0.00 -12.5 4999.999999999 5000 2e4 50000 1000.01 0.0000000005 123456789012.123456789 .5 NaN $5 1e40
""".split()
_PRICES = [
    None,
    0.0,
    -5.0,
    5e-10,
    1.005,
    99.9999999995,
    100.0,
    100.0,
    1e30,
    float("nan"),
    float("inf"),
]
_CATEGORIES = [None, "", " ", "Toys", "\ttoys\xa0", "ПОСУДА\n", "посуда", "a  b"]
_PROBABILITIES = [
    None,
    "0",
    "0.5",
    "0.12345678",
    "1",
    "1.000000001",
    "-0.1",
    "0.3333333333333333333333",
    "n/a",
]
_FLAGS = ["false"] * 7 + ["true", "true", "TRUE", " true", "yes", "", None]
_COUNTS = [None, "0", " 3 ", "+7", "3.0", "99999999999999999999"]
_NAMES = [
    "Roof job",
    "ROOF  job ",
    "\troof\njob",
    "Größe",
    "GRÖßE",
    "",
    " ",
    None,
    "😀",
    "～",
]
_PROPERTIES = [
    '{"a":1,"a":"x","b.c":null}',
    '{"\\u0061":[1],"B":{"x":1,"x":2},"":true}',
    '{"a":"{\\"x\\":1}","b":1.5e3,"c":"true"}',
    '{"a":1} trailing',
    "{'a':1}",
    '[{"a":1}]',
    '{"a":',
    "{}",
    None,
]
STAGES = [
    ("talk", "direct", 1, False),
    ("offer", "direct", 2, False),
    ("demo", "direct", 2, False),
    ("terms", "direct", 4, False),
    ("won", "direct", 5, True),
    ("lead", "partner", 1, False),
    ("unused", "partner", 2, False),
]


def _random_id_array(rng: random.Random, num_ids: int) -> str | None:
    first_id = rng.randrange(num_ids)
    second_id = rng.randrange(num_ids)
    invalid_arrays = [
        None,
        "[]",
        '[""]',
        f'["{first_id}',
        f'["{first_id}"]]',
        f'{{"id":"{first_id}"}}',
        f'[["{first_id}"]]',
        "[true,1.5]",
    ]
    valid_arrays = [
        f'["{first_id}"]',
        f'[{first_id},"{first_id}","{second_id}"]',
        f'[null, "{first_id}"]',
        f'[{{"id":1}},\n"{first_id}"]',
    ]
    return rng.choice([*invalid_arrays, *valid_arrays, '["null","[1]"]'])


def _random_deal_row(rng: random.Random) -> dict:
    def random_timestamp() -> str | None:
        return rng.choice(
            _TIMESTAMPS * 4 + _INVALID_TIMESTAMPS * 2 + _EXTREME_TIMESTAMPS
        )

    deal_id = rng.choices(
        ["runaway", None, "", "7 ", str(rng.randrange(120))], [33, 2, 1, 1, 63]
    )[0]
    timestamp_columns = "created_at updated_at hs_last_modified_at close_at notes_last_contacted_at".split()
    amount_columns = "amount amount_in_home_currency closed_amount closed_amount_in_home_currency".split()
    flag_columns = (
        "is_archived is_closed is_closed_won is_closed_lost is_stalled".split()
    )
    label_columns = "deal_source deal_type project_type analytics_source analytics_latest_source hubspot_team_id".split()
    return make_deal_row(
        deal_id,
        random_timestamp(),
        airbyte_raw_id=f"{rng.getrandbits(48):012x}",
        airbyte_generation_id=rng.choice(["-1", "1", "2", "3", "9", "many", None]),
        pipeline_id=rng.choice(["direct"] * 5 + ["partner", "", None]),
        deal_stage_id=rng.choice(
            [stage[0] for stage in STAGES[:-1]] + ["retired", None]
        ),
        deal_name=rng.choice(_NAMES),
        company_name=rng.choice(
            ["Acme Works", "acme works, ltd.", "Acme Wroks", "Bolt", "", None]
        ),
        primary_company_id=rng.choice([None, None, "", "1", str(rng.randrange(60))]),
        company_ids_json=_random_id_array(rng, 60),
        contact_ids_json=_random_id_array(rng, 40),
        line_items_json=_random_id_array(rng, 5),
        properties_json=rng.choice(_PROPERTIES),
        hubspot_owner_id=rng.choice([None, "1", "1", str(rng.randrange(30))]),
        deal_stage_probability=rng.choice(_PROBABILITIES),
        num_associated_contacts=rng.choice(_COUNTS),
        **{name: random_timestamp() for name in timestamp_columns},
        **{name: rng.choice(_AMOUNTS + [None] * 5) for name in amount_columns},
        **{name: rng.choice(_FLAGS) for name in flag_columns},
        **{name: rng.choice(["Web", "web", "", None]) for name in label_columns},
    )


def _random_product_row(rng: random.Random) -> dict:
    return make_product_row(
        rng.choices([1, None, rng.randrange(80)], [33, 3, 64])[0],
        f"2026-{rng.choice([1, 3, 4]):02d}-{rng.choice([1, 2, 3, 4, 6, 14, 15, 24]):02d}",
        title=rng.choice(["Kettle", "kettle", "😀", "～", "", None]),
        price=rng.choice(_PRICES),
        description=rng.choice([None, "Boils water. " * 50]),
        category=rng.choice([*_CATEGORIES, f"c{rng.randrange(20)}"]),
        rating_rate=rng.choice([None, 3.9999999995, 3.9, 4.0, 4.5, float("nan")]),
        rating_count=rng.choice([None, 2.5, -2.5, 0.4999999999999, 7.0, 1e19]),
    )


def _random_response_row(rng: random.Random) -> dict:
    def random_api_product() -> dict:
        fields = {
            "id": rng.choice(
                [rng.randrange(100), str(rng.randrange(100)), 1.5, 2**70, None]
            ),
            "title": rng.choice(['Say "hi"\n', "é", 7, True, {"en": ["x"]}, None]),
            "price": rng.choice([100, 1.005, "12.50", "on request", "NaN", [1], None]),
            "category": rng.choice(["Toys", " toys", "", None]),
            "image": "image.jpg",
            "thumbnail": "thumbnail.jpg",
            "rating": rng.choice(
                [
                    {"rate": 4, "count": "9"},
                    {"rate": "x"},
                    4.5,
                    '{"rate":1}',
                    [{"rate": 2}],
                    None,
                ]
            ),
            "stock": rng.choice([3, "", None]),
            "Price": 1,
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    rank = rng.choice([1, 1, 2, 3])
    products = [random_api_product() for _ in range(rng.randrange(5))]
    valid_body = json.dumps(
        products if rank == 1 else {"total": 1, "products": products},
        indent=rng.choice([None, 1]),
    )
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        "<html>",
        valid_body[:-1],
        valid_body + valid_body,
        valid_body + ",1",
        "[{'id':1}]",
        "[{},7]",
    ]
    invalid_bodies += [
        "[null]",
        '["{}"]',
        "[[]]",
        "{}",
        '{"Products":7}',
        '{"products":null}',
        '{"products":{}}',
    ]
    invalid_bodies += [
        '{"products":[7],"more":[]}',
        '{"products":""}',
        '[{"products":[]}]',
    ]
    return make_response_row(
        rng.choices(["stuck", f"run-{rng.randrange(50)}"], [1, 2])[0],
        rng.choice([valid_body, rng.choice(invalid_bodies)]),
        rank,
        rng.choice(["2026-03-03", "2026-04-15", "2026-04-24", "2026-04-28T10:00:00.5"]),
        response_id=rng.getrandbits(40) - 2**39,
        http_status=rng.choice([200] * 8 + [399, 400, None]),
        **({"payload_shape": "List"} if rng.random() < 0.03 else {}),
    )


def _random_log_rows(rng: random.Random, run_no: int) -> list[dict]:
    started_at = parse_utc("2026-01-20") + timedelta(hours=12 * rng.randrange(120))
    return [
        make_log_row(
            f"run-{run_no}",
            status,
            (
                started_at
                + timedelta(seconds=rng.choice([0, 0, 1.9, -1.9, rng.randrange(90)]))
            ).isoformat(),
            started_at=started_at,
            target_table=rng.choice(["shop_a", "shop_a", "shop_b", "shop_c"]),
            rows_loaded=rng.randrange(4),
            error_message=rng.choice([None, f"Made-up trace\nof run {run_no}"]),
        )
        for status in rng.choice(
            [["success"], ["failed"], ["failed"], ["success", "failed"], ["Success"]]
        )
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five raw tables, skewed so that one key holds about a third of each table."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    deals = [_random_deal_row(rng) for _ in range(600)]
    reextracted_deals = [
        {
            **row,
            "_airbyte_raw_id": f"again-{index}",
            "_airbyte_extracted_at": rng.choice(_TIMESTAMPS + _INVALID_TIMESTAMPS),
        }
        for index, row in enumerate(rng.choices(deals, k=150))
    ]
    stage_columns = ["deal_stage_id", "pipeline_id", "display_order", "is_closing"]
    return {
        "raw_deals": add_duplicates(deals + reextracted_deals),
        "raw_products": add_duplicates([_random_product_row(rng) for _ in range(400)]),
        "product_responses": add_duplicates(
            [_random_response_row(rng) for _ in range(200)]
        ),
        "ingestion_run_log": add_duplicates(
            [row for run_no in range(35, 200) for row in _random_log_rows(rng, run_no)]
        ),
        "deal_stages": [
            {
                **dict(zip(stage_columns, stage)),
                "stage_label": stage[0].title(),
                "pipeline_label": stage[1].title(),
            }
            for stage in STAGES
        ],
    }
