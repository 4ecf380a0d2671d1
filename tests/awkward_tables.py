"""Small versions of the standard tables with dirty data, edge cases and heavy skew.

All rows, including the malformed CSV and JSON text, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from reachcast.models.imported_forest import INPUT_NAMES

NAN, INF = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1

# DST starts on this date in the test session's time zone: clocks skip from 02:00 to 03:00.
START_TIME = datetime(2024, 3, 10, 1)

CHANNELS = (
    ["email"] * 6
    + ["push", "social"] * 4
    + ["Email", "email ", "", "unknown", None, "メール"]
)
CAMPAIGN_TYPES = ["promotional", "informational", "loyalty"] * 5 + [
    None,
    'loyalty, "gold"',
    "it's ${odd} `here`",
    "back\\slash\\",
    "two\nlines",
    "\U0001f381",
    "\uffee",
]

HEADER = (
    "customer_id,age,income,tenure,last_purchase_days,avg_order_value,"
    "campaign_channel,campaign_type,sent,opened"
)
EDGE_CASE_LINES = [
    "1,42.0, 7 ,+3,-0,007,email,loyalty,1,0",
    '2,"42",""," 7.0 ",1,1,"","a,""b""",1,1',
    "3,42.00,4.5,1e3,٤٢,0x1,email,loyalty,1,0",
    f"4,{HIGHEST},{LOWEST},{HIGHEST + 1},{'0' * 30}5,1, email ,\t,1,0",
    "5, ,\t1,-,.0,1,email,loyalty,,",
    '6,1,1,1,1,1,"open,loyalty,1,0',
    '7,1,1,1,1,1,em"ail,loyalty,1,0',
    '8,1,1,1,1,1,"email"x,loyalty,1,0',
    '9,1,1,1,1,1, "email",loyalty,1,0',
    '10,1,1,1,1,1,"""",",",1,"1"',
    "11,1,1,1,1,1,email,loyalty,1",
    "12,1,1,1,1,1,email,loyalty,1,0,",
    "13,1,1,1,1,1,car\rriage,line\u2028break,1,0",
    '14,1,1,1,1,1,email,"' + 'long "" note, ' * 5000 + '",1,0',
    ",1,1,1,1,1,email,loyalty,1,0",
    ",,,,,,,,,",
    " ",
]

VALID_RECORD = {
    "age": 42,
    "income": 70000,
    "tenure": 3,
    "last_purchase_days": 20,
    "avg_order_value": 90,
    "campaign_channel": "email",
    "campaign_type": "loyalty",
}
EDGE_CASE_NUMBERS = [
    *("42.0", "4.2e1", "1E3", "100.00", "-0", "-0.0", "42.5", "1e-2", "1e30", "1e999"),
    *(str(HIGHEST), str(LOWEST), str(HIGHEST + 1), f"{HIGHEST}.0", "9" * 50),
    *(
        "9007199254740993e0",
        "4.20000000000000001e1",
        "1e-400",
        "9.223372036854775807e18",
    ),
    *(
        "-9.223372036854775808E+18",
        "9.223372036854775808e18",
        "-0e999",
        "0.00420e4",
        "4200e-2",
    ),
    *(
        f"42.{'0' * 60}",
        f"42.{'0' * 60}1",
        "042e1",
        "4e",
        "4.e1",
        "4e1e1",
        "4-2e1",
        '"4.2e1"',
    ),
    *(
        '"42"',
        '"+42"',
        '"-007"',
        '"42.0"',
        '" 42"',
        '"42\\n"',
        '""',
        '"٤٢"',
        f'"{HIGHEST + 1}"',
    ),
    *(
        "true",
        "null",
        "[42]",
        '{"value": 42}',
        "NaN",
        "Infinity",
        "042",
        "+42",
        "42.",
        ".5",
    ),
]
EDGE_CASE_TEXTS = [
    *('""', '"null"', r'"\u00e9\n\"\ud83c\udf81"'),
    *(r'"1e3 \" 2e4"', "7e0"),
    *("7", "false", "null", '["a"]', '"a\tb"'),
]


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _random_flag(rng, positive_rate):
    return _maybe_edge_case(rng, int(rng.random() < positive_rate), None, -1, 2)


def _add_skewed_duplicates(rng, rows):
    """Duplicate a sample of rows, and add skew by repeating one to fill about a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _features(rng):
    upper_bounds = (70, 100_000, 120, 365, 300)
    numeric_values = [
        _maybe_edge_case(rng, rng.randrange(bound), None, -1, 10**7)
        for bound in upper_bounds
    ]
    return (*numeric_values, rng.choice(CHANNELS), rng.choice(CAMPAIGN_TYPES))


def _generate_uploads(rng):
    def generate_lines(count):
        return "".join(
            f"{rng.randrange(40)},30,{rng.randrange(10**5)},5,{rng.randrange(200)},80,"
            f"{rng.choice(['email', 'push', ''])},loyalty,1,{rng.choice([0, 1, ''])}\r\n"
            for _ in range(count)
        )

    unlabelled_header = HEADER.removesuffix(",sent,opened")
    csv_texts = [
        None,
        "",
        "\ufeff",
        "\n\r\n",
        HEADER,
        "\n".join([HEADER, *EDGE_CASE_LINES]),
        f"\ufeff\r\n\n{HEADER}\r\n\r\n{generate_lines(9)}\n",
        f"\n\ufeff{HEADER}\n{generate_lines(2)}",
        f"{HEADER}\n{generate_lines(300)}",
        f"{HEADER}\n{generate_lines(3)}1,1,1,1,1,1,email,loyalty,1,0\r",
        unlabelled_header
        + "".join(f"\n{i},30,50000,5,{30 * i},80,email,loyalty" for i in range(10)),
        f"{HEADER.replace(',', ';')}\n1;2;3",
        '"age",age,"note, long", income,Tenure,,"opened"\n1,2,"a,b",3,4,,1\n',
        ",".join(reversed(HEADER.split(","))) + "\n1,0,loyalty,,5,4,3,2,1,7\n",
        *(f"{HEADER}\n{generate_lines(12)}" for _ in range(6)),
    ]
    return [
        (upload_id, START_TIME + timedelta(hours=rng.randrange(3)), "list.csv", text)
        for upload_id, text in enumerate(csv_texts)
    ]


def _generate_requests(rng):
    valid_json = json.dumps(VALID_RECORD)
    payloads = [
        *(
            json.dumps(VALID_RECORD | {"last_purchase_days": rng.randrange(365)})
            for _ in range(8)
        ),
        *(valid_json.replace("42", number) for number in EDGE_CASE_NUMBERS),
        *(valid_json.replace('"email"', text) for text in EDGE_CASE_TEXTS),
        json.dumps(dict(reversed(VALID_RECORD.items())), indent=2),
        json.dumps(VALID_RECORD | {"context": {"age": "old"}, "Age": 1}),
        json.dumps({"customer": VALID_RECORD}),
        valid_json.replace("{", f'{{"serial": {"7" * 1200}, '),
        valid_json.replace("{", "{1e3: 1, "),
        valid_json.replace('"age"', '"\\u0061ge"'),
        valid_json.replace('"age"', '"Age"'),
        valid_json.replace("{", '{"age": "bad", "extra": {"a": 1, "a": 2}, '),
        valid_json.replace("}", ', "age": null, "income": 5}'),
        valid_json.replace("}", ",}"),
        valid_json.replace('"', "'"),
        json.dumps(valid_json),
        *(
            f" \n{valid_json}\t",
            f"{valid_json} x",
            f"{valid_json}]",
            f"{valid_json},1]",
            f"{valid_json},{valid_json}",
        ),
        *(
            valid_json[:-9],
            "{}",
            "[]",
            "7",
            "7e1",
            "null",
            "",
            " ",
            f"[{valid_json}",
            f"\ufeff{valid_json}",
        ),
    ]
    requests = [
        (endpoint, payload)
        for payload in payloads
        for endpoint in ("/predict", "/predict_batch")
    ]
    requests += [
        ("/predict_batch", f"[{valid_json}, {payload}]") for payload in payloads
    ]
    requests += [
        ("/predict_batch", f"[{', '.join(payloads[:8] * 30)}]"),
        ("/predict", f"[{valid_json}]"),
    ]
    requests += [
        ("/predict", None),
        ("/predict_batch", None),
        ("/health", None),
        ("/Predict", valid_json),
    ]
    return [
        (request_id, START_TIME, *request)
        for request_id, request in enumerate(requests)
    ]


def _generate_transactions(rng):
    def generate_tx_time(user_id):
        if user_id == 1:
            # Hot key: a third of all rows within two hours, many at equal times or an hour apart.
            minutes = rng.randrange(0, 121, 5)
            return START_TIME + timedelta(
                minutes=minutes, microseconds=rng.randrange(2)
            )
        if user_id == 2:
            return None
        return _maybe_edge_case(
            rng, START_TIME + timedelta(minutes=rng.randrange(0, 600, 20)), None
        )

    user_ids = [1] * 300 + [2] * 60 + [3] * 50 + [None] * 50 + [LOWEST, HIGHEST, 9999]
    user_ids += [rng.randrange(4, 150) for _ in range(400)]
    rows = []
    for tx_id, user_id in zip(
        rng.sample(range(-500, 5000), len(user_ids)), user_ids, strict=True
    ):
        amount = 0.1 if user_id == 3 else round(rng.uniform(-50, 500), 2)
        issued_at = datetime(2024, 7, 1) + timedelta(hours=rng.randrange(-4000, 50, 2))
        rows.append(
            (
                tx_id,
                user_id,
                generate_tx_time(user_id),
                _maybe_edge_case(rng, amount, None, NAN, INF, -INF),
                _random_flag(rng, 0.3),
                _maybe_edge_case(
                    rng, issued_at, None, datetime(1, 1, 1), datetime(9999, 12, 31, 1)
                ),
                datetime(2024, 6, 15) + timedelta(days=rng.randrange(11)),
            )
        )
    # Users whose amounts overflow when squared: constant, varying, and near the maximum double.
    overflow_amounts = {
        7001: [1e200] * 9,
        7002: [1e160 + step * 1e158 for step in range(9)],
    }
    overflow_amounts[7003] = [1.5e308, 1e308, -1e308] * 3
    amounts = [
        (user_id, amount)
        for user_id, values in overflow_amounts.items()
        for amount in values
    ]
    rows += [
        (6000 + i, user_id, START_TIME, a, 0, None, START_TIME)
        for i, (user_id, a) in enumerate(amounts)
    ]
    return rows


def _generate_contact(rng, contact_id):
    opened = _random_flag(rng, 0.3)
    score = 0.8 * rng.random() + (0.2 if opened == 1 else 0)
    scores = (round(score, 1), round(score, 3), 0.5 + (score - 0.5) * 1e-12)
    edge_cases = (None, NAN, INF, -1.0, 1.5, 0.0, -0.0, 1.0, 0.5)
    campaign_id = rng.choice([1, 1, 1, 2, 3, rng.randrange(4, 60)])
    return (
        contact_id,
        campaign_id,
        _maybe_edge_case(rng, rng.randrange(500), None),
        START_TIME + timedelta(minutes=rng.randrange(200)),
        *(_maybe_edge_case(rng, value, *edge_cases) for value in scores),
        _random_flag(rng, 0.8),
        None if campaign_id == 3 else opened,
    )


def _generate_outcome(rng, outcome_id):
    campaign_id = rng.choice([1, 1, 2, 3, rng.randrange(4, 30)])
    arm = _maybe_edge_case(
        rng, rng.choice(["control", "model"]), None, "Control", "staff"
    )
    opened = (
        0 if campaign_id == 2 else _random_flag(rng, 0.6 if arm == "model" else 0.2)
    )
    recorded_at = START_TIME + timedelta(hours=rng.randrange(200))
    arm = "model" if campaign_id == 3 else arm
    return outcome_id, campaign_id, rng.randrange(50), arm, opened, recorded_at


def _tree(rng, depth):
    """Generate a random decision tree whose paths may have repeated or contradictory splits."""
    upper_bounds = dict(
        zip(INPUT_NAMES, (70, 100_000, 120, 365, 300, 1, 1, 1, 1), strict=True)
    )
    nodes = []

    def build_subtree(remaining_depth):
        node_id = len(nodes)
        nodes.append(None)
        if remaining_depth == 0:
            n_rows = rng.randrange(1, 50)
            nodes[node_id] = (None, None, None, None, n_rows, rng.randrange(n_rows + 1))
            return node_id
        feature = rng.choice(INPUT_NAMES)
        left = build_subtree(remaining_depth - 1)
        right = build_subtree(rng.randrange(remaining_depth))
        counts = [nodes[left][field] + nodes[right][field] for field in (4, 5)]
        nodes[node_id] = (
            feature,
            float(rng.randrange(upper_bounds[feature])),
            left,
            right,
            *counts,
        )
        return node_id

    build_subtree(depth)
    return nodes
