"""Small synthetic versions of all tables, covering the edge cases that the tables may contain.

Includes constant, all-null and binary inputs, non-finite numbers, special characters, ties at every threshold,
duplicate records, a week with no valid predictions, and a skewed account key that holds a third of the rows.
"""

import random
from datetime import date, datetime, time, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

from accountwatch.functions.features import NUMERIC_FEATURES
from accountwatch.schema import (
    CATEGORICAL_INPUTS,
    CONTINUOUS_INPUTS,
    ID,
    INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    TABLES,
)
from tests.support import Record, generate_accounts, write_parquet

WEEKS = [date(2025, 3, 3) + timedelta(weeks=week) for week in (0, 1, 2, 4)]
EDGE_CASE_TEXTS = [
    "",
    " annual",
    "smb",
    "missing",
    "NA",
    'a,"b"',
    "it's \\ ${x}",
    "\xe9",
    "é",
    "\U0001f600",
    "￮",
]
EDGE_CASE_NUMBERS = [
    " 7 ",
    "1e2",
    "+.5",
    "5.",
    "-INF",
    "Infinity",
    "1e999",
    "n/a",
    '"NA"',
    '"3"',
]
EDGE_CASE_FIELDS = [
    *EDGE_CASE_NUMBERS,
    "ten",
    "1d",
    "0x1p3",
    "NAN",
    " ",
    "٣",
    '"1,2"',
    "\t1",
    " inf ",
]
BOUNDARY_PROBABILITIES = [
    0.0,
    0.1,
    0.3,
    0.35,
    0.5,
    0.57,
    0.6,
    0.649999,
    0.65,
    0.7,
    0.9,
    0.95,
    1.0,
]


def write_edge_case_tables(output_dir: Path) -> None:
    draw = random.Random(7)
    builders = {
        "account_snapshots": _make_snapshot,
        "scoring_batches": _make_batches,
        "upload_lines": _make_upload_lines,
        "prediction_log": _make_predictions,
        "account_outcomes": _make_outcomes,
        "holdout_scores": _make_holdout_scores,
        "support_tickets": _make_tickets,
        "account_contracts": _make_contracts,
        "events": _make_events,
        "model_registry": _make_registry,
        "model_terms": _make_terms,
        "model_trees": _make_trees,
    }
    for table, build in builders.items():
        records = build(draw)
        draw.shuffle(records)
        write_parquet(output_dir, table, records)


def inject_dirty_values(accounts: list[Record], draw: random.Random) -> list[Record]:
    """Inject nulls, non-finite numbers and edge-case strings in place. The first account gets all-null inputs."""
    for account in accounts:
        for column in INPUTS:
            if draw.random() < 0.04:
                account[column] = None
            elif column in CONTINUOUS_INPUTS and draw.random() < 0.06:
                account[column] = draw.choice([nan, inf, -inf, 0.0, -0.0, 0.4, -3.5])
            elif column in CATEGORICAL_INPUTS and draw.random() < 0.05:
                account[column] = draw.choice(EDGE_CASE_TEXTS)
    accounts[0].update(dict.fromkeys(INPUTS))
    return accounts


def _random_customer_id(draw: random.Random) -> str | None:
    return draw.choices(
        ["ACC-00001", None, f"ACC-{draw.randrange(40):05d}"], [33, 4, 63]
    )[0]


def _random_timestamp(draw: random.Random, start_date: date, days: int) -> datetime:
    """Return a random timestamp on a 12-hour grid, so that ties and exact midnights occur."""
    return datetime.combine(start_date, time()) + timedelta(
        hours=12 * draw.randrange(2 * days)
    )


def _with_duplicates(records: list[Record], draw: random.Random) -> list[Record]:
    return records + draw.choices(records, k=len(records) // 8)


def _make_snapshot(draw: random.Random) -> list[Record]:
    accounts = inject_dirty_values(generate_accounts(301), draw)
    for account in accounts:
        account["severity_low_count"] = 2
        account["severity_medium_count"] = None
        account["severity_high_count"] = draw.choices([0, 1], [95, 5])[0]
        account["severity_critical_count"] = draw.choices(
            [0, draw.randint(100_000, 100_005)], [94, 6]
        )[0]
    return accounts


def _make_batches(draw: random.Random) -> list[Record]:
    rows = inject_dirty_values(generate_accounts(400, seed=2), draw)
    for i, row in enumerate(rows):
        week = WEEKS[-1] if i == 1 else draw.choice(WEEKS[:-1])
        row.update(
            row_id=i - 50,
            batch_date=week,
            received_at=_random_timestamp(draw, week, 40),
            customer_id=_random_customer_id(draw),
        )
        if week == WEEKS[1]:
            row["satisfaction_score"] = draw.choice([None, nan])
    return rows


def _make_upload_lines(draw: random.Random) -> list[Record]:
    def make_csv_line(columns: list[str], account: Record) -> str:
        fields = [
            (
                draw.choice(EDGE_CASE_FIELDS)
                if draw.random() < 0.03
                else str(account.get(name, "x"))
            )
            for name in columns
        ]
        line = ",".join(fields)
        quoted = ",".join(f'"{field}"' for field in fields)
        edge_case_lines = [
            "",
            ",".join(fields[:7]),
            line + ",",
            line + '"',
            '"a"b' + line,
            quoted,
        ]
        return draw.choice(edge_case_lines) if draw.random() < 0.25 else line

    layouts = [
        [ID, *INPUTS, LABEL],
        [*INPUTS][::-1],
        [*INPUTS, "region", "note"],
        [ID, *NUMERIC_INPUTS[2:], "Region"],
    ]
    files = [
        [
            ",".join(columns),
            *(make_csv_line(columns, account) for account in generate_accounts(50)),
        ]
        for columns in layouts
    ]
    header = files[0][0]
    valid_lines = [
        ",".join(map(str, account.values())) for account in generate_accounts(12)
    ]
    files += [
        [header],
        [header, ""],
        ["\ufeff" + header, *valid_lines],
        [header, *valid_lines, header],
    ]
    files += [['"' + header, "1"], ["", "1"]]
    return [
        {"upload_id": upload_id, "line_no": 3 * i + 1, "line": text}
        for upload_id, lines in enumerate(files)
        for i, text in enumerate(lines)
    ]


def _make_predictions(draw: random.Random) -> list[Record]:
    predictions = []
    for i in range(500):
        week = draw.choice([WEEKS[0] - timedelta(weeks=1), *WEEKS, *WEEKS])
        probability = draw.choice(
            [
                None,
                draw.choice(BOUNDARY_PROBABILITIES),
                round(draw.random(), 6),
                round(draw.random(), 6),
            ]
        )
        predictions.append(
            {
                "prediction_id": i - 100,
                "batch_date": week,
                "scored_at": _random_timestamp(draw, week, 10),
                ID: _random_customer_id(draw),
                "risk_probability": (
                    None
                    if week < WEEKS[0]
                    else 0.65 if week == WEEKS[-1] else probability
                ),
            }
        )
    return _with_duplicates(predictions, draw)


def _make_outcomes(draw: random.Random) -> list[Record]:
    outcomes = [
        {
            "outcome_id": i - 100,
            "batch_date": draw.choice(WEEKS[:-1]),
            "recorded_at": _random_timestamp(draw, date(2025, 4, 10), 6),
            ID: _random_customer_id(draw),
            LABEL: draw.choice([0, 0, 0, 1, 1, None]),
        }
        for i in range(250)
    ]
    return _with_duplicates(outcomes, draw)


def _make_holdout_scores(draw: random.Random) -> list[Record]:
    models = {
        "constant": lambda label: 0.95,
        "it's tied": lambda label: draw.choice(BOUNDARY_PROBABILITIES[3 * label :]),
        "crowded": lambda label: 0.4 + (draw.random() + label / 2) * 1e-13,
        "perfect": lambda label: float(label),
        "Perfect": lambda label: (
            draw.uniform(0.8, 1) if label else draw.uniform(0, 0.2)
        ),
        "noisy": lambda label: (draw.random() + 0.4 * label) / 1.4,
    }
    cases = enumerate(product(models, ("validation", "test"), [0, 0, 0, 1] * 16))
    rows = (
        (i, name, split, "ACC-00001", models[name](label), label)
        for i, (name, split, label) in cases
    )
    return [dict(zip(TABLES["holdout_scores"], row, strict=True)) for row in rows]


def _make_tickets(draw: random.Random) -> list[Record]:
    versions = []
    for ticket_id in range(150):
        opened = _random_timestamp(draw, date(2025, 3, 7), 3)
        for day in draw.sample(range(6), draw.randint(1, 3)):
            responded, resolved = (
                opened + timedelta(hours=draw.choice([0, draw.uniform(-5, 60)]))
                for _ in range(2)
            )
            versions.append(
                {
                    "ticket_id": ticket_id,
                    "updated_at": datetime(2025, 3, 27) + timedelta(days=day),
                    ID: _random_customer_id(draw),
                    "opened_at": opened,
                    "responded_at": draw.choice([None, responded, responded]),
                    "resolved_at": draw.choice([None, resolved]),
                    "severity": draw.choice(
                        ["low", "medium", "high", "critical", "HIGH", None]
                    ),
                    "escalated": draw.choice([True, False, None]),
                    "failed_contacts": draw.choice([0, 1, 2**31 - 1, None]),
                    "rating": draw.choice([1, 4, None, None]),
                }
            )
    return _with_duplicates(versions, draw)


def _make_contracts(draw: random.Random) -> list[Record]:
    dates = [
        None,
        *(
            date(2025, 3, 31) + timedelta(offset)
            for offset in (-400, -60, -1, 0, 45, 46, 120, 121)
        ),
    ]
    changes = {}
    for account in inject_dirty_values(generate_accounts(120, seed=3), draw):
        key = (
            _random_customer_id(draw) or "ACC-99999",
            _random_timestamp(draw, date(2025, 2, 28), 35),
        )
        started, renewal = draw.choices(dates, k=2)
        changes[key] = {
            **account,
            ID: key[0],
            "changed_at": key[1],
            "started_on": started,
            "renewal_on": renewal,
        }
    return _with_duplicates(list(changes.values()), draw)


def _make_events(draw: random.Random) -> list[Record]:
    return [
        {
            "event_id": i // 2,
            "ts": (
                None if i % 25 == 0 else _random_timestamp(draw, date(2025, 3, 4), 20)
            ),
            "event_type": draw.choice(
                ["click", "view", "view", None, "missing", f"rare {i % 50}"]
            ),
            "value": draw.choice(
                [None, nan, inf, 0.0, draw.uniform(-5, 5), draw.uniform(-5, 5)]
            ),
        }
        for i in range(200)
    ]


def _make_registry(draw: random.Random) -> list[Record]:
    """Build the model registry. Versions 1 and 2 tie for the latest promotion time, so version 2 is in production."""
    model_types = {1: "linear", 2: "linear", 3: "forest", 7: "boosted"}
    return [
        {
            "model_version": version,
            "model_name": None if version == 2 else model_type,
            "model_type": model_type,
            "promoted_at": datetime(2024, 6 if model_type == "linear" else 1, 1),
            "intercept": draw.uniform(-1, 0),
            "test_metrics": {"f1": 0.5, "recall": 0.25} if version < 3 else None,
        }
        for version, model_type in model_types.items()
    ]


def _make_terms(draw: random.Random) -> list[Record]:
    scales = {name: draw.uniform(20, 90) for name in NUMERIC_FEATURES} | {
        "monthly_spend": 2000.0
    }
    features = [(name, "") for name in NUMERIC_FEATURES]
    features += product(
        CATEGORICAL_INPUTS[:3], ["annual", "North", "SMB", *EDGE_CASE_TEXTS[::2]]
    )
    return [
        {
            "model_version": version,
            "term_no": 2 * i + 1,
            "feature": feature,
            "category": category,
            "fill": draw.random(),
            "center": draw.random(),
            "scale": scales.get(feature, 1.5),
            "weight": draw.uniform(-1, 1),
        }
        for version in (1, 2, 3, 7)
        for i, (feature, category) in enumerate(draw.sample(features, 40))
    ]


def _make_trees(draw: random.Random) -> list[Record]:
    """Build each model's trees: a single leaf, several randomly branching trees and a degenerate tree of depth 70."""
    nodes = []
    for version, (tree, num_splits) in product((3, 7), enumerate([0, 1, 7, 20, 70])):
        leaves, internal_nodes = [0], {}
        for split in range(num_splits):
            children = [4 * split + 3, 4 * split + 1]
            internal_nodes[
                leaves.pop(-1 if num_splits > 20 else draw.randrange(len(leaves)))
            ] = children
            leaves += children
        for node in [*internal_nodes, *leaves]:
            left, right = internal_nodes.get(node, (-1, -1))
            nodes.append(
                {
                    "model_version": version,
                    "tree_no": tree,
                    "node_no": node,
                    "term_no": (
                        2 * draw.randrange(40) + 1 if node in internal_nodes else -1
                    ),
                    "cut": (
                        draw.uniform(-0.9, -0.6)
                        if num_splits > 20
                        else draw.uniform(-0.2, 0.4)
                    ),
                    "left_node": left,
                    "right_node": right,
                    "leaf_value": draw.random(),
                }
            )
    return nodes
