"""Generate small billing tables with edge-case values. All rows and notes are synthetic test data.

The tables contain nulls, NaN, infinities, -0.0, duplicate and all-null rows, duplicate IDs, a skewed key
with a third of all rows, and categorical levels that differ only in case, whitespace or Unicode normalization.
"""

from __future__ import annotations

import datetime
import random
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The last two territories sort in opposite orders by code point and by UTF-16 code unit.
LEVELS = {
    "tariff": ["basic", "basic", "plus", "Basic", "plus ", ""],
    "territory": ["north", "coast, upper", "höhe", "höhe", "～", "\U0001f4f6"],
    "contract_term": ["01", "1", "12"],
    "pay_method": ["card", "card", "NA", "it's \\"],
    "device": ["phone", "phone", 'tablet 10"', "two\nlines"],
}
PREDICTOR_TYPES = {
    "tariff": pa.string(),
    "territory": pa.string(),
    "tenure_months": pa.int32(),
    "contract_term": pa.string(),
    "line_count": pa.int32(),
    "pay_method": pa.string(),
    "device": pa.string(),
    "support_calls": pa.int32(),
    "voice_minutes": pa.float64(),
    "data_gb": pa.float64(),
    "roaming_mb": pa.float64(),
    "discount_pct": pa.float64(),
}
SUBSCRIBER_TYPES = {"id": pa.int64(), **PREDICTOR_TYPES, "avgbill": pa.float64()}
TIMESTAMP_TYPE = pa.timestamp("us")
OBSERVATION_TYPES = {
    "billed_at": TIMESTAMP_TYPE,
    "account_id": pa.int64(),
    "cell_site": pa.string(),
    **SUBSCRIBER_TYPES,
}

BILLING_HEADER = ",".join(["id", *PREDICTOR_TYPES, "rating", "AvgBill"])
DEALER_HEADER = (
    "id,Tariff Name,usage.gb,roaming bytes,sim_serial,auto_pay,joined_on,last_seen,fax,credit score,"
    "label,features,remark,AvgBill"
)
# Synthetic, deliberately malformed CSV lines.
MALFORMED_BILLING_LINES = [
    "",
    ",,,,,,,,,,,,,,",
    ",,,",
    "901,basic,north",
    "902,basic,north,1,12,1,card,phone,0,1.5,2.5,0.0,0.0,3,20.5,surplus",
    '903,"",north,1,12,1,card,"tablet 10\\"",0,NaN,2.5,0.0,0.0,NA,20.5',
    "904,basic,north,1.5,12,1,card,phone,0,1.5,2.5,0.0,0.0,?,20.5",
    "905,basic,north,1,12,2147483648,card,phone,0,1.5,2.5,0.0,0.0,04,20.5",
    "+906, basic ,north,-1,12,1,card,phone,0,1e2,.5,-0.0,5.,3,2.05E1",
    "907,basic,north,1,12,1,card,phone,0,1.5,many,0.0,0.0,3,20.5",
]


def _generate_subscriber(rng: random.Random) -> dict:
    row = {name: rng.choice(levels) for name, levels in LEVELS.items()}
    row.update(
        id=rng.randrange(-5, 500),
        tenure_months=rng.randrange(60),
        line_count=rng.choice([1, 1, 2, 5]),
        support_calls=rng.randrange(3),
        voice_minutes=round(rng.expovariate(0.01), 1),
        data_gb=round(rng.expovariate(0.1), 2),
        roaming_mb=rng.choice([0.0, -0.0, 0.0, 250.5]),
        discount_pct=0.1,
    )
    bill = (
        12 * row["line_count"]
        + 0.8 * row["data_gb"]
        + 15 * row["tariff"].startswith("plus")
        + rng.gauss(0, 3)
    )
    return {
        **row,
        "avgbill": rng.choice([round(bill, 2)] * 20 + [100.0, 20.0, -0.0, 0.0]),
    }


def _inject_dirty_data(
    rng: random.Random, rows: list[dict], schema: dict, share: float = 0.012
) -> list[dict]:
    """Return a shuffled copy of ``rows`` with null or non-finite values, duplicates and three empty rows injected."""
    dirty_rows = [dict(row) for row in rows]
    for row in dirty_rows:
        for name, dtype in schema.items():
            if rng.random() < share:
                row[name] = (
                    rng.choice([None, nan, inf, -inf])
                    if pa.types.is_floating(dtype)
                    else None
                )
    nan_row = {
        name: nan for name, dtype in schema.items() if pa.types.is_floating(dtype)
    }
    all_rows = dirty_rows + rng.sample(dirty_rows, len(rows) // 10) + [{}, {}, nan_row]
    rng.shuffle(all_rows)
    return all_rows


def _generate_timestamp(rng: random.Random, months: list[int]) -> datetime.datetime:
    return datetime.datetime(
        2024, rng.choice(months), rng.choice([1, 15, 28]), rng.choice([0, 23])
    )


def _generate_feed(rng: random.Random) -> list[dict]:
    observations = [
        {
            **_generate_subscriber(rng),
            "id": rng.randrange(90),
            "billed_at": _generate_timestamp(rng, [1, 2, 3, 5, 6]),
            "account_id": 7 if rng.random() < 1 / 3 else rng.randrange(100, 250),
            "cell_site": f"S{int(rng.paretovariate(0.5)) % 90}",
        }
        for _ in range(600)
    ]
    observations += [
        {**row, "roaming_mb": -row["roaming_mb"]} for row in observations[:20]
    ]
    observations += [{**row, "tariff": "launched late"} for row in observations[20:32]]
    messages = [
        {
            "message_id": message_id,
            "received_at": _generate_timestamp(rng, [1, 3, 4, 12]),
            **observation,
        }
        for message_id, observation in enumerate(
            _inject_dirty_data(rng, observations, OBSERVATION_TYPES)
        )
    ]
    return messages + rng.sample(messages, 40)


def _generate_usage_panel(rng: random.Random) -> tuple[list[dict], dict]:
    measure_types = {
        "data": pa.float64(),
        "calls": pa.int32(),
        "texts": pa.int32(),
        "topup": pa.float64(),
    }
    monthly_types = {
        f"{measure}_m{month:02d}": dtype
        for measure, dtype in measure_types.items()
        for month in range(1, 13)
    }
    schema = {
        "id": pa.int64(),
        "tariff": pa.string(),
        "addon_music": pa.string(),
        **monthly_types,
        "calls_year": pa.int32(),
    }
    schema |= dict.fromkeys(["data_growth", "tax_pct", "avgbill"], pa.float64())
    rows = []
    for _ in range(250):
        row = {
            **_generate_subscriber(rng),
            **{name: rng.randrange(40) for name in monthly_types},
        }
        total_calls = sum(
            row[name] for name in monthly_types if name.startswith("calls")
        )
        extra_fields = {
            "addon_music": "off",
            "calls_year": total_calls,
            "data_growth": rng.random(),
            "tax_pct": 19.1,
        }
        rows.append(
            {**row, **extra_fields, "avgbill": row["avgbill"] + total_calls / 10}
        )
    return _inject_dirty_data(rng, rows, schema, share=0.002), schema


def _generate_crm_profiles(rng: random.Random) -> tuple[list[dict], dict]:
    column_specs = {
        "id": (pa.string(), [f"C-{i}" for i in range(60)]),
        "tariff": (pa.string(), LEVELS["tariff"]),
        "brand": (pa.string(), ["retail"]),
        "auto_pay": (pa.bool_(), [True, False]),
        "credit_limit": (
            pa.decimal128(10, 2),
            [Decimal("0.00"), Decimal("128.50"), Decimal("99.99")],
        ),
        "sim_serial": (
            pa.decimal128(20, 0),
            [Decimal(77 * 10**18 + i) for i in range(9)],
        ),
        "signal_db": (pa.float32(), [-86.25, 0.0, -0.0, -0.1]),
        "household": (pa.int16(), [0, 1, 4]),
        "fax_minutes": (pa.float64(), [None, nan]),
        "features": (pa.int32(), [0, 1, 2]),
        "tariff_index": (pa.string(), ["fixed", "capped"]),
        "joined_on": (
            pa.date32(),
            [datetime.date(2020, 2, 29), datetime.date(2023, 1, 1)],
        ),
        "last_contact": (TIMESTAMP_TYPE, [None, datetime.datetime(2024, 3, 31, 2, 30)]),
        "addons": (
            pa.list_(pa.string()),
            [[], [None], ["a", "b"], ["b", "a"], ["a, b"], ["null"]],
        ),
        "address": (
            pa.struct({"territory": pa.string(), "postcode": pa.int32()}),
            [None, {}, {"territory": "null"}, {"territory": "north", "postcode": 1}],
        ),
        "agent_note": (
            pa.string(),
            [None, "", "word " * 4000 + "a", "word " * 4000 + "b"],
        ),
        "avgbill": (pa.float64(), [10.0, 20.5, 33.25]),
    }
    schema = {name: dtype for name, (dtype, _) in column_specs.items()}
    rows = [
        {name: rng.choice(values) for name, (_, values) in column_specs.items()}
        for _ in range(90)
    ]
    rows += [{**row, "agent_note": "only the note differs"} for row in rows[:10]]
    columns_to_corrupt = {
        name: dtype for name, dtype in schema.items() if name != "fax_minutes"
    }
    return (
        _inject_dirty_data(rng, rows, columns_to_corrupt)
        + [{"addons": []}, {"address": {}}, {"tariff": ""}],
        schema,
    )


def _generate_estimates(rng: random.Random) -> tuple[list[dict], dict]:
    schema = {"id": pa.int64(), "estimator": pa.string(), "made_at": TIMESTAMP_TYPE}
    schema |= dict.fromkeys(["estimate", "avgbill"], pa.float64())
    rows = []
    for _ in range(300):
        estimator = rng.choice(["desk", "desk", "Desk", "flat rate", "too early", None])
        bill = {"flat rate": 29.99, "too early": None}.get(
            estimator, round(rng.uniform(10, 90), 2)
        )
        estimate_fields = {
            "made_at": _generate_timestamp(rng, [2]),
            "estimate": rng.uniform(10, 90),
            "avgbill": bill,
        }
        rows.append(
            {"id": rng.randrange(50), "estimator": estimator, **estimate_fields}
        )
    rows += [
        {**rows[0], "estimator": "zeros", "avgbill": 1.0, "estimate": zero}
        for zero in (0.0, -0.0)
    ]
    return _inject_dirty_data(rng, rows, schema, share=0.03), schema


def _generate_billing_lines(rng: random.Random) -> list[str]:
    def format_csv_field(value) -> str:
        text = str(value).replace("\n", " ").replace("\\", "/")
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    rows = [
        {**_generate_subscriber(rng), "rating": rng.randrange(1, 6)} for _ in range(240)
    ]
    lines = [
        ",".join(
            format_csv_field(row[name.lower()]) for name in BILLING_HEADER.split(",")
        )
        for row in rows
    ]
    return lines + lines[:15] + MALFORMED_BILLING_LINES * 2


def _generate_dealer_lines(rng: random.Random) -> list[str]:
    lines = []
    for i in range(120):
        usage = rng.randrange(30)
        grade = rng.randrange(1, 10)
        addons = rng.choice(["none", "music", '"music,video"'])
        lines.append(
            f"{5_000_000_000 + i},{rng.choice(['basic', 'plus', ''])},{usage},0,{77 * 10**18 + i},"
            f"{rng.choice(['true', 'FALSE', 'True'])},2020-01-{rng.randrange(10, 29)},2024-03-24 04:33:49,,530,"
            f"{grade},{addons},remark {i},{20 + usage + grade + rng.random():.2f}"
        )
    type_widening_line = (
        "1,basic,2.5,5000000000,1,true,2020-01-01,2024-03-24,,NA,1,none,,25"
    )
    return [
        *lines,
        *lines[:5],
        lines[6].replace("remark", "another"),
        type_widening_line,
        "",
        ",,,",
        "2,basic",
    ]


def _build_archive(
    rng: random.Random, header: str, lines: list[str]
) -> tuple[list[dict], dict]:
    rng.shuffle(lines)
    files = [lines[:20], lines[20:], []]
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, content in enumerate(files, start=-1)
        for line_no, text in enumerate([header, *content], start=1)
    ]
    rng.shuffle(rows)
    return rows, {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }


def _build_run_settings() -> tuple[list[dict], dict]:
    schema = {
        "run_id": pa.int64(),
        "run_name": pa.string(),
        "train_split": pa.float64(),
        "random_state": pa.int64(),
    }
    schema |= dict.fromkeys(
        ["max_iter", "max_depth", "max_bins", "n_trees"], pa.int32()
    )
    schema |= dict.fromkeys(["fit_intercept", "standardize"], pa.bool_())
    schema |= dict.fromkeys(["elastic_net", "reg_param"], pa.float64())
    rows = [
        (1, "smallest", 0.5, -(2**63), 1, 0, 2, 1, True, True, 1.0, 0.0),
        (2, None, 0.7, 5, 3, 2, 4, 3, False, False, 0.0, 1.5),
        (3, "no training rows", 1e-9, 1, 1, 1, 2, 1, True, False, 0.5, 0.1),
        (4, "out of range", 1.0, 1, 0, 31, 1, 0, True, False, 1.01, -0.1),
        (5, "not numbers", nan, None, None, None, None, None, None, None, nan, inf),
    ]
    return [dict(zip(schema, row)) for row in rows], schema


def write_edge_case_tables(folder: Path) -> None:
    """Write all nine tables to ``folder``, each as a directory of up to three Parquet files."""
    rng = random.Random(7)
    applicant_schema = {"id": pa.int64(), **PREDICTOR_TYPES}
    applicants = [
        {**_generate_subscriber(rng), **rng.choice([{}, {}, {}, {"device": "Phone"}])}
        for _ in range(120)
    ]
    subscribers = [_generate_subscriber(rng) for _ in range(400)]
    subscribers.append({**subscribers[0], "device": "Phone", "avgbill": None})
    tables = {
        "subscribers": (
            _inject_dirty_data(rng, subscribers, SUBSCRIBER_TYPES)
            + [subscribers[1]] * 200,
            SUBSCRIBER_TYPES,
        ),
        "applicants": (
            _inject_dirty_data(rng, applicants, applicant_schema),
            applicant_schema,
        ),
        "bill_feed": (
            _generate_feed(rng),
            {
                "message_id": pa.int64(),
                "received_at": TIMESTAMP_TYPE,
                **OBSERVATION_TYPES,
            },
        ),
        "usage_panel": _generate_usage_panel(rng),
        "crm_profiles": _generate_crm_profiles(rng),
        "bill_estimates": _generate_estimates(rng),
        "billing_csv": _build_archive(
            rng, BILLING_HEADER, _generate_billing_lines(rng)
        ),
        "dealer_csv": _build_archive(rng, DEALER_HEADER, _generate_dealer_lines(rng)),
        "run_settings": _build_run_settings(),
    }
    for name, (rows, schema) in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], pa.schema(schema))
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
