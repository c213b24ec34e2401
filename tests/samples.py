"""Synthetic payments, fraud reports and scores for tests. Malformed values are synthetic too."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from swipewatch.schema import TABLE_SCHEMAS

START = datetime(2023, 9, 28, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)


def at(hours=0.0, days=0):
    return START + timedelta(days=days, hours=hours)


def make_payment(event_id, time=START, account="a", merchant="m", amount=10.0, **other):
    return {
        "event_id": event_id,
        "transaction_time": time,
        "received_time": time,
        "account_number": account,
        "merchant_id": merchant,
        "mcc": "0742",
        "merchant_country": "826",
        "merchant_zip": None,
        "pos_entry_mode": 5,
        "transaction_amount": amount,
        "available_cash": 100.0,
        **other,
    }


def make_report(event_id, time):
    return {"event_id": event_id, "reported_time": time}


def make_arrow_table(name, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, records, name="card_transactions"):
    return spark.createDataFrame(make_arrow_table(name, records), TABLE_SCHEMAS[name])


def write_tables(data_dir, **tables):
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(n_history=700, n_incoming=300, seed=7):
    """Generate tables with ties, duplicates, nulls and unusual strings, skewed to one account, merchant and timestamp."""
    rng = random.Random(seed)

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 0.35 else rng.choice(other_values)

    def make_random_payment(event_id, time):
        return make_payment(
            event_id,
            time,
            account=skewed_choice(
                "007", ["7", "", " 7", "Ä", "shared", *(f"a{n}" for n in range(25))]
            ),
            merchant=skewed_choice(
                "big", ["Big", "", "shared", "𝟘", "�", *(f"m{n}" for n in range(40))]
            ),
            amount=skewed_choice(
                0.1,
                [
                    0.0,
                    -5.25,
                    25.0,
                    25.01,
                    75.0,
                    150.0,
                    *(rng.randrange(30000) / 100 for _ in range(9)),
                ],
            ),
            mcc=rng.choice([None, "0742", "742", "a.b", "A.B", "`"]),
            merchant_country=skewed_choice("826", ["003", "826", "840"]),
            merchant_zip=skewed_choice(
                None,
                [
                    None,
                    "",
                    " ",
                    "nan",
                    "NULL",
                    "E1",
                    "e1",
                    "𝟘𝟙A7",
                    'Q"2, \\rear',
                    "missing_zip",
                ],
            ),
            pos_entry_mode=rng.choice([0, 1, 5, 7, 79, 81, 99, 100]),
            available_cash=rng.choice([None, 0.0, -100.0, 500.0, 500.0, 250000.0]),
        )

    def add_duplicates(records):
        return rng.sample(
            [*records, *records[::9], *[records[3]] * 60],
            len(records) + len(records[::9]) + 60,
        )

    history = [
        make_random_payment(
            f"h{n}",
            skewed_choice(
                at(30), [at(6 * rng.randrange(28)) + n % 2 * ONE_MICROSECOND]
            ),
        )
        for n in range(n_history)
    ]
    history += [
        make_payment("huge", at(1), "007", "big", 2e9),
        make_payment("lone", at(2), "only fraud", "once"),
    ]

    incoming = []
    for n in range(n_incoming):
        received_time = at(6 * rng.randrange(24), days=31)
        delay = (
            rng.choice(
                [timedelta(hours=hours) for hours in (0, 0, 6, 18, 24, 800, -72)]
            )
            + n % 3 // 2 * ONE_MICROSECOND
        )
        record = (
            history[n]
            if n < 8
            else make_random_payment(
                f"h{n}" if n < 16 else f"n{n}", received_time - delay
            )
        )
        incoming.append({**record, "received_time": received_time})
    incoming.append(
        make_payment(
            "stranger",
            at(days=33),
            "new account",
            "new merchant",
            3e9,
            mcc="9999",
            pos_entry_mode=3,
        )
    )

    delays = [timedelta(hours=hours) for hours in (-6, 0, 6, 24, 72, 720, 721, 2400)]
    reported_payments = rng.sample(history[:n_history], 90) + rng.sample(incoming, 60)
    reports = [
        make_report(
            payment["event_id"], payment["transaction_time"] + rng.choice(delays)
        )
        for payment in reported_payments * 2
    ]
    reports += [
        make_report("lone", at(3)),
        make_report("orphan", at(4)),
        make_report("orphan", None),
        make_report("h0", None),
    ]

    scores = [
        {"event_id": payment["event_id"], "scorer": scorer, "score": rng.choice(values)}
        for payment in [*history, make_payment("unknown")]
        for scorer, values in {
            "fine": [None, 0.5, 0.07, 0.29, 0.58, rng.random(), rng.random()],
            "Rule": [0.0, 0.0, 1.0],
            "flat": [0.5],
        }.items()
        if rng.random() < 0.7
    ]
    scores.append({"event_id": "lone", "scorer": "single", "score": 0.9})

    centroids = [
        ("E1", "826", 51.5, -0.1),
        ("E1", "840", 10.0, 179.9),
        ("", "840", 10.0, -179.9),
    ]
    centroids += [
        ("nan", "826", None, 3.0),
        ("missing_zip", "826", -33.0, 151.0),
        ("𝟘𝟙A7", "826", 51.5, -0.1),
    ]
    return {
        "card_transactions": add_duplicates(history),
        "incoming_transactions": add_duplicates(incoming),
        "fraud_reports": add_duplicates(reports),
        "scorer_log": add_duplicates(scores),
        "zip_centroids": [
            dict(zip(("zip", "country", "latitude", "longitude"), centroid))
            for centroid in centroids
        ],
    }
