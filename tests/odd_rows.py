"""Generate small source tables dense with edge cases. All names, documents and corrupt values are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import Tables, days_from, make_request_info

# Date ranges that span a year boundary, a leap day and the default run time.
DAYS = [
    *days_from("2023-12-27", 9),
    *days_from("2024-02-26", 9),
    *days_from("2025-05-19", 61),
]
RECENT_DAYS = DAYS[-24:]

FEEDS = [
    (
        1,
        "main",
        "north",
        ["USDMXN", "USDEUR", "USDMXN", "USDXCG", "usdjpy", None, "USDZZZ"],
        3,
        7,
    ),
    (2, "día's desk", "north", ["USDMXN", "USDJPY"], None, None),
    (3, "main ", "south", None, 0, None),
    (-4, "", "south", [], None, 1),
    (5, "idle", "east", ["USDMXN"], None, None),
]
FEED_IDS = [1, 1, 1, 2, 2, 3, -4, 99]
PROCESSES = ["main", "main", "main", "día's desk", "main ", "", "MAIN"]
PAIRS = ["USDMXN", "USDEUR", "USDJPY", "USDCHF", "USDPAB", "USDXAU"]
EDGE_CASE_RATES = [
    None,
    0,
    "-3.5",
    "0.0000000001",
    "999999.9999999999",
    "175",
    "17.5",
    "17.500875",
]

NON_OBJECT_BODIES = [
    "",
    " ",
    "null",
    "true",
    "17",
    '"text"',
    "<html>Bad gateway</html>",
    "[]",
    '[{"success": true}]',
]
MALFORMED_JSON_BODIES = [
    '{"success": true',
    '{"success": true} x',
    '{"success": true}{"success": true}',
    "{'success': true}",
]
UNSUCCESSFUL_BODIES = [
    "{}",
    '{"success": false}',
    '{"success": "true"}',
    '{"success": 1}',
    '{"success": null}',
]
UNSUCCESSFUL_BODIES += ['{"Success": true}', '{"result": {"success": true}}']
EDGE_CASE_QUOTES = [
    None,
    {},
    [],
    "none",
    {"usdmxn": 1, "USDZZZ": 2.61e-05, "USDXCG": 1.79, "USD MXN": 3},
]
EDGE_CASE_QUOTES += [
    {"USDMXN": value, "USDEUR": 0.9}
    for value in (None, "n/a", "17.5", True, 0, -1, 1e30, 5e-11, [1])
]
EDGE_CASE_DATE_LISTS = [
    None,
    "{}",
    '{"dates": null}',
    '{"dates": "2025-07-01"}',
    '{"dates": ["2025-07-01"',
    "[]",
    make_request_info(),
]
EDGE_CASE_DATE_LISTS += [
    make_request_info("2025-07-01", day)
    for day in (None, "2025-02-30", "2025-7-1", 20250701, "2025-07-01 ")
]


def _random_timestamp(random: Random, day: str) -> datetime:
    """Return a timestamp near ``day``, drawn from a small set of offsets so that ties are common."""
    hours = random.choice([-1, 0, 6, 20, 20, 20.5, 21, 24, 24 * 7, 24 * 12])
    return datetime.fromisoformat(day) + timedelta(
        hours=hours, microseconds=random.choice([0, 0, 0, 1, -1])
    )


def _maybe_null(random: Random, value: object) -> object:
    return None if random.random() < 0.08 else value


def _random_body(random: Random, day: str) -> str:
    if random.random() < 0.3:
        return random.choice(
            NON_OBJECT_BODIES + MALFORMED_JSON_BODIES + UNSUCCESSFUL_BODIES
        )
    quotes = {
        "USDMXN": round(random.uniform(17, 19), 12),
        "USDJPY": random.randint(140, 150),
    }
    payload = {
        "date": random.choice([day, day, day, "2025-01-01", None]),
        "quotes": random.choice(EDGE_CASE_QUOTES) if random.random() < 0.3 else quotes,
        "success": True,
    }
    return json.dumps(payload, indent=random.choice([None, 2])) + random.choice(
        ["", "\n"]
    )


def _random_file_name(random: Random, day: str) -> str:
    edge_case_names = [
        f"{day}.JSON",
        f"{day}.json.tmp",
        f"{day}.err",
        f"{day} (día 2) 100%.json",
        "2025-02-30.json",
        "_a.json",
    ]
    return random.choice(edge_case_names) if random.random() < 0.2 else f"{day}.json"


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + random.choices(rows, k=len(rows) // 8)
    return random.sample(rows, len(rows))


def _populate_control_tables(random: Random, tables: Tables) -> None:
    statuses = ["Requested", "Failed", "Completed"] * 4 + [
        "Failed: 2",
        "Failed ",
        "Failed: 2\n",
        "requested",
        None,
    ]
    requests, extracted_dates, responses = [], [], []
    for request_id in range(-5, 115):
        process, dates = random.choice(PROCESSES), random.choices(
            RECENT_DAYS, k=random.choice([1, 1, 2, 3])
        )
        info = (
            random.choice(EDGE_CASE_DATE_LISTS)
            if random.random() < 0.25
            else make_request_info(*dates)
        )
        requested_at, ended_at = (
            _maybe_null(random, _random_timestamp(random, dates[0])) for _ in range(2)
        )
        requests.append(
            (
                request_id,
                _maybe_null(random, process),
                random.choice(statuses),
                info,
                requested_at,
                ended_at,
            )
        )
        for day in random.choice([[], dates, dates, [random.choice(RECENT_DAYS)]]):
            status = random.choice(
                ["Completed"] * 6 + ["Failed"] * 4 + ["Running", "completed"]
            )
            logged_request_id = random.choice([request_id] * 9 + [999])
            extracted_dates.append(
                (
                    logged_request_id,
                    random.choice([process] * 9 + ["other"]),
                    day,
                    status,
                    1,
                    requested_at,
                    ended_at,
                )
            )
    for response_id in range(300):
        day = random.choice(RECENT_DAYS)
        http_status = random.choice([200] * 9 + [206, 503, None])
        body = _maybe_null(random, _random_body(random, day))
        responses.append(
            (
                response_id,
                random.choice(PROCESSES),
                day,
                _random_timestamp(random, day),
                http_status,
                body,
            )
        )
    tables.put("ct_request_info", requests)
    tables.put("ct_extracted_dates", _with_duplicates(random, extracted_dates))
    tables.put("api_responses", responses)


def _files(random: Random, tables: Tables) -> None:
    landing_files, loaded_files = {}, {}
    for day in random.choices(DAYS, k=250) + random.choices(RECENT_DAYS, k=150):
        feed_id = random.choice(FEED_IDS)
        name = _random_file_name(random, day)
        modified_at = _random_timestamp(random, day)
        version = (feed_id, name, modified_at.replace(microsecond=0))
        if random.random() < 0.8:
            loaded_files[version] = _maybe_null(random, _random_body(random, day))
        if random.random() < 0.5:
            subdir = random.choice(
                ["", "", "", "backup/", "backup/", "Backup/", "old/deep/"]
            )
            landing_files[feed_id, subdir + name] = (
                version[2],
                _random_body(random, day),
            )
    tables.put("landing_files", [(*key, *file) for key, file in landing_files.items()])
    tables.put(
        "fx_raw",
        _with_duplicates(
            random, [(*version, data) for version, data in loaded_files.items()]
        ),
    )


def _populate_wide_rates(random: Random, tables: Tables) -> None:
    rows = []
    for day in random.choices(DAYS, k=330):
        mxn_rate = (
            random.choice(EDGE_CASE_RATES)
            if random.random() < 0.3
            else round(random.uniform(17, 19), 4)
        )
        row_id = _maybe_null(random, random.randrange(2000))
        updated_at = _maybe_null(random, _random_timestamp(random, day))
        other_rates = (random.choice([None, 0.9, 0]), random.choice([None, 1.79]))
        rows.append(
            (
                row_id,
                random.choice(FEED_IDS),
                _maybe_null(random, day),
                mxn_rate,
                *other_rates,
                updated_at,
            )
        )
    columns = "id feed_id date_val usdmxn usdeur usdxcg updated_at"
    tables.put("cv_exchange_rates", _with_duplicates(random, rows), columns)


def _populate_change_log(random: Random, tables: Tables) -> None:
    quotes = []
    for day in DAYS:
        eur_rate = random.randint(890, 910) / 1000
        market_rates = {
            "USDMXN": random.uniform(17, 18),
            "USDEUR": eur_rate,
            "USDCHF": eur_rate * 2,
            "USDPAB": 1,
            "usdmxn ": 17,
        }
        for feed_id in (1, 2, 3, 99):
            for pair, rate in market_rates.items():
                for _ in range(random.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                    quoted_rate = round(rate * (1.02 if feed_id == 3 else 1), 4)
                    quoted_rate = (
                        random.choice(EDGE_CASE_RATES)
                        if random.random() < 0.06
                        else quoted_rate
                    )
                    quotes.append(
                        (
                            feed_id,
                            pair,
                            day,
                            quoted_rate,
                            _random_timestamp(random, day),
                        )
                    )
    # Simulate a hot key: revisions to one day of one series make up a third of the log.
    hot_day = "2025-07-06"
    for _ in range(len(quotes) // 2):
        quotes.append(
            (
                1,
                "USDMXN",
                hot_day,
                random.choice([17, 17, 18, None]),
                _random_timestamp(random, hot_day),
            )
        )
    quotes.append((7, "USDMXN", "1989-12-29", 2.7, datetime(1989, 12, 31)))
    indexed_quotes = enumerate(random.sample(quotes, len(quotes)), start=-3)
    tables.put(
        "rate_history",
        _with_duplicates(
            random, [(quote_id, *row) for quote_id, row in indexed_quotes]
        ),
    )


def populate_edge_case_tables(tables: Tables, seed: int = 0) -> Tables:
    """Populate every source table with edge-case rows. The output is deterministic for a given seed."""
    random = Random(seed)
    tables.put("rate_feeds", FEEDS)
    tables.put("currency_pairs", [(pair, pair[3:], "fiat") for pair in PAIRS])
    for populate in (
        _populate_control_tables,
        _files,
        _populate_wide_rates,
        _populate_change_log,
    ):
        populate(random, tables)
    timestamps = [
        _random_timestamp(random, day)
        for day in ["1980-01-01", *DAYS, "2024-09-01", "2031-01-01"]
    ]
    events = [
        (event_id, _maybe_null(random, ts), _maybe_null(random, event_id / 4))
        for event_id, ts in enumerate(timestamps)
    ]
    tables.put("events", _with_duplicates(random, events))
    return tables
