"""Edge-case and malformed input rows for the jobs.

All data here, including the malformed JSON and the passwords, is synthetic test data.
"""

import math
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.plans.sensors.readings import INDOOR, OUTDOOR
from millrace.sources.tables import SCHEMAS, table_path
from tests.building import change, assign_offsets, from_epoch_ms, reading, make_record

NOON_MS = 1_705_320_000_000
NEW_ID_START = 10**15

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "{}",
    "[]",
    '[{"value":1,"timestamp":1,"title":"t","id":1}]',
    '{"value":1,"timestamp":1,"title":"t","id":1} trailing',
    '{"value":1,"timestamp":1,"title":"t","id":1}{"value":2}',
    '{"value":1,"timestamp":1,"title":"t","id":1}}',
    '{"value":1,"timestamp":1,"title":"t","id":1},{}',
    "{'value':1,'timestamp':1,'title':'t','id':1}",
    '{"value":1,"timestamp":01,"title":"t","id":1}',
    '{"value":1,"timestamp":1,"title":"t","id":1,"cut":{"a":1}',
    '{"value":"x","timestamp":1,"title":"t","id":"x","cut":[}',
]

_READING_BODIES = [
    ' \t{ "value" : 1e1 , "timestamp" : 1705320000001, "id": 7, "sensorId": true }\n',
    '{"more":{"value":99,"brace":"}"},"value":-3,"timestamp":1705320000002,"id":{"a":[1]}}',
    '{"Value":1,"TIMESTAMP":1705320000003,"id":"é😀","sensorId":"th-fast-a"}',
    '{"value":"NaN","timestamp":1705320000004,"id":"","sensorId":"th-fast-b"}',
    '{"value":"","timestamp":1705320000005}',
    '{"value":[1,{"timestamp":5}],"timestamp":1705320000006}',
    '{"timestamp":{"value":5},"value":2}',
    '{"value":true,"timestamp":"1705320000007"}',
    '{"value":2,"timestamp":1705320000008.0}',
    '{"value":2,"timestamp":17e11}',
    '{"timestamp":9223372036854775808,"value":2}',
    '{"value":2,"timestamp":[2024,2,30,0,0]}',
    '{"value":2,"timestamp":[2024,2,29,23,59,60]}',
    '{"value":2,"timestamp":[2024,3,10,2,30,1,999999999]}',
    '{"value":2,"timestamp":[1969,12,31,23,59,59,999500000]}',
    '{"value":2,"timestamp":[2024,1,1,0]}',
    '{"value":2,"timestamp":[2024,1,1,0,0,null]}',
    '{"value":2,"timestamp":[2024,1,1,0,0,1.0]}',
    '{"value":2,"timestamp":[2024,1,1,0,0,"1"]}',
]


def _make_temperature_log() -> list[dict]:
    bodies = [*MALFORMED_BODIES, *_READING_BODIES]
    edge_cases = [
        (-7_000, 5.0),
        (-1, -3.0),
        (0, -15.0),
        (1, 60.0),
        (4_999, 50.0),
        (5_000, -14.5),
    ]
    return [
        *[
            reading(ts_ms, value, INDOOR, "", partition=90)
            for ts_ms, value in edge_cases
        ],
        *[
            reading(ts_ms + 1_000, 1.0, OUTDOOR, "", partition=90)
            for ts_ms, _ in edge_cases
        ],
        *[make_record(INDOOR, body, "ödd 😀", 91, NOON_MS) for body in bodies],
        *[
            reading(NOON_MS, 21.0, sensor="copied", partition=90 + i % 3)
            for i in range(200)
        ],
        reading(NOON_MS, 3.0, "cellar-temperature"),
    ]


def _make_topic_log() -> list[dict]:
    quote = {"symbol": "ÄÖÜ😀ß", "name": "n", "price": 1, "timestamp": NOON_MS}
    bodies_by_topic = {
        "sentences": ["", "...", " a_1,B!", "Ünï b\n", "é", "apple\r\nAPPLE " * 300],
        "prices": [
            quote,
            {**quote, "timestamp": 3 * 10**14},
            {**quote, "symbol": 12, "price": -1},
        ],
        "customers": [
            {"id": 2**31},
            {"id": -(2**31), "name": 5},
            {"id": 1.0},
            {"id": "1"},
        ],
        "notes": [
            {"title": 5},
            {"title": 'a "b"\né', "Title": None, "": [1, {"x": None}]},
        ],
        "connect-lines": [
            {"schema": {}, "payload": "a\r\nb\rc\n"},
            {"schema": {}, "payload": '{"line":"quoted"}'},
            {"schema": {}, "payload": {"line": 1}},
            {"schema": {}, "payload": [1, 2]},
            {"schema": {}, "payload": {}},
            {"schema": "{}", "payload": "unwrapped"},
            {"schema": [], "payload": "unwrapped"},
        ],
        "db-changes": [
            change("u", {"id": 1, "title": "new"}, 1),
            change("c", {"id": 1, "title": "old"}, 7, "log.10"),
            change("d", {"id": 2}, 2),
            change("c", {"id": 2, "likes": 1}, 1),
            change("c", {"likes": "many", "id": 3, "title": 4}, 1),
            change("c", {"id": "4"}, 1),
            change("c", {"id": 5}, 1.5),
            change("c", {"id": 6}, 1, db="Blog"),
            change("x", {"id": 7}, 1),
        ],
        "producer-sends": [{"partition": "3", "event": "acked"}, {"event": "Sent"}],
        "producer-metrics": [{"group": 1, "name": "request-rate", "value": -1}],
        "word-counts": ["1" * 19, "7\n"],
        "product-prices": ["1", ""],
    }
    keys = [
        "+7",
        "-0",
        " 7",
        "2147483648",
        "-2147483648",
        "😀",
        "",
        ".7",
        "a.",
        "a.-1",
        "..+2",
        "٣",
    ]
    return [
        *[
            make_record(topic, body, "apple", 90, NOON_MS)
            for topic, topic_bodies in bodies_by_topic.items()
            for body in [*MALFORMED_BODIES, *topic_bodies]
        ],
        *[make_record("customers", "{}", key, 91, NOON_MS) for key in keys],
        *[make_record("notes", "{}", key, 91, NOON_MS) for key in keys],
    ]


def _make_write_requests() -> list[dict]:
    account = {
        "username": "😀😀",
        "age": 1,
        "password": "a1!\n\n\n\n\n",
        "phone": "+(12)\t34\x0b",
    }
    offer = {
        "category": "\tCAR\n",
        "model": f" {NEW_ID_START} ",
        "engine": "DIESEL",
        "transmission": "MANUAL",
        "build_year": 1900,
        "mileage": 1,
        "price": math.inf,
    }
    book = {
        "title": " ab ",
        "author": " \t",
        "price": Decimal("0.00"),
        "pub_year": 2024,
    }
    requests = [
        *[("account", "create", {"account": account})] * 3,
        ("account", "create", {"account": {**account, "username": "newline\n"}}),
        (
            "account",
            "create",
            {"batch_id": NEW_ID_START, "account": {**account, "username": "roleless"}},
        ),
        ("account", "create", {"batch_id": NEW_ID_START + 1}),
        ("account", "find", {}),
        *[("account", "delete", {"account_id": NEW_ID_START})] * 2,
        ("offer", "create", {"offer": offer}),
        ("offer", "create", {"offer": {**offer, "price": math.nan}}),
        ("offer", "create", {"offer": {**offer, "model": f"+{NEW_ID_START}"}}),
        (
            "offer",
            "create",
            {"offer": {**offer, "model": "9" * 19, "created_on": "29.02.2023"}},
        ),
        ("offer", "create", {"offer": {**offer, "created_on": "01.01.2024\n"}}),
        ("offer", "create", {"offer": {**offer, "created_on": "10.10.1582"}}),
        (
            "offer",
            "update",
            {"offer": offer, "offer_id": NEW_ID_START, "nested_seller_id": 1},
        ),
        (
            "offer",
            "update",
            {"offer": {**offer, "created_on": "x"}, "offer_id": NEW_ID_START + 1},
        ),
        ("book", "create", {"book": book, "book_id": NEW_ID_START}),
        ("book", "create", {"book": {**book, "pub_year": 2025, "author": "a b\x0bc"}}),
        ("book", "delete", {"book_id": NEW_ID_START + 9}),
        *[
            ("author", "delete", {"author_id": NEW_ID_START + index})
            for index in (0, 1)
        ],
        *[("book", "delete", {"book_id": NEW_ID_START})] * 2,
        *[
            ("author", "delete", {"author_id": NEW_ID_START + index})
            for index in (0, 0, 1)
        ],
    ]
    return [
        dict(
            request_id=request_id,
            received_at=from_epoch_ms(NOON_MS),
            entity=entity,
            verb=verb,
            **fields,
        )
        for request_id, (entity, verb, fields) in enumerate(requests, NEW_ID_START)
    ]


def _make_edge_case_rows(code_ids: dict[str, int]) -> dict[str, list[dict]]:
    prices = [math.nan, math.inf, 0.0, 0.125, 1.005, -2.675, 12_345_678_901.5, 0.0]
    offer = {
        "model_id": NEW_ID_START,
        "category": "CAR",
        "build_year": 2000,
        "mileage": 5,
    }
    offer |= {"engine": "éLAN", "transmission": "TWO WORDS"}
    book = {
        "title": "%_é",
        "publisher_id": code_ids["publisher"],
        "format_id": code_ids["format"],
    }
    return {
        "temperature_log": assign_offsets(_make_temperature_log(), count(65_530)),
        "topic_log": assign_offsets(_make_topic_log()),
        "write_requests": _make_write_requests(),
        "offset_ledger": [
            {
                "consumer": f"odd-{start}",
                "topic": INDOOR,
                "partition_no": 91,
                "next_offset": start,
            }
            for start in (None, -1, 65_536, 65_600, 2**62)
        ],
        "stock_prices": [
            {
                "price_id": price_id,
                "symbol": "😀" * 6,
                "name": "padded ",
                "price": price,
                "quoted_at": from_epoch_ms(NOON_MS + price_id % 3 * 0.6),
            }
            for price_id, price in enumerate(prices, NEW_ID_START)
        ],
        "accounts": [
            {
                "account_id": NEW_ID_START,
                "username": 'q"\\\t/😀',
                "age": 0,
                "active": False,
            },
            {
                "account_id": NEW_ID_START + 1,
                "last_name": "BRÖan",
                "age": 1,
                "username": "",
                "user_role": "admin",
                "market_roles": [None],
                "active": True,
                "created": from_epoch_ms(0.001),
            },
        ],
        "vehicle_models": [
            {
                "model_id": NEW_ID_START,
                "brand_id": code_ids["brand"],
                "category": "CAR",
                "start_year": 0,
            }
        ],
        "offers": [
            {**offer, "offer_id": offer_id, "price": price}
            for offer_id, price in enumerate(
                [0.5, 1.5, -0.4, math.nan, math.inf], NEW_ID_START
            )
        ],
        "authors": [
            {"author_id": author_id, "last_name": name}
            for author_id, name in enumerate(
                ["Bréo", "BREO", "breo ", "bre-o"], NEW_ID_START
            )
        ],
        "books": [
            {**book, "book_id": NEW_ID_START, "tags": [None, "cooking", "cooking"]}
        ],
        "book_authors": [
            {
                "book_id": NEW_ID_START + book_index,
                "author_id": NEW_ID_START + author_index,
            }
            for book_index, author_index in [
                (0, 0),
                (0, 1),
                (0, 2),
                (0, 9),
                (9, 1),
                (9, 3),
            ]
        ],
        "documents": [
            {"doc_id": NEW_ID_START, "text": ""},
            {"doc_id": NEW_ID_START + 1},
        ],
    }


def copy_with_edge_cases(source: Path, target: Path) -> str:
    """Copy the tables from ``source`` to ``target``, prepending the edge-case rows."""
    tables = {name: pq.read_table(table_path(source, name)) for name in SCHEMAS}
    code_ids = {
        row["list_name"]: row["code_id"] for row in tables["code_lists"].to_pylist()
    }
    edge_case_rows = _make_edge_case_rows(code_ids)
    for name, table in tables.items():
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, table]), table_path(target, name)
        )
    return str(target)
