"""Compare request replay with a sequential reference model. Names and passwords are synthetic."""

import random

import pytest

from millrace.plans.marketplace.accounts import get_update_columns
from millrace.plans.marketplace.offers import UPDATE_COLUMNS
from millrace.plans.marketplace.replay import validate_requests, replay_requests
from millrace.plans.requests import REQUESTS_TABLE
from millrace.sources.tables import SCHEMAS, read_tables
from tests.building import from_epoch_ms
from tests.comparing import assert_same_rows


def collect_by_id(table) -> dict:
    return {row[0]: row.asDict() for row in table.collect()}


class InMemoryMarketplace:
    """Reference model that applies validated requests sequentially to in-memory tables."""

    def __init__(self, requests_df, accounts, offers):
        tables = {"account": accounts, "offer": offers}
        self.rows = {name: collect_by_id(tables[name]) for name in tables}
        self.last_ids = {name: max(self.rows[name], default=0) for name in tables}
        self.columns = {name: tables[name].columns for name in tables}
        self.fixed = {"account": "username", "offer": "seller_id"}
        self.edited = {
            "account": get_update_columns(requests_df),
            "offer": UPDATE_COLUMNS,
        }

    def create(self, entity: str, request: dict) -> str:
        self.last_ids[entity] += 1
        accounts = self.rows["account"]
        new_id = self.last_ids[entity]
        if request.get("username") in {row["username"] for row in accounts.values()}:
            return "taken"
        if request.get("seller_id") not in (None, *accounts):
            return "unknown_seller"
        row = {name: request.get(name) for name in self.columns[entity]}
        self.rows[entity][new_id] = row | {f"{entity}_id": new_id}
        return "created"

    def update(self, entity: str, request: dict) -> str:
        row = self.rows[entity].get(request[f"{entity}_id"])
        immutable_col = self.fixed[entity]
        if row is None:
            return "not_found"
        if request[immutable_col] not in (None, row[immutable_col]):
            return f"{immutable_col}_changed"
        row.update({name: request[name] for name in self.edited[entity]})
        return "updated"

    def delete(self, entity: str, request: dict) -> str:
        key = request[f"{entity}_id"]
        if key not in self.rows[entity]:
            return "not_found"
        seller_ids = {row["seller_id"] for row in self.rows["offer"].values()}
        if entity == "account" and key in seller_ids:
            return "blocked"
        del self.rows[entity][key]
        return "deleted"


@pytest.fixture
def tangled(table):
    """Build input tables with many conflicting requests for a few usernames and row IDs."""
    rng, requests = random.Random(2), []
    vehicle = {
        "category": "CAR",
        "engine": "DIESEL",
        "transmission": "MANUAL",
        "model": "1",
    }
    for i in range(2_400):
        entity = rng.choice(["account", "offer"])
        verb = rng.choice(["create", "update", "update", *["delete"] * 3])
        account_id, offer_id = (i // 12 + rng.randrange(-7, 4) for _ in range(2))
        requests.append(
            {
                "request_id": i,
                "received_at": from_epoch_ms(i // 3),
                "entity": entity,
                "verb": verb,
                "account_id": account_id,
                "offer_id": offer_id,
                "nested_seller_id": rng.choice([account_id, account_id, None]),
                "account": {"username": f"user{i // 60}", "age": i % 30},
                "offer": {
                    **vehicle,
                    "build_year": 2000,
                    "mileage": i % 30,
                    "price": 1.0,
                },
            }
        )
    return (
        table(SCHEMAS[REQUESTS_TABLE], *requests, *requests[::7]),
        table(SCHEMAS["accounts"], {"account_id": 1, "username": "aa"}),
        table(
            SCHEMAS["offers"],
            {"offer_id": 1, "seller_id": 1},
            {"offer_id": 2, "seller_id": -9},
        ),
        table(SCHEMAS["vehicle_models"], {"model_id": 1}),
    )


@pytest.fixture
def sample(spark, data_dir):
    return read_tables(
        spark, data_dir, REQUESTS_TABLE, "accounts", "offers", "vehicle_models"
    )


@pytest.mark.parametrize("tables", ["sample", "tangled"])
def test_replay_matches_sequential_processing(request, output, tables):
    requests_df, accounts, offers, models = request.getfixturevalue(tables)
    reference = InMemoryMarketplace(requests_df, accounts, offers)
    outcomes = []
    validated = validate_requests(requests_df, models).items()
    steps = [
        (row.step, *kind, row.asDict())
        for kind, df in validated
        for row in df.collect()
    ]
    for _, entity, verb, payload in sorted(steps):
        outcome = payload.get("fault") or getattr(reference, verb)(entity, payload)
        outcomes.append((payload["request_id"], outcome))

    result = replay_requests(requests_df, accounts, offers, models, output)
    assert_same_rows(result.outcomes.select("request_id", "outcome"), outcomes)
    for entity, rows in reference.rows.items():
        expected = [tuple(row.values()) for row in rows.values()]
        assert_same_rows(result.tables[f"{entity}s"].collect(), expected)
    assert {"created", "updated", "deleted", "taken", "blocked"} <= {
        code for _, code in outcomes
    }
