"""Small random source tables with many nulls, ties, duplicates, late rows and changed foreign keys.

All data, including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

# Boundary cases: the initial cursor, a daylight-saving gap, quarter end, a Sunday and the holdout.
BOUNDARY_TIMESTAMPS = (
    "2022-01-01 00:00",
    "2022-03-13 02:00",
    "2022-03-31 23:00",
    "2022-04-01 00:00",
    "2022-05-01 00:00",
    "2022-06-01 00:00",
)
OFFSET_SECONDS = (-1, 0, 0, 0.25, 1, 59.5, 60, 900, 901, 3600, 7200, 90_000)
MALFORMED_PAYLOADS = (None, "", "[]", "<html>", '{"_id": "cut', "null")

ORDER_KEYS = [f"o{n}" for n in range(120)]
RESTAURANT_KEYS = ["", "R1", "é", *(f"r{n}" for n in range(6))]
USER_KEYS = [f"u{n}" for n in range(16)]
PRODUCT_KEYS = [f"p{n}" for n in range(7)]
COURIER_KEYS = [f"c{n}" for n in range(6)]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    return _DirtyDataGenerator(seed).tables()


class _DirtyDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        self.placed = {key: self.time() for key in ORDER_KEYS}
        ranks = [(1, "Low", 3, None), (2, "Mid", None, 500), (3, "Tie", 5, 500)]
        ranks += [
            (4, "Top", 9, 2000),
            (-1, "Old", 1, 1),
            (6, None, 2, 9),
            (7, "Minus", -2, 0),
        ]
        rank_columns = ("id", "name", "bonus_percent", "min_payment_threshold")
        cursors = {
            "bonus_outbox": '{"last_loaded_id": "40"}',
            "order_docs": '{"last_loaded_ts": "2022-04-01 00:00:00.25"}',
            "user_docs": '{"last_loaded_ts": "soon"}',
        }
        return {
            "order_docs": self.log(self.order() for _ in range(330)),
            "restaurant_docs": self.log(self.restaurant() for _ in range(50)),
            "user_docs": self.log(self.user() for _ in range(60)),
            "courier_records": self.log(self.courier() for _ in range(30)),
            "delivery_records": self.log(self.delivery() for _ in range(420)),
            "bonus_outbox": [{"id": 3 * n - 6, **self.event()} for n in range(520)],
            "bonus_users": [
                {"id": n, "order_user_id": self.pick(USER_KEYS)} for n in range(-1, 14)
            ],
            "bonus_ranks": [dict(zip(rank_columns, rank)) for rank in ranks],
            "load_cursors": [
                {"id": n, "workflow_key": key, "workflow_settings": settings}
                for n, (key, settings) in enumerate(cursors.items())
            ],
        }

    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def some(self, factory, max_size: int):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def time(self) -> datetime:
        return self.after(datetime.fromisoformat(self.choice(BOUNDARY_TIMESTAMPS)))

    def after(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(seconds=self.choice(OFFSET_SECONDS))

    def price(self) -> Decimal | None:
        return self.pick(
            [Decimal("0.05"), Decimal("99.99"), Decimal(100), Decimal(250)]
        )

    def product(self, order_key: str) -> str | None:
        """Return a shared product key or, occasionally, one unique to this order."""
        return self.pick([*PRODUCT_KEYS, f"special {order_key}"])

    def amount(self):
        edge_cases = [-7.5, "12.345", "-0.005", "1,50", "n/a", None]
        return self.choice(
            edge_cases if self.random() < 0.15 else [0, 10, "20", 99.99, 2500.005, 3000]
        )

    def payload(self, **fields) -> str | None:
        if self.random() < 0.03:
            return self.choice(MALFORMED_PAYLOADS)
        sampled_fields = [field for field in fields.items() if self.random() > 0.01]
        self.shuffle(sampled_fields)
        return json.dumps(
            dict(sampled_fields), default=str, indent=self.choice([None, 1])
        )

    def log(self, versions) -> list[dict]:
        versions = list(versions)
        reads = enumerate(zip(sorted(self.time() for _ in versions), versions))
        records = [
            {"read_seq": 10 * n, "read_at": ts, **version} for n, (ts, version) in reads
        ]
        records += self.sample(records, len(records) // 10)
        self.shuffle(records)
        return records

    def order(self) -> dict:
        key = self.choice(ORDER_KEYS)
        statuses = ["CLOSED"] * 8 + ["CANCELLED", "CANCELLED", "OPEN", "closed "]

        def make_order_item() -> dict:
            name = self.choice(["Soup", "Soup", "Щи", None])
            quantity = self.pick([1, 1, 2, 3, 0, -1])
            product_key = self.product(key)
            return {
                "id": product_key,
                "name": name,
                "price": self.price(),
                "quantity": quantity,
            }

        def make_status_update() -> dict:
            return {
                "status": self.pick(statuses),
                "dttm": self.maybe(self.after(self.placed[key])),
            }

        return {
            "_id": key,
            "date": self.maybe(
                self.placed[key] if self.random() < 0.9 else self.time()
            ),
            "final_status": self.pick(statuses),
            "restaurant": self.maybe(
                {"id": self.pick([*RESTAURANT_KEYS * 3, "unknown"])}
            ),
            "user": {"id": self.pick([*USER_KEYS * 2, "unknown"])},
            "order_items": self.some(make_order_item, 6),
            "statuses": self.some(make_status_update, 4),
            "remark": self.choice(
                [None, 'a: "b", c\\', "line\nbreak\r \x1f \\u001F 🍵\u2028"]
            ),
            "update_ts": self.maybe(self.time()),
        }

    def restaurant(self) -> dict:
        return {
            "_id": self.choice(RESTAURANT_KEYS),
            "name": self.choice([None, *["Inn", "Inn ", "Трактир"] * 3]),
            "menu": self.some(
                lambda: {"_id": self.pick(PRODUCT_KEYS), "price": self.price()}, 8
            ),
            "update_ts": self.maybe(self.time()),
        }

    def user(self) -> dict:
        return {
            "_id": self.choice(USER_KEYS),
            "name": self.pick(["", "Sam", "Саша"]),
            "login": self.pick(["sam", "Sam", "sam ", "kim"]),
            "update_ts": self.maybe(self.time()),
        }

    def courier(self) -> dict:
        return {
            "payload": self.payload(
                _id=self.pick(COURIER_KEYS), name=self.pick(["Kim", " Женя"])
            )
        }

    def delivery(self) -> dict:
        order_key = self.choice(ORDER_KEYS)
        order_ts = self.placed[order_key] + timedelta(
            seconds=self.choice([0, 0, 0, 0, 0.4, 0.4, 1, 7])
        )
        payload = self.payload(
            delivery_id=self.maybe(f"d{self.randrange(240)}"),
            order_id=self.maybe(order_key),
            courier_id=self.pick([*COURIER_KEYS * 3, "unknown"]),
            order_ts=self.maybe(order_ts),
            delivery_ts=self.maybe(self.after(order_ts)),
            address=self.pick(
                [" ", f" {self.randrange(900)} Lane", f"{self.randrange(900)} Lane"]
            ),
            rate=self.choice([5] * 12 + [4, 4, 4, "5", 3, 0, "five", 4.5, None]),
            sum=self.amount(),
            tip_sum=self.amount(),
            extra=self.choice([True, {"b": [1], "a": None}, []]),
        )
        return {"payload": payload}

    def event(self) -> dict:
        order_key = self.choice(ORDER_KEYS)

        def make_product_payment() -> dict:
            amount_fields = ("product_cost", "bonus_payment", "bonus_grant")
            amounts = {name: self.amount() for name in amount_fields}
            return {"product_id": self.product(order_key), **amounts}

        event_types = (
            ["bonus_transaction"] * 6
            + ["user_balance"] * 2
            + ["user_rank", "USER_RANK"]
        )
        payload = self.payload(
            user_id=self.pick([*range(8), "3", "x"]),
            order_id=self.maybe(order_key),
            product_payments=self.some(make_product_payment, 7),
            rank_id=self.pick([1, 2, "4", 7, 99]),
            balance=self.amount(),
        )
        event_ts = self.maybe(self.after(self.placed[order_key]))
        return {
            "event_ts": event_ts,
            "event_type": self.pick(event_types),
            "event_value": payload,
        }
