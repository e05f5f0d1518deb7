"""Generate small synthetic raw tables with a high density of edge cases for the tests.

Timestamps fall on a coarse grid, so ties and exact boundary values are common. GPS tracks cross
the antimeridian, circle a pole and pass through (0, 0). Each table is skewed, with one hot key
holding a third of its rows.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from doorstep.feeds import FEEDS, GPS, INVENTORY, ORDERS, STATUS, Feed

START = datetime(2025, 3, 23, 22, 30, tzinfo=UTC)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}

COURIERS = [
    "C1",
    "c1",
    " C1",
    "C2",
    "Ć3",
    "C4",
    "C5",
    "C6",
    "C7",
    "C8",
    "C9",
    "D1",
    "D2",
    "D3",
]
SHARED_COURIER = "C0"
TOWN_COORDINATES = [
    (10.0, 179.9995),
    (89.9995, 30.0),
    (0.0002, -0.0002),
    (-33.9, -70.7),
]
ORDER_IDS = [9_000_000_000 + i * 300_007 for i in range(120)]
ITEM_IDS = [7_000_000_000 + i for i in range(30)]
EDGE_CASE_STRINGS = [
    'say "hi"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "cr\r",
    "back\\",
    " pad ",
    "\t",
    "🚲",
    "",
]
ORDER_STATUS_VARIANTS = [
    *["delivered", " Complete ", "pending", "In Progress", "processing"] * 3,
    *["CANCELED", "cancelled", "completed", "\tpending", " TEST", "test", "", None],
]
EVENT_STATUS_VARIANTS = {
    "picked_up": ["picked_up", " Pickup", "COLLECTED"],
    "in_transit": ["in_transit", "on_the_way", "Shipped "],
    "delivered": ["delivered", "completed"],
    "other": ["canceled", "cancelled", "complete", "delivered\t", "", None],
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    generator = _DataGenerator(seed)
    rows_by_feed = {
        "orders": generator.orders(600),
        "inventory": generator.inventory(260),
        "status": generator.status_events(),
        "gps": generator.pings(),
    }
    tables = {
        f"{feed.name}_landed": generator.landed(feed, rows_by_feed[feed.name])
        for feed in FEEDS
    }
    tables["orders_source"] = _to_arrow_table(
        generator.orders(100) + rows_by_feed["orders"][:100], ORDERS
    )
    tables["inventory_docs"] = generator.documents()
    tables["status_messages"] = generator.messages(STATUS, rows_by_feed["status"])
    tables["gps_messages"] = generator.messages(GPS, rows_by_feed["gps"][::2])
    tables["csv_files"] = generator.csv_files(rows_by_feed)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _to_arrow_table(rows: list[dict], feed: Feed, *string_columns: str) -> pa.Table:
    column_types = {**feed.columns, **dict.fromkeys(string_columns, "string")}
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


class _DataGenerator(random.Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def instant(self) -> datetime:
        return START + timedelta(seconds=30 * self.randrange(400))

    def time_text(self, timestamp: datetime) -> str | None:
        variants = [
            *[timestamp.isoformat().replace("+00:00", "Z")] * 4,
            timestamp.astimezone(timezone(-timedelta(hours=3, minutes=30))).isoformat(),
            timestamp.astimezone(timezone(timedelta(hours=2))).isoformat(" "),
            f" {timestamp.replace(tzinfo=None)} ",
        ]
        edge_cases = [
            None,
            "",
            "n/a",
            "1741953900",
            "2025-02-30",
            "2025-03-24",
            "2000-01-01T00:00:05Z",
        ]
        return self.rarely(self.choice(variants), *edge_cases)

    def orders(self, count: int) -> list[dict]:
        edge_case_prices = [
            None,
            math.nan,
            math.inf,
            -2.675,
            99_999_999.995,
            99_999_999.99,
            1e-7,
        ]
        day_offsets = [0, 0, 0, 0, 0, 1, 7, 14, 15]
        return [
            {
                "order_id": self.rarely(
                    self.choice([*ORDER_IDS, *ORDER_IDS[:1] * 60]), None
                ),
                "customer_id": self.rarely(3_000_000_000 + self.randrange(8), None),
                "item_id": self.rarely(
                    self.choice([*ITEM_IDS, *ITEM_IDS[:1] * 15]), None, 5
                ),
                "quantity": self.rarely(self.randrange(1, 4), None, 0, -1, 2**31 - 1),
                "price": self.rarely(
                    self.choice([1.005, 2.5, 10.0]), *edge_case_prices
                ),
                "status": self.choice(ORDER_STATUS_VARIANTS),
                "order_ts": self.time_text(
                    START
                    - timedelta(
                        days=self.choice(day_offsets),
                        minutes=10 * self.randrange(-12, 6),
                    )
                ),
                "note": self.choice([None, *EDGE_CASE_STRINGS]),
            }
            for _ in range(count)
        ]

    def inventory(self, count: int) -> list[dict]:
        names = [
            " whole MILK ",
            "ice-CREAM 1L",
            "élan  éclair",
            "мёд\tмёд",
            "  ",
            None,
            *EDGE_CASE_STRINGS,
        ]
        update_times = [f"{day}-03-2025 00:00" for day in (16, 17, 18, 23)]
        edge_case_times = [
            None,
            "5-3-2025 9:30",
            "31-02-2025 10:00",
            "17-03-2025 00:00 ",
        ]
        return [
            {
                "item_id": self.rarely(self.choice(ITEM_IDS), None),
                "name": self.choice([*names, *["tea"] * 30]),
                "category": self.rarely(
                    self.choice(["DAIRY", " dairy"]), None, "", " ", "frozen"
                ),
                "warehouse": self.choice(
                    ["W1", "W1", "W1", "W1", "W2", "W3", " w1", None]
                ),
                "stock_level": self.choice([0, 0, None, 4, 4, 4, -2, 2**31 - 1]),
                "last_update": self.choice([*update_times * 3, *edge_case_times]),
            }
            for _ in range(count)
        ]

    def status_events(self) -> list[dict]:
        rows = []
        for order_id in [*ORDER_IDS, *ORDER_IDS[:1] * 60, 17, None]:
            courier = self.choice([*COURIERS, *[SHARED_COURIER] * 7])
            event_time = self.instant()
            for status, variants in EVENT_STATUS_VARIANTS.items():
                for _ in range(
                    self.choice([0, 0, 1] if status == "other" else [0, *[1] * 6, 2])
                ):
                    rows.append(
                        {
                            "order_id": order_id,
                            "courier_id": self.rarely(courier, None, "", "C2"),
                            "status": self.choice(variants),
                            "ts": self.time_text(event_time),
                            "at": event_time,
                        }
                    )
                event_time += timedelta(
                    seconds=self.choice([0, 0.25, 120, 600, 600, 600, 7_200])
                )
        return rows

    def pings(self) -> list[dict]:
        gap_seconds = [
            *[30, 60, 60] * 12,
            0,
            0.25,
            29.75,
            240,
            300,
            300,
            330,
            600,
            1_800,
            1_830,
        ]
        rows = []
        for i, courier in enumerate([*COURIERS, *[SHARED_COURIER] * 7]):
            (lat, lon), event_time, max_step = (
                TOWN_COORDINATES[i % len(TOWN_COORDINATES)],
                START,
                0.0,
            )
            while event_time < START + timedelta(hours=4):
                if self.random() < 0.15:
                    max_step = self.choice([0.0, 0.0001, 0.001])
                lat = min(90.0, lat + self.uniform(-max_step, max_step))
                lon = (lon + self.uniform(-max_step, max_step) + 180) % 360 - 180
                edge_case_positions = [
                    (None, lon),
                    (lat, math.nan),
                    (0.0, -0.0),
                    (91.0, lon),
                    (-90.0, 180.0),
                ]
                position = self.rarely(
                    (lat, lon), *edge_case_positions, (lat, math.inf), (-lat, lon / 2)
                )
                ping = {
                    "courier_id": self.rarely(courier, courier, None, ""),
                    "lat": position[0],
                    "lon": position[1],
                    "ts": self.time_text(event_time),
                    "at": event_time,
                }
                rows += [ping] * self.rarely(1, 2, 3)
                event_time += timedelta(seconds=self.choice(gap_seconds))
        return rows

    def landed(self, feed: Feed, rows: list[dict]) -> pa.Table:
        suffixes = ["20250324_000000"] * (1 if feed is INVENTORY else 5)
        suffixes += [
            "20250324_000000_b",
            "20250323_230000",
            "20250323_010000",
            "20250316_000000",
        ]
        suffixes += ["20250309_000000", "20259999_000000", "by hand"]
        landed_rows = [
            {**row, "file_name": f"{feed.prefix}_{self.choice(suffixes)}.csv"}
            for row in rows
        ]
        return _to_arrow_table(landed_rows, feed, "file_name")

    def json_text(self, feed: Feed, row: dict) -> str:
        fields = {name: row[name] for name in feed.columns if self.random() > 0.01}
        for name, value in fields.items():
            if isinstance(value, float) and not math.isfinite(value):
                fields[name] = str(value)
            elif isinstance(value, int | float):
                edge_cases = [str(value), float(value), value + 0.5, "n/a", True]
                fields[name] = self.rarely(value, *edge_cases)
        extra_fields = [
            {"shelf": {"_id": 1, "ts": "x", "item_id": 1.5}},
            {"tags": ["a"]},
            {"a.b": None},
        ]
        entries = list(
            {**fields, **self.choice([{}, {}, {"NAME": "x"}, *extra_fields])}.items()
        )
        self.shuffle(entries)
        indent = self.rarely(None, 1)
        return json.dumps(
            dict(entries), indent=indent, ensure_ascii=self.random() < 0.5
        )

    def documents(self) -> pa.Table:
        json_strings = [self.json_text(INVENTORY, row) for row in self.inventory(50)]
        docs = [f'{{"_id": "{i}",{text[1:]}' for i, text in enumerate(json_strings)]
        docs += ["{}", '{"": 1, "item_id": 7000000099.0}']
        docs += ["[1]", "null", "{broken", '{"a": 1} x', ""]
        return pa.table({"doc_id": [str(i) for i in range(len(docs))], "doc": docs})

    def messages(self, feed: Feed, rows: list[dict]) -> pa.Table:
        deliveries = []
        for i, row in enumerate(rows):
            body = self.json_text(feed, row).encode()
            malformed = [
                b"",
                b" ",
                body[:-1],
                body + b"x",
                body + body,
                body[:-1] + b',"z":"\xff"}',
            ]
            malformed += [
                body.replace(b'"', b"'"),
                b"[%s]" % body,
                b"17",
                b"null",
                b'"x"',
                b"word",
            ]
            delay = timedelta(seconds=self.choice([0.5, 1, 2, 2, 30, -5, 600, 601]))
            message = (2**40 + i, row["at"] + delay, self.rarely(body, *malformed))
            deliveries += [message] * self.rarely(1, 2, 3)
        self.shuffle(deliveries)
        schema = {
            "message_id": pa.int64(),
            "publish_time": TIMESTAMP_TYPE,
            "payload": pa.binary(),
        }
        return pa.table(list(zip(*deliveries)), schema=pa.schema(schema))

    def csv_files(self, rows_by_feed: dict[str, list[dict]]) -> pa.Table:
        folders = ["", "site/", "site/deep/", "restore_20300101_000000/", "é/"]
        timestamps = ["20250301_000000", "20250302_000000", "20250231_000000", "plain"]
        files = []
        for i in range(120):
            feed = self.choice(FEEDS)
            name = f"{i % 7}_{self.choice(timestamps)}_{i}"
            name += self.rarely(".csv", ".CSV", ".bak")
            content = self.csv_text(
                feed, self.sample(rows_by_feed[feed.name], self.randrange(6))
            )
            files.append((self.choice(folders) + name, feed.name, START, content))
        files += [
            ("notes/readme.txt", "gps", START, "x"),
            ("other/a.csv", "other", START, "x"),
        ]
        return pa.table(
            list(zip(*files)), names=["path", "feed", "modified_at", "content"]
        )

    def csv_text(self, feed: Feed, rows: list[dict]) -> str:
        columns = list(feed.columns)
        header = self.choice(
            [
                columns,
                columns,
                columns[::-1],
                columns[1:],
                [*columns, "x,y", "x,y"],
                [*columns, columns[0]],
            ]
        )
        buffer = io.StringIO()
        for line in [header, *([row.get(name) for name in header] for row in rows)]:
            if line is not header:
                edge_case_cells = [
                    "12.0",
                    "+7",
                    " 7",
                    "1e3",
                    "99999999999999999999",
                    "2025-03-24",
                ]
                line = [self.rarely(cell, *edge_case_cells) for cell in line]
                line = self.rarely(line, line[:2], [*line, "surplus"])
            buffer.write(self.rarely("", "\n", "\r\n"))
            quoting = self.rarely(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
            line_ending = self.choice(["\n", "\r\n"])
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerow(
                line
            )
        return self.rarely(
            buffer.getvalue(), "", "\n", buffer.getvalue().rstrip("\r\n")
        )
