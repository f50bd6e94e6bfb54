"""Source tables sampled from small pools of edge-case values, so that nulls, duplicates and ties are common.

All data is synthetic, including the malformed timestamps and request bodies.
"""

import json
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tracemart.sources.extracts import get_storage_name

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us")
NAMESPACED_NAME_TYPE = pa.struct({"namespace": TEXT, "name": TEXT})
COUNT_FIELDS = (
    "row_count",
    "column_count",
    "duplicates_removed",
    "checks_total",
    "checks_passed",
)
METRICS_TYPE = pa.struct(
    {**dict.fromkeys(COUNT_FIELDS, WHOLE), "fallback": pa.bool_(), "status": TEXT}
)
RUN_TYPE = pa.struct(
    {
        "run_id": TEXT,
        "facets": pa.struct({"metrics": METRICS_TYPE, "error_message": TEXT}),
    }
)

NAN = float("nan")
BAD_TIMES = (
    None,
    "",
    "2023",
    "2024-07",
    "2023-02-30 10:15:00",
    "0000-00-00 00:00:00",
    "2023-01-01 24:00:00",
)
BAD_EVENT_TIMES = (
    None,
    "",
    "2024-03-1",
    "2024-02-30T00:00:00+00:00",
    "2024-03-10T02:30:00Z",
)
AMOUNTS = (
    None,
    NAN,
    0.0,
    -0.0,
    -3.5,
    0.004,
    0.005,
    0.01,
    1.005,
    2.675,
    10.0,
    19.99,
    33.333,
    100000.0,
    100000.01,
)
LOCATIONS = (
    None,
    "",
    " ",
    "sp",
    " SP",
    "Sp\N{NO-BREAK SPACE}",
    "\tsp",
    "RJ",
    "São Paulo",
    "SÃO PAULO",
    "NA",
)
COMMENTS = (
    None,
    "",
    " ",
    "NA",
    " NA",
    "null",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "back\\",
    "#1 \N{GRINNING FACE}",
)
REJECTED_BODIES = (
    "",
    " ",
    "ping",
    "42",
    "null",
    '"{}"',
    "[{}]",
    "{",
    '{"job": {"name": "a"}',
    "{} x",
    "{}{}",
    "{},{}",
)


class _RandomDataGenerator(random.Random):
    def one(self, *values: Any) -> Any:
        return self.choice(values)

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Return a skewed id: about a third of the rows get the same hot key."""
        uniform_key = f"{prefix}{self.randrange(cardinality)}"
        return self.choices(
            [f"{prefix}0", uniform_key, uniform_key.upper(), None], [30, 62, 4, 4]
        )[0]

    def amount(self) -> float | None:
        return self.one(self.choice(AMOUNTS), self.randrange(1, 9000) / 100)

    def time(self) -> str | None:
        day = f"{self.one('2023-03', '2023-11', '2024-03', '2024-06', '2024-08')}-{self.one('05', '10', '12')}"
        return (
            self.choice(BAD_TIMES)
            if self.random() < 0.1
            else day + self.one("", " 00:00:00", " 02:30:00")
        )

    def moment(self) -> datetime:
        return datetime(2024, 3, 9, 2, 30) + timedelta(
            hours=6 * self.randrange(12), microseconds=self.one(0, 1200)
        )

    def event_time(self) -> str | None:
        return (
            self.choice(BAD_EVENT_TIMES)
            if self.random() < 0.1
            else f"{self.moment().isoformat()}+00:00"
        )

    def event_type(self) -> str | None:
        return self.choices(
            ["START", "COMPLETE", "FAIL", "complete", None], [6, 9, 3, 1, 1]
        )[0]

    def dataset(self) -> dict | None:
        layer = self.one(
            "file://",
            "table://w/raw_",
            "table://w/stg_",
            "table://w/mart_",
            "file://w/mart_",
            "é",
        )
        name = self.choices([f"{layer}{self.randrange(30)}", "?", None], [18, 1, 1])[0]
        return (
            None
            if self.random() < 0.03
            else {"namespace": self.one("a", "b", None), "name": name}
        )

    def datasets(self) -> list | None:
        entries = [self.dataset() for _ in range(self.one(1, 1, 2))]
        return self.choices([entries, entries * 2, [], None], [16, 2, 1, 1])[0]

    def metrics(self) -> dict | None:
        counts = {name: self.one(None, 0, 3, 5, 2**40) for name in COUNT_FIELDS}
        return self.choices(
            [counts | {"fallback": self.one(None, False, False, True)}, {}, None],
            [6, 1, 1],
        )[0]

    def run(self) -> dict | None:
        facets = {"metrics": self.metrics(), "error_message": self.choice(COMMENTS)}
        return self.choices([{"run_id": "r", "facets": facets}, {}, None], [8, 1, 1])[0]

    def body(self) -> str:
        def fuzz(value: Any) -> Any:
            return (
                self.one(None, 7, 1.5, True, "7", "true", [], [7], {"Name": "x"})
                if self.random() < 0.15
                else value
            )

        metrics = {
            "rowCount": fuzz(12),
            "geTotal": fuzz(3),
            "gePassaram": fuzz(2),
            "fallback": fuzz(True),
        }
        facets = {
            "dataQualityMetrics": fuzz(metrics),
            "errorMessage": {"message": fuzz(self.choice(COMMENTS))},
        }
        event = {
            "eventType": fuzz(self.event_type()),
            "eventTime": fuzz(self.event_time()),
            "run": fuzz({"runId": fuzz("r"), "facets": fuzz(facets)}),
            "job": fuzz({"name": fuzz(self.key("jöb", 5))}),
            "inputs": fuzz([fuzz({"name": fuzz("in")}), self.dataset()]),
            "outputs": fuzz(self.datasets()),
        }
        text = json.dumps(
            event, indent=self.one(None, 1), sort_keys=self.one(False, True)
        )
        return self.choices(
            [text, f" \r\n{text}\n", "{}", self.choice(REJECTED_BODIES)], [12, 2, 1, 3]
        )[0]


def tables(size: int = 300, seed: int = 7) -> dict[str, pa.Table]:
    """Generate every source table with about ``size`` rows, keyed by table name."""
    rng = _RandomDataGenerator(seed)

    def make_table(
        num_rows: int, **columns: tuple[pa.DataType, Callable[[], Any] | Sequence]
    ) -> pa.Table:
        def sample_values(source: Callable[[], Any] | Sequence) -> list:
            return [
                source() if callable(source) else rng.choice(source)
                for _ in range(num_rows)
            ]

        return pa.table(
            {
                name: pa.array(sample_values(source), dtype)
                for name, (dtype, source) in columns.items()
            }
        )

    def make_extract(num_rows: int = size, **columns: tuple) -> pa.Table:
        indices = [
            *range(num_rows),
            *(rng.randrange(num_rows) for _ in range(num_rows // 5)),
        ]
        return make_table(num_rows, **columns).take(
            pa.array(rng.sample(indices, len(indices)), WHOLE)
        )

    def make_keyed_table(key: str, **columns: tuple) -> pa.Table:
        return make_table(size, **columns).add_column(
            0, key, pa.array(rng.sample(range(size), size), WHOLE)
        )

    def id_spec(prefix: str, cardinality: int) -> tuple:
        return TEXT, lambda: rng.key(prefix, cardinality)

    order = id_spec("o", size // 2)
    customer = id_spec("c", size // 4)
    product = id_spec("p", 40)
    seller = id_spec("s", 12)
    time = (TEXT, rng.time)
    amount = (REAL, rng.amount)
    location = (TEXT, LOCATIONS)
    small_int = (WHOLE, (None, 1, 2, 3))
    category = (TEXT, (None, "casa", "livros", "ação", "unknown"))
    zip_code = (TEXT, (None, "01310", "99999"))
    datasets = (pa.list_(NAMESPACED_NAME_TYPE), rng.datasets)
    return {
        "orders": make_extract(
            order_id=order,
            customer_id=customer,
            order_status=(
                TEXT,
                ("delivered",) * 12 + ("shipped", "Delivered", " delivered", "", None),
            ),
            order_purchase_timestamp=time,
            order_approved_at=time,
            order_delivered_carrier_date=time,
            order_delivered_customer_date=time,
            order_estimated_delivery_date=time,
        ),
        "customers": make_extract(
            customer_id=customer,
            customer_unique_id=(TEXT, (None, "u1", "u2")),
            customer_zip_code_prefix=zip_code,
            customer_city=location,
            customer_state=location,
        ),
        "order_items": make_extract(
            2 * size,
            order_id=order,
            order_item_id=small_int,
            product_id=product,
            seller_id=seller,
            shipping_limit_date=time,
            price=amount,
            freight_value=amount,
        ),
        "order_payments": make_extract(
            2 * size,
            order_id=order,
            payment_sequential=small_int,
            payment_type=(
                TEXT,
                (None, "credit_card", "credit_card", "boleto", "voucher", "Boleto", ""),
            ),
            payment_installments=small_int,
            payment_value=amount,
        ),
        "products": make_extract(
            size // 5,
            product_id=product,
            product_category_name=category,
            product_photos_qty=small_int,
            product_weight_g=amount,
            product_length_cm=amount,
            product_height_cm=amount,
            product_width_cm=(REAL, (None, NAN)),
        ),
        "sellers": make_extract(
            seller_id=seller,
            seller_zip_code_prefix=zip_code,
            seller_city=location,
            seller_state=location,
        ),
        "order_reviews": make_extract(
            review_id=id_spec("r", size),
            order_id=order,
            review_score=small_int,
            review_comment_title=(TEXT, COMMENTS),
            review_comment_message=(TEXT, COMMENTS),
            review_creation_date=time,
            review_answer_timestamp=time,
        ),
        "geolocation": make_extract(
            geolocation_zip_code_prefix=zip_code,
            geolocation_lat=(REAL, (None, NAN, 0.0, -0.0)),
            geolocation_lng=(REAL, (None, -46.6)),
            geolocation_city=location,
            geolocation_state=location,
        ),
        "product_category_translation": make_extract(
            size // 60,
            product_category_name=category,
            product_category_name_english=(TEXT, (None, "home", "books")),
        ),
        "lineage_events": make_keyed_table(
            "event_id",
            received_at=(TIME, rng.moment),
            event_type=(TEXT, rng.event_type),
            event_time=(TEXT, rng.event_time),
            run=(RUN_TYPE, rng.run),
            job=(
                NAMESPACED_NAME_TYPE,
                lambda: rng.one(
                    *[{"namespace": rng.one("a", "b"), "name": rng.key("j", 40)}] * 19,
                    None,
                ),
            ),
            inputs=datasets,
            outputs=datasets,
            producer=(TEXT, (None, "p")),
            schema_url=(TEXT, (None, "s")),
        ),
        "lineage_posts": make_keyed_table(
            "post_id", received_at=(TIME, rng.moment), body=(TEXT, rng.body)
        ),
        "job_runs": make_keyed_table(
            "run_id",
            job_name=(TEXT, ("load", "", "é")),
            started_at=(TIME, rng.moment),
            ended_at=(TIME, lambda: rng.one(rng.moment(), rng.moment(), None)),
            inputs=datasets,
            outputs=datasets,
            metrics=(METRICS_TYPE, rng.metrics),
            error_message=(TEXT, (None,) * 10 + COMMENTS),
        ),
    }


def write_data_folder(
    folder: Path, tables_by_name: Mapping[str, pa.Table], part: int = 0
) -> str:
    """Write one Parquet part file per table to a data folder and return the folder's path."""
    for name, table in tables_by_name.items():
        table_dir = folder / f"{get_storage_name(name)}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, table_dir / f"part-{part}.parquet")
    return str(folder)
