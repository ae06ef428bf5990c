"""Builders for small input tables. All customers, hosts, requests and files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdfast.schema import ADDONS, FEATURE_FIELDS, FEATURES, FIELDS, INTERNET_SERVICES

NOON = datetime(2025, 3, 3, 12)
HEADERS = [field.header for field in FIELDS]

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_FLAG = pa.bool_()
_BYTES = pa.binary()
_TIME = pa.timestamp("us")
_CUSTOMER_COLUMN_TYPES = {
    f.name: {"string": _TEXT, "int": _INT, "double": _DOUBLE}[f.dtype] for f in FIELDS
}
_LOGGED_INPUT_COLUMNS = (
    "tenure monthlycharges totalcharges contract internetservice paymentmethod"
)
_INGESTION_CONFIG_COLUMNS = "dataset_name destination repo_owner repo_name repo_branch zip_file url_key url_config"


def _of(dtype: pa.DataType, names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names.split(), dtype)


def _list_of_structs(**fields: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct(fields))


_SCHEMAS = {
    "subscribers": _CUSTOMER_COLUMN_TYPES,
    "subscriber_extracts": {
        **_of(_LONG, "record_id delivery_id"),
        "exported_at": _TIME,
        **dict.fromkeys(_CUSTOMER_COLUMN_TYPES, _TEXT),
    },
    "dataset_sources": {
        "dataset_id": _LONG,
        **_of(_TEXT, f"{_INGESTION_CONFIG_COLUMNS} csv_name expected_sha256"),
        **_of(_FLAG, "do_extract do_validate do_overwrite remove_zip"),
        "required_files": pa.list_(_TEXT),
        "min_file_size": _LONG,
    },
    "remote_files": {"url": _TEXT, "statuses": pa.list_(_INT), "file_bytes": _BYTES},
    "raw_files": {
        "file_path": _TEXT,
        "is_dir": _FLAG,
        "modified_at": _TIME,
        "file_bytes": _BYTES,
    },
    "scoring_requests": {
        **_of(_TEXT, "request_id caller endpoint payload"),
        "received_at": _TIME,
    },
    "service_logs": {
        "line_id": _LONG,
        **_of(_TEXT, "replica_name log_line"),
        "shipped_at": _TIME,
    },
    "prediction_log": {
        "prediction_id": _LONG,
        **_of(_TEXT, "customerid model_version"),
        **_of(_TIME, "scored_at logged_at"),
        **_of(_DOUBLE, "churn_probability threshold"),
        **{
            name: _CUSTOMER_COLUMN_TYPES[name] for name in _LOGGED_INPUT_COLUMNS.split()
        },
    },
    "churn_outcomes": {
        "outcome_id": _LONG,
        **_of(_TEXT, "customerid churn"),
        "billing_month": pa.date32(),
        "recorded_at": _TIME,
    },
    "candidate_scores": {
        **_of(_TEXT, "customerid candidate data_split"),
        "churned": _INT,
        "probability": _DOUBLE,
    },
    "model_registry": {
        **_of(_TEXT, "model_version algorithm_kind stage"),
        "registered_at": _TIME,
        **_of(_DOUBLE, "threshold intercept"),
        "inputs": _list_of_structs(
            feature=_TEXT,
            fill_number=_DOUBLE,
            fill_text=_TEXT,
            low=_DOUBLE,
            high=_DOUBLE,
        ),
        "terms": _list_of_structs(
            feature=_TEXT, category=_TEXT, **_of(_DOUBLE, "center spread weight")
        ),
        "nodes": _list_of_structs(
            **_of(_INT, "tree_no node_no"),
            feature=_TEXT,
            cut=_DOUBLE,
            categories=pa.list_(_TEXT),
            **_of(_INT, "left_no right_no"),
            leaf_value=_DOUBLE,
            cover=_LONG,
        ),
    },
}


class InputTables:
    """A directory of Parquet input tables. Each ``add`` call appends one part file per table."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder

    def add(self, **tables: Iterable[dict]) -> str:
        """Append rows to the given tables and return the directory. Omitted columns are null."""
        for name, rows in tables.items():
            table_dir = self.folder / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(list(rows), pa.schema(_SCHEMAS[name]))
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            )
        return str(self.folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def customer(customerid: str | None, **changes: object) -> dict:
    """Build a valid customer row, with ``changes`` overriding the defaults."""
    row = {field.name: field.allowed[0] for field in FIELDS if field.allowed}
    charges = {"tenure": 10, "monthlycharges": 50.0, "totalcharges": 500.0}
    return {
        "customerid": customerid,
        **row,
        "paymentmethod": "Mailed check",
        **charges,
        **changes,
    }


def true_log_odds(row: dict) -> float:
    """Return the true churn log-odds used by :func:`random_customers`, the optimal predictor."""
    log_odds = (
        3 * (row["contract"] == "Month-to-month") - (row["tenure"] or 0) / 16 - 0.5
    )
    log_odds += 1.5 * (row["internetservice"] == "Fiber optic")
    return log_odds - 0.5 * sum(row[addon] == "Yes" for addon in ADDONS)


def random_customers(count: int, seed: int = 7) -> list[dict]:
    """Generate customers whose churn depends on contract, tenure, internet service and add-ons."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        row = {
            field.name: rng.choice(field.allowed) for field in FIELDS if field.allowed
        }
        no_internet = row["internetservice"] == "No"
        for service in INTERNET_SERVICES:
            row[service] = (
                "No internet service" if no_internet else rng.choice(["Yes", "No"])
            )
        tenure = rng.randrange(73)
        monthly_charge = round(rng.uniform(18, 120), 2)
        log_odds = true_log_odds({**row, "tenure": tenure})
        row |= {
            "customerid": f"C{i:05}",
            "paymentmethod": rng.choice(
                ["Electronic check", "Mailed check", "Bank transfer"]
            ),
            "tenure": tenure,
            "monthlycharges": 900.0 if i % 211 == 5 else monthly_charge,
            "totalcharges": round(tenure * monthly_charge, 2) if tenure else None,
            "churn": "Yes" if rng.random() < 1 / (1 + math.exp(-log_odds)) else "No",
        }
        if i % 7 == 3:
            row[rng.choice(FEATURES)] = None
        if i % 301 == 9:
            row["paymentmethod"] = "O'Hara's ${voucher} \\ é"
        if i % 15 == 1:
            row["churn"] = rng.choice([None, "Pending", "yes"])
            row["contract"] = rng.choice([row["contract"], "Weekly"])
        rows.append(row)
    return rows


def extract_record(
    record_id: int, delivery_id: int = 1, exported_at: datetime = NOON, **cells
) -> dict:
    """Build a ``subscriber_extracts`` row with all customer fields as strings."""
    row = {name: str(value) for name, value in customer(f"C{record_id}").items()}
    metadata = {
        "record_id": record_id,
        "delivery_id": delivery_id,
        "exported_at": exported_at,
    }
    return {**metadata, **row, **cells}


def csv_bytes(customers: Iterable[dict], headers: Sequence[str] = HEADERS) -> bytes:
    """Serialise customers to CSV bytes."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [headers, *([c.get(h.lower()) for h in headers] for c in customers)]
    )
    return buffer.getvalue().encode()


def zip_bytes(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_STORED
) -> bytes:
    """Build a ZIP archive from ``(name, data)`` pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data, compression)
    return buffer.getvalue()


def corrupt_zip_bytes() -> bytes:
    """Build a ZIP archive whose second member fails its CRC check."""
    return zip_bytes(("a.csv", b"fine"), ("b.csv", b"payload")).replace(
        b"payload", b"PAYLOAD"
    )


def raw_files(files: dict[str, bytes | None]) -> list[dict]:
    """Build rows for the raw zone. A trailing slash marks a path as a directory."""
    return [
        {
            "file_path": path.rstrip("/"),
            "is_dir": path.endswith("/"),
            "modified_at": NOON,
            "file_bytes": content,
        }
        for path, content in files.items()
    ]


def source(dataset_id: int, **changes: object) -> dict:
    """Build the ingestion config for dataset ``d<id>``, extracted and validated under ``site``."""
    names = {"dataset_name": f"d{dataset_id}", "zip_file": f"d{dataset_id}.zip"}
    repository = {"repo_owner": "owner", "repo_name": "exports", "repo_branch": "main"}
    flags = {"do_extract": True, "do_validate": True, "remove_zip": True}
    return (
        {"dataset_id": dataset_id, "destination": "site"}
        | names
        | repository
        | flags
        | changes
    )


def request_record(**changes: object) -> dict:
    """Build a valid scoring request record. ``changes`` are keyed by JSON field name."""
    defaults = customer(None)
    return {
        **{field.header: defaults[field.name] for field in FEATURE_FIELDS},
        **changes,
    }


def request(request_id: str, payload: object, endpoint: str | None = None) -> dict:
    """Build a scoring request. A list payload becomes a batch; a string or None is passed through."""
    if isinstance(payload, list):
        payload = {"records": payload}
        endpoint = "/predict/batch"
    return {
        "request_id": request_id,
        "received_at": NOON,
        "endpoint": endpoint or "/predict",
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def log_line(
    line_id: int, timestamp: str, replica: str = "scorer-1", **changes: object
) -> dict:
    """Build a service log row for a successful prediction request."""
    event = {
        "timestamp": timestamp,
        "path": "/predict",
        "status_code": 200,
        "latency_ms": 20.0,
    }
    event_json = json.dumps({**event, "level": "INFO", "method": "POST", **changes})
    return {
        "line_id": line_id,
        "replica_name": replica,
        "shipped_at": NOON,
        "log_line": event_json,
    }


def prediction(
    prediction_id: int,
    customerid: str | None,
    probability: float | None,
    scored_at: datetime = NOON,
) -> dict:
    """Build a prediction log row with a threshold of 0.5."""
    return {
        "prediction_id": prediction_id,
        "customerid": customerid,
        "scored_at": scored_at,
        "logged_at": scored_at,
        "model_version": "1",
        "churn_probability": probability,
        "threshold": 0.5,
    }


def outcome(
    outcome_id: int, customerid: str, churn: str | None, month: int = 3, day: int = 1
):
    """Build a churn outcome for billing ``month`` of 2025, recorded on ``day`` of January 2026."""
    return {
        "outcome_id": outcome_id,
        "customerid": customerid,
        "billing_month": datetime(2025, month, 1).date(),
        "churn": churn,
        "recorded_at": datetime(2026, 1, day),
    }


def flatten_tree(tree_no: int, tree: tuple) -> list[dict]:
    """Flatten ``(feature, cut or categories, left, right)`` splits and ``(value, cover)`` leaves."""
    nodes: list[dict] = []

    def add_node(subtree: tuple) -> dict:
        nodes.append(
            node := {"tree_no": tree_no, "node_no": len(nodes), "feature": None}
        )
        if len(subtree) == 2:
            node["leaf_value"], node["cover"] = subtree
        else:
            left = add_node(subtree[2])
            right = add_node(subtree[3])
            node["categories" if isinstance(subtree[1], list) else "cut"] = subtree[1]
            node |= {
                "feature": subtree[0],
                "left_no": left["node_no"],
                "right_no": right["node_no"],
            }
            node["cover"] = left["cover"] + right["cover"]
        return node

    add_node(tree)
    return nodes


def model(
    version: str, stage: str, trees: Sequence[tuple] = (), terms: Sequence[tuple] = ()
):
    """Build a registry row from trees or linear ``(feature, category, center, spread, weight)`` terms."""
    bounds = {
        "tenure": (0, 70),
        "monthlycharges": (10, 150),
        "totalcharges": (0, 7_000),
    }
    fill_values = customer(None)
    return {
        "model_version": version,
        "algorithm_kind": "boosted" if trees else "linear",
        "stage": stage,
        "registered_at": NOON,
        "threshold": 0.4,
        "intercept": -1.0,
        "inputs": [
            (
                (name, fill_values[name], None, *bounds[name])
                if name in bounds
                else (name, None, str(fill_values[name]), None, None)
            )
            for name in FEATURES
        ],
        "terms": list(terms),
        "nodes": [
            node
            for tree_no, tree in enumerate(trees, 1)
            for node in flatten_tree(tree_no, tree)
        ],
    }


def small_registry() -> list[dict]:
    """Build a registry with a boosted Production model and a linear Staging model.

    The trees cover a feature split twice on one path, derived features and a single-leaf tree.
    """
    tenure_split = ("tenure", 24.0, ("tenure", 6.0, (2.5, 8), (1.5, 12)), (-0.25, 20))
    addons_split = (
        "num_addons",
        1.0,
        (-0.5, 25),
        ("seniorcitizen", ["1"], (-1.0, 5), (-1.5, 30)),
    )
    total_charges_split = ("totalcharges", 900.0, (1.0, 9), (0.5, 11))
    avg_charge_split = ("avg_monthly_charge", 70.0, (0.25, 10), total_charges_split)
    tenure_group_split = ("tenure_group", ["0-12", "13-24"], (0.25, 30), (-1.0, 40))
    trees = [
        ("contract", ["Month-to-month"], tenure_split, addons_split),
        ("internetservice", ["Fiber optic"], avg_charge_split, tenure_group_split),
        (0.125, 100),
    ]
    terms = [
        ("contract", "Month-to-month", 0.0, 1.0, 2.5),
        ("internetservice", "Fiber optic", 0.0, 1.0, 1.25),
        ("seniorcitizen", "1", 0.0, 1.0, 0.125),
        ("tenure", None, 16.0, 16.0, -1.0),
        ("num_addons", None, 1.0, 2.0, -1.0),
    ]
    return [
        model("2.0.0", "Production", trees=trees),
        model("2.1.0", "Staging", terms=terms),
    ]
