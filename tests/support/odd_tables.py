"""Edge-case input tables. All values, including the malformed text, are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.support.inputs import (
    NOON,
    customer,
    extract_record,
    log_line,
    outcome,
    prediction,
    random_customers,
    raw_files,
    request,
    request_record,
    small_registry,
    source,
)


def edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    same_feature_rows = [
        customer(f"twin-{n}", churn=("Yes", "No")[n % 3 > 0]) for n in range(60)
    ]
    null_feature_row = {"customerid": "blank", "churn": "No"}
    outlier_row = customer(
        "Ünï 😀", tenure=-3, monthlycharges=500.0, totalcharges=1e7, churn="No"
    )
    return {
        "subscribers": [
            *random_customers(120),
            *same_feature_rows,
            null_feature_row,
            outlier_row,
        ],
        "subscriber_extracts": _extract_rows(),
        "model_registry": small_registry(),
        "scoring_requests": edge_case_requests(),
        "service_logs": _service_log_rows(),
        "candidate_scores": _candidate_score_rows(),
        **_files(),
        **_prediction_tables(),
    }


def edge_case_requests() -> list[dict]:
    """Return scoring requests, each named after the edge case it covers."""
    valid = request_record()
    return [
        *[request("single", valid)] * 3,
        request(
            "batch",
            [valid, request_record(tenure=18.0, TotalCharges=9e2, extra=1), valid],
        ),
        request("empty batch", []),
        request("escaped text", request_record(PaymentMethod='N/A "é"\n')),
        request("oversized", [valid] * 1_001),
        request(
            "disallowed", [valid, request_record(Contract="Weekly", TotalCharges=-1)]
        ),
        request("padded", request_record(gender=" Male")),
        request(
            "both faults", [request_record(tenure=101), request_record(gender=None)]
        ),
        request("number as text", request_record(tenure="18")),
        request("fraction", request_record(tenure=7.5)),
        request("too large", request_record(tenure=2**31)),
        request("boolean", request_record(SeniorCitizen=True, MonthlyCharges=False)),
        request("nested", request_record(Partner=["Yes"], MonthlyCharges={"usd": 1})),
        request("wrong case", {key.lower(): value for key, value in valid.items()}),
        request("odd elements", [None, 3, "{}", [valid], valid]),
        request("no payload", None),
        request("cut off", json.dumps(valid)[:-1]),
        request("trailing text", json.dumps(valid) + "]"),
        request("two values", json.dumps(valid) + ",1"),
        request("array", json.dumps([valid])),
        request("records no array", {"records": valid}, "/predict/batch"),
        request("no records", valid, "/predict/batch"),
    ]


def _extract_rows() -> list[dict]:
    numeric_strings = "+7 007 7.0 1234567890 ٣ 1e999 NaN 1d .5 6.14e1 5. -0".split()
    text_values = [
        None,
        "",
        "\u00a0NA\u3000",
        "n/a",
        "\tYes\n",
        "yes",
        "É x-é",
        "x" * 5_000,
        "null",
    ]
    overrides = [{"tenure": text} for text in numeric_strings] + [
        {"monthlycharges": text} for text in numeric_strings
    ]
    overrides += [{"partner": text, "paymentmethod": text} for text in text_values]
    overrides += [{"seniorcitizen": text} for text in ("01", "2", "one", None)]
    overrides += [
        {"totalcharges": text} for text in ("501", "501.004", "501.02", " ", "10000.01")
    ]
    overrides += [
        {"customerid": text} for text in (None, "NA", " C00002 ", "C00002", "c00002")
    ]
    overrides += [
        {"customerid": "twice", "monthlycharges": text}
        for text in ("50", "50.0", " 50")
    ]
    rows = [extract_record(i, 1, **override) for i, override in enumerate(overrides)]
    rows += [extract_record(100 + n, 2, churn="No" if n else "Yes") for n in range(4)]
    rows += [
        extract_record(
            200, 3, NOON - timedelta(1), customerid="C00002", churn="Pending"
        )
    ]
    return rows


def _service_log_rows() -> list[dict]:
    rng = random.Random(3)
    timestamps = [
        "2025-10-05T02:15:00Z",
        "2025-10-05T02:59:59.9999999Z",
        "2025-10-05T00:10:00+05:30",
        "2025-10-04T23:50:00.5-00:30",
        "2025-02-30T10:00:00Z",
        "2025-10-05T24:00:00Z",
        "2025-10-05 02:15:00Z",
        "2025-10-05T02:15:00",
        "2025-10-05T02:15Z",
    ]
    overrides = [
        {"latency_ms": value} for value in (None, "12", True, 0, -4.0, 50, 1e4, 1e9)
    ]
    overrides += [
        {"status_code": value} for value in ("200", 200.5, None, 400, 422, 599, 600)
    ]
    overrides += [{"path": value} for value in (7, "7", None, [], "[]", True, "")] + [
        {"level": 3}
    ]
    rows = [log_line(i, timestamp) for i, timestamp in enumerate(timestamps)]
    rows += [
        log_line(20 + i, timestamps[0], **override)
        for i, override in enumerate(overrides)
    ]
    valid_line = rows[0]["log_line"]
    non_event_lines = [
        None,
        "",
        "restarted",
        "[1]",
        "null",
        "{}",
        valid_line[:-2],
        valid_line * 2,
        f"{valid_line},{valid_line}",
    ]
    non_event_lines += [
        valid_line.replace('"', "'"),
        valid_line.replace("20.0", "twenty"),
        f"[{valid_line}]",
        f"{valid_line}]",
    ]
    for i, text in enumerate(non_event_lines):
        rows.append({**rows[0], "line_id": 50 + i, "log_line": text})
    for i in range(100, 400):
        probe = {
            "path": rng.choice(["/health", "/ready"]),
            "status_code": rng.choice([200, 503]),
        }
        timestamp = f"2025-10-0{rng.randint(5, 6)}T03:00:{rng.randrange(20):02}Z"
        rows.append(
            log_line(i, timestamp, rng.choice(["busy", "busy", "idle"]), **probe)
        )
    return rows + rows[:30]


def _candidate_score_rows() -> list[dict]:
    rng, rows = random.Random(5), []
    for i in range(200):
        churned = rng.choice([0, 0, 1, None]) if i % 9 == 0 else rng.choice([0, 0, 1])
        predictive_score = min(
            max(rng.gauss(0.25 + 0.5 * (churned or 0), 0.2), 0.0), 1.0
        )
        scores = {
            "boosted_categorical": predictive_score,
            "twin": predictive_score,
            "constant": 0.5,
        }
        scores["coarse"] = rng.choice([0.0, 0.5, 1.0, 1e-300, None])
        if churned == 0 and i % 2:
            scores["one class"] = rng.random()
        split = "validation" if i % 2 else "test"
        base_row = {"customerid": f"C{i:05}", "data_split": split, "churned": churned}
        rows += [
            {**base_row, "candidate": name, "probability": p}
            for name, p in scores.items()
        ]
    return rows + rows[:40]


def _files() -> dict[str, list[dict]]:
    urls = {
        "plain": "https://host.example/a/plain.zip",
        "query": "https://host.example/q.zip?from=a/b#c/d",
        "slash": "https://host.example/get/s%20p.zip//",
        "bare": "https://host.example?x=1",
        "present": "https://host.example/d1.zip",
        "number": 5,
        "nested": {"0": "https://host.example/late.zip"},
        "list": ["https://host.example/late.zip"],
    }
    url_keys = [*urls, "nested.0", "list.0", "Plain", "plain.more", "", None]
    config = json.dumps(urls)
    sources = [
        source(20 + n, url_key=key, url_config=config) for n, key in enumerate(url_keys)
    ]
    sources += [
        source(
            1,
            required_files=["a.csv", "a", None, "A.csv", "A.csv"],
            expected_sha256="00",
        ),
        source(
            2, min_file_size=4, required_files=["x"], url_key="plain", url_config="{"
        ),
        source(3, min_file_size=0, zip_file=None, expected_sha256="00"),
        source(
            4,
            dataset_name="d1/a",
            zip_file="d1",
            required_files=[],
            expected_sha256="00",
        ),
        source(5, url_key="present", url_config=json.dumps(urls), do_overwrite=True),
    ]
    file_names = ["a.csv", "a/b.csv", "a-b.csv", ".hidden.csv", "X.CSV", "é.csv"]
    files = {
        **dict.fromkeys(["site/d1/", "site/d1/a/", "site/d1/dir.csv/"]),
        "site/d10.csv": b"x",
    }
    files |= {f"site/d1/{name}": name.encode() for name in file_names}
    files |= {"site/d1.zip": b"", "site/d2": b"abc", "site/d3": None}
    responses = [
        (urls["plain"], [503, 200]),
        (urls["query"], [404, 500, 200]),
        (urls["bare"], [200]),
    ]
    responses += [(urls["nested"]["0"], [500, 500, 500, 200]), (urls["present"], [200])]
    remote_files = [
        {"url": url, "statuses": codes, "file_bytes": url.encode()}
        for url, codes in responses
    ]
    return {
        "dataset_sources": sources,
        "raw_files": raw_files(files),
        "remote_files": remote_files,
    }


def _prediction_tables() -> dict[str, list[dict]]:
    rng, predictions = random.Random(9), []
    customer_ids = [f"C{i}" for i in range(20)]
    for i, features in enumerate(random_customers(1_200, seed=1)):
        predicted_at = datetime(2025, 3, 1) + timedelta(
            rng.randrange(20 if i % 2 else 120)
        )
        customer_id = "walk-in" if i % 2 else rng.choice([*customer_ids, None])
        probability = rng.choice([rng.random(), rng.random(), 0.0, 0.5, 1.0, None])
        predictions.append(
            {**features, **prediction(i, customer_id, probability, predicted_at)}
        )
        predictions[-1]["model_version"] = (
            "2" if predicted_at.month > 3 and i % 4 else "1"
        )
    outcomes = [outcome(0, "walk-in", "No")]
    for i in range(1, 120):
        churn = rng.choice(["Yes", "No", "No", "Pending", None])
        outcomes.append(
            outcome(i, rng.choice(customer_ids), churn, rng.randint(3, 5), i % 2 + 1)
        )
    return {
        "prediction_log": predictions + predictions[:100],
        "churn_outcomes": outcomes,
    }
