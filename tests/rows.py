"""Factories for raw input rows with sensible defaults. All people, places and texts are synthetic test data."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from lakeloom.taxi.inputs import TAXI_TRIPS

at = datetime.fromisoformat
day = date.fromisoformat


def trip(
    pickup: str | None = "2025-02-03 10:00",
    seconds: float | None = 600,
    **overrides: object,
) -> tuple:
    pickup_ts = at(pickup) if pickup else None
    defaults = dict.fromkeys(TAXI_TRIPS.schema.names, 1.0) | {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_ts,
        "tpep_dropoff_datetime": (
            None
            if seconds is None
            else (pickup_ts or at("2025-01-01")) + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "total_amount": 10.0,
        "adm_filename": "trips_2025-02_00.parquet",
    }
    assert overrides.keys() <= defaults.keys()
    return tuple((defaults | overrides).values())


def period(
    timestamp: object,
    avg_temp: object = 41,
    min_temp: object = 32,
    max_temp: object = 50,
) -> dict:
    return {
        "temp": {
            "minDateTimeISO": timestamp,
            "avgF": avg_temp,
            "minF": min_temp,
            "maxF": max_temp,
        }
    }


def weather_report(
    filename: str, *periods: object, landed: str = "2025-06-01"
) -> tuple:
    return (
        f"weather_reports/{filename}",
        at(landed),
        json.dumps({"response": [{"periods": periods}]}, indent=1),
    )


def customer(
    customer_id: int, city: str | None = "Elmby", email: str | None = None, active=True
) -> tuple:
    return (
        customer_id,
        "Ada",
        "Quill",
        email,
        city,
        day("2025-05-05"),
        active,
        at("2025-05-06"),
    )


def change(
    commit: int,
    action: str,
    is_update: bool,
    *customer_args: object,
    **customer_kwargs: object,
) -> tuple:
    return (
        *customer(*customer_args, **customer_kwargs),
        action,
        is_update,
        commit,
        at("2026-03-15") + timedelta(hours=commit),
    )


def sale(
    sale_date: date,
    units: int | None,
    product_id: str = "P1",
    store_id: str = "S1",
    price=2.5,
    promo=0,
    delay: int = 1,
) -> tuple:
    return (
        product_id,
        store_id,
        sale_date,
        "Lamp",
        "Home",
        units,
        price,
        promo,
        at(sale_date.isoformat()) + timedelta(days=delay),
    )


def upload(
    path: str, content: str | bytes | None, uploaded_at: str = "2025-01-01"
) -> tuple:
    return (
        path,
        at(uploaded_at),
        content.encode() if isinstance(content, str) else content,
    )
