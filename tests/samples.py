"""Small synthetic samples of homes, sensor readings and exports shared across tests."""

import json
from datetime import datetime, timedelta

import numpy as np

from tallyard.sources.schemas import SENSOR_READINGS
from tests.support import make_records_df

DEFAULT_HOME = {
    "property_type": "house",
    "region": "South",
    "area_m2": 50.0,
    "place_with_parent_names": "|Brasil|Rio Grande do Sul|",
    "lat_lon": "-30,-51",
    "price_usd": "$1,000",
    "state": "Rio Grande do Sul",
    "lat": -30.0,
    "lon": -51.0,
    "price_brl": 8000.0,
}

START = datetime(2024, 3, 9, 20)


def local(hours):
    return START + timedelta(hours=hours + 3)


def documents(spark, *values, site=11):
    """Build a DataFrame of sensor readings from (hours since `START`, PM2.5) pairs."""
    overrides = [
        {"ts": START + timedelta(hours=hours), "p2": p2} for hours, p2 in values
    ]
    return make_records_df(
        spark,
        SENSOR_READINGS,
        {"metadata": {"site": site, "measurement": "P2"}},
        *overrides,
    )


def write_export(directory, file_name, *records):
    """Write a JSON Lines export from (id, site, PM2.5) tuples; strings are written verbatim."""

    def to_json_line(document_id, site, p2):
        fields = {"metadata": {"site": site, "measurement": "P2"}, "P2": p2}
        return json.dumps(
            {"_id": document_id, "timestamp": f"{START.isoformat()}Z", **fields}
        )

    directory.mkdir(exist_ok=True)
    (directory / file_name).write_text(
        "\n".join(x if isinstance(x, str) else to_json_line(*x) for x in records)
    )
    return str(directory)


def generate_daily_cycle(hours):
    noise = np.random.default_rng(hours).normal(size=hours)
    return 20 + 8 * np.sin(np.arange(hours) * np.pi / 12) + noise
