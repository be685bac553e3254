"""Shared fixtures: one local Spark session and the folder of test data."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from routestats.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


SWAP_DDL = (
    "orderId string, inputToken string, outputToken string, request string, BlockTime string, "
    "chain string, date date, hour int, source_file string"
)


def route(*plans) -> str:
    """A route document from plans given as lists of sub-routers of (dex, weight) pairs."""
    return json.dumps(
        {"swapInfo": {"routePlans": [
            {"subRouters": [{"dexes": [{"dex": d, "weight": w} if d is not None else {"weight": w} for d, w in router]}
                            for router in plan]}
            for plan in plans
        ]}}
    )


def swap(chain, date, hour, order, request, token_in="A", token_out="B", block_time=None, source="f0.parquet"):
    return (order, token_in, token_out, request, block_time, chain, dt.date.fromisoformat(date), hour, source)


def swaps_frame(spark, rows):
    return spark.createDataFrame(rows, SWAP_DDL)


@pytest.fixture(scope="session")
def golden_rows():
    """Nine hand-checkable swap records (made up for the tests)."""
    return [
        swap("bsc", "2024-01-01", 0, "o1", route([[("Uni", 60), ("Cake", 40)]], [[("Uni", 100)]])),
        swap("bsc", "2024-01-01", 1, "o1", route([[("Uni", 100)]])),
        swap("bsc", "2024-01-01", 1, "o2", route([[("Cake", 100)], [("Curve", 100)]])),
        swap("bsc", "2024-01-01", 1, "o3", route([[("Uni", 100)]]), token_in="X"),
        swap("bsc", "2024-01-01", 1, "o4", route([[("Uni", 100)]]), token_in=None),
        swap("bsc", "2024-01-01", 2, "o5", None),
        swap("bsc", "2024-01-02", 0, "o1", route([[("Uni", 100)]])),
        swap("bsc", "2024-01-02", 0, None, route([[("Cake", 50), (None, 50)]])),
        swap("eth", "2024-01-01", 0, "o6", route([[("Uni", 100)]])),
    ]


@pytest.fixture(scope="session")
def golden(spark, golden_rows):
    return swaps_frame(spark, golden_rows)
