import os

import pytest

from stormledger.session import local_session

PROJECT_TABLES = [
    "locations",
    "fetch_responses",
    "bronze_forecasts",
    "silver_forecasts",
    "dim_cities",
    "fact_weather_forecasts",
    "dashboard_filters",
    "city_registry",
    "observed_weather",
]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="*", shuffle_partitions=8, app="stormledger-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"
