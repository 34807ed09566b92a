import datetime as dt
import os
from decimal import Decimal

import pytest
from hypothesis import settings

from folio import schemas
from folio.session import build_session
from folio.sources.tables import Tables


# Randomized tests run 8 examples; HYPOTHESIS_PROFILE=deep runs 40.
settings.register_profile("quick", max_examples=8)
settings.register_profile("deep", max_examples=40)
settings.load_profile(os.environ.get("HYPOTHESIS_PROFILE", "quick"))


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def D(text):
    return dt.date.fromisoformat(text)


def M(value):
    return None if value is None else Decimal(str(value))


def make_tables(spark, **rows) -> Tables:
    """Tables from lists of tuples; absent tables are empty."""
    frames = {}
    for name, schema in schemas.TABLES.items():
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    return Tables(**frames)


def collect_sorted(df, *keys):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: tuple((r[k] is None, r[k]) for k in keys))
