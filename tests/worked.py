"""Helpers for testing queries on small synthetic datasets with hand-computed results."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward
from tests.records import make_fact
from tests.support import sorted_tuples, tuples, write_data_folder


def january(day_of_year: int) -> date:
    """Return the date for the given day of 2024, where day 1 is Monday, 1 January."""
    return date(2023, 12, 31) + timedelta(day_of_year)


def make_daily_facts(
    location_id: int, values: Sequence[float | None], first: int = 1, **overrides
) -> list[dict]:
    """Build a station's daily facts starting at `january(first)`. A None value skips that day."""
    daily_values = enumerate(values, start=first)
    return [
        make_fact(0, location_id, january(n), v, **overrides)
        for n, v in daily_values
        if v is not None
    ]


class QueryRunner:
    """Run named queries against the supplied test tables.

    By default, every pollutant has a limit of 60 and all other tables are empty.
    """

    def __init__(
        self, spark: SparkSession, data_dir: Path, **tables: Sequence[Mapping]
    ):
        facts = [
            {**row, "id": n}
            for n, row in enumerate(tables.pop("measurements", []), start=1)
        ]
        tables = {
            "pollutants": awkward.make_pollutants(),
            "measurements": facts,
            **tables,
        }
        self._spark = spark
        self._folder = write_data_folder(data_dir, tables)

    def expect(
        self,
        query: Callable[..., DataFrame],
        expected: Sequence[tuple],
        in_order: bool = False,
    ) -> None:
        """Assert that the query returns `expected`, sorting its output first unless `in_order`."""
        actual = (tuples if in_order else sorted_tuples)(
            query(self._spark, self._folder)
        )
        assert actual == [tuple(map(_approx_if_float, row)) for row in expected]


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-6) if isinstance(value, float) else value
