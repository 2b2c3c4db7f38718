"""Each job against its DuckDB reference query, on the smallest scale and the odd tables."""

import pytest

from millstone.plans import books, points
from tests.compare import assert_same


def test_generate_text_matches_recursive_sql(spark, sf_tiny):
    assert_same(books.generate_text(spark, sf_tiny), sf_tiny, books.GENERATE_TEXT_SQL)
