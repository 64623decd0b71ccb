"""The named database: tables and ranking by name, replaced rows, and length limits."""

from __future__ import annotations

import pytest
from reelrank.plans import database


def test_names_that_are_no_names_are_refused(spark):
    with pytest.raises(ValueError):
        database.MovieDatabase(spark, "a; DROP DATABASE b")
