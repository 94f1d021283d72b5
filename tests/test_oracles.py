"""Queries compared row for row with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest
from filingscope.plans import directory
from filingscope.sources.warehouse import Warehouse

from .conftest import data_root
from .oracle import assert_same_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_directory_matches_reference_sql_up_to_ties(spark, folder):
    """The directory's cut at 2,000 rows may take any of the tied rows; compare revenues and keys."""
    root = os.path.join(data_root(), folder)
    w = Warehouse(spark, root)
    got = directory.organization_directory(w.filings, w.organizations)
    assert_same_rows(got, root, directory.ORGANIZATION_DIRECTORY_SQL)
