"""Every plan that has reference SQL returns the same rows as that SQL, on the
regular data and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from regfin.plans import collection, financials
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_filing_values_maps_match_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(financials.filing_values(spark, root), root, financials.FILING_VALUES_SQL,
                map_cols=("amounts", "texts"))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_state_after_refresh_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(collection.state_after_refresh(spark, root), root, collection.STATE_AFTER_REFRESH_SQL,
                cols=("enterprise_number", "status", "filings_count", "error", "recounted", "open_filings"))
