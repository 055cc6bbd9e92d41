"""Tests for generating match reports from profiles and raw files."""

import pytest
from aidmatch.plans import matching


def test_reports_with_verdicts_include_model_name(spark, odd_dir):
    rows = {
        row.profile_id: row
        for row in matching.match_profiles_with_language_model(spark, odd_dir).collect()
    }
    assert len(rows) == 9 and {row.model for row in rows.values()} == {
        "criteria-checker"
    }
    assert "### Widow Pension\n**Analysis:** Eligible" in rows[1].report
    assert "does not confirm: age. Benefits: Up to 12,000" in rows[2].report
