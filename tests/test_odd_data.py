"""The odd copy of the tables: nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from table_checks import ODD
from ledgerlens.plans import reports
from ledgerlens.plans.common import store


def test_holders_with_missing_age_stop_the_job(spark):
    with pytest.raises(PySparkException, match="non-integer age"):
        reports.kpi_summary(spark, ODD).collect()
