"""The JDBC helpers' own checks. Reading and writing need a database, which
these tests do not start; the statements they would run are checked here."""

from __future__ import annotations

import pytest

from fleetlens.sources import jdbc


@pytest.mark.parametrize("name", ["report", "db1.report_num", "_t2"])
def test_plain_names_pass(name):
    jdbc._check_name(name)


@pytest.mark.parametrize("name", ["", "t; DROP TABLE x", "a b", "1t", "t--", "t'"])
def test_other_names_are_refused(name):
    with pytest.raises(ValueError):
        jdbc._check_name(name)


def test_no_shards_is_an_error(spark):
    with pytest.raises(ValueError):
        jdbc.consolidate_shards(spark, [], "sale_record", ["vin"])
