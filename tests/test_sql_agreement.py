"""Every batch job that can be expressed in SQL returns exactly the same result as its reference query."""

import pytest
from strainloom.plans.archive import restore, snapshots
from strainloom.plans.changes import merge
from strainloom.plans.curation import alleles
from strainloom.plans.feed import records, validation
from strainloom.plans.feed import sql as feed_sql
from strainloom.plans.quality import codes, text
from strainloom.plans.xrefs import audit, links
from tests.comparison import connect, sort_rows, collect_sorted


@pytest.mark.parametrize("threads", [1, 16, 64])
def test_rule_violations_sql_matches_feed_validation_at_any_thread_count(
    spark, awkward, threads
):
    connection = connect(awkward)
    connection.execute(f"SET threads = {threads}")
    connection.execute(f"CREATE TABLE expected AS {feed_sql.RULE_VIOLATIONS}")
    expected = sort_rows(connection.sql("SELECT * FROM expected").fetchall())
    assert (
        expected
        and collect_sorted(validation.feed_validation(spark, awkward)) == expected
    )
