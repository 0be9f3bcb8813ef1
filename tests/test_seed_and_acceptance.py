import pytest
from driftguard.plans.reporting import acceptance_check, highest_grossing_day


def write_csv(path, text):
    path.write_text(text)
    return str(path)


def test_acceptance_fails_on_an_empty_window(spark, tiny):
    row = acceptance_check(spark, tiny, "2030-01-01", "2030-02-01").collect()
    assert [tuple(r) for r in row] == [(None, None, False)]
    assert highest_grossing_day(spark, tiny, "2030-01-01", "2030-02-01").count() == 0
