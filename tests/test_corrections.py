"""Changing stored history: rescored messages and erased users."""

import os

import pytest
from chatguard.plans import maintenance, reports
from chatguard.plans.messages import MessageTables
from chatguard.streaming.corrections import erase_user
from tests.compare import assert_same_multiset, spark_rows

USER = "botwatch_7"


@pytest.fixture()
def tables(spark, data_root):
    return MessageTables(spark, os.path.join(data_root, "sf0.001"))


def assert_same_holdings(got, want):
    for found, expected in zip(got, want):
        assert_same_multiset(found, expected)


class Failing:
    def post(self, body):
        return 503, ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_append_only_store_keeps_every_batch(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = spark_rows(reports.message_store_rows(spark, data_dir))
    assert_same_multiset(spark_rows(maintenance.append_only_store(spark, data_dir)), want)
