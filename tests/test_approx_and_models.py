"""Approximations within their stated error, and models against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from shelfwise.operators import assortment, models
from shelfwise.plans.common import catalogue_fact


@pytest.fixture(scope="module")
def cat_fact(spark, sf001):
    return catalogue_fact(spark, sf001).persist()


def test_monte_carlo_does_not_depend_on_partitioning(spark):
    rows = [(f"p{i}", "s", "low" if i % 2 else "high", 10.0 + i) for i in range(200)]
    sc = spark.createDataFrame(rows, "product_id string, seller_id string, price_band string, gmv double")
    m = spark.createDataFrame([("low", 0.2), ("high", 0.4)], "price_band string, m double")
    one = models.monte_carlo_margins(sc.repartition(1), m, draws=500).orderBy("price_band").collect()
    many = models.monte_carlo_margins(sc.repartition(7), m, draws=500).orderBy("price_band").collect()
    assert one == many
