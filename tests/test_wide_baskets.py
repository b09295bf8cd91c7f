"""Test skewed data where one order has a third of all lines and shares no product IDs."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from larder.mining.pairs import also_bought_recommendations
from larder.plans.baskets import build_basket_pages, assemble_baskets
from larder.plans.silver import LINES, ORDERS
from larder.sources.dataset import Dataset
from tests.builders import arrow_table

pytestmark = pytest.mark.usefixtures("tight_limits")

BASKET_SIZE = 120


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("wide")
    rng = Random(3)
    baskets = [rng.sample(range(30), 4) for _ in range(BASKET_SIZE // 2)]
    baskets.append([i << 12 for i in range(BASKET_SIZE)])
    orders = ((n, n % 20, "prior", 1, 0, 8, None) for n in range(len(baskets)))
    lines = (
        (n, product, 1, 0, "prior")
        for n, basket in enumerate(baskets)
        for product in basket
    )
    pq.write_table(
        arrow_table(ORDERS.columns, orders), data_dir / "order_history.parquet"
    )
    pq.write_table(
        arrow_table(LINES.columns, lines), data_dir / "order_products.parquet"
    )
    return str(data_dir)


def test_wide_basket_is_not_collected_into_array(spark, shop):
    regular_df, wide_df = assemble_baskets(
        build_basket_pages(Dataset(spark, shop).lines)
    )
    assert (regular_df.agg(F.max(F.size("products"))).first()[0], wide_df.count()) == (
        4,
        BASKET_SIZE,
    )
