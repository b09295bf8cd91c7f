"""Test the retention stream's state, which stores the latest version of each order."""

from larder.schemas import ORDERS_FILE
from larder.streaming import marts
from larder.streaming.runtime import read_text_stream
from tests.builders import at, make_text_df
from tests.support import collect_tuples


def test_orders_in_same_state_bucket_are_updated_independently(
    spark, layer, monkeypatch
):
    monkeypatch.setattr(marts, "_ORDER_BUCKETS", 2)
    bronze, target = layer("bronze"), layer("target")

    def ingest_and_get_totals(*versions):
        records = ((f"{order},1,0,8,", at(hours=hours)) for order, hours in versions)
        df = make_text_df(spark, ORDERS_FILE, *records)
        df.write.mode("append").parquet(bronze.location(ORDERS_FILE.table_name).path)
        mart_df = marts.track_retention(
            read_text_stream(bronze, ORDERS_FILE), target
        ).catch_up()
        return collect_tuples(mart_df.select("user_id", "total_orders"))

    assert ingest_and_get_totals(
        *((f"{order},7,prior", 1) for order in range(1, 10))
    ) == [(7, 9)]
    reassigned = (f"1,{2**53 + 1},prior", 2)
    retracted = ("2,7,train", 2)
    stale = ("3,9,prior", 0)
    duplicate = ("4,7,prior", 1)
    assert ingest_and_get_totals(reassigned, retracted, stale, duplicate) == [
        (7, 7),
        (2**53 + 1, 1),
    ]
