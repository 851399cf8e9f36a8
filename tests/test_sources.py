"""Readers and sinks: exact round trips through files written by the test."""

import datetime as dt
import json

import pytest

from riskgrid.plans.cleaning import flatten_products
from riskgrid.sources.readers import MissingColumnError, conform, read_csv_table, read_products_json
from riskgrid.sources.sinks import RunPublisher, read_published, read_table, write_csv
from tests.builders import order, session, table


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_values_and_nulls(spark, tmp_path):
    orders = [order("O1", session_id="S1", coupon_id="SAVE10", discount_amount=12.5),
              order("O2", session_id=None, coupon_id=None, discount_amount=None, shipping_pincode=None),
              order("O3", session_id="S3", payment_method='Card, "gold"', shipping_pincode="011001",
                    order_ts=dt.datetime(2024, 2, 29, 23, 59, 59, 123456))]
    df = table(spark, "shop_orders", orders)
    path = str(tmp_path / "orders_csv")
    write_csv(df, path)
    back = read_csv_table(spark, path, "shop_orders")
    assert back.schema == df.schema
    assert rows_of(back) == rows_of(df)


def test_csv_keeps_every_text_unchanged(spark, tmp_path):
    texts = [" 560103", "trail  ", "\ttab\t", " ", 'say "hi"', '"', '""', "a,b", "back\\slash", "\\", '\\"', "line\nbreak", "\r", "\r\n",
             "a\r\nb", 'x"\n",y', "NULL", "-", "é☃", "\x01", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    path = str(tmp_path / "texts")
    write_csv(df, path)
    assert {int(r.id): r.text for r in read_table(spark, path, "csv").collect()} == dict(enumerate(texts))


def test_csv_missing_value_tokens_read_as_null(spark, tmp_path):
    path = tmp_path / "sessions.csv"
    path.write_text("session_id,device_type,channel,ingested_ts,user_agent\n"
                    "S1,NA,organic,2024-01-01 10:00:00,\"Mozilla, multi\nline\"\n"
                    "S2,mobile,N/A,2024-01-02 10:00:00,null\n")
    back = {r.session_id: r for r in read_csv_table(spark, str(path), "sessions", multi_line=True).collect()}
    assert back["S1"].device_type is None
    assert back["S1"].user_agent == "Mozilla, multi\nline"
    assert back["S2"].channel is None and back["S2"].user_agent is None
    assert back["S1"].ingested_ts == dt.datetime(2024, 1, 1, 10)
    assert back["S1"].ip_address is None  # optional column absent from the file


def test_csv_columns_bind_by_name_not_position(spark, tmp_path):
    path = tmp_path / "refunds.csv"
    path.write_text("refund_amount,order_id\n10.5,O1\n")
    r = read_csv_table(spark, str(path), "refunds").collect()[0]
    assert (r.order_id, r.refund_amount) == ("O1", 10.5)


def test_missing_required_column_fails_the_load(spark):
    df = spark.createDataFrame([("O1",)], "order_id string")
    with pytest.raises(MissingColumnError, match="refund_amount"):
        conform(df, "refunds")


def test_products_json_flattens_nested_fields(spark, tmp_path):
    doc = [{"sku": "K1", "category": "Books", "details": {"brand": "Acme", "price_band": "low", "weight_g": 250},
            "tags": ["gift", "sale"]},
           {"sku": "K2", "category": None, "details": {"brand": None, "price_band": "high", "weight_g": None},
            "tags": []},
           {"sku": "K1", "category": "Toys", "details": {"brand": "Acme", "price_band": "low", "weight_g": 250},
            "tags": ["gift"]}]
    path = tmp_path / "products.json"
    path.write_text(json.dumps(doc))
    flat = flatten_products(read_products_json(spark, str(path)))
    got = sorted((r.sku, r.category, r.brand, r.weight_g, r.n_tags) for r in flat.collect())
    assert got == [("K1", "Books", "Acme", 250, 2), ("K1", "Toys", "Acme", 250, 1), ("K2", None, None, None, 0)]


def test_unfinished_run_is_never_read(spark, tmp_path):
    root = str(tmp_path / "published")
    first = RunPublisher(spark, root, run_id="20240101T000000000000-a")
    first.write("t", table(spark, "sessions", [session("S1")]))
    first.commit({"t": 1})
    stopped = RunPublisher(spark, root, run_id="20240102T000000000000-b")
    stopped.write("t", table(spark, "sessions", [session("S2"), session("S3")]))
    # no commit: the run stopped before publishing
    assert [r.session_id for r in read_published(spark, root, "t").collect()] == ["S1"]
    rerun = RunPublisher(spark, root, run_id="20240103T000000000000-c")
    rerun.write("t", table(spark, "sessions", [session("S2"), session("S3")]))
    rerun.commit({"t": 2})
    assert sorted(r.session_id for r in read_published(spark, root, "t").collect()) == ["S2", "S3"]


def test_empty_csv_output_keeps_its_header(spark, tmp_path):
    df = table(spark, "refunds", [])
    path = str(tmp_path / "empty")
    write_csv(df.coalesce(1), path)
    text = "".join(p.read_text() for p in (tmp_path / "empty").glob("*.csv"))
    assert text.splitlines()[0] == "refund_id,order_id,refund_amount,refund_ts,reason"
