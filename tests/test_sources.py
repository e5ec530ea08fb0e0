"""Readers and writers: the Latin-1 CSV export and the ground-truth CSV round trip."""

from __future__ import annotations

import os
import tempfile

from delayscope.plans.history import GROUND_TRUTH_SCHEMA, read_ground_truth, write_ground_truth
from delayscope.sources.orders import ORDER_EXPORT_COLUMNS, read_orders_csv


def test_latin1_csv_keeps_accents_and_quoted_commas(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    values = {c: "" for c in ORDER_EXPORT_COLUMNS}
    # A made-up order line: an accented city and a street holding a comma.
    values.update(order_item_id="1", order_id="10", customer_city="São Paulo",
                  customer_street='"Rua A, 12"', late_delivery_risk="1", order_item_product_price="9.5")
    text = ",".join(ORDER_EXPORT_COLUMNS) + "\n" + ",".join(values[c] for c in ORDER_EXPORT_COLUMNS) + "\n"
    with open(os.path.join(folder, "orders.csv"), "wb") as fh:
        fh.write(text.encode("latin-1"))
    row = read_orders_csv(spark, folder).first()
    assert row["customer_city"] == "São Paulo"
    assert row["customer_street"] == "Rua A, 12"
    assert row["order_item_product_price"] == 9.5 and row["late_delivery_risk"] == 1


def test_ground_truth_csv_round_trip(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "truth")
    rows = [(1, 10, 1, " Europe", "Late delivery"), (2, 10, 0, None, "Shipping on time"), (3, 11, 0, "", "Advance shipping")]
    df = spark.createDataFrame(rows, GROUND_TRUTH_SCHEMA)
    write_ground_truth(df, folder)
    back = sorted(tuple(r) for r in read_ground_truth(spark, folder).collect())
    assert back == sorted(rows)


def test_csv_reader_variants(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Two made-up order lines.
    with open(os.path.join(folder, "o.csv"), "w", encoding="latin-1") as fh:
        fh.write("order_item_id,market,sales\n1,Europe,2.5\n2,LATAM,4.0\n")
    inferred = read_orders_csv(spark, folder, infer=True)
    assert dict(inferred.dtypes) == {"order_item_id": "int", "market": "string", "sales": "double"}
    picked = read_orders_csv(spark, folder, schema=None, columns=["market"], limit=1)
    assert picked.columns == ["market"] and picked.count() == 1


def test_command_line_writes_a_job_result(spark, sf_dir):
    from delayscope.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "rates")
    main(["history.late_rate_by_shipping_mode", sf_dir, "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf_dir}/order_items.parquet") \
        .select("shipping_mode").distinct().count()


def test_original_export_headers_are_found_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    special = {"days_real": "Days for shipping (real)     ", "days_scheduled": "Days for shipment (scheduled)",
               "order_date_raw": "order date (DateOrders)", "ship_date_raw": "Shipping date (DateOrders)   ",
               "late_delivery_risk": "Late_delivery_risk           "}
    # One made-up order line whose columns stand in another order than the schema's.
    order = sorted(ORDER_EXPORT_COLUMNS, reverse=True)
    values = {"order_item_id": "7", "days_real": "5", "days_scheduled": "4", "type": "DEBIT",
              "order_date_raw": "1/31/2018 22:56", "late_delivery_risk": "1"}
    with open(os.path.join(folder, "o.csv"), "w", encoding="latin-1") as fh:
        fh.write(",".join(special.get(c, c.replace("_", " ").title()) for c in order) + "\n")
        fh.write(",".join(values.get(c, "") for c in order) + "\n")
    for multi_line in (True, False):
        df = read_orders_csv(spark, folder, multi_line=multi_line)
        row = df.first()
        assert df.columns == ORDER_EXPORT_COLUMNS
        assert (row["order_item_id"], row["days_real"], row["days_scheduled"], row["type"]) == (7, 5, 4, "DEBIT")
        assert row["order_date_raw"] == "1/31/2018 22:56" and row["late_delivery_risk"] == 1


def test_ground_truth_keeps_any_text(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "truth")
    # Deliberately awkward text, made up for the test.
    texts = ["two\nlines", "\\N", 'a "quoted" word', "back\\slash\\", "comma, here", "", None]
    rows = [(i, i, 1, t, "x") for i, t in enumerate(texts)]
    write_ground_truth(spark.createDataFrame(rows, GROUND_TRUTH_SCHEMA), folder)
    assert sorted(tuple(r) for r in read_ground_truth(spark, folder).collect()) == rows
