"""CSV and table sinks: exact round trips, header binding, fresh output folders."""

import os

from rfmlens.plans.dashboard import load_dashboard
from rfmlens.sources.files import export_csv, read_customers_csv, write_csv
from tests.snapshots import snapshot


def test_csv_round_trip_keeps_nulls_blanks_and_punctuation(spark, scratch_dir):
    # Made-up rows chosen to stress CSV quoting.
    tricky = [
        (1, 'Quote " inside', "a,b", " leading blank"),
        (2, "line\nbreak", None, "trailing blank "),
        (3, "", "back\\slash", "tab\there"),
        (4, None, "'single'", "é ü 中"),
    ]
    df = spark.createDataFrame(tricky, "id long, a string, b string, c string")
    back = export_csv(df, os.path.join(scratch_dir, "out"))
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == tricky
    assert back.schema == df.schema


def test_export_round_trips_the_dashboard_table(spark, data_root, scratch_dir):
    table = load_dashboard(spark.read.parquet(os.path.join(data_root, "odd", "rfm_snapshot.parquet")))
    back = export_csv(table, os.path.join(scratch_dir, "board"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def test_customer_csv_binds_columns_by_header(spark, scratch_dir):
    raw = snapshot(spark, [(12346, "326", "2", "0.00", "Lost Lowest"), (12347, "2", "7", "4310.00", "NULL")])
    renamed = raw.select(
        raw["_c0"].cast("string").alias(""),
        raw["segment"].alias("Customer_Segment"),
        raw["customer_id"].cast("string").alias("CustomerID"),
        raw["recency"].alias("Recency"),
        raw["frequency"].alias("Frequency"),
        raw["monetary"].alias("Monetary"),
        raw["rank_r"].alias("rankR"),
        raw["rank_f"].alias("rankF"),
        raw["rank_m"].alias("rankM"),
        raw["group_rfm"].alias("groupRFM"),
        raw["country"].alias("Country"),
    )
    path = write_csv(renamed, os.path.join(scratch_dir, "export"))
    loaded = read_customers_csv(spark, path)
    assert {"_c0", "customer_id", "segment", "recency"} <= set(loaded.columns)
    rows = sorted((r.customer_id, r.recency, r.segment) for r in loaded.collect())
    assert rows == [(12346, "326", "Lost Lowest"), (12347, "2", "NULL")]


def test_large_file_is_read_by_many_tasks_unless_fields_hold_line_breaks(spark, scratch_dir):
    header = "CustomerID,Recency,Frequency,Monetary,rankR,rankF,rankM,groupRFM,Country,Customer_Segment\n"
    rows = "".join(f'{i},1,2,3.5,1,1,1,111,"Ardenia, ""North""",At Risk\n' for i in range(20_000))  # made up for the test
    plain, broken = (os.path.join(scratch_dir, n) for n in ("plain.csv", "broken.csv"))
    for path, last in ((plain, ""), (broken, '20000,1,2,3.5,1,1,1,111,"Two\nlines",At Risk\n')):
        with open(path, "w") as out:
            out.write(header + rows + last)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        one, other = read_customers_csv(spark, plain), read_customers_csv(spark, broken)
        assert one.rdd.getNumPartitions() > 5
        assert (one.count(), one.filter("country = 'Ardenia, \"North\"'").count()) == (20_000, 20_000)
        assert other.filter("customer_id = 20000").first().country == "Two\nlines"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
