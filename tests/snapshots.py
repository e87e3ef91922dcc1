"""Small customer files built in the tests, with every measure held as text.

All rows built here are made up for the tests.
"""

SNAPSHOT_SCHEMA = (
    "_c0 bigint, customer_id bigint, recency string, frequency string, monetary string, "
    "rank_r string, rank_f string, rank_m string, group_rfm string, country string, segment string"
)


def text(value):
    return None if value is None else str(value)


def snapshot(spark, rows):
    """A customer file from (customer_id, recency, frequency, monetary, segment[, country])."""
    out = []
    for i, row in enumerate(rows):
        cid, rec, freq, mon, seg, *rest = row
        country = rest[0] if rest else "Ardenia"
        out.append((i, cid, text(rec), text(freq), text(mon), "1", "1", "1", "111", country, seg))
    return spark.createDataFrame(out, SNAPSHOT_SCHEMA)
