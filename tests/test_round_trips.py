"""Jobs without a SQL statement, checked by exact round trips against the decoded and
enriched orders they start from."""

import json
import math
import os
from collections import Counter

import pytest

from tillstream import schemas
from tillstream.plans import jobs


def _v(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def bag(rows):
    return Counter(tuple(_v(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


ENRICHED = [c for c in schemas.PROCESSED_COLUMNS if c != "processed_at"]


def test_json_encode_parses_back_to_the_processed_orders(spark, folder):
    encoded = jobs.json_encode(spark, folder).collect()
    decoded = []
    for r in encoded:
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == set(schemas.PROCESSED_COLUMNS)
        assert obj["processed_at"].endswith("Z") and len(obj["processed_at"]) == 20
        decoded.append((r.partition, r.offset, bytes(r.key) if r.key is not None else None, *[obj[c] for c in ENRICHED]))
    want = [(r.partition, r.offset, None, *[r[c] for c in ENRICHED])
            for r in jobs.enrich_orders(spark, folder).collect()]
    keys = {(r.partition, r.offset): bytes(r.key) if r.key is not None else None for r in encoded}
    want = [(w[0], w[1], keys[(w[0], w[1])], *w[3:]) for w in want]
    assert bag(decoded) == bag(want)


def test_processed_orders_view_keeps_the_ten_columns(spark, folder):
    view = jobs.processed_orders_view(spark, folder)
    assert view.columns == schemas.VIEW_COLUMNS
    cols = [c for c in schemas.VIEW_COLUMNS if c != "processed_at"]
    assert bag(view.select(*cols).collect()) == bag(jobs.enrich_orders(spark, folder).select(*cols).collect())
    assert spark.table("processed_orders").columns == schemas.VIEW_COLUMNS


def test_keyed_publish_keeps_every_processed_record(spark, folder):
    published = jobs.keyed_publish(spark, folder).collect()
    encoded = {(r.partition, r.offset): r for r in jobs.json_encode(spark, folder).collect()}
    assert len(published) == len(encoded)
    per_partition = {}
    for r in published:
        source = encoded[(r.source_partition, r.source_offset)]
        assert r.topic == "processed-orders" and 0 <= r.partition < 12
        assert _v(r.key) == _v(source.key)
        assert {k: v for k, v in json.loads(bytes(r.value)).items() if k != "processed_at"} == \
            {k: v for k, v in json.loads(bytes(source.value)).items() if k != "processed_at"}
        per_partition.setdefault(r.partition, []).append(r)
    key_home = {}
    for part, rows in per_partition.items():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == list(range(len(rows)))
        assert [(r.source_offset, r.source_partition) for r in rows] == sorted((r.source_offset, r.source_partition) for r in rows)
        for r in rows:
            if r.key is not None:
                assert key_home.setdefault(bytes(r.key), part) == part


def test_avro_export_and_ingest_return_the_decoded_orders(spark, folder):
    decoded = jobs.json_decode(spark, folder).collect()
    required = [c for c in schemas.ORDER_COLUMNS if c != "source"]
    want = bag(tuple(r[c] for c in schemas.ORDER_COLUMNS) for r in decoded if all(r[c] is not None for c in required))
    assert bag(jobs.avro_order_export(spark, folder).collect()) == want
    assert bag(jobs.avro_order_ingest(spark, folder).collect()) == want


def test_health_report_holds_all_three_parts(spark, folder):
    from tillstream.plans.workspace import new_run_folder

    out = new_run_folder(spark, "report-test")
    jobs.write_health_report(jobs.build_health_report(spark, folder), out)
    assert bag(spark.read.parquet(f"{out}/lag_status").collect()) == bag(jobs.lag_status(spark, folder).collect())
    assert spark.read.parquet(f"{out}/dlq_depth").collect() == jobs.dlq_depth(spark, folder).collect()
    snapshot = spark.read.parquet(f"{out}/user_stats_snapshot")
    assert bag(snapshot.collect()) == bag(jobs.user_stats_snapshot(spark, folder).collect())
    assert snapshot.count() == min(5, jobs.user_lifetime_stats(spark, folder).count())
