"""Streaming jobs over a feed that lands in several files, restarted midway:
the final results equal the batch jobs over the same rows."""

import os
import tempfile

from pyspark.sql import functions as F

from showroom.operators.intake import run_intake
from showroom.operators.leads import validate_leads
from showroom.sources.requests import lead_rows
from showroom.sources.tables import Tables
from showroom.streaming import intake as streams
from tests.conftest import data_dir


def _split_feed(spark, root, folder, parts=4):
    """Write the submissions as ``parts`` files in seq order; every tenth row
    lands again in the next file, as a repeat."""
    subs = spark.read.parquet(f"{root}/lead_submissions.parquet")
    bounds = subs.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    files = []
    for i in range(parts):
        a, b = lo + i * step, lo + (i + 1) * step
        part = subs.filter((F.col("seq") >= a) & (F.col("seq") < b))
        if i > 0:
            part = part.unionByName(subs.filter((F.col("seq") >= a - step) & (F.col("seq") < a)
                                                & (F.col("seq") % 10 == 0)))
        path = os.path.join(folder, f"staging-{i}")
        part.coalesce(1).write.parquet(path)
        files.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return files, subs


def _land(files, source, upto):
    for i, f in enumerate(files[:upto]):
        target = os.path.join(source, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


def test_streams_restart_and_equal_batch(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files, subs = _split_feed(spark, root, work)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, ck = os.path.join(work, "v-out"), os.path.join(work, "v-ck")
    cout, cck = os.path.join(work, "c-out"), os.path.join(work, "c-ck")
    iout, ick = os.path.join(work, "i-out"), os.path.join(work, "i-ck")
    for upto in (2, len(files)):
        _land(files, source, upto)
        streams.validate_stream(spark, source, out, ck, max_files_per_trigger=1)
        streams.daily_counts_stream(spark, source, cout, cck, max_files_per_trigger=1)
        sink = streams.intake_stream(spark, source, root, iout, ick, max_files_per_trigger=1)

    v = streams.CommittedSink(spark, out)
    got = v.read("accepted").unionByName(v.read("quarantine")).select("seq", "kind", "outcome")
    want = validate_leads(lead_rows(subs))
    assert sorted(got.collect()) == sorted(want.collect())

    counts = streams.CommittedSink(spark, cout).read("counts", latest_only=True)
    want_counts = (subs.dropDuplicates(["seq"]).groupBy(F.to_date("received_at").alias("date"), "endpoint")
                   .agg(F.count(F.lit(1)).alias("submissions")))
    assert sorted(counts.select("date", "endpoint", "submissions").collect()) == sorted(want_counts.collect())

    t = Tables(spark, root)
    batch = run_intake(lead_rows(subs), t.customers, t.cars, t.contact_requests, t.test_drive_requests)
    cols = ["seq", "kind", "outcome", "customer_id"]
    streamed = sink.read("outcomes").select(*cols)
    assert streamed.count() == subs.select("seq").distinct().count()
    # Each micro-batch starts from the customers the previous one committed, so
    # outcomes and customer ids equal one batch over all rows in seq order.
    s = {r.seq: (r.kind, r.outcome, r.customer_id) for r in streamed.collect()}
    b = {r.seq: (r.kind, r.outcome, r.customer_id) for r in batch.outcomes.select(*cols).collect()}
    assert s == b


def test_committed_state_rebuilds_the_tables(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files, subs = _split_feed(spark, root, work, parts=2)
    source = os.path.join(work, "source")
    os.makedirs(source)
    _land(files, source, len(files))
    sink = streams.intake_stream(spark, source, root, os.path.join(work, "out"), os.path.join(work, "ck"),
                                 max_files_per_trigger=1)
    state = streams.current_tables(sink, Tables(spark, root))
    t = Tables(spark, root)
    batch = run_intake(lead_rows(subs), t.customers, t.cars, t.contact_requests, t.test_drive_requests)
    for name in ("customers", "contact_requests", "test_drive_requests"):
        cols = ["id", "email", "phone"] if name == "customers" else ["id", "customer_id"]
        assert sorted(state[name].select(*cols).collect()) == sorted(batch.tables[name].select(*cols).collect())


def test_validation_compiles(spark, tmp_path):
    # Steps too large to compile are interpreted row by row, which takes many times as long.
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        sink = streams.validate_stream(spark, streams.table_glob(data_dir("sf0.001"), "lead_submissions"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
    assert sink.read("accepted").count() > 0
