"""Jobs whose output is open, checked against their purpose: every request
or lead gets exactly one outcome, and every accepted lead one notice."""

import json

from pyspark.sql import functions as F

from showroom.plans import admin, intake
from showroom.sources.requests import parse_lead_submissions
from tests.conftest import data_dir


def test_intake_notices_follow_accepted_leads(spark):
    root = data_dir("sf0.01")
    outcomes = intake.intake_leads(spark, root)
    notices = intake.notification_outbox(spark, root)
    subs = spark.read.parquet(f"{root}/lead_submissions.parquet")
    assert outcomes.count() == subs.select("seq").distinct().count()
    accepted = {r.seq: r for r in outcomes.filter(F.col("outcome") == "ok").collect()}
    texts = {r.seq: r for r in notices.collect()}
    assert set(texts) == set(accepted)
    parsed = {r.seq: r for r in parse_lead_submissions(subs).collect()}
    for seq, n in texts.items():
        lead = parsed[seq]
        lines = n.notice.split("\n")
        # Names and emails are kept as sent, so they may carry line breaks.
        assert f"Имя: {lead.name}" in n.notice and f"Email: {lead.email}" in n.notice
        assert any(line.endswith(str(n.record_id)) for line in lines[:3])
        assert "" not in lines[:2]
        if lead.kind == "typed_request" and lead.data_json:
            data = json.loads(lead.data_json)
            if isinstance(data, dict):
                assert sum(line.startswith("  • ") for line in lines) == len(data)


def test_every_admin_request_gets_one_outcome(spark):
    root = data_dir("sf0.01")
    out = admin.apply_admin_requests(spark, root)
    requests = spark.read.parquet(f"{root}/admin_requests.parquet").select("seq").distinct()
    assert out.count() == requests.count()
    assert out.select("seq").distinct().count() == requests.count()
    assert out.filter(F.col("outcome").isNull()).count() == 0
