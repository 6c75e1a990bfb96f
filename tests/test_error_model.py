"""The server-error model finds a planted dependency and is judged on held-out rows."""

import datetime as dt
import random

from rivulet.operators import error_model as M
from rivulet.operators import logs as L


def test_model_learns_a_planted_signal(spark):
    # Made-up access-log lines: requests under /pay fail with status 503 four times in five.
    rnd = random.Random(4)
    rows = []
    t0 = dt.datetime(2026, 1, 5)
    for i in range(3000):
        path = rnd.choice(["/pay/now", "/home", "/item/7", "/search", "/cart"])
        fails = path.startswith("/pay") and rnd.random() < 0.8 or rnd.random() < 0.02
        status = 503 if fails else 200
        host = f"10.0.0.{rnd.randint(1, 50)}"
        when = t0 + dt.timedelta(seconds=37 * i)
        body = f'{host} - - [{when:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" {status} {rnd.randint(1, 9999)}'
        rows.append(("f", when, bytearray(body.encode())))
    events = spark.createDataFrame(rows, "feed string, received_at timestamp, body binary")
    feats = M.request_features(L.access_log_records(events, keep=("feed", "received_at"), with_tokens=True)).cache()
    scored = M.score(M.fit(feats), feats).cache()
    assert scored.count() == 3000
    assert {r["split"] for r in scored.select("split").distinct().collect()} == {"train", "holdout"}
    assert M.holdout_auc(scored) > 0.9
    pay = scored.where("path = '/pay/now'").agg({"error_probability": "avg"}).first()[0]
    home = scored.where("path = '/home'").agg({"error_probability": "avg"}).first()[0]
    assert pay > 0.5 > home
