"""The conversion model ranks and calibrates on held-out recent quotes."""

from pyspark.sql import functions as F

from lossframe.plans import conversion_model as cm


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = 0.0
    for a in pos:
        for b in neg:
            wins += 1.0 if a > b else 0.5 if a == b else 0.0
    return wins / (len(pos) * len(neg))


def test_model_holds_out_well(spark, sf001):
    t = cm.Tables(spark, sf001)
    scores = cm.quote_conversion_model(spark, sf001)
    labels = cm.quote_features(t).where(F.col("created_time") >= F.lit(cm.SPLIT)).select(
        "quote_reference", "label")
    rows = scores.join(labels, "quote_reference").collect()
    assert rows and all(0.0 <= r.p_convert <= 1.0 for r in rows)
    assert scores.count() == labels.count()
    pairs = [(r.p_convert, int(r.label)) for r in rows]
    assert _auc(pairs) >= 0.6
    mean_p = sum(p for p, _ in pairs) / len(pairs)
    rate = sum(y for _, y in pairs) / len(pairs)
    assert abs(mean_p - rate) <= 0.05, (mean_p, rate)
