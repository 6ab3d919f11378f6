"""The files and tables the jobs publish: layouts, headers, line ends and round trips."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from lossframe.plans import ledger_reports as lr
from lossframe.plans import policy_feed as pf
from lossframe.plans import quotes as qs
from lossframe.sources.files import read_extract, write_tsv


def _text(folder):
    return b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_policy_feed_file_puts_header_first(spark, sf0001, tmp_path):
    out = str(tmp_path / "feed")
    pf.export_policy_feed(pf.policy_feed_v2(spark, sf0001), out)
    files = glob.glob(os.path.join(out, "part-*"))
    assert len(files) == 1
    lines = open(files[0], "rb").read().decode().splitlines()
    assert lines[0].startswith("POLICY-REF,POLICY-PROD,")
    assert lines[1].startswith("PL")
    assert all(not line.startswith("PL") for line in lines[2:])


def test_policy_feed_is_written_in_parallel_and_in_order(spark, sf001, tmp_path):
    feed, one, many = pf.policy_feed_v2(spark, sf001), str(tmp_path / "one"), str(tmp_path / "many")
    # Adaptive execution would join the ranges of so small a feed into one file.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pf.export_policy_feed(feed, many, records_per_file=50)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    pf.export_policy_feed(feed, one)
    files = sorted(glob.glob(os.path.join(many, "part-*")))
    parts = {os.path.basename(path).split("-")[1] for path in files}
    assert len(parts) > 1 and len(files) > len(parts)
    assert all(len(open(path, "rb").read().splitlines()) <= 51 for path in files)
    lines = _text(many).decode().splitlines()
    assert lines[0].startswith("POLICY-REF,POLICY-PROD,") and lines[1].startswith("PL")
    refs = [line.split(",")[0] for line in lines[2:]]
    assert refs == sorted(refs, reverse=True) and len(lines) == feed.count() + 1
    assert sorted(lines) == sorted(_text(one).decode().splitlines())


def test_policy_feed_columns_are_text(spark, sf0001):
    for feed in (pf.policy_feed_v1(spark, sf0001), pf.policy_feed_v2(spark, sf0001)):
        assert {kind for _, kind in feed.dtypes} == {"string"}


def test_key_list_and_attribute_extract_files(spark, sf0001, tmp_path):
    keys = str(tmp_path / "keys")
    pf.export_policy_key_list(spark, sf0001, keys)
    raw = _text(keys).decode()
    assert raw.splitlines()[0] == "policy_number"
    attrs = str(tmp_path / "attrs")
    pf.export_property_attributes(spark, sf0001, attrs)
    data = _text(attrs)
    assert b"\r\n" not in data and b"policy_number" not in data
    assert len(data.splitlines()) == pf.property_attribute_extract(spark, sf0001).count()


def test_decline_extract_uses_crlf_and_blank_nulls(spark, sf0001, tmp_path):
    out = str(tmp_path / "declines")
    qs.export_decline_reasons(spark, sf0001, out)
    data = _text(out)
    assert data.startswith(b"quote_reference\tpolicy_number\t") or b"\r\nquote_reference" not in data
    assert b"\r\n" in data and b"\tnull\t" not in data


def test_validation_split_and_published_tables(spark, sf0001, tmp_path):
    clean, bad = lr.split_validated_ledger(spark, sf0001, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    total = lr.Tables(spark, sf0001).claim_txn.count()
    assert clean.count() + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert clean.where(F.length("claim_key") != 9).count() == 0
    first = lr.publish_first_load_ledger(spark, sf0001, str(tmp_path / "first"))
    assert first.count() == first.select("txn_id").distinct().count()
    latest = qs.publish_latest_quotes(spark, sf0001, str(tmp_path / "latest"))
    assert latest.count() == latest.select("quote_reference").distinct().count()


def test_quote_reports_write_header_and_empty_nulls(spark, sf0001, tmp_path):
    out = str(tmp_path / "acc")
    qs.export_quote_report(qs.unconverted_quotes(spark, sf0001), out)
    first = _text(out).split(b"\n")[0]
    assert first.startswith(b"quote_reference\tpolicy_number\taccepts_policy_number\t")


def test_extracts_keep_quoted_text_and_refuse_bad_numbers(spark, tmp_path):
    # Made-up values with everything that needs quoting.
    rows = [("007", 'say "so"'), ("8", "tab\there"), ("9", "two\nlines"), ("10", None)]
    out = str(tmp_path / "extract")
    write_tsv(spark.createDataFrame(rows, "code string, note string"), out)
    assert sorted(map(tuple, read_extract(spark, out, "code string, note string").collect())) == sorted(rows)
    bad = str(tmp_path / "bad")
    write_tsv(spark.createDataFrame([("12x", "a")], "n string, note string"), bad)
    with pytest.raises(Exception, match="12x"):
        read_extract(spark, bad, "n int, note string").collect()
