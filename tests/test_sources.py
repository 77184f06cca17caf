"""CSV exports with odd rows: quoted line breaks, quotes inside text, NA, stray spaces, bad dates."""

from __future__ import annotations

import datetime
import os

from lexispark.plans.calls import ingest_calls, read_call_export
from lexispark.plans.reviews import read_review_export
from lexispark.session import new_output_dir

# Made-up call export: a quoted multi-line transcript, an embedded quote, a name with a leading
# space, a missing word count, an impossible date and a missing transcript.
CALL_CSV = (
    "call_id,call_date,company,ticker,speaker,quarter,wc,tone,aggregated_text\n"
    '1,2020-02-03,Acme,ACM, Ann Lee,Q1 2020,12,0.5,"Good morning.\nWe said ""growth"", twice."\n'
    "2,2020-02-30,Acme,ACM,Bo Chan,Q1 2020,,0.1,text\n"
    "3,2021-05-06,Beta,BET,Bo Chan,Q2 2021,,-0.2,\n"
)

# Made-up review export with NA for missing values and a literal backslash-n inside the text.
REVIEW_CSV = (
    "review_id,resto_id,review_text,review_date,waiting_time_score,value_for_price_score,noise_level_score,"
    "score_food,score_service,score_decor,review_score_overall,score_total,scraped_at\n"
    '5,9,"b\'Top!\\nSnel\'",3-12-2019,Kort,NA,Rustig,"7,5",8,NA,"7,5","23,0",2020-01-02T03:04:05.123456Z\n'
    "6,9,NA,NA,NA,NA,NA,NA,NA,NA,NA,NA,2020-01-03T00:00:00.000000Z\n"
)


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_call_export_is_read_validated_and_quarantined(spark):
    folder = write(new_output_dir(spark, "call_csv_test"), "calls.csv", CALL_CSV)
    out = new_output_dir(spark, "call_ingest_test")
    calls = {r.call_id: r for r in ingest_calls(read_call_export(spark, folder), out).collect()}
    assert set(calls) == {1}
    one = calls[1]
    assert one.speaker == " Ann Lee" and one.wc == 12 and one.call_date == datetime.date(2020, 2, 3)
    assert one.aggregated_text == 'Good morning.\nWe said "growth", twice.'
    reasons = {r.call_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {2: "call_date is not an ISO date", 3: "aggregated_text is missing"}


def test_review_export_reads_na_as_null(spark):
    folder = write(new_output_dir(spark, "review_csv_test"), "reviews.csv", REVIEW_CSV)
    rows = {r.review_id: r for r in read_review_export(spark, folder).collect()}
    assert rows[5].review_text == "b'Top!\\nSnel'" and rows[5].value_for_price_score is None
    assert rows[5].scraped_at == datetime.datetime(2020, 1, 2, 3, 4, 5, 123456)
    assert rows[6].review_text is None and rows[6].score_total is None
