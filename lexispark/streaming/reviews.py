"""Monthly review counts per restaurant, kept up to date as scraped reviews stream in.

Per review only its newest scrape counts.  The stream's state holds, for each
review, what its newest scrape says.  Each micro-batch writes the reviews that
it touched, as they stand now, to its own folder (see ``deltas``), and the
counts are taken over each review's newest row.  Reviews arriving long after
their month are counted in their own month: groups are keyed by the review's
month, never closed by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexispark.functions.text import clean_review, decimal_comma, parse_day_first_date, review_validity
from lexispark.streaming.deltas import delta_writer, run_until_caught_up

NEWEST_SCHEMA = "review_id bigint, resto_id bigint, scraped_at timestamp, yearmonth string, counts boolean, overall double"
RAW_SCHEMA = (
    "review_id bigint, resto_id bigint, review_text string, review_date string, waiting_time_score string, "
    "value_for_price_score string, noise_level_score string, score_food string, score_service string, "
    "score_decor string, review_score_overall string, score_total string, scraped_at timestamp"
)


def scored_scrapes(raw: DataFrame) -> DataFrame:
    """Each scrape with its month, whether it counts (valid with a month) and its parsed overall score."""
    cleaned = clean_review("review_text")
    month = F.date_format(parse_day_first_date("review_date"), "yyyyMM")
    return raw.select(
        "review_id",
        "resto_id",
        "scraped_at",
        month.alias("yearmonth"),
        ((review_validity(cleaned) == 1) & month.isNotNull()).alias("counts"),
        decimal_comma("review_score_overall").alias("overall"),
    )


def newest_scrapes(scrapes: DataFrame) -> DataFrame:
    """Each review as its newest scrape has it; works on streams and on tables."""
    said = F.struct("resto_id", "scraped_at", "yearmonth", "counts", "overall")
    return scrapes.groupBy("review_id").agg(F.max_by(said, "scraped_at").alias("newest")).select("review_id", "newest.*")


def current_reviews(raw: DataFrame) -> DataFrame:
    """Each review of raw scrapes as it stands now; rows are spread before they are cleaned, since one file may hold many."""
    return newest_scrapes(scored_scrapes(raw.repartition("review_id")))


def update_monthly_counts(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1):
    """Process every scrape file now in ``source_dir``; resumable from ``state_dir`` after a stop."""
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = current_reviews(stream).writeStream.outputMode("update").foreachBatch(
        delta_writer(f"{state_dir}/deltas", lambda batch: batch)
    )
    return run_until_caught_up(writer, f"{state_dir}/checkpoint")


def monthly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(resto_id, yearmonth, reviews, avg_overall)`` as of the last processed batch."""
    written = spark.read.schema(NEWEST_SCHEMA).parquet(f"{state_dir}/deltas/batch=*")
    return newest_scrapes(written).filter("counts").groupBy("resto_id", "yearmonth").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("avg_overall")
    )
