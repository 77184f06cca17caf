"""Cleaning scraped reviews: latest copy per review, text cleaning, validity, typed fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.functions.text import clean_review, decimal_comma, parse_day_first_date, recode, review_validity

# Exact label codes of the three scraped review labels (label text -> code).
WAITING_CODES = {"Kort": 1, "Redelijk": 2, "Kan beter": 3, "Hoog tempo": 4, "Lang": 5}
VALUE_CODES = {"Erg gunstig": 1, "Gunstig": 2, "Kan beter": 3, "Precies goed": 4, "Redelijk": 5}
NOISE_CODES = {"Erg rustig": 1, "Precies goed": 2, "Rumoerig": 3, "Rustig": 4}

SCORE_COLUMNS = ("score_food", "score_service", "score_decor", "review_score_overall", "score_total")


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per key.

    A ``max_by`` aggregate merges map-side, so a hot key is reduced inside
    each task before the shuffle and never gathered whole.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in others])
    return df.groupBy(*key).agg(F.max_by(packed, F.col(order)).alias("__row")).select(*key, "__row.*")


def with_clean_text(df: DataFrame, text: str = "review_text") -> DataFrame:
    """Add ``cleaned``, ``valid`` (0/1) and ``length`` of the cleaned text."""
    return (
        df.withColumn("cleaned", clean_review(text))
        .withColumn("valid", review_validity("cleaned").cast("int"))
        .withColumn("length", F.length("cleaned").cast("int"))
    )


def typed_reviews(
    df: DataFrame,
    waiting: Mapping[str, int] = WAITING_CODES,
    value: Mapping[str, int] = VALUE_CODES,
    noise: Mapping[str, int] = NOISE_CODES,
) -> DataFrame:
    """Composite id, parsed day, year-month, recoded labels and numeric scores of cleaned reviews."""
    day = parse_day_first_date("review_date")
    return df.select(
        F.concat(F.col("resto_id").cast("string"), F.lit("_"), F.col("review_id").cast("string")).alias("resto_review_id"),
        "review_id",
        "resto_id",
        "cleaned",
        "length",
        day.alias("review_day"),
        F.date_format(day, "yyyyMM").alias("yearmonth"),
        recode("waiting_time_score", waiting).alias("waiting"),
        recode("value_for_price_score", value).alias("value"),
        recode("noise_level_score", noise).alias("noise"),
        *[decimal_comma(c).alias(c) for c in SCORE_COLUMNS],
    )


def prepared_reviews(raw: DataFrame) -> DataFrame:
    """Current valid reviews, typed: the latest scrape per review, cleaned, valid only."""
    latest = latest_per_key(raw, ["review_id"], "scraped_at")
    return typed_reviews(with_clean_text(latest).filter(F.col("valid") == 1))


def repeatable_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of the key.

    Every key has the same chance; the same seed and table give the same rows
    under any partitioning, since the choice depends only on the key values.
    """
    h = F.xxhash64(F.lit(seed).cast("long"), F.col(key))
    return df.orderBy(h, F.col(key)).limit(n)
