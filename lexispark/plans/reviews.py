"""Scraped restaurant reviews: cleaning, validity audit, typed preparation, sampling,
distinctive words per year, length quantiles and an upsert of scrape batches.

Raw rows are one scrape of a review; a review scraped again appears again
with a later ``scraped_at``.  "Current" reviews are the latest scrape of
each review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.functions.patterns import BLANK, ESCAPED_BREAK
from lexispark.functions.text import literal_body, parse_day_first_date, word_array
from lexispark.operators import frequency as fq
from lexispark.operators.cleaning import (
    NOISE_CODES, VALUE_CODES, WAITING_CODES, latest_per_key, prepared_reviews, repeatable_sample, typed_reviews, with_clean_text,
)
from lexispark.operators.positions import global_index
from lexispark.operators.regression import least_squares
from lexispark.operators.stopwords import remove_stop_words
from lexispark.operators.tokens import lines, words
from lexispark.operators.trends import turning_points
from lexispark.session import materialize, new_output_dir
from lexispark.sources.snapshots import merge_batches, read_latest
from lexispark.sources.tables import read_table, spread, stop_words

REVIEW_COLUMNS = [
    "review_id", "resto_id", "review_text", "review_date", "waiting_time_score", "value_for_price_score",
    "noise_level_score", "score_food", "score_service", "score_decor", "review_score_overall", "score_total", "scraped_at",
]

ASPECT_SCORES = ("score_food", "score_service", "score_decor")

REVIEW_EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in ("review_id", "resto_id") else T.TimestampType() if c == "scraped_at" else T.StringType()) for c in REVIEW_COLUMNS]
)

CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "resto_reviews", REVIEW_COLUMNS))


def dated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, cleaned, length, review_day)`` of current valid reviews with a day, from the four columns this takes."""
    raw = read_table(spark, data_dir, "resto_reviews", ["review_id", "review_text", "review_date", "scraped_at"])
    current = with_clean_text(latest_per_key(raw, ["review_id"], "scraped_at")).filter("valid = 1")
    dated = current.withColumn("review_day", parse_day_first_date("review_date"))
    return dated.select("review_id", "cleaned", "length", "review_day").filter(F.col("review_day").isNotNull())


def read_review_export(spark: SparkSession, path: str) -> DataFrame:
    """Read raw review CSV exports: header, quoted multi-line fields, ``NA`` as NULL."""
    return (
        spark.read.schema(REVIEW_EXPORT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("timestampFormat", CSV_TIMESTAMP)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def review_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scraped row with its cleaned text, validity flag and cleaned length."""
    rows = with_clean_text(raw_reviews(spark, data_dir))
    return rows.select("review_id", "scraped_at", "resto_id", "cleaned", "valid", "length")


def frequent_review_texts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most repeated raw texts (ties at the cut kept) and their share of all scraped rows."""
    raw = raw_reviews(spark, data_dir)
    total = raw.select(F.count(F.lit(1))).scalar()
    groups = raw.groupBy("review_text").agg(F.count(F.lit(1)).alias("n_reviews"))
    top = fq.top_k_overall(groups, "n_reviews", k)
    return top.select("review_text", "n_reviews", (F.col("n_reviews") / total).alias("pct"))


def frequent_clean_texts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most repeated cleaned texts within valid and within invalid rows, ties kept."""
    rows = with_clean_text(raw_reviews(spark, data_dir))
    groups = rows.groupBy("cleaned", "valid").agg(F.count(F.lit(1)).alias("n_reviews"))
    return fq.top_k_per_group(groups, ["valid"], "n_reviews", k).select("cleaned", "valid", "n_reviews")


def prepare_review_export(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the prepared review table and a quarantine of invalid current reviews; return the stored table.

    The latest scrape per review is cleaned once and stored in the shared
    folder; both tables are written from that copy.
    """
    spark = raw.sparkSession
    latest = materialize(with_clean_text(latest_per_key(raw, ["review_id"], "scraped_at")))
    latest.filter(F.col("valid") == 0).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    typed_reviews(latest.filter(F.col("valid") == 1)).write.mode("overwrite").parquet(f"{out_dir}/reviews")
    return spark.read.parquet(f"{out_dir}/reviews")


def review_preparation_from_export(spark: SparkSession, export_path: str, out_dir: str | None = None) -> DataFrame:
    """Read raw review CSV exports and prepare them (see :func:`prepare_review_export`)."""
    return prepare_review_export(read_review_export(spark, export_path), out_dir or new_output_dir(spark, "review_preparation"))


def review_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid reviews, typed: parsed day, year-month, recoded labels, numeric scores."""
    return prepared_reviews(raw_reviews(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 1234) -> DataFrame:
    """A repeatable sample of exactly n current reviews, with their latest text."""
    latest = latest_per_key(read_table(spark, data_dir, "resto_reviews", ["review_id", "review_text", "scraped_at"]), ["review_id"], "scraped_at")
    return repeatable_sample(latest.select("review_id", "review_text"), "review_id", n, seed)


def review_year_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k distinctive non-stop words of current valid reviews per review year, ties kept."""
    prepared = dated_texts(spark, data_dir)
    docs = prepared.select(F.year("review_day").alias("year"), "cleaned")
    toks = remove_stop_words(words(docs, "cleaned", to_lower=False), stop_words(spark, data_dir))
    weighted = fq.tf_idf(fq.term_counts(toks, ["year"]), ["year"], "word")
    return fq.top_k_per_group(weighted, ["year"], "tf_idf", k).select("year", "word", "n", "tf_idf")


def review_length_quantiles(
    spark: SparkSession, data_dir: str, probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of cleaned review length per review year.

    ``percentile_approx`` keeps a mergeable sketch per task, so a year of any
    size is summarised without sorting it; its rank error is at most
    ``1 / accuracy`` of the year's count.
    """
    prepared = dated_texts(spark, data_dir)
    per_year = prepared.groupBy(F.year("review_day").alias("year")).agg(
        F.percentile_approx("length", list(probabilities), accuracy).alias("__q"), F.count(F.lit(1)).alias("reviews")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probabilities]).alias("p"), F.col("__q").alias("value"))
    return per_year.select("year", F.inline(pairs), "reviews").select(
        F.col("year").cast("int").alias("year"), F.col("p").cast("double").alias("p"), F.col("value").cast("int").alias("value"), "reviews"
    )


def review_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The current review table after merging every scrape batch, newest scrape per review winning.

    A batch is one calendar day of ``scraped_at``.  All batches there are enter
    in one merge, each as a whole.  The last one is merged a second time, as a
    rerun after a failure would, and leaves the table unchanged.
    """
    table_dir = table_dir or new_output_dir(spark, "review_upsert")
    raw = read_table(spark, data_dir, "resto_reviews", REVIEW_COLUMNS)
    day = F.to_date("scraped_at")
    merge_batches(spark, table_dir, raw)
    merge_batches(spark, table_dir, raw.filter(day == raw.select(F.max(day)).scalar()))
    return read_latest(spark, table_dir, ["review_id"], "scraped_at").select(*REVIEW_COLUMNS)


def restaurant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All restaurants by the median overall score of their reviews, best first, with their other mean scores.

    Exact medians come from counts per distinct score, of which there are few
    however many reviews a restaurant has.  Positions come from a distributed
    numbering: by median, then by the number of scores, then by id;
    restaurants without a score come last.
    """
    scores = prepared_reviews(raw_reviews(spark, data_dir))
    per_score = scores.groupBy("resto_id", F.col("review_score_overall").alias("score")).agg(
        F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{f.__name__}_{c}") for c in ASPECT_SCORES for f in (F.sum, F.count))
    )

    def mean(column: str) -> Column:
        return F.try_divide(F.sum(f"sum_{column}"), F.sum(f"count_{column}")).alias(column.replace("score", "avg"))

    stats = per_score.groupBy("resto_id").agg(
        F.sum("n").alias("reviews"), F.coalesce(F.sum(F.when(F.col("score").isNotNull(), F.col("n"))), F.lit(0)).alias("scored"),
        F.percentile("score", 0.5, F.col("n")).alias("median_overall"), *map(mean, ASPECT_SCORES),
    )
    keyed = stats.withColumns({"__last": F.col("median_overall").isNull(), "__median": -F.col("median_overall"), "__scored": -F.col("scored")})
    placed = global_index(keyed, ["__last", "__median", "__scored", "resto_id"], "__place")
    averages = [c.replace("score", "avg") for c in ASPECT_SCORES]
    return placed.select("resto_id", (F.col("__place") + 1).alias("position"), "reviews", "scored", "median_overall", *averages)


def presence_correlation(docs: DataFrame, words_of: Column, value: str) -> DataFrame:
    """``(word, reviews, avg_with, avg_without, correlation)``: how a value goes with the presence of each word.

    ``words_of`` gives a row's distinct words.  The correlation over all rows
    follows from a count and a sum per word and the totals, so rows without
    the word are never built.  Values are taken relative to their mean, which
    keeps differences of large sums exact enough.
    """
    docs = materialize(docs.select(F.col(value).alias("value"), words_of.alias("words")))
    n, mean, least, most = docs.agg(F.count("value"), F.avg("value"), F.min("value"), F.max("value")).first()
    off = F.col("value") - F.lit(mean)
    squares = docs.agg(F.sum(off * off)).first()[0]
    found = docs.select(F.explode("words").alias("word"), off.alias("off")).groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("off").alias("sum"))
    others = F.lit(n) - F.col("reviews")
    spread_ = F.sqrt(F.col("reviews").cast("double") * others / n * F.lit(squares))
    return found.select(
        "word", "reviews", (F.lit(mean) + F.col("sum") / F.col("reviews")).alias("avg_with"),
        F.when(others > 0, F.lit(mean) - F.try_divide("sum", others)).alias("avg_without"),
        F.when((others > 0) & F.lit(least != most), F.try_divide("sum", spread_)).alias("correlation"),
    )


def review_score_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words go with high and which with low overall scores in current valid reviews."""
    reviews = prepared_reviews(raw_reviews(spark, data_dir)).filter("review_score_overall IS NOT NULL")
    return presence_correlation(reviews, F.array_distinct(word_array("cleaned", to_lower=False)), "review_score_overall")


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the writer of every current review typed, lower-cased and numbered, blank ones left out."""
    raw = read_table(spark, data_dir, "resto_reviews", ["review_id", "review_text", "scraped_at"])
    current = latest_per_key(raw, ["review_id"], "scraped_at").select("review_id", literal_body("review_text").alias("text"))
    return lines(current, "text", boundary=ESCAPED_BREAK, blank=BLANK)


def restaurant_turning_points(spark: SparkSession, data_dir: str, min_reviews: int = 10) -> DataFrame:
    """The day on which each restaurant's overall scores shifted most, with the means before and after."""
    scored = prepared_reviews(raw_reviews(spark, data_dir)).filter("review_day IS NOT NULL AND review_score_overall IS NOT NULL")
    found = turning_points(scored, "resto_id", "review_day", "review_score_overall", min_reviews)
    names = {"n1": "reviews_before", "n2": "reviews_after", "m1": "mean_before", "m2": "mean_after"}
    return found.withColumnsRenamed(names)


def review_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much food, service, decor, waiting time, value and noise each move a review's overall score, all else being equal.

    Waiting, value and noise are compared with their first listed label.
    """
    listed = {"waiting": WAITING_CODES, "value": VALUE_CODES, "noise": NOISE_CODES}
    scores = ["review_score_overall", *ASPECT_SCORES]
    rated = prepared_reviews(raw_reviews(spark, data_dir)).select(*scores, *listed).dropna(subset=scores)
    labels = {(aspect, code): label for aspect, codes in listed.items() for label, code in codes.items()}
    fitted = least_squares(rated, scores[0], ASPECT_SCORES, dict.fromkeys(listed, 1))
    rows = [
        (i, name.removeprefix("score_") if code is None else f"{name} {code}", labels.get((name, code)), effect, error)
        for i, (name, code, effect, error) in enumerate(fitted, 1)
    ]
    return spark.createDataFrame(rows, "position int, term string, label string, effect double, std_error double")
