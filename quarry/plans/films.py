"""Film catalogue reports and audits over ``movies``.

Industry names are matched the way the catalogue's database collation matches
them: ignoring letter case and accents, but not trailing spaces.  Exact grouping
is used wherever a report groups "values compared exactly".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import contains_ci_ai, equals_ci_ai, folded, matches_wildcards, rounded_mean
from quarry.operators.features import add_level_codes
from quarry.session import scratch_path
from quarry.sources.tables import create_table, read_table

KNOWN_LANGUAGES = list(range(1, 9))  # language ids 1 to 8 exist in the languages table


def audit_catalogue(movies: DataFrame) -> DataFrame:
    """Key violations: NULL id, duplicate id, missing title, unknown language reference."""
    null_id = movies.filter(F.col("movie_id").isNull()).select(
        F.col("movie_id"), F.lit("null_id").alias("rule"))
    dup = (movies.filter(F.col("movie_id").isNotNull()).groupBy("movie_id").count()
                 .filter(F.col("count") > 1).select("movie_id", F.lit("duplicate_id").alias("rule")))
    missing = movies.filter(F.col("title").isNull() | (F.trim(F.col("title")) == F.lit(""))).select(
        "movie_id", F.lit("missing_title").alias("rule"))
    unknown = movies.filter(F.col("language_id").isNotNull() & ~F.col("language_id").isin(KNOWN_LANGUAGES)).select(
        "movie_id", F.lit("unknown_language").alias("rule"))
    keyed = missing.unionByName(unknown).filter(F.col("movie_id").isNotNull()).distinct()
    nulls = missing.unionByName(unknown).filter(F.col("movie_id").isNull())
    return null_id.unionByName(dup).unionByName(keyed).unionByName(nulls).select(
        F.col("movie_id").cast("bigint"), "rule")


def movies_load_audit(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the catalogue table (if absent) and list its key violations."""
    movies = read_table(spark, folder, "movies")
    create_table(movies, target or scratch_path(spark, "movies"), mode="ignore")
    return audit_catalogue(movies)


MOVIES_LOAD_AUDIT_SQL = """
SELECT movie_id, 'null_id' AS rule FROM movies WHERE movie_id IS NULL
UNION ALL
SELECT movie_id, 'duplicate_id' FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT movie_id, 'missing_title' FROM movies WHERE title IS NULL OR trim(title) = ''
UNION ALL
SELECT DISTINCT movie_id, 'unknown_language' FROM movies
WHERE language_id IS NOT NULL AND language_id NOT IN (1, 2, 3, 4, 5, 6, 7, 8)
"""


def rating_stats(movies: DataFrame) -> DataFrame:
    """Min, max and two-decimal mean rating per industry, industries matched ignoring case and accents."""
    grouped = movies.groupBy(folded("industry").alias("_k")).agg(
        F.min(F.lower(F.col("industry").cast("string"))).alias("industry"),
        F.count(F.lit(1)).alias("n_movies"),
        F.min("imdb_rating").alias("min_rating"),
        F.max("imdb_rating").alias("max_rating"),
        rounded_mean(F.col("imdb_rating"), 1, 2).alias("avg_rating"))
    return grouped.select("industry", "n_movies", "min_rating", "max_rating", "avg_rating")


def rating_stats_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Rating summary per industry, case- and accent-insensitive."""
    return rating_stats(read_table(spark, folder, "movies"))


def _sql_round_mean(col: str, digits: int) -> str:
    s = f"sum(CAST({col} * 10 AS BIGINT))"
    n = f"count({col})"
    num, den = f"({s} * {10 ** (digits - 1)})", n
    return (f"CAST(CAST(sign({num}) * ((abs({num}) * 2 + {den}) // (2 * {den})) AS DECIMAL(20,0)) "
            f"/ {10 ** digits} AS DECIMAL({digits + 3},{digits}))")


RATING_STATS_BY_INDUSTRY_SQL = f"""
SELECT min(lower(industry)) AS industry, count(*) AS n_movies, min(imdb_rating) AS min_rating,
       max(imdb_rating) AS max_rating, {_sql_round_mean('imdb_rating', 2)} AS avg_rating
FROM movies GROUP BY lower(strip_accents(industry))
"""


def studio_counts(movies: DataFrame) -> DataFrame:
    return (movies.groupBy("studio").agg(F.count(F.lit(1)).alias("cnt"))
                  .orderBy(F.col("cnt").desc(), F.col("studio").asc_nulls_first()))


def studio_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Films per exact studio value, most productive first."""
    return studio_counts(read_table(spark, folder, "movies"))


STUDIO_MOVIE_COUNTS_SQL = """
SELECT studio, count(*) AS cnt FROM movies GROUP BY studio ORDER BY cnt DESC, studio ASC NULLS FIRST
"""


def industry_summary(movies: DataFrame) -> DataFrame:
    return movies.groupBy("industry").agg(
        F.count("industry").alias("cnt"),
        rounded_mean(F.col("imdb_rating"), 1, 1).alias("avg_rating"))


def industry_count_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Film count and one-decimal mean rating per exact industry value."""
    return industry_summary(read_table(spark, folder, "movies"))


INDUSTRY_COUNT_AVG_SQL = f"""
SELECT industry, count(industry) AS cnt, {_sql_round_mean('imdb_rating', 1)} AS avg_rating
FROM movies GROUP BY industry
"""


def studio_ratings(movies: DataFrame) -> DataFrame:
    kept = movies.filter(F.col("studio").isNotNull() & (F.col("studio") != F.lit("")))
    return (kept.groupBy("studio").agg(F.count(F.lit(1)).alias("cnt"),
                                       rounded_mean(F.col("imdb_rating"), 1, 1).alias("avg_rating"))
                .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("studio")))


def studio_ratings_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    """Films and mean rating per studio, skipping films without a studio, best rated first."""
    return studio_ratings(read_table(spark, folder, "movies"))


STUDIO_RATINGS_NONEMPTY_SQL = f"""
SELECT studio, count(*) AS cnt, {_sql_round_mean('imdb_rating', 1)} AS avg_rating
FROM movies WHERE studio IS NOT NULL AND studio <> '' GROUP BY studio
ORDER BY avg_rating DESC NULLS LAST, studio
"""


def busy_years(movies: DataFrame, min_count: int) -> DataFrame:
    return (movies.groupBy("release_year").agg(F.count(F.lit(1)).alias("movies_count"))
                  .filter(F.col("movies_count") > F.lit(min_count))
                  .orderBy(F.col("movies_count").desc(), F.col("release_year")))


def busy_release_years(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """Release years with more than ``min_count`` films, busiest first."""
    return busy_years(read_table(spark, folder, "movies"), min_count)


BUSY_RELEASE_YEARS_SQL = """
SELECT release_year, count(*) AS movies_count FROM movies GROUP BY release_year HAVING count(*) > 2
ORDER BY movies_count DESC, release_year
"""


def title_search(movies: DataFrame, needle: str) -> DataFrame:
    return movies.filter(contains_ci_ai("title", needle))


def movie_title_search(spark: SparkSession, folder: str, needle: str = "tor") -> DataFrame:
    """Films whose title contains ``needle``, ignoring case and accents."""
    return title_search(read_table(spark, folder, "movies"), needle)


# ICU's accent-insensitive comparison also treats the stroke of ø as an accent.
MOVIE_TITLE_SEARCH_SQL = """
SELECT * FROM movies
WHERE contains(lower(strip_accents(replace(replace(title, 'ø', 'o'), 'Ø', 'O'))), 'tor')
"""


def top_rated(movies: DataFrame, industry: str, k: int, offset: int) -> DataFrame:
    """Films at ranking positions offset+1 .. offset+k within one industry.

    Only the first offset+k films are kept by a top-n (per-partition heaps and a
    merge), and positions are numbered on that bounded set.
    """
    order = [F.col("imdb_rating").desc_nulls_last(), F.col("movie_id").asc()]
    head = (movies.filter(equals_ci_ai("industry", industry))
                  .select("movie_id", "title", "imdb_rating")
                  .orderBy(*order).limit(int(offset + k)))
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.filter(F.col("position") > F.lit(offset))
                  .select("position", "movie_id", "title", "imdb_rating"))


def top_rated_in_industry(spark: SparkSession, folder: str, industry: str = "bollywood", k: int = 5,
                          offset: int = 0) -> DataFrame:
    """The k best-rated films of an industry, starting after ``offset``."""
    return top_rated(read_table(spark, folder, "movies"), industry, k, offset)


TOP_RATED_IN_INDUSTRY_SQL = """
SELECT CAST(position AS INTEGER) AS position, movie_id, title, imdb_rating FROM (
  SELECT row_number() OVER (ORDER BY imdb_rating DESC NULLS LAST, movie_id) AS position, movie_id, title, imdb_rating
  FROM movies WHERE lower(strip_accents(industry)) = 'bollywood') WHERE position <= 5
"""


def industries(movies: DataFrame) -> DataFrame:
    return movies.groupBy(folded("industry").alias("_k")).agg(
        F.min(F.lower(F.col("industry").cast("string"))).alias("industry"),
        F.count_distinct(F.col("industry").cast("string")).alias("n_spellings")).drop("_k")


def distinct_industries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct industries, folding spellings that differ only in case or accents."""
    return industries(read_table(spark, folder, "movies"))


DISTINCT_INDUSTRIES_SQL = """
SELECT min(lower(industry)) AS industry, count(DISTINCT industry) AS n_spellings
FROM movies GROUP BY lower(strip_accents(industry))
"""


def predicate_flags(movies: DataFrame) -> DataFrame:
    def flag(cond):
        return F.coalesce(cond, F.lit(False))
    r = F.col("imdb_rating")
    return movies.select(
        "movie_id",
        flag(F.col("studio") == F.lit("")).alias("no_studio"),
        flag(r.between(6, 8)).alias("rating_6_to_8"),
        flag(F.col("release_year").isin(2019, 2022)).alias("year_2019_or_2022"),
        flag(r >= F.lit(9)).alias("high_rated"),
        r.isNull().alias("missing_rating"))


def movies_predicate_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Each film tagged with the catalogue's standard filter predicates."""
    return predicate_flags(read_table(spark, folder, "movies"))


MOVIES_PREDICATE_FILTERS_SQL = """
SELECT movie_id, coalesce(studio = '', false) AS no_studio,
       coalesce(imdb_rating BETWEEN 6 AND 8, false) AS rating_6_to_8,
       coalesce(release_year IN (2019, 2022), false) AS year_2019_or_2022,
       coalesce(imdb_rating >= 9, false) AS high_rated, imdb_rating IS NULL AS missing_rating
FROM movies
"""


def catalogue_wildcard_search(spark: SparkSession, folder: str, pattern: str = "%t_r%") -> DataFrame:
    """Films and books whose whole title fits a wildcard pattern, ignoring case, accents and strokes."""
    published = F.timestamp_add("SECOND", F.unix_seconds("publish_date"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    films = read_table(spark, folder, "movies").select(
        F.lit("movie").alias("source"), F.col("movie_id").cast("string").alias("id"), "title",
        F.col("release_year").cast("int").alias("year"))
    books = read_table(spark, folder, "books").select(
        F.lit("book").alias("source"), F.col("_id").alias("id"), "title", F.year(published).alias("year"))
    return films.unionByName(books).where(matches_wildcards("title", pattern))


CATALOGUE_WILDCARD_SEARCH_SQL = """
WITH titles AS (
  SELECT 'movie' AS source, CAST(movie_id AS VARCHAR) AS id, title, CAST(release_year AS INTEGER) AS year FROM movies
  UNION ALL
  SELECT 'book', _id, title, CAST(year(publish_date) AS INTEGER) FROM books)
SELECT * FROM titles WHERE lower(strip_accents(replace(replace(title, 'ø', 'o'), 'Ø', 'O'))) LIKE '%t_r%'
"""


def rating_features(movies: DataFrame) -> DataFrame:
    """Complete rows for rating models: text cleaned, gaps filled, films without industry or rating dropped, text coded.

    The mean year that fills gaps is taken over all films, dropped ones included.
    """
    mean_year = movies.agg(F.avg("release_year")).first()[0]
    cleaned = movies.select(
        "movie_id", "imdb_rating",
        F.coalesce(F.col("release_year").cast("double"), F.lit(mean_year)).alias("release_year"),
        F.coalesce("language_id", F.lit(0)).alias("language_id"),
        F.lower(F.trim("industry")).alias("industry"),
        F.coalesce(F.nullif(F.trim("studio"), F.lit("")), F.lit("unknown")).alias("studio"))
    return add_level_codes(cleaned.dropna(subset=["industry", "imdb_rating"]), ["industry", "studio"]).select(
        "movie_id", "imdb_rating", "release_year", "language_id", "industry", "industry_code", "studio", "studio_code")


def movies_rating_features(spark: SparkSession, folder: str) -> DataFrame:
    """The film catalogue cleaned, filled and coded for rating models."""
    return rating_features(read_table(spark, folder, "movies"))


MOVIES_RATING_FEATURES_SQL = """
WITH cleaned AS (
  SELECT movie_id, imdb_rating, coalesce(release_year, (SELECT avg(release_year) FROM movies)) AS release_year,
         CAST(coalesce(language_id, 0) AS INTEGER) AS language_id, lower(trim(industry)) AS industry,
         coalesce(nullif(trim(studio), ''), 'unknown') AS studio FROM movies)
SELECT movie_id, imdb_rating, release_year, language_id,
       industry, CAST(dense_rank() OVER (ORDER BY industry) - 1 AS INTEGER) AS industry_code,
       studio, CAST(dense_rank() OVER (ORDER BY studio) - 1 AS INTEGER) AS studio_code
FROM cleaned WHERE industry IS NOT NULL AND imdb_rating IS NOT NULL
"""
