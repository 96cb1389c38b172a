"""Discovery of the published archives from fetched directory pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sinistral.sources import listing, tables


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listing_pages(spark, data_dir)


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink target of the fetched pages, in page order."""
    return listing.listing_links(_pages(spark, data_dir))


def listing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years whose folders the root page links to."""
    return listing.listing_years(_pages(spark, data_dir))


def listing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files linked from each year page, with full addresses."""
    return listing.listing_archives(_pages(spark, data_dir))


def latest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent listed year; evaluation fails when none is listed."""
    return listing.latest_year(_pages(spark, data_dir))


def latest_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last three archives of the latest year, by descending name."""
    return listing.latest_quarters(_pages(spark, data_dir))


def tag_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter and year of each listed archive."""
    return listing.tag_period(_pages(spark, data_dir))


# Reference SQL (DuckDB, staged tables as views) stating what the jobs above return.
_LINKS_CTE = """
links AS (
    SELECT url, CAST(pos AS INTEGER) AS pos,
           regexp_replace(raw, '^"(.*)"$|^''(.*)''$', '\\1\\2') AS href
    FROM (
        SELECT url, unnest(m) AS raw, generate_subscripts(m, 1) AS pos
        FROM (SELECT url, regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                                             '(?i)<a\\s(?:[^>]*?\\s)?href\\s*=\\s*("[^"]*"|''[^'']*''|[^\\s>]+)', 1) AS m
              FROM listing_pages))
),
root AS (SELECT arg_min(url, length(url)) AS root_url FROM listing_pages),
years AS (
    SELECT CAST(substr(href, 1, 4) AS INTEGER) AS year, url || href AS page_url
    FROM links JOIN root ON links.url = root.root_url
    WHERE regexp_full_match(href, '20[0-9]{2}/')
),
archives AS (
    SELECT y.year, l.href, l.url || l.href AS archive_url
    FROM links l JOIN (SELECT DISTINCT year, page_url FROM years) y ON l.url = y.page_url
    WHERE suffix(l.href, '.zip')
)"""

LISTING_LINKS_SQL = f"WITH {_LINKS_CTE}\nSELECT url, pos, href FROM links"

LISTING_YEARS_SQL = f"WITH {_LINKS_CTE}\nSELECT year FROM years"

LISTING_ARCHIVES_SQL = f"WITH {_LINKS_CTE}\nSELECT year, href, archive_url FROM archives"

LATEST_YEAR_SQL = f"WITH {_LINKS_CTE}\nSELECT CAST(max(year) AS INTEGER) AS year FROM years"

LATEST_QUARTERS_SQL = f"""WITH {_LINKS_CTE}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY href DESC, archive_url) AS INTEGER) AS rank, href, archive_url
    FROM archives WHERE year = (SELECT max(year) FROM years))
WHERE rank <= 3"""

TAG_PERIOD_SQL = f"""WITH {_LINKS_CTE}
SELECT archive_url,
       CAST(nullif(CAST(nullif(regexp_extract(href, '([0-9])T([0-9]{{4}})', 1), '') AS INTEGER), 0) AS INTEGER) AS quarter,
       CAST(coalesce(CAST(nullif(regexp_extract(href, '([0-9])T([0-9]{{4}})', 2), '') AS INTEGER), year) AS INTEGER) AS year
FROM archives"""
