"""DuckDB SQL equivalents of the `descriptives` queries."""

from litsieve.plans.common_sql import ARTICLE, PDF_URLS, YEAR, affiliation_names

_TITLE_MATCHES = """(title LIKE '%climate adaptation%'
    OR title LIKE '%adaptation to climate change%')"""
_MATCHES = f"(SELECT *, {YEAR} AS year FROM works WHERE {ARTICLE} AND {_TITLE_MATCHES})"
_PHRASE = "'(^|[^A-Za-z0-9])(?i:generative ai)($|[^A-Za-z0-9])'"
_AFFILIATION_YEARS = f"""(SELECT year, names[1] AS affiliation, count(*) AS n_works
    FROM (SELECT {YEAR} AS year, {affiliation_names("author[1]")} AS names FROM works)
    WHERE year IS NOT NULL AND len(names) > 0 GROUP BY ALL)"""

# Matches `works_by_first_author` except for the id column, which uses a Spark-specific hash.
FIRST_AUTHORED_WORKS = f"""
SELECT doi, title, 'Ilvara Tessomund' AS name, {YEAR} AS year, type,
    [l.url FOR l IN link] AS link_urls
FROM works
WHERE {ARTICLE} AND abstract IS NOT NULL
    AND author[1].given = 'Ilvara' AND author[1].family = 'Tessomund'
"""

TITLE_MATCHES_BY_YEAR = f"""
SELECT rank() OVER (ORDER BY year NULLS LAST) AS rank, title, type, url, year
FROM {_MATCHES} ORDER BY rank
"""

TITLE_MATCH_DETAILS = f"""
SELECT rank() OVER (ORDER BY url NULLS LAST) AS rank, title, container_title, doi, url,
    author[1].family AS family_1, year
FROM {_MATCHES} ORDER BY rank
"""

TITLE_MATCH_ABSTRACTS = f"""
SELECT rank() OVER (ORDER BY year NULLS LAST) AS rank, title, type, url, abstract, year
FROM {_MATCHES} WHERE abstract IS NOT NULL ORDER BY rank
"""

TITLE_MATCH_COUNTS = f"""
SELECT {YEAR} AS year, count(DISTINCT doi) AS n_articles,
    count(DISTINCT doi) FILTER ({_TITLE_MATCHES}) AS n_matches, n_matches / n_articles AS share
FROM works WHERE {ARTICLE} GROUP BY 1
"""

WORKS_IN_VENUE = f"""
SELECT container_title, title, type, url, {YEAR} AS year
FROM works WHERE {ARTICLE} AND year = 2020 AND container_title LIKE '%development%'
"""

PHRASE_SEARCH = f"""
SELECT doi, title, url, type, published.date_parts[1] AS publication_date, {PDF_URLS}[1] AS pdf_url
FROM works
WHERE {YEAR} >= 2023 AND (regexp_matches(title, {_PHRASE}) OR regexp_matches(abstract, {_PHRASE}))
"""

AFFILIATION_COUNTS = f"""
SELECT affiliation AS first_author_affiliation, n_works AS count,
    rank() OVER (ORDER BY n_works DESC) AS rank
FROM {_AFFILIATION_YEARS} WHERE year = 2020 ORDER BY rank
"""

AFFILIATION_TRENDS = f"""
WITH counts AS {_AFFILIATION_YEARS}
SELECT c.year,
    (row_number() OVER (PARTITION BY c.year ORDER BY c.n_works DESC, c.affiliation))::INT AS rank,
    c.affiliation, c.n_works, coalesce(b.n_works, 0) AS n_year_before
FROM counts c LEFT JOIN counts b ON b.affiliation = c.affiliation AND b.year = c.year::BIGINT - 1
QUALIFY rank <= 10
"""

MOST_CITED_BY_YEAR = """
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY citations DESC, doi))::INT AS rank,
    doi, title, citations
FROM (SELECT year, doi, min(papers.title) AS title, max(is_referenced_by_count) AS citations
      FROM papers JOIN works USING (doi) GROUP BY ALL)
WHERE year IS NOT NULL AND citations IS NOT NULL
QUALIFY rank <= 10
"""
