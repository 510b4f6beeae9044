"""DuckDB SQL equivalents of the `records` queries."""

from litsieve.plans.common_sql import (
    ARTICLE,
    CLEAN_ABSTRACT,
    DOI_KEY,
    LATEST_RECORDS,
    PAPER_ID,
    RECORDS,
    SHARDS,
    YEAR,
    affiliation_names,
    ascii_lower,
)

SCAN_SHARDS = f"""
SELECT path, (position - 1)::INT AS position, doi, title, type, abstract FROM {RECORDS}
"""

SHARD_MANIFEST = f"""
SELECT path,
    CASE WHEN path NOT LIKE '%.json.gz' THEN 'ignored'
         WHEN items IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
    len(items) AS n_records,
    list_unique([item->>'DOI' FOR item IN items])::BIGINT AS n_dois,
    len([1 FOR item IN items IF (item->>'abstract') IS NOT NULL]) AS n_abstracts
FROM {SHARDS}
"""


def _cast_if_integral(expr: str, sql_type: str) -> str:
    return f"CASE WHEN {expr} = floor({expr}) THEN try_cast({expr} AS {sql_type}) END"


SCAN_WORKS = f"""
SELECT doi, title, type, language, is_referenced_by_count, created.timestamp AS created_timestamp,
    {YEAR} AS year, author[1].given AS given_1, author[1].family AS family_1,
    author[4].family AS family_4, {affiliation_names("author[1]")} AS affiliation_1, abstract
FROM works
UNION ALL
SELECT doi, title, type, NULL, {_cast_if_integral("is_referenced_by_count", "BIGINT")}, NULL,
    {_cast_if_integral("year", "INT")}, given_1, family_1, NULL, affiliation_1, abstract
FROM works_flat
"""

WRITE_WORKS = f"""
SELECT doi, title, type, {YEAR} AS year, created.timestamp AS created_timestamp,
    journal_issue.issue AS journal_issue_issue, abstract
FROM works
"""

PROJECT_FIELDS = f"""
SELECT doi, title, url, publisher,
    {_cast_if_integral("is_referenced_by_count", "BIGINT")} AS is_referenced_by_count,
    container_title, reference_count, type, volume, NULL::TEXT AS language, abstract
FROM works_flat
"""

FLATTEN_STRUCTS = """
SELECT doi, published.date_parts AS published_date_parts, created.date_parts AS created_date_parts,
    created.date_time AS created_date_time, created.timestamp AS created_timestamp,
    journal_issue.issue AS journal_issue_issue,
    journal_issue.published_print.date_parts AS journal_issue_published_print_date_parts,
    journal_issue.published_online.date_parts AS journal_issue_published_online_date_parts
FROM works
"""

STANDARDIZE_HEADERS = """
SELECT doi, created.date_time AS created_date_time, created.timestamp::TEXT AS created_timestamp
FROM works
"""

UNION_BATCHES = """
SELECT doi, title, language FROM works UNION ALL BY NAME SELECT family_1, title, doi FROM works_flat
"""

WORKS_UPSERT = f"""
WITH latest AS {LATEST_RECORDS}
SELECT doi, if(doi IN (SELECT doi FROM works), 'updated', 'inserted') AS action,
    title, type, {YEAR} AS year, is_referenced_by_count, abstract
FROM latest
UNION ALL
SELECT doi, 'kept', title, type, {YEAR}, is_referenced_by_count, abstract
FROM works ANTI JOIN latest USING (doi)
"""

FILL_MISSING_ABSTRACTS = f"""
SELECT doi, coalesce(abstract, offered) AS abstract,
    CASE WHEN works.abstract IS NOT NULL THEN 'registry'
         WHEN offered IS NOT NULL THEN 'bibliography' END AS abstract_source
FROM works
LEFT JOIN (SELECT {DOI_KEY} AS doi_key, min(abstract) AS offered FROM bibliography GROUP BY ALL)
    ON doi_key = {DOI_KEY}
"""

VALIDATE_WORKS = f"""
SELECT doi, problem, count(*) AS n_rows
FROM (
    SELECT doi, unnest([
        CASE WHEN title IS NULL OR title = '' THEN 'no_title' END,
        CASE WHEN {YEAR} IS NULL THEN 'no_year' END,
        CASE WHEN author IS NULL OR len(author) = 0 THEN 'no_authors'
             WHEN author[1].family IS NULL THEN 'no_first_family'
             WHEN author[1].given IS NULL THEN 'no_first_given' END,
        CASE WHEN {CLEAN_ABSTRACT} = '' THEN 'empty_abstract' END]) AS problem
    FROM works WHERE {ARTICLE} AND abstract IS NOT NULL)
WHERE problem IS NOT NULL
GROUP BY ALL
"""

REPEATED_DOIS = f"""
SELECT {ascii_lower("doi")} AS doi_key, count(*) AS n_rows, count(DISTINCT doi) AS n_spellings,
    count(DISTINCT (title, url, published, created, publisher, is_referenced_by_count,
        container_title, reference_count, type, volume, journal_issue, language, author, link,
        abstract)) AS n_versions
FROM works GROUP BY 1 HAVING n_rows > 1
"""

PAPER_ID_COLLISIONS = f"""
WITH shared AS (
    SELECT {PAPER_ID} AS uuid, list(DISTINCT doi) AS dois FROM works
    GROUP BY 1 HAVING len(dois) > 1)
SELECT unnest(dois) AS doi, uuid, len(dois) AS n_dois,
    [n FOR n IN range(65) IF list_unique([left(sha256(d), n) FOR d IN dois]) = len(dois)][1]::INT
        AS digits_needed
FROM shared
"""
