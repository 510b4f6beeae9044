"""DuckDB reference SQL for the `corpus` queries."""

from litsieve.plans.common_sql import (
    ARTICLE,
    DOI_KEY,
    ELIGIBLE,
    FIRST_AUTHOR,
    HAS_KEYWORDS,
    MATCHES_QUESTION,
    PAPER_COLUMNS,
    PAPER_ID,
    PDF_URLS,
    YEAR,
    ascii_lower,
)

BUILD_CORPUS = (
    f"SELECT {PAPER_COLUMNS} FROM (FROM works WHERE {ELIGIBLE} AND {HAS_KEYWORDS})"
)

CORPUS_REFRESH = f"""
WITH fresh AS ({BUILD_CORPUS})
SELECT *, if(doi IN (SELECT doi FROM papers), 'updated', 'inserted') AS action FROM fresh
UNION
SELECT *, 'kept' FROM papers WHERE doi NOT IN (SELECT doi FROM fresh)
"""

CORPORA_BY_QUESTION = f"""
SELECT question_id, {PAPER_ID} AS uuid, doi, title, {FIRST_AUTHOR} AS first_author, {YEAR} AS year
FROM works, questions WHERE {ELIGIBLE} AND {MATCHES_QUESTION}
"""

SAVE_TABLE = "SELECT * FROM papers"

FILTER_KEYWORDS = f"SELECT doi, title, type, abstract FROM works WHERE {HAS_KEYWORDS}"

FILTER_ELIGIBLE = f"""
SELECT doi, title, author[1].family AS family_1, {YEAR} AS year FROM works WHERE {ELIGIBLE}
"""

FILTER_TITLE = (
    "SELECT * FROM papers WHERE title LIKE '%Valuing%' OR title LIKE '%Fluct%'"
)

LOOKUP_IDS = "SELECT * FROM papers WHERE uuid IN (SELECT uuid FROM paper_labels)"

SORT_PAPERS = (
    "SELECT * EXCLUDE (abstract) FROM papers ORDER BY first_author NULLS LAST, uuid"
)

_WITH_KEYWORD_FLAGS = """(SELECT *, regexp_matches(abstract, 'adaptation', 'i') AS a,
    regexp_matches(abstract, 'mortality', 'i') AS m,
    regexp_matches(abstract, 'temperature', 'i') AS t FROM works)"""

CORPUS_FUNNEL = f"""
WITH stages(stage_no, stage) AS (VALUES (1, 'all'), (2, 'journal_article'), (3, 'has_abstract'),
    (4, 'has_first_author'), (5, 'adaptation'), (6, 'mortality'), (7, 'temperature')),
passes AS (
    SELECT doi, [true, {ARTICLE}, {ARTICLE} AND abstract IS NOT NULL, {ELIGIBLE}, {ELIGIBLE} AND a,
        {ELIGIBLE} AND a AND m, {ELIGIBLE} AND a AND m AND t] AS passed
    FROM {_WITH_KEYWORD_FLAGS})
SELECT stage_no, stage, count(doi) AS n_rows, count(DISTINCT doi) AS n_dois,
    coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped
FROM stages LEFT JOIN passes ON passed[stage_no]
GROUP BY stage_no, stage
"""

KEYWORD_COMBINATIONS = f"""
WITH flags(flag) AS (VALUES (true), (false))
SELECT x.flag AS adaptation, y.flag AS mortality, z.flag AS temperature,
    count(*) FILTER (a = x.flag AND m = y.flag AND t = z.flag) AS n_exactly,
    count(*) FILTER (a >= x.flag AND m >= y.flag AND t >= z.flag) AS n_selected
FROM flags x, flags y, flags z LEFT JOIN {_WITH_KEYWORD_FLAGS} ON {ELIGIBLE}
GROUP BY 1, 2, 3
"""

KEYWORD_SUGGESTIONS = f"""
WITH abstracts AS (
    SELECT {HAS_KEYWORDS} AS selected, list_distinct([lower(term) FOR term IN regexp_extract_all(
        regexp_replace(abstract, '<[^>]+>', ' ', 'g'), '[A-Za-z0-9]+')]) AS terms
    FROM works WHERE {ELIGIBLE}),
counts AS (
    SELECT term, count(*) FILTER (selected) AS n_selected, count(*) FILTER (NOT selected) AS n_other
    FROM (SELECT selected, unnest(terms) AS term FROM abstracts) GROUP BY term),
scores AS (
    SELECT *, n_selected / (SELECT greatest(count(*), 1) FROM abstracts WHERE selected)
        - n_other / (SELECT greatest(count(*), 1) FROM abstracts WHERE NOT selected) AS score
    FROM counts WHERE n_selected > 0 AND term NOT IN ('adaptation', 'mortality', 'temperature'))
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, term))::INT AS rank, *
FROM scores QUALIFY rank <= 100
"""

ABSTRACT_COVERAGE = f"""
SELECT publisher, {YEAR} AS year, count(*) AS n_works, count(abstract) AS n_abstracts,
    count(*) FILTER (len({PDF_URLS}) > 0) AS n_pdf_links, n_abstracts / n_works AS abstract_share
FROM works WHERE {ARTICLE} GROUP BY 1, 2
"""

VENUE_YIELD = f"""
SELECT container_title, count(DISTINCT doi) AS n_eligible,
    count(DISTINCT doi) FILTER ({HAS_KEYWORDS}) AS n_selected, n_selected / n_eligible AS share,
    rank() OVER (ORDER BY n_selected DESC) AS rank
FROM works WHERE {ELIGIBLE} GROUP BY 1 HAVING n_selected > 0
"""

_KEYS = f"""{DOI_KEY} AS doi_key,
    nullif(lower(regexp_replace(title, '[^A-Za-z0-9]', '', 'g')), '') AS title_key"""

BIBLIOGRAPHY_MATCH = f"""
WITH w AS (SELECT doi, {_KEYS} FROM works),
found AS (
    SELECT uuid, doi, title,
        (SELECT min(w.doi) FROM w WHERE w.doi_key = b.doi_key) AS by_doi,
        (SELECT min(w.doi) FROM w WHERE w.title_key = b.title_key) AS by_title,
        (SELECT count(DISTINCT {ascii_lower("w.doi")}) FROM w WHERE w.title_key = b.title_key) AS n
    FROM (SELECT *, {_KEYS} FROM bibliography) b)
SELECT uuid, doi, title,
    CASE WHEN by_doi IS NOT NULL THEN 'doi' WHEN n = 1 THEN 'title'
         WHEN n > 1 THEN 'ambiguous' ELSE 'none' END AS matched_by,
    CASE matched_by WHEN 'doi' THEN by_doi WHEN 'title' THEN by_title END AS work_doi
FROM found
"""

BIBLIOGRAPHY_RECALL = f"""
WITH steps AS (
    SELECT {DOI_KEY} AS doi_key, max(CASE WHEN {ELIGIBLE} AND {HAS_KEYWORDS} THEN 5
        WHEN {ELIGIBLE} THEN 4 WHEN {ARTICLE} AND abstract IS NOT NULL THEN 3
        WHEN {ARTICLE} THEN 2 ELSE 1 END) AS step
    FROM works GROUP BY 1)
SELECT doi_key, n_entries, coalesce(
    ['not_article', 'no_abstract', 'no_first_author', 'keyword_missing', 'selected'][step],
    'not_in_works') AS outcome
FROM (SELECT {DOI_KEY} AS doi_key, count(*) AS n_entries FROM bibliography GROUP BY 1)
LEFT JOIN steps USING (doi_key)
WHERE doi_key IS NOT NULL
"""
