"""DuckDB SQL equivalents of the `fulltext` queries."""

from string import ascii_lowercase, ascii_uppercase

from litsieve.plans.common_sql import (
    ENCODED_QUESTIONS,
    PDF_URLS,
    PDFS,
    IS_VALID_EMBEDDING,
    with_embeddings,
    rank_by_cosine,
    with_cosine_scores,
)
from litsieve.plans.search_sql import SEMANTIC_SEARCH

_BLOCKS = "(SELECT DISTINCT * FROM doc_blocks)"

LIST_FULLTEXT = f"""
SELECT path, uuid, length, uuid IN (SELECT p.uuid FROM papers p) AS in_corpus FROM {PDFS}
"""

MISSING_FULLTEXT = """
SELECT DISTINCT uuid, doi, 'papers/' || uuid || '.pdf' AS target_path
FROM papers WHERE target_path NOT IN (SELECT path FROM pdf_files)
"""

FULLTEXT_LINKS = f"""
SELECT uuid, doi, doi IN (SELECT w.doi FROM works w) AS in_works,
    count(DISTINCT pdf) AS n_links, min(pdf) AS pdf_url
FROM ({MISSING_FULLTEXT})
LEFT JOIN (SELECT doi, unnest({PDF_URLS}) AS pdf FROM works) USING (doi)
GROUP BY uuid, doi
"""

FULLTEXT_COVERAGE = f"""
SELECT year, count(*) AS n_papers,
    count(*) FILTER (uuid IN (SELECT id FROM paper_vectors WHERE {IS_VALID_EMBEDDING})) AS n_embedded,
    count(longest) AS n_with_pdf, count(*) FILTER (longest <= 0) AS n_empty_pdf,
    count(*) FILTER (uuid IN (SELECT b.uuid FROM doc_blocks b)) AS n_parsed
FROM (SELECT DISTINCT year, uuid FROM papers)
LEFT JOIN (SELECT uuid, max(length) AS longest FROM {PDFS} GROUP BY uuid) USING (uuid)
GROUP BY year
"""

HITS_WITH_FULLTEXT = f"""
SELECT question_id, row_number() OVER (
        PARTITION BY question_id ORDER BY first_author, uuid, doi, title, year) AS position,
    uuid, doi, title, first_author, year
FROM (SELECT DISTINCT question_id, uuid FROM ({SEMANTIC_SEARCH}) WHERE rank <= 59)
JOIN papers USING (uuid)
SEMI JOIN {PDFS} USING (uuid)
"""

SECTION_OUTLINE = f"""
SELECT uuid, pos, (row_number() OVER (PARTITION BY uuid ORDER BY pos))::INT AS section_no,
    level, text AS title
FROM {_BLOCKS} WHERE level IS NOT NULL
"""

SECTION_TEXT = f"""
WITH spans AS (
    SELECT uuid, pos, (SELECT min(n.pos) FROM doc_blocks n
        WHERE n.uuid = h.uuid AND n.pos > h.pos AND n.level <= h.level) AS stop
    FROM {_BLOCKS} h WHERE level IS NOT NULL)
SELECT s.uuid, s.pos AS section_pos, count(*) AS n_blocks,
    coalesce(string_agg(b.text, ' ' ORDER BY b.pos), '') AS text
FROM spans s JOIN {_BLOCKS} b
    ON b.uuid = s.uuid AND b.pos >= s.pos AND (stop IS NULL OR b.pos < stop)
GROUP BY 1, 2
"""

_METHODS_AND_TABLES = f"""(
    SELECT s.uuid, h.pos, 'methods' AS kind, s.text
    FROM ({SECTION_TEXT}) s JOIN {_BLOCKS} h ON h.uuid = s.uuid AND h.pos = section_pos
    WHERE h.text ILIKE '%method%'
    UNION ALL
    SELECT uuid, pos, 'table', text FROM {_BLOCKS} WHERE tag = 'table' AND text IS NOT NULL)"""

EMBED_METHODS_AND_TABLES = (
    f"SELECT * FROM {with_embeddings(_METHODS_AND_TABLES, 'text')}"
)

METHODS_SEARCH = f"""
SELECT question_id, ({rank_by_cosine("uuid")})::INT AS rank, uuid, pos AS section_pos, cos_sim
FROM (FROM {with_cosine_scores(f"({EMBED_METHODS_AND_TABLES})", ENCODED_QUESTIONS)}
      WHERE kind = 'methods' AND cos_sim IS NOT NULL AND uuid IN (SELECT p.uuid FROM papers p)
      QUALIFY {rank_by_cosine("pos", group="question_id, uuid")} = 1)
QUALIFY rank <= 30
"""

_PASSAGES = f"""(
    SELECT b.uuid, b.pos, h.text AS heading, b.text
    FROM (FROM {_BLOCKS} WHERE level IS NULL) b
    ASOF LEFT JOIN (FROM {_BLOCKS} WHERE level IS NOT NULL) h
        ON b.uuid = h.uuid AND b.pos > h.pos)"""

PASSAGE_RETRIEVAL = f"""
SELECT question_id, ({rank_by_cosine("uuid, pos")})::INT AS rank, uuid, pos, heading, text, cos_sim
FROM {with_cosine_scores(with_embeddings(_PASSAGES, "text"), ENCODED_QUESTIONS)}
SEMI JOIN ({HITS_WITH_FULLTEXT}) USING (question_id, uuid)
WHERE cos_sim IS NOT NULL
QUALIFY rank <= 5
"""

POOLED_ESTIMATES = f"""
WITH grids AS (
    SELECT uuid, [[trim(cell, ' ' || chr(9) || chr(13)) FOR cell IN string_split(line, '|')]
        FOR line IN string_split(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), chr(10))
    ] AS grid
    FROM {_BLOCKS} WHERE tag = 'table' AND uuid IN (SELECT p.uuid FROM papers p)
), lines AS (
    SELECT uuid, grid[1] AS header, unnest(grid[2:]) AS cells FROM grids
    WHERE list_sort([name FOR name IN grid[1] IF name IN ('variable', 'estimate', 'n')])
        = ['estimate', 'n', 'variable']
), named AS (
    SELECT uuid, cells[list_position(header, 'variable')] AS variable,
        cells[list_position(header, 'estimate')] AS estimate, cells[list_position(header, 'n')] AS n
    FROM lines WHERE len(cells) = len(header)
), counted AS (
    SELECT uuid, variable, try_cast(estimate AS DOUBLE) AS x, try_cast(n AS BIGINT) AS weight,
        min(x) OVER paper > 0 AS positive, max(x) OVER paper < 0 AS negative
    FROM named
    WHERE variable <> '' AND regexp_full_match(estimate, '[+-]?[0-9]{{1,9}}([.][0-9]+)?')
        AND regexp_full_match(n, '[0-9]{{1,9}}') AND try_cast(n AS BIGINT) > 0
    WINDOW paper AS (PARTITION BY variable, uuid)
)
SELECT variable, count(*) AS n_estimates, count(DISTINCT uuid) AS n_papers,
    count(DISTINCT uuid) FILTER (positive) AS n_positive,
    count(DISTINCT uuid) FILTER (negative) AS n_negative, sum(weight)::BIGINT AS total_n,
    sum(x * weight) / sum(weight) AS pooled, min(x) AS lowest, max(x) AS highest
FROM counted GROUP BY variable
"""
