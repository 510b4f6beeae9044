"""DuckDB SQL equivalents of the `embeddings` queries."""

from litsieve.plans.common_sql import (
    EMBEDDING_AS_DOUBLES,
    IS_VALID_EMBEDDING,
    cosine,
    with_embeddings,
)

EMBED_ABSTRACTS = (
    f"SELECT uuid AS id, embeddings FROM {with_embeddings('papers', 'abstract')}"
)

_UNEMBEDDED = f"""(SELECT uuid, min(abstract) AS abstract FROM papers
    WHERE uuid NOT IN (SELECT id FROM paper_vectors WHERE {IS_VALID_EMBEDDING}) GROUP BY uuid)"""

EMBED_MISSING = f"""
SELECT uuid AS id, if(uuid IN (SELECT v.id FROM paper_vectors v), 'unusable', 'missing') AS reason,
    embeddings
FROM {with_embeddings(_UNEMBEDDED, "abstract")}
"""

SAVE_EMBEDDINGS = f"""
SELECT uuid AS id, embeddings FROM {with_embeddings("bibliography", "title")} WHERE title IS NOT NULL
"""

EMBED_UDF = f"SELECT uuid, embeddings FROM {with_embeddings('papers', 'title')} WHERE title IS NOT NULL"

_TITLED = f"(SELECT uuid, abstract, {EMBEDDING_AS_DOUBLES} AS of_title FROM {with_embeddings('papers', 'title')})"

COSINE_SIMILARITY = f"""
SELECT uuid, {cosine("of_title", "of_abstract")} AS cos_sim
FROM (SELECT uuid, of_title, {EMBEDDING_AS_DOUBLES} AS of_abstract FROM {with_embeddings(_TITLED, "abstract")})
"""

EMBEDDING_AUDIT = """
SELECT id, coalesce(p.n, 0) AS n_papers, coalesce(v.n, 0) AS n_vectors,
    CASE WHEN p.n IS NULL THEN 'orphan' WHEN v.n IS NULL THEN 'missing' ELSE finding END AS status
FROM (SELECT uuid AS id, count(*) AS n FROM papers GROUP BY 1) p
FULL JOIN (
    SELECT id, count(*) AS n, CASE
        WHEN bool_or(len(embeddings) <> 768) THEN 'wrong_length'
        WHEN bool_or(len([x FOR x IN embeddings IF isfinite(x)]) < 768) THEN 'not_finite'
        WHEN bool_or(len([x FOR x IN embeddings IF x <> 0]) = 0) THEN 'zero'
        WHEN count(DISTINCT embeddings) > 1 THEN 'conflicting' ELSE 'ok' END AS finding
    FROM paper_vectors GROUP BY id) v USING (id)
"""

ATTACH_EMBEDDINGS = """
SELECT 'papers' AS source, uuid, title, first_author AS author, embeddings
FROM papers JOIN paper_vectors ON uuid = id
UNION ALL
SELECT 'bibliography', uuid, title, author, embeddings
FROM bibliography JOIN bib_vectors ON uuid = id
"""
