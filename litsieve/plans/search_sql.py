"""DuckDB SQL equivalents of the `search` queries."""

from litsieve.plans.common_sql import (
    ENCODED_QUESTIONS,
    MATCHES_QUESTION,
    with_embeddings,
    rank_by_cosine,
    with_cosine_scores,
)

SCORED_PAPERS = f"(FROM papers JOIN {with_cosine_scores('paper_vectors')} ON uuid = id)"

SEMANTIC_SEARCH = f"""
SELECT question_id, {rank_by_cosine("uuid, title, first_author, year")} AS rank,
    uuid, title, first_author, year, cos_sim
FROM {SCORED_PAPERS}
"""

SELECT_TOP_HITS = f"""
SELECT question_id, first::INT AS rank, uuid, title, first_author, year, cos_sim
FROM (SELECT question_id, uuid, min(rank) AS first, arg_min_null(cos_sim, rank) AS cos_sim
      FROM ({SEMANTIC_SEARCH}) WHERE rank <= 30 GROUP BY ALL)
JOIN papers USING (uuid)
"""

TOP_K = """
SELECT doi, title, is_referenced_by_count,
    (row_number() OVER (ORDER BY is_referenced_by_count DESC NULLS LAST, doi, title))::INT AS rank
FROM works QUALIFY rank <= 30
"""


def select_top_papers(scores: str) -> str:
    """Build SQL selecting the top 30 distinct uuids per question from the `scores` relation."""
    return f"""
    SELECT question_id, ({rank_by_cosine("uuid")})::INT AS rank, uuid, cos_sim
    FROM (SELECT question_id, uuid, max(cos_sim) AS cos_sim FROM {scores} GROUP BY ALL)
    WHERE cos_sim IS NOT NULL QUALIFY rank <= 30
    """


SEARCH_BY_TEXT = select_top_papers(
    with_cosine_scores(with_embeddings("papers", "abstract"), ENCODED_QUESTIONS)
)

FILTERED_SEARCH = select_top_papers(
    f"(FROM {SCORED_PAPERS} JOIN questions USING (question_id) WHERE {MATCHES_QUESTION})"
)
