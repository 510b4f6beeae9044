"""DuckDB SQL equivalents of the `topics` queries."""

from litsieve.plans.common_sql import TOPIC, points, rank_by_cosine, with_cosine_scores

LABEL_TOPICS = f"SELECT uuid, title, {TOPIC} AS topic FROM bibliography"

TOPIC_TRENDS = f"""
SELECT year, {TOPIC} AS topic, count(DISTINCT uuid) AS n_papers,
    n_papers / sum(n_papers) OVER (PARTITION BY year) AS share
FROM papers GROUP BY 1, 2
"""

_CENTRES = f"""(
    SELECT topic, list(mean ORDER BY place) AS embeddings
    FROM (SELECT topic, place, avg(entry / norm) AS mean
          FROM (SELECT topic, unnest(embeddings)::DOUBLE AS entry,
                    generate_subscripts(embeddings, 1) AS place, norm
                FROM (SELECT *, sqrt(list_sum([x::DOUBLE * x FOR x IN embeddings])) AS norm
                      FROM {points("bibliography", "bib_vectors")})
                JOIN (SELECT DISTINCT uuid, topic FROM ({LABEL_TOPICS})) USING (uuid)
                WHERE topic <> 'other')
          GROUP BY ALL)
    GROUP BY topic)"""

NEAREST_TOPIC = f"""
SELECT uuid, topic, cos_sim FROM {with_cosine_scores(points("papers", "paper_vectors"), _CENTRES, "topic")}
WHERE cos_sim IS NOT NULL
QUALIFY {rank_by_cosine("topic", group="uuid")} = 1
"""
