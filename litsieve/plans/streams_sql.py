"""DuckDB SQL equivalents of the `streams` queries."""

from litsieve.plans.common_sql import PDFS
from litsieve.plans.search_sql import SCORED_PAPERS, select_top_papers

STREAM_TOP_HITS = select_top_papers(SCORED_PAPERS)

STREAM_FULLTEXT_PROGRESS = f"""
SELECT make_timestamp(epoch_us(modified_at))::DATE AS day, count(*) AS n_files,
    count(*) FILTER (length = 0) AS n_empty,
    count(*) FILTER (uuid NOT IN (SELECT p.uuid FROM papers p)) AS n_strays,
    sum(length)::BIGINT AS total_bytes
FROM {PDFS} GROUP BY 1
"""
