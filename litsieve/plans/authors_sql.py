"""DuckDB reference SQL for the `authors` queries."""

from litsieve.plans.common_sql import YEAR, affiliation_names

CAP_AUTHORS = """
SELECT doi, [a.family FOR a IN author[1:4]] AS families FROM works WHERE author IS NOT NULL
"""

AUTHOR_SLOTS = ", ".join(
    f"""author[{k}].given AS given_{k}, author[{k}].family AS family_{k},
        {affiliation_names(f"author[{k}]")} AS affiliation_{k}""" for k in (1, 2, 3, 4)
)

WIDEN_AUTHORS = f"SELECT doi, {AUTHOR_SLOTS} FROM works"

EXPLODE_AUTHORS = f"""
SELECT doi, auth_num::INT AS auth_num, entry.given, entry.family, entry.name, entry.sequence,
    entry.orcid, {affiliation_names("entry")} AS affiliation
FROM (SELECT doi, unnest(author) AS entry,
          unnest(generate_series(1, greatest(len(author), 1))) AS auth_num
      FROM works)
"""

AUTHOR_PROFILES = f"""
WITH per_work AS (
    SELECT entry.given, entry.family, doi, bool_or(place = 1) AS is_first, min(year) AS first_year,
        max(year) AS last_year, coalesce(max(is_referenced_by_count), 0) AS cited
    FROM (SELECT doi, {YEAR} AS year, is_referenced_by_count, unnest(author) AS entry,
              generate_subscripts(author, 1) AS place
          FROM works)
    WHERE entry.given IS NOT NULL AND entry.family IS NOT NULL
    GROUP BY ALL)
SELECT given, family, count(*) AS n_works, count(*) FILTER (is_first) AS n_first,
    min(first_year) AS first_year, max(last_year) AS last_year, sum(cited)::BIGINT AS citations,
    (count(*) FILTER (cited >= place))::INT AS h_index
FROM (SELECT *, row_number() OVER (PARTITION BY given, family ORDER BY cited DESC) AS place
      FROM per_work)
GROUP BY ALL
"""
