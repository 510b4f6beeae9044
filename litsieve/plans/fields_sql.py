"""DuckDB SQL equivalents of the `fields` queries."""

from litsieve.plans import common_sql as sql

PUBLICATION_YEAR = f"SELECT doi, {sql.YEAR} AS year FROM works"

FIRST_ELEMENT = (
    "SELECT doi, author[1].family AS first_family, link[1].url AS first_url FROM works"
)

AFFILIATION_NAMES = (
    f"SELECT doi, {sql.affiliation_names('author[1]')} AS affiliations FROM works"
)

PAPER_ID = f"SELECT doi, {sql.PAPER_ID} AS uuid FROM works"

AUTHOR_NAME = f"""
SELECT doi, {sql.FIRST_AUTHOR} AS first_author, author[1].given || ' ' || author[1].family AS name
FROM works
"""

CLEAN_ABSTRACT = f"SELECT doi, {sql.CLEAN_ABSTRACT} AS abstract FROM works"
