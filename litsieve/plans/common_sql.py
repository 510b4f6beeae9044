"""SQL fragments shared by the DuckDB reference queries."""

YEAR = "published.date_parts[1][1]"
ARTICLE = "type = 'journal-article'"
ELIGIBLE = f"{ARTICLE} AND abstract IS NOT NULL AND author[1].family IS NOT NULL"
HAS_KEYWORDS = """(regexp_matches(abstract, 'adaptation', 'i')
    AND regexp_matches(abstract, 'mortality', 'i')
    AND regexp_matches(abstract, 'temperature', 'i'))"""
MATCHES_QUESTION = """NOT EXISTS (
    FROM unnest(keywords) AS listed(keyword)
    WHERE regexp_matches(abstract, keyword, 'i') IS NOT TRUE)"""

PAPER_ID = "left(sha256(doi), 10)"
FIRST_AUTHOR = "author[1].family || ', ' || author[1].given"
CLEAN_ABSTRACT = """trim(replace(
    regexp_replace(replace(abstract, 'Abstract', ''), '<[^>]+>', '', 'g'), chr(10), ' '))"""
PAPER_COLUMNS = f"""{PAPER_ID} AS uuid, doi, title, {FIRST_AUTHOR} AS first_author,
    {YEAR} AS year, {CLEAN_ABSTRACT} AS abstract"""

PDF_URLS = (
    "[l.url FOR l IN link IF l.content_type = 'application/pdf' AND l.url IS NOT NULL]"
)
PDFS = r"""(SELECT *, regexp_extract(path, '([^/]*)\.pdf$', 1) AS uuid
    FROM pdf_files WHERE path LIKE '%.pdf')"""

TOPIC = """CASE
    WHEN title LIKE '%codes %' OR title LIKE '% regulation%' THEN 'heat_codes'
    WHEN title LIKE '%urban %' OR title LIKE '% space %' OR title LIKE '% trees%'
        THEN 'urban_planning'
    WHEN title LIKE '%alert %' OR title LIKE '% information%' THEN 'information'
    WHEN title LIKE '%wildfire %' OR title LIKE '% smoke%' THEN 'wildfire'
    ELSE 'other' END"""

IS_VALID_EMBEDDING = """(len(embeddings) = 768
    AND len([x FOR x IN embeddings IF isfinite(x)]) = 768
    AND len([x FOR x IN embeddings IF x <> 0]) > 0)"""
# Cast valid embeddings to doubles; invalid embeddings become an empty list.
EMBEDDING_AS_DOUBLES = f"[x::DOUBLE FOR x IN if({IS_VALID_EMBEDDING}, embeddings, [])]"

SHARDS = """(SELECT path, modified_at, CASE WHEN path LIKE '%.json.gz' AND json_valid(content) THEN
        CASE WHEN json_type(content, '$.items') = 'ARRAY'
        THEN json_extract(content, '$.items[*]') END END AS items
    FROM dump_shards)"""
RECORDS = f"""(SELECT path, modified_at, position, item,
        item->>'DOI' AS doi, item->>'$.title[0]' AS title, item->>'type' AS type,
        item->>'abstract' AS abstract,
        (item->>'is-referenced-by-count')::BIGINT AS is_referenced_by_count,
        {{date_parts: json_transform(item->'published'->'date-parts', '[["INT"]]')}} AS published,
        json_transform(item->'author',
            '[{{"given": "TEXT", "family": "TEXT", "affiliation": [{{"name": "TEXT"}}]}}]'
        ) AS author
    FROM (SELECT path, modified_at, unnest(items) AS item, generate_subscripts(items, 1) AS position
          FROM {SHARDS}))"""
LATEST_RECORDS = f"""(SELECT *, count(*) OVER (PARTITION BY doi) AS n_received
    FROM {RECORDS} WHERE doi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY doi ORDER BY modified_at DESC, path DESC, position DESC) = 1)"""


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters in `text`."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


DOI_KEY = ascii_lower(r"nullif(rtrim(regexp_extract(doi, '(?s)10\..*'), ' '), '')")


def affiliation_names(author: str) -> str:
    """Return SQL that extracts an author's affiliation names."""
    return f"""CASE WHEN len({author}.affiliation) > 0
        THEN [a.name FOR a IN {author}.affiliation IF a.name IS NOT NULL] END"""


def with_embeddings(relation: str, text_col: str) -> str:
    """Return a subquery that adds `embeddings` by applying the hashing encoder to `text_col`."""
    return f"""(SELECT * EXCLUDE (counts),
            [coalesce(counts[slot], 0) FOR slot IN range(768)]::FLOAT[] AS embeddings
        FROM (SELECT *, list_histogram([('0x' || left(sha256(lower(term)), 8))::BIGINT % 768
                  FOR term IN regexp_extract_all({text_col}, '[A-Za-z0-9]+')]) AS counts
              FROM {relation}))"""


def points(entries: str, vectors: str) -> str:
    """Return a (uuid, embeddings) subquery with the minimum valid vector per ID in `entries`."""
    return f"""(SELECT id AS uuid, min(embeddings) AS embeddings FROM {vectors}
        WHERE {IS_VALID_EMBEDDING} AND id IN (SELECT uuid FROM {entries}) GROUP BY id)"""


def cosine(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two `EMBEDDING_AS_DOUBLES` columns.

    The similarity is null if either vector is empty.
    """
    return f"if(len({left}) * len({right}) > 0, list_cosine_similarity({left}, {right}), NULL)"


def with_cosine_scores(
    relation: str, queries: str = "questions", key: str = "question_id"
) -> str:
    """Return a subquery that cross joins `relation` with `queries`, adding `key` and `cos_sim`."""
    return f"""(SELECT r.* EXCLUDE (direction), p.{key},
            {cosine("r.direction", "p.direction")} AS cos_sim
        FROM (SELECT * EXCLUDE (embeddings), {EMBEDDING_AS_DOUBLES} AS direction FROM {relation}) r,
             (SELECT {key}, {EMBEDDING_AS_DOUBLES} AS direction FROM {queries}) p)"""


def rank_by_cosine(tie_breakers: str, group: str = "question_id") -> str:
    """Return SQL that numbers the rows in each group by descending cosine similarity."""
    return f"""row_number() OVER (
        PARTITION BY {group} ORDER BY round(cos_sim, 9) DESC NULLS LAST, {tie_breakers})"""


ENCODED_QUESTIONS = with_embeddings(
    "(SELECT question_id, question FROM questions)", "question"
)
