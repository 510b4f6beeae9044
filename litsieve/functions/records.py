"""Column expressions that derive values from registry record fields and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from litsieve.functions import ColumnOrName, as_column
from litsieve.functions.text import ascii_lower

# Registry type values for articles and PDF links, and the file naming convention for papers.
JOURNAL_ARTICLE = "journal-article"
PDF_CONTENT_TYPE = "application/pdf"
PDF_SUFFIX = ".pdf"
PAPER_ID_DIGITS = 10


def first_element(values: ColumnOrName) -> Column:
    """Return the first element of an array, or null if the array is empty or null."""
    return F.get(values, 0)


def publication_year(date_parts: ColumnOrName) -> Column:
    """Return the year of the first date in `[[year, month?, day?], ...]`, or null if missing."""
    return first_element(first_element(date_parts))


def affiliation_names(affiliations: ColumnOrName) -> Column:
    """Return an author's affiliation names in order.

    The result is null if there are no affiliations, and empty if none of them has a name.
    """
    names = as_column(affiliations)["name"]
    return F.when(F.array_size(names) > 0, F.array_compact(names))


def author_name(
    given: ColumnOrName, family: ColumnOrName, family_first: bool = True
) -> Column:
    """Format a name as 'Family, Given' or 'Given Family'; null if either part is null."""
    if family_first:
        return F.concat(family, F.lit(", "), given)
    return F.concat(given, F.lit(" "), family)


def paper_id(doi: ColumnOrName, digits: int = PAPER_ID_DIGITS) -> Column:
    """Return the hex prefix of the DOI's SHA-256, used to identify a paper's vector and PDF.

    Ten-digit ids begin to collide at about a million papers; use more digits for larger corpora.
    """
    return F.substring(F.sha2(doi, 256), 1, digits)


def is_article(work_type: ColumnOrName = "type") -> Column:
    """Check whether the record is a journal article."""
    return as_column(work_type) == JOURNAL_ARTICLE


def doi_key(doi: ColumnOrName) -> Column:
    """Normalize a manually entered DOI into a join key; null if no DOI is found.

    Strips any prefix and trailing spaces, and lowercases ASCII letters.
    """
    start = F.instr(doi, "10.")
    return F.when(start > 0, ascii_lower(F.rtrim(F.substr(doi, start))))


def title_key(title: ColumnOrName) -> Column:
    """Normalize a title to its lowercased ASCII letters and digits; null if it has none."""
    return F.nullif(F.lower(F.regexp_replace(title, "[^A-Za-z0-9]+", "")), F.lit(""))


def pdf_urls(links: ColumnOrName) -> Column:
    """Return the URLs of a record's PDF links, in order."""
    return F.filter(
        links,
        lambda link: (link["content_type"] == PDF_CONTENT_TYPE)
        & link["url"].isNotNull(),
    )["url"]


def pdf_stem(path: ColumnOrName) -> Column:
    """Extract the paper id from a PDF path by stripping the directory and extension."""
    filename = F.substring_index(path, "/", -1)
    return F.left(filename, F.length(filename) - len(PDF_SUFFIX))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    day_micros = F.lit(86_400_000_000)
    return F.date_from_unix_date(
        F.rint((micros - F.pmod(micros, day_micros)) / day_micros).cast("int")
    )
