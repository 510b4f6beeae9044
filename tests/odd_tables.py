"""Generate random edge-case data for every table in a literature review.

Every nullable value, including list elements, is sometimes null. Keys are skewed: for each key
type, one hot key accounts for about a third of the rows.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from litsieve.operators.layouts import WIDE_COLUMN_TYPES
from litsieve.plans.tables import SCHEMAS
from litsieve.schemas import INT, struct

WORDS = [
    "adaptation mortality temperature",
    "ADAPTATION",
    "immortality",
    "Temperatures",
    "Abstract",
    "<p>",
    "</p>",
    "<i x='mortality'>",
    "adap<b>tation",
    "<",
    ">",
    "&amp;",
    "\n",
    "\r",
    "\t",
    "\u00a0",
    "\u3000",
    "température",
    "TEMPÉRATURE",
    "İzvaril",
    "300\u212a",
    "気温",
    "😀",
    "Ａ",
    "generative AI",
    "generative aids",
    "heat waves",
    "causal",
    "a_b",
    "x1",
    "codes",
    "urban",
    "trees",
    "alert",
    "smoke",
    "Valuing",
    "climate adaptation",
    "it's",
]
NAMES = ["Ng", "ng", "Ada", "", "1:a", "É", "😀", "Ａ", *"BCDEFGHIJKLMNOP"]
YEARS = [2020, 2020, 2019, 2021, 2023, 9999, 0, -(2**31), 2**31 - 1]
START = datetime(2025, 1, 1, tzinfo=UTC)


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.numbers = np.random.default_rng(seed)
        self.subjects = self.numbers.normal(size=(6, 768))

    def one(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def some(self, factory, max_items):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.random.randint(0, max_items))]
        )

    def key(self, cardinality):
        return 0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)

    def text(self, max_terms=9):
        return " ".join(self.random.choices(WORDS, k=self.random.randint(0, max_terms)))

    def doi(self):
        return (
            f"10.5555/{self.one(*'wwwW')}{self.key(150)}{self.one('', '', '', '', ' ')}"
        )

    def uuid(self):
        return f"{self.key(120):010x}"

    def entry_id(self):
        return self.maybe(
            self.one(f"KEY{self.key(40)}", f"KEY{self.key(40)}", self.uuid())
        )

    def name(self):
        return self.maybe(self.one(*NAMES))

    def instant(self):
        return START + timedelta(hours=6 * self.random.randrange(-8, 8))

    def date(self):
        return self.maybe(
            {"date_parts": self.some(lambda: self.some(lambda: self.one(*YEARS), 3), 3)}
        )

    def author(self):
        given, family = (
            ("Ilvara", "Tessomund") if self.key(9) == 0 else (self.name(), self.name())
        )
        affiliation = self.some(lambda: {"name": self.name()}, 3)
        return {
            "given": given,
            "family": family,
            "name": self.name(),
            "affiliation": affiliation,
        }

    def link(self):
        return {
            "url": self.name(),
            "content_type": self.maybe(self.one("application/pdf", "PDF")),
        }

    def work(self):
        return {
            "doi": self.doi(),
            "title": self.maybe(self.text(5) + self.one("", "", " climate adaptation")),
            "url": self.name(),
            "published": self.date(),
            "created": self.maybe(
                {"date_time": self.name(), "timestamp": self.maybe(2**40)}
            ),
            "publisher": self.name(),
            "is_referenced_by_count": self.maybe(self.random.randint(-1, 9)),
            "container_title": self.maybe(
                self.one("Redevelopment", "Development", "", "Acta")
            ),
            "type": self.maybe(
                self.one(*["journal-article"] * 6, "Journal-Article", "book")
            ),
            "journal_issue": self.maybe(
                {"issue": self.name(), "published_print": self.date()}
            ),
            "author": self.some(self.author, 6),
            "link": self.some(self.link, 3),
            "abstract": self.maybe(self.text(25)),
        }

    def flat_work(self):
        drifted_values = [
            2020.0,
            3.0,
            -0.0,
            2.5,
            math.nan,
            math.inf,
            3e9,
            2.0**63,
            -1e30,
            None,
        ]
        return self.work() | {
            "published": None,
            "year": self.one(*drifted_values),
            "is_referenced_by_count": self.one(*drifted_values),
            "given_1": self.name(),
            "family_1": self.name(),
            "affiliation_1": self.some(self.name, 2),
        }

    def sent(self, value, field_name=""):
        if isinstance(value, dict):
            uppercase_keys = {"doi": "DOI", "url": "URL"}
            return {
                uppercase_keys.get(key, key.replace("_", "-")): self.sent(item, key)
                for key, item in value.items()
                if self.maybe(True)
            }
        if isinstance(value, list):
            return [self.sent(item) for item in value]
        return (
            self.one([value], [value, "x"], [])
            if field_name.endswith("title")
            else value
        )

    def shard(self, shard_id):
        payload = json.dumps(
            {"items": self.some(lambda: self.sent(self.work()), 12)}, indent=1
        )
        malformed = [
            payload[:-3],
            payload + "]",
            f"{payload} {payload}",
            f"[{payload}]",
            "",
            '{"items": {}}',
        ]
        folder = self.one("a", "b c", "é/x")
        suffix = self.one(*[""] * 9, ".tmp")
        return {
            "path": f"dump/{folder}/{shard_id}.json.gz{suffix}",
            "modified_at": self.instant(),
            "content": self.one(*[payload] * 15, *malformed),
        }

    def vector(self):
        valid = (
            np.rint(self.one(*self.subjects) + self.numbers.normal(size=768)) / 8
        ).tolist()
        duplicate = np.rint(self.subjects[0]).tolist()
        invalid_vectors = [
            [0.0] * 768,
            valid[1:],
            [],
            *[[bad, *valid[1:]] for bad in (math.nan, math.inf, None)],
        ]
        return self.one(
            *[valid] * 24,
            *[duplicate] * 8,
            [3 * x for x in duplicate],
            *invalid_vectors,
        )

    def paper(self):
        return {
            "uuid": self.uuid(),
            "doi": self.doi(),
            "title": self.maybe(self.text(5)),
            "first_author": self.name(),
            "year": self.maybe(self.one(*YEARS)),
            "abstract": self.text(15),
        }

    def entry(self):
        doi = self.one("", "doi:", " https://doi.example/") + self.doi().upper()
        return {
            "uuid": self.entry_id(),
            "author": self.name(),
            "title": self.maybe(self.text(5)),
            "doi": self.maybe(self.one(doi, doi, "n/a")),
            "abstract": self.maybe(self.text()),
        }

    def file(self):
        folder = self.one("papers/", "papers/", "papers/x/", "")
        suffix = self.one(".pdf", ".pdf", ".pdf", ".PDF", ".pdf.tmp", ".v2.pdf")
        path = folder + self.uuid() + suffix
        return {
            "path": path,
            "length": self.one(0, 5, 2**33),
            "modified_at": self.instant(),
        }

    def block(self):
        offset = self.one(0, 0, 0, 4090, -4100, 8192, 100_000, -(2**31), 2**31 - 41)
        level = self.one(*[None] * 12, 1, 1, 2, 2, 3, 6, 0, 9)
        heading = self.one("Methods", "2. METHODOLOGY", "Results", "")
        return {
            "uuid": self.uuid(),
            "pos": offset + self.random.randrange(40),
            "level": level,
            "tag": self.maybe(self.one("para", "table", "Table", "header")),
            "text": self.maybe(self.text() if level is None else heading),
        }

    def label(self, label_id):
        return {
            "label_id": label_id,
            "uuid": self.uuid(),
            "decided_at": self.instant(),
            "topic": self.maybe(self.one("heat", "cities", "farming")),
            "causal": self.maybe(self.one(True, False)),
        }

    def questions(self):
        keyword_lists = [
            None,
            [],
            [None],
            [""],
            ["adaptation", "MORTALITY"],
            ["TEMPÉRATURE"],
            ["it's|smoke"],
            ["heat waves?", "a.b|x1"],
            ["300k"],
            ["<p>", None],
            ["no such words"],
        ]
        vectors = [None, [0.0] * 768, [1.0]] + [self.vector() for _ in keyword_lists]
        return [
            {
                "question_id": 2**40 - n,
                "question": self.text(),
                "keywords": keywords,
                "embeddings": vector,
            }
            for n, (keywords, vector) in enumerate(
                zip(reversed(keyword_lists), vectors)
            )
        ]

    def repeated(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 8)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    gen = EdgeCaseGenerator(seed)

    def generate_rows(row_factory, count):
        return gen.repeated([row_factory() for _ in range(count)])

    def deduplicate(rows, *key_columns):
        return list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )

    tables = {
        "works": generate_rows(gen.work, 500),
        "works_flat": generate_rows(gen.flat_work, 50),
        "dump_shards": [gen.shard(shard_id) for shard_id in range(30)],
        "papers": generate_rows(gen.paper, 200),
        "paper_vectors": generate_rows(
            lambda: {"id": gen.uuid(), "embeddings": gen.vector()}, 200
        ),
        "bibliography": generate_rows(gen.entry, 120),
        "bib_vectors": generate_rows(
            lambda: {"id": gen.entry_id(), "embeddings": gen.vector()}, 100
        ),
        "questions": gen.questions(),
        "pdf_files": deduplicate(generate_rows(gen.file, 400), "path"),
        "doc_blocks": gen.repeated(
            deduplicate(generate_rows(gen.block, 1200), "uuid", "pos")
        ),
        "paper_labels": [gen.label(label_id) for label_id in range(200)],
    }
    omitted_prefixes = (
        "created",
        "journal_issue",
        "language",
        "given_4",
        "family_4",
        "affiliation_4",
    )
    flat_types = {
        name: dtype
        for name, dtype in WIDE_COLUMN_TYPES.items()
        if not name.startswith(omitted_prefixes)
    }
    drifted_types = {
        "published": INT,
        "year": DoubleType(),
        "is_referenced_by_count": DoubleType(),
    }
    schemas = SCHEMAS | {"works_flat": struct(**flat_types | drifted_types)}
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(schemas[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
