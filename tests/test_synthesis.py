"""Tests for question answering and evidence synthesis. Inline papers and findings are synthetic."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

from pyspark.ml.feature import StopWordsRemover

from litsieve.encoders import HashingEncoder
from litsieve.functions import findings
from litsieve.operators import synthesis
from litsieve.plans import fulltext, fulltext_sql
from litsieve.schemas import BLOCK, LABEL, PAPER
from tests.support import assert_same_rows, connect_duckdb, frame, collect_rows, stored


def test_answers_include_quotes_and_citations(spark):
    questions_df = frame(
        spark, "question_id long, question string", (1, "Do trees cool?"), (2, "Is it?")
    )
    papers_df = frame(
        spark,
        PAPER,
        {"uuid": "a", "first_author": "Ng, Ada", "year": 2020},
        {"uuid": "b"},
    )
    passages_df = frame(
        spark,
        "question_id long, rank int, uuid string, text string",
        (1, 2, "b", "Old trees fall."),
        (1, 1, "a", "We counted trees in 3.5 parks. Trees cool streets. Nothing else."),
        (2, 1, "a", "It is unrelated."),
    )
    answers_df = synthesis.answer_questions(
        passages_df, papers_df.union(papers_df), questions_df, HashingEncoder()
    )
    assert sorted(collect_rows(answers_df, "question_id", "answer", "cited")) == [
        (1, "Trees cool streets. (Ng 2020 [a]) Old trees fall. ([b])", ["a", "b"]),
        (2, synthesis.NO_ANSWER, []),
    ]


def test_evidence_counts_one_vote_per_paper(spark):
    results_by_uuid = {
        "a": "Street trees reduce heat. Street trees lower deaths. Cool roofs raise costs.",
        "b": "Street trees dampen peaks. Cool roofs had no effect.",
        "unjudged": "Street trees raise heat.",
    }
    blocks = [
        block
        for uuid, text in results_by_uuid.items()
        for block in [
            (uuid, 0, 1, "header", "Introduction"),
            (uuid, 1, None, "para", "Some say that street trees raise heat."),
            (uuid, 2, 1, "header", "Results"),
            (uuid, 3, 2, "header", "Main estimates"),
            (uuid, 4, None, "para", text),
        ]
    ]
    papers = [
        {"uuid": uuid, "title": "Street trees and cool roofs"}
        for uuid in results_by_uuid
    ]
    labels = [
        (n, uuid, datetime(2025, 1, 1), "cities", None) for n, uuid in enumerate("aab")
    ]
    papers += [{"uuid": "unread"}, {"uuid": "farm"}]
    labels += [(7, "unread", *labels[0][2:]), (8, "farm", labels[0][2], "farms", None)]
    summary_df = synthesis.summarize_evidence(
        frame(spark, PAPER, *papers),
        frame(spark, BLOCK, *blocks * 2),
        frame(spark, LABEL, *labels),
    )
    expected_cities_summary = "Papers agree on street trees (decrease 2). They differ on cool roofs (none 1, increase 1)."
    assert sorted(collect_rows(summary_df)) == [
        ("cities", 3, 2, 2, 2, 1, 1, expected_cities_summary),
        ("farms", 1, 0, 0, 0, 0, 0, synthesis.NO_FINDINGS),
        (
            "unlabelled",
            1,
            1,
            1,
            1,
            0,
            0,
            "Papers agree on no subject. They differ on no subject.",
        ),
    ]


def test_conflicting_findings_yield_differ_verdict(spark):
    texts = [
        "Sowing dates reduce losses.[12] Wet soils raise them",
        "Sowing dates reduce losses.",
    ]
    texts.append("Sowing dates raise losses, but wet soils reduce them.")
    blocks = [(str(n), 0, 1, "header", "Results") for n in range(3)]
    blocks += [(str(n), 1, None, "para", text) for n, text in enumerate(texts)]
    papers = [{"uuid": str(n), "title": "Sowing dates on wet soils"} for n in range(3)]
    evidence_df = synthesis.build_evidence_table(
        frame(spark, PAPER, *papers), frame(spark, BLOCK, *blocks), frame(spark, LABEL)
    )
    assert sorted(
        collect_rows(evidence_df, "subject", "n_decrease", "n_increase", "verdict")
    ) == [
        ("sowing dates", 2, 1, "differ"),
        ("wet soils", 1, 1, "differ"),
    ]


def test_effect_directions_match_manual_labels(spark):
    labelled_clauses = [
        ("Cooling centres reduce deaths.", "decrease"),
        ("Cooling centres did not reduce deaths.", "none"),
        ("Alerts didn't significantly raise uptake", "none"),
        ("Alerts failed to lower deaths", "none"),
        ("We found no increase in visits", "none"),
        ("Cooling centres raised survival in lower income areas.", "increase"),
        ("Deaths were lower near parks", "decrease"),
        ("We sampled among the lower floors", None),
        ("Trees not only reduce heat but also please", "decrease"),
        ("Shade reduced deaths and raised costs", "mixed"),
        ("Deaths rose where there was no shade", "increase"),
        ("No clear relation appears between heat and deaths", "none"),
        ("We ask whether shade can reduce deaths", None),
    ]
    df = frame(spark, "clause string", *[row[:1] for row in labelled_clauses])
    assert (
        collect_rows(df.withColumn("direction", findings.direction(df.clause)))
        == labelled_clauses
    )


def test_answers_quote_only_retrieved_passages(spark, folder):
    with connect_duckdb(folder) as connection:
        passages = connection.sql(fulltext_sql.PASSAGE_RETRIEVAL).fetchall()
    retrieved_text = defaultdict(str)
    for question_id, _, uuid, _, _, text, _ in passages:
        retrieved_text[question_id, uuid] += re.sub(r"(?a)\s+", " ", text)

    answers = collect_rows(
        fulltext.answer_questions(spark, folder), "question_id", "answer", "cited"
    )
    assert sorted(row[:1] for row in answers) == sorted(
        stored(folder, "questions", "question_id")
    )
    for question_id, answer, cited_uuids in answers:
        quotes = re.findall(r"(.+?) \([^()]*\[(\w+)\]\) ?", answer)
        assert all(
            sentence in retrieved_text[question_id, uuid] for sentence, uuid in quotes
        )
        assert cited_uuids == list(dict.fromkeys(uuid for _, uuid in quotes))
        assert cited_uuids or answer == synthesis.NO_ANSWER


def extract_bigrams(text):
    phrases = re.findall(
        r"(?a)(?<![\w-])[a-z-]+(?: [a-z-]+)+", text.encode().lower().decode()
    )
    return {" ".join(pair) for phrase in phrases for pair in pairwise(phrase.split())}


def extract_finding_clauses(folder):
    """Yield (uuid, clause) for non-table text in findings sections and their subsections."""
    heading_stacks = defaultdict(list)
    blocks = sorted(
        set(stored(folder, "doc_blocks", "uuid", "pos", "level", "tag", "text"))
    )
    for uuid, _, level, tag, text in blocks:
        stack = heading_stacks[uuid]
        if level is not None:
            heading_stacks[uuid] = [
                *[entry for entry in stack if entry[0] < level],
                (level, text or ""),
            ]
        elif tag != "table" and any(
            re.search(synthesis.FINDINGS_HEADING, heading) for _, heading in stack
        ):
            sentences = re.split(
                "(?<=[.!?]) (?![a-z])", re.sub(r"(?a)\s+", " ", text or "").strip()
            )
            delimiters = r";|,? (?:but|whereas|while|although|though)\b|, and\b"
            yield from (
                (uuid, clause)
                for sentence in sentences
                for clause in re.split(delimiters, sentence)
            )


def test_evidence_table_matches_reference_counts(spark, given):
    labels = sorted(
        stored(given, "paper_labels", "decided_at", "label_id", "uuid", "topic")
    )
    titles = stored(given, "papers", "uuid", "title")
    subjects_by_topic = defaultdict(set)
    topic_by_uuid = dict.fromkeys(dict(titles), "unlabelled")
    topic_by_uuid |= {
        uuid: topic for *_, uuid, topic in labels if topic and uuid in topic_by_uuid
    }
    clauses = list(extract_finding_clauses(given))
    texts = {clause for _, clause in clauses}
    texts.update(
        bigram for _, title in titles for bigram in extract_bigrams(title or "")
    )
    df = frame(spark, "text string", *zip(texts))
    direction_by_text = dict(
        collect_rows(df.withColumn("direction", findings.direction(df.text)))
    )
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    for uuid, title in titles:
        for bigram in extract_bigrams(title or ""):
            if stop_words.isdisjoint(bigram.split()) and not direction_by_text[bigram]:
                subjects_by_topic[topic_by_uuid[uuid]].add(bigram)

    reported_directions = defaultdict(lambda: defaultdict(set))
    for uuid, clause in clauses:
        for subject in (
            extract_bigrams(clause) & subjects_by_topic[topic_by_uuid.get(uuid)]
        ):
            if direction_by_text[clause]:
                reported_directions[topic_by_uuid[uuid], subject][uuid].add(
                    direction_by_text[clause]
                )
    expected = []
    for key, papers in reported_directions.items():
        votes = Counter(
            directions.pop() if len(directions) == 1 else "mixed"
            for directions in papers.values()
        )
        expected.append(
            (
                *key,
                len(papers),
                *[votes[direction] for direction in synthesis.DIRECTIONS],
            )
        )
    assert expected
    evidence_df = fulltext.evidence_table(spark, given)
    assert_same_rows(collect_rows(evidence_df.drop("leading", "verdict")), expected)
