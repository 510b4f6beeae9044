import random

import numpy as np
import pytest

from litsieve.llm.token_counts import count_tokens, count_tokens_in_folder
from litsieve.primitives import running
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_rows

END_OF_TEXT_ID = 0x0102


def reference_document_spans(path, tokens):
    index = start = 0
    for position, token in enumerate(tokens):
        if token == END_OF_TEXT_ID:
            yield path, index, start, position - start, True
            index, start = index + 1, position + 1
    if start < len(tokens):
        yield path, index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 64), (2, 1 << 22)]
)
def test_counts_match_sequential_scan_for_any_block_size(
    spark, tmp_path, monkeypatch, token_bytes, block_tokens
):
    monkeypatch.setattr(running, "PAGE_BITS", 3)
    rng = random.Random(block_tokens)
    files = {
        "mixed.bin": rng.choices([END_OF_TEXT_ID, 5, 6], [1, 4, 4], k=900),
        "long/one.bin": [7] * 3000 + [END_OF_TEXT_ID] + [8] * 500,
        "only_ends.bin": [END_OF_TEXT_ID] * 14,
        "no_end.bin": [9] * 21,
        # The separator's two bytes also appear across a token boundary, where they must not match.
        "shifted.bin": [0x0200, 0x0001, END_OF_TEXT_ID],
        "empty.bin": [],
    }
    for name, tokens in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(np.array(tokens, f"<u{token_bytes}").tobytes())
    (tmp_path / "notes.txt").write_text("not tokens")
    result = count_tokens_in_folder(
        spark,
        str(tmp_path),
        END_OF_TEXT_ID,
        token_bytes=token_bytes,
        block_tokens=block_tokens,
    )
    expected = [
        row
        for name, tokens in files.items()
        for row in reference_document_spans(name, tokens)
    ]
    assert_same_rows(collect_rows(result), expected)


def test_handles_edge_case_file_listings(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(
        np.array([3, END_OF_TEXT_ID], "<u2").tobytes() + b"\x02"
    )
    rows = [("a.bin", 5), ("a.bin", 5), (None, 4), ("unsized.bin", None)]
    listing = with_conflicting_columns(frame(spark, "path string, length long", *rows))
    assert collect_rows(count_tokens(listing, str(tmp_path), END_OF_TEXT_ID)) == [
        ("a.bin", 0, 0, 1, True)
    ]
    assert count_tokens(listing.limit(0), str(tmp_path), END_OF_TEXT_ID).count() == 0


def test_rejects_out_of_range_separator(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        count_tokens_in_folder(spark, str(tmp_path), 70_000)
