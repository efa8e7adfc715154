import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimdock.llm import repeats
from claimdock.llm.repeat_groups import find_repeat_groups
from claimdock.llm.repeats import remove_repeats
from claimdock.llm.suffix_array import Segment, SuffixArray, cut_segments
from claimdock.operators import skew
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
)


def brute_force(texts: dict, length: int) -> dict:
    """Count all byte windows and return each text's byte length, removed spans and retained bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        doc_id: [
            text[start : start + length] for start in range(len(text) - length + 1)
        ]
        for doc_id, text in encoded.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    result = {}
    for doc_id, text in encoded.items():
        repeat_mask = bytearray(len(text))
        for start, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        spans = [
            list(span)
            for is_repeat, span in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        result[doc_id] = (
            len(text),
            [(span[0], span[-1] + 1) for span in spans],
            retained_bytes,
        )
    return result


def make_edge_case_corpus(seed: int) -> dict:
    rng = random.Random(seed)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=count)) for count in (200, 199)
    )
    passage, line, original, long_text = (
        random_text(rng, count) for count in (60, 12, 150, 12_000)
    )
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        at_threshold,
        f"é{at_threshold}è",
        f"©{at_threshold}é",
    ]
    texts += [f"1{below_threshold}2", f"3{below_threshold}4"]
    texts += [
        "y" * 200,
        "z" * 201,
        "ab" * 400,
        "\0" * 300,
        below_threshold[:100],
        below_threshold[100:] + "2",
        long_text,
    ]
    texts += [apply_random_edits(rng, long_text, 150), f"{random_text(rng, 40)} | " * 2]
    texts += [apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(25)]
    for shared_text in [passage, line] * 20:
        prefix, suffix = (random_text(rng, rng.randint(0, 50)) for _ in range(2))
        texts.append(f"{prefix}\n{shared_text}\n{suffix}")
    return dict(enumerate(texts, start=-3))


def run_remove_repeats(docs_df, **options) -> dict:
    return collect_by_id(
        remove_repeats(docs_df, **options), "n_bytes", "removed", "kept"
    )


def test_removes_exactly_the_bytes_in_repeated_windows(spark):
    texts = make_edge_case_corpus(1)
    assert run_remove_repeats(make_documents_df(spark, texts, odd=True)) == brute_force(
        texts, 200
    )


@pytest.mark.parametrize("length", [200, 20])
def test_splitting_skewed_anchors_and_long_texts_preserves_results(
    spark, monkeypatch, length
):
    monkeypatch.setattr(repeats, "SEGMENTS_PER_SUFFIX_ARRAY", 3)
    monkeypatch.setattr(repeats, "BYTES_PER_CUT", 700)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 15)
    texts = make_edge_case_corpus(2)
    assert run_remove_repeats(
        make_documents_df(spark, texts), min_length=length
    ) == brute_force(texts, length)


def test_groups_are_maximal_list_all_occurrences_and_cover_removed_spans(spark):
    texts = {
        doc_id: text
        for doc_id, text in make_edge_case_corpus(3).items()
        if len(text or "") < 5_000
    }
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    groups = defaultdict(list)
    covered_offsets = defaultdict(set)
    for group_id, length, doc_id, start in find_repeat_groups(
        make_documents_df(spark, texts)
    ).collect():
        groups[group_id, encoded[doc_id][start : start + length]].append(
            (doc_id, start)
        )
        covered_offsets[doc_id].update(range(start, start + length))

    assert len({group_id for group_id, _ in groups}) == len(groups)
    for (_, repeat), occurrences in groups.items():
        expected = [
            (doc_id, start)
            for doc_id, text in encoded.items()
            if repeat in text
            for start in range(len(text))
            if text.startswith(repeat, start)
        ]
        assert (
            sorted(occurrences) == expected and len(expected) > 1 and len(repeat) >= 200
        )
        for delta in (-1, len(repeat)):
            adjacent_bytes = {
                encoded[n][start + delta : start + delta + 1]
                for n, start in occurrences
            }
            assert len(adjacent_bytes) > 1 or adjacent_bytes == {b""}
    for doc_id, (_, spans, _) in brute_force(texts, 200).items():
        assert covered_offsets[doc_id] == {
            offset for span in spans for offset in range(*span)
        }


def test_long_repeat_is_not_split_by_more_frequent_substring(spark):
    passage = "".join(random.Random(4).choices("abcdefgh", k=5_000))
    texts = {
        1: f"<{passage}>",
        2: f"(({passage}))",
        3: passage[1_000:3_000],
        4: passage[-300:],
    }
    assert sorted(find_repeat_groups(make_documents_df(spark, texts)).collect()) == [
        ("1:1001:2000", 2_000, 1, 1_001),
        ("1:1001:2000", 2_000, 2, 1_002),
        ("1:1001:2000", 2_000, 3, 0),
        ("1:1:5000", 5_000, 1, 1),
        ("1:1:5000", 5_000, 2, 2),
        ("1:4701:300", 300, 1, 4_701),
        ("1:4701:300", 300, 2, 4_702),
        ("1:4701:300", 300, 4, 0),
    ]


def test_finds_all_maximal_repeats_even_when_substrings_are_more_frequent(spark):
    # Synthetic near-duplicates, each with one byte deliberately changed.
    original = "".join(random.Random(5).choices("abcdefgh", k=150))
    texts = [f"{original[:n]}#{original[n + 1 :]}" for n in range(5, 150, 12)]
    texts = dict(enumerate([*texts, original, original, "ab" * 50, "z" * 30]))
    substring_index, expected = defaultdict(list), []
    for doc_id, text in texts.items():
        for start in range(len(text)):
            for end in range(start + 20, len(text) + 1):
                substring_index[text[start:end]].append((doc_id, start))
    for repeat, occurrences in substring_index.items():
        contexts = [
            {texts[n][pos + d : pos + d + 1] for n, pos in occurrences}
            for d in (-1, len(repeat))
        ]
        if len(occurrences) > 1 and all(
            len(context) > 1 or context == {""} for context in contexts
        ):
            group_id = "{}:{}:{}".format(*occurrences[0], len(repeat))
            expected += [
                (group_id, len(repeat), *occurrence) for occurrence in occurrences
            ]
    groups_df = find_repeat_groups(make_documents_df(spark, texts), min_length=20)
    assert sorted(groups_df.collect()) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert run_remove_repeats(make_documents_df(spark, {})) == {}
    assert find_repeat_groups(make_documents_df(spark, {})).collect() == []


def test_repeat_with_single_left_context_is_not_maximal():
    texts = [b"1ab#cd5", b"2ab#cd6", b"3xb#ce7"]
    suffix_array = SuffixArray(
        [Segment(n, 1, 3, text) for n, text in enumerate(texts)], min_length=3
    )
    repeat_counts = {
        suffix_array.suffixes[start][0][:length]: end - start
        for length, start, end in suffix_array.maximal_repeats()
    }
    assert repeat_counts == {b"ab#cd": 2, b"b#c": 3}


@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_each_window_has_one_segment_and_content_defined_anchor(
    texts, anchor_length, max_offset
):
    encoded = [text.encode() for text in texts]
    length = anchor_length + max_offset
    seen, anchor_offsets = [], {}
    for text_idx, start, size, offset in cut_segments(
        encoded, length, anchor_length
    ).T.tolist():
        for window_start in range(start, start + size - length + 1):
            seen.append((text_idx, window_start))
            rel_offset = start + offset - window_start
            assert (
                0
                <= anchor_offsets.setdefault(
                    encoded[text_idx][window_start:][:length], rel_offset
                )
                == rel_offset
                <= max_offset
            )
    assert seen == [
        (n, w) for n, text in enumerate(encoded) for w in range(len(text) - length + 1)
    ]
