"""Tokenize documents and split those that exceed the maximum sequence length into pieces."""

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimdock.llm.batches import CHUNK_BYTES, map_rows, iter_text_chunks
from claimdock.llm.corpus import prepare_texts

CACHED_WORDS = 1_500_000
TEXTS_PER_CALL = 4096
ID_BYTES = 4

_STOPS = [
    (re.compile(rb"\.(?<=[a-z]\.)"), b" ."),
    (re.compile(rb",(?<=[a-z],)"), b" ,"),
]
# UTF-8 lead bytes of the combining diacritical marks.
_COMBINING_MARKS = (b"\xcc", b"\xcd")
_PROBE_TEXT = "The  Quick,\tbrown fox.\n\nIt's 42... (Über-größe), e.g. ÉTÉ. 漢字 x"


class Encoder:
    """A ``tokenizers`` wrapper that emits token IDs as little-endian unsigned 32-bit integers.

    Many tokenizers lowercase, drop whitespace and split on punctuation. For those, IDs are cached
    per word and only cache misses are tokenized, which is several times faster and produces the
    same IDs. A probe text detects whether the tokenizer supports this fast path.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._case_matters = [
            *_COMBINING_MARKS,
            *(tok.content.encode().lower() for tok in added),
        ]
        self._cache = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        self._is_word_level = self._by_word([_PROBE_TEXT]) == self._whole([_PROBE_TEXT])

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the token IDs of each text, without adding special tokens."""
        return self._by_word(texts) if self._is_word_level else self._whole(texts)

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    def _by_word(self, texts: Sequence[str]) -> list[bytes]:
        normalized = pa.array(
            [self._plainly_spelt(text.encode()) for text in texts], pa.string()
        )
        words = pc.ascii_split_whitespace(normalized)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up IDs for distinct words. Cache eviction keeps the earliest (most common) words."""
        hits = self._cache.filter(pc.is_in(self._cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        new_entries = pa.table(
            [misses, self._whole(misses.to_pylist())], schema=self._cache.schema
        )
        retained = (
            self._cache[: CACHED_WORDS // 2]
            if len(self._cache) > CACHED_WORDS
            else self._cache
        )
        self._cache = pa.concat_tables([retained, new_entries])
        lookup = pa.concat_tables([hits, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _plainly_spelt(self, text: bytes) -> bytes:
        """Lowercase the text and split off periods and commas to reduce cache misses.

        Tokenizers handle added tokens and combining marks before lowercasing, so text containing
        either is returned unchanged.
        """
        normalized = text.lower()
        if any(marker in normalized for marker in self._case_matters):
            return text
        for pattern, replacement in _STOPS:
            normalized = pattern.sub(replacement, normalized)
        return normalized


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of ``max_tokens``.

    Only documents over the limit are split, and only the last piece may be shorter. A null or empty
    text yields one piece containing just the EOS token, and no text is truncated. Rows with a null
    ``doc_id`` are dropped, and duplicate IDs keep the lexicographically greatest text. Other
    columns are ignored, and empty input produces empty output.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver, broadcast to executors.

    Returns:
        One row per piece: ``doc_id``, zero-based ``piece`` index, ``start`` (token offset in the
        document), ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            {"definition": file.read()}
        )

    def tokenize(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Python workers reuse their copy of a broadcast across tasks, preserving the word cache.
        if "encoder" not in (worker_state := broadcast_state.value):
            worker_state["encoder"] = Encoder(worker_state["definition"])
        for doc_ids, texts in iter_text_chunks(rows, 4 * CHUNK_BYTES):
            for doc_id, ids in zip(doc_ids, worker_state["encoder"].encode(texts)):
                ids += eos_token_id.to_bytes(ID_BYTES, "little")
                for piece_idx, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_tokens)
                ):
                    piece_bytes = ids[
                        start * ID_BYTES : (start + max_tokens) * ID_BYTES
                    ]
                    yield doc_id, piece_idx, start, len(
                        piece_bytes
                    ) // ID_BYTES, piece_bytes

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_rows(prepare_texts(docs), tokenize, schema, rows_per_batch=512)
