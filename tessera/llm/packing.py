"""Packing token sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are the powers of two
of its length in binary, the longest first and none above ``max_length``. A
piece is a sequence of its own in the bucket of its length. Batches drawn from
one bucket need no padding, and no sequence crosses documents.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import find_words, no_nulls, pieces, ranges

MAX_LENGTH = 4096
END_TOKEN = 2
# Words that one worker remembers the tokens of; beyond it, it starts afresh.
REMEMBERED_WORDS = 1_000_000
_SEPARATOR = "<|endoftext|>"
_SCHEMA = "id {id}, start long, length int, doc_tokens long, ids binary"


class WordEncoder:
    """Token ids of texts, each distinct word encoded once.

    For tokenizers that drop white space and never join tokens across it or
    between a letter and a following punctuation mark.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.separator = self.tokenizer.token_to_id(_SEPARATOR)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.where = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _is_letters(self, word: str) -> bool:
        """Whether a word has only letters once the tokenizer has normalised it.

        Some letters become a letter and a mark, which the tokenizer cuts apart.
        """
        if word.isascii() or self.tokenizer.normalizer is None:
            return word.isalpha()
        return self.tokenizer.normalizer.normalize_str(word).isalpha()

    def _encode(self, words: list[str]) -> list[np.ndarray]:
        """Encode distinct words in long strings and cut the ids where words end.

        Words of letters only are joined by spaces, as their last token says
        that it ends a word; others have a special token between them. Where
        the ends do not fit the words, each word is encoded by itself.
        """
        coded: list[np.ndarray] = [np.empty(0, np.uint32)] * len(words)
        letters = [self._is_letters(w) for w in words]
        plain = [i for i, is_plain in enumerate(letters) if is_plain]
        others = [i for i, is_plain in enumerate(letters) if not is_plain]
        for chosen, glue in ((plain, " "), (others, _SEPARATOR)):
            runs = [chosen[i:i + 1000] for i in range(0, len(chosen), 1000)]
            texts = [glue.join([words[i] for i in run]) for run in runs]
            for run, e in zip(runs, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(e.ids, np.int64)
                if glue == " ":
                    ends = np.flatnonzero(self.ends_word[ids]) + 1
                    starts = np.append(0, ends[:-1])
                else:
                    ends = np.append(np.flatnonzero(ids == self.separator), len(ids))
                    starts = np.append(0, ends[:-1] + 1)
                if len(ends) != len(run):
                    for i in run:
                        coded[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.int64)
                    continue
                for i, a, b in zip(run, starts.tolist(), ends.tolist()):
                    coded[i] = ids[a:b]
        return coded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a piece of texts in order, and the number per text.

        Texts that spell out a special token, in any case, are encoded as a whole.
        """
        special = np.flatnonzero(np.asarray(pc.match_substring_regex(texts, self.specials, ignore_case=True)))
        if not len(special):
            return self._encode_words(texts)
        parts, counts, first = [], [], 0
        for i in [*special.tolist(), len(texts)]:
            ids, count = self._encode_words(texts.slice(first, i - first))
            parts.append(ids)
            counts.append(count)
            if i < len(texts):
                whole = self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
                parts.append(np.array(whole, np.uint32))
                counts.append(np.array([len(whole)]))
            first = i + 1
        return np.concatenate(parts), np.concatenate(counts)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(texts, marks_apart=True)
        distinct, first, back = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            spelled = [words.text(i).decode("utf-8", "replace") for i in first[new]]
            coded = self._encode(spelled)
            count = np.fromiter(map(len, coded), np.int64, len(coded))
            where = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, *coded]).astype(np.uint32)
            self.known = np.insert(self.known, at[new], distinct[new])
            self.where = np.insert(self.where, at[new], where)
            self.count = np.insert(self.count, at[new], count)
            at = np.searchsorted(self.known, distinct)
        place = at[back]
        count = self.count[place]
        per_text = np.bincount(words.row, count, len(texts)).astype(np.int64)
        return self.ids[ranges(self.where[place], count)], per_text


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def cut(length: int, longest: int = MAX_LENGTH) -> list[int]:
    """Piece lengths of a document: whole pieces of ``longest``, then its binary digits."""
    rest = length % longest
    return [longest] * (length // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         max_length: int = MAX_LENGTH, end_token: int = END_TOKEN) -> DataFrame:
    """One row per sequence: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``bucket`` (log2 of the length) and ``sequence_id``.

    ``max_length`` is a power of two. The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Every text
    ends with ``end_token``, so null and empty texts give one token. Repeated
    rows are packed as often as they come.
    """
    if max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    table = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def pack_batches(batches):
        encoder = _encoder(path)
        for batch in batches:
            texts = no_nulls(batch.column("text"))
            for first, part in pieces(texts):
                ids, count = encoder.encode(part)
                lengths = count + 1
                ends = np.cumsum(lengths)
                whole = np.full(int(ends[-1]), end_token, "<u4")
                whole[ranges(ends - lengths, count)] = ids
                cuts = [cut(int(n), max_length) for n in lengths]
                size = np.concatenate(cuts).astype(np.int64)
                rows = np.repeat(np.arange(len(part)), [len(c) for c in cuts])
                at = np.cumsum(size) - size
                offsets = np.append(at, at[-1] + size[-1]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(rows + first)), pa.array(at - (ends - lengths)[rows]),
                    pa.array(size.astype(np.int32)), pa.array(lengths[rows]),
                    pa.BinaryArray.from_buffers(pa.binary(), len(size), [
                        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(whole.tobytes())])],
                    ["id", "start", "length", "doc_tokens", "ids"])

    schema = _SCHEMA.format(id=table.schema["id"].dataType.simpleString())
    packed = table.mapInArrow(pack_batches, schema)
    return packed.select(F.col("id").alias(id_col), "start", "length", "doc_tokens", "ids",
                         F.log2("length").cast("int").alias("bucket"),
                         F.monotonically_increasing_id().alias("sequence_id"))
