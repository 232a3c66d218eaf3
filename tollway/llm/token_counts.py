"""Token counts of sentencepiece tokenizers, keeping no tokens.

BPE models merge pieces in the order of their ranks; sentencepiece does that once for
every distinct word.  For unigram vocabularies, whose scores are log-probabilities, an
Aho-Corasick automaton finds every vocabulary piece in a word.  Going through the
matches by their end, dynamic programming keeps, for each position, the best score of
any way to get there and how many pieces that way has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tollway.llm.encoding import words_at_spaces
from tollway.llm.frames import pieces

SPACE = "▁"  # how vocabularies write a space

#: What an unknown character scores below the worst piece.
UNKNOWN = 10.0

#: Distinct words remembered between batches.
REMEMBERED = 300_000


def vocabulary_of(path: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model file with their scores, in the order of their ids.

    The scores of a BPE model are ranks of merges; `bpe_token_counts` counts with those.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]], key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `n_tokens` of every document under a unigram vocabulary.

    Each space starts a new word, and one is put before the text if it has none.
    Characters that no piece covers count as their bytes if the vocabulary has the 256
    byte pieces, else a run of them counts as one.  A null or empty text has no tokens;
    repeated rows are returned as often as they occur; other columns are ignored.
    """
    return _counts(docs, lambda: Counter(vocabulary), key, text)


def bpe_token_counts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key` and `n_tokens` of every document under a BPE model, given as its file's contents.

    The counts equal those of sentencepiece's own encoding of the whole text, without
    marks for its start and end.  A null text has no tokens; repeated rows are returned
    as often as they occur; other columns are ignored.
    """
    return _counts(docs, lambda: BpeCounter(model), key, text)


def _counts(docs: DataFrame, new_counter: Callable[[], Counter | BpeCounter], key: str, text: str) -> DataFrame:
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            for piece in pieces(batch):
                counter = counter or new_counter()
                yield pa.RecordBatch.from_arrays([piece["id"], pa.array(counter.of_texts(piece["text"]))], ["id", "n_tokens"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(counted, "id long, n_tokens long").withColumnRenamed("id", key)


class Counter:
    """Counts tokens of words and texts."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN
        pieces = {piece for piece, _ in vocabulary}
        self.by_byte = all(f"<0x{byte:02X}>" in pieces for byte in range(256))
        self.known: dict[str, int] = {}

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), SPACE, " ")
        # The first word gets the space that the text lacks, or has of its own.
        words = pc.split_pattern(pc.replace_substring_regex(texts, "^ ", ""), " ")
        coded = words.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known = {}
        counts = np.fromiter(map(self.of_word, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        total = np.append(0, np.cumsum(counts[coded.indices.to_numpy()]))
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        found = total[ends] - total[np.append(0, ends[:-1])] if len(ends) else ends
        return np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, found)

    def of_word(self, word: str) -> int:
        """Tokens of a word, which follows a space."""
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = self._count(SPACE + word)
        return found

    def _count(self, word: str) -> int:
        """Pieces on the best way through a word; of equal ones, that whose last piece is longest."""
        best, count, strange = [0.0], [0], [False]
        matches = self.matches.iter(word)
        at, (length, score) = next(matches, (-1, (0, 0.0)))
        for end in range(len(word)):
            top, pieces, known = None, 0, False
            while at == end:  # longest first
                start = end + 1 - length
                if top is None or best[start] + score > top:
                    top, pieces = best[start] + score, count[start] + 1
                known = known or length == 1
                at, (length, score) = next(matches, (-1, (0, 0.0)))
            unknown = False
            if not known and (top is None or best[end] + self.unknown > top):
                top, unknown = best[end] + self.unknown, True
                pieces = count[end] + (len(word[end].encode()) if self.by_byte else not strange[end])
            best.append(top)
            count.append(pieces)
            strange.append(unknown)
        return count[-1]


class BpeCounter:
    """Counts tokens of texts, encoding every distinct word once if the model allows it."""

    def __init__(self, model: bytes) -> None:
        spec = model_format.ModelProto.FromString(model)
        self.by_word = cuts_at_spaces(spec)
        if self.by_word:
            spec.normalizer_spec.add_dummy_prefix = False  # words come with their space
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.known: dict[str, int] = {}

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        texts = texts.fill_null("").cast(pa.large_string())
        words, per_text = texts, np.ones(len(texts), np.int64)
        if self.by_word:
            space = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
            words, per_text = words_at_spaces(pc.binary_join_element_wise(space, texts, pa.scalar("", pa.large_string())))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > (REMEMBERED if self.by_word else 0):
            self.known = {}
        new = [x for x in distinct if x not in self.known]
        self.known.update(zip(new, map(len, self.processor.encode(new, num_threads=1))))
        counts = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        total = np.append(0, np.cumsum(counts[coded.indices.to_numpy()]))
        return np.diff(total[np.append(0, np.cumsum(per_text))])


def cuts_at_spaces(spec: model_format.ModelProto) -> bool:
    """Whether a model leaves texts as they are and never joins a space to the word before it."""
    form = spec.normalizer_spec
    return (
        form.add_dummy_prefix and form.escape_whitespaces and not form.remove_extra_whitespaces and not form.precompiled_charsmap
        and not spec.trainer_spec.treat_whitespace_as_suffix and not any(SPACE in x.piece.lstrip(SPACE) for x in spec.pieces)
    )
