"""Token counting for unigram tokenizers without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character. The Viterbi
recurrence tracks only the best score and its piece count, with no lattice or backpointers. Ties and
unknown characters are handled as in the Unigram model of the ``tokenizers`` library, so the counts
exactly match the lengths of its encodings.
"""

from collections.abc import Callable, Mapping
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame

from spokeflow.llm.chunks import ChunkCache, split_distinct_chunks
from spokeflow.llm.ragged import Ragged
from spokeflow.llm.texts import map_texts

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

_SLICE_BYTES = 4 * 1024**2


class UnigramCounter:
    """Counts the pieces in the best-scoring segmentation of a text after applying ``normalize``.

    Ties are broken by the longest final piece. A run of out-of-vocabulary characters counts as one
    token, or as one token per UTF-8 byte if ``byte_fallback`` is set.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool = False,
        normalize: Callable[[str], str] = str,
    ):
        if not scores or "" in scores:
            raise ValueError("a vocabulary needs pieces, and none of them may be empty")
        self._scores = dict(scores)
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        # Words can be counted independently if no piece spans a word and the following space.
        self._by_word = " " in scores and not any(
            " " in piece.lstrip(" ") for piece in scores
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramCounter":
        """Build a counter from a SentencePiece model's non-special pieces, scores and normaliser.

        Counts always use unigram inference, even for a model trained as BPE, whose own encoder
        merges greedily and may give different counts. Special token strings such as ``<unk>`` are
        treated as plain text.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
            for i in ids
            if not any(is_special(i) for is_special in special_checks)
        }

        def normalize(text: str) -> str:
            return model.normalize(text).replace(_SPACE_MARK, " ")

        return cls(scores, any(map(model.is_byte, ids)), normalize)

    def n_tokens(self, text: Column | str = "text") -> Column:
        """Return the token count of each full text, or 0 if it is null or empty."""
        return map_texts(self._counts, text, "bigint", _SLICE_BYTES)

    def count(self, normalized: str) -> int:
        """Count the tokens in a single text that is already normalised."""
        best_scores, n_pieces = [0.0], [0]
        prev_unknown = False
        matches = self._automaton.iter(normalized)
        match_end, match = next(matches, (None, None))
        for position, character in enumerate(normalized):
            max_score, count, length = -np.inf, 0, 0
            # Matches ending here arrive longest first, so a strict comparison keeps the longest tie.
            while match_end == position:
                length, score = match
                if best_scores[-length] + score > max_score:
                    max_score = best_scores[-length] + score
                    count = n_pieces[-length] + 1
                match_end, match = next(matches, (None, None))
            if length != 1 and best_scores[-1] + self._unknown_score > max_score:
                n_added = (
                    len(character.encode()) if self._byte_fallback else not prev_unknown
                )
                max_score = best_scores[-1] + self._unknown_score
                count = n_pieces[-1] + n_added
                prev_unknown = True
            else:
                prev_unknown = False
            best_scores.append(max_score)
            n_pieces.append(count)
        return n_pieces[-1]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _memory(self) -> ChunkCache[int]:
        return ChunkCache(self.count)

    def _counts(self, texts: pa.StringArray) -> pa.Array:
        normalized = pa.array(
            (self._normalize(text.as_py()) for text in texts), pa.string()
        )
        chunks, chunk_ids = split_distinct_chunks(
            normalized, b" " if self._by_word else b""
        )
        counts = np.array(self._memory.results(chunks), np.int64)
        return pa.array(Ragged(counts[chunk_ids.values], chunk_ids.offsets).sums())


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row. Null and empty texts have 0 tokens.

    Texts are never truncated. Duplicate rows and null ids are passed through unchanged, and other
    columns are ignored.
    """
    return docs.select("doc_id", counter.n_tokens("text").alias("n_tokens"))
