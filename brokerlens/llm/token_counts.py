"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists all vocabulary pieces that end at each
character; dynamic programming keeps the best score and the number of pieces
up to there.  Of equal scores the path whose last piece starts first wins, as
in the tokenizer, so the counts are the tokenizer's own.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm.native_text import read

SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Word counts that a Python worker remembers before it starts afresh, and the longest word among them.
REMEMBERED = 1 << 20
REMEMBERED_CHARS = 32


def load_pieces(model_file: str) -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a SentencePiece model, without control, unknown and byte pieces."""
    with open(model_file, "rb") as f:
        model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))


@lru_cache(maxsize=2)
def counter(pieces: tuple[tuple[str, float], ...]) -> Callable[[str], int]:
    """A function that counts the tokens of a text.

    Words start at spaces, and a space is part of the word after it.  An
    unknown character costs one token for each of its UTF-8 bytes.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    single = {piece for piece, _ in pieces if len(piece) == 1}
    unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
    longest = max(len(piece) for piece, _ in pieces)
    newline_is_known = any("\n" in piece for piece, _ in pieces)
    known: dict[str, int] = {"": 0}

    def count_word(word: str) -> int:
        # Only as many characters back as the longest piece has are ever looked at.
        best, count = deque([0.0], longest), deque([0], longest)
        matches = automaton.iter(word)
        match = next(matches, None)
        for end, char in enumerate(word):
            top, pieces_to = None, 0
            while match and match[0] == end:  # the longest first
                length, score = match[1]
                total = best[-length] + score
                if top is None or total > top:
                    top, pieces_to = total, count[-length] + 1
                match = next(matches, None)
            if char not in single and (top is None or best[-1] + unknown > top):
                top, pieces_to = best[-1] + unknown, count[-1] + len(char.encode("utf-8", "surrogatepass"))
            best.append(top)
            count.append(pieces_to)
        return count[-1]

    def count(text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        text = text if text[0] == " " else " " + text
        if newline_is_known:
            parts, total = [SPACE + w for w in text[1:].split(" ")], 0
        else:
            # No piece crosses a line feed, so lines can be counted apart; each feed is one unknown byte.
            parts, total = text.replace(" ", "\n" + SPACE).split("\n"), text.count("\n")
        for part in parts:
            n = known.get(part)
            if n is None and len(part) > REMEMBERED_CHARS:
                n = count_word(part)
            elif n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                    known[""] = 0
                n = known[part] = count_word(part)
            total += n
        return total

    return count


def with_token_counts(docs: DataFrame, pieces: tuple[tuple[str, float], ...]) -> DataFrame:
    """``docs`` with ``n_tokens``; a column of that name is replaced.

    Null and empty texts have no tokens.  Repeated rows get equal counts; an
    empty table stays empty.  A very long word takes no more memory than its
    characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # a vocabulary, not data

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        of = counter(shared.value)
        return pa.array([of(t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumn("n_tokens", count("text"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document.  ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, load_pieces(model)).select("doc_id", "n_tokens")
