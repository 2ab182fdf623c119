"""The vocabulary of a SentencePiece model and how it cuts texts into chunks.

A chunk is a run of spaces with the characters after it. No piece of the
vocabulary joins two chunks, so a text can be handled chunk by chunk and each
distinct chunk needs work only once per task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

SPACE = "▁"
_CHUNKS = re.compile(" +[^ ]*")
#: Letters; the superscripts and fractions among Python's word characters are not.
_LETTER = r"[^\W\d_²³¹¼½¾]"
_RUNS = re.compile(rf"{_LETTER}+|(?:(?!{_LETTER}).)+", re.DOTALL)


@dataclass(frozen=True)
class PieceVocabulary:
    """Ordinary pieces with id and score, and the first id of the 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_base: int
    chunked: bool
    separable: bool

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ordinary = [i for i in range(len(model))
                    if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        ids = {model.id_to_piece(i): i for i in ordinary}
        joined = any(SPACE in p.lstrip(SPACE) for p in ids)
        mixed = any(len(_RUNS.findall(p.lstrip(SPACE))) > 1 for p in ids)
        return cls(ids, {p: model.get_score(i) for p, i in ids.items()}, model.piece_to_id("<0x00>"),
                   not joined, not (joined or mixed))

    def chunks(self, text: str) -> list[str]:
        """Chunks of a text, each with its leading spaces; the model puts one space before every text."""
        if not text:
            return []
        text = " " + text.replace(SPACE, " ")
        if not self.chunked:
            return [text]
        if "  " in text:
            return _CHUNKS.findall(text)
        return [" " + word for word in text[1:].split(" ")]

    def runs(self, chunk: str) -> list[str]:
        """A chunk cut between letters and other characters, if no piece joins the two.

        A word then costs the same work whatever punctuation follows it.
        """
        word = chunk.lstrip(" ")
        runs = _RUNS.findall(word) if self.separable and word else [word.replace(" ", SPACE)]
        runs[0] = SPACE * (len(chunk) - len(word)) + runs[0]
        return runs
