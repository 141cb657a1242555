"""Byte-pair merge rules of a public tokenizer file, and exact merging with them."""

from __future__ import annotations

import json
import os
from functools import lru_cache

NEVER = 1 << 60


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core already
    from tokenizers import Tokenizer

    out = Tokenizer.from_file(path)
    out.no_truncation()
    out.no_padding()
    return out


class MergeRules:
    """Vocabulary and merges of a BPE tokenizer file (the tokenizers library's JSON format)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.rank: dict[tuple[str, str], int] = {}
        self.split: dict[str, tuple[str, str, int]] = {}
        for n, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[a, b] = n
            self.split[a + b] = (a, b, n)
        self.strings = {i: s for s, i in self.ids.items()} | {i: s for s, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self._tokenizer = load_tokenizer(path)

    def pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """What the tokenizer merges within: pieces in its byte alphabet, with their place in ``text``.

        Offsets hold for tokenizers that don't rewrite the text beforehand.
        """
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(text)

    def by_special(self, text: str) -> list[str]:
        """Cut a text before and after each special token's string, leftmost first."""
        out = []
        while True:
            found = [(at, -len(s), s) for s in self.special if (at := text.find(s)) >= 0]
            if not found:
                return [*out, text]
            at, _, s = min(found)
            out += [text[:at], s]
            text = text[at + len(s):]

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece: merge the pair of lowest rank, the leftmost first, until none is left."""
        parts = list(piece)
        parts[-1] += self.end
        rank = self.rank.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return [self.ids[p] for p in parts]


@lru_cache(maxsize=2)
def merge_rules(path: str) -> MergeRules:
    return MergeRules(path)
