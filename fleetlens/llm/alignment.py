"""Where two tokenizers cut the same texts alike, and which of their tokens stand for one another.

Tokens are compared by the bytes where they end. From a shared end on, both
lists of ends are compared at the current shift of their indexes over 1, 2, 4
and more tokens at once, so a stretch that both cut alike is passed in few
steps. Where they differ, the list that is behind moves on until both end
together again, which gives the new shift.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, text_or_empty

#: Pairs of tokens with at least this share of all links are looked up in a broadcast table: at most 200,000 pairs.
COMMON = 5e-6
#: Characters of text tokenized in one call.
BLOCK = 1 << 19
#: How byte-level tokenizers split a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where both tokenizers end a token: before a single space between other characters.
CUT = re.compile(r"(?<=\S)(?= [^ ])")
#: Segments that are tokenized and compared as one text.
RUN = 4096
#: Characters of segments whose tokens a worker keeps, each segment counted as 20 more: some 150 MB in all.
HELD_CHARS = 1 << 23


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else counted from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load_byte_level(definition: bytes):
    """A function that tokenizes a text to ids, and the bytes of each id, from the definition of a byte-level tokenizer."""
    letters, model = byte_letters(), json.loads(definition)["model"]
    # All other tokens are special ones; in a text their strings are ordinary text.
    merged = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"]]
    ranks = {bytes(letters[c] for c in token): model["vocab"][token] for token in [*letters, *merged]}
    if list(ranks.values())[len(letters) :] != sorted(ranks.values())[len(letters) :]:
        raise ValueError("the merges of the tokenizer must stand in the order of their ids")
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return tiktoken.Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, pieces


def load_pieces(model: bytes):
    """A function that tokenizes a list of texts to ids, and the bytes of each id, from a model of text pieces with single bytes as a fallback."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(tokenizer.get_piece_size())
    pieces = [
        bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in zip(ids, tokenizer.id_to_piece(list(ids)))
    ]
    if any(re.search(rb"[^ ] ", p) for p in pieces):
        raise ValueError("no piece may hold a space after another character")
    return lambda texts: tokenizer.encode(texts, num_threads=1), pieces


def shared_ends(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Stretches of tokens that end together, as first index in ``a``, first index in ``b`` and length.

    ``a`` and ``b`` hold the rising ends of two token lists over the same
    bytes, so their last ends are equal. Tokens between two stretches belong
    to the next shared end.
    """
    found, i, j, tokens = [], 0, 0, len(a)
    a, b = [*a, -1], [*b, -2]  # Marks that never match stop the probes.
    while i < tokens:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        start, shift, reach = i, j - i, 2
        i += 1
        if a[i] == b[i + shift]:
            while a[i : i + reach] == b[i + shift : i + shift + reach]:
                i += reach
                reach *= 2
            while reach > 1:
                reach //= 2
                if a[i : i + reach] == b[i + shift : i + shift + reach]:
                    i += reach
        found.append((start, start + shift, i - start))
        j = i + shift
    return found


class Aligner:
    """Aligned tokens of texts, put together from those of their segments.

    Both tokenizers end a token where texts may be cut, so a segment has the
    same tokens wherever it stands, and is tokenized and compared once. The
    segments that are new in a block of texts are compared in one run.
    """

    def __init__(self, byte_level: bytes, model: bytes):
        self.encode_a, pieces_a = load_byte_level(byte_level)
        self.encode_b, self.pieces_b = load_pieces(model)
        self.lengths_a, self.lengths_b = list(map(len, pieces_a)), list(map(len, self.pieces_b))
        self.names = [str(i) for i in range(max(len(pieces_a), len(self.pieces_b)))]
        self.known, self.size = {}, 0

    def compare(self, ids_a: list[int], ids_b: list[int]) -> tuple[list[int], list[int], list[int], np.ndarray, list[str]]:
        """Where tokens of A, tokens of B and tokens of both end, the ids that end together as ``a << 32 | b``, and the groups as text, ``a1,a2|b1``."""
        ends_a = list(accumulate(map(self.lengths_a.__getitem__, ids_a)))
        ends_b = list(accumulate(map(self.lengths_b.__getitem__, ids_b)))
        names_a, names_b = list(map(self.names.__getitem__, ids_a)), list(map(self.names.__getitem__, ids_b))
        both, linked_a, linked_b, groups, i, j = [], [], [], [], 0, 0
        for at_a, at_b, length in shared_ends(ends_a, ends_b):
            end_a, end_b = at_a + length, at_b + length
            both += ends_a[at_a:end_a]
            linked_a += ids_a[at_a:end_a]
            linked_b += ids_b[at_b:end_b]
            if i < at_a or j < at_b:
                groups.append(f"{','.join(names_a[i : at_a + 1])}|{','.join(names_b[j : at_b + 1])}")
                i, j = at_a + 1, at_b + 1
            groups += map("|".join, zip(names_a[i:end_a], names_b[j:end_b]))
            i, j = end_a, end_b
        return ends_a, ends_b, both, np.array(linked_a, np.int64) << 32 | np.array(linked_b, np.int64), groups

    def learn(self, segments: list[str]) -> None:
        """Remember the tokens of each segment: their numbers, links and groups; nothing for one that does not come back byte for byte.

        The segments are tokenized and compared as one text, so none but the
        last may end with white space.
        """
        text = "".join(segments)
        ids_a, ids_b = self.encode_a(text), self.encode_b([text[1:]])[0]
        # A byte-level tokenizer gives back any text.
        if b"".join(map(self.pieces_b.__getitem__, ids_b)) != text.encode():
            if len(segments) == 1:
                self.known[text] = None
                return
            half = len(segments) // 2
            self.learn(segments[:half])
            self.learn(segments[half:])
            return
        *ends, links, groups = self.compare(ids_a, ids_b)
        borders = np.cumsum(list(map(len, map(str.encode, segments))))
        n_a, n_b, cuts = (np.searchsorted(own, borders, "right") for own in ends)
        links, start = links.tobytes(), 0
        for segment, a, b, end in zip(segments, np.diff(n_a, prepend=0).tolist(), np.diff(n_b, prepend=0).tolist(), cuts.tolist()):
            self.known[segment] = (a, b, links[8 * start : 8 * end], ";".join(groups[start:end]))
            start = end

    def texts(self, texts: list[str]):
        """Tokens of A, tokens of B, links and groups of each text with a space before it; None for a text that does not come back."""
        cut = [CUT.split(" " + text) for text in texts]
        if self.size > HELD_CHARS:
            self.known, self.size = {}, 0
        new = list(set().union(*cut).difference(self.known))
        closed = [segment for segment in new if not segment[-1].isspace()]
        for at in range(0, len(closed), RUN):
            self.learn(closed[at : at + RUN])
        for segment in new:
            if segment[-1].isspace():
                self.learn([segment])
        self.size += sum(map(len, new)) + 20 * len(new)
        for own in cut:
            found = list(map(self.known.__getitem__, own))
            if None in found:
                yield None
                continue
            a, b, links, groups = zip(*found)
            yield sum(a), sum(b), np.frombuffer(b"".join(links), np.int64), ";".join(groups)


@cache
def aligner(byte_level: bytes, model: bytes) -> Aligner:
    """The one that a worker keeps for a pair of tokenizers."""
    return Aligner(byte_level, model)


def _blocks(texts: list[str]):
    """``texts`` in lists of a bounded number of characters, but for a single longer text."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    yield block


def _aligned(docs: DataFrame, byte_level: bytes, model: bytes) -> DataFrame:
    """Token and group numbers of every row, and its ``links``: for each shared end the ids ``a`` and ``b`` as ``a << 32 | b``."""
    files = docs.sparkSession.sparkContext.broadcast((byte_level, model))

    def compared(batches):
        aligned = aligner(*files.value)
        for rows in batches:
            at = 0
            for texts in _blocks([text_or_empty(t).encode("utf-8", "replace").decode() for t in rows["text"]]):
                out = []
                for text, found in zip(texts, aligned.texts(texts)):
                    if not text or found is None:
                        out.append((0, 0, 0, "", np.zeros(0, np.int64)))
                        continue
                    n_a, n_b, links, groups = found
                    out.append((n_a, n_b, len(links), hashlib.sha256(groups.encode()).hexdigest(), links))
                frame = pd.DataFrame(out, columns=["n_a", "n_b", "n_groups", "groups_sha256", "links"])
                frame.insert(0, "doc_id", rows["doc_id"].iloc[at : at + len(texts)].array)
                at += len(texts)
                yield frame

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
    return docs.select("doc_id", "text").mapInPandas(compared, schema)


def align_tokenizers(docs: DataFrame, byte_level_file: str | None = None, pieces_file: str | None = None, common: float = COMMON) -> DataFrame:
    """One row per row of ``docs``: how the tokens of two tokenizers correspond in its text.

    ``byte_level_file`` defines tokenizer A, ``pieces_file`` is the model of
    tokenizer B; by default both lie in the folder that TOKENIZER_DIR names.
    Only the driver reads them. ``n_a`` and ``n_b`` count tokens, ``n_groups``
    the places where both end one, and ``n_links`` the token pairs that end
    there. A pair's count is how often it is linked in all texts:
    ``count_sum`` adds it up over the links, and ``n_best`` counts the links
    whose token of B is linked to no other token more often. Null and empty
    texts, and texts that a tokenizer does not give back byte for byte, have
    zeros and an empty ``groups_sha256``. Repeated rows count each time.

    Common pairs are looked up in a broadcast table of a bounded number of
    rows, all others in a join in which no pair is frequent.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_level = Path(byte_level_file or f"{folder}/byte_bpe_50k.json").read_bytes()
    model = Path(pieces_file or f"{folder}/piece_bpe_32k.model").read_bytes()
    texts = stored(_aligned(docs, byte_level, model).withColumn("row", F.monotonically_increasing_id()), "aligned_tokens")
    links = texts.select("row", F.explode("links").alias("pair"))

    counts = links.groupBy("pair").agg(F.count("*").alias("n"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = stored(counts.withColumn("best", (F.col("n") == F.max("n").over(of_b)).cast("long")), "token_links")
    least = common * (counts.agg(F.sum("n")).first()[0] or 0)
    frequent, rare = F.broadcast(counts.where(F.col("n") >= least)), counts.where(F.col("n") < least)

    near = links.join(frequent, "pair").select("row", "best", "n", F.lit(1).cast("long").alias("times"))
    away = links.join(frequent.select("pair"), "pair", "left_anti").groupBy("row", "pair").agg(F.count("*").alias("times"))
    found = near.unionByName(away.join(rare, "pair").select("row", "best", "n", "times"))
    sums = found.groupBy("row").agg(F.sum(F.col("best") * F.col("times")).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return texts.drop("links").join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"),
        "groups_sha256",
    )
