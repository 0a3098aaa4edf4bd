"""BPE encoding and decoding of whole texts with a tokenizer file that marks word ends.

Merges run over all new distinct words of a batch at once: an index maps every
merge rank to the positions where its pair stands, the active ranks are applied in
ascending order, and each merge updates the lists of the pairs beside it. Texts are
then looked up word by word, so a word is merged once per task however often it
occurs.
"""

from __future__ import annotations

import functools
import gc
import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tokenizers_io import read_tokenizer
from cohortkit.llm.udfs import arrow_function

#: Distinct words, and distinct pieces of them, that a worker remembers before it starts anew.
CACHED = 600_000
_BLOCK_CHARS = 2 << 20


class PairIndexEncoder:
    """Encodes words (runs without ASCII white space) to the ids that the tokenizer file gives them."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        parsed = json.loads(spec)
        model = parsed["model"]
        tokenizer = Tokenizer.from_str(spec)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.vocab: dict[str, int] = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.ranks: dict[tuple[int, int], int] = {}
        self.pairs: list[tuple[int, int, int]] = []
        self.known: dict[str, tuple[int, ...]] = {}
        for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            pair = self.vocab[a], self.vocab[b]
            self.ranks[pair] = len(self.pairs)
            self.pairs.append((*pair, self.vocab[a + b]))

    def merge(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Ids of each piece, a string of byte characters that the merges may join from end to end."""
        vocab, word_end, ranks, pairs = self.vocab, self.word_end, self.ranks, self.pairs
        symbols: list[int] = []
        ends: list[int] = []
        for piece in pieces:
            symbols.extend(map(vocab.__getitem__, piece[:-1]))
            symbols.append(vocab[piece[-1] + word_end])
            ends.append(len(symbols))
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        for end in ends:  # -1: nothing follows in this piece
            after[end - 1] = -1
            if end < n:
                before[end] = -1
        where: dict[int, list[int]] = {}
        rank_at = map(ranks.get, zip(symbols, symbols[1:], strict=False))
        for i, rank in enumerate(rank_at):
            if rank is not None and after[i] >= 0:
                if rank in where:
                    where[rank].append(i)
                else:
                    where[rank] = [i]
        active = list(where)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            first, second, joined = pairs[rank]
            places = where.pop(rank, ())
            if first == second:
                places = sorted(places)  # of "aaa" the first two merge
            for at, i in enumerate(places):
                j = after[i]
                if j < 0 or symbols[i] != first or symbols[j] != second:
                    continue  # an earlier merge took one of the two
                symbols[i], symbols[j] = joined, -1
                after[i] = k = after[j]
                after[j] = -1
                lowest = rank
                if k >= 0:
                    before[k] = i
                    new = ranks.get((joined, symbols[k]))
                    if new is not None:
                        if new in where:
                            where[new].append(i)
                        else:
                            where[new] = [i]
                            heapq.heappush(active, new)
                        lowest = min(lowest, new)
                k = before[i]
                if k >= 0:
                    new = ranks.get((symbols[k], joined))
                    if new is not None:
                        if new in where:
                            where[new].append(k)
                        else:
                            where[new] = [k]
                            heapq.heappush(active, new)
                        lowest = min(lowest, new)
                if lowest < rank and at + 1 < len(places):  # the pair that just arose goes first
                    if rank not in where:
                        heapq.heappush(active, rank)
                    where.setdefault(rank, []).extend(places[at + 1:])
                    break
        out, start = [], 0
        for end in ends:
            out.append(tuple([s for s in symbols[start:end] if s >= 0]))
            start = end
        return out

    def encode_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each word; words are normalised and split as the file says, then merged together."""
        texts = b" ".join(words).decode("utf-8").split(" ")
        odd = [i for i, t in enumerate(texts) if len(t.split()) != 1]  # white space that isn't ASCII
        if self.special_pattern.search(" ".join(texts)):
            odd = sorted({*odd, *(i for i, t in enumerate(texts) if self.special_pattern.search(t))})
        apart = {i: self._parts(texts[i]) for i in odd}
        for i in odd:
            texts[i] = "."  # keeps its place; its own parts count
        joined = self.normalizer.normalize_str(" ".join(texts))
        pieces = self.splitter.pre_tokenize_str(joined)
        gaps = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), np.uint32) == 32)
        begins = np.fromiter((span[0] for _, span in pieces), np.int64, len(pieces))
        limits = np.searchsorted(begins, np.concatenate([[0], gaps, [len(joined)]])).tolist()
        names = [piece for piece, _ in pieces]
        wanted = {*names, *(p for parts in apart.values() for p in parts if isinstance(p, str))}
        if len(self.known) + len(wanted) > CACHED:
            self.known.clear()
        known = self.known
        new = [p for p in wanted if p not in known]
        known.update(zip(new, self.merge(new), strict=True))
        ids = list(map(known.__getitem__, names))
        out = [ids[a] if b - a == 1 else tuple(chain.from_iterable(ids[a:b]))
               for a, b in zip(limits[:-1], limits[1:], strict=True)]
        for i, parts in apart.items():
            out[i] = tuple(x for p in parts for x in (known[p] if isinstance(p, str) else (p,)))
        return out

    def _parts(self, text: str) -> list[str | int]:
        """Pieces to merge and ids of special tokens in a text, in order."""
        parts, at = [], 0
        for m in chain(self.special_pattern.finditer(text), [None]):
            plain = text[at:m.start() if m else None]
            if plain:
                parts += [p for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(plain))]
            if m:
                parts.append(self.special[m[0]])
                at = m.end()
        return parts


@functools.lru_cache(maxsize=1)
def shared_encoder(spec: str) -> tuple[PairIndexEncoder, dict[bytes, tuple[int, ...]]]:
    """The encoder of a tokenizer file with the words it knows, kept while the worker process lives."""
    return PairIndexEncoder(spec), {}


def encode_texts(text: Column, tokenizer: str) -> Column:
    """Token ids (array of int) of a text column; null and empty texts have none.

    The ids are those of the tokenizers library for the file whose JSON text is
    ``tokenizer``, without special tokens added around the text.
    """

    @arrow_function("array<int>")
    def encode(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, known = shared_encoder(tokenizer)
        gc.disable()  # millions of small tuples and no cycles: collections would only walk through them
        for texts in column:
            ids, lengths = [], []
            for block in _blocks(texts):
                split = [t.encode().split() for t in block]
                new = list({w for words in split for w in words if w not in known})
                if len(known) + len(new) > CACHED:
                    known.clear()
                    new = list({w for words in split for w in words})
                if new:
                    known.update(zip(new, encoder.encode_words(new), strict=True))
                found = [list(map(known.__getitem__, words)) for words in split]
                ids.append(np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.int32))
                lengths.extend(sum(map(len, row)) for row in found)
            limits = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(limits), pa.array(values))

    return encode(F.coalesce(text.cast("string"), F.lit("")))


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text that the tokenizers library decodes from token ids, special tokens included.

    Only for files without a decoder of their own: their tokens are joined by blanks.
    """
    parsed = json.loads(tokenizer)
    if parsed["decoder"]:
        raise ValueError("the tokenizer file has a decoder, which joining its tokens would not apply")
    numbered = parsed["model"]["vocab"] | {t["content"]: t["id"] for t in parsed["added_tokens"]}
    tokens = [""] * (max(numbered.values()) + 1)
    for token, i in numbered.items():
        tokens[i] = token
    table = F.split(F.lit("\n".join(tokens)), "\n")  # no token holds a line break; Spark splits the text once
    return F.array_join(F.transform(ids, lambda i: F.get(table, i)), " ")


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of bounded total length; a longer text has one of its own."""
    block, size = [], 0
    for text in texts:
        value = text.as_py()
        if block and size + len(value) > _BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(value)
        size += len(value)
    if block:
        yield block


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents of a folder and decode them again; digests of ids and decoded text per document."""
    spec = read_tokenizer("word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = docs.select("doc_id", encode_texts(F.col("text"), spec).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), spec), 256).alias("decoded_sha256"))
