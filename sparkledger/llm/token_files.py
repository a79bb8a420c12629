"""Token ids of documents in bit-packed blocks.

A token table holds one row per block.  A block holds whole documents, in
ascending order of ``doc_id``, and closes once it has ``block_ids`` ids; so a
document is never spread over blocks, and a long one is a block of its own.
Ids take the fewest bits that hold the vocabulary.  Eight ids fill ``bits``
whole bytes, which lets numpy pack and unpack them a column at a time and lets
a reader start at any multiple of eight ids.

=============  =====================================================
shard          number of the writing task; shards ascend with doc_id
block          number of the block in its shard
first_id       ids before the block in its shard
n_ids          ids in the block
bits           bits per id
payload        the packed ids
doc_ids        the block's documents
doc_starts     where each of them starts in the block, in ids
=============  =====================================================
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.words import slices
from sparkledger.session import materialize, ship_package

BLOCK_IDS = 1 << 16
#: A worker forgets its known words when their ids number more than this.
CACHED_IDS = 3_000_000
#: Words that a worker keeps from one task to the next; the others would only take
#: memory from whatever runs there meanwhile.
KEPT_WORDS = 300_000

BLOCK_SCHEMA = ("shard int, block int, first_id long, n_ids int, bits int, payload binary, "
                "doc_ids array<long>, doc_starts array<int>")
_BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int32()),
    ("bits", pa.int32()), ("payload", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_starts", pa.list_(pa.int32()))])


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide fields, lowest bit first."""
    groups = -(-len(ids) // 8)
    lanes = np.zeros(groups * 8, dtype=np.uint64)
    lanes[:len(ids)] = ids
    lanes = lanes.reshape(groups, 8)
    out = np.zeros((groups, bits), dtype=np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        field = lanes[:, k] << np.uint64(shift)
        for at in range(byte, (k * bits + bits - 1) // 8 + 1):
            out[:, at] |= (field & np.uint64(255)).astype(np.uint8)
            field >>= np.uint64(8)
    return out.tobytes()


def unpack_ids(payload: bytes, n_ids: int, bits: int, start: int = 0) -> np.ndarray:
    """``n_ids`` ids from position ``start`` on, as unsigned 32-bit integers."""
    group = start // 8
    groups = -(-(start + n_ids) // 8) - group
    raw = np.frombuffer(payload, np.uint8, groups * bits, group * bits).reshape(groups, bits)
    out = np.empty((groups, 8), dtype=np.uint32)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        field = np.zeros(groups, dtype=np.uint64)
        for n, at in enumerate(range(byte, (k * bits + bits - 1) // 8 + 1)):
            field |= raw[:, at].astype(np.uint64) << np.uint64(8 * n)
        out[:, k] = (field >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - group * 8:][:n_ids]


class TextEncoder:
    """Encodes batches of texts as the tokenizer encodes each whole text.

    A byte-level tokenizer without a normalizer cuts texts before a single
    space between two other characters, whatever else they hold.  Its words
    are therefore encoded once and looked up later; a text with other white
    space beside a space is encoded whole, as is every text of other
    tokenizers.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        pre = spec.get("pre_tokenizer") or {}
        self.by_word = (spec.get("normalizer") is None and pre.get("type") == "ByteLevel"
                        and pre.get("use_regex", True) and not pre.get("add_prefix_space")
                        and spec["model"].get("type") == "BPE" and not spec["model"].get("dropout"))
        size = self.tokenizer.get_vocab_size()
        self.opens_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.inner: dict[str, int] = {}     # words after a space
        self.leading: dict[str, int] = {}   # words that begin a text
        self.pool = np.zeros(1 << 16, dtype=np.uint32)    # the ids of all known words
        self.edges = np.zeros(1 << 14, dtype=np.int64)    # where each word's ids begin, and the last end
        self.entries = 0

    def trim(self) -> None:
        """Keep the first words only, most of which are frequent ones."""
        if self.entries > KEPT_WORDS:
            self.inner, self.leading = ({word: k for word, k in known.items() if 0 <= k < KEPT_WORDS}
                                        for known in (self.inner, self.leading))
            self.entries = KEPT_WORDS
            self.pool = self.pool[:self.edges[KEPT_WORDS]].copy()
            self.edges = self.edges[:KEPT_WORDS + 1].copy()

    def _add(self, ids: np.ndarray, sizes: np.ndarray) -> int:
        """Take up words, given their ids one after the other; returns the first one's entry."""
        used, first = self.edges[self.entries], self.entries
        while used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        while first + len(sizes) >= len(self.edges):
            self.edges = np.concatenate([self.edges, np.zeros_like(self.edges)])
        self.pool[used:used + len(ids)] = ids
        self.edges[first + 1:first + 1 + len(sizes)] = used + np.cumsum(sizes)
        self.entries += len(sizes)
        return first

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and how many each has."""
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes

    def _encode_inner(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words in one text; the ids that open a word show where each begins."""
        ids, _ = self._encode([" " + " ".join(words)])
        opens = np.flatnonzero(self.opens_word[ids])
        if len(opens) != len(words) or opens[0] != 0:
            return self._encode([" " + w for w in words])
        return ids, np.diff(np.append(opens, len(ids)))

    def _find(self, words: list[str], known: dict[str, int], encode) -> np.ndarray:
        """The entry of each word; -1 if white space at its edge could join its neighbour's."""
        found = np.fromiter(map(known.get, words, repeat(-2)), np.int64, len(words))
        new = np.flatnonzero(found == -2)
        if len(new):
            fits = np.array([w != "" and not (w[0].isspace() or w[-1].isspace()) for w in map(words.__getitem__, new)])
            found[new] = -1
            whole = new[fits]
            if len(whole):
                texts = [words[i] for i in whole]
                found[whole] = self._add(*encode(texts)) + np.arange(len(whole))
            known.update(zip(map(words.__getitem__, new), found[new].tolist()))
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        n = len(texts)
        if self.edges[self.entries] > CACHED_IDS:
            self._forget()
        if self.by_word:
            parts = pc.split_pattern(texts, " ")
            edges = parts.offsets.to_numpy()
            edges = edges - edges[0]
            coded = parts.flatten().dictionary_encode()
            codes = coded.indices.to_numpy()
            words = coded.dictionary.to_pylist()
            lead = edges[:-1]
            inner = np.ones(len(codes), dtype=bool)
            inner[lead] = False
            entry = np.empty(len(codes), dtype=np.int64)
            for where, known, encode in ((inner, self.inner, self._encode_inner), (~inner, self.leading, self._encode)):
                used = np.unique(codes[where])
                table = np.full(len(words), -1, dtype=np.int64)
                table[used] = self._find([words[i] for i in used], known, encode)
                entry[where] = table[codes[where]]
            row = np.repeat(np.arange(n), np.diff(edges))
            whole = np.unique(row[entry < 0])
            keep = ~np.isin(row, whole)
            entry, row = entry[keep], row[keep]
        else:
            whole = np.arange(n)
            entry = row = np.zeros(0, dtype=np.int64)
        if len(whole):
            extra = self._encode(texts.take(pa.array(whole)).to_pylist())
            entry = np.concatenate([entry, self._add(*extra) + np.arange(len(whole))])
            row = np.concatenate([row, whole])
            order = np.argsort(row, kind="stable")
            entry, row = entry[order], row[order]
        begin = self.edges[entry]
        size = self.edges[entry + 1] - begin
        offset = np.cumsum(size) - size
        ids = self.pool[np.repeat(begin - offset, size) + np.arange(int(size.sum()))]
        return ids, np.bincount(row, weights=size, minlength=n).astype(np.int64)


_encoders: dict[int, TextEncoder] = {}


def _encoder(tokenizer_json: str) -> TextEncoder:
    """This worker's encoder; the words it knows serve all tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, *, id_column: str = "doc_id",
                     text_column: str = "text", block_ids: int = BLOCK_IDS) -> DataFrame:
    """The token table of ``docs``: every whole text's ids and ``end_id``.

    Null texts count as empty, and an empty text is ``end_id`` alone.  Rows
    with a null id come first, rows that share an id in order of their texts.
    Other columns are ignored.  The tokenizer file is read on the driver and
    sent to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    from tokenizers import Tokenizer
    bits = max(Tokenizer.from_str(tokenizer.value).get_vocab_size() - 1, end_id, 1).bit_length()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        shard, block, first, held, n_held = TaskContext.get().partitionId(), 0, 0, [], 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in held])
            starts = np.cumsum([0, *(len(x) for _, x in held[:-1])])
            return pa.RecordBatch.from_pydict({
                "shard": [shard], "block": [block], "first_id": [first], "n_ids": [len(ids)], "bits": [bits],
                "payload": [pack_ids(ids, bits)], "doc_ids": [[i for i, _ in held]],
                "doc_starts": [starts.tolist()]}, schema=_BLOCK_ARROW)

        for batch in batches:
            for part in slices(batch):
                ids, sizes = encoder(part.column("text"))
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                for doc_id, piece in zip(part.column("doc_id").to_pylist(), np.split(ids, ends[:-1])):
                    held.append((doc_id, piece))
                    n_held += len(piece)
                    if n_held >= block_ids:
                        yield close()
                        block, first, held, n_held = block + 1, first + n_held, [], 0
        if held:
            yield close()
        encoder.trim()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(encode, BLOCK_SCHEMA)


def write_token_table(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, **options) -> None:
    """Write the token table of ``docs`` as a new folder of Parquet files."""
    encode_documents(docs, tokenizer_path, end_id, **options).write.option("compression", "zstd").parquet(path)


def document_digests(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document of a token table.

    ``start`` counts the ids of all documents before it; the checksum is the
    crc32 of its ids as little-endian 32-bit integers.
    """
    ship_package(blocks.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["payload"], row["n_ids"], row["bits"]).astype("<u4")
                starts = np.array(row["doc_starts"], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(np.full(len(starts), row["shard"], np.int32)),
                    pa.array(starts + row["first_id"]),
                    pa.array(np.diff(np.append(starts, row["n_ids"]))),
                    pa.array([zlib.crc32(x) for x in np.split(ids, starts[1:])], pa.int64()),
                ], names=["doc_id", "shard", "first", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(digest, "doc_id long, shard int, first long, n_tokens long, ids_crc32 long")
    # One row per writing task.
    before = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("_ids"))
              .select("shard", (F.sum("_ids").over(Window.orderBy("shard")) - F.col("_ids")).alias("_before")))
    return (found.join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))


def read_document(blocks: DataFrame, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (of each row with that id), unpacked from its place in its block."""
    out = []
    for row in blocks.where(F.array_contains("doc_ids", doc_id)).orderBy("shard", "block").toLocalIterator():
        starts = [*row.doc_starts, row.n_ids]
        out += [unpack_ids(row.payload, starts[k + 1] - starts[k], row.bits, starts[k])
                for k, found in enumerate(row.doc_ids) if found == doc_id]
    return out


def encoded_table(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """A token table in the session's shared folder, kept as long as the session."""
    return materialize(encode_documents(docs, tokenizer_path, end_id), "tokens", compression="zstd")
