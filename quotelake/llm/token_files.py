"""Token ids of a corpus as compact binary blocks.

Ids are replaced by their frequency rank, so the 256 commonest tokens take one
byte each. Numbers are stored in 1 to 4 bytes, little end first; their lengths
lie apart, two bits each and four to a control byte. Both directions work on
whole blocks with numpy table lookups.

A block holds consecutive documents in ascending order of doc_id. Blocks are
rows of a Parquet table, so that Spark commits, retries and reads them like
any other table:

======== ======= ===========================================================
part     int     number of the doc_id range; ranges ascend
before   long    ids of the same part in earlier blocks
doc_ids  array   ids of the block's documents
lengths  array   number of token ids of each document
control  binary  lengths of the numbers
data     binary  the numbers
======== ======= ===========================================================
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import new_run_dir

RANK_SCHEMA = "rank long, id long"
BLOCK_SCHEMA = ("part int, before long, doc_ids array<long>, lengths array<long>, "
                "control binary, data binary")
# Ids gathered before a block is closed.
BLOCK_IDS = 1 << 19
# Words whose ids a worker remembers. Once it holds half of them, those not met
# again among the next half are forgotten.
MEMO_WORDS = 400_000
# New words that are encoded as one text.
LINE_WORDS = 50
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isascii() and c.isalnum() or c >= "À" and c.isalpha())
WIDE_SPACE = re.compile(r" (?=\s|\Z)")
LINE_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")

# How many bytes each of the four numbers of a control byte takes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    values = values.astype("<u4")
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = size - 1
    codes = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) < size[:, None]
    return (np.bitwise_or.reduce(codes, axis=1).astype(np.uint8).tobytes(),
            values.view(np.uint8).reshape(-1, 4)[used].tobytes())


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack`` stored."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(size) - size
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = padded[starts].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(size > k)
        values[more] |= padded[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer of the tokenizers library.

    A space before a visible character always begins a new piece of the
    tokenizer's split, and a line break between visible characters is a piece of
    its own. Text can therefore be encoded word by word, and repeated words are
    looked up. Texts where a space is followed by more white space, or that
    hold a special token, go to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.size = size = self.tokenizer.get_vocab_size()
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ")
                                for i in range(size)])
        self.kind = np.dtype(np.uint16 if size <= 65536 else np.uint32)
        # Ids of each word; words after a line break begin with it.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Ids of punctuation behind a letter.
        self.marks: dict[str, bytes] = {}

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        encode = getattr(self.tokenizer, "encode_batch_fast", self.tokenizer.encode_batch)
        return [np.array(e.ids, self.kind)
                for e in encode(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        """Encode new words, nearly all in long lines, and remember their ids."""
        # Marks behind a letter or digit are pieces of their own.
        heads = {w: head for w in words if (head := w.rstrip(MARKS)) != w and head[-1:] in LETTERS and head}
        tails = {w[len(head):] for w, head in heads.items()}.difference(self.marks)
        self.marks.update(zip(tails, (ids.tobytes() for ids in self.plain(list(tails)))))
        plain = words.difference(heads).union(heads.values()).difference(self.known)
        # White space at a word's end would run into the next word's line break.
        alone = [w for w in plain if w[-1].isspace()]
        for word, ids in zip(alone, self.plain([w if w[0] == "\n" else " " + w for w in alone])):
            self.known[word] = ids.tobytes()
        plain = list(plain.difference(alone))
        ids = np.concatenate([np.zeros(0, self.kind), *self.plain([
            " " + " ".join(plain[i:i + LINE_WORDS]) for i in range(0, len(plain), LINE_WORDS)])])
        starts = (np.flatnonzero(self.begins[ids]) * self.kind.itemsize).tolist()
        data = ids.tobytes()
        for word, start, end in zip(plain, starts, [*starts[1:], len(data)]):
            # The space before a line break is a token of its own.
            self.known[word] = data[start + self.kind.itemsize * (word[0] == "\n"):end]
        for word, head in heads.items():
            self.known[word] = self.known[head] + self.marks[word[len(head):]]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each."""
        if len(self.known) > MEMO_WORDS // 2:
            self.known, self.older, self.marks = {}, self.known, {}
        heads, rests = [], []
        for text in texts:
            if WIDE_SPACE.search(text) or any(token in text for token in self.special):
                head, words = text, []
            else:
                # The first word has no space before it.
                head, *words = LINE_BREAK.sub(" \n", text).split(" ")
            heads.append(head)
            rests.append(words)
        new = set().union(*rests).difference(self.known)
        again = {word: self.older[word] for word in new if word in self.older}
        self.known.update(again)
        self.learn(new.difference(again))
        parts = [b"".join([head.tobytes(), *map(self.known.__getitem__, words)])
                 for head, words in zip(self.plain(heads), rests)]
        return (np.frombuffer(b"".join(parts), self.kind),
                np.array([len(part) // self.kind.itemsize for part in parts], np.int64))


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks know its words."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int,
             rows: int = 500) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            ids, counts = _encoder(path).encode(
                [t or "" for t in part.column("text").to_pylist()])
            ids = np.insert(ids.astype(np.uint32), np.cumsum(counts), end_id)
            yield part.column(0), ids, counts + 1


RAW_SCHEMA = "part int, before long, doc_ids array<long>, lengths array<long>, ids binary"
_RAW = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                  ("lengths", pa.list_(pa.int64())), ("ids", pa.binary())])


def _gather(batches: Iterator[pa.RecordBatch], path: str, end_id: int,
            kind: str) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive documents with their plain ids."""
    part, before, held = TaskContext.get().partitionId(), 0, 0
    docs, lengths, ids = [], [], []

    def close() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "part": part, "before": before, "doc_ids": [d for x in docs for d in x.to_pylist()],
            "lengths": np.concatenate(lengths).tolist(),
            "ids": np.concatenate(ids).astype(kind).tobytes()}], schema=_RAW)

    for own_docs, own_ids, own_lengths in _encoded(batches, path, end_id):
        docs.append(own_docs)
        lengths.append(own_lengths)
        ids.append(own_ids)
        held += len(own_ids)
        if held >= BLOCK_IDS:
            yield close()
            before += held
            docs, lengths, ids, held = [], [], [], 0
    if held:
        yield close()


def _count(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            own = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(counts))
            own[:len(counts)] += counts
            counts = own
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])


def _pack(batches: Iterator[pa.RecordBatch], kind: str, ranks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            control, data = pack(ranks.value[np.frombuffer(one.column("ids")[0].as_buffer(), kind)])
            yield pa.RecordBatch.from_arrays(
                [*one.columns[:4], pa.array([control]), pa.array([data])],
                [*one.schema.names[:4], "control", "data"])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int,
                      path: str | None = None) -> str:
    """Encode ``text`` of every row, append ``end_id`` and write the blocks.

    ``tokenizer`` is the path of a tokenizers file on every machine. Returns
    the folder written: a new one below the checkpoint folder unless ``path``
    names one. It holds the ``blocks`` and the ids by rank (``ranks``), so it is
    all that a reader needs. Null texts count as empty. Rows without doc_id come first; rows with equal doc_id are ordered
    by text. Other columns are ignored. The texts are encoded once; ranks need
    the counts of all ids, so the plain ids wait in an intermediate table.
    """
    spark = docs.sparkSession
    kind = "<u2" if max(end_id, _encoder(tokenizer).size) < 1 << 16 else "<u4"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("doc_id").asc_nulls_first()
    raw_path = new_run_dir(spark, "token-ids")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        tasks, order).sortWithinPartitions(order, "text").mapInArrow(
        partial(_gather, path=tokenizer, end_id=end_id, kind=kind),
        RAW_SCHEMA).write.option("compression", "zstd").parquet(raw_path)
    raw = spark.read.schema(RAW_SCHEMA).parquet(raw_path)
    # At most one row per token of the vocabulary.
    by_rank = raw.select("ids").mapInArrow(partial(_count, kind=kind), "id long, n long").groupBy(
        "id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").select(
        "id").toArrow()["id"].to_numpy().astype(np.uint32)
    ranks = np.zeros(int(by_rank.max()) + 1 if len(by_rank) else 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    path = path or new_run_dir(spark, "token-files")
    ranked = [(rank, int(token)) for rank, token in enumerate(by_rank)]
    spark.createDataFrame(ranked, RANK_SCHEMA).coalesce(1).write.parquet(f"{path}/ranks")
    raw.mapInArrow(partial(_pack, kind=kind, ranks=spark.sparkContext.broadcast(ranks)),
                   BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    return path


def _read(batches: Iterator[pa.RecordBatch], order, starts: dict[int, int],
          digest: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            ids = order.value[unpack(row["control"], row["data"], int(ends[-1]))].astype("<u4")
            each = [ids[e - n:e] for e, n in zip(ends, lengths)]
            values = (pa.array([zlib.crc32(x) for x in each], pa.int64()) if digest
                      else pa.array(each, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(starts[row["part"]] + row["before"] + ends - lengths),
                pa.array(lengths), values], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark, path: str, digest: bool = False) -> DataFrame:
    """Read the blocks back: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids``, or with ``digest`` the unsigned CRC-32 of
    the ids as little-endian 32-bit integers."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # At most one row per token of the vocabulary.
    ranks = spark.read.schema(RANK_SCHEMA).parquet(f"{path}/ranks").orderBy("rank").toArrow()
    order = ranks["id"].to_numpy().astype(np.uint32)
    # One row per part, as many as the writing job had tasks.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for part, n in totals:
        starts[part], total = total, total + n
    return blocks.mapInArrow(
        partial(_read, order=spark.sparkContext.broadcast(order), starts=starts, digest=digest),
        f"doc_id long, start long, n_tokens long, ids {'long' if digest else 'array<long>'}")
