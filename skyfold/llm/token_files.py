"""Token-id files: flat unsigned integers with 64-bit document offsets.

A corpus is written as shards in ascending document order.  Each shard has

* ``<name>.ids``: the token ids of its documents, one after the other;
* ``<name>.offsets``: where each document starts in the shard, and its end;
* ``<name>.docs``: the document ids, as an Arrow file;

and the table ``shards`` lists them with ``first_token``, the number of tokens
in all earlier shards, so a document's place in the whole corpus is its shard's
``first_token`` plus its offset.  Only those sums, one row per shard, pass
through the driver.  Training jobs map the files into memory and read any
document or span without decoding the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from skyfold.llm.storage import arrow_uri, file_system
from skyfold.llm.words import split_words, text_blocks
from skyfold.session import new_work_dir

# Words an encoder remembers before it starts anew, and those it adds at a time.
KEPT_WORDS, RECENT_WORDS = 1_000_000, 50_000
SHARD_SCHEMA = "shard int, name string, documents long, tokens long"


class WordEncoder:
    """Encodes texts word by word and remembers the token ids of the words it has seen.

    That equals encoding the whole text for tokenizers that drop white space
    before they split a text, and takes a fraction of the time.  Words are known
    by their 64-bit hashes, in sorted arrays: a few bytes each, so a process can
    keep millions.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        largest = max(end_id, self.tokenizer.get_vocab_size() - 1)
        self.dtype = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        # ids: the end id, then those of each word; spans: first id and number of ids of the word with that hash.
        self.ids, self.used = np.full(1 << 16, self.end_id, self.dtype), 1
        self.hashes, self.spans = [np.zeros(0, np.uint64)] * 2, [np.zeros((0, 2), np.int32)] * 2

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode new words, given in order of their hashes."""
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        total = int(sizes.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(total, len(self.ids) // 2), self.dtype)])
        self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(encoded), self.dtype, total)
        spans = np.stack([self.used + np.cumsum(sizes) - sizes, sizes], axis=1).astype(np.int32)
        self.used += total
        # New words go to the small second array, which joins the first when it has grown.
        at = np.searchsorted(self.hashes[1], hashes)
        self.hashes[1], self.spans[1] = np.insert(self.hashes[1], at, hashes), np.insert(self.spans[1], at, spans, axis=0)
        if len(self.hashes[1]) > RECENT_WORDS:
            at = np.searchsorted(self.hashes[0], self.hashes[1])
            self.hashes = [np.insert(self.hashes[0], at, self.hashes[1]), np.zeros(0, np.uint64)]
            self.spans = [np.insert(self.spans[0], at, self.spans[1], axis=0), np.zeros((0, 2), np.int32)]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Spans of the words; those not known have none (-1)."""
        found = np.full((len(hashes), 2), -1, np.int32)
        for known, spans in zip(self.hashes, self.spans):
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                found[hit] = spans[at[hit]]
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each followed by the end id, and how many each text has; null is an empty text."""
        if len(self.hashes[0]) > KEPT_WORDS:
            self._forget()
        words = split_words(texts, verbatim=True)
        hashes, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        spans = self._find(hashes)
        new = np.flatnonzero(spans[:, 0] < 0)
        if len(new):
            data = words.data.tobytes()
            self._learn(hashes[new], [data[a:b].decode() for a, b in zip(words.starts[where[new]].tolist(),
                                                                         words.ends[where[new]].tolist())])
            spans = self._find(hashes)
        first, size = np.insert(spans[which], words.rows[1:], (0, 1), axis=0).T.astype(np.int64)
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(first - ends + size, size) + np.arange(ends[-1])]
        last = ends[words.rows[1:] + np.arange(len(texts))]
        return ids, np.diff(last, prepend=0)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """The encoder of this process, with the words its earlier tasks have seen."""
    return WordEncoder(tokenizer_json, end_id)


def _save(folder: str, name: str, write: Callable[[pa.NativeFile], None]) -> None:
    """Write a file under a name of this attempt, then give it its own name, so a repeated task leaves one whole file."""
    store, base = file_system(folder)
    attempt = f"{base}/{name}.{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(attempt) as out:
        write(out)
    store.move(attempt, f"{base}/{name}")


def write_tokens(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Write ``doc_id`` and ``text`` of all rows as token files into ``folder``; returns the table of shards.

    ``folder`` is storage that every executor and the driver reach.  Null texts
    are empty documents with only the end id; null ids come first; rows of one
    id stay apart, in order of their texts.  An empty table gives no shards.
    """
    spark = documents.sparkSession
    arrow_uri(folder)  # Storage that cannot be written to is told before any work.
    ordered = (documents.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))

    kind = to_arrow_type(documents.schema["doc_id"].dataType)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer_json, end_id), TaskContext.get().partitionId()
        name, ids, sizes = f"tokens-{shard:06d}", [], []

        def fill(out: pa.NativeFile) -> None:
            for batch in batches:
                ids.extend(batch["doc_id"].to_pylist())
                for start, stop in text_blocks(batch["text"]):
                    tokens, counts = encoder.encode(batch["text"].slice(start, stop - start))
                    sizes.extend(counts.tolist())
                    out.write(tokens.tobytes())

        _save(folder, f"{name}.ids", fill)
        if not sizes:
            return
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<u8")
        _save(folder, f"{name}.offsets", lambda out: out.write(offsets.tobytes()))
        table = pa.table({"doc_id": pa.array(ids, kind)})

        def docs(out: pa.NativeFile) -> None:
            with pa.ipc.new_file(out, table.schema) as file:
                file.write_table(table)

        _save(folder, f"{name}.docs", docs)
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "name": [name],
                                          "documents": [len(sizes)], "tokens": [int(offsets[-1])]})

    shards = sorted(tuple(r) for r in ordered.mapInArrow(write, SHARD_SCHEMA).collect())
    firsts = accumulate((s[3] for s in shards), initial=0)
    width = WordEncoder(tokenizer_json, end_id).dtype.itemsize
    table = spark.createDataFrame([(*s, first, width) for s, first in zip(shards, firsts)],
                                  f"{SHARD_SCHEMA}, first_token long, id_bytes int")
    table.coalesce(1).write.parquet(f"{folder}/shards")
    return table


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where it is a local path, read otherwise."""
    store, base = file_system(folder)
    if isinstance(store, pa.fs.LocalFileSystem):
        return np.memmap(f"{base}/{name}", dtype=dtype, mode="r")
    with store.open_input_file(f"{base}/{name}") as file:
        return np.frombuffer(file.read_buffer(), dtype=dtype)


def map_shards(spark: SparkSession, folder: str, schema: str,
               function: Callable[[pa.Array, np.ndarray, np.ndarray, int], dict]) -> DataFrame:
    """Run ``function(doc_ids, offsets, ids, first_token)`` on each shard; it returns columns of ``schema``."""
    shards = spark.read.parquet(f"{folder}/shards")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, base = file_system(folder)
            with store.open_input_file(f"{base}/{row['name']}.docs") as file:
                doc_ids = pa.ipc.open_file(file).read_all()["doc_id"].combine_chunks()
            columns = function(doc_ids, _mapped(folder, f"{row['name']}.offsets", "<u8"),
                               _mapped(folder, f"{row['name']}.ids", f"<u{row['id_bytes']}"), row["first_token"])
            yield pa.RecordBatch.from_pydict(columns)

    # One shard a task: the table itself has a single small file.
    return shards.repartition(max(shards.count(), 1), "shard").mapInArrow(read, schema)


def token_digests(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Place, length and checksum of every document of a folder of token files."""
    def digest(doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray, first_token: int) -> dict:
        checks = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
        return {"doc_id": doc_ids, "start": pa.array(offsets[:-1].astype(np.int64) + first_token),
                "n_tokens": pa.array(np.diff(offsets).astype(np.int64)), "ids_crc32": pa.array(checks, pa.int64())}

    return map_shards(spark, folder, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long", digest)


def tokenize_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the token files of a table of documents into a new shared folder and read their digests back."""
    spark = documents.sparkSession
    folder = new_work_dir(spark, "tokens")
    with open(tokenizer_file, encoding="utf-8") as file:
        write_tokens(documents, folder, file.read(), end_id)
    return token_digests(spark, folder, documents.schema["doc_id"].dataType.simpleString())


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all documents, by the word-level vocabulary in the folder TOKENIZER_DIR names."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenize_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), file)
